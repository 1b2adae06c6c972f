"""Audit, validation and gating jobs over all stored discharge rows (repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline.functions import is_blank, round_half_even, utc_date
from wardline.operators.cleaning import missing_id, missing_label, sentinel_bill
from wardline.operators.quality import (
    fails,
    gate_counts,
    gate_status,
    report_from_counts,
    rule_pass_counts as strict_pass_counts,
    suite_success as suite_verdict,
    validation_report as report_of,
)
from wardline.presets import DISCHARGE_RULES
from wardline.sources.storage import new_run_dir, write_table
from wardline.sources.tables import DISCHARGE_SCHEMA, read_discharges, read_facilities


def department_rates(df: DataFrame) -> DataFrame:
    """Mean label per department text as stored, over rows with both present."""
    return (
        df.filter(F.col("department").isNotNull() & F.col("readmission_30d").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("labelled_rows"), F.avg("readmission_30d").alias("rate"))
    )


def top_department(rates: DataFrame) -> DataFrame:
    """Highest rate; a tie goes to the smallest department text."""
    return rates.orderBy(F.col("rate").desc(), F.col("department").asc()).limit(1).select("department", "rate")


def department_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_rates(read_discharges(spark, data_dir))


def top_readmission_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_department(department_rates(read_discharges(spark, data_dir)))


def audit_summary(df: DataFrame) -> DataFrame:
    """One row: totals, missing ids (and share), missing labels, placeholders, top department."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(missing_id()).alias("missing_patient_id"),
        F.count_if(missing_label()).alias("missing_label"),
        F.count_if(sentinel_bill()).alias("sentinel_bills"),
    )
    top = top_department(department_rates(df)).select(
        F.col("department").alias("top_department"), F.col("rate").alias("top_department_rate")
    )
    pct = round_half_even(
        F.try_divide(F.lit(100.0) * F.col("missing_patient_id"), F.col("total_rows").cast("double")), 2
    )
    return counts.join(top, how="left").select(
        "total_rows",
        "missing_patient_id",
        pct.alias("missing_patient_id_pct"),
        "missing_label",
        "sentinel_bills",
        "top_department",
        "top_department_rate",
    )


def data_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit of the raw feed, written as a one-row table."""
    run = new_run_dir(spark, "data_audit", output_dir)
    return write_table(audit_summary(read_discharges(spark, data_dir)), f"{run}/audit")


def validation_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The five-rule suite on the raw feed, written as a table. A failure stops nothing."""
    run = new_run_dir(spark, "validation_report", output_dir)
    report = report_of(read_discharges(spark, data_dir), DISCHARGE_RULES)
    return write_table(report, f"{run}/validation")


def suite_success(spark: SparkSession, data_dir: str) -> DataFrame:
    report = report_of(read_discharges(spark, data_dir), DISCHARGE_RULES)
    return suite_verdict(report, len(DISCHARGE_RULES))


def rule_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict_pass_counts(read_discharges(spark, data_dir), DISCHARGE_RULES)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share per column; blank text counts as missing, -9999 does not."""
    df = read_discharges(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in DISCHARGE_SCHEMA.fields:
        cond = is_blank(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).isNull()
        aggs.append(F.count_if(cond).alias(f"_m_{f.name}"))
    counts = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_m_{f.name}").alias("missing"),
            round_half_even(
                F.try_divide(F.lit(100.0) * F.col(f"_m_{f.name}"), F.col("_rows").cast("double")), 2
            ).alias("missing_pct"),
        )
        for f in DISCHARGE_SCHEMA.fields
    ]
    return counts.select(F.inline(F.array(*structs)))


def facility_daily_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts and OK / BLOCKED per facility and UTC receipt day."""
    df = read_discharges(spark, data_dir).withColumn("received_day", utc_date("received_at"))
    counts = gate_counts(df, ["facility_id", "received_day"])
    return counts.withColumn("status", gate_status("missing_patient_id", "missing_label", "sentinel_bills"))


def validation_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-rule suite per facility of the facility table (no rows: 0, 0, success)."""
    df = read_discharges(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(fails(r)).alias(f"_f{i}") for i, r in enumerate(DISCHARGE_RULES)]
    counts = df.groupBy("facility_id").agg(*aggs)
    facilities = read_facilities(spark, data_dir).select("facility_id", "facility_name")
    per_site = facilities.join(counts, "facility_id", "left")
    return report_from_counts(per_site, DISCHARGE_RULES, ["facility_id", "facility_name"])
