"""Jobs that follow patients across facilities."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import strip_ws
from wardline.operators import episodes
from wardline.operators.cleaning import clean_condition, clean_rows, reject_reasons
from wardline.operators.scoring import apply_scorecard
from wardline.plans.common import SCORE_COLUMNS, default_alerts, latest_current_rows
from wardline.presets import DEFAULT_SCORECARD, DEPARTMENTS
from wardline.sources.storage import new_run_dir, publish_table, published_place, write_table
from wardline.sources.tables import DISCHARGE_COLUMNS, read_discharges

_STAY = ("patient_id", "facility_id", "admit_date", "discharge_date")
OBSERVED_DAYS = 30


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's stays merged into episodes, so that a transfer is no return."""
    found = episodes.care_episodes(episodes.admission_days(latest_current_rows(spark, data_dir, *_STAY)))
    return found.drop("next_start")


def recover_missing_outcomes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """What the patient's later admissions say about records without an outcome.

    The clean table that includes these records is published as ``clean_with_outcomes``.
    """
    current = write_table(latest_current_rows(spark, data_dir), f"{new_run_dir(spark, 'recover_missing_outcomes', output_dir)}/current")
    days = episodes.admission_days(current)
    unknown = episodes.with_episode(
        current.where("readmission_30d is null").select("record_id", *_STAY), days, episodes.care_episodes(days), "end_date", "next_start", "returned_30d"
    )
    seen_until = read_discharges(spark, data_dir).agg(F.max("admit_date").alias("seen_until"))
    basis = (
        F.when(F.col("end_date").isNull(), "not traceable")
        .when(F.col("returned_30d"), "returned")
        .when(F.date_add("end_date", OBSERVED_DAYS) <= F.col("seen_until"), "no return")
        .otherwise("too early")
    )
    outcomes = unknown.crossJoin(seen_until).withColumn("basis", basis).select(  # one row
        "record_id",
        F.when(F.col("basis") == "returned", 1).when(F.col("basis") == "no return", 0).alias("outcome"),
        "basis",
        F.when(F.col("basis") == "returned", F.col("next_start")).alias("returned_on"),
    )
    outcomes = write_table(outcomes, f"{new_run_dir(spark, 'recover_missing_outcomes', output_dir)}/outcomes")
    filled = current.join(outcomes.select("record_id", "outcome"), "record_id", "left").withColumn("readmission_30d", F.coalesce("readmission_30d", "outcome"))
    publish_table(clean_rows(filled).select(*DISCHARGE_COLUMNS), published_place(spark, data_dir, "clean_with_outcomes", output_dir))
    return outcomes


def cross_facility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that appear or become URGENT once admissions at other facilities count."""
    current = latest_current_rows(spark, data_dir, *SCORE_COLUMNS, *_STAY, "total_bill_usd", "readmission_30d")
    days = episodes.admission_days(current)
    year = Window.partitionBy("patient_key").orderBy(F.unix_date("start_date")).rangeBetween(-365, -1)
    counted = episodes.care_episodes(days).withColumn("network_admissions", F.count("*").over(year).cast("int"))
    known = episodes.with_episode(clean_rows(current), days, counted, "network_admissions").withColumn(
        "network_admissions", F.coalesce("network_admissions", F.lit(0))
    )
    reported = apply_scorecard(known, DEFAULT_SCORECARD).select(
        "*", F.col("risk_tier").alias("reported_tier"), F.col("alert_priority").alias("reported_priority"), F.col("prev_admissions_12m").alias("reported_admissions")
    )
    rescored = default_alerts(
        reported.withColumn("prev_admissions_12m", F.greatest(F.coalesce("prev_admissions_12m", F.lit(0)), F.col("network_admissions")))
    )
    change = F.when(F.col("reported_tier") != "High", "new").when(
        (F.col("reported_priority") == "STANDARD") & (F.col("alert_priority") == "URGENT"), "raised"
    )
    return rescored.withColumn("change", change).where("change is not null").select(
        "record_id", "facility_id", "patient_id", "reported_admissions", "network_admissions", "change", "readmission_probability", "alert_priority", "intervention_note"
    )


def hidden_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk records that a data defect keeps off the alert list, with their defects."""
    current = latest_current_rows(spark, data_dir, *SCORE_COLUMNS, "facility_id", "total_bill_usd", "readmission_30d")
    exact = F.coalesce(F.col("department").isin(list(DEPARTMENTS)), F.lit(False))
    read = F.translate(strip_ws("department"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    named = F.coalesce(*(F.when(read == name.lower(), name) for name in DEPARTMENTS))
    defects = F.concat(reject_reasons(), F.when(exact, F.array().cast("array<string>")).otherwise(F.array(F.lit("unrecognised_department"))))
    lowest = min((w for _, w in DEFAULT_SCORECARD.department_weights), key=float)
    lenient = replace(DEFAULT_SCORECARD, unknown_department=lowest)
    hidden = current.where(~(clean_condition() & exact)).withColumn("defects", defects).withColumn("department", named)
    return apply_scorecard(hidden, lenient).where("risk_tier = 'High'").select(
        "record_id", "facility_id", "patient_id", "readmission_probability", "alert_priority", "defects"
    )
