"""Jobs over the discharge table: versions, cleaning, scorecards, alerts and their reports.

Each job is a function of ``(spark, data_dir)`` that reads the tables in ``data_dir`` and
returns a DataFrame. Jobs that publish a result also take ``output_dir``; each has one place
beneath it (by default under the session's shared folder), which holds the latest edition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import morning_run_after, strip_ws, utc_date
from wardline.operators.alerts import add_notes, add_prompts, generate_notes, rule_based_writer_factory
from wardline.operators.cleaning import previous_day_rows, quarantine_rows
from wardline.operators.ranking import global_positions
from wardline.operators.scoring import apply_scorecard, department_weight
from wardline.operators.versions import merge_current
from wardline.plans.common import (
    ALERT_COLUMNS,
    SCORE_COLUMNS,
    clean_current_rows,
    current_rows,
    latest_current_rows,
    default_alerts,
    default_scored,
    publish_alerts,
)
from wardline.presets import (
    BUILD_FACTORS,
    BUILD_NOTE_TEMPLATE,
    BUILD_SCORECARD,
    DAILY_SCORECARD,
    DEFAULT_SCORECARD,
    DEPARTMENTS,
    MORNING_RUN_SECONDS_UTC,
)
from wardline.sources.storage import new_run_dir, publish, publish_table, published_place, read_published, write_table
from wardline.sources.tables import DISCHARGE_COLUMNS, read_discharges, read_facilities

CURRENT_COLUMNS = (*DISCHARGE_COLUMNS, "versions", "first_received_at")


# --------------------------------------------------------------------------- versions


def current_discharges(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the discharge feed into the published current table, keyed by record_id, and return it.

    A newer receipt wins, and merging what was merged before changes nothing. The versions seen so
    far are published with the table, as one edition.
    """
    place = published_place(spark, data_dir, "current_discharges", output_dir)
    earlier = [read_published(spark, f"{place}/{part}") for part in ("current", "ledger")]
    current, ledger = merge_current(*earlier, read_discharges(spark, data_dir))

    def write(folder: str) -> None:
        ledger.write.parquet(f"{folder}/ledger")
        current.select(*CURRENT_COLUMNS).write.parquet(f"{folder}/current")

    publish(spark, place, write)
    return spark.read.parquet(f"{place}/current")


# --------------------------------------------------------------------------- cleaning


def clean_discharges(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaned table in discharge order, written (replacing) and returned.

    position ranks by discharge_date (nulls last), then patient_id, then record_id.
    """
    clean = clean_current_rows(spark, data_dir)
    ranked = global_positions(
        clean,
        [
            F.col("discharge_date").asc_nulls_last(),
            F.col("patient_id").asc_nulls_last(),
            F.col("record_id").asc(),
        ],
    ).select("position", *DISCHARGE_COLUMNS)
    return publish_table(ranked, published_place(spark, data_dir, "clean_discharges", output_dir))


def first_clean_rows(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """The first rows of the cleaned table in discharge order (a top-k, not a full sort)."""
    order = [
        F.col("discharge_date").asc_nulls_last(),
        F.col("patient_id").asc_nulls_last(),
        F.col("record_id").asc(),
    ]
    head = clean_current_rows(spark, data_dir, "department", "discharge_date").orderBy(*order).limit(limit)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        "record_id",
        "patient_id",
        "department",
        "discharge_date",
    )


def quarantine_rejects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current rows that cleaning drops, with every reason, written to a quarantine table."""
    rejects = quarantine_rows(latest_current_rows(spark, data_dir, "facility_id", "patient_id", "readmission_30d", "total_bill_usd")).select(
        "record_id", "facility_id", "received_at", "reasons"
    )
    run = new_run_dir(spark, "quarantine_rejects", output_dir)
    return write_table(rejects, f"{run}/quarantine")


def previous_day_slice(spark: SparkSession, data_dir: str, run_date: str = "2026-03-16") -> DataFrame:
    """Current records discharged on the day before ``run_date``."""
    return previous_day_rows(latest_current_rows(spark, data_dir, "facility_id", "patient_id", "department", "discharge_date"), run_date).select(
        "record_id", "facility_id", "patient_id", "department", "discharge_date", "received_at"
    )


# --------------------------------------------------------------------------- default scorecard


def scored_discharges(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every clean current record scored by the default scorecard; written and returned."""
    scored = default_scored(clean_current_rows(spark, data_dir, *SCORE_COLUMNS)).select(
        "record_id", "patient_id", "department", "readmission_probability", "risk_tier", "alert_priority"
    )
    return publish_table(scored, published_place(spark, data_dir, "scored_discharges", output_dir))


def high_risk_alerts_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship alert rows, not yet written anywhere."""
    return default_alerts(clean_current_rows(spark, data_dir, *SCORE_COLUMNS)).select(*ALERT_COLUMNS)


def high_risk_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flagship: High-risk clean current discharges with priority and coordinator note.

    One scan of the feed, one shuffle (the version merge), then a fused projection. The alerts are
    kept as a table of this run and published as CSV with a header.
    """
    return publish_alerts(high_risk_alerts_frame(spark, data_dir), data_dir, "high_risk_alerts", output_dir)


def intervention_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors and coordinator note of every High-risk clean record."""
    scored = default_scored(clean_current_rows(spark, data_dir, *SCORE_COLUMNS)).filter(F.col("risk_tier") == "High")
    return add_notes(scored, keep_factors=True).select("record_id", "factor_1", "factor_2", "intervention_note")


def note_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One note-writing prompt per High-risk clean record."""
    high = default_scored(clean_current_rows(spark, data_dir, *SCORE_COLUMNS)).filter(F.col("risk_tier") == "High")
    return add_prompts(high).select("record_id", "instruction", "fields", "prompt")


def generate_notes_job(spark: SparkSession, data_dir: str, writer_factory=None, output_dir: str | None = None) -> DataFrame:
    """Write a note for each High-risk record with a note writer; replies are stored once.

    Without a ``writer_factory`` the offline rule-based writer is used, so no patient data
    leaves the cluster unless the caller supplies a model client.
    """
    high = default_scored(clean_current_rows(spark, data_dir, *SCORE_COLUMNS)).filter(F.col("risk_tier") == "High")
    prompts = add_prompts(high)
    notes = generate_notes(prompts, writer_factory or rule_based_writer_factory())
    run = new_run_dir(spark, "generate_notes", output_dir)
    return write_table(notes, f"{run}/notes")


def alerts_by_facility_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship alerts counted per facility, discharge day and priority."""
    alerts = default_alerts(clean_current_rows(spark, data_dir, *SCORE_COLUMNS, "facility_id", "discharge_date"))
    return alerts.groupBy("facility_id", "discharge_date", "alert_priority").agg(
        F.count(F.lit(1)).alias("alerts")
    )


def repeat_alert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients (trimmed, upper-cased id) with two or more High-risk alerts."""
    alerts = default_alerts(clean_current_rows(spark, data_dir, *SCORE_COLUMNS))
    per_patient = alerts.groupBy(F.upper(strip_ws("patient_id")).alias("patient_key")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("alert_priority") == "URGENT").alias("urgent_alerts"),
        F.max("readmission_probability").alias("max_probability"),
    )
    return per_patient.filter(F.col("alerts") >= 2)


def urgent_worklist(spark: SparkSession, data_dir: str, per_facility: int = 10) -> DataFrame:
    """Top URGENT alerts per facility by probability (then record_id), with the site name.

    The ``row_number() <= k`` filter lets Spark keep only the top rows of each facility
    inside every task before the shuffle, so a busy facility does not move all its rows.
    """
    alerts = default_alerts(clean_current_rows(spark, data_dir, *SCORE_COLUMNS, "facility_id")).filter(F.col("alert_priority") == "URGENT")
    w = Window.partitionBy("facility_id").orderBy(F.col("readmission_probability").desc(), F.col("record_id"))
    top = alerts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_facility)
    facilities = read_facilities(spark, data_dir).select("facility_id", "facility_name")
    return top.join(facilities, "facility_id", "left").select(
        "facility_id",
        "facility_name",
        F.col("rank").cast("int").alias("rank"),
        "record_id",
        "patient_id",
        "readmission_probability",
    )


def readmission_rate_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed readmission rate per facility and department over current labelled rows."""
    cur = latest_current_rows(spark, data_dir, "facility_id", "department", "readmission_30d").filter(
        F.col("readmission_30d").isin(0, 1) & F.col("department").isin(list(DEPARTMENTS))
    )
    rates = cur.groupBy("facility_id", "department").agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.count_if(F.col("readmission_30d") == 1).alias("readmitted"),
    )
    facilities = read_facilities(spark, data_dir).select("facility_id", "region")
    return rates.join(facilities, "facility_id", "left").select(
        "facility_id",
        "region",
        "department",
        "labelled_rows",
        "readmitted",
        (F.col("readmitted") / F.col("labelled_rows")).alias("rate"),
    )


# --------------------------------------------------------------------------- other presets


def department_weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department weight of each current record under the three scorecard presets."""
    cur = latest_current_rows(spark, data_dir, "department")
    return cur.select(
        "record_id",
        "department",
        department_weight(DEFAULT_SCORECARD).cast("double").alias("weight_default"),
        department_weight(BUILD_SCORECARD).cast("double").alias("weight_build"),
        department_weight(DAILY_SCORECARD).cast("double").alias("weight_daily"),
    )


def scorecard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records scored by the daily-workflow scorecard."""
    scored = apply_scorecard(latest_current_rows(spark, data_dir, *SCORE_COLUMNS), DAILY_SCORECARD, probability_col="probability")
    return scored.select("record_id", "probability", "risk_tier", "alert_priority")


def daily_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discharge day, High / Medium / Low rows and URGENT alerts under the daily scorecard."""
    scored = apply_scorecard(latest_current_rows(spark, data_dir, *SCORE_COLUMNS, "discharge_date"), DAILY_SCORECARD, probability_col="probability")
    tier = F.col("risk_tier")
    return (
        scored.filter(F.col("discharge_date").isNotNull())
        .groupBy("discharge_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(tier == "High").alias("high"),
            F.count_if(tier == "Medium").alias("medium"),
            F.count_if(tier == "Low").alias("low"),
            F.count_if(F.col("alert_priority") == "URGENT").alias("urgent"),
        )
    )


def late_record_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk records (daily scorecard) first received after their day's morning run."""
    scored = apply_scorecard(current_rows(spark, data_dir, *SCORE_COLUMNS, "facility_id", "discharge_date"), DAILY_SCORECARD, probability_col="probability")
    run_at = morning_run_after("discharge_date", MORNING_RUN_SECONDS_UTC)
    late = scored.filter(
        F.col("discharge_date").isNotNull()
        & (F.col("first_received_at") > run_at)
        & (F.col("risk_tier") == "High")
    )
    return late.select(
        "record_id",
        "facility_id",
        "discharge_date",
        "first_received_at",
        (F.datediff(utc_date("first_received_at"), F.col("discharge_date")) - F.lit(1)).cast("int").alias("days_late"),
        "alert_priority",
    )


def scorecard_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records scored by the build preset (linear in prior admissions)."""
    scored = apply_scorecard(
        clean_current_rows(spark, data_dir, *SCORE_COLUMNS), BUILD_SCORECARD, probability_col="probability", priority_col=None
    )
    return scored.select("record_id", "probability", "risk_tier")


def build_preset_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts under the build preset, with its own factors and note wording."""
    scored = apply_scorecard(clean_current_rows(spark, data_dir, *SCORE_COLUMNS), BUILD_SCORECARD)
    high = scored.filter(F.col("risk_tier") == "High")
    noted = add_notes(high, factors=BUILD_FACTORS, template=BUILD_NOTE_TEMPLATE)
    return noted.select(*ALERT_COLUMNS)
