"""Shared building blocks of the discharge jobs: current rows, clean rows, default scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.alerts import add_notes
from wardline.operators.cleaning import clean_rows
from wardline.operators.scoring import apply_scorecard
from wardline.operators.versions import current_versions, latest_rows
from wardline.presets import DEFAULT_SCORECARD
from wardline.sources.csv import write_csv
from wardline.sources.storage import new_run_dir, publish, published_place, write_table
from wardline.sources.tables import DISCHARGE_COLUMNS, read_discharges

ALERT_COLUMNS = (
    "record_id",
    "patient_id",
    "age",
    "department",
    "risk_tier",
    "readmission_probability",
    "alert_priority",
    "intervention_note",
)


# What the scorecards, factor lists, notes and prompts read.
SCORE_COLUMNS = (
    "patient_id",
    "age",
    "department",
    "length_of_stay",
    "discharge_disposition",
    "prev_admissions_12m",
    "num_medications",
)
_CLEANING_COLUMNS = ("patient_id", "total_bill_usd", "readmission_30d")


def _feed(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """The feed with its keys and the named columns, or whole.

    A merged row is one value to the optimizer, so columns have to go before the merge. Rows that
    agree in record and receipt time are copies, so fewer columns choose the same version.
    """
    wanted = {"record_id", "received_at", *(columns or DISCHARGE_COLUMNS)}
    return read_discharges(spark, data_dir).select(*[c for c in DISCHARGE_COLUMNS if c in wanted])


def current_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current version of every discharge record, with versions and first receipt time."""
    return current_versions(_feed(spark, data_dir, columns))


def latest_current_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current version of every record, without the version statistics (one shuffle)."""
    return latest_rows(_feed(spark, data_dir, columns))


def clean_current_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current rows that pass cleaning, with the named columns (and those cleaning reads) or all."""
    return clean_rows(latest_current_rows(spark, data_dir, *columns, *(_CLEANING_COLUMNS if columns else ())))


def default_scored(clean: DataFrame) -> DataFrame:
    """Clean rows scored by the default scorecard, with tier and priority."""
    return apply_scorecard(clean, DEFAULT_SCORECARD)


def default_alerts(clean: DataFrame) -> DataFrame:
    """High-risk rows of the default scorecard with their coordinator notes."""
    scored = default_scored(clean).filter(F.col("risk_tier") == F.lit("High"))
    return add_notes(scored)


def publish_alerts(alerts: DataFrame, data_dir: str, name: str, output_dir: str | None = None) -> DataFrame:
    """Keep ``alerts`` as a table of this run and publish them as CSV with a header, in one place."""
    spark = alerts.sparkSession
    kept = write_table(alerts.select(*ALERT_COLUMNS), f"{new_run_dir(spark, name, output_dir)}/alerts")
    publish(spark, published_place(spark, data_dir, f"{name}_csv", output_dir), lambda folder: write_csv(kept, folder))
    return kept
