"""Cleaning: which current rows are fit to score, which are quarantined and why.

A row is clean when its patient id is present (not null, not blank), its label is not
null and its bill is not the placeholder. A null bill stays: it is unknown, not wrong.
All checks are one fused ``filter``; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import is_blank
from wardline.presets import SENTINEL_BILL


def missing_id(col: str = "patient_id") -> Column:
    return is_blank(col)


def missing_label(col: str = "readmission_30d") -> Column:
    return F.col(col).isNull()


def sentinel_bill(col: str = "total_bill_usd", sentinel: float = SENTINEL_BILL) -> Column:
    """True only for the placeholder; a null bill is not a placeholder."""
    return F.coalesce(F.col(col) == F.lit(float(sentinel)), F.lit(False))


def clean_condition(
    id_col: str = "patient_id", label_col: str = "readmission_30d", bill_col: str = "total_bill_usd"
) -> Column:
    return ~missing_id(id_col) & ~missing_label(label_col) & ~sentinel_bill(bill_col)


def clean_rows(df: DataFrame) -> DataFrame:
    """Drop rows missing an id or a label and rows with the placeholder bill."""
    return df.filter(clean_condition())


def reject_reasons() -> Column:
    """Every reason a row fails cleaning, in a fixed order (empty for a clean row)."""
    return F.array_compact(
        F.array(
            F.when(missing_id(), F.lit("missing_patient_id")),
            F.when(missing_label(), F.lit("missing_label")),
            F.when(sentinel_bill(), F.lit("sentinel_bill")),
        )
    )


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Rows cleaning drops, with a ``reasons`` array that is never empty."""
    return df.withColumn("reasons", reject_reasons()).filter(F.size("reasons") > 0)


def previous_day_rows(df: DataFrame, run_date: str, date_col: str = "discharge_date") -> DataFrame:
    """Rows whose date is the day before ``run_date`` (``yyyy-MM-dd``); null dates never match."""
    return df.filter(F.col(date_col) == F.date_sub(F.to_date(F.lit(run_date)), 1))


def fill_feed_defaults(df: DataFrame) -> DataFrame:
    """The daily workflow's defaults: id ``UNKNOWN``, department ``Unknown``, numbers 0.

    Idempotent: filling twice changes nothing.
    """
    return df.withColumns(
        {
            "patient_id": F.coalesce(F.col("patient_id"), F.lit("UNKNOWN")),
            "department": F.coalesce(F.col("department"), F.lit("Unknown")),
            "age": F.coalesce(F.col("age"), F.lit(0)),
            "length_of_stay": F.coalesce(F.col("length_of_stay"), F.lit(0)),
            "prev_admissions_12m": F.coalesce(F.col("prev_admissions_12m"), F.lit(0)),
            "num_medications": F.coalesce(F.col("num_medications"), F.lit(0)),
        }
    )
