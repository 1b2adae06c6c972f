"""Profiling jobs over all stored discharge rows (repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.profiling import (
    approximate_profile,
    column_profile,
    correlations,
    grouped_approx_quantiles,
    histogram,
    missing_patterns,
    numeric_summary,
    overview,
    top_values,
)
from wardline.presets import CATEGORICAL_PROFILE_COLUMNS, NUMERIC_PROFILE_COLUMNS, SENTINEL_BILL
from wardline.sources.tables import read_discharges


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview(read_discharges(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_discharges(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_summary(read_discharges(spark, data_dir), NUMERIC_PROFILE_COLUMNS)


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_values(read_discharges(spark, data_dir), CATEGORICAL_PROFILE_COLUMNS, k=10)


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(read_discharges(spark, data_dir), NUMERIC_PROFILE_COLUMNS, bins=10)


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations(read_discharges(spark, data_dir), NUMERIC_PROFILE_COLUMNS)


def profile_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_patterns(read_discharges(spark, data_dir))


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap column profile: exact nulls, estimated distinct counts and medians."""
    return approximate_profile(read_discharges(spark, data_dir))


def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate bill quantiles per facility, placeholders left out."""
    bills = read_discharges(spark, data_dir).filter(
        F.col("total_bill_usd").isNotNull() & (F.col("total_bill_usd") != F.lit(float(SENTINEL_BILL)))
    )
    q = grouped_approx_quantiles(bills, "facility_id", "total_bill_usd", [0.5, 0.9, 0.99])
    return q.select(
        "facility_id",
        F.col("_n").cast("bigint").alias("bills"),
        F.col("q0").alias("p50"),
        F.col("q1").alias("p90"),
        F.col("q2").alias("p99"),
    )
