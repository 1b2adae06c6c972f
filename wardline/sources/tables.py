"""Typed readers for the discharge warehouse tables.

Every reader applies an explicit schema, so a file with a drifted schema fails loudly
instead of being silently re-inferred, and Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DISCHARGE_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("facility_id", StringType()),
        StructField("patient_id", StringType()),
        StructField("age", IntegerType()),
        StructField("department", StringType()),
        StructField("admit_date", DateType()),
        StructField("discharge_date", DateType()),
        StructField("length_of_stay", IntegerType()),
        StructField("discharge_disposition", StringType()),
        StructField("insurance_type", StringType()),
        StructField("prev_admissions_12m", IntegerType()),
        StructField("num_medications", IntegerType()),
        StructField("total_bill_usd", DoubleType()),
        StructField("readmission_30d", IntegerType()),
        StructField("received_at", TimestampType()),
        StructField("source_file", StringType()),
    ]
)
DISCHARGE_COLUMNS = tuple(f.name for f in DISCHARGE_SCHEMA.fields)

FEED_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

RISK_SCORE_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("model_version", StringType()),
        StructField("probability", DoubleType()),
        StructField("scored_at", TimestampType()),
    ]
)

FACILITY_SCHEMA = StructType(
    [
        StructField("facility_id", StringType()),
        StructField("facility_name", StringType()),
        StructField("region", StringType()),
        StructField("time_zone", StringType()),
        StructField("beds", IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DISCHARGE_SCHEMA).parquet(table_path(data_dir, "discharges"))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(table_path(data_dir, "feed_lines"))


def read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RISK_SCORE_SCHEMA).parquet(table_path(data_dir, "risk_scores"))


def read_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FACILITY_SCHEMA).parquet(table_path(data_dir, "facilities"))
