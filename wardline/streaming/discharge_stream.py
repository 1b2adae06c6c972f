"""Live discharge jobs: the High-risk alert table and per-facility daily gate counts.

Both read the discharge feed as a Parquet file stream and keep their running state in
Structured Streaming's state store (checkpointed), emitting only the keys a micro-batch
changed (``update`` mode):

* alerts: state is the latest version of each record (``max`` of the row struct by
  ``received_at``, so an older version arriving late never wins). Each changed record is
  re-scored; its alert row, or a tombstone when it is no longer High, is appended to an
  alert log keyed by record_id. The live table is the newest log entry per record that
  is not a tombstone: an upsert with deletes, without rewriting the table per batch.
* gate counts: state is the running row and defect counts per (facility, receipt day);
  each batch logs the updated totals, and the live table is the newest total per group.

Log folders are written per batch attempt and read once per batch id, so a replayed
batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import utc_date
from wardline.operators.alerts import add_notes
from wardline.operators.cleaning import clean_condition, missing_id, missing_label, sentinel_bill
from wardline.operators.quality import gate_status
from wardline.operators.scoring import apply_scorecard
from wardline.operators.versions import latest_rows
from wardline.plans.common import ALERT_COLUMNS
from wardline.presets import DEFAULT_SCORECARD
from wardline.sources.tables import DISCHARGE_COLUMNS, DISCHARGE_SCHEMA
from wardline.streaming.state import read_batches, write_batch


def _discharge_stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(DISCHARGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _run(stream_writer, state_dir: str) -> None:
    query = (
        stream_writer.option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def alert_log_rows(latest: DataFrame) -> DataFrame:
    """Alert rows for changed records: ``is_alert`` false marks a record to delete."""
    clean = latest.filter(clean_condition())
    scored = add_notes(apply_scorecard(clean, DEFAULT_SCORECARD))
    alerts = scored.select("received_at", *ALERT_COLUMNS, (F.col("risk_tier") == "High").alias("is_alert"))
    dropped = latest.filter(~clean_condition()).select("record_id", "received_at")
    tombstones = dropped.select(
        "received_at",
        *[F.col(c) if c == "record_id" else F.lit(None).alias(c) for c in ALERT_COLUMNS],
        F.lit(False).alias("is_alert"),
    )
    return alerts.unionByName(tombstones, allowMissingColumns=False)


def current_alerts(log: DataFrame) -> DataFrame:
    newest = latest_rows(log.drop("batch_id"), "record_id", "received_at")
    return newest.filter("is_alert").select(*ALERT_COLUMNS)


def run_streaming_alerts(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Bring the alert table up to date with every discharge file landed so far."""
    log_dir = f"{state_dir.rstrip('/')}/alert_log"
    others = [c for c in DISCHARGE_COLUMNS if c not in ("record_id", "received_at")]
    latest = (
        _discharge_stream(spark, source_dir, files_per_batch)
        .groupBy("record_id")
        .agg(F.max(F.struct("received_at", *others)).alias("_v"))
        .select("record_id", "_v.*")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(alert_log_rows(batch.select(*DISCHARGE_COLUMNS)), log_dir, batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(process), state_dir)
    empty = alert_log_rows(spark.createDataFrame([], DISCHARGE_SCHEMA))
    return current_alerts(read_batches(spark, log_dir, empty.schema))


def run_streaming_gate_counts(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Bring the per-facility daily gate counts up to date with every landed file."""
    log_dir = f"{state_dir.rstrip('/')}/gate_log"
    counts = (
        _discharge_stream(spark, source_dir, files_per_batch)
        .withColumn("received_day", utc_date("received_at"))
        .groupBy("facility_id", "received_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(missing_id()).alias("missing_patient_id"),
            F.count_if(missing_label()).alias("missing_label"),
            F.count_if(sentinel_bill()).alias("sentinel_bills"),
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_dir, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(process), state_dir)
    schema = spark.createDataFrame(
        [], "facility_id string, received_day date, rows bigint, missing_patient_id bigint, "
        "missing_label bigint, sentinel_bills bigint"
    ).schema
    log = read_batches(spark, log_dir, schema)
    newest = latest_rows(log, ["facility_id", "received_day"], "batch_id").drop("batch_id")
    return newest.withColumn("status", gate_status("missing_patient_id", "missing_label", "sentinel_bills"))
