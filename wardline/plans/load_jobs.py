"""Jobs that load landed feed files and tell the data team about those that fail."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import strip_ws
from wardline.operators.feeds import file_gate
from wardline.operators.loads import Loaded, load_files
from wardline.presets import NOTICE_FALLBACK, NOTICE_REQUEST
from wardline.sources.feed import feed_layout, feed_text_records
from wardline.sources.storage import new_run_dir, publish, published_place, read_published, write_table
from wardline.sources.tables import read_feed_lines

_PARTS = ("discharges", "files", "quarantine")


def load_lines(lines: DataFrame, place: str) -> DataFrame:
    """Load the files in ``lines`` into the table at ``place`` and return the table.

    ``place`` holds the discharges, the files taken so far and the quarantine, as one edition.
    """
    spark = lines.sparkSession
    parts = [read_published(spark, f"{place}/{part}") for part in _PARTS]
    loaded = load_files(lines, None if None in parts else Loaded(*parts))

    def write(folder: str) -> None:
        for part in _PARTS:
            getattr(loaded, part).write.parquet(f"{folder}/{part}")

    publish(spark, place, write)
    return spark.read.parquet(f"{place}/discharges")


def load_feed_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All discharges of feed files that pass the gate, each once, with its first sending."""
    return load_lines(read_feed_lines(spark, data_dir), published_place(spark, data_dir, "feed_loads", output_dir))


Client = Callable[[DataFrame], DataFrame]


def data_team_notices(spark: SparkSession, data_dir: str, client: Client, output_dir: str | None = None) -> DataFrame:
    """One notice for each feed file that fails the gate, written by a chat model if its reply is usable.

    ``client`` gets one row for each failing file (``request`` and the gate's columns) and adds the
    model's ``reply``, a JSON text. What it returns is written once, so that no request is repeated when the
    notices are read.
    """
    lines = read_feed_lines(spark, data_dir)
    failing = file_gate(feed_layout(lines), feed_text_records(lines)).where("status <> 'OK'")
    run = new_run_dir(spark, "data_team_notices", output_dir)
    requests = write_table(
        failing.withColumn("request", F.format_string(NOTICE_REQUEST, "missing_patient_ids", "missing_readmission", "sentinel_bills")), f"{run}/requests"
    )
    replies = write_table(client(requests).select("file_name", "status", "request", "reply"), f"{run}/replies")
    said = strip_ws(F.try_variant_get(F.try_parse_json("reply"), "$.choices[0].message.content", "string"))
    usable = F.coalesce(said != "", F.lit(False))
    return replies.select("file_name", "status", "request", F.when(usable, said).otherwise(NOTICE_FALLBACK).alias("notice"), usable.alias("from_model"))
