"""Load feed files into one table, each discharge once, in any batches and any number of times.

Which files were taken is kept beside the table, so that a file counts once. A discharge is known by
its content: sending it again only raises its count, and an earlier sending that arrives later takes
over as its first one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.feeds import file_gate
from wardline.presets import FEED_COLUMNS
from wardline.sources.feed import drop_day, feed_layout, feed_text_records, feed_typed_records

_FIRST = ("drop_date", "file_name", "line_no")


@dataclass
class Loaded:
    """Loaded discharges, the files taken so far with their status, and records of blocked files."""

    discharges: DataFrame
    files: DataFrame
    quarantine: DataFrame


def _merged(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    merged = rows.groupBy("facility_id", *columns).agg(F.min(F.struct(*_FIRST)).alias("_first"), F.sum("times_sent").alias("times_sent"))
    return merged.select("facility_id", "_first.*", *columns, "times_sent")


def load_files(lines: DataFrame, earlier: Loaded | None = None, columns: Sequence[str] = FEED_COLUMNS) -> Loaded:
    """Gate every whole file in ``lines`` that was not taken before, and load those that pass.

    A file must be in ``lines`` as a whole.
    """
    if earlier:
        lines = lines.join(earlier.files, "file_name", "left_anti")
    text = feed_text_records(lines, columns)
    gate = file_gate(feed_layout(lines, columns), text).select("file_name", "status")
    records = feed_typed_records(text).join(gate, "file_name")
    passed = records.where("status = 'OK'").select(
        F.get(F.split("file_name", "/"), F.lit(1)).alias("facility_id"), drop_day().alias("drop_date"), "file_name", "line_no", *columns, F.lit(1).cast("long").alias("times_sent")
    )
    blocked = records.where("status = 'BLOCKED'").drop("status")
    if earlier:
        passed, gate, blocked = (old.unionByName(new) for old, new in ((earlier.discharges, passed), (earlier.files, gate), (earlier.quarantine, blocked)))
    return Loaded(_merged(passed, columns), gate, blocked)
