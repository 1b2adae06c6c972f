"""Positions of rows inside groups of any size, without one task holding a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rank_in_group(
    rows: DataFrame, group: list[str], order: list[str], name: str = "rank", details: DataFrame | None = None
) -> DataFrame:
    """Add ``name``: each row's position in its group, gapless from 0 and the same on every run.

    A group is cut into blocks by a hash of ``order``; rows are numbered inside their block, and
    the block's start comes from the row counts of the blocks before it. ``group`` columns must
    not be null. ``details`` has one row for each group; its other columns are added as well.
    """
    blocks = 4 * shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    inside = Window.partitionBy(*group, "_block").orderBy(*order)
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*group, "_block")
        .count()
        .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
        .drop("count")
    )
    if details is not None:
        starts = starts.join(details, group)
    return (
        rows.withColumn(name, F.row_number().over(inside) - F.lit(1))
        .join(starts, [*group, "_block"])
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_block", "_start")
    )
