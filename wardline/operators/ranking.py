"""Exact ranks, running totals and seeded selections that never need one huge partition.

Spark's ``row_number().over(Window.orderBy(...))`` without ``partitionBy`` moves the whole
table into one task, and a window partitioned by a hot key does the same for that key.
The helpers here split the work instead:

* ``global_positions``: range-partitioned sort, a per-partition row count (one small row
  per partition), and broadcast running offsets.
* ``grouped_row_number``: numbers rows within a group in blocks of the ordering column,
  so a group holding a third of the table is spread over many tasks.
* ``seeded_quota_keys``: the key of the k-th row per group in a seeded hash order, found
  by counting hash-prefix buckets, then ranking only the rows of the one boundary bucket.
* ``cumulative_before``: for each row, the sum of a measure over rows ordered before it
  in its group, computed per quantile bucket plus broadcast bucket offsets.

All of them are exact; none depends on partitioning or on input row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.sources.storage import checkpoint

_ROW_INDEX_BITS = 33
_HASH_MASK = 0x7FFFFFFFFFFFFFFF
_BUCKET_SHIFT = 47  # 63-bit non-negative hash -> 65,536 prefix buckets


def global_positions(df: DataFrame, order_cols: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order_cols`` order (ties must already be broken)."""
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    # The ids depend on the physical partitioning of this one execution, so materialise it.
    ordered = checkpoint(ordered)
    part = F.shiftright(F.col("_mid"), _ROW_INDEX_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition: a size bound that does not grow with the data.
    joined = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_INDEX_BITS) - 1))
    return joined.withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("bigint")).drop(
        "_mid", "_part", "_offset"
    )


def grouped_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    name: str = "n",
    block_size: int = 1 << 16,
) -> DataFrame:
    """1-based row number within each group, ordered by an integral, unique ``order_col``.

    Rows are numbered inside blocks of ``block_size`` consecutive order values, and each
    block adds the row count of the group's earlier blocks. A window never holds more
    than one block, however large the group.
    """
    groups = list(group_cols)
    blk = F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint")
    # Spark would accept rows that lie by group alone, and leave a large group to one task.
    with_blk = df.withColumn("_blk", blk).repartition(*groups, "_blk")
    numbered = with_blk.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*groups, "_blk").orderBy(order_col))
    )
    counts = with_blk.groupBy(*groups, "_blk").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_rows").over(
                Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*groups, "_blk", "_off")
    joined = numbered.join(offsets, [*groups, "_blk"])
    return joined.withColumn(name, (F.col("_off") + F.col("_rn")).cast("int")).drop("_blk", "_rn", "_off")


def seeded_hash(seed: int, key: str, salt: str | None = None) -> Column:
    """Non-negative 63-bit hash of ``key`` under ``seed`` (and an optional salt that keeps
    different selections independent); stable across runs and layouts."""
    parts = [F.lit(seed)] + ([F.lit(salt)] if salt else []) + [F.col(key)]
    return F.xxhash64(*parts).bitwiseAND(F.lit(_HASH_MASK))


def seeded_quota_keys(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    tie_col: str,
    quotas: DataFrame,
) -> DataFrame:
    """Key of the k-th smallest ``(hash_col, tie_col)`` per group and quota.

    ``quotas`` has ``group_cols``, ``quota_id`` and ``k`` (k >= 1; a larger k than the
    group size gives no row). The result has ``group_cols``, ``quota_id``, ``_thr_hash``
    and ``_thr_tie``. Only counts per hash-prefix bucket and the rows of the boundary
    buckets are ever ranked.
    """
    groups = list(group_cols)
    bucket = F.shiftright(F.col(hash_col), _BUCKET_SHIFT)
    counts = df.groupBy(*groups, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    running = counts.withColumn(
        "_incl",
        F.sum("_rows").over(
            Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        ),
    ).withColumn("_excl", F.col("_incl") - F.col("_rows"))
    boundary = (
        running.join(quotas, groups)
        .filter((F.col("_excl") < F.col("k")) & (F.col("k") <= F.col("_incl")))
        .select(*groups, "quota_id", "_bucket", (F.col("k") - F.col("_excl")).alias("_need"))
    )
    # One row per group and quota: bounded by the (small) number of quotas.
    candidates = df.withColumn("_bucket", bucket).join(F.broadcast(boundary), [*groups, "_bucket"])
    ranked = candidates.withColumn(
        "_rn",
        F.row_number().over(Window.partitionBy(*groups, "quota_id").orderBy(hash_col, tie_col)),
    )
    return ranked.filter(F.col("_rn") == F.col("_need")).select(
        *groups, "quota_id", F.col(hash_col).alias("_thr_hash"), F.col(tie_col).alias("_thr_tie")
    )


def key_at_or_below(hash_col: str, tie_col: str, thr_hash: str = "_thr_hash", thr_tie: str = "_thr_tie") -> Column:
    """Lexicographic ``(hash, tie) <= (thr_hash, thr_tie)``; false when there is no threshold."""
    h, t = F.col(hash_col), F.col(tie_col)
    th, tt = F.col(thr_hash), F.col(thr_tie)
    return F.coalesce((h < th) | ((h == th) & (t <= tt)), F.lit(False))


def cumulative_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    measures: Sequence[str],
    buckets: int = 64,
) -> DataFrame:
    """Add ``<m>_before``: the sum of each measure over rows with a smaller ``order_col``.

    ``df`` should hold one row per distinct ``(group, order value)`` (aggregate first).
    Rows are split into ``buckets`` quantile ranges of the order value per group; each
    range is summed inside its own window and shifted by the totals of earlier ranges.
    """
    groups = list(group_cols)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*groups).agg(
        F.percentile_approx(F.col(order_col).cast("double"), fractions, 10000).alias("_bounds")
    )
    value = F.col(order_col).cast("double")
    bucketed = (
        df.join(bounds, groups, "left") if groups else df.crossJoin(bounds)
    ).withColumn("_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < value))).drop("_bounds")
    # Rows come by group from the join; a large group has to spread over its ranges.
    bucketed = bucketed.repartition(*groups, "_bucket")
    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(m).alias(f"_t_{m}") for m in measures])
    prior = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{m}").over(prior), F.lit(0)).alias(f"_o_{m}") for m in measures],
    )
    inner = Window.partitionBy(*groups, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.select(
        "*", *[F.coalesce(F.sum(m).over(inner), F.lit(0)).alias(f"_w_{m}") for m in measures]
    )
    joined = within.join(offsets, [*groups, "_bucket"])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{m}") + F.col(f"_w_{m}")).alias(f"{m}_before") for m in measures]
    )


def previous_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    day_col: str,
    tie_col: str,
    carry: Sequence[str],
    block_bits: int = 16,
) -> DataFrame:
    """Previous row per group in (day, tie) order, and the row's 1-based position.

    Adds ``previous`` (a struct of ``day_col``, ``tie_col`` and ``carry`` of the previous
    row, null for the first) and ``position``. Rows are cut into blocks of one day and
    2^block_bits consecutive tie values; ``lag`` runs inside a block, and the first row of a
    block takes the last row of the group's previous block. No window holds more than one
    block, so a group holding a third of the table is spread over many tasks.
    """
    groups = list(group_cols)
    fields = [day_col, tie_col, *carry]
    staged = df.withColumns(
        {"_bday": F.unix_date(F.col(day_col)), "_btie": F.shiftright(F.col(tie_col), block_bits)}
    )
    block = [*groups, "_bday", "_btie"]
    inner = Window.partitionBy(*block).orderBy(day_col, tie_col)
    within = staged.withColumn("_prev_in_block", F.lag(F.struct(*fields)).over(inner)).withColumn(
        "_rn", F.row_number().over(inner)
    )
    ends = staged.groupBy(*block).agg(
        F.max(F.struct(*fields)).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    across = Window.partitionBy(*groups).orderBy("_bday", "_btie")
    carried = ends.select(
        *block,
        F.lag("_last").over(across).alias("_prev_block_last"),
        F.coalesce(
            F.sum("_rows").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = within.join(carried, block)
    return joined.withColumns(
        {
            "previous": F.coalesce(F.col("_prev_in_block"), F.col("_prev_block_last")),
            "position": (F.col("_offset") + F.col("_rn")).cast("int"),
        }
    ).drop("_bday", "_btie", "_prev_in_block", "_rn", "_prev_block_last", "_offset")
