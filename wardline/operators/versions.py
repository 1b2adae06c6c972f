"""Record versioning: merge re-sent and corrected feed rows into one current row per key.

A feed re-sends records (exact copies) and sends corrections later (same key, later
``received_at``). The current table keeps, per key, the row with the latest receipt
time, plus how many distinct versions arrived and when the first one did.

Plan shape: the wide rows are shuffled once, by key, after a map-side partial
``max(struct(received_at, ...))`` that already collapses copies of a hot key inside each
input partition. Version counts come from a narrow ``(key, received_at)`` ledger (two
small shuffles). Both sides come out hash-partitioned on the key, so joining them adds no
further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_ledger(df: DataFrame, key: str = "record_id", version_col: str = "received_at") -> DataFrame:
    """Distinct ``(key, version)`` pairs seen so far: the state that makes merges idempotent."""
    return df.select(key, version_col).distinct()


def latest_rows(
    df: DataFrame, key: str | list[str] = "record_id", version_col: str = "received_at"
) -> DataFrame:
    """Per key, the row with the greatest ``version_col`` (all columns, original order).

    Ties between rows equal in key and version are copies; taking the maximum of the
    whole struct keeps the choice deterministic even if they were not.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in (*keys, version_col)]
    latest = df.groupBy(*keys).agg(F.max(F.struct(version_col, *others)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [version_col, *others]]).select(
        *df.columns
    )


def version_stats(
    ledger: DataFrame, key: str = "record_id", version_col: str = "received_at"
) -> DataFrame:
    return ledger.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(version_col).alias("first_received_at"),
    )


def current_versions(df: DataFrame, key: str = "record_id", version_col: str = "received_at") -> DataFrame:
    """One current row per key with ``versions`` and ``first_received_at`` appended."""
    stats = version_stats(version_ledger(df, key, version_col), key, version_col)
    return latest_rows(df, key, version_col).join(stats, key, "inner")


def merge_current(
    current: DataFrame | None,
    ledger: DataFrame | None,
    batch: DataFrame,
    key: str = "record_id",
    version_col: str = "received_at",
) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of feed rows into a current table; returns ``(current, ledger)``.

    ``current`` holds the feed columns plus ``versions`` and ``first_received_at``;
    ``ledger`` holds every ``(key, version)`` pair merged so far. The newer version wins,
    and merging a batch that was already merged changes nothing, because the ledger is a
    set. Merging batches in any order or split gives the table ``current_versions``
    would give over their union.

    Only records the batch touches are re-aggregated: the current table is joined once
    with the batch's keys, untouched rows pass through unchanged.
    """
    feed_cols = list(batch.columns)
    batch_ledger = version_ledger(batch, key, version_col)
    new_ledger = batch_ledger if ledger is None else ledger.select(key, version_col).unionByName(batch_ledger).distinct()
    if current is None:
        merged = latest_rows(batch, key, version_col).join(version_stats(batch_ledger, key, version_col), key, "inner")
        return merged, new_ledger
    touched_keys = batch_ledger.select(key).distinct().withColumn("_touched", F.lit(True))
    flagged = current.join(touched_keys, key, "left")
    untouched = flagged.filter(F.col("_touched").isNull()).drop("_touched")
    touched_rows = flagged.filter(F.col("_touched")).select(*feed_cols).unionByName(batch.select(*feed_cols))
    touched_ledger = new_ledger.join(touched_keys.select(key), key, "left_semi")
    refreshed = latest_rows(touched_rows, key, version_col).join(
        version_stats(touched_ledger, key, version_col), key, "inner"
    )
    return untouched.select(*refreshed.columns).unionByName(refreshed), new_ledger
