"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. A key belongs to the cell of its hash and to the first virtual
node at or after that cell; if that node's shard is full, the key continues clockwise to the next
shard with room. Loads are bounded by row count, tightly: the bounds add up to the number of rows,
so shard sizes differ by one row at most.

Only the row count of each cell, a fixed number of figures, reaches the driver. Rows are numbered
inside their cell, and each cell's row ranges say where they go.
"""

from __future__ import annotations

import bisect
import hashlib
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14
VIRTUAL_NODES = 256


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A new shard leaves all others in place."""
    nodes = []
    for shard in range(shards):
        for k in range(virtual_nodes):
            digest = hashlib.sha256(f"{shard}/{k}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8]), shard))
    return [(place >> (64 - CELL_BITS), shard) for place, shard in sorted(nodes)]


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[dict]:
    """Row ranges of each cell with their shard and first slot, every shard filled to its bound."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    nodes = ring(shards, virtual_nodes)
    cells = [c for c, _ in nodes]
    placed = []
    for cell in sorted(counts):
        node, first, last = bisect.bisect_left(cells, cell), 0, counts[cell]
        while first < last:
            shard = nodes[node % len(nodes)][1]
            taken = min(last - first, room[shard] - used[shard])
            if taken:
                placed.append({"cell": cell, "first": first, "last": first + taken, "shard": shard, "base": used[shard] - first})
                used[shard] += taken
                first += taken
            node += 1
    return placed


def shard_rows(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    Rows with equal keys, null included, share a ring position and are told apart only by their
    order there. An empty table gives an empty result. Other columns are kept; columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    cell: Column = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - CELL_BITS).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(cell.alias("cell")).count().collect()}  # at most 2**CELL_BITS
    plan = json.dumps(place_cells(counts, shards, virtual_nodes))
    kind = "array<struct<cell:int,first:bigint,last:bigint,shard:int,base:bigint>>"
    ranges = spark.range(1).select(F.inline(F.from_json(F.lit(plan), kind))).toDF("_cell", "_first", "_last", "shard", "_base")
    inside = Window.partitionBy("_cell").orderBy(F.xxhash64(F.col(key)), F.col(key))
    numbered = rows.withColumn("_cell", cell).withColumn("_row", F.row_number().over(inside) - F.lit(1))
    return (
        numbered.join(F.broadcast(ranges), "_cell")  # at most one row for each cell and shard
        .where((F.col("_row") >= F.col("_first")) & (F.col("_row") < F.col("_last")))
        .withColumn("slot", F.col("_base") + F.col("_row"))
        .drop("_cell", "_row", "_first", "_last", "_base")
    )
