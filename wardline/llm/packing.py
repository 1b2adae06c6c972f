"""Pack documents into token sequences of fixed size, leaving as little room as possible.

How lengths combine depends only on how many pieces there are of each length, a table of at most
``capacity`` figures. The plan is made on that table: for each length, longest first, look up
whether one, two or three other lengths add up exactly to the gap, as far as pieces of these are
left, and use the combination as often as the pieces allow. What has no exact complement is filled
by the longest piece that fits, again and again. The plan lists, for each length, which of its
pieces go where; pieces are numbered inside their length by Spark and look up their place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.ranks import rank_in_group
from wardline.llm.token_files import crc32_of_ids
from wardline.llm.token_ids import append_id, encoder
from wardline.llm.words import text_slices
from wardline.sources.storage import new_run_dir, write_table


def _exact(gap: int, left: np.ndarray) -> list[int]:
    """One, two or three lengths that add up to ``gap``, the longest first, or nothing."""
    if left[gap]:
        return [gap]
    pair = _pair(gap, left)
    if pair:
        return pair
    some = (left[:gap] > 0).astype(np.int32)
    sums = np.convolve(some, some)[:gap]  # how many pairs add up to each length
    for longest in np.flatnonzero(some[1:] * sums[:0:-1])[::-1] + 1:
        left[longest] -= 1
        rest = _pair(gap - int(longest), left)
        left[longest] += 1
        if rest:
            return [int(longest), *rest]
    return []


def _pair(gap: int, left: np.ndarray) -> list[int]:
    half = gap // 2
    short = np.arange(1, half + 1)
    fits = (left[short] > 0) & (left[gap - short] > (short * 2 == gap))
    found = np.flatnonzero(fits)
    return [gap - int(short[found[0]]), int(short[found[0]])] if len(found) else []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each, covering ``counts`` exactly."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] += n
    plan = []
    while left.any():
        length = int(np.flatnonzero(left)[-1])
        chosen, gap = [length], capacity - length
        left[length] -= 1
        while gap:
            exact = _exact(gap, left)
            fits = exact or np.flatnonzero(left[: gap + 1])[-1:].tolist()
            if not fits:
                break
            for piece in fits:
                chosen.append(piece)
                left[piece] -= 1
                gap -= piece
        used = defaultdict(int)
        for piece in chosen:
            used[piece] += 1
        more = min(int(left[piece]) // n for piece, n in used.items())
        for piece, n in used.items():
            left[piece] -= more * n
        plan.append((chosen, more + 1))
    return plan


def places(plan: list[tuple[list[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: first piece number, first sequence and offset of each run of its pieces."""
    runs, taken, sequence = defaultdict(list), defaultdict(int), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(x, np.int64) for x in zip(*found, strict=True)) for length, found in runs.items()}


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each piece: its document, place in it, checksum, and its place in a sequence.

    A document is its ids followed by ``end_id``; only those longer than ``capacity`` are cut. A
    null or empty text is the end id alone. Rows with equal keys, repeated rows included, are
    packed one by one. An empty table gives an empty result. The pieces are written to the shared
    folder once, so that texts are encoded once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, offsets = append_id(*encoder(tokenizer).encode(rows["text"]), end_id)
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                cuts = np.append(offsets[row] + start, offsets[-1])
                columns = [number.astype(np.int32), start, np.diff(cuts), crc32_of_ids(ids, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [rows["key"].take(pa.array(row)), *map(pa.array, columns)], names=["key", "piece", "start", "length", "ids_crc32"]
                )

    spark = documents.sparkSession
    kind = documents.select(F.col(key)).schema[0].dataType.simpleString()
    pieces = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )
    pieces = write_table(pieces, new_run_dir(spark, "packing"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    where = places(plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                mine = np.flatnonzero(lengths == length)
                first, sequences, offsets = where[int(length)]
                run = np.searchsorted(first, ranks[mine], "right") - 1
                sequence[mine] = sequences[run] + ranks[mine] - first[run]
                offset[mine] = offsets[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:5], "sequence_id", "offset"]
            )

    ranked = rank_in_group(pieces, ["length"], ["key", "piece", "ids_crc32"])
    return ranked.select("key", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    ).withColumnRenamed("key", key)
