"""Token ids in Parquet: one list for each document, small row groups, page indexes.

Documents are dealt by ranges of their key and sorted, so that files, row groups and pages follow
the key: a reader that wants some documents skips the other pages by the index, and one that wants
the key or the counts never touches the ids. Repeated ids are dictionary-encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.ranks import shuffle_partitions
from wardline.llm.token_ids import append_id, encoder
from wardline.llm.words import text_slices

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
COLUMNS = ["key", "part", "part_start", "n_tokens", "ids"]


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write ``key``, ``n_tokens`` and ``ids`` to a new folder, in ascending key order.

    ``part`` and ``part_start`` place a document in the whole: how many ids precede it in its range
    of keys. A null or empty text has the end id alone. Rows with equal keys follow each other in
    the order of their texts, and null keys come first. Other columns are not written. An empty
    table gives an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, offsets = append_id(*encoder(tokenizer).encode(rows["text"]), end_id)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                starts, counts = pa.array(start + offsets[:-1]), pa.array(np.diff(offsets))
                parts = pa.array(np.full(len(rows), part, np.int32))
                yield pa.RecordBatch.from_arrays([rows["key"], parts, starts, counts, lists], names=COLUMNS)
                start += int(offsets[-1])

    kind = documents.select(F.col(key)).schema[0].dataType.simpleString()
    (
        documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .repartitionByRange(shuffle_partitions(documents.sparkSession), "key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(encode, f"key {kind}, part int, part_start bigint, n_tokens bigint, ids array<int>")
        .write.option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document."""
    table = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = (
        table.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    return table.join(F.broadcast(parts), "part").select(
        "key", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def crc32_of_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """CRC-32 of each run of ids as little-endian unsigned 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    ends = (np.asarray(offsets, np.int64) * 4).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
