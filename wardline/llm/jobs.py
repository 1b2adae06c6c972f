"""The corpus jobs over a data folder's tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import exact_copies, language_model, mixing, near_copies, packing, quality, repeated_passages, sharding, token_files, url_rules
from wardline.sources.storage import new_run_dir
from wardline.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of at most 2048 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), _tokenizer()).withColumnRenamed("key", "doc_id")


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards whose row counts differ by one at most."""
    sizes = _documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
    )
    return sharding.shard_rows(sizes, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix_sources(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and describe each document as read back from them."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            sums = token_files.crc32_of_ids(ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, data_dir), path, _tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path).mapInArrow(
        checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies.exact_copies(_documents(spark, data_dir)).select(
        "doc_id", F.col("high").alias("keep_id"), "group_size", (F.col("doc_id") == F.col("high")).alias("kept"), "text_sha256"
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return quality.judge_documents(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


#: (verdict, host, path) of the page filter.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return url_rules.judge_urls(spark.read.parquet(table_path(data_dir, "pages")), PAGE_RULES)


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of texts that share four fifths of their five-word runs."""
    return near_copies.near_copies(_documents(spark, data_dir))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    return repeated_passages.remove_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256")
    )


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability; a tenth of them is held out of the model's training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return language_model.score_by_others(_documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
