"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and works on all that the
step before kept; all but the last return the columns of ``docs``. ``run`` applies them to the
``documents`` table, writing every step's result before the next one reads it.

Rows are told apart by ``doc_id`` and text together, so that ids may be null or shared, as in corpora
merged from several sources: a decision about one text never touches another.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import exact_copies, mixing, near_copies, packing, quality
from wardline.sources.storage import new_run_dir, write_table
from wardline.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def _named(docs: DataFrame, null_ids: int = 1) -> DataFrame:
    """``docs`` with ``_name``, made of id and text; names sort by id, null ids last or (-1) first."""
    place = F.when(F.col("doc_id").isNull(), null_ids).otherwise(0)
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return docs.withColumn("_name", F.struct(place.alias("place"), F.col("doc_id").alias("id"), digest.alias("digest")))


def _only(named: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``named`` whose name is in ``chosen``."""
    return named.join(chosen.select("_name"), "_name", "left_semi")


def _one_of_each(named: DataFrame, chosen: DataFrame) -> DataFrame:
    """The same, but of rows with one name only one.

    They are merged before the join: both then work on one shuffle of the texts, also where the join parts large groups.
    """
    return _only(named.dropDuplicates(["_name"]), chosen).drop("_name")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go."""
    named = _named(docs)
    return _only(named, quality.judge_documents(named, "_name").where("kept")).drop("_name")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    named = _named(docs, null_ids=-1)
    copies = exact_copies.exact_copies(named, "_name")
    return _one_of_each(named, copies.where("_name = high"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts linked by near-copies, the document with the smallest id."""
    named = _named(docs)
    groups = near_copies.near_copies(named, key="_name")
    return _one_of_each(named, groups.where("_name = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it: not at all, once or twice."""
    named = _named(docs)
    taken = mixing.mix_sources(named, "_name").groupBy("_name").agg(F.min("copies").cast("int").alias("_copies"))
    repeated = named.join(taken, "_name")
    return repeated.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
