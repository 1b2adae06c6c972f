"""Corpora of unusual shape (made up): sources without words, rows repeated a thousand times, null ids."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import mixing, near_copies, packing, url_rules

SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("empty_only", [False, True])
def test_sources_without_words_are_mixed(spark, empty_only):
    rows = [(1, None, "a"), (2, "", "a"), (3, " ", None)]
    rows += [] if empty_only else [(10 + k, "w " * (k + 1), "bc"[k % 2]) for k in range(20)]
    got = {r.doc_id: r for r in mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {k for k, *_ in rows}
    assert all((got[k]["size"], got[k].source_size, got[k].target, got[k].copies) == (0, 0, 0, 1) for k in (1, 2, 3))
    if not empty_only:
        assert sum(r["size"] * r.copies for r in got.values()) == pytest.approx(1.5 * 210, abs=20)


def near_texts():
    words = [f"w{k}" for k in range(60)]
    return [" ".join(words[:cut] + ["x"] * (cut < 60) + words[cut + 1 :]) for cut in (60, 59, 1)], " ".join(words[::-1])


def test_repeated_rows_do_not_multiply_the_work(spark):
    (a, b, c), other = near_texts()
    rows = [(k, t, "s") for k, t in ((7, a), (5, b), (9, c)) for _ in range(1000)] + [(1, other, "s")]
    got = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).groupBy("doc_id", "component_id").count().collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (5, 5, 1000), (7, 5, 1000), (9, 5, 1000)]


def test_null_ids_carry_links(spark):
    (a, b, c), other = near_texts()  # b and c are linked by a only
    rows = [(None, a, "s"), (5, b, "s"), (9, c, "s"), (None, other, "s"), (None, "", "s"), (4, None, "s")]
    got = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == [(4, 4), (5, 5), (9, 5), (None, 5), (None, None), (None, None)]


def test_count_tree_finds_what_a_full_comparison_finds():
    pick = np.random.default_rng(3)
    vectors = np.repeat(pick.integers(0, 6, (100, 256)), 30, axis=0) + (pick.random((3000, 256)) < 0.1)
    order = np.argsort(vectors.sum(1), kind="stable")
    vectors, similarity = vectors[order].astype(np.uint16), near_copies.Fraction(4, 5)
    sizes = vectors.sum(1).astype(np.int64)
    tree = near_copies.CountTree(vectors, sizes)
    assert len(tree.levels) == 3
    for k in range(0, 3000, 97):
        behind = np.arange(k + 1, 3000)
        want = behind[near_copies.may_link(vectors[behind], vectors[k], sizes[behind], sizes[k], similarity)]
        want = want[sizes[want] * similarity.numerator <= sizes[k] * similarity.denominator]
        assert tree.partners(k, similarity).tolist() == want.tolist()


def test_long_url_lists_are_split_over_filters(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "LEAST_BITS", 64)
    monkeypatch.setattr(url_rules, "MOST_BITS", 1 << 12)
    universe = spark.range(9000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("key like '%7'")
    cascade = url_rules.build_cascade(listed, universe)
    assert len(cascade[0][2]) == 3
    assert universe.where(url_rules.is_listed(cascade, F.col("key")) != F.expr("key like '%7'")).isEmpty()


def test_any_three_lengths_may_fill_a_gap():
    # Only 3 + 4 + 393 fills the gap behind 1648; there are more than a hundred longer lengths.
    counts = {1648: 1, 3: 1, 4: 1, 393: 1} | {1100 + 2 * k: 1 for k in range(150)}
    plan = packing.plan_sequences(counts, 2048)
    assert [1648, 393, 4, 3] in [sorted(chosen, reverse=True) for chosen, _ in plan]
