"""The language model against dictionaries of counts, on small made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import language_model

SCHEMA = "doc_id bigint, text string, held boolean, row string, n_tokens int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE = object()


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lower), EDGE]


class Plain:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            found = tokens(text)
            self.words.update(found)
            self.pairs.update(zip([EDGE, *found], found, strict=False))
        self.links = Counter(w for _, w in self.pairs)
        self.after = defaultdict(list)
        for (v, _), n in self.pairs.items():
            self.after[v].append(n)

    def off(self, counts):
        n = Counter(counts.values())
        return language_model.discounts(np.array([n[k] for k in (1, 2, 3, 4)]))

    def probability(self, v, w):
        rest = sum(self.off(self.links)[min(n, 3)] for n in self.links.values())
        n = self.links[w]
        alone = (n - self.off(self.links)[min(n, 3)] + rest / (len(self.words) + 1)) / len(self.pairs) if self.pairs else 1
        if v not in self.after:
            return alone
        off, n = self.off(self.pairs), self.pairs[v, w]
        return (n - off[min(n, 3)] + sum(off[min(k, 3)] for k in self.after[v]) * alone) / sum(self.after[v])

    def row(self, text):
        found, all_ = tokens(text), self.words.total()
        base = sum(math.log10((self.words[w] + 0.1) / (all_ + 0.1 * (len(self.words) + 1))) for w in found)
        score = sum(math.log10(self.probability(v, w)) for v, w in zip([EDGE, *found], found, strict=False))
        return len(found), sum(w in self.words for w in found), base, score


def made_up_texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcé", k=pick.randint(1, 3))) for _ in range(60)]
    texts = [None, "", " \n ", "the the the the", "The END", "only here", "x" * 3000]
    return texts + ["the " + " the ".join(pick.choices(words, [1 / (k + 1) for k in range(60)], k=pick.randint(1, 60))) for _ in range(80)]


@pytest.mark.parametrize("held", [lambda k: k % 5 == 0, lambda k: True])
def test_scores(spark, held):
    texts = dict(enumerate(made_up_texts()))
    rows = [(k, t, held(k), "x", 1) for k, t in texts.items()]
    rows += [rows[9], rows[9], rows[10], (11, "another text of an equal key", True, "x", 1), (None, "no key", True, "x", 1)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    plain = Plain([t for _, t, h, *_ in rows if not h])
    got = language_model.score_by_others(documents, ~F.col("held")).collect()
    want = [(k, *plain.row(t), plain.words.total()) for k, t, *_ in rows]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    for g, w in zip(sorted(map(tuple, got), key=order), sorted(want, key=order), strict=True):
        assert g[0] == w[0] and g[1:] == pytest.approx(w[1:], rel=1e-9)


def test_probabilities_add_up_to_one():
    plain = Plain(made_up_texts())
    for v in [EDGE, "the", "a"]:
        assert sum(plain.probability(v, w) for w in [*plain.words, "unseen"]) == pytest.approx(1)


def test_held_out_texts_are_likelier_than_by_words_alone(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    scored = language_model.score_by_others(documents, F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0")
    row = scored.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert row.score > row.base


def test_no_documents(spark):
    assert language_model.score_by_others(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
