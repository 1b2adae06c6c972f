"""Spelling variants against a comparison of all words, on small made-up texts."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from wardline.llm.spelling import one_edit_apart, spelling_variants

SCHEMA = "text string, word string, n int, other string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 5)
    words = {w: n for w, n in counts.items() if n >= 3}
    others = {w: sorted((-n, x) for x, n in words.items() if near(w, x)) for w in words}
    form = {w: o[0][1] if o and -o[0][0] >= 2 * words[w] else None for w, o in others.items()}
    rows = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(others[w]), words.get(form[w]))
    return rows


LONG = "ab" * 3000
TEXTS = [
    None,
    "",
    " 123 ",
    "letter " * 60 + "Letterr leter " * 12 + "lettrr " * 3 + "lettre",
    "leter letrr letrr letrr LETTEX lettex lettex",
    "Straße straße strasse Strasse strasse straß " * 3 + "Strase " * 20,
    "Éclair éclair eclair " * 4 + "fünfzig×fünfzig " * 2,
    "aaaaa aaaaaa aaaaaaa aaaaaaaa " * 3 + "aaaaa " * 9,
    "abcde bbcde abcdf " * 3,
    "four six- seven_seven_seven " * 3,
    " ".join(["b" * 31, "b" * 32, "b" * 33, "b" * 31 + "a", "b" * 34] * 3 + ["b" * 32] * 4),
    f"{LONG} {LONG} {LONG}b {LONG} {LONG}b {LONG}b {LONG[1:]} {LONG[1:]} {LONG[1:]}",
]


def test_variants_of_all_words(spark):
    texts = [*TEXTS, *TEXTS[3:6]]  # rows may repeat
    rows = [(t, "x", 1, "y") for t in texts]
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.word: tuple(r)[1:] for r in got} == expected(texts) and len(got) == len(expected(texts))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_words(spark, texts):
    assert spelling_variants(spark.createDataFrame([(t, "x", 1, "y") for t in texts], SCHEMA)).isEmpty()


def test_one_edit_apart():
    words = ["", "a", "ab", "ba", "aab", "abab", "abba", "b" * 31, "b" * 32, "b" * 33, "b" * 34, "b" * 20 + "a" + "b" * 12]
    a, b = zip(*((x, y) for x in words for y in words), strict=True)
    column = lambda side: pa.array([w.encode() for w in side], pa.large_binary())
    assert one_edit_apart(column(a), column(b)).tolist() == [near(x, y) for x, y in zip(a, b, strict=True)]
