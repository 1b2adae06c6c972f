"""Group spelling variants: rare words that are one edit away from a much more frequent word.

Words are first reduced: each letter is hashed to one of a few symbols, so that a reduced word has
few possible neighbours. For every word, all strings one edit away from its reduced form are
generated and looked up among the reduced words of the vocabulary. Words that are one edit apart
stay so (or become equal) when reduced, so no pair is missed; the pairs found are then compared by
their letters. The work per word follows its length and not the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.exchange import unpack
from wardline.llm.ranks import shuffle_partitions
from wardline.llm.words import Letters, mix, text_slices
from wardline.sources.storage import new_run_dir, write_table

SYMBOLS = 6
HELD_WORDS = 1 << 20
LONG = 32
_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))


class Reduced:
    """Some words with their letters hashed to symbols, as polynomials modulo 2**64."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.symbols = mix(letters) % np.uint64(SYMBOLS) + np.uint64(1)
        powers = np.full(int(self.sizes.max(initial=0)) + 2, _UP)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self.place = self.powers[np.arange(len(letters)) - self.first[self.word]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.symbols * self.place)])
        self.before = sums[:-1] - sums[self.first][self.word]
        self.whole = sums[self.first + self.sizes] - sums[self.first]

    def keys(self) -> np.ndarray:
        return mix(self.whole)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of each reduced word and all strings one edit away from it, and whose they are."""
        whole, here = self.whole[self.word], self.symbols * self.place
        every = np.arange(len(self.sizes))
        # Of equal symbols in a row only the first is deleted, and insertions go behind the last.
        first = np.ones(len(whole), bool)
        first[1:] = (self.symbols[1:] != self.symbols[:-1]) | (self.word[1:] != self.word[:-1])
        found = [(self.whole, every), ((self.before + (whole - self.before - here) * _DOWN)[first], self.word[first])]
        for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
            other = self.symbols != symbol
            found.append(((whole - here + symbol * self.place)[other], self.word[other]))
            found.append(((self.before + symbol * self.place + (whole - self.before) * _UP)[other], self.word[other]))
            found.append((self.whole + symbol * self.powers[self.sizes], every))
        return mix(np.concatenate([k for k, _ in found])), np.concatenate([w for _, w in found])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _count(shortest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> list[pa.RecordBatch]:
            counts = pa.Table.from_batches(held).group_by("word").aggregate([("n", "sum")]) if held else None
            return counts.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches(1 << 16) if held else []

        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = Letters(rows["text"])
                keep = np.flatnonzero(found.lengths >= shortest)
                _, once, n = np.unique(found.fingerprints()[keep], return_index=True, return_counts=True)
                held.append(pa.RecordBatch.from_arrays([found.take(keep[once]), pa.array(n)], names=["word", "n"]))
                size += len(once)
                if size > HELD_WORDS:
                    yield from merged()
                    held, size = [], 0
        yield from merged()

    return count


def word_counts(documents: DataFrame, text: str = "text", shortest: int = 5) -> DataFrame:
    """(``word``, ``n``): the lower-cased runs of letters of all texts and how often they occur."""
    counted = documents.select(F.col(text).alias("text")).mapInArrow(_count(shortest), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _binaries(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _spread(owners: int):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbourhoods and vocabulary of reduced words, sent to the task that owns their keys.

        One row holds the keys that a slice of words has for one owner, and these words' letters.
        """
        for batch in batches:
            for rows in text_slices(batch, "word", 1 << 17, 20_000):
                words = rows["word"].to_pylist()
                reduced, letters = Reduced(words), pa.array([w.encode("latin-1") for w in words], pa.binary())
                for counts, (keys, word) in ((None, reduced.neighbours()), (rows["n"].to_numpy(), (reduced.keys(), np.arange(len(words))))):
                    owner = (keys % np.uint64(owners)).astype(np.int32)
                    order = np.argsort(owner, kind="stable")
                    owner, keys, word = owner[order], (keys[order] >> np.uint64(32)).astype(np.uint32), word[order]
                    cuts = np.append(np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]), len(owner))
                    _, ends, data = letters.take(pa.array(word)).buffers()
                    ends, data = np.frombuffer(ends, np.int32)[: len(word) + 1], np.frombuffer(data, np.uint8)
                    packed = [_binaries(keys, 4 * cuts), _binaries(np.diff(ends), 4 * cuts), _binaries(data, ends[cuts])]
                    packed.append(pa.nulls(len(cuts) - 1, pa.binary()) if counts is None else _binaries(counts[word], 8 * cuts))
                    yield pa.RecordBatch.from_arrays([pa.array(owner[cuts[:-1]]), *packed], names=["owner", "keys", "sizes", "letters", "counts"])

    return spread


def _words(rows: pa.Table) -> pa.Array:
    sizes = unpack(rows["sizes"], np.int32)[0]
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])
    data = pa.py_buffer(b"".join(rows["letters"].to_pylist()))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), data])


def one_edit_apart(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Whether one inserted, deleted or replaced letter (a byte each) turns ``a[i]`` into ``b[i]``.

    That is so if what both words share at their ends leaves at most one letter of either.
    """
    size_a, size_b = (pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (a, b))
    longest, shorter = np.maximum(size_a, size_b), np.minimum(size_a, size_b)
    near, width = longest - shorter <= 1, int(longest.max(initial=0))
    column = np.arange(width)

    def shared(from_end: bool) -> np.ndarray:
        sides = []
        for words, size in ((a, size_a), (b, size_b)):
            _, ends, data = words.buffers()
            first = np.frombuffer(ends, np.int64)[words.offset : words.offset + len(words)]
            data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(1, np.uint8)
            at = (first + size - 1)[:, None] - column if from_end else first[:, None] + column
            sides.append(data[np.clip(at, 0, len(data) - 1)])
        differ = (sides[0] != sides[1]) | (column >= shorter[:, None])
        return np.where(differ.any(1), differ.argmax(1), width)

    if width:
        before, behind = shared(False), shared(True)
        near &= (np.minimum(before + behind, shorter) >= longest - 1) & ~((size_a == size_b) & (before == size_a))
    return near


def _meet(rows: pa.Table) -> pa.Table:
    """For each word whose neighbourhood holds reduced words of this owner: how many of these words
    are one edit away, and the most frequent one."""
    is_listed = pc.is_valid(rows["counts"])
    listed, around = rows.filter(is_listed), rows.filter(pc.invert(is_listed))
    known = pa.table({"key": unpack(listed["keys"], np.uint32)[0], "n": unpack(listed["counts"], np.int64)[0], "word": _words(listed)})
    known = known.sort_by([("n", "descending"), ("word", "ascending")])  # row numbers are ranks
    order = np.argsort(known["key"].to_numpy(), kind="stable")
    keys, sought = known["key"].to_numpy()[order], unpack(around["keys"], np.uint32)[0]
    low, times = np.searchsorted(keys, sought, "left"), np.searchsorted(keys, sought, "right")
    times -= low
    seeking = np.flatnonzero(times)
    coded = _words(around).take(pa.array(seeking)).dictionary_encode()
    low, times, code = low[seeking], times[seeking], coded.indices.to_numpy()
    names = known["word"].combine_chunks()
    pairs, ends, first = [np.zeros(0, np.int64)], np.cumsum(times), 0
    while first < len(times):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + (1 << 20), "right")))
        part = slice(first, last)
        many = times[part]
        rank = order[np.repeat(low[part] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
        mine = np.repeat(code[part], many).astype(np.int64)
        near = one_edit_apart(coded.dictionary.take(pa.array(mine)), names.take(pa.array(rank)))
        pairs.append(mine[near] * len(names) + rank[near])
        first = last
    pairs = np.unique(np.concatenate(pairs))
    word, rank = np.divmod(pairs, max(1, len(names)))
    heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else np.zeros(0, np.int64)
    best = pa.array(rank[heads])
    text = lambda letters: pa.array([w.decode("latin-1") for w in letters.to_pylist()], pa.string())
    return pa.table(
        {
            "word": text(coded.dictionary.take(pa.array(word[heads]))),
            "n_near": pa.array(np.diff(np.append(heads, len(word))), pa.int64()),
            "other": text(names.take(best)),
            "other_n": known["n"].take(best),
        }
    )


def _keys(around: bool):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "word", 1 << 17):
                reduced = Reduced(rows["word"].to_pylist())
                found, word = reduced.neighbours() if around else (reduced.keys(), np.arange(len(rows)))
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), rows["id"].take(pa.array(word))], names=["key", "id"])

    return keys


def _long_near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``other``, ``other_n``) where one of both is longer than ``LONG``.

    Here only keys travel with every neighbour, since the letters would take quadratic room.
    """
    named = words.where(F.length("word") >= LONG).withColumn("id", F.xxhash64("word"))
    a, b = (named.select("word", "id").mapInArrow(_keys(x), "key bigint, id bigint").withColumnRenamed("id", name) for x, name in ((True, "a"), (False, "b")))
    pairs = a.join(b, "key").select("a", "b").where("a <> b").distinct()
    sides = pairs.join(named.select(F.col("id").alias("a"), "word"), "a").join(
        named.select(F.col("id").alias("b"), F.col("word").alias("other"), F.col("n").alias("other_n")), "b"
    )
    return sides.where((F.greatest(F.length("word"), F.length("other")) > LONG) & (F.levenshtein("word", "other", 1) == 1)).select("word", "other", "other_n")


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``n_near``, ``other``, ``other_n``): of all ``words`` (``word``, ``n``) one edit
    away from a word, their number and the most frequent one. Words without any are left out."""
    short = words.where(F.length("word") <= LONG)
    sent = short.mapInArrow(_spread(4 * shuffle_partitions(words.sparkSession)), "owner int, keys binary, sizes binary, letters binary, counts binary")
    found = sent.groupBy("owner").applyInArrow(_meet, "word string, n_near bigint, other string, other_n bigint")
    found = found.union(_long_near_words(words).select("word", F.lit(1).cast("long"), "other", "other_n"))
    first = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
    return near.select("word", "n_near", F.col("first.other").alias("other"), (-F.col("first.n")).alias("other_n"))


def spelling_variants(documents: DataFrame, text: str = "text", shortest: int = 5, rarest: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the corpus with the word that it is a variant of.

    Words are runs of letters with A to Z lower-cased, of at least ``shortest`` code points and
    ``rarest`` occurrences. ``form`` is the most frequent word one edit away (the first in
    code-point order among equals) if it is at least ``ratio`` (2 or more) times as frequent, else null;
    ``root`` is where the forms lead in the end. Also returned: ``n``, ``n_near`` (words one edit
    away) and ``form_n``. Null and empty texts have no words, repeated rows count each time, other
    columns are left out, and an empty table gives an empty result.
    """
    folder = new_run_dir(documents.sparkSession, "spelling")
    words = write_table(word_counts(documents, text, shortest).where(F.col("n") >= rarest), f"{folder}/words")
    joined = words.join(near_words(words), "word", "left").withColumn("frequent", F.col("other_n") >= ratio * F.col("n"))
    forms = write_table(
        joined.select(
            "word",
            F.when(F.col("frequent"), F.col("other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("frequent"), F.col("other_n")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    # Every form is at least twice as frequent, so ways are short; each step doubles the reach.
    ways, step = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        beyond = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = write_table(ways.join(beyond, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"{folder}/ways-{step}")
        ways, step = moved.drop("moved"), step + 1
        if moved.where("moved").isEmpty():
            break
    return forms.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
