"""Score texts by an interpolated modified Kneser-Ney model of word pairs.

A model lies in the shared folder as sorted arrays of hashes with their counts, which workers map
into memory. Words come in parts by hash; a word's number is its place in all parts. Pairs come in
shards by their first word, those of very frequent first words by both, so that no shard is large.

Neither training nor scoring needs a whole model in one place. For scoring, every text sends its
pairs to the shards that own them, each shard adds up the log probabilities that it can tell, and
sums travel back to the texts.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.ranks import shuffle_partitions
from wardline.llm.words import Words, mix, text_slices
from wardline.sources.storage import new_run_dir

BOUNDARY = np.uint64(0x5E5E5E5E5E5E5E5E)  # stands before and behind every text
SLICE_BYTES = 2 << 20
BATCH = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def mounted(folder: str) -> str:
    """The shared folder as a path that every machine can map files from."""
    if folder.startswith("file:"):
        return "/" + folder.removeprefix("file:").lstrip("/")
    if "://" in folder:
        raise ValueError(f"{folder} must be mounted on all machines: name it by its path")
    return os.path.abspath(folder)


def save(folder: str, name: str, part: int, values: np.ndarray) -> None:
    """Write one part of an array; a task that runs twice puts equal files in the same place."""
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    path = f"{folder}/{name}/{part}.npy"
    draft = f"{path}.{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        np.save(file, values)
    os.replace(draft, path)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places of all numbers together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(packed: bytes, kind) -> np.ndarray:
    planes = pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def send(owner: np.ndarray, owned: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each owner with its values of every column."""
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(owner[order]) != 0, True]) if len(owner) else np.zeros(1, np.int64)
    columns = {"owner": pa.array(owner[order][cuts[:-1]].astype(np.int32))}
    for name, values in owned.items():
        values = values[order]
        if name == "pairs":  # sorted, so that differences are small
            parts = [np.diff(values[a:b], prepend=np.uint64(0)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        else:
            parts = [values[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns[name] = pa.array([pack(p) for p in parts], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many things occur 1, 2, 3 and 4 times."""
    usual = np.array([0, 0.5, 1, 1.5])
    if not n.all():
        return usual
    share = n[0] / (n[0] + 2 * n[1])
    found = np.array([0, *(k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3))])
    return found if (found >= 0).all() and (found[1:] <= [1, 2, 3]).all() else usual


@dataclass
class Model:
    """Where a trained model lies, and its totals. ``sizes`` has the number of words in each part."""

    folder: str
    sizes: np.ndarray
    shards: int
    n_tokens: int
    pair_counts: np.ndarray | None = None  # how many pairs occur 1, 2, 3 and 4 times
    link_counts: np.ndarray | None = None  # how many words follow 1, 2, 3, 4 and more different words
    n_pairs: int = 0

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "_maps"}

    @cached_property
    def first(self) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.int64), np.cumsum(self.sizes)])

    @property
    def n_words(self) -> int:
        return int(self.first[-1])

    @cached_property
    def _maps(self) -> dict[tuple[str, int], np.ndarray]:
        return {}

    def part(self, name: str, part: int) -> np.ndarray:
        if (name, part) not in self._maps:
            self._maps[name, part] = np.load(f"{self.folder}/{name}/{part}.npy", mmap_mode="r")
        return self._maps[name, part]

    def numbers(self, prints: np.ndarray) -> np.ndarray:
        """Word numbers of sorted hashes; ``n_words`` for unknown ones."""
        found = np.full(len(prints), self.n_words, np.int64)
        cuts = np.searchsorted(part_of(prints, len(self.sizes)), np.arange(len(self.sizes) + 1))
        for part in np.flatnonzero((np.diff(cuts) > 0) & (self.sizes > 0)):
            span = slice(cuts[part], cuts[part + 1])
            words = self.part("words", part)
            at = np.minimum(np.searchsorted(words, prints[span]), len(words) - 1)
            found[span] = np.where(words[at] == prints[span], at + self.first[part], self.n_words)
        return found

    def values(self, name: str, words: np.ndarray, width: int = 1) -> np.ndarray:
        """An array's values for sorted word numbers, 0 for unknown words."""
        found = np.zeros((len(words), width), np.int64)
        cuts = np.searchsorted(words, self.first)
        for part in np.flatnonzero(np.diff(cuts)):
            span = slice(cuts[part], cuts[part + 1])
            found[span] = self.part(name, part)[words[span] - self.first[part]].reshape(-1, width)
        return found if width > 1 else found[:, 0]

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """For every token of some texts: the pair with the one before, its text, shard and count."""
        words = Words(texts, lower=True)
        prints, inverse = np.unique(np.append(words.fingerprints(), BOUNDARY), return_inverse=True)
        number = self.numbers(prints)
        times = self.values("counts", number[np.argsort(number, kind="stable")])[np.argsort(np.argsort(number, kind="stable"))]
        inverse, edge = inverse[:-1], inverse[-1]
        before, token = np.insert(inverse, words.bounds[:-1], edge), np.insert(inverse, words.bounds[1:], edge)
        pair = (number[before].astype(np.uint64) << _HALF) | number[token].astype(np.uint64)
        frequent = (times[before] * 4 * self.shards > self.n_tokens) | (number[before] == self.n_words)
        shard = mix(np.where(frequent, pair, number[before].astype(np.uint64))) % np.uint64(self.shards)
        text = np.repeat(np.arange(len(texts)), words.counts + 1)
        return pair, text, shard.astype(np.int64), times[token]


def part_of(prints: np.ndarray, parts: int) -> np.ndarray:
    """The part of a hash; parts are a power of two and in the order of hashes."""
    return (prints >> np.uint64(64 - max(1, parts.bit_length() - 1))).astype(np.int64) if parts > 1 else np.zeros(len(prints), np.int64)


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from text_slices(batch, "text", SLICE_BYTES, 1 << 16)


def _concat(rows: pa.Table, column: str, kind) -> np.ndarray:
    parts = [unpack(x, kind) for x in rows[column].to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def train(texts: DataFrame, text: str = "text") -> Model:
    """Count all words and pairs of ``texts``; null texts are empty.

    The shared folder must be mounted on all machines. Words are numbered with 32 bits.
    """
    spark = texts.sparkSession
    folder = mounted(new_run_dir(spark, "language_model"))
    shards = shuffle_partitions(spark)
    parts = 1 << max(0, shards - 1).bit_length()
    rows = texts.select(F.col(text).alias("text"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            prints, n = np.unique(Words(some["text"], lower=True).fingerprints(), return_counts=True)
            prints, n = _sum_by(np.append(prints, BOUNDARY), np.append(n, len(some)))
            yield send(part_of(prints, parts), {"words": prints, "n": n.astype(np.uint32)})

    def keep_words(rows: pa.Table) -> pa.Table:
        part = rows["owner"][0].as_py()
        found, n = _sum_by(_concat(rows, "words", np.uint64), _concat(rows, "n", np.uint32).astype(np.int64))
        save(folder, "words", part, found)
        save(folder, "counts", part, n)
        return pa.table({"part": [part], "n_words": [len(found)], "n_tokens": [int(n.sum())]})

    sizes = np.zeros(parts, np.int64)
    n_tokens = 0
    kept = rows.mapInArrow(words, "owner int, words binary, n binary").groupBy("owner").applyInArrow(keep_words, "part bigint, n_words bigint, n_tokens bigint")
    for part, n_words, n in kept.collect():  # one row for each part
        sizes[part] = n_words
        n_tokens += n
    model = Model(folder, sizes, shards, n_tokens)
    if model.n_words >= 2**32 - 1:
        raise ValueError(f"{model.n_words} distinct words need more than 32 bits")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _slices(batches):
            pair, _, shard, _ = model.pairs(some["text"])
            pair, once, n = np.unique(pair, return_index=True, return_counts=True)
            yield send(shard[once], {"pairs": pair, "n": n.astype(np.uint32)})

    def keep_pairs(rows: pa.Table) -> pa.Table:
        """Keep a shard's pairs; for each word, tell how many words it follows and what follows it."""
        pair, n = _sum_by(_pairs(rows), _concat(rows, "n", np.uint32).astype(np.int64))
        before, token = pair >> _HALF, pair & _LOW
        heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        shard = rows["owner"][0].as_py()
        save(folder, "before", shard, np.stack([before[heads], heads.astype(np.uint64)]).astype(np.uint32))
        save(folder, "tokens", shard, token.astype(np.uint32))
        save(folder, "times", shard, np.minimum(n, 255).astype(np.uint8))
        often = np.flatnonzero(n >= 255)
        save(folder, "often", shard, np.stack([often, n[often]]))
        followed, links = np.unique(token, return_counts=True)
        word = np.concatenate([followed, before[heads]]).astype(np.int64)
        figures = [np.append(links, np.zeros(len(heads), np.int64)), np.append(np.zeros(len(links), np.int64), np.diff(np.append(heads, len(n))))]
        figures += [np.append(np.zeros(len(links), np.int64), np.add.reduceat((n == k).astype(np.int64), heads)) for k in (1, 2, 3, 4)]
        named = dict(zip(("links", "all", "n1", "n2", "n3", "n4"), (f.astype(np.uint32) for f in figures), strict=True))
        part = np.searchsorted(model.first, word, "right") - 1
        return pa.Table.from_batches([send(part, {"word": word.astype(np.uint32), **named})])

    def keep_links(rows: pa.Table) -> pa.Table:
        part = rows["owner"][0].as_py()
        place = _concat(rows, "word", np.uint32) - model.first[part]
        sums = [np.bincount(place, _concat(rows, c, np.uint32), sizes[part]).astype(np.int64) for c in ("links", "all", "n1", "n2", "n3", "n4")]
        save(folder, "links", part, sums[0].astype(np.uint32))
        save(folder, "followers", part, np.stack(sums[1:4], axis=1).astype(np.uint32))
        counts = np.bincount(np.minimum(sums[0], 5), minlength=6)
        return pa.table({"pairs": [[int(s.sum()) for s in sums[2:]]], "links": [counts[1:].tolist()], "n_pairs": [int(sums[0].sum())]})

    links = (
        rows.mapInArrow(pairs, "owner int, pairs binary, n binary")
        .groupBy("owner")
        .applyInArrow(keep_pairs, "owner int, word binary, links binary, all binary, n1 binary, n2 binary, n3 binary, n4 binary")
        .groupBy("owner")
        .applyInArrow(keep_links, "pairs array<bigint>, links array<bigint>, n_pairs bigint")
        .collect()  # one row for each part
    )
    model.pair_counts = np.sum([r.pairs for r in links] or [[0] * 4], axis=0)
    model.link_counts = np.sum([r.links for r in links] or [[0] * 5], axis=0)
    model.n_pairs = sum(r.n_pairs for r in links)
    return model


def _pairs(rows: pa.Table) -> np.ndarray:
    parts = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in rows["pairs"].to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def log_probabilities(model: Model, shard: int, pairs: np.ndarray) -> np.ndarray:
    """Log10 of how likely the second word of each pair is after the first."""
    pair, inverse = np.unique(pairs, return_inverse=True)
    before, token = (pair >> _HALF).astype(np.int64), (pair & _LOW).astype(np.int64)
    times = np.zeros(len(pair), np.int64)
    if os.path.exists(f"{model.folder}/tokens/{shard}.npy"):
        heads, tokens, often = (model.part(name, shard) for name in ("before", "tokens", "often"))
        known = (np.repeat(heads[0], np.diff(np.append(heads[1], len(tokens)))).astype(np.uint64) << _HALF) | tokens
        at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
        counts = model.part("times", shard).astype(np.int64)
        counts[often[0]] = often[1]
        times = np.where(known[at] == pair, counts[at], 0)
    word, which = np.unique(token, return_inverse=True)
    links = model.values("links", word)
    off = discounts(model.link_counts)
    rest = off[1:] @ [*model.link_counts[:2], model.link_counts[2:].sum()]
    alone = (np.maximum(links - off[np.minimum(links, 3)], 0) + rest / (model.n_words + 1)) / model.n_pairs if model.n_pairs else np.ones(len(word))
    alone = alone[which]
    word, which = np.unique(before, return_inverse=True)
    every, once, twice = model.values("followers", word, 3).T
    total = model.values("counts", word)[which]
    off = discounts(model.pair_counts)
    spared = (off[1] * once + off[2] * twice + off[3] * (every - once - twice))[which]
    found = (np.maximum(times - off[np.minimum(times, 3)], 0) + spared * alone) / np.maximum(total, 1)
    return np.log10(np.where(total > 0, found, alone))[inverse]


def score(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: key, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    Tokens are the text's words, A to Z lower-cased, and the end of the text. ``score`` is the log10
    probability of the text; ``base_score`` is the same for single words with 0.1 added to each
    count. Null texts are empty, rows with equal keys are scored one by one, other columns are left
    out, and an empty table gives an empty result. ``documents`` must keep their order when a lost
    task reads them again, as a table does; otherwise the job fails.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("row", F.xxhash64("key", "text"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every text's pairs for the shards that know them. The first question of a slice of texts also
        carries what is known already: the rows, their other figures and how many shards are asked."""
        for some in _slices(batches):
            pair, text, shard, times = model.pairs(some["text"])
            order = np.argsort(pair, kind="stable")
            base = np.log10((times + 0.1) / (model.n_tokens + 0.1 * (model.n_words + 1)))
            count = lambda weights=None: np.bincount(text, weights, len(some))
            known = np.stack([np.ones(len(some)), count(), count(times > 0), count(base)])
            asked = send(shard[order], {"pairs": pair[order], "text": text[order].astype(np.uint16)})
            n, ids = len(asked), some["row"].to_numpy()
            slice_id = int.from_bytes(hashlib.blake2b(ids.tobytes(), digest_size=8).digest(), "little", signed=True)
            once = {"asked": pa.array([n] + [None] * (n - 1), pa.int32()), "rows": pa.array([pack(ids)] + [None] * (n - 1), pa.binary())}
            once["known"] = pa.array([pack(known.ravel())] + [None] * (n - 1), pa.binary())
            columns = {"slice": pa.array([slice_id] * n), "size": pa.array([len(some)] * n, pa.int32()), **once}
            yield pa.RecordBatch.from_pydict({name: asked[name] for name in asked.schema.names} | columns)

    def answer(asked: pa.Table) -> pa.Table:
        """What a shard adds to the texts of every slice that asked, for the task that gathers the slice."""
        shard, logs = asked["owner"][0].as_py(), []
        counts = np.cumsum([int.from_bytes(x[:8], "little") // 8 for x in asked["pairs"].to_pylist()])
        for group in np.split(np.arange(len(counts)), np.flatnonzero(np.diff(counts // BATCH)) + 1):
            some = asked.take(pa.array(group))
            first = np.cumsum([0, *some["size"].to_pylist()])
            text = np.concatenate([unpack(x, np.uint16) + start for x, start in zip(some["text"].to_pylist(), first[:-1], strict=True)])
            found = np.bincount(text, log_probabilities(model, shard, _pairs(some)), first[-1])
            logs += [pack(part) for part in np.split(found, first[1:-1])]
        home = pa.array(asked["slice"].to_numpy() % model.shards, pa.int32())
        return pa.table({"owner": home, "slice": asked["slice"], "asked": asked["asked"], "rows": asked["rows"], "known": asked["known"], "logs": logs})

    def gather(answers: pa.Table) -> pa.Table:
        """All figures of the texts of some slices. Equal slices, of repeated rows, count together."""
        slices = defaultdict(list)
        for row in answers.to_pylist():
            slices[row["slice"]].append(row)
        found = []
        for rows in slices.values():
            heads = [r for r in rows if r["asked"]]
            if sum(r["asked"] for r in heads) != len(rows):
                raise ValueError("the documents changed their order while they were scored; write them to a table first")
            known = sum(unpack(r["known"], np.float64) for r in heads).reshape(4, -1)
            found.append([unpack(heads[0]["rows"], np.int64), *known, sum(unpack(r["logs"], np.float64) for r in rows)])
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["row", *figures])

    figures = ("copies", "n_tokens", "n_known", "base", "log")
    answers = (
        rows.select("row", "text")
        .mapInArrow(ask, "owner int, pairs binary, text binary, slice bigint, size int, asked int, rows binary, known binary")
        .groupBy("owner")
        .applyInArrow(answer, "owner int, slice bigint, asked int, rows binary, known binary, logs binary")
        .groupBy("owner")
        .applyInArrow(gather, "row bigint, " + ", ".join(f"{c} double" for c in figures))
        .groupBy("row")  # equal rows may lie in different slices
        .agg(*(F.sum(c).alias(c) for c in figures))
    )
    each = lambda name: F.col(name) / F.col("copies")  # equal rows add up to one answer
    return rows.select("key", "row").join(answers, "row").select(
        F.col("key").alias(key), each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        each("base").alias("base_score"), each("log").alias("score"),
    )


def score_by_others(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` of all documents by a model of those where ``training`` holds, with its ``train_tokens``."""
    model = train(documents.where(training), text)
    return score(documents, model, key, text).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))
