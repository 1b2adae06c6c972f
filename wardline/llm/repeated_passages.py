"""Remove passages that occur earlier in the corpus, word for word.

Texts are cut into blocks of half the least passage length, which serve as anchors: wherever a
passage occurs, it covers a whole block. Every block is indexed and every run of as many words, at
any position, is looked up. Only around hits are longer runs compared: a hit extends to all runs of
the least length that have an equal, and those that follow each other make up the maximal repeat.
Of equal runs the earliest stays, by document and position.

Texts are dealt into chunks of similar size. A chunk sends each distinct fingerprint once, packed
by the task that owns it, and gets back one bit for each; so a passage that half of all documents
share costs its owner one entry for each chunk, and positions never leave the chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.exchange import deal, unpack
from wardline.llm.ranks import shuffle_partitions
from wardline.llm.words import Words, mix, runs

CHUNK_BYTES = 3 << 20
_REST = np.uint64((1 << 30) - 1)
_ANSWER = "chunk bigint, owner int, bits binary"


class _Chunk:
    """A chunk's words, documents in order of key."""

    def __init__(self, rows: pa.Table, least: int, owners: int):
        self.rows = rows.sort_by([("key", "ascending"), ("text", "ascending")])
        self.id = rows["chunk"][0].as_py()
        self.words = Words(self.rows["text"])
        self.prints = self.words.fingerprints()
        self.least, self.block, self.owners = least, (least + 1) // 2, owners
        self.rest = self.words.rest_of_text()

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct runs of block length: where they are, their values with two flags, and owners.

        The flags say that a run is an indexed block, and that the chunk has it twice or more.
        """
        at = np.flatnonzero(self.rest >= self.block)
        value, which, n = np.unique(runs(self.prints, self.block)[at], return_inverse=True, return_counts=True)
        place = at - np.repeat(self.words.bounds[:-1], self.words.counts)[at]
        indexed = np.zeros(len(value), bool)
        indexed[which[place % self.block == 0]] = True
        where = np.full(len(self.prints), -1)
        where[at] = which
        flagged = ((value & _REST) << np.uint64(2)) | (indexed.astype(np.uint64) << np.uint64(1)) | (n > 1).astype(np.uint64)
        return where, flagged.astype(np.uint32), ((value >> np.uint64(34)) % np.uint64(self.owners)).astype(np.int32)

    def long_runs(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct runs of full length among ``candidates``: value, owner, first position, and which each is."""
        value, first, which = np.unique(runs(self.prints, self.least)[candidates], return_index=True, return_inverse=True)
        other = runs(mix(self.prints), self.least)[candidates[first]]
        return value, (other % np.uint64(self.owners)).astype(np.int32), candidates[first], which


def _answers(rows: pa.Table, owner: np.ndarray) -> np.ndarray:
    """The bits that all owners sent back, in the order of the distinct runs asked for."""
    rows = rows.sort_by("owner")
    counts = np.bincount(owner)
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=counts[o]) for o, b in zip(rows["owner"].to_pylist(), rows["bits"].to_pylist(), strict=True)]
    answer = np.zeros(len(owner), bool)
    if bits:
        answer[np.argsort(owner, kind="stable")] = np.concatenate(bits)
    return answer


def _reply(rows: pa.Table, answer: np.ndarray, counts: np.ndarray) -> pa.Table:
    cuts = np.cumsum(counts)[:-1]
    bits = [np.packbits(part).tobytes() for part in np.split(answer, cuts)]
    return pa.table({"chunk": rows["chunk"], "owner": rows["owner"], "bits": pa.array(bits, pa.binary())})


def _find_anchored(rows: pa.Table) -> pa.Table:
    """Which runs equal an indexed block elsewhere."""
    flagged, counts = unpack(rows["runs"], np.uint32)
    order = np.argsort(flagged, kind="stable")
    value = flagged[order] >> np.uint32(2)
    first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    n = np.diff(np.append(first, len(value)))
    indexed = np.bitwise_or.reduceat(flagged[order] & np.uint32(2), first) > 0
    twice = np.bitwise_or.reduceat(flagged[order] & np.uint32(1), first) > 0
    answer = np.zeros(len(value), bool)
    answer[order] = np.repeat(indexed & (twice | (n > 1)), n)
    return _reply(rows, answer, counts)


def _find_earlier(rows: pa.Table) -> pa.Table:
    """Which runs an earlier document has. Rows of owner -1 are notes to the chunk and pass through."""
    notes = rows.filter(pa.compute.equal(rows["owner"], -1))
    rows = rows.filter(pa.compute.not_equal(rows["owner"], -1))
    notes = notes.select(["chunk", "owner", "runs"]).rename_columns(["chunk", "owner", "bits"])
    if not len(rows):
        return notes
    (value, counts), keys = unpack(rows["runs"], np.uint64), unpack(rows["keys"], np.int64)[0]
    order = np.lexsort((keys, value))
    value, keys = value[order], keys[order]
    first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    answer = np.zeros(len(value), bool)
    answer[order] = keys > np.repeat(keys[first], np.diff(np.append(first, len(value))))
    return pa.concat_tables([_reply(rows, answer, counts), notes])


def remove_repeated_passages(documents: DataFrame, least: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: its key, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a run of ``least`` words around it also starts earlier: in a document of smaller
    key, or before in the same one. Runs are judged on the input, not on what is left. Kept words
    are joined by one space. Null texts have no words. Keys are whole numbers, null counting as the
    smallest; of rows with equal keys, the one with the smaller text counts as earlier. Other
    columns are left out. An empty table gives an empty result.
    """
    partitions = shuffle_partitions(documents.sparkSession)
    owners = 4 * partitions
    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("key"), F.lit(size // CHUNK_BYTES + 1))
    texts = rows.select(chunk.alias("chunk"), "key", "text").repartition(partitions, "chunk")

    def ask(table: pa.Table) -> pa.Table:
        mine = _Chunk(table, least, owners)
        _, flagged, owner = mine.blocks()
        owner, packed = deal(owner, flagged)
        return pa.table({"chunk": pa.array([mine.id] * len(owner), pa.int64()), "owner": owner, "runs": packed})

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        mine = _Chunk(table, least, owners)
        where, _, owner = mine.blocks()
        hit = np.append(_answers(answers, owner), False)[where]
        hits = np.concatenate([[0], np.cumsum(hit)])
        at = np.flatnonzero(mine.rest >= least)
        candidates = at[hits[at + least - mine.block + 1] > hits[at]]
        value, owner, first, _ = mine.long_runs(candidates)
        keys = mine.rows["key"].fill_null(-(2**63)).to_numpy()
        document = np.searchsorted(mine.words.bounds, first, "right") - 1
        owner, packed, packed_keys = deal(owner, value, keys[document])
        marks = np.zeros(len(mine.prints), bool)
        marks[candidates] = True
        n = len(owner) + 1
        return pa.table(
            {
                "chunk": pa.array([mine.id] * n, pa.int64()),
                "place": pa.concat_arrays([owner, pa.array([mine.id % owners], pa.int32())]),
                "owner": pa.concat_arrays([owner, pa.array([-1], pa.int32())]),
                "runs": pa.concat_arrays([packed, pa.array([np.packbits(marks).tobytes()], pa.binary())]),
                "keys": pa.concat_arrays([packed_keys, pa.array([None], pa.binary())]),
            }
        )

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        mine = _Chunk(table, least, owners)
        notes = answers.filter(pa.compute.equal(answers["owner"], -1))["bits"].to_pylist()
        candidates = np.flatnonzero(np.unpackbits(np.frombuffer(notes[0], np.uint8), count=len(mine.prints)))
        _, owner, first, which = mine.long_runs(candidates)
        earlier = _answers(answers.filter(pa.compute.not_equal(answers["owner"], -1)), owner)
        start = candidates[earlier[which] | (candidates > first[which])]
        change = np.zeros(len(mine.prints) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + least, -1)
        return _kept(mine, np.cumsum(change[:-1]) == 0)

    asked = texts.groupBy("chunk").applyInArrow(ask, "chunk bigint, owner int, runs binary")
    anchored = asked.groupBy("owner").applyInArrow(_find_anchored, _ANSWER)
    extended = texts.groupBy("chunk").cogroup(anchored.groupBy("chunk")).applyInArrow(
        extend, "chunk bigint, place int, owner int, runs binary, keys binary"
    )
    earlier = extended.groupBy("place").applyInArrow(_find_earlier, _ANSWER)
    return (
        texts.groupBy("chunk")
        .cogroup(earlier.groupBy("chunk"))
        .applyInArrow(remove, "key bigint, n_words bigint, n_removed bigint, kept_text string")
        .withColumnRenamed("key", key)
    )


def _kept(mine: _Chunk, keep: np.ndarray) -> pa.Table:
    """Each document's kept words, joined by one space."""
    words = mine.words
    document = np.repeat(np.arange(len(words.counts)), words.counts)[keep]
    n_kept = np.bincount(document, minlength=len(words.counts))
    starts, length = words.starts[keep], (words.ends - words.starts)[keep]
    fresh = np.r_[True, document[1:] != document[:-1]] if len(document) else np.zeros(0, bool)
    room = length + ~fresh
    ends = np.cumsum(room)
    total = int(ends[-1]) if len(ends) else 0
    source = np.repeat(starts + length - ends, room) + np.arange(total)
    data = words.data[np.maximum(source, 0)] if total else np.zeros(0, np.uint8)
    data[(ends - room)[~fresh]] = 32
    sizes = np.bincount(document, weights=room, minlength=len(words.counts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    text = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.table(
        {"key": mine.rows["key"], "n_words": pa.array(words.counts), "n_removed": pa.array(words.counts - n_kept), "kept_text": text.cast(pa.string())}
    )
