"""Groups of equal texts, found by radix tries that compare whole byte strings.

Each task first collapses the copies among its own rows, so that a text that makes up a third of
the corpus crosses the network a few times and not once for each copy. Distinct texts then meet in
partitions by length and content hash, where a compressed radix (Patricia) trie owns each run of
equal lengths: every text is inserted byte for byte, and the node where it ends keeps the smallest
and largest id and the number of copies. Spark sorts the texts by length and hash before, spilling
as needed, and a trie is dropped once its run is over, so that a task holds one subtree at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wardline.llm.ranks import shuffle_partitions
from wardline.llm.words import text_slices

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HELD_BYTES = 32 << 20
BRANCH_BYTES = 3  # of the content hash; the more branches, the less of one text length is held at once


class _Node:
    __slots__ = ("edge", "children", "value")

    def __init__(self, edge: bytes, value=None):
        self.edge, self.children, self.value = edge, {}, value


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        half = (low + high + 1) // 2
        if a[low:half] == b[low:half]:
            low = half
        else:
            high = half - 1
    return low


class PatriciaTrie:
    """Byte strings with a value each; edges hold as many bytes as no string parts within."""

    def __init__(self):
        self.root = _Node(b"")

    def merge(self, text: bytes, value, join) -> None:
        """Insert ``text``, or put ``join(old, value)`` where it already ends."""
        node, rest = self.root, text
        while True:
            if not rest:
                node.value = value if node.value is None else join(node.value, value)
                return
            child = node.children.get(rest[0])
            if child is None:
                node.children[rest[0]] = _Node(rest, value)
                return
            same = _shared(rest, child.edge)
            if same < len(child.edge):
                middle = _Node(child.edge[:same])
                child.edge = child.edge[same:]
                middle.children[child.edge[0]] = child
                node.children[rest[0]] = child = middle
            node, rest = child, rest[same:]

    def values(self) -> Iterator:
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.value is not None:
                yield node.value
            stack.extend(node.children.values())


def _order(key):
    """Structs, which arrive as dictionaries, compare field by field."""
    return tuple(key.values()) if isinstance(key, dict) else key


def _pick(choose, *keys):
    known = [k for k in keys if k is not None]
    return choose(known, key=_order) if known else None


def _join(a: tuple, b: tuple) -> tuple:
    return a[0], _pick(min, a[1], b[1]), _pick(max, a[2], b[2]), a[3] + b[3]


def _normalised(column: pa.Array) -> list[bytes]:
    return [x.translate(_LOWER) for x in pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t).digest() for t in _normalised(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(digests, pa.binary())], names=["key", "digest"])


def _own_copies(kind: pa.DataType):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each distinct text among some ``HELD_BYTES`` of this task's texts."""
        trie, held = PatriciaTrie(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                for key, text in zip(rows["key"].to_pylist(), _normalised(rows["text"]), strict=True):
                    trie.merge(text, (text, key, key, 1), _join)
                held += rows.nbytes
                if held > HELD_BYTES:
                    yield from _rows(trie, kind)
                    trie, held = PatriciaTrie(), 0
        yield from _rows(trie, kind)

    return collapse


def _rows(trie: PatriciaTrie, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    found = list(trie.values())
    for first in range(0, len(found), 1000):
        texts, low, high, n = zip(*found[first : first + 1000], strict=True)
        branch = [int.from_bytes(hashlib.sha256(t).digest()[:BRANCH_BYTES]) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(len, texts), pa.int64()), pa.array(branch, pa.int32()), pa.array(texts, pa.binary()), pa.array(low, kind), pa.array(high, kind), pa.array(n, pa.int64())],
            names=["n_bytes", "branch", "text", "low", "high", "n"],
        )


def _own_subtrees(kind: pa.DataType):
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each length and branch in turn has its trie; rows come sorted by these."""
        trie, now = PatriciaTrie(), None
        for batch in batches:
            done = []
            for n_bytes, branch, text, low, high, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (n_bytes, branch) != now:
                    done += trie.values()
                    trie, now = PatriciaTrie(), (n_bytes, branch)
                trie.merge(text, (hashlib.sha256(text).digest(), low, high, n), _join)
            yield from _groups(done, kind)
        yield from _groups(list(trie.values()), kind)

    return own


def _groups(found: list[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    if found:
        digest, low, high, n = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digest, pa.binary()), pa.array(low, kind), pa.array(high, kind), pa.array(n, pa.int64())], names=["digest", "low", "high", "group_size"]
        )


def exact_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: its key, ``low`` and ``high`` (smallest and largest key among its equals),
    ``group_size`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A to Z; null counts as empty. Rows count one
    by one, also with equal keys; null keys are never smallest or largest unless a group has no
    other. Other columns are left out. An empty table gives an empty result.
    """
    kind = documents.select(F.col(key)).schema[0].dataType
    arrow, name = to_arrow_type(kind), kind.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    groups = (
        rows.mapInArrow(_own_copies(arrow), f"n_bytes bigint, branch int, text binary, low {name}, high {name}, n bigint")
        .repartition(shuffle_partitions(documents.sparkSession), "n_bytes", "branch")
        .sortWithinPartitions("n_bytes", "branch")
        .mapInArrow(_own_subtrees(arrow), f"digest binary, low {name}, high {name}, group_size bigint")
    )
    return (
        rows.mapInArrow(_digests, f"key {name}, digest binary")
        .join(groups, "digest")
        .select(F.col("key").alias(key), "low", "high", "group_size", F.lower(F.hex("digest")).alias("text_sha256"))
    )
