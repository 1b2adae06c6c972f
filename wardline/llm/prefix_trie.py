"""The trie of all beginnings that conversations share, with counts for every node.

A conversation is the list of its turns, a turn a digest of role and text. Digests are chained, so
that one of them names all turns up to its own. Equal conversations are merged first; the distinct
ones are then sorted over partitions. How many turns sorted neighbours share gives one edge
between them. Taken from the deepest edge up, a union-find merges neighbouring components, and
every merge makes the node where their conversations part.

A task does this for blocks of the sorted list. Nodes on the first and last conversation of a block may
go on in the next block. They stay open: the block contracts to its two outer conversations and
what it knows of their nodes. Contracted blocks are merged by the same steps, again in blocks, until
one is left, so that no task ever holds the whole trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.sources.storage import new_run_dir, write_table

WORD = r"[^\x20\x09-\x0D]+"
STEP = 16  # bytes of a turn's digest
BLOCK = 20_000
IDS = 1 << 16
ROOT = b""
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = "node binary, depth bigint, parent binary, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
KNOWN = "known array<struct<node:binary,n_convs:bigint,low:bigint,n_children:bigint,n_leaves:bigint,saved:bigint,ends:string>>"


@dataclass
class Known:
    """What is known of a node apart from its open children."""

    n_convs: int = 0
    low: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str | None = None
    waiting: list = field(default_factory=list)  # finished children that lack their parent's conv_id

    def add(self, other: Known) -> None:
        self.n_convs += other.n_convs
        self.low = other.low if self.low is None else self.low if other.low is None else min(self.low, other.low)
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        small, large = sorted((self.waiting, other.waiting), key=len)
        large.extend(small)
        self.waiting = large


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths of chained digests have in common."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        half = (low + high + 1) // 2
        if a[(half - 1) * STEP : half * STEP] == b[(half - 1) * STEP : half * STEP]:
            low = half
        else:
            high = half - 1
    return low


def node_name(path: bytes, depth: int) -> bytes:
    return path[(depth - 1) * STEP : depth * STEP] if depth else ROOT


def grow(paths: list[bytes], words: list[list[int]], own: dict[bytes, Known], open_ends: bool) -> tuple[list[list], dict[bytes, Known]]:
    """Rows of all finished nodes over sorted distinct ``paths``, and the open nodes by name.

    ``own`` says what is known of some nodes beforehand. With ``open_ends``, nodes on the first and
    last path stay open and do not count towards their parents yet. A row keeps its parent's name
    only if the parent is open.
    """
    rows, opened = [], {}
    above = list(range(len(paths)))
    span = [(k, k) for k in above]
    depth = [len(p) // STEP for p in paths]
    state = [Known() for _ in paths]

    def find(k: int) -> int:
        while above[k] != k:
            above[k] = above[above[k]]
            k = above[k]
        return k

    def finish(k: int) -> None:
        """Close the component's top node and go on with its parent, which has no other child yet."""
        path, at, known = paths[k], depth[k], state[k]
        name = node_name(path, at)
        if name in own:
            known.add(own[name])
        depth[k], state[k] = at - 1, Known()
        if open_ends and (span[k][0] == 0 or span[k][1] == len(paths) - 1):
            opened[name] = known
            return
        leaves = known.n_leaves if known.n_children else 1
        saved = known.saved + ((known.n_convs - 1) * words[k][at - 1] if at else 0)
        for row in known.waiting:
            row[2], row[4] = None, known.low
        row = [name, at, node_name(path, at - 1) if at else None, known.low, None, known.n_convs, known.n_children, leaves, saved, known.ends or NO_ENDS]
        rows.append(row)
        state[k] = Known(known.n_convs, known.low, 1, leaves, saved, None, [row])

    edges = sorted(((shared_turns(paths[k], paths[k + 1]), k) for k in range(len(paths) - 1)), reverse=True)
    for turns, k in edges:
        a, b = find(k), find(k + 1)
        for side in (a, b):
            while depth[side] > turns:
                finish(side)
        state[a].add(state[b])
        above[b], state[b] = a, None
        span[a] = span[a][0], span[b][1]
    if paths:
        top = find(0)
        while depth[top] >= 0:
            finish(top)
    return rows, opened


Item = tuple[bytes, list[int], dict[bytes, Known]]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Item]:
    """Each distinct conversation from the rows that hold its conv_ids, in order, ``IDS`` at a time."""
    path, digest = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    known.ends = digest.hexdigest()
                    yield path, words, {node_name(path, len(path) // STEP): known}
                path, words, known, digest, comma = row["path"], row["words"], Known(), hashlib.sha256(), ""
            known.add(Known(row["n_convs"], row["low"]))
            if row["ids"]:
                digest.update(f"{comma}{row['ids']}".encode())
                comma = ","
    if path is not None:
        known.ends = digest.hexdigest()
        yield path, words, {node_name(path, len(path) // STEP): known}


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[Item]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["path"], row["words"], {k.pop("node"): Known(**k) for k in row["known"]}


def _merge(read, size: int, open_ends: bool, schema: pa.Schema):
    def rows(block: list[Item]) -> Iterator[pa.RecordBatch]:
        paths, words, parts = zip(*block, strict=True)
        own = {}
        for part in parts:
            for name, known in part.items():
                own.setdefault(name, Known()).add(known)
        nodes, opened = grow(paths, words, own, open_ends)
        out = [dict(zip(schema.names, node, strict=False)) for node in nodes]
        if open_ends:
            known = [dict(vars(k), node=name) for name, k in opened.items()]
            out.append({"path": paths[0], "words": words[0], "known": known})
            if len(paths) > 1:
                out.append({"path": paths[-1], "words": words[-1], "known": []})
        for first in range(0, len(out), 10_000):
            yield pa.RecordBatch.from_pylist(out[first : first + 10_000], schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = read(batches)
        while block := list(islice(items, size)):
            yield from rows(block)

    return merge


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's path: for every turn, a digest of all turns up to it."""
    for batch in batches:
        paths = []
        for turns in batch["turns"].to_pylist():
            path, now = [], b""
            for turn in turns:
                now = hashlib.blake2b(now + turn["digest"], digest_size=STEP).digest()
                path.append(now)
            paths.append(b"".join(path))
        words = pa.array([[turn["words"] for turn in turns] for turns in batch["turns"].to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.binary()), words], names=["conv_id", "path", "words"])


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations`` may
    name further ``conv_id``, which have no turns if ``turns`` lacks them. Returned are ``conv_id`` (the
    smallest that begins so), ``depth`` in turns, ``parent_conv_id``, ``n_convs`` (how many begin so),
    ``n_children``, ``n_leaves`` (childless nodes from here down), ``saved_tokens`` (words that need no
    second pass if every shared beginning is computed once, from here down) and ``ends_sha256`` (of
    the sorted, comma-joined ``conv_id`` that end here).

    Turns go by ``turn``, null first; equal ones in an order that follows from their content. Null
    roles and texts are empty, repeated rows are turns of their own, and turns without a ``conv_id``
    form one conversation, which no digest lists. Other columns are left out. Without any conversation the result is
    empty. Of a conversation, some 30 bytes for every turn are held at once; of copies of one
    conversation, only their number and conv_ids.
    """
    spark = turns.sparkSession
    digest = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(_filled("role")).cast("string"), _filled("role"), _filled("text")), 256)), 1, STEP)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(_filled("text"), F.lit(WORD)).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).mapInArrow(_chain, f"conv_id {kind}, path binary, words array<bigint>")
    ids = F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>"))
    folder = new_run_dir(spark, "prefix_trie")
    equal = write_table(
        paths.groupBy("path", "words", F.floor(F.col("conv_id") / IDS).alias("span"))
        .agg(F.count("*").alias("n_convs"), F.min("conv_id").cast("long").alias("low"), ids.alias("ids")),
        f"{folder}/paths",
    )

    fields = StructType.fromDDL(f"{NODE}, path binary, words array<bigint>, {KNOWN}")
    schema, names = to_arrow_schema(fields), [f.name for f in fields][: NODE.count(",") + 1]
    merged = equal.repartitionByRange("path").sortWithinPartitions("path", "span").mapInArrow(_merge(_conversations, block, True, schema), fields)
    levels = [write_table(merged, f"{folder}/0")]
    while True:
        blocks = levels[-1].where("path is not null").select("path", "words", "known")
        tasks = -(-blocks.count() // block)
        last = tasks <= 1
        merged = blocks.repartitionByRange(max(1, tasks), "path").sortWithinPartitions("path").mapInArrow(_merge(_contracted, block, not last, schema), fields)
        levels.append(write_table(merged, f"{folder}/{len(levels)}"))
        if last:
            break
    nodes = reduce(DataFrame.union, levels).where("node is not null").select(*names)
    above = reduce(DataFrame.union, levels[1:]).where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
