"""Documents whose sets of word runs overlap by a given Jaccard similarity, as linked components.

Sets are compared by count vectors: word runs are hashed into groups, and how many a set has in
each group is a point. Summed minima of two points' coordinates bound how many runs the sets can
share, and the same holds for a point and the upper corner of a box, so that an R-tree of boxes
finds the partners of a set whose bound still allows a link. Only those are compared run by run.

Unrelated long texts have similar counts, so one tree over a whole corpus would rule out little.
Trees are therefore built over sets that share one of their rarest runs. That loses no link: two
sets with similarity s agree in at least one of the first (1 - s) * size + 1 runs of each, in any
order that is the same for all sets. Rare runs go first, so that common passages join few sets.

Linking needs no list of all pairs. Sets first meet the most typical set of each tree, which links
most of a large group; then sets of different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.exchange import deal, unpack
from wardline.llm.ranks import shuffle_partitions
from wardline.llm.words import Words, mix, runs, text_slices
from wardline.sources.storage import new_run_dir, write_table

SHINGLE = 5
GROUPS = 256
LEAF = 32
BLOCK = 2048
SPREAD = 16
HASH_BITS = 52
CELL_BITS = 20
_LOW = np.uint64((1 << HASH_BITS) - 1)


class Shingles:
    """Distinct word runs of some texts: ``values`` by text, text ``i`` from ``first[i]`` on."""

    def __init__(self, texts: pa.Array, length: int = SHINGLE):
        words = Words(texts, lower=True)
        prints, counts = words.fingerprints(), words.counts
        text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        whole = words.rest_of_text() >= length
        values = [runs(prints, length)[whole]]
        owners = [text[whole]]
        for short in range(1, length):
            of = np.flatnonzero(counts == short)
            values.append(runs(prints, short)[words.bounds[of]] + np.uint64(short))
            owners.append(of.astype(np.uint64))
        keyed = np.unique((np.concatenate(owners) << np.uint64(HASH_BITS)) | (np.concatenate(values) >> np.uint64(64 - HASH_BITS)))
        self.values = keyed & _LOW
        self.text = (keyed >> np.uint64(HASH_BITS)).astype(np.int64)
        self.first = np.searchsorted(self.text, np.arange(len(counts) + 1))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def set_ids(self) -> np.ndarray:
        """One number for each text, equal for equal sets."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.values + np.uint64(1)))])
        return mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64)).astype(np.int64)

    def vectors(self) -> list[bytes]:
        """How many runs each text has in each group, as bytes for ``read_vectors``."""
        group = (self.values % np.uint64(GROUPS)).astype(np.int64)
        counts = np.bincount(self.text * GROUPS + group, minlength=len(self.sizes) * GROUPS)
        counts = counts.reshape(-1, GROUPS)
        unit = -(-counts.max(1, initial=1, keepdims=True) // 255)
        return [x.tobytes() for x in np.hstack([unit, -(-counts // unit)]).astype(np.uint8)]


def read_vectors(packed: list[bytes]) -> np.ndarray:
    """Counts from bytes: a unit, then each group's count in units, rounded up so that bounds hold."""
    values = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, GROUPS + 1)
    return values[:, 1:].astype(np.uint16) * values[:, :1]


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, and at the end how often this task met the runs of common cells."""
    names = ["key", "set_id", "size", "cell"]
    cells = np.zeros(1 << CELL_BITS, np.int64)
    kind = None
    for batch in batches:
        kind = batch["key"].type
        for rows in text_slices(batch, "text"):
            found = Shingles(rows["text"])
            cells += np.bincount((found.values >> np.uint64(HASH_BITS - CELL_BITS)).astype(np.int64), minlength=len(cells))
            empty = pa.nulls(len(rows), pa.int32())
            yield pa.RecordBatch.from_arrays([rows["key"], pa.array(found.set_ids()), pa.array(found.sizes), empty], names=names)
    common = np.flatnonzero(cells >= 8 + 4 * cells.mean())
    if len(common):
        empty = pa.nulls(len(common), kind), pa.nulls(len(common), pa.int64())
        yield pa.RecordBatch.from_arrays([*empty, pa.array(cells[common]), pa.array(common.astype(np.int32))], names=names)


def _ranks(survey: DataFrame) -> np.ndarray:
    """How common each cell of runs is, from 0 to 15; at most 2**CELL_BITS figures."""
    ranks = np.zeros(1 << CELL_BITS, np.uint8)
    cells = survey.where("cell is not null").groupBy("cell").agg(F.sum("size").alias("n"))
    for cell, n in cells.collect():
        ranks[cell] = min(15, max(0, int(n).bit_length() - 3))
    return ranks


def _rare_runs(ranks: np.ndarray, similarity: Fraction, owners: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = Shingles(rows["text"])
                sets, once = np.unique(found.set_ids(), return_index=True)
                rank = ranks[(found.values >> np.uint64(HASH_BITS - CELL_BITS)).astype(np.int64)].astype(np.uint64)
                value = (found.values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(16)
                order = np.sort((found.text.astype(np.uint64) << np.uint64(HASH_BITS)) | (rank << np.uint64(48)) | value)
                sizes = found.sizes
                needed = -(-sizes * similarity.numerator // similarity.denominator)
                reach = np.where(sizes > 0, sizes - needed + 1, 0)
                chosen = np.zeros(len(sizes), bool)
                chosen[once] = True
                place = np.arange(len(order)) - found.first[found.text]
                keep = (place < reach[found.text]) & chosen[found.text]
                value, text = order[keep] & np.uint64((1 << 48) - 1), found.text[keep]
                columns = (value >> np.uint64(16)).astype(np.uint32), found.set_ids()[text], sizes[text].astype(np.uint32)
                columns = deal((value % np.uint64(owners)).astype(np.int32), *columns)
                yield pa.RecordBatch.from_arrays([*columns], names=["owner", "runs", "sets", "sizes"])

    return emit


def _shared_runs(similarity: Fraction):
    def share(rows: pa.Table) -> pa.Table:
        """(run, set) where another set of similar size has the run among its rarest, too."""
        run, sets, sizes = (unpack(rows[c], k)[0] for c, k in (("runs", np.uint32), ("sets", np.int64), ("sizes", np.uint32)))
        order = np.lexsort((sets, sizes, run))
        run, sets, sizes = run[order], sets[order], sizes[order].astype(np.int64)
        fresh = np.r_[True, (run[1:] != run[:-1]) | (sets[1:] != sets[:-1])]
        run, sets, sizes = run[fresh], sets[fresh], sizes[fresh]
        close = (run[1:] == run[:-1]) & (sizes[1:] * similarity.numerator <= sizes[:-1] * similarity.denominator)
        keep = np.r_[close, False] | np.r_[False, close]
        named = run[keep].astype(np.int64) | (rows["owner"][0].as_py() << 32)
        return pa.table({"run": named, "set_id": sets[keep]})

    return share


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One text for each set in a slice, as compressed bytes, so that copies and texts take less room."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for rows in text_slices(batch, "text"):
            found = Shingles(rows["text"])
            sets, once = np.unique(found.set_ids(), return_index=True)
            sets, once = sets[found.sizes[once] > 0], once[found.sizes[once] > 0]
            texts = [t.encode() for t in rows["text"].take(pa.array(once)).to_pylist()]
            packed = pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(sets), packed, pa.array(map(len, texts), pa.int32())], names=["set_id", "packed", "n_bytes"])


def _unpack(packed: pa.Array, n_bytes: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    texts = [codec.decompress(p, n, asbytes=True).decode() if n else "" for p, n in zip(packed.to_pylist(), n_bytes.to_pylist(), strict=True)]
    return pa.array(texts, pa.string())


def _few(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(rows), 256):
        yield rows.slice(first, 256)


def _verify(similarity: Fraction):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _few(batch):
                a, b = (Shingles(_unpack(rows[f"packed_{x}"], rows[f"n_bytes_{x}"])) for x in "ab")
                key = lambda s: (s.text.astype(np.uint64) << np.uint64(HASH_BITS)) | s.values
                both = np.intersect1d(key(a), key(b), assume_unique=True) >> np.uint64(HASH_BITS)
                shared = np.bincount(both.astype(np.int64), minlength=len(rows))
                linked = shared * similarity.denominator >= (a.sizes + b.sizes - shared) * similarity.numerator
                yield pa.RecordBatch.from_arrays([rows["a"], rows["b"]], names=["a", "b"]).filter(pa.array(linked))

    return check


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Whether sets with these counts and sizes can share enough runs; one side may be a box's corner."""
    top, total = similarity.numerator, similarity.numerator + similarity.denominator
    return np.minimum(a, b).sum(1, dtype=np.int64) * total >= (size_a + size_b) * top


class CountTree:
    """An R-tree over count vectors sorted by size: each node has the upper corner and least size below it."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self.levels = [(vectors, sizes)]
        while len(self.levels[-1][1]) > LEAF:
            corners, least = self.levels[-1]
            first = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(corners, first), least[first]))

    def partners(self, k: int, similarity: Fraction) -> np.ndarray:
        """Rows behind row ``k`` that may link with it, found from the root down."""
        vectors, sizes = self.levels[0]
        nodes = np.arange(len(self.levels[-1][1]))
        for height in reversed(range(len(self.levels))):
            corners, least = self.levels[height]
            nodes = nodes[(nodes < len(least)) & ((nodes + 1) * LEAF**height > k + 1)]
            nodes = nodes[least[nodes] * similarity.numerator <= sizes[k] * similarity.denominator]
            nodes = nodes[may_link(corners[nodes], vectors[k], least[nodes], sizes[k], similarity)]
            if height:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        return nodes


def tree_join(vectors: np.ndarray, sizes: np.ndarray, component: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points in different components that may link, as row numbers; rows come by size."""
    tree = CountTree(vectors, sizes)
    left, right = [], []
    for k in range(len(sizes)):
        rows = tree.partners(k, similarity)
        rows = rows[component[rows] != component[k]]
        left.append(np.full(len(rows), k))
        right.append(rows)
    return np.concatenate(left), np.concatenate(right)


def leaf_join(tree: np.ndarray, vectors: np.ndarray, sizes: np.ndarray, component: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """The same for many trees of one leaf each, all at once; ``tree`` numbers them in order."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, LEAF):
        k = np.flatnonzero(tree[step:] == tree[:-step])
        if not len(k):
            break
        k = k[(component[k] != component[k + step]) & (sizes[k + step] * similarity.numerator <= sizes[k] * similarity.denominator)]
        k = k[may_link(vectors[k], vectors[k + step], sizes[k], sizes[k + step], similarity)]
        left.append(k)
        right.append(k + step)
    return np.concatenate(left), np.concatenate(right)


def _search(similarity: Fraction):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Candidates of all trees of a partition, whose rows come tree by tree and by size."""
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            tree = rows["tree"].to_numpy()
            last = int(np.searchsorted(tree, tree[-1]))
            held = rows.slice(last)
            yield _candidates(rows.slice(0, last), similarity)
        if held is not None:
            yield _candidates(held, similarity)

    return search


def _candidates(rows: pa.Table, similarity: Fraction) -> pa.RecordBatch:
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    sets = rows["set_id"].to_numpy()
    if len(sets):
        tree, sizes, component = (rows[c].to_numpy() for c in ("tree", "size", "component"))
        vectors = read_vectors(rows["vector"].to_pylist())
        first = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
        length = np.diff(np.append(first, len(tree)))
        for start, n in zip(first[length > LEAF], length[length > LEAF], strict=True):
            span = slice(start, start + n)
            a, b = tree_join(vectors[span], sizes[span], component[span], similarity)
            left.append(a + start)
            right.append(b + start)
        small = np.flatnonzero(np.repeat(length <= LEAF, length))
        a, b = leaf_join(tree[small], vectors[small], sizes[small], component[small], similarity)
        left.append(small[a])
        right.append(small[b])
    a, b = sets[np.concatenate(left)], sets[np.concatenate(right)]
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _possible(similarity: Fraction):
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that may still link by their wide vectors, folded to the narrower one's width."""
        total = similarity.numerator + similarity.denominator
        for batch in batches:
            keep = []
            for a, b, size_a, size_b in zip(*(batch[c].to_pylist() for c in ("wide_a", "wide_b", "size_a", "size_b")), strict=True):
                width = min(len(a), len(b))
                a, b = (np.frombuffer(x, np.uint8).reshape(-1, width).sum(0, dtype=np.int64) for x in (a, b))
                keep.append(int(np.minimum(a, b).sum()) * total >= (size_a + size_b) * similarity.numerator)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return possible


def _with_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's count vector, and a wide one of about six runs a group for closer bounds."""
    for batch in batches:
        for rows in _few(batch):
            found = Shingles(_unpack(rows["packed"], rows["n_bytes"]))
            vectors = pa.array(found.vectors(), pa.binary())
            wide = []
            for first, last in zip(found.first[:-1], found.first[1:], strict=True):
                width = max(64, 1 << (int(last - first) // 8).bit_length())
                counts = np.bincount((found.values[first:last] % np.uint64(width)).astype(np.int64), minlength=width)
                wide.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in ("set_id", "size", "packed", "n_bytes")), vectors, pa.array(wide, pa.binary())],
                names=["set_id", "size", "packed", "n_bytes", "vector", "wide"],
            )


def near_copies(documents: DataFrame, similarity: Fraction = Fraction(4, 5), key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: its key, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    A text's set holds its distinct runs of five words, A to Z lower-cased; a shorter text's only
    run is the whole. Null and wordless texts have an empty set and link with nothing, not even
    each other. Rows with equal or null keys are compared like any others; a null key is never the
    smallest one unless a component has no other. Other columns are left out. An
    empty table gives an empty result.
    """
    spark = documents.sparkSession
    partitions = shuffle_partitions(spark)
    kind = documents.select(F.col(key)).schema[0].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    folder = new_run_dir(spark, "near_copies")
    survey = write_table(rows.mapInArrow(_survey, f"key {kind}, set_id bigint, size bigint, cell int"), f"{folder}/survey")
    sets = survey.where("cell is null").select("key", "set_id", "size")

    rare = rows.mapInArrow(_rare_runs(_ranks(survey), similarity, 4 * partitions), "owner int, runs binary, sets binary, sizes binary")
    shared = write_table(rare.groupBy("owner").applyInArrow(_shared_runs(similarity), "run bigint, set_id bigint"), f"{folder}/shared")
    typical = shared.groupBy("set_id").agg(F.count("*").alias("n_shared"))
    candidates = typical.join(sets.groupBy("set_id").agg(F.first("size").alias("size")), "set_id")
    texts = write_table(
        rows.select("text")
        .mapInArrow(_pack, "set_id bigint, packed binary, n_bytes int")
        .join(candidates.select("set_id", "size"), "set_id")
        .dropDuplicates(["set_id"])
        .select("set_id", "size", "packed", "n_bytes")
        .mapInArrow(_with_vectors, "set_id bigint, size bigint, packed binary, n_bytes int, vector binary, wide binary"),
        f"{folder}/texts",
    )

    def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            named = texts.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
            pairs = pairs.join(named, side)
        return pairs

    def linked(pairs: DataFrame) -> DataFrame:
        possible = with_both(pairs, "size", "wide").mapInArrow(_possible(similarity), "a bigint, b bigint")
        return with_both(possible, "packed", "n_bytes").mapInArrow(_verify(similarity), "a bigint, b bigint")

    share = F.struct((F.col("n_shared") / F.col("size")).alias("share"), "set_id")
    hubs = shared.join(candidates, "set_id").groupBy("run").agg(F.max(share)["set_id"].alias("b"))
    stars = shared.join(hubs, "run").select(F.col("set_id").alias("a"), "b").where("a <> b").distinct()
    links = write_table(linked(stars), f"{folder}/stars")
    labels = connected_components(links).withColumnRenamed("node", "set_id")

    placed = shared.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    apart = (
        placed.groupBy("run")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low <> high")
        .select("run", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, mine).alias("x"), F.greatest(k, mine).alias("y")))
    trees = (
        placed.join(apart, "run")
        .select("run", "set_id", "component", F.explode(meetings).alias("at"))
        .select(F.xxhash64("run", "at").alias("tree"), "set_id", "component")
        .join(texts.select("set_id", "size", "vector"), "set_id")
        .repartition(partitions, "tree")
        .sortWithinPartitions("tree", "size")
        .mapInArrow(_search(similarity), "a bigint, b bigint")
        .distinct()
    )
    more = write_table(linked(trees), f"{folder}/links")
    labels = connected_components(links.union(more)).withColumnRenamed("node", "set_id")

    # The smallest key of a component goes to its sets in SPREAD parts, and from there to their documents.
    part = F.pmod(F.xxhash64("set_id"), F.lit(SPREAD)).cast("int")
    lowest = sets.where("size > 0").groupBy("set_id").agg(F.min("key").alias("low"))
    linked_sets = labels.join(lowest, "set_id").withColumn("part", part)
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    smallest = linked_sets.groupBy("component").agg(F.min("low").alias("component_id")).select("component", "component_id", parts)
    named = lowest.join(linked_sets.join(smallest, ["component", "part"]).select("set_id", "component_id"), "set_id", "left").select(
        "set_id", F.coalesce("component_id", "low").alias("component_id")
    )
    return sets.join(named, "set_id", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")
    )
