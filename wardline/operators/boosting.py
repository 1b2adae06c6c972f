"""Gradient-boosted trees for a 0/1 label, grown level by level from sums that Spark's tasks make.

Each record is kept as one small number per input column: the bin of a number, or the place of a
category's value. Tasks hold blocks of such records with their score so far. For each level of a tree
they sum slope and curvature of the log loss by node and bin; only these sums, whose size does not depend on
the number of records, reach the driver, which picks the best question for each node. A number is asked whether it
lies above a bin, a category whether it has one given value (its 0/1 indicator).

Slopes and curvatures are whole multiples of ``1 / UNIT``, whose sums are exact, so that the model does
not depend on the order of rows or their partitions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.presets import GbtSettings

UNIT = 1 << 24
BLOCK_ROWS = 1 << 15
MAX_COMBINED = 1 << 12  # combinations of bins whose sums fit a core's cache
KEEP = 4  # trees after which scores are stored; storing them takes longer than adding a few trees to them again
RESTART = 20  # trees after which scores are made anew from the records, so that a lost one needs few steps


@dataclass(frozen=True)
class Tree:
    """A full binary tree: node ``k`` has the children ``2k + 1`` and ``2k + 2``; ``values`` are those of its leaves."""

    columns: list[int]
    bins: list[int]
    values: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """What records are asked and what the answers add to their log odds.

    ``bounds`` has the upper bounds of each number's bins but the last, ``medians`` what stands for a missing
    number, and ``levels`` the known values of each category.
    """

    numeric: list[str]
    categories: list[str]
    medians: list[float]
    bounds: list[list[float]]
    levels: list[list[str]]
    base: float
    trees: list[Tree] = field(default_factory=list)

    @property
    def widths(self) -> list[int]:
        """How many bins each column has; a category has one more for missing and unknown values."""
        return [len(x) + 1 for x in (*self.bounds, *self.levels)]

    @property
    def n_features(self) -> int:
        return len(self.numeric) + sum(self.widths[len(self.numeric) :])

    def inputs(self) -> list[Column]:
        return [*(F.col(c).cast("double") for c in self.numeric), *(F.col(c) for c in self.categories)]

    def encode(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """The bin of every record (second axis) in every column."""
        cells = np.empty((len(columns), len(columns[0])), np.min_scalar_type(max(self.widths)))
        numbers = len(self.numeric)
        for k, (column, median, bounds) in enumerate(zip(columns[:numbers], self.medians, self.bounds, strict=True)):
            cells[k] = np.searchsorted(bounds, pc.fill_null(column, median).to_numpy(zero_copy_only=False))
        for k, (column, levels) in enumerate(zip(columns[numbers:], self.levels, strict=True), numbers):
            cells[k] = pc.fill_null(pc.index_in(column, pa.array(levels, column.type)), len(levels)).to_numpy(zero_copy_only=False)
        return cells

    def nodes(self, tree: Tree, cells: np.ndarray, depth: int) -> np.ndarray:
        """Where each record stands in a level of the tree."""
        node = np.zeros(cells.shape[1], np.int64 if depth > 7 else np.uint8)
        for level in range(depth):
            right = np.zeros(len(node), bool)
            for k in range(1 << level):
                column, at = tree.columns[(1 << level) - 1 + k], tree.bins[(1 << level) - 1 + k]
                answer = cells[column] > at if column < len(self.numeric) else cells[column] == at
                right |= answer & (node == k)
            node = 2 * node + right
        return node

    def added(self, trees: list[Tree], cells: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """``scores`` with what ``trees`` add to them."""
        for tree in trees:
            scores = scores + np.take(tree.values, self.nodes(tree, cells, len(tree.values).bit_length() - 1))
        return scores

    def probability(self) -> Column:
        """The probability of label 1 for a row that has the input columns."""

        def chance(*columns: pa.Array) -> pa.Array:
            cells = self.encode(columns)
            return pa.array(_chance(self.added(self.trees, cells, np.full(cells.shape[1], self.base))))

        return F.arrow_udf(chance, "double")(*self.inputs())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one line of JSON into a new folder."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.text(path)


def load_boosted_trees(spark: SparkSession, path: str) -> BoostedTrees:
    held = json.loads(spark.read.text(path).first()[0])
    return BoostedTrees(**{**held, "trees": [Tree(**t) for t in held["trees"]]})


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-scores))


def _bins(rows: DataFrame, numeric: Sequence[str], categories: Sequence[str], max_bins: int) -> tuple[BoostedTrees, int]:
    """A model without trees, and the number of rows. Bins have about equal shares of the records.

    Exact quantiles take memory for each distinct value, of which whole numbers such as ages and counts have few.
    """
    shares = [0.5, *(k / max_bins for k in range(1, max_bins))]
    found = rows.agg(
        F.count("label").alias("n"),
        F.sum("label").alias("positives"),
        *(F.percentile(F.col(c).cast("double"), F.array(*map(F.lit, shares))).alias(c) for c in numeric),
        *(F.collect_set(F.nullif(F.col(c), F.lit(""))).alias(c) for c in categories),
    ).first()
    if not found["n"]:
        raise ValueError("there are no labelled rows to learn from")
    quantiles = [found[c] or [0.0] for c in numeric]
    odds = (found["positives"] + 0.5) / (found["n"] - found["positives"] + 0.5)
    bounds, levels = [sorted(set(q[1:])) for q in quantiles], [sorted(found[c]) for c in categories]
    return BoostedTrees(list(numeric), list(categories), [q[0] for q in quantiles], bounds, levels, float(np.log(odds))), found["n"]


def _blocks(rows: DataFrame, n_rows: int, model: BoostedTrees) -> RDD:
    """(bins, labels) of some ``BLOCK_ROWS`` records each, spread evenly over as many cores as have work."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def block() -> pa.RecordBatch:
            cells, labels = (np.concatenate(x, axis=-1) for x in zip(*held, strict=True))
            return pa.RecordBatch.from_pydict({"cells": [cells.tobytes()], "labels": [labels.tobytes()]})

        for batch in batches:
            held.append((model.encode(batch.columns[1:]), batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint8)))
            n += len(batch)
            if n >= BLOCK_ROWS:
                yield block()
                held, n = [], 0
        if n:
            yield block()

    def unpack(row) -> tuple[np.ndarray, np.ndarray]:
        kind = np.min_scalar_type(max(model.widths))
        return np.frombuffer(row.cells, kind).reshape(len(model.widths), -1), np.frombuffer(row.labels, np.uint8)

    inputs = [c.alias(f"input_{k}") for k, c in enumerate(model.inputs())]
    packed = rows.select("label", *inputs).mapInArrow(pack, "cells binary, labels binary")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return packed.repartition(min(cores, -(-n_rows // BLOCK_ROWS))).rdd.map(unpack)


def _together(widths: Sequence[int]) -> list[range]:
    """Neighbouring columns that are counted together, as their bins have few combinations."""
    groups, first = [], 0
    for k in range(1, len(widths) + 1):
        if k == len(widths) or math.prod(widths[first : k + 1]) > MAX_COMBINED:
            groups.append(range(first, k))
            first = k
    return groups


def _sums(model: BoostedTrees, newest: list[Tree], tree: Tree, level: int):
    """For a block: slopes and curvatures by node of ``level`` and bin, all columns' bins in a row.

    ``newest`` are the finished trees that the block's scores lack. Going over the records is the dear part, so
    they are summed by the combined bins of a few columns at once, and each column's sums are made from those.
    """
    widths = model.widths
    groups = _together(widths)

    def add_up(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        cells, labels, scores = block
        chance = _chance(model.added(newest, cells, scores))
        weights = np.rint((labels - chance) * UNIT), np.rint(chance * (1 - chance) * UNIT)
        node = model.nodes(tree, cells, level)
        sums = []
        for group in groups:
            shape = (1 << level, *(widths[k] for k in group))
            at = node.astype(np.min_scalar_type(math.prod(shape)))
            for k in group:
                at *= widths[k]
                at += cells[k]
            combined = [np.bincount(at, w, math.prod(shape)).reshape(shape) for w in weights]
            for axis in range(1, len(shape)):
                others = tuple(x for x in range(1, len(shape)) if x != axis)
                sums.append([x.sum(axis=others) for x in combined])
        return np.concatenate(sums, axis=2)

    return add_up


def _grow(model: BoostedTrees, tree: Tree, sums: np.ndarray, settings: GbtSettings) -> None:
    """Add the level that ``sums`` are about: for each node, the question that lowers the loss most."""
    edges = np.cumsum([0, *model.widths])
    worth = lambda slope, curve: slope**2 / (curve + 1)
    tree.values.clear()
    for slopes, curves in zip(*(sums / UNIT), strict=True):
        whole = slopes[: edges[1]].sum(), curves[: edges[1]].sum()
        best = (1e-9, 0, model.widths[0], (0.0, 0.0))  # without a useful question all go left
        for k, (first, last) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            right = slopes[first:last], curves[first:last]
            if k < len(model.numeric):
                right = tuple(total - np.cumsum(x) for total, x in zip(whole, right, strict=True))
            left = whole[0] - right[0], whole[1] - right[1]
            gains = worth(*left) + worth(*right) - worth(*whole)
            at = int(gains.argmax())
            if gains[at] > best[0]:
                best = (gains[at], k, at, (right[0][at], right[1][at]))
        _, column, at, right = best
        tree.columns.append(column)
        tree.bins.append(at)
        for slope, curve in ((whole[0] - right[0], whole[1] - right[1]), right):
            tree.values.append(float(settings.learning_rate * slope / (curve + 1)))


def fit_boosted_trees(rows: DataFrame, numeric: Sequence[str], categories: Sequence[str], settings: GbtSettings) -> BoostedTrees:
    """Learn column ``label`` (0 or 1) from numbers and categories; ``rows`` are read twice."""
    model, n_rows = _bins(rows, numeric, categories, settings.max_bins)
    records = _blocks(rows, n_rows, model).persist(StorageLevel.MEMORY_AND_DISK)

    def rescored(trees: list[Tree]) -> RDD:
        return records.map(lambda b: (*b, model.added(trees, b[0], np.full(len(b[1]), model.base))))

    scored, before, newest = rescored([]).persist(StorageLevel.MEMORY_AND_DISK), None, []
    try:
        for n in range(1, settings.trees + 1):
            tree = Tree([], [], [])
            for level in range(settings.depth):
                _grow(model, tree, scored.map(_sums(model, newest, tree, level)).reduce(np.add), settings)
                if before is not None:
                    before.unpersist()
                    before = None
            model.trees.append(tree)
            newest = [*newest, tree]
            if n % KEEP == 0 and n < settings.trees:
                before = scored
                scored = rescored(list(model.trees)) if n % RESTART == 0 else before.map(lambda b, newest=newest: (*b[:2], model.added(newest, b[0], b[2])))
                scored.persist(StorageLevel.MEMORY_AND_DISK)
                newest = []
    finally:
        scored.unpersist()
        records.unpersist()
    return model
