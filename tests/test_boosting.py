"""Boosted trees learn from sums over blocks of records; all rows are made up."""

import numpy as np
import pytest
from pyspark import RDD

from wardline.operators import boosting
from wardline.presets import GbtSettings

SETTINGS = GbtSettings(trees=22, depth=2)


@pytest.fixture(scope="module")
def rows(spark):
    pick = np.random.default_rng(5)
    found = []
    for _ in range(400):
        age, ward = int(pick.integers(0, 90)), ["A", "B", "C", "", None][pick.integers(0, 5)]
        found.append((int((age > 60) != (ward == "B")), None if age == 7 else age, ward))
    return spark.createDataFrame(found, "label int, age int, ward string")


def test_the_order_of_rows_does_not_change_the_model(spark, rows, monkeypatch, tmp_path):
    model = boosting.fit_boosted_trees(rows, ["age"], ["ward"], SETTINGS)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 50)
    assert boosting.fit_boosted_trees(rows.orderBy("age", "ward").repartition(3), ["age"], ["ward"], SETTINGS) == model
    assert len(model.trees) == 22 and model.levels == [["A", "B", "C"]] and model.n_features == 5
    model.save(spark, f"{tmp_path}/model")
    assert boosting.load_boosted_trees(spark, f"{tmp_path}/model") == model
    scored = rows.withColumn("p", model.probability()).collect()
    assert sum((r.p > 0.5) == r.label for r in scored) > 380


def test_one_label_and_columns_without_values(spark):
    rows = spark.createDataFrame([(1, None, None)] * 3, "label int, age int, ward string")
    model = boosting.fit_boosted_trees(rows, ["age"], ["ward"], SETTINGS)
    assert all(0.5 < r.p <= 1 for r in rows.withColumn("p", model.probability()).collect())
    with pytest.raises(ValueError, match="no labelled rows"):
        boosting.fit_boosted_trees(rows.limit(0), ["age"], ["ward"], SETTINGS)


def test_columns_are_counted_together_and_summed_apart(monkeypatch):
    pick, widths, counted, count = np.random.default_rng(6), [5, 300, 64, 22, 8, 17], [], np.bincount
    bounds = [list(range(w - 1)) for w in widths]
    model = boosting.BoostedTrees(list("abcdef"), [], [0.0] * 6, bounds, [], 0.1)
    cells = np.stack([pick.integers(0, w, 5000) for w in widths]).astype(np.uint16)
    labels, scores = pick.integers(0, 2, 5000).astype(np.uint8), pick.normal(size=5000)
    done, tree = boosting.Tree([2], [30], [-0.5, 0.5]), boosting.Tree([1, 0, 3], [150, 2, 9], [])
    monkeypatch.setattr(np, "bincount", lambda *args: counted.append(args) or count(*args))
    got = boosting._sums(model, [done], tree, 2)((cells, labels, scores))
    assert len(counted) == 6  # for slopes and curvatures, three groups of columns
    node = np.where(cells[1] > 150, 2 + (cells[3] > 9), cells[0] > 2)
    chance = 1 / (1 + np.exp(-scores - np.where(cells[2] > 30, 0.5, -0.5)))
    for sums, weights in zip(got, (labels - chance, chance * (1 - chance)), strict=True):
        want = [[np.rint(weights * boosting.UNIT)[(node == k) & (c == at)].sum() for c, w in zip(cells, widths, strict=True) for at in range(w)] for k in range(4)]
        assert np.array_equal(sums, want)


def test_scores_are_not_stored_for_every_tree(rows, monkeypatch):
    stored, persist = [], RDD.persist
    monkeypatch.setattr(RDD, "persist", lambda self, level: stored.append(self) or persist(self, level))
    assert len(boosting.fit_boosted_trees(rows, ["age"], ["ward"], SETTINGS).trees) == 22
    assert len(stored) == 7  # the records, the first scores, and those after 4, 8, 12, 16 and 20 trees
