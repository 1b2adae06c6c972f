"""Confusion metrics and exact ROC AUC against brute-force pair counting."""

import itertools
import random

from wardline.operators.metrics import classifier_report, roc_auc


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(400)]
    got = roc_auc(spark.createDataFrame(rows, "label int, score double")).first().roc_auc
    assert abs(got - _brute_auc(rows)) < 1e-12


def test_auc_edge_cases(spark):
    tied = spark.createDataFrame([(0, 0.5), (1, 0.5), (1, 0.5)], "label int, score double")
    assert roc_auc(tied).first().roc_auc == 0.5
    one_class = spark.createDataFrame([(1, 0.2), (1, 0.9)], "label int, score double")
    assert roc_auc(one_class).first().roc_auc is None


def test_no_positive_predictions_give_zero_ratios(spark):
    df = spark.createDataFrame([(1, 0.1), (0, 0.2), (1, 0.3)], "label int, score double")
    r = classifier_report(df, "label", "score").first()
    assert (r.tp, r.fp, r.tn, r.fn) == (0, 0, 1, 2)
    assert r.precision == 0.0 and r.recall == 0.0 and r.f1 == 0.0
    assert abs(r.accuracy - 1 / 3) < 1e-12
