"""Reports that fit or group stored scores and labels, against plain computations."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from builders import discharges
from wardline.operators.regression import fit_logistic
from wardline.plans import score_jobs
from wardline.sources.tables import RISK_SCORE_SCHEMA


def test_logistic_fit_is_the_minimum():
    pick = np.random.default_rng(4)
    terms, labels, counts = pick.integers(0, 2, (60, 5)).astype(float), pick.integers(0, 2, 60).astype(float), pick.integers(1, 50, 60).astype(float)
    weights = fit_logistic(terms, labels, counts, 0.005)

    def loss(w):
        z = w[0] + terms @ w[1:]
        return (counts * (np.log1p(np.exp(z)) - labels * z)).sum() / counts.sum() + 0.005 * (w[1:] ** 2).sum()

    for k in range(6):
        for step in (1e-4, -1e-4):
            assert loss(weights + step * np.eye(6)[k]) > loss(weights)


def test_refit_scorecard(spark, small_dir, tmp_path):
    got = {r.term: r for r in score_jobs.refit_scorecard(spark, small_dir).collect()}
    assert len(got) == 11 and got["intercept"].set_weight == 0.10 and got["Oncology"].set_weight == 0.20
    assert got["prev_admissions_12m"].odds_ratio > 1
    rows = [dict(record_id=k, age=a, department=d, readmission_30d=1) for k, (a, d) in enumerate([(80, "Oncology"), (None, "x"), (75, None)])]
    discharges(spark, rows).write.parquet(f"{tmp_path}/discharges.parquet")
    one_label = {r.term: (r.odds_ratio, r.records) for r in score_jobs.refit_scorecard(spark, str(tmp_path)).collect()}
    assert (one_label["intercept"], one_label["age"], one_label["Oncology"], one_label["Neurology"]) == ((None, 3), (None, 2), (None, 1), (None, 0))


def save_scores(spark, folder, scores, **columns):
    """One record for each (label, {version: probability})."""
    at = dt.datetime(2025, 3, 1)
    discharges(spark, [dict(record_id=k, readmission_30d=y) | {c: v[k] for c, v in columns.items()} for k, (y, _) in enumerate(scores)]).write.parquet(
        f"{folder}/discharges.parquet"
    )
    rows = [(k, version, p, at) for k, (_, found) in enumerate(scores) for version, p in found.items()]
    spark.createDataFrame([*rows, rows[0]], RISK_SCORE_SCHEMA).write.parquet(f"{folder}/risk_scores.parquet")
    return str(folder)


def test_calibrated_scores(spark, tmp_path):
    scores = [(1, {"a": 0.2}), (0, {"a": 0.3}), (0, {"a": 0.4}), (1, {"a": 0.8}), (0, {"a": 0.8}), (1, {"a": 0.9})]
    scores += [(None, {"a": p}) for p in (0.1, 0.35, 0.6, 0.95)] + [(None, {"b": 0.7}), (1, {"a": float("nan")}), (1, {"a": 1.2})]
    got = {r.record_id: r for r in score_jobs.calibrated_scores(spark, save_scores(spark, tmp_path, scores)).collect()}
    # The first three scores share the rate 1/3, the two at 0.8 have 1/2; 0.6 lies halfway between 0.4 and 0.8.
    want = [1 / 3, 1 / 3, 1 / 3, 0.5, 0.5, 1, 1 / 3, 1 / 3, 5 / 12, 1, None]
    assert [got[k].calibrated for k in range(11)] == pytest.approx(want) and len(got) == 11
    assert (got[3].risk_tier, got[3].calibrated_tier, got[8].calibrated_tier) == ("High", "Medium", "Medium")


def test_calibration_merges_stored_scores_once(spark, tmp_path):
    got = score_jobs.calibrated_scores(spark, save_scores(spark, tmp_path, [(1, {"a": 0.2, "b": 0.4}), (0, {"a": 0.3})]))
    assert got.inputFiles() and not any(str(tmp_path) in f for f in got.inputFiles())


def test_recall_blind_spots(spark, tmp_path):
    pick = np.random.default_rng(6)
    n = 60
    scores = [(int(pick.integers(0, 2)), {v: round(float(pick.random()), 5) for v in "ab"}) for _ in range(n)]
    columns = dict(department=[["X", "Y", None][k % 3] for k in range(n)], discharge_disposition=["Home"] * n, insurance_type=[["P", "Q"][k % 2] for k in range(n)], age=[[74, 75, None][k % 5 % 3] for k in range(n)])
    got = score_jobs.recall_blind_spots(spark, save_scores(spark, tmp_path, scores, **columns)).collect()
    names = ("department", "discharge_disposition", "insurance_type", "age_group")
    counts, overall = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for k, (label, found) in enumerate(scores):
        age = columns["age"][k]
        values = dict(zip(names, (columns["department"][k], "Home", columns["insurance_type"][k], age and ("75+" if age >= 75 else "under 75")), strict=True))
        for version, p in found.items() if label else ():
            groups = [(version, "+".join(c), *(values[n] if n in c else None for n in names)) for size in range(1, 5) for c in combinations(names, size)]
            for cell in [*(counts[g] for g in groups), overall[version]]:
                cell[0] += 1
                cell[1] += round(p, 4) < 0.65
    assert {tuple(r)[:6]: [r.returned, r.missed] for r in got} == counts and len(got) == len(counts)
    for r in got:
        all_, missed = overall[r.model_version]
        assert r.recall == pytest.approx(1 - r.missed / r.returned) and r.gap == pytest.approx(r.recall - 1 + missed / all_)
