"""The fitted classifier's laws, and the score table that a backlog run extends."""

import datetime as dt

import pytest

from builders import discharges
from wardline.plans import model_jobs
from wardline.plans.common import clean_current_rows, latest_current_rows
from wardline.sources.storage import published_place
from wardline.sources.tables import RISK_SCORE_SCHEMA, read_risk_scores


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_every_clean_record_gets_one_probability(spark, data_dir):
    got = {r.record_id: r for r in model_jobs.predict_probability(spark, data_dir).collect()}
    ids = [r.record_id for r in clean_current_rows(spark, data_dir, "age").select("record_id").collect()]
    assert sorted(got) == sorted(ids)
    assert all(0 <= r.probability <= 1 for r in got.values())
    classes = model_jobs.predict_class(spark, data_dir).collect()
    assert {r.record_id for r in classes} == {k for k, r in got.items() if r.split == "test"}
    for r in classes:
        if got[r.record_id].probability != 0.5:
            assert r.prediction == (got[r.record_id].probability > 0.5)


def test_held_out_metrics(spark, data_dir):
    got = model_jobs.train_and_evaluate(spark, data_dir).first()
    pairs = [(r.label, r.prediction) for r in model_jobs.predict_class(spark, data_dir).collect()]
    hits = sum(a == b == 1 for a, b in pairs)
    assert got.scorer == "gbt" and got.test_rows == len(pairs) and got.roc_auc >= 0.70
    assert got.accuracy == pytest.approx(sum(a == b for a, b in pairs) / len(pairs), abs=1e-4)
    assert got.recall == pytest.approx(hits / sum(a for a, _ in pairs), abs=1e-4)
    assert got.precision == pytest.approx(hits / sum(b for _, b in pairs), abs=1e-4)


def test_backlog_reasons(spark):
    at = lambda day: dt.datetime(2025, 3, day)
    current = discharges(spark, [dict(record_id=k, received_at=at(10)) for k in range(7)])
    scores = [
        (1, "a", None, at(12)),
        (1, "b", float("nan"), at(13)),
        (2, "a", 0.4, at(9)),
        (3, "a", 0.4, at(10)),
        (4, "a", 0.4, at(11)),
        (4, "b", None, at(12)),
        (5, "a", 0.4, at(9)),
        (5, "b", None, at(12)),
        (6, "a", 1.5, at(12)),
        (99, "a", 0.4, at(12)),
    ]
    got = model_jobs.backlog_of(current, spark.createDataFrame(scores, RISK_SCORE_SCHEMA)).collect()
    assert {r.record_id: r.reason for r in got} == {0: "unscored", 1: "unusable", 2: "corrected", 5: "corrected", 6: "unusable"}


def test_backlog_is_scored_once(spark, data_dir, tmp_path):
    first = model_jobs.score_backlog(spark, data_dir, str(tmp_path)).collect()
    assert {r.reason for r in first} == {"unscored", "unusable", "corrected"}
    assert len({r.record_id for r in first}) == len(first)
    assert all(0 <= r.readmission_probability <= 1 for r in first)
    table = spark.read.parquet(published_place(spark, data_dir, "scores", str(tmp_path)))
    stored = read_risk_scores(spark, data_dir).select("record_id", "model_version", "scored_at").distinct().count()
    assert table.count() == stored + len(first)
    assert model_jobs.backlog_of(latest_current_rows(spark, data_dir, "age"), table).count() == 0
    assert model_jobs.score_backlog(spark, data_dir, str(tmp_path)).count() == 0
    assert spark.read.parquet(published_place(spark, data_dir, "scores", str(tmp_path))).count() == stored + len(first)


def test_equal_features_get_equal_scores_and_odd_ones_a_score(spark, data_dir):
    model = model_jobs.fitted_model(spark, data_dir)
    rows = discharges(spark, [dict(record_id=k) for k in range(2)] + [dict(record_id=2, age=None, department="Unseen", num_medications=None)])
    got = [r.probability_raw for r in model_jobs.positive_probability(model, rows).orderBy("record_id").collect()]
    assert got[0] == got[1] and all(0 <= p <= 1 for p in got)
