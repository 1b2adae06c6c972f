"""Alert history and outreach on small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest

from builders import discharges
from wardline.plans import alert_jobs, discharge_jobs
from wardline.sources.tables import FACILITY_SCHEMA, RISK_SCORE_SCHEMA

HIGH = dict(age=80, length_of_stay=20, department="Oncology", num_medications=14, prev_admissions_12m=3)


def at(day, hour=6, minute=0, month=3):
    return dt.datetime(2025, month, day, hour, minute)


def versions(record_id, *changes):
    """One row for each change, a day apart; some are sent twice."""
    rows = [dict(record_id=record_id, received_at=at(k + 1)) | change for k, change in enumerate(changes)]
    return rows + rows[:1]


@pytest.fixture
def feed(spark, tmp_path):
    low = dict(age=20)
    rows = versions(1, HIGH, HIGH | dict(total_bill_usd=5.0), HIGH | dict(age=90), low, HIGH)  # closes and opens again
    rows += versions(2, low, low) + versions(3, HIGH, HIGH | dict(readmission_30d=None)) + versions(4, HIGH | dict(patient_id=" "), HIGH)
    discharges(spark, rows).write.parquet(f"{tmp_path}/discharges.parquet")
    return str(tmp_path)


def test_alert_history(spark, feed):
    got = [(r.record_id, r.age, r.valid_from.day, r.valid_to and r.valid_to.day, r.versions) for r in alert_jobs.alert_history(spark, feed).collect()]
    assert sorted(got) == [(1, 80, 1, 3, 2), (1, 80, 5, None, 1), (1, 90, 3, 4, 1), (3, 80, 1, 2, 1), (4, 80, 2, None, 1)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_open_periods_are_the_alerts_of_any_moment(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    history = alert_jobs.alert_history(spark, data)
    moment = "2025-12-01 00:00:00"
    past = alert_jobs.read_discharges(spark, data).where(f"received_at <= timestamp'{moment}'")
    past.write.parquet(f"{tmp_path}/discharges.parquet")
    valid = {None: "valid_to is null", moment: f"valid_from <= timestamp'{moment}' and (valid_to is null or valid_to > timestamp'{moment}')"}
    for when, where in ((None, data), (moment, str(tmp_path))):
        alerts = discharge_jobs.high_risk_alerts_frame(spark, where)
        assert sorted(map(tuple, history.where(valid[when]).select(*alerts.columns).collect())) == sorted(map(tuple, alerts.collect()))


def test_outreach_schedule(spark, tmp_path):
    cases = {
        1: ("A", [(at(5, 7, 30), HIGH)]),  # Wednesday, on the run: call by Friday, escalate on Monday
        2: ("A", [(at(5, 7, 31), HIGH), (at(9), HIGH | dict(age=90))]),  # a minute late; the correction moves nothing
        3: ("B", [(at(28), HIGH)]),  # the clocks go forward on Sunday, 30 March
        4: ("none", [(at(4), HIGH), (at(5), dict(age=20)), (at(6), HIGH)]),
        5: ("A", [(at(5), HIGH), (at(6), dict(age=20))]),
    }
    rows = [dict(record_id=k, facility_id=f, received_at=when) | row for k, (f, sent) in cases.items() for when, row in sent]
    discharges(spark, rows).write.parquet(f"{tmp_path}/discharges.parquet")
    sites = [("A", "Alder", None, "America/Chicago", 5), ("B", "Birch", None, "Europe/Berlin", 5)]
    spark.createDataFrame(sites, FACILITY_SCHEMA).write.parquet(f"{tmp_path}/facilities.parquet")
    day = lambda n, month=3: dt.date(2025, month, n)
    want = [
        (1, "A", "URGENT", at(5, 7, 30), at(5, 7, 30), at(7, 7, 30), "2025-03-07 01:30", day(10)),
        (2, "A", "URGENT", at(5, 7, 31), at(6, 7, 30), at(8, 7, 30), "2025-03-08 01:30", day(10)),
        (3, "B", "URGENT", at(28), at(28, 7, 30), at(30, 7, 30), "2025-03-30 09:30", day(31)),
        (4, "none", "URGENT", at(6), at(6, 7, 30), at(8, 7, 30), None, None),
    ]
    assert sorted(map(tuple, alert_jobs.outreach_schedule(spark, str(tmp_path)).collect())) == want


def test_model_alerts(spark, tmp_path):
    rows = [dict(record_id=k, num_medications=m, length_of_stay=s) for k, m, s in [(1, 10, 8), (2, 10, None), (3, 1, 1), (4, 1, 1), (5, 1, 1), (6, 1, 1)]]
    discharges(spark, rows).write.parquet(f"{tmp_path}/discharges.parquet")
    scores = [(1, 0.9, 1), (1, 0.66, 2), (2, 0.6501, 1), (3, 0.65, 1), (4, float("nan"), 1), (5, 1.5, 1), (6, 0.9, 1), (6, None, 2)]
    spark.createDataFrame([(k, "v", p, at(d)) for k, p, d in scores], RISK_SCORE_SCHEMA).write.parquet(f"{tmp_path}/risk_scores.parquet")
    got = {r.record_id: (r.readmission_probability, r.intervention_note) for r in alert_jobs.model_alert_export(spark, str(tmp_path)).collect()}
    assert {k: p for k, (p, _) in got.items()} == {1: 0.66, 2: 0.6501}
    assert "driven primarily by high medication burden and long length of stay. " in got[1][1]
    assert "driven primarily by high medication burden and recent complex discharge. " in got[2][1]
