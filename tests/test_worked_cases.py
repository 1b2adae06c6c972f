"""Small tables written by the tests (invented values), with results worked out by hand."""

import datetime as dt

from builders import discharges
from wardline.plans import discharge_jobs, operations_jobs, score_jobs
from wardline.sources.csv import read_csv
from wardline.sources.tables import DISCHARGE_SCHEMA, FACILITY_SCHEMA, RISK_SCORE_SCHEMA


def _scans(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _at(day: int) -> dt.datetime:
    return dt.datetime(2025, 3, day, 6)


def test_silent_senders(spark, tmp_path):
    received = [("A", 1), ("A", 1), ("A", 2), ("A", 5), ("B", 1), ("B", 2), ("B", 3), ("B", 4), ("B", 5), ("C", 3)]
    rows = [dict(record_id=i, facility_id=f, received_at=_at(d)) for i, (f, d) in enumerate(received)]
    discharges(spark, rows).write.parquet(f"{tmp_path}/discharges.parquet")
    names = [("A", "Alder", None, None, 5), ("D", "Dale", None, None, 5)]
    spark.createDataFrame(names, FACILITY_SCHEMA).write.parquet(f"{tmp_path}/facilities.parquet")
    day = lambda n: dt.date(2025, 3, n)
    assert sorted(map(tuple, operations_jobs.silent_senders(spark, str(tmp_path)).collect())) == [
        ("A", "Alder", day(3), day(4), 2, False),
        ("C", None, day(1), day(2), 2, False),
        ("C", None, day(4), day(5), 2, True),
        ("D", "Dale", day(1), day(5), 5, True),
    ]


def test_alert_cutoff_tradeoff(spark, tmp_path):
    labels = [1, 0, 1, 0, None]
    discharges(spark, [dict(record_id=i, readmission_30d=y) for i, y in enumerate(labels)]).write.parquet(f"{tmp_path}/discharges.parquet")
    scores = [(0, "v1", 0.9), (1, "v1", 0.5), (2, "v1", 0.5), (3, "v1", 0.1), (4, "v1", 0.8), (1, "v2", 0.3), (2, "v1", 0.5)]
    spark.createDataFrame([(*s, _at(1)) for s in scores], RISK_SCORE_SCHEMA).write.parquet(f"{tmp_path}/risk_scores.parquet")
    assert sorted(map(tuple, score_jobs.alert_cutoff_tradeoff(spark, str(tmp_path)).collect())) == [
        ("v1", 0.1, 4, 2, 0, 0.5, 1.0),
        ("v1", 0.5, 3, 2, 0, 2 / 3, 1.0),
        ("v1", 0.9, 1, 1, 1, 1.0, 0.5),
        ("v2", 0.3, 1, 0, 0, 0.0, 0.0),
    ]


def test_versions_merge_only_the_columns_a_job_uses(spark, small_dir):
    plan = _scans(discharge_jobs.department_weight_lookup(spark, small_dir))
    assert "ReadSchema: struct<record_id:bigint,department:string,received_at:timestamp>" in plan
    assert "source_file" not in _scans(discharge_jobs.high_risk_alerts_frame(spark, small_dir))


def test_csv_columns_bind_by_header_name(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('department,extra,record_id\n"Heart, lung",x,7\n')
    row = read_csv(spark, str(tmp_path / "rows.csv"), DISCHARGE_SCHEMA).first()
    assert (row.record_id, row.department, row.age) == (7, "Heart, lung", None)
