"""Published results have one place, and CSV files give back every text (all rows are made up)."""

import pytest

from builders import discharges
from wardline.plans import alert_jobs, discharge_jobs
from wardline.plans.common import ALERT_COLUMNS
from wardline.sources.csv import read_csv, write_csv
from wardline.sources.storage import publish, publish_table, published_place, read_published
from wardline.sources.tables import DISCHARGE_SCHEMA

HIGH = dict(age=80, length_of_stay=20, department="Oncology", num_medications=14, prev_admissions_12m=3)
TEXTS = [None, "", " a ", "a,b", 'say "x"', '"', "a\nb", "a\r\nb", "\r", "x\n", "\\", " z ", "é漢", "NA", "\t", ",", 'a"b,\nc ']


def test_two_runs_leave_one_copy(spark, tmp_path):
    discharges(spark, [HIGH | dict(record_id=k, patient_id=f" P{k} ") for k in range(5)]).write.parquet(f"{tmp_path}/data/discharges.parquet")
    for _ in range(2):
        alerts = discharge_jobs.high_risk_alerts(spark, f"{tmp_path}/data", f"{tmp_path}/out")
    place = published_place(spark, f"{tmp_path}/data", "high_risk_alerts_csv", f"{tmp_path}/out")
    published = read_csv(spark, place, alerts.schema)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, alerts.collect()))
    assert [r.patient_id for r in published.orderBy("record_id").collect()] == [f" P{k} " for k in range(5)]


def test_a_failed_run_leaves_the_earlier_edition(spark, tmp_path):
    place = f"{tmp_path}/out/table"
    publish_table(spark.range(3), place)

    def fail(folder):
        spark.range(9).write.parquet(folder)
        raise RuntimeError("made to fail")

    with pytest.raises(RuntimeError, match="made to fail"):
        publish(spark, place, fail)
    assert read_published(spark, place).count() == 3
    assert publish_table(spark.range(4), place).count() == 4
    assert read_published(spark, f"{tmp_path}/out/none") is None


def test_texts_survive_csv_in_any_column_order(spark, tmp_path):
    rows = spark.createDataFrame([(k, t, k / 3, t) for k, t in enumerate(TEXTS)], "k int, t string, x double, u string")
    write_csv(rows.repartition(3), f"{tmp_path}/csv/a")
    write_csv(rows.select("u", "x", "t", "k"), f"{tmp_path}/csv/b")
    got = read_csv(spark, f"{tmp_path}/csv", rows.schema).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, 2 * list(map(tuple, rows.collect()))))


def test_files_with_other_columns(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text("t,more,k\nx,1,2\ny,1,no number\n")
    (tmp_path / "csv" / "b.csv").write_text("k\n3\n")
    (tmp_path / "csv" / "c.csv").write_text("")
    got = read_csv(spark, f"{tmp_path}/csv", spark.createDataFrame([], "k int, t string").schema).collect()
    assert sorted(map(tuple, got), key=str) == [(2, "x"), (3, None), (None, "y")]


def test_saved_records_are_not_cleaned_again(spark, tmp_path):
    rows = [HIGH | dict(record_id=1, patient_id=" a,\n'b' "), HIGH | dict(record_id=2, readmission_30d=None), dict(record_id=3)]
    saved = discharges(spark, rows)
    write_csv(saved.select(*DISCHARGE_SCHEMA.names[::-1]), f"{tmp_path}/saved")
    alerts = alert_jobs.alerts_from_saved_csv(spark, f"{tmp_path}/saved", f"{tmp_path}/out")
    assert alerts.columns == list(ALERT_COLUMNS)
    assert sorted((r.record_id, r.patient_id) for r in alerts.collect()) == [(1, " a,\n'b' "), (2, "P0000000001")]


def test_current_table_takes_over_later_arrivals(spark, tmp_path):
    import datetime as dt

    at = lambda day: dt.datetime(2025, 3, day)
    first = [dict(record_id=1, received_at=at(5), age=1), dict(record_id=2, received_at=at(5), age=2)]
    later = [dict(record_id=1, received_at=at(6), age=3), dict(record_id=2, received_at=at(4), age=4)]
    for rows in (first, later, later):
        data = f"{tmp_path}/data-{id(rows)}"
        discharges(spark, rows).write.mode("overwrite").parquet(f"{data}/discharges.parquet")
        current = discharge_jobs.current_discharges(spark, data, f"{tmp_path}/out")
    assert sorted((r.record_id, r.age, r.versions, r.first_received_at.day) for r in current.collect()) == [(1, 3, 2, 5), (2, 2, 2, 4)]
