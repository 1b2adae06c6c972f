"""The split and model follow the input's files, not only the folder's name."""

from builders import discharges

from wardline.functions import parse_int_text
from wardline.operators.model import fit_model
from wardline.plans import model_jobs
from wardline.plans.model_jobs import stratified_split
from wardline.presets import GbtSettings


def test_changed_files_give_a_new_split(spark, tmp_path):
    folder = str(tmp_path / "data")
    for n in (20, 50):
        rows = [{"record_id": k, "readmission_30d": k % 2} for k in range(n)]
        discharges(spark, rows).write.mode("overwrite").parquet(f"{folder}/discharges.parquet")
        split = stratified_split(spark, folder)
        assert split.count() == n and split.where("split = 'test'").count() == n // 5


def test_whole_numbers_are_not_rounded_into_being(spark):
    texts = ["3", "3.0", "3.00000000001", "3.5", "x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    got = rows.orderBy("k").select(parse_int_text("t").alias("n")).collect()
    assert [r.n for r in got] == [3, 3, None, None, None]


def test_versions_are_merged_once_for_split_training_and_scoring(spark, tmp_path, monkeypatch):
    folder, merges, merge = str(tmp_path / "data"), [], model_jobs.clean_current_rows
    rows = [{"record_id": k, "age": 20 + k, "readmission_30d": (0, 1, 2, 0, 1)[k % 5]} for k in range(50)]
    discharges(spark, rows).write.parquet(f"{folder}/discharges.parquet")
    monkeypatch.setattr(model_jobs, "clean_current_rows", lambda *args: merges.append(args) or merge(*args))
    monkeypatch.setattr(model_jobs, "fit_model", lambda train, cache_key: fit_model(train, cache_key, GbtSettings(trees=2)))
    split = {r.record_id: r.split for r in model_jobs.predict_probability(spark, folder).collect()}
    assert sorted(split) == list(range(50)) and {k for k, part in split.items() if part is None} == set(range(2, 50, 5))
    assert {r.record_id for r in model_jobs.predict_class(spark, folder).collect()} == {k for k, part in split.items() if part == "test"}
    assert model_jobs.train_and_evaluate(spark, folder).first().test_rows == 8
    assert len(merges) == 1
