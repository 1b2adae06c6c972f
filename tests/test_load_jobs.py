"""Loading feed files and notices about failing ones, on small made-up files."""

import random

import pytest

from wardline.plans import load_jobs
from wardline.presets import FEED_COLUMNS, NOTICE_FALLBACK
from wardline.sources.storage import published_place, read_published
from wardline.sources.tables import FEED_LINE_SCHEMA, read_feed_lines

ROW = dict(zip(FEED_COLUMNS, "P1,50,Cardiology,2025-03-01,2025-03-04,3,Home,Private,0,5,12000.5,0".split(","), strict=True))


def feed_file(name, *changes, columns=FEED_COLUMNS):
    lines = [",".join(columns), *(",".join((ROW | c)[n] for n in columns) for c in changes)]
    return [(name, k + 1, line) for k, line in enumerate(lines)]


FILES = [
    feed_file("in/A/2025-03-06/b.csv", {}, dict(patient_id="P2"), {}),
    feed_file("in/A/2025-03-05/a.csv", dict(total_bill_usd="12000.50"), columns=FEED_COLUMNS[::-1]),
    feed_file("in/A/2025-03-07/c.csv", dict(patient_id="P3"), dict(patient_id="")),
    feed_file("in/B/2025-03-05/a.csv", {}, dict(age="")),
    feed_file("in/B/2025-03-06/a.csv", dict(age="x"), dict(patient_id="p1")),
    feed_file("in/B/2025-03-07/empty.csv"),
]
WANT = [
    ("A", "in/A/2025-03-05/a.csv", 2, "P1", 50, 3),
    ("A", "in/A/2025-03-06/b.csv", 3, "P2", 50, 1),
    ("B", "in/B/2025-03-05/a.csv", 2, "P1", 50, 1),
    ("B", "in/B/2025-03-05/a.csv", 3, "P1", None, 2),
    ("B", "in/B/2025-03-06/a.csv", 3, "p1", 50, 1),
]


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3, 4, 5]], [[4, 0], [5, 2], [0, 1], [3], [3, 4]]])
def test_any_batches_give_the_same_table(spark, tmp_path, batches):
    for batch in batches:
        lines = spark.createDataFrame([line for k in batch for line in FILES[k]], FEED_LINE_SCHEMA)
        loaded = load_jobs.load_lines(lines, f"{tmp_path}/loads")
    got = loaded.select("facility_id", "file_name", "line_no", "patient_id", "age", "times_sent").collect()
    assert sorted(map(tuple, got), key=str) == sorted(WANT, key=str)
    rejected = read_published(spark, f"{tmp_path}/loads/quarantine").select("file_name", "line_no").collect()
    assert sorted(map(tuple, rejected)) == [("in/A/2025-03-07/c.csv", 2), ("in/A/2025-03-07/c.csv", 3)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_feed_in_halves(spark, request, folder, tmp_path):
    data = request.getfixturevalue(folder)
    whole = load_jobs.load_feed_files(spark, data, f"{tmp_path}/whole")
    lines = read_feed_lines(spark, data)
    for half in (0, 1, 1):
        halves = load_jobs.load_lines(lines.where(f"pmod(hash(file_name), 2) = {half}"), f"{tmp_path}/halves")
    assert sorted(map(str, whole.collect())) == sorted(map(str, halves.collect()))
    assert published_place(spark, data, "feed_loads", f"{tmp_path}/whole") == f"{tmp_path}/whole/feed_loads"


def test_notices(spark, tmp_path):
    pick, replies = random.Random(1), {
        "none": None, "no json": "sorry", "cut": '{"choices": [{"message": {"content": "x"}}]', "other": '{"choices": []}', "blank": '{"choices": [{"message": {"content": " \\n"}}]}',
        "good": '{"choices": [{"message": {"content": "\\n Feed blocked.\\n"}}]}',
    }
    lines = [line for name in replies for line in feed_file(name, *[dict(patient_id="")] * pick.randint(1, 3))] + feed_file("passes", {}) + feed_file("empty")
    spark.createDataFrame(lines, FEED_LINE_SCHEMA).write.parquet(f"{tmp_path}/feed_lines.parquet")
    table = spark.createDataFrame(list(replies.items()), "file_name string, reply string")
    asked = []

    def client(requests):
        asked.extend(requests.collect())
        return requests.join(table, "file_name", "left")

    got = {r.file_name: (r.notice, r.from_model) for r in load_jobs.data_team_notices(spark, str(tmp_path), client, f"{tmp_path}/out").collect()}
    assert got == {name: (NOTICE_FALLBACK, False) for name in [*replies, "empty"]} | {"good": ("Feed blocked.", True)}
    assert sorted(r.file_name for r in asked) == sorted(got)
    assert {r.request for r in asked if r.file_name == "empty"} == {
        "Today's data feed is blocked. Missing patient IDs: 0. Missing outcomes: 0. Bad billing codes: 0. Rewrite into 2 plain-language sentences for clinical ops."
    }
