"""Properties of the ranking, versioning, sampling and sink helpers."""

import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import discharges
from wardline.operators.cleaning import clean_rows
from wardline.operators.ranking import cumulative_before, global_positions, grouped_row_number
from wardline.operators.sampling import inject_defects, stratified_quotas, stratified_split
from wardline.operators.versions import current_versions, merge_current
from wardline.sources.csv import read_csv, write_csv
from wardline.sources.tables import DISCHARGE_SCHEMA


def test_global_positions_equal_a_plain_row_number(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", " c"])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, d int, s string").repartition(7)
    order = [F.col("d").asc_nulls_last(), F.col("s"), F.col("k")]
    got = {r.k: r.position for r in global_positions(df, order).collect()}
    want = {r.k: r.p for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_grouped_row_number_spans_blocks(spark):
    rows = [("g1" if i % 3 else "g2", i * 7) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o int").repartition(5)
    got = {(r.g, r.o): r.n for r in grouped_row_number(df, ["g"], "o", block_size=16).collect()}
    w = Window.partitionBy("g").orderBy("o")
    want = {(r.g, r.o): r.n for r in df.select("g", "o", F.row_number().over(w).alias("n")).collect()}
    assert got == want


def test_cumulative_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y"]), v, rng.randint(1, 4)) for v in range(120) for _ in [0]]
    df = spark.createDataFrame(rows, "g string, v int, m long")
    got = {(r.g, r.v): r.m_before for r in cumulative_before(df, ["g"], "v", ["m"], buckets=8).collect()}
    for g, v, _ in rows:
        assert got[(g, v)] == sum(m for g2, v2, m in rows if g2 == g and v2 < v)


def test_stratified_split_exact_and_layout_free(spark):
    rows = [(i, 1 if i % 7 < 3 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "record_id long, label int")
    a = stratified_split(df.repartition(3), seed=42)
    b = stratified_split(df.repartition(11).orderBy(F.rand(1)), seed=42)
    counts = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    quotas = stratified_quotas({0: sum(1 for _, y in rows if y == 0), 1: sum(1 for _, y in rows if y == 1)})
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]
    assert quotas[0] + quotas[1] == 200
    assert {(r.record_id, r.split) for r in a.collect()} == {(r.record_id, r.split) for r in b.collect()}


def test_inject_defects_counts_are_exact_and_gate_sees_them(spark):
    df = discharges(spark, [dict(record_id=i, patient_id=f"P{i:010d}") for i in range(1, 301)])
    out = inject_defects(df)
    counts = {r.defect: r["count"] for r in out.groupBy("defect").count().collect()}
    assert counts == {"missing_id": 25, "missing_label": 30, "sentinel_bill": 15, "none": 230}
    assert out.filter(F.col("patient_id").isNull()).count() == 25
    assert clean_rows(out).count() == 230


def test_merging_batches_in_any_order_equals_one_merge(spark):
    import datetime as dt

    t = [dt.datetime(2025, 3, d, 6, 0) for d in range(5, 10)]
    rows = [
        dict(record_id=1, received_at=t[0], readmission_30d=None),
        dict(record_id=1, received_at=t[0], readmission_30d=None),
        dict(record_id=1, received_at=t[2], readmission_30d=1),
        dict(record_id=2, received_at=t[1]),
        dict(record_id=2, received_at=t[4], total_bill_usd=-9999.0),
        dict(record_id=3, received_at=t[3]),
    ]
    full = current_versions(discharges(spark, rows))
    later, earlier = discharges(spark, rows[2:]), discharges(spark, rows[:3])
    cur, ledger = merge_current(None, None, later)
    cur, ledger = merge_current(cur, ledger, earlier)
    cur, ledger = merge_current(cur, ledger, earlier)
    key = lambda df: sorted(tuple(r) for r in df.select(*full.columns).collect())
    assert key(cur) == key(full)
    by_id = {r.record_id: r for r in full.collect()}
    assert by_id[1].versions == 2 and by_id[1].readmission_30d == 1 and by_id[1].first_received_at == t[0]


def test_cleaning_is_idempotent(spark):
    df = discharges(spark, [dict(record_id=1, patient_id="  "), dict(record_id=2, total_bill_usd=None),
                            dict(record_id=3, total_bill_usd=-9999.0), dict(record_id=4, readmission_30d=2)])
    once = clean_rows(df)
    assert sorted(r.record_id for r in once.collect()) == [2, 4]
    assert clean_rows(once).count() == once.count()


def test_csv_round_trip_keeps_commas_quotes_and_nulls(spark):
    # An invented note with a comma and quotes.
    rows = [dict(record_id=1, patient_id='P1, "quoted"', department=None, total_bill_usd=None)]
    df = discharges(spark, rows)
    path = tempfile.mkdtemp(prefix="wardline-csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, DISCHARGE_SCHEMA).collect()[0]
    assert back.patient_id == 'P1, "quoted"' and back.department is None and back.total_bill_usd is None
    assert back.received_at == df.collect()[0].received_at


def test_approximate_profile_is_close_and_exact_when_small(spark, odd_dir):
    from wardline.operators.profiling import approximate_profile, column_profile
    from wardline.sources.tables import read_discharges

    df = read_discharges(spark, odd_dir)
    exact = {r.column_name: r for r in column_profile(df).collect()}
    for r in approximate_profile(df).collect():
        want = exact[r.column_name].distinct_values
        assert r.missing == exact[r.column_name].missing
        if want <= 100:
            assert r.distinct_estimate == want
        else:
            assert abs(r.distinct_estimate - want) <= 0.05 * want
    medians = {r.column_name: r.median_estimate for r in approximate_profile(df).collect()}
    ages = sorted(x.age for x in df.select("age").dropna().collect())
    rank = sum(1 for a in ages if a < medians["age"])
    assert abs(rank - len(ages) // 2) <= 0.01 * len(ages) + sum(1 for a in ages if a == medians["age"])


def test_upsert_of_receipt_batches_equals_full_merge_on_odd_rows(spark, odd_dir):
    from wardline.sources.tables import read_discharges

    feed = read_discharges(spark, odd_dir)
    seconds = F.unix_seconds("received_at")
    lo, hi = feed.select(F.percentile_approx(seconds, [0.33, 0.66], 1000)).first()[0]
    batches = [
        feed.filter(seconds <= lo),
        feed.filter((seconds > lo) & (seconds <= hi)),
        feed.filter(seconds > hi),
    ]
    cur, ledger = None, None
    for b in (batches[2], batches[0], batches[1], batches[0]):
        cur, ledger = merge_current(cur, ledger, b)
    full = current_versions(feed)
    cols = full.columns
    rows = lambda df: sorted(tuple(r) for r in df.select(*cols).collect())
    assert rows(cur) == rows(full)


def test_previous_in_group_matches_window_lag_for_a_hot_group(spark):
    import datetime as dt

    from wardline.operators.ranking import previous_in_group

    rng = random.Random(11)
    base = dt.date(2025, 1, 1)
    rows = [("hot", i, base + dt.timedelta(days=rng.randint(0, 3)), f"H{i % 3}") for i in range(400)]
    rows += [(f"p{i}", 1000 + i, base + dt.timedelta(days=i % 5), "H9") for i in range(30)]
    df = spark.createDataFrame(rows, "g string, k long, d date, f string").repartition(6)
    got = previous_in_group(df, ["g"], "d", "k", ["f"], block_bits=3)
    got = {r.k: (r.position, r.previous.k if r.previous else None, r.previous.f if r.previous else None)
           for r in got.collect()}
    w = Window.partitionBy("g").orderBy("d", "k")
    want = df.select(
        "k", F.row_number().over(w).alias("p"), F.lag("k").over(w).alias("pk"), F.lag("f").over(w).alias("pf")
    )
    assert got == {r.k: (r.p, r.pk, r.pf) for r in want.collect()}


def test_approx_bill_quantiles_rank_within_one_percent(spark, odd_dir):
    import math
    from collections import defaultdict

    from wardline.plans.profile_jobs import approx_bill_quantiles
    from wardline.sources.tables import read_discharges

    bills = defaultdict(list)
    for r in read_discharges(spark, odd_dir).select("facility_id", "total_bill_usd").collect():
        if r.total_bill_usd is not None and r.total_bill_usd != -9999:
            bills[r.facility_id].append(r.total_bill_usd)
    got = {r.facility_id: r for r in approx_bill_quantiles(spark, odd_dir).collect()}
    assert set(got) == set(bills)
    for facility, values in bills.items():
        values.sort()
        n = len(values)
        assert got[facility].bills == n
        for q, v in ((0.5, got[facility].p50), (0.9, got[facility].p90), (0.99, got[facility].p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
