"""Episodes and what follows from them, on small made-up tables."""

import datetime as dt
import random
from collections import defaultdict

from builders import discharges
from wardline.plans import patient_jobs
from wardline.sources.storage import published_place, read_published

HIGH = dict(age=80, length_of_stay=20, department="Oncology", num_medications=14)


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def stay(record_id, patient, first, last, **more):
    return dict(record_id=record_id, patient_id=patient, admit_date=day(first), discharge_date=None if last is None else day(last)) | more


def save(spark, folder, rows):
    discharges(spark, rows).write.parquet(f"{folder}/discharges.parquet")
    return str(folder)


def test_chains_of_stays_form_one_episode(spark, tmp_path):
    rows = [
        stay(1, "p1", 0, 5), stay(2, " P1 ", 5, 9, facility_id="H2"), stay(3, "P1", 8, 8), stay(4, "P1", 3, 20), stay(5, "P1", 50, 51),
        stay(6, "P1", 82, 83), stay(7, "P2", 0, 0), stay(8, "P2", 1, 1), stay(9, "P2", 9, 8), stay(10, "P2", 3, None), stay(11, " ", 0, 1),
    ]
    got = sorted(map(tuple, patient_jobs.care_episodes(spark, save(spark, tmp_path, rows)).collect()))
    assert got == [
        ("P1", 1, day(0), day(20), 4, 2, 30, True),
        ("P1", 2, day(50), day(51), 1, 1, 31, False),
        ("P1", 3, day(82), day(83), 1, 1, None, False),
        ("P2", 1, day(0), day(0), 1, 1, 1, True),
        ("P2", 2, day(1), day(1), 1, 1, None, False),
    ]


def test_episodes_of_many_stays(spark, tmp_path):
    pick = random.Random(2)
    rows = [stay(k, f"P{pick.choice([0, 0, 0, 1, 2])}", s := pick.randrange(3000), s + pick.randrange(9), facility_id=f"H{pick.randrange(3)}") for k in range(600)]
    by_patient = defaultdict(list)
    for r in rows:
        by_patient[r["patient_id"]].append((r["admit_date"], r["discharge_date"], r["facility_id"]))
    want = []
    for patient, stays in by_patient.items():
        merged = []
        for first, last, site in sorted(stays):
            if merged and first <= merged[-1][1]:
                merged[-1] = [merged[-1][0], max(last, merged[-1][1]), merged[-1][2] + 1, merged[-1][3] | {site}]
            else:
                merged.append([first, last, 1, {site}])
        want += [(patient, k + 1, first, last, n, len(sites)) for k, (first, last, n, sites) in enumerate(merged)]
    got = patient_jobs.care_episodes(spark, save(spark, tmp_path, rows)).drop("days_to_next", "returned_30d").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_missing_outcomes(spark, tmp_path):
    unknown = dict(readmission_30d=None)
    rows = [
        stay(1, "P1", 0, 5, **unknown), stay(2, "P1", 5, 6, readmission_30d=0), stay(3, "P1", 36, 37, **unknown), stay(4, "P2", 70, 70, **unknown),
        stay(5, None, 0, 1, **unknown), stay(6, "P3", 9, 8, **unknown), stay(7, "P4", 100, 101, **unknown), stay(8, "P5", 69, 70, total_bill_usd=-9999.0, **unknown),
    ]
    data = save(spark, tmp_path / "data", rows)
    got = sorted(map(tuple, patient_jobs.recover_missing_outcomes(spark, data, f"{tmp_path}/out").collect()))
    none = "not traceable"
    assert got == [
        (1, 1, "returned", day(36)), (3, 0, "no return", None), (4, 0, "no return", None), (5, None, none, None), (6, None, none, None),
        (7, None, "too early", None), (8, 0, "no return", None),
    ]
    saved = read_published(spark, published_place(spark, data, "clean_with_outcomes", f"{tmp_path}/out"))
    assert sorted((r.record_id, r.readmission_30d) for r in saved.collect()) == [(1, 1), (2, 0), (3, 0), (4, 0)]


def test_admissions_at_other_facilities_count(spark, tmp_path):
    before = [stay(10 * k + n, f"P{k}", 40 * n, 40 * n + 1) for k in (1, 2, 3) for n in range(3)]
    rows = [*before, stay(90, "P1", 1, 2)]  # an overlapping stay is no further admission
    rows += [stay(15, "P1", 200, 201, prev_admissions_12m=None, **HIGH), stay(25, "P2", 200, 201, prev_admissions_12m=3, **HIGH), stay(35, "P3", 1000, 1001, prev_admissions_12m=0, **HIGH)]
    rows += [stay(45, "P4", 0, 1, prev_admissions_12m=1, discharge_disposition="AMA", **HIGH), stay(44, "P4", -9, -8), stay(43, "P4", -19, -18)]
    got = patient_jobs.cross_facility_alerts(spark, save(spark, tmp_path, rows)).collect()
    # 0.10 + 0.12 + 0.10 + 0.10 + 0.20 is 0.62; three admissions add 0.12, the disposition 0.07.
    assert sorted((r.record_id, r.reported_admissions, r.network_admissions, r.change, r.readmission_probability, r.alert_priority) for r in got) == [
        (15, None, 3, "new", 0.74, "URGENT"), (45, 1, 2, "raised", 0.69, "URGENT"),
    ]


def test_defects_that_hide_high_risk(spark, tmp_path):
    sick = HIGH | dict(prev_admissions_12m=3)
    changes = [
        {}, dict(patient_id=" "), dict(department=" oncology "), dict(department="Onkologie"), dict(department=None, discharge_disposition="AMA", readmission_30d=None),
        dict(total_bill_usd=-9999.0, patient_id=None), dict(age=1, department="x"),
    ]
    got = patient_jobs.hidden_high_risk(spark, save(spark, tmp_path, [dict(record_id=k) | sick | c for k, c in enumerate(changes)])).collect()
    odd = "unrecognised_department"
    assert sorted((r.record_id, r.readmission_probability, r.defects) for r in got) == [
        (1, 0.74, ["missing_patient_id"]), (2, 0.74, [odd]), (4, 0.71, ["missing_label", odd]), (5, 0.74, ["missing_patient_id", "sentinel_bill"]),
    ]
