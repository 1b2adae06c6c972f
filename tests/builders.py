"""Small discharge rows built inside the tests (invented values, not real patients)."""

import datetime as dt

from wardline.sources.tables import DISCHARGE_COLUMNS, DISCHARGE_SCHEMA

BASE = dict(
    record_id=1,
    facility_id="H0001",
    patient_id="P0000000001",
    age=50,
    department="Cardiology",
    admit_date=dt.date(2025, 3, 1),
    discharge_date=dt.date(2025, 3, 4),
    length_of_stay=3,
    discharge_disposition="Home",
    insurance_type="Private",
    prev_admissions_12m=0,
    num_medications=5,
    total_bill_usd=12000.0,
    readmission_30d=0,
    received_at=dt.datetime(2025, 3, 5, 6, 0, 0),
    source_file="incoming/H0001/2025-03-05/discharges_000_000001.csv",
)


def discharge(**overrides):
    row = dict(BASE)
    row.update(overrides)
    return tuple(row[c] for c in DISCHARGE_COLUMNS)


def discharges(spark, rows):
    return spark.createDataFrame([discharge(**r) for r in rows], DISCHARGE_SCHEMA)
