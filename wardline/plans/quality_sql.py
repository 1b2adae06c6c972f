"""Reference SQL (DuckDB dialect) for the audit, validation and gate jobs."""

_BLANK_ID = "(patient_id IS NULL OR regexp_matches(patient_id, '^[\\s\u00a0]*$'))"

RULE_FAILURE_COUNTS = f"""
    count(*) AS n,
    count(*) FILTER (WHERE {_BLANK_ID}) AS f0,
    count(*) FILTER (WHERE readmission_30d IS NULL) AS f1,
    count(*) FILTER (WHERE readmission_30d NOT IN (0, 1)) AS f2,
    count(*) FILTER (WHERE total_bill_usd < 500 OR total_bill_usd > 200000) AS f3,
    count(*) FILTER (WHERE department NOT IN
        ('Cardiology', 'Oncology', 'Orthopedics', 'Neurology', 'General Medicine')) AS f4"""

_RULE_ROWS = """
    SELECT 'patient_id present' AS rule, f0 AS f, n FROM c UNION ALL
    SELECT 'readmission_30d present', f1, n FROM c UNION ALL
    SELECT 'readmission_30d in [0,1]', f2, n FROM c UNION ALL
    SELECT 'total_bill_usd in [500, 200000]', f3, n FROM c UNION ALL
    SELECT 'department approved', f4, n FROM c"""

VALIDATION_REPORT_SQL = f"""
WITH c AS (SELECT {RULE_FAILURE_COUNTS} FROM discharges), r AS ({_RULE_ROWS})
SELECT rule, f = 0 AS success, CAST(n - f AS BIGINT) AS passed, CAST(f AS BIGINT) AS failed FROM r"""

SUITE_SUCCESS_SQL = f"""
WITH c AS (SELECT {RULE_FAILURE_COUNTS} FROM discharges), r AS ({_RULE_ROWS})
SELECT bool_and(f = 0) AS success, CAST(count(*) FILTER (WHERE f = 0) AS INTEGER) AS rules_passed,
    5 AS rules_total FROM r"""

RULE_PASS_COUNTS_SQL = f"""
WITH c AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE NOT {_BLANK_ID}) AS p0,
    count(*) FILTER (WHERE readmission_30d IS NOT NULL) AS p1,
    count(*) FILTER (WHERE readmission_30d IN (0, 1)) AS p2,
    count(*) FILTER (WHERE total_bill_usd BETWEEN 500 AND 200000) AS p3,
    count(*) FILTER (WHERE department IN
        ('Cardiology', 'Oncology', 'Orthopedics', 'Neurology', 'General Medicine')) AS p4
    FROM discharges)
SELECT 'patient_id present' AS rule, CAST(p0 AS BIGINT) AS passed, CAST(n AS BIGINT) AS total FROM c UNION ALL
SELECT 'readmission_30d present', CAST(p1 AS BIGINT), CAST(n AS BIGINT) FROM c UNION ALL
SELECT 'readmission_30d in [0,1]', CAST(p2 AS BIGINT), CAST(n AS BIGINT) FROM c UNION ALL
SELECT 'total_bill_usd in [500, 200000]', CAST(p3 AS BIGINT), CAST(n AS BIGINT) FROM c UNION ALL
SELECT 'department approved', CAST(p4 AS BIGINT), CAST(n AS BIGINT) FROM c"""

DEPARTMENT_READMISSION_RATE_SQL = """
SELECT department, CAST(count(*) AS BIGINT) AS labelled_rows, avg(readmission_30d) AS rate
FROM discharges WHERE department IS NOT NULL AND readmission_30d IS NOT NULL GROUP BY department"""

TOP_READMISSION_DEPARTMENT_SQL = (
    "SELECT department, rate FROM (" + DEPARTMENT_READMISSION_RATE_SQL + ") ORDER BY rate DESC, department LIMIT 1"
)

DATA_AUDIT_SQL = f"""
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS total_rows,
        CAST(count(*) FILTER (WHERE {_BLANK_ID}) AS BIGINT) AS missing_patient_id,
        CAST(count(*) FILTER (WHERE readmission_30d IS NULL) AS BIGINT) AS missing_label,
        CAST(count(*) FILTER (WHERE total_bill_usd = -9999) AS BIGINT) AS sentinel_bills
    FROM discharges),
t AS ({TOP_READMISSION_DEPARTMENT_SQL})
SELECT total_rows, missing_patient_id, round_even(100.0 * missing_patient_id / total_rows, 2)
    AS missing_patient_id_pct, missing_label, sentinel_bills, t.department AS top_department,
    t.rate AS top_department_rate
FROM c LEFT JOIN t ON true"""

_COLUMNS = (
    ("record_id", False),
    ("facility_id", True),
    ("patient_id", True),
    ("age", False),
    ("department", True),
    ("admit_date", False),
    ("discharge_date", False),
    ("length_of_stay", False),
    ("discharge_disposition", True),
    ("insurance_type", True),
    ("prev_admissions_12m", False),
    ("num_medications", False),
    ("total_bill_usd", False),
    ("readmission_30d", False),
    ("received_at", False),
    ("source_file", True),
)


def _missing_count(name: str, text: bool) -> str:
    if text:
        return f"count(*) FILTER (WHERE {name} IS NULL OR regexp_matches({name}, '^[\\s\u00a0]*$'))"
    return f"count(*) FILTER (WHERE {name} IS NULL)"


MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, CAST({_missing_count(name, text)} AS BIGINT) AS missing, "
    f"round_even(100.0 * {_missing_count(name, text)} / count(*), 2) AS missing_pct FROM discharges"
    for name, text in _COLUMNS
)

FACILITY_DAILY_GATE_SQL = f"""
SELECT facility_id, CAST(received_at AS DATE) AS received_day, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE {_BLANK_ID}) AS BIGINT) AS missing_patient_id,
    CAST(count(*) FILTER (WHERE readmission_30d IS NULL) AS BIGINT) AS missing_label,
    CAST(count(*) FILTER (WHERE total_bill_usd = -9999) AS BIGINT) AS sentinel_bills,
    CASE WHEN count(*) FILTER (WHERE {_BLANK_ID} OR readmission_30d IS NULL OR total_bill_usd = -9999) > 0
         THEN 'BLOCKED' ELSE 'OK' END AS status
FROM discharges GROUP BY 1, 2"""

VALIDATION_BY_FACILITY_SQL = f"""
WITH c0 AS (SELECT facility_id, {RULE_FAILURE_COUNTS} FROM discharges GROUP BY facility_id),
c AS (SELECT f.facility_id, f.facility_name, coalesce(n, 0) AS n, coalesce(f0, 0) AS f0,
        coalesce(f1, 0) AS f1, coalesce(f2, 0) AS f2, coalesce(f3, 0) AS f3, coalesce(f4, 0) AS f4
      FROM facilities f LEFT JOIN c0 USING (facility_id)),
r AS (
    SELECT facility_id, facility_name, 'patient_id present' AS rule, f0 AS f, n FROM c UNION ALL
    SELECT facility_id, facility_name, 'readmission_30d present', f1, n FROM c UNION ALL
    SELECT facility_id, facility_name, 'readmission_30d in [0,1]', f2, n FROM c UNION ALL
    SELECT facility_id, facility_name, 'total_bill_usd in [500, 200000]', f3, n FROM c UNION ALL
    SELECT facility_id, facility_name, 'department approved', f4, n FROM c)
SELECT facility_id, facility_name, rule, f = 0 AS success, CAST(n - f AS BIGINT) AS passed,
    CAST(f AS BIGINT) AS failed FROM r"""
