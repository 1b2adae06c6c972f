"""Reference SQL (DuckDB dialect) for the feed-file jobs, over a ``feed_lines`` view."""

_TEXT_WS = "[\\s\u00a0\ufeff]"
_FIELD_EDGE = "'^[ \\t\\r]+|[ \\t\\r]+$'"

_COLUMNS = (
    "patient_id",
    "age",
    "department",
    "admit_date",
    "discharge_date",
    "length_of_stay",
    "discharge_disposition",
    "insurance_type",
    "prev_admissions_12m",
    "num_medications",
    "total_bill_usd",
    "readmission_30d",
)


def _field(name: str) -> str:
    return f"nullif(regexp_replace(parts[list_position(names, '{name}')], {_FIELD_EDGE}, '', 'g'), '') AS {name}"


RECORDS_CTE = f"""
l AS (SELECT file_name, line_no, line, NOT regexp_matches(line, '^{_TEXT_WS}*$') AS nb FROM feed_lines),
lay AS (SELECT file_name, min(line_no) FILTER (WHERE nb) AS header_no, max(line_no) FILTER (WHERE nb) AS last_no
        FROM l GROUP BY file_name),
hdr AS (
    SELECT lay.*, CASE WHEN l.line IS NULL THEN NULL ELSE list_transform(
        string_split(regexp_replace(l.line, '^{_TEXT_WS}+', ''), ','),
        lambda x: regexp_replace(x, {_FIELD_EDGE}, '', 'g')) END AS names
    FROM lay LEFT JOIN l ON l.file_name = lay.file_name AND l.line_no = lay.header_no),
rec AS (
    SELECT l.file_name, l.line_no, h.names, string_split(CASE WHEN l.line_no = h.last_no
        THEN regexp_replace(l.line, '{_TEXT_WS}+$', '') ELSE l.line END, ',') AS parts
    FROM l JOIN hdr h USING (file_name) WHERE l.line_no > h.header_no AND l.line_no <= h.last_no),
txt AS (SELECT file_name, line_no, {", ".join(_field(c) for c in _COLUMNS)} FROM rec)"""

_DEC = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _int(name: str) -> str:
    d = f"CASE WHEN regexp_matches({name}, {_DEC}) THEN TRY_CAST({name} AS DECIMAL(38, 10)) END"
    return (
        f"CASE WHEN ({d}) = floor({d}) AND ({d}) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({d} AS INTEGER) END AS {name}"
    )


def _date(name: str) -> str:
    return f"CASE WHEN regexp_matches({name}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({name} AS DATE) END AS {name}"


TYPED_CTE = (
    RECORDS_CTE
    + f""",
typed AS (SELECT file_name, line_no, patient_id, {_int("age")}, department, {_date("admit_date")},
    {_date("discharge_date")}, {_int("length_of_stay")}, discharge_disposition, insurance_type,
    {_int("prev_admissions_12m")}, {_int("num_medications")},
    CASE WHEN regexp_matches(total_bill_usd, {_DEC}) THEN TRY_CAST(total_bill_usd AS DOUBLE) END AS total_bill_usd,
    {_int("readmission_30d")} FROM txt)"""
)

GATE_CTE = (
    TYPED_CTE
    + """,
counts AS (SELECT t.file_name, count(*) AS n,
        count(*) FILTER (WHERE t.patient_id IS NULL) AS mi,
        count(*) FILTER (WHERE t.readmission_30d IS NULL) AS ml,
        count(*) FILTER (WHERE y.total_bill_usd = -9999) AS sb
    FROM txt t JOIN typed y USING (file_name, line_no) GROUP BY t.file_name),
gate AS (
    SELECT lay.file_name,
        CASE WHEN coalesce(n, 0) = 0 THEN 'ERROR'
             WHEN coalesce(mi, 0) + coalesce(ml, 0) + coalesce(sb, 0) > 0 THEN 'BLOCKED' ELSE 'OK' END AS status,
        CAST(coalesce(n, 0) AS BIGINT) AS total_patients, CAST(coalesce(mi, 0) AS BIGINT) AS missing_patient_ids,
        CAST(coalesce(ml, 0) AS BIGINT) AS missing_readmission, CAST(coalesce(sb, 0) AS BIGINT) AS sentinel_bills
    FROM lay LEFT JOIN counts USING (file_name)),
issues AS (
    SELECT file_name, 1 AS position, 'Missing patient_ids: ' || missing_patient_ids AS issue FROM gate
        WHERE status <> 'ERROR' UNION ALL
    SELECT file_name, 2, 'Missing readmission_30d: ' || missing_readmission FROM gate WHERE status <> 'ERROR'
    UNION ALL
    SELECT file_name, 3, 'Sentinel -9999 bills: ' || sentinel_bills FROM gate WHERE status <> 'ERROR' UNION ALL
    SELECT file_name, 1, 'No data received' FROM gate WHERE status = 'ERROR'),
high AS (SELECT * FROM txt WHERE regexp_matches(readmission_30d, '^\\+?0*1([^0-9].*)?$')),
roster AS (
    SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS n, line_no,
        patient_id, age, department, total_bill_usd FROM high),
roster_lines AS (
    SELECT file_name, n, line_no, n || '. Patient ' || coalesce(patient_id, 'UNKNOWN') || ' | Age: '
        || coalesce(age, '') || ' | Dept: ' || coalesce(department, '') || ' | Bill: $'
        || coalesce(total_bill_usd, '') AS line FROM roster),
labels AS (
    SELECT lay.file_name, CAST(coalesce(h, 0) AS BIGINT) AS high_risk, CAST(0 AS BIGINT) AS medium_risk,
        CAST(coalesce(n, 0) - coalesce(h, 0) AS BIGINT) AS low_risk, CAST(coalesce(n, 0) AS BIGINT) AS total_patients,
        CAST(coalesce(h, 0) AS BIGINT) AS urgent_count
    FROM lay LEFT JOIN (SELECT file_name, count(*) AS n,
        count(*) FILTER (WHERE regexp_matches(readmission_30d, '^\\+?0*1([^0-9].*)?$')) AS h
        FROM txt GROUP BY file_name) USING (file_name))"""
)

FEED_TEXT_ROWS_SQL = "WITH" + RECORDS_CTE + "\nSELECT * FROM txt"

FEED_TYPED_ROWS_SQL = "WITH" + TYPED_CTE + "\nSELECT * FROM typed"

FEED_FILL_DEFAULTS_SQL = (
    "WITH"
    + TYPED_CTE
    + """
SELECT file_name, line_no, coalesce(patient_id, 'UNKNOWN') AS patient_id, coalesce(department, 'Unknown')
    AS department, coalesce(age, 0) AS age, coalesce(length_of_stay, 0) AS length_of_stay,
    coalesce(prev_admissions_12m, 0) AS prev_admissions_12m, coalesce(num_medications, 0) AS num_medications
FROM typed"""
)

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in _COLUMNS) + "]"

FEED_HEADER_CHECK_SQL = (
    "WITH"
    + RECORDS_CTE
    + f""",
h2 AS (SELECT file_name, coalesce(names, []::VARCHAR[]) AS nm FROM hdr),
rc AS (SELECT file_name, count(*) AS records FROM txt GROUP BY file_name),
pos AS (SELECT file_name, nm, list_transform(list_filter({_EXPECTED}, lambda x: list_contains(nm, x)),
    lambda x: list_position(nm, x)) AS p FROM h2)
SELECT file_name, CAST(len(nm) AS INTEGER) AS header_columns,
    list_filter({_EXPECTED}, lambda x: NOT list_contains(nm, x)) AS missing_columns,
    list_filter(nm, lambda x: NOT list_contains({_EXPECTED}, x)) AS extra_columns,
    p <> list_sort(p) AS reordered, CAST(coalesce(records, 0) AS BIGINT) AS records
FROM pos LEFT JOIN rc USING (file_name)"""
)

FEED_QUALITY_GATE_SQL = "WITH" + GATE_CTE + "\nSELECT * FROM gate"

FEED_QUALITY_ISSUES_SQL = (
    "WITH" + GATE_CTE + "\nSELECT file_name, CAST(position AS INTEGER) AS position, issue FROM issues"
)

FEED_LABEL_SUMMARY_SQL = "WITH" + GATE_CTE + "\nSELECT * FROM labels"

URGENT_ROSTER_SQL = "WITH" + GATE_CTE + "\nSELECT file_name, n, line_no, line FROM roster_lines"

MORNING_FEED_CHECK_SQL = (
    "WITH"
    + GATE_CTE
    + """,
iss AS (SELECT file_name, list(issue ORDER BY position) AS data_quality_issues FROM issues GROUP BY file_name),
rl AS (SELECT file_name, string_agg(line, chr(10) ORDER BY n) AS lines FROM roster_lines GROUP BY file_name)
SELECT g.file_name, g.status, i.data_quality_issues, lb.high_risk, lb.medium_risk, lb.low_risk, g.total_patients,
    lb.urgent_count,
    CASE WHEN g.status = 'ERROR' THEN 'No data available.'
         WHEN lb.high_risk = 0 THEN 'No URGENT patients today.'
         ELSE 'URGENT patients requiring immediate follow-up:' || chr(10) || rl.lines END AS urgent_line
FROM gate g JOIN labels lb USING (file_name) JOIN iss i USING (file_name) LEFT JOIN rl USING (file_name)"""
)

ROUTE_BY_STATUS_SQL = (
    "WITH"
    + GATE_CTE
    + """
SELECT r.file_name, 'care_team' AS audience, r.n AS seq, r.line AS text
FROM roster_lines r JOIN gate g USING (file_name) WHERE g.status = 'OK'
UNION ALL
SELECT g.file_name, 'care_team', 1, 'No URGENT patients today.' FROM gate g
WHERE g.status = 'OK' AND NOT EXISTS (SELECT 1 FROM roster_lines r WHERE r.file_name = g.file_name)
UNION ALL
SELECT i.file_name, 'data_team', CAST(i.position AS INTEGER), i.issue
FROM issues i JOIN gate g USING (file_name) WHERE g.status <> 'OK'"""
)

DIGEST_CTE = (
    GATE_CTE
    + """,
okf AS (SELECT file_name, CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS run_date
        FROM gate WHERE status = 'OK'),
sl AS (
    SELECT y.*, coalesce(y.department, 'Unknown') AS dept FROM typed y JOIN txt t USING (file_name, line_no)
    JOIN okf USING (file_name) WHERE t.discharge_date = strftime(okf.run_date - 1, '%Y-%m-%d')),
sc AS (
    SELECT *, least(greatest(0.08 + 0.09 * coalesce(prev_admissions_12m, 0)
        + CASE WHEN coalesce(length_of_stay, 0) >= 10 THEN 0.08 ELSE 0 END
        + CASE WHEN coalesce(num_medications, 0) >= 12 THEN 0.06 ELSE 0 END
        + CASE WHEN coalesce(age, 0) >= 75 THEN 0.05 ELSE 0 END
        + coalesce(CASE dept WHEN 'Cardiology' THEN 0.12 WHEN 'Oncology' THEN 0.14 WHEN 'Orthopedics' THEN 0.09
            WHEN 'Neurology' THEN 0.10 WHEN 'General Medicine' THEN 0.11 END, 0.08), 0.02), 0.95) AS p FROM sl),
tiers AS (SELECT *, CASE WHEN p >= 0.65 THEN 'High' WHEN p >= 0.40 THEN 'Medium' ELSE 'Low' END AS tier FROM sc),
tot AS (
    SELECT okf.file_name, CAST(count(t.tier) FILTER (WHERE t.tier = 'High') AS BIGINT) AS high,
        CAST(count(t.tier) FILTER (WHERE t.tier = 'Medium') AS BIGINT) AS medium,
        CAST(count(t.tier) FILTER (WHERE t.tier = 'Low') AS BIGINT) AS low,
        CAST(count(t.tier) FILTER (WHERE t.tier = 'High' AND coalesce(t.prev_admissions_12m, 0) >= 2) AS BIGINT)
            AS urgent_count
    FROM okf LEFT JOIN tiers t USING (file_name) GROUP BY okf.file_name),
urg AS (
    SELECT file_name, line_no, patient_id, dept AS department,
        '\u26a0\ufe0f Patient ' || patient_id || ' \u2014 ' || dept
        || ' \u2014 Patient is High risk mainly due to prior admissions (' || coalesce(prev_admissions_12m, 0)
        || ') and length of stay (' || coalesce(length_of_stay, 0) || ' days).' AS urgent_line
    FROM tiers WHERE tier = 'High' AND coalesce(prev_admissions_12m, 0) >= 2),
digest AS (
    SELECT g.file_name, g.status, g.missing_patient_ids, g.missing_readmission, g.sentinel_bills, t.high, t.medium,
        t.low, t.urgent_count, CAST(u.line_no AS INTEGER) AS line_no, u.patient_id, u.department,
        coalesce(u.urgent_line, 'No URGENT patients today.') AS urgent_line
    FROM gate g JOIN tot t USING (file_name) LEFT JOIN urg u USING (file_name)
    UNION ALL
    SELECT file_name, status, missing_patient_ids, missing_readmission, sentinel_bills, NULL, NULL, NULL, NULL,
        NULL, NULL, NULL, NULL FROM gate WHERE status <> 'OK')"""
)

DAILY_DIGEST_SQL = "WITH" + DIGEST_CTE + "\nSELECT * FROM digest"

ALERT_MESSAGES_SQL = (
    "WITH"
    + DIGEST_CTE
    + """
SELECT file_name, line_no, 'Daily readmission summary (previous-day discharges)' || chr(10) || 'High: ' || high
    || chr(10) || 'Medium: ' || medium || chr(10) || 'Low: ' || low || chr(10) || 'URGENT count: ' || urgent_count
    || chr(10) || urgent_line AS message
FROM digest WHERE status = 'OK'"""
)
