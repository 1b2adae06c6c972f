"""Reference SQL (DuckDB dialect) for the operational reports."""

from wardline.plans.discharge_sql import ALERTS_CTE, CURRENT_CTE
from wardline.plans.quality_sql import RULE_FAILURE_COUNTS

_COMPARED = (
    "facility_id",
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
_CHANGED = ", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _COMPARED)
_BLANK = "({t}.patient_id IS NULL OR regexp_matches({t}.patient_id, '^[\\s\u00a0]*$'))"

VERSION_CHANGES_SQL = f"""
WITH f AS (SELECT * FROM discharges
           QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at ASC) = 1),
l AS (SELECT * FROM discharges
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1),
s AS (SELECT record_id, count(DISTINCT received_at) AS versions, min(received_at) AS first_received_at
      FROM discharges GROUP BY record_id)
SELECT l.record_id, l.facility_id, CAST(s.versions AS BIGINT) AS versions, s.first_received_at, l.received_at,
    list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns,
    f.readmission_30d IS NULL AND l.readmission_30d IS NOT NULL AS label_filled,
    coalesce(f.total_bill_usd = -9999, false) AND NOT coalesce(l.total_bill_usd = -9999, false) AS bill_replaced,
    {_BLANK.format(t="f")} AND NOT {_BLANK.format(t="l")} AS id_filled
FROM l JOIN f USING (record_id) JOIN s USING (record_id)
WHERE s.versions >= 2"""

FEED_ARRIVAL_LAG_SQL = (
    "WITH"
    + CURRENT_CTE
    + """,
firsts AS (SELECT record_id, min(received_at) AS fr FROM discharges GROUP BY record_id),
x AS (
    SELECT c.facility_id, c.discharge_date,
        f.fr > timezone('UTC', CAST(c.discharge_date + 1 AS TIMESTAMP) + INTERVAL 450 MINUTE) AS late,
        CAST(CAST(timezone('UTC', f.fr) AS DATE) - c.discharge_date - 1 AS INTEGER) AS days_late
    FROM cur c JOIN firsts f USING (record_id) WHERE c.discharge_date IS NOT NULL)
SELECT facility_id, discharge_date, CAST(count(*) AS BIGINT) AS records,
    CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_records,
    count(*) FILTER (WHERE late) / count(*) AS late_share,
    CAST(max(days_late) FILTER (WHERE late) AS INTEGER) AS max_days_late
FROM x GROUP BY facility_id, discharge_date"""
)

FACILITY_ALERT_LOAD_SQL = (
    "WITH"
    + ALERTS_CTE
    + """
SELECT a.facility_id, CAST(date_trunc('week', a.discharge_date) AS DATE) AS week, CAST(count(*) AS BIGINT) AS alerts,
    CAST(count(*) FILTER (WHERE a.alert_priority = 'URGENT') AS BIGINT) AS urgent_alerts, fa.beds,
    CAST(count(*) AS DOUBLE) * 100.0 / fa.beds AS alerts_per_100_beds
FROM alerts a LEFT JOIN facilities fa USING (facility_id)
WHERE a.discharge_date IS NOT NULL
GROUP BY a.facility_id, CAST(date_trunc('week', a.discharge_date) AS DATE), fa.beds"""
)

SENDER_QUALITY_TREND_SQL = f"""
WITH c AS (SELECT facility_id, CAST(date_trunc('week', CAST(received_at AS DATE)) AS DATE) AS week, {RULE_FAILURE_COUNTS}
           FROM discharges GROUP BY 1, 2),
r AS (
    SELECT facility_id, week, 'patient_id present' AS rule, f0 AS f, n FROM c UNION ALL
    SELECT facility_id, week, 'readmission_30d present', f1, n FROM c UNION ALL
    SELECT facility_id, week, 'readmission_30d in [0,1]', f2, n FROM c UNION ALL
    SELECT facility_id, week, 'total_bill_usd in [500, 200000]', f3, n FROM c UNION ALL
    SELECT facility_id, week, 'department approved', f4, n FROM c)
SELECT facility_id, week, rule, CAST(n AS BIGINT) AS rows, CAST(f AS BIGINT) AS failed, f / n AS failed_share FROM r"""

PATIENT_READMISSION_HISTORY_SQL = (
    "WITH"
    + CURRENT_CTE
    + """,
k AS (SELECT upper(regexp_replace(patient_id, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g')) AS patient_key, record_id,
        facility_id, admit_date, discharge_date
      FROM cur WHERE patient_id IS NOT NULL AND NOT regexp_matches(patient_id, '^[\\s\u00a0]*$')
        AND discharge_date IS NOT NULL),
o AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS visit_number,
        lag(record_id) OVER w AS previous_record_id, lag(facility_id) OVER w AS previous_facility_id,
        lag(discharge_date) OVER w AS previous_discharge_date
      FROM k WINDOW w AS (PARTITION BY patient_key ORDER BY discharge_date, record_id))
SELECT patient_key, record_id, facility_id, admit_date, discharge_date, visit_number, previous_record_id,
    previous_facility_id, previous_discharge_date,
    CAST(admit_date - previous_discharge_date AS INTEGER) AS gap_days,
    coalesce(admit_date - previous_discharge_date BETWEEN 0 AND 30, false) AS returned_within_30d
FROM o"""
)

LABEL_VS_OBSERVED_RETURN_SQL = f"""
WITH h AS ({PATIENT_READMISSION_HISTORY_SQL}),
ret AS (SELECT DISTINCT previous_record_id AS record_id FROM h WHERE returned_within_30d),
cur2 AS (SELECT * FROM discharges
         QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1),
x AS (SELECT h.facility_id, c.readmission_30d AS label, ret.record_id IS NOT NULL AS observed
      FROM h JOIN cur2 c USING (record_id) LEFT JOIN ret USING (record_id)
      WHERE c.readmission_30d IN (0, 1))
SELECT facility_id, CAST(count(*) AS BIGINT) AS labelled_rows,
    CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS label_positive,
    CAST(count(*) FILTER (WHERE observed) AS BIGINT) AS observed_return,
    CAST(count(*) FILTER (WHERE label = 1 AND observed) AS BIGINT) AS both,
    CAST(count(*) FILTER (WHERE (label = 1) = observed) AS BIGINT) AS agree,
    count(*) FILTER (WHERE (label = 1) = observed) / count(*) AS agreement
FROM x GROUP BY facility_id"""
