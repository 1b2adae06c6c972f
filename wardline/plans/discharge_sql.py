"""Reference SQL (DuckDB dialect) for the discharge jobs, used by the tests as an oracle.

Each constant states, in plain SQL over views named after the tables (``discharges``,
``risk_scores``, ``facilities``), what the job of the same name returns. The Spark jobs
are written independently with the DataFrame API; the tests compare the two.
"""

CURRENT_CTE = """
cur AS (
    SELECT * FROM discharges
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
)"""

CLEAN_CTE = (
    CURRENT_CTE
    + """,
clean AS (
    SELECT * FROM cur
    WHERE patient_id IS NOT NULL AND NOT regexp_matches(patient_id, '^[\\s\u00a0]*$')
      AND readmission_30d IS NOT NULL
      AND (total_bill_usd IS NULL OR total_bill_usd <> -9999)
)"""
)

DEFAULT_SCORE_EXPR = """
CASE WHEN dw IS NULL THEN NULL ELSE least(greatest(
    0.10
    + CASE WHEN age >= 75 THEN 0.12 ELSE 0 END
    + CASE WHEN length_of_stay >= 14 THEN 0.10 ELSE 0 END
    + CASE WHEN prev_admissions_12m >= 3 THEN 0.12 ELSE 0 END
    + CASE WHEN num_medications >= 12 THEN 0.10 ELSE 0 END
    + CASE WHEN discharge_disposition IN ('AMA', 'Skilled Nursing', 'Rehab Facility') THEN 0.07 ELSE 0 END
    + dw, 0.05), 0.95) END"""

DEFAULT_WEIGHT_EXPR = """CASE department WHEN 'Cardiology' THEN 0.10 WHEN 'Oncology' THEN 0.20
    WHEN 'Orthopedics' THEN 0.16 WHEN 'Neurology' THEN 0.13 WHEN 'General Medicine' THEN 0.18 END"""

SCORED_CTE = (
    CLEAN_CTE
    + f""",
weighted AS (SELECT *, {DEFAULT_WEIGHT_EXPR} AS dw FROM clean),
exact AS (SELECT *, {DEFAULT_SCORE_EXPR} AS p FROM weighted),
scored AS (
    SELECT *,
        CAST(p AS DOUBLE) AS readmission_probability,
        CASE WHEN p >= 0.65 THEN 'High' WHEN p >= 0.40 THEN 'Medium' ELSE 'Low' END AS risk_tier,
        CASE WHEN p >= 0.65 AND prev_admissions_12m >= 2 THEN 'URGENT' ELSE 'STANDARD' END AS alert_priority
    FROM exact
)"""
)

ALERTS_CTE = (
    SCORED_CTE
    + """,
factored AS (
    SELECT *, list_concat(list_filter([
        CASE WHEN prev_admissions_12m >= 3 THEN 'frequent admissions in the last 12 months' END,
        CASE WHEN num_medications >= 12 THEN 'high medication complexity at discharge' END,
        CASE WHEN length_of_stay >= 14 THEN 'prolonged recent inpatient stay' END,
        CASE WHEN discharge_disposition IN ('AMA', 'Skilled Nursing', 'Rehab Facility')
             THEN 'higher-risk discharge transition setting' END], lambda x: x IS NOT NULL),
        ['recent acute episode', 'ongoing transition-of-care needs']) AS factors
    FROM scored WHERE risk_tier = 'High'
),
alerts AS (
    SELECT *, factors[1] AS factor_1, factors[2] AS factor_2,
        'Patient ' || patient_id || ' is in the High risk tier, driven mainly by ' || factors[1]
        || ' and ' || factors[2] || '. Please complete a care coordinator phone call within 48 hours'
        || ' and verify medication access plus scheduled follow-up. Document barriers immediately and'
        || ' escalate unresolved issues to the attending team by next business day.' AS intervention_note
    FROM factored
)"""
)

HIGH_RISK_ALERTS_SQL = (
    "WITH"
    + ALERTS_CTE
    + """
SELECT record_id, patient_id, age, department, risk_tier, readmission_probability, alert_priority,
       intervention_note
FROM alerts"""
)

SCORED_DISCHARGES_SQL = (
    "WITH"
    + SCORED_CTE
    + """
SELECT record_id, patient_id, department, readmission_probability, risk_tier, alert_priority FROM scored"""
)

INTERVENTION_NOTES_SQL = (
    "WITH" + ALERTS_CTE + "\nSELECT record_id, factor_1, factor_2, intervention_note FROM alerts"
)

CLEAN_DISCHARGES_SQL = (
    "WITH"
    + CLEAN_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY discharge_date ASC NULLS LAST, patient_id ASC, record_id ASC)
            AS BIGINT) AS position,
       record_id, facility_id, patient_id, age, department, admit_date, discharge_date, length_of_stay,
       discharge_disposition, insurance_type, prev_admissions_12m, num_medications, total_bill_usd,
       readmission_30d, received_at, source_file
FROM clean"""
)

FIRST_CLEAN_ROWS_SQL = (
    "WITH"
    + CLEAN_CTE
    + """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY discharge_date ASC NULLS LAST, patient_id ASC, record_id ASC)
                AS BIGINT) AS position, record_id, patient_id, department, discharge_date
    FROM clean) WHERE position <= 5"""
)

QUARANTINE_REJECTS_SQL = (
    "WITH"
    + CURRENT_CTE
    + """,
flagged AS (
    SELECT record_id, facility_id, received_at, list_filter([
        CASE WHEN patient_id IS NULL OR regexp_matches(patient_id, '^[\\s\u00a0]*$')
             THEN 'missing_patient_id' END,
        CASE WHEN readmission_30d IS NULL THEN 'missing_label' END,
        CASE WHEN total_bill_usd = -9999 THEN 'sentinel_bill' END], lambda x: x IS NOT NULL) AS reasons
    FROM cur)
SELECT * FROM flagged WHERE len(reasons) > 0"""
)

CURRENT_DISCHARGES_SQL = (
    "WITH"
    + CURRENT_CTE
    + """,
stats AS (
    SELECT record_id, CAST(count(DISTINCT received_at) AS BIGINT) AS versions,
           min(received_at) AS first_received_at
    FROM discharges GROUP BY record_id)
SELECT cur.*, stats.versions, stats.first_received_at FROM cur JOIN stats USING (record_id)"""
)

ALERTS_BY_FACILITY_DAY_SQL = (
    "WITH"
    + ALERTS_CTE
    + """
SELECT facility_id, discharge_date, alert_priority, CAST(count(*) AS BIGINT) AS alerts
FROM alerts GROUP BY ALL"""
)

PREVIOUS_DAY_SLICE_SQL = (
    "WITH"
    + CURRENT_CTE
    + """
SELECT record_id, facility_id, patient_id, department, discharge_date, received_at
FROM cur WHERE discharge_date = DATE '2026-03-15'"""
)

DAILY_SCORE_CTE = (
    CURRENT_CTE
    + """,
daily AS (
    SELECT *, least(greatest(
        0.08 + 0.09 * coalesce(prev_admissions_12m, 0)
        + CASE WHEN coalesce(length_of_stay, 0) >= 10 THEN 0.08 ELSE 0 END
        + CASE WHEN coalesce(num_medications, 0) >= 12 THEN 0.06 ELSE 0 END
        + CASE WHEN coalesce(age, 0) >= 75 THEN 0.05 ELSE 0 END
        + coalesce(CASE department WHEN 'Cardiology' THEN 0.12 WHEN 'Oncology' THEN 0.14
              WHEN 'Orthopedics' THEN 0.09 WHEN 'Neurology' THEN 0.10 WHEN 'General Medicine' THEN 0.11 END,
              0.08), 0.02), 0.95) AS p
    FROM cur
),
daily_scored AS (
    SELECT *, CAST(p AS DOUBLE) AS probability,
        CASE WHEN p >= 0.65 THEN 'High' WHEN p >= 0.40 THEN 'Medium' ELSE 'Low' END AS risk_tier,
        CASE WHEN p >= 0.65 AND coalesce(prev_admissions_12m, 0) >= 2 THEN 'URGENT' ELSE 'STANDARD' END
            AS alert_priority
    FROM daily
)"""
)

SCORECARD_DAILY_SQL = (
    "WITH" + DAILY_SCORE_CTE + "\nSELECT record_id, probability, risk_tier, alert_priority FROM daily_scored"
)

DAILY_TIER_COUNTS_SQL = (
    "WITH"
    + DAILY_SCORE_CTE
    + """
SELECT discharge_date, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE risk_tier = 'High') AS BIGINT) AS high,
    CAST(count(*) FILTER (WHERE risk_tier = 'Medium') AS BIGINT) AS medium,
    CAST(count(*) FILTER (WHERE risk_tier = 'Low') AS BIGINT) AS low,
    CAST(count(*) FILTER (WHERE alert_priority = 'URGENT') AS BIGINT) AS urgent
FROM daily_scored WHERE discharge_date IS NOT NULL GROUP BY discharge_date"""
)

LATE_RECORD_CATCHUP_SQL = (
    "WITH"
    + DAILY_SCORE_CTE
    + """,
firsts AS (SELECT record_id, min(received_at) AS first_received_at FROM discharges GROUP BY record_id)
SELECT d.record_id, d.facility_id, d.discharge_date, f.first_received_at,
    CAST(CAST(timezone('UTC', f.first_received_at) AS DATE) - d.discharge_date - 1 AS INTEGER) AS days_late,
    d.alert_priority
FROM daily_scored d JOIN firsts f USING (record_id)
WHERE d.discharge_date IS NOT NULL AND d.risk_tier = 'High'
  AND f.first_received_at > timezone('UTC', CAST(d.discharge_date + 1 AS TIMESTAMP) + INTERVAL 450 MINUTE)"""
)

BUILD_SCORE_CTE = (
    CLEAN_CTE
    + """,
bw AS (SELECT *, CASE department WHEN 'Cardiology' THEN 0.20 WHEN 'Oncology' THEN 0.16
        WHEN 'Orthopedics' THEN 0.09 WHEN 'Neurology' THEN 0.12 WHEN 'General Medicine' THEN 0.14 END AS w
    FROM clean),
build AS (
    SELECT *, CASE WHEN w IS NULL OR prev_admissions_12m IS NULL THEN NULL ELSE least(greatest(
        0.08 + 0.11 * prev_admissions_12m
        + CASE WHEN length_of_stay >= 8 THEN 0.08 ELSE 0 END
        + CASE WHEN num_medications >= 10 THEN 0.07 ELSE 0 END
        + CASE WHEN age >= 70 THEN 0.05 ELSE 0 END + w, 0.01), 0.95) END AS p
    FROM bw
),
build_scored AS (
    SELECT *, CAST(p AS DOUBLE) AS probability,
        CASE WHEN p >= 0.65 THEN 'High' WHEN p >= 0.40 THEN 'Medium' ELSE 'Low' END AS risk_tier
    FROM build
)"""
)

SCORECARD_LINEAR_SQL = "WITH" + BUILD_SCORE_CTE + "\nSELECT record_id, probability, risk_tier FROM build_scored"

BUILD_PRESET_ALERTS_SQL = (
    "WITH"
    + BUILD_SCORE_CTE
    + """,
bf AS (
    SELECT *, list_concat(list_filter([
        CASE WHEN prev_admissions_12m >= 2 THEN 'multiple admissions in the past year' END,
        CASE WHEN num_medications >= 10 THEN 'high medication burden' END,
        CASE WHEN length_of_stay >= 8 THEN 'long recent inpatient stay' END,
        CASE WHEN age >= 70 THEN 'advanced age with higher care coordination needs' END], lambda x: x IS NOT NULL),
        ['recent complex hospitalization', 'ongoing transition-of-care needs']) AS factors
    FROM build_scored WHERE risk_tier = 'High')
SELECT record_id, patient_id, age, department, risk_tier, probability AS readmission_probability,
    CASE WHEN prev_admissions_12m >= 2 THEN 'URGENT' ELSE 'STANDARD' END AS alert_priority,
    'Patient ' || patient_id || ' is in the High readmission risk tier. The top contributing factors are '
    || factors[1] || ' and ' || factors[2] || '. Complete a care coordinator phone call within 48 hours'
    || ' and confirm follow-up appointments and medication access.' AS intervention_note
FROM bf"""
)

DEPARTMENT_WEIGHT_LOOKUP_SQL = (
    "WITH"
    + CURRENT_CTE
    + """
SELECT record_id, department,
    CAST(CASE department WHEN 'Cardiology' THEN 0.10 WHEN 'Oncology' THEN 0.20 WHEN 'Orthopedics' THEN 0.16
        WHEN 'Neurology' THEN 0.13 WHEN 'General Medicine' THEN 0.18 END AS DOUBLE) AS weight_default,
    CAST(CASE department WHEN 'Cardiology' THEN 0.20 WHEN 'Oncology' THEN 0.16 WHEN 'Orthopedics' THEN 0.09
        WHEN 'Neurology' THEN 0.12 WHEN 'General Medicine' THEN 0.14 END AS DOUBLE) AS weight_build,
    CAST(coalesce(CASE department WHEN 'Cardiology' THEN 0.12 WHEN 'Oncology' THEN 0.14
        WHEN 'Orthopedics' THEN 0.09 WHEN 'Neurology' THEN 0.10 WHEN 'General Medicine' THEN 0.11 END, 0.08)
        AS DOUBLE) AS weight_daily
FROM cur"""
)

REPEAT_ALERT_PATIENTS_SQL = (
    "WITH"
    + ALERTS_CTE
    + """
SELECT upper(regexp_replace(patient_id, '^[\\s\u00a0]+|[\\s\u00a0]+$', '', 'g')) AS patient_key,
    CAST(count(*) AS BIGINT) AS alerts,
    CAST(count(*) FILTER (WHERE alert_priority = 'URGENT') AS BIGINT) AS urgent_alerts,
    max(readmission_probability) AS max_probability
FROM alerts GROUP BY 1 HAVING count(*) >= 2"""
)

URGENT_WORKLIST_SQL = (
    "WITH"
    + ALERTS_CTE
    + """,
ranked AS (
    SELECT facility_id, record_id, patient_id, readmission_probability,
        row_number() OVER (PARTITION BY facility_id ORDER BY readmission_probability DESC, record_id) AS rk
    FROM alerts WHERE alert_priority = 'URGENT')
SELECT r.facility_id, f.facility_name, CAST(r.rk AS INTEGER) AS rank, r.record_id, r.patient_id,
    r.readmission_probability
FROM ranked r LEFT JOIN facilities f USING (facility_id) WHERE r.rk <= 10"""
)

READMISSION_RATE_BY_FACILITY_SQL = (
    "WITH"
    + CURRENT_CTE
    + """,
lab AS (SELECT * FROM cur WHERE readmission_30d IN (0, 1)
        AND department IN ('Cardiology', 'Oncology', 'Orthopedics', 'Neurology', 'General Medicine'))
SELECT l.facility_id, f.region, l.department, CAST(count(*) AS BIGINT) AS labelled_rows,
    CAST(count(*) FILTER (WHERE readmission_30d = 1) AS BIGINT) AS readmitted,
    count(*) FILTER (WHERE readmission_30d = 1) / count(*) AS rate
FROM lab l LEFT JOIN facilities f USING (facility_id) GROUP BY l.facility_id, f.region, l.department"""
)

NOTE_PROMPTS_SQL = (
    "WITH"
    + SCORED_CTE
    + """
SELECT record_id, instruction, fields, instruction || chr(10) || chr(10) || fields AS prompt FROM (
    SELECT record_id,
        'You are a hospital care coordinator. Write exactly 3 sentences in a clinical, non-alarmist tone. '
        || 'Sentence 1: state that the patient is High risk and name the top two contributing factors based on '
        || 'the provided fields. '
        || 'Sentence 2: recommend one specific follow-up action a care coordinator can execute immediately. '
        || 'Sentence 3: include a clear timeframe and coordination detail.' AS instruction,
        'patient_id: ' || coalesce(patient_id, 'None') || chr(10)
        || 'age: ' || coalesce(CAST(age AS VARCHAR), 'None') || chr(10)
        || 'department: ' || coalesce(department, 'None') || chr(10)
        || 'length_of_stay: ' || coalesce(CAST(length_of_stay AS VARCHAR), 'None') || chr(10)
        || 'prev_admissions_12m: ' || coalesce(CAST(prev_admissions_12m AS VARCHAR), 'None') || chr(10)
        || 'num_medications: ' || coalesce(CAST(num_medications AS VARCHAR), 'None') || chr(10)
        || 'discharge_disposition: ' || coalesce(discharge_disposition, 'None') AS fields
    FROM scored WHERE risk_tier = 'High')"""
)
