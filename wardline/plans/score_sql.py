"""Reference SQL (DuckDB dialect) for the stored-score jobs and the scorecard evaluation."""

from wardline.plans.discharge_sql import CURRENT_CTE, SCORED_CTE

LATEST_PER_VERSION_CTE = """
lv AS (
    SELECT * FROM risk_scores
    QUALIFY row_number() OVER (PARTITION BY record_id, model_version ORDER BY scored_at DESC) = 1
)"""

MODEL_TIERS_CTE = (
    CURRENT_CTE
    + """,
ls AS (
    SELECT * FROM risk_scores
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY scored_at DESC, model_version DESC) = 1
),
mt AS (
    SELECT ls.record_id, ls.model_version,
        round_even(CASE WHEN isnan(ls.probability) THEN NULL ELSE ls.probability END, 4) AS probability,
        cur.prev_admissions_12m
    FROM ls JOIN cur USING (record_id)
),
mtiers AS (
    SELECT *, CASE WHEN probability >= 0.65 THEN 'High' WHEN probability >= 0.40 THEN 'Medium' ELSE 'Low' END
            AS risk_tier,
        CASE WHEN probability >= 0.65 AND prev_admissions_12m >= 2 THEN 'URGENT' ELSE 'STANDARD' END
            AS alert_priority
    FROM mt
)"""
)

MODEL_SCORE_TIERS_SQL = (
    "WITH" + MODEL_TIERS_CTE + "\nSELECT record_id, model_version, probability, risk_tier, alert_priority FROM mtiers"
)

_RIGHT_TIER = """CASE WHEN probability IS NULL OR isnan(probability) THEN NULL
    WHEN probability > -1 AND probability <= 0.40 THEN 'Low'
    WHEN probability > 0.40 AND probability <= 0.65 THEN 'Medium'
    WHEN probability > 0.65 AND probability <= 1 THEN 'High' END"""

RISK_TIER_RIGHT_CLOSED_SQL = (
    "WITH" + LATEST_PER_VERSION_CTE + f"\nSELECT record_id, model_version, probability, {_RIGHT_TIER} AS risk_tier FROM lv"
)

TIER_BOUNDARY_DISAGREEMENTS_SQL = (
    "WITH"
    + LATEST_PER_VERSION_CTE
    + f""",
t AS (SELECT record_id, model_version, probability,
    CASE WHEN round_even(CASE WHEN isnan(probability) THEN NULL ELSE probability END, 4) >= 0.65 THEN 'High'
         WHEN round_even(CASE WHEN isnan(probability) THEN NULL ELSE probability END, 4) >= 0.40 THEN 'Medium'
         ELSE 'Low' END AS tier_left,
    {_RIGHT_TIER} AS tier_right FROM lv)
SELECT * FROM t WHERE tier_right IS NULL OR tier_left <> tier_right"""
)


def _metrics(source: str, label: str, score: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    by = f"GROUP BY {group}" if group else ""
    on = f"USING ({group})" if group else "ON true"
    return f"""
src AS (SELECT {g}{label} AS y, {score} AS s FROM {source}),
cm AS (SELECT {g}CAST(count(*) AS BIGINT) AS rows,
        CAST(count(*) FILTER (WHERE y = 1 AND s > 0.5) AS BIGINT) AS tp,
        CAST(count(*) FILTER (WHERE y = 0 AND s > 0.5) AS BIGINT) AS fp,
        CAST(count(*) FILTER (WHERE y = 0 AND NOT s > 0.5) AS BIGINT) AS tn,
        CAST(count(*) FILTER (WHERE y = 1 AND NOT s > 0.5) AS BIGINT) AS fn
    FROM src {by}),
ps AS (SELECT {g}s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM src {by}{", " if group else " GROUP BY "}s),
cum AS (SELECT *, coalesce(sum(neg) OVER ({part} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
    AS below FROM ps),
auc AS (SELECT {g}CASE WHEN sum(pos) > 0 AND sum(neg) > 0
    THEN CAST(sum(pos * (below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END
    AS roc_auc FROM cum {by}),
rep AS (SELECT cm.*,
    coalesce(CAST(tp + tn AS DOUBLE) / nullif(rows, 0), 0) AS accuracy,
    coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
    coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall,
    coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    auc.roc_auc FROM cm JOIN auc {on})"""


MODEL_METRICS_BY_VERSION_SQL = (
    "WITH"
    + CURRENT_CTE
    + ","
    + LATEST_PER_VERSION_CTE
    + """,
pairs AS (SELECT lv.model_version, lv.probability, cur.readmission_30d AS label FROM lv JOIN cur USING (record_id)
    WHERE cur.readmission_30d IN (0, 1) AND lv.probability IS NOT NULL AND NOT isnan(lv.probability)),"""
    + _metrics("pairs", "label", "probability", "model_version")
    + "\nSELECT model_version, rows, accuracy, precision, recall, f1, roc_auc FROM rep"
)

SCORECARD_EVALUATION_SQL = (
    "WITH"
    + SCORED_CTE
    + """,
ev AS (SELECT * FROM scored WHERE readmission_30d IN (0, 1) AND readmission_probability IS NOT NULL),"""
    + _metrics("ev", "readmission_30d", "readmission_probability", None)
    + "\nSELECT rows, tp, fp, tn, fn, accuracy, precision, recall, f1, roc_auc FROM rep"
)

MODEL_VS_SCORECARD_TIERS_SQL = (
    "WITH"
    + SCORED_CTE
    + ","
    + MODEL_TIERS_CTE.replace(CURRENT_CTE + ",", "", 1)
    + """
SELECT s.risk_tier AS scorecard_tier, coalesce(m.risk_tier, 'Unscored') AS model_tier, CAST(count(*) AS BIGINT) AS rows
FROM scored s LEFT JOIN mtiers m USING (record_id) GROUP BY ALL"""
)

MODEL_DRIFT_BY_MONTH_SQL = (
    "WITH"
    + CURRENT_CTE
    + ","
    + LATEST_PER_VERSION_CTE
    + """,
p AS (SELECT lv.model_version, CAST(date_trunc('month', cur.discharge_date) AS DATE) AS month, lv.probability,
        cur.readmission_30d AS label
      FROM lv JOIN cur USING (record_id)
      WHERE cur.readmission_30d IN (0, 1) AND lv.probability IS NOT NULL AND NOT isnan(lv.probability)
        AND cur.discharge_date IS NOT NULL)
SELECT model_version, month, CAST(count(*) AS BIGINT) AS rows, avg(probability) AS mean_probability,
    avg(label) AS observed_rate, avg(probability) - avg(label) AS calibration_gap
FROM p GROUP BY model_version, month"""
)
