"""Reference SQL (DuckDB dialect) for the deterministic part of the model jobs."""

from wardline.plans.discharge_sql import CLEAN_CTE

_NUMERIC = ("age", "length_of_stay", "prev_admissions_12m", "num_medications")
_CATEGORIES = ("department", "discharge_disposition", "insurance_type")

_NUM_ROWS = "\n    UNION ALL\n    ".join(
    f"SELECT record_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM clean" for c in _NUMERIC
)
_CAT_ROWS = "\n    UNION ALL\n    ".join(
    f"SELECT record_id, '{c}' AS col, {c} AS held FROM clean" for c in _CATEGORIES
)

ONE_HOT_FEATURES_SQL = (
    "WITH"
    + CLEAN_CTE
    + f""",
num AS ({_NUM_ROWS}),
cats AS ({_CAT_ROWS}),
levels AS (SELECT DISTINCT col, held AS level FROM cats WHERE held IS NOT NULL)
SELECT record_id, feature, value FROM num
UNION ALL
SELECT c.record_id, c.col || '_' || l.level AS feature,
    CASE WHEN c.held = l.level THEN 1.0 ELSE 0.0 END AS value
FROM cats c JOIN levels l USING (col)"""
)
