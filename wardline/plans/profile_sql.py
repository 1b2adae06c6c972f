"""Reference SQL (DuckDB dialect) for the exact profiling jobs."""

_COLUMNS = (
    ("record_id", "bigint"),
    ("facility_id", "string"),
    ("patient_id", "string"),
    ("age", "int"),
    ("department", "string"),
    ("admit_date", "date"),
    ("discharge_date", "date"),
    ("length_of_stay", "int"),
    ("discharge_disposition", "string"),
    ("insurance_type", "string"),
    ("prev_admissions_12m", "int"),
    ("num_medications", "int"),
    ("total_bill_usd", "double"),
    ("readmission_30d", "int"),
    ("received_at", "timestamp"),
    ("source_file", "string"),
)
_NUMERIC = ("age", "length_of_stay", "prev_admissions_12m", "num_medications", "total_bill_usd", "readmission_30d")
_CATEGORICAL = ("facility_id", "patient_id", "department", "discharge_disposition", "insurance_type")

_MISSING_SUM = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c, _ in _COLUMNS)

PROFILE_OVERVIEW_SQL = f"""
WITH c AS (SELECT count(*) AS n, {_MISSING_SUM} AS m FROM discharges),
d AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM discharges))
SELECT CAST(n AS BIGINT) AS rows, 16 AS columns, CAST(m AS BIGINT) AS missing_cells,
    round_even(100.0 * m / (n * 16), 2) AS missing_cells_pct, CAST(n - k AS BIGINT) AS duplicate_rows
FROM c, d"""


def _column_row(name: str, kind: str) -> str:
    numeric = kind in ("bigint", "int", "double")
    text = kind == "string"
    lo = f"CAST(min({name}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
    hi = f"CAST(max({name}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
    ll = f"CAST(min(length({name})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"
    lh = f"CAST(max(length({name})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"
    return (
        f"SELECT '{name}' AS column_name, '{kind}' AS data_type, "
        f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS missing, "
        f"CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values, {lo} AS min_value, {hi} AS max_value, "
        f"{ll} AS min_length, {lh} AS max_length FROM discharges"
    )


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_column_row(c, k) for c, k in _COLUMNS)


def _numeric_row(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, CAST(count({v}) AS BIGINT) AS count, avg({v}) AS mean, "
        f"stddev_samp({v}) AS stddev, min({v}) AS min, quantile_cont({v}, 0.25) AS p25, "
        f"quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max, "
        f"CAST(count(*) FILTER (WHERE {v} = 0) AS BIGINT) AS zeros, "
        f"CAST(count(*) FILTER (WHERE {v} < 0) AS BIGINT) AS negatives FROM discharges"
    )


PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(_numeric_row(c) for c in _NUMERIC)

_FREQ_UNION = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS cnt FROM discharges "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in _CATEGORICAL
)

PROFILE_FREQUENCIES_SQL = f"""
WITH f AS ({_FREQ_UNION}),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rk FROM f)
SELECT column_name, CAST(rk AS INTEGER) AS rank, value, CAST(cnt AS BIGINT) AS count,
    cnt / (SELECT count(*) FROM discharges) AS share
FROM r WHERE rk <= 10"""

_VALUES_UNION = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM discharges WHERE {c} IS NOT NULL"
    for c in _NUMERIC
)

PROFILE_HISTOGRAM_SQL = f"""
WITH v AS ({_VALUES_UNION}),
r AS (SELECT column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10 AS w
      FROM v GROUP BY column_name),
g AS (SELECT r.*, b.bin FROM r, (SELECT range AS bin FROM range(1, 11)) b),
c AS (
    SELECT g.column_name, g.bin, count(v.value) AS cnt
    FROM g LEFT JOIN v ON v.column_name = g.column_name AND (
        (g.w = 0 AND g.bin = 1)
        OR (g.w > 0 AND v.value >= g.lo + (g.bin - 1) * g.w
            AND (v.value < g.lo + g.bin * g.w OR g.bin = 10)))
    GROUP BY g.column_name, g.bin)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
    CAST(c.cnt AS BIGINT) AS count
FROM g JOIN c USING (column_name, bin)"""


def _pair_row(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    sx = f"stddev_samp({x}) FILTER (WHERE {both})"
    sy = f"stddev_samp({y}) FILTER (WHERE {both})"
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS pairs, "
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND {sx} * {sy} > 0 "
        f"THEN covar_samp({x}, {y}) FILTER (WHERE {both}) / ({sx} * {sy}) END AS pearson FROM discharges"
    )


PROFILE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    _pair_row(a, b) for i, a in enumerate(_NUMERIC) for b in _NUMERIC[i + 1 :]
)

_PATTERN = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c, _ in _COLUMNS)

PROFILE_MISSING_PATTERNS_SQL = f"""
SELECT list_filter([{_PATTERN}], lambda x: x IS NOT NULL) AS missing_columns, CAST(count(*) AS BIGINT) AS rows
FROM discharges GROUP BY 1"""
