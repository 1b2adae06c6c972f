"""Table profiling as Spark aggregations.

Per-column statistics come from one wide ``agg`` over the table (one scan; the number of
scans does not grow with the number of columns). Exact quantiles avoid ``percentile``
(which keeps every distinct value of a column in one buffer): values are counted per
distinct value (partial aggregation), ranked with ordered running sums
(``cumulative_before``), and the closest ranks are picked with a broadcast join against
a handful of target ranks. Top-k lists are cut in two stages so that no task sees all
distinct values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, TimestampType

from wardline.functions import round_half_even
from wardline.operators.ranking import cumulative_before

NUMERIC_TYPES = (LongType, IntegerType, DoubleType)


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def type_name(dtype) -> str:
    return dtype.simpleString()


def long_values(df: DataFrame, columns: Sequence[str], value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (column_name, value), dropping nulls."""
    stacked = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    return stacked.filter(F.col("value").isNotNull())


def overview(df: DataFrame) -> DataFrame:
    """rows, columns, missing cells (and share) and duplicate rows (nulls compare equal)."""
    cols = df.columns
    missing = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
    counts = df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells"))
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(F.count(F.lit(1)).alias("_distinct"))
    n_cols = len(cols)
    pct = round_half_even(
        F.try_divide(F.lit(100.0) * F.col("missing_cells"), (F.col("rows") * F.lit(n_cols)).cast("double")), 2
    )
    return counts.crossJoin(distinct).select(
        F.col("rows").cast("bigint"),
        F.lit(n_cols).cast("int").alias("columns"),
        F.col("missing_cells").cast("bigint"),
        pct.alias("missing_cells_pct"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, missing, exact distinct count, numeric range, text lengths."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f.name}__missing"),
            F.count_distinct(c).alias(f"{f.name}__distinct"),
        ]
        if _is_numeric(f.dataType):
            aggs += [F.min(c).cast("double").alias(f"{f.name}__min"), F.max(c).cast("double").alias(f"{f.name}__max")]
        if isinstance(f.dataType, StringType):
            aggs += [
                F.min(F.length(c)).alias(f"{f.name}__minlen"),
                F.max(F.length(c)).alias(f"{f.name}__maxlen"),
            ]
    wide = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        numeric = _is_numeric(f.dataType)
        text = isinstance(f.dataType, StringType)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(type_name(f.dataType)).alias("data_type"),
                F.col(f"{f.name}__missing").cast("bigint").alias("missing"),
                F.col(f"{f.name}__distinct").cast("bigint").alias("distinct_values"),
                (F.col(f"{f.name}__min") if numeric else F.lit(None).cast("double")).alias("min_value"),
                (F.col(f"{f.name}__max") if numeric else F.lit(None).cast("double")).alias("max_value"),
                (F.col(f"{f.name}__minlen") if text else F.lit(None).cast("int")).alias("min_length"),
                (F.col(f"{f.name}__maxlen") if text else F.lit(None).cast("int")).alias("max_length"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def exact_quantiles(values: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles per column of a (column_name, value) table.

    The value at position q * (n - 1) (0-based, ascending) interpolates between the two
    closest ranks. Returns column_name and one ``q<index>`` column per quantile.
    """
    per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = cumulative_before(per_value, ["column_name"], "value", ["_cnt"])
    totals = per_value.groupBy("column_name").agg(F.sum("_cnt").alias("_n"))
    targets = totals.select(
        "column_name",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(quantiles)])
        ).alias("_t"),
        "_n",
    ).select(
        "column_name",
        "_t.qi",
        (F.col("_t.q") * (F.col("_n") - 1)).alias("_pos"),
    )
    targets = targets.withColumns({"_lo": F.floor("_pos"), "_hi": F.ceil("_pos")}).select(
        "column_name",
        "qi",
        (F.col("_pos") - F.col("_lo")).alias("_frac"),
        F.explode(F.array(F.struct(F.lit("lo").alias("side"), F.col("_lo").alias("rank")),
                          F.struct(F.lit("hi").alias("side"), F.col("_hi").alias("rank")))).alias("_r"),
    ).select("column_name", "qi", "_frac", "_r.side", "_r.rank")
    # A few rows per column and quantile: a bounded broadcast side.
    targets = targets.withColumnRenamed("column_name", "_target_column")
    hit = ranked.join(
        F.broadcast(targets),
        (F.col("column_name") == F.col("_target_column"))
        & (F.col("_cnt_before") <= F.col("rank"))
        & (F.col("rank") < F.col("_cnt_before") + F.col("_cnt")),
    ).select("column_name", "qi", "_frac", "side", "value")
    paired = hit.groupBy("column_name", "qi", "_frac").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("_lo_v"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("_hi_v"),
    )
    interp = paired.select(
        "column_name", "qi", (F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")).alias("_qv")
    )
    return interp.groupBy("column_name").pivot("qi", list(range(len(quantiles)))).agg(F.first("_qv")).select(
        "column_name", *[F.col(str(i)).alias(f"q{i}") for i in range(len(quantiles))]
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min, quartiles, max, zeros and negatives per column."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.count_if(v == 0).alias(f"{c}__zeros"),
            F.count_if(v < 0).alias(f"{c}__neg"),
        ]
    wide = df.agg(*aggs)
    stats = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__count").cast("bigint").alias("count"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__std").alias("stddev"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"),
                        F.col(f"{c}__zeros").cast("bigint").alias("zeros"),
                        F.col(f"{c}__neg").cast("bigint").alias("negatives"),
                    )
                    for c in columns
                ]
            )
        )
    )
    quartiles = exact_quantiles(long_values(df, columns), [0.25, 0.5, 0.75])
    joined = stats.join(quartiles, "column_name", "left")
    return joined.select(
        "column_name",
        "count",
        "mean",
        "stddev",
        "min",
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "max",
        "zeros",
        "negatives",
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10, spread: int = 64) -> DataFrame:
    """The k most frequent non-null values per column; ties go to the smaller value.

    Stage one keeps the top k inside each of ``spread`` hash slices of a column's values,
    stage two ranks those candidates, so no task ranks every distinct value.
    """
    values = long_values(df, columns, "string")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("value").asc()]
    slice_ = F.pmod(F.hash("value"), F.lit(spread))
    local = counts.withColumn(
        "_r", F.row_number().over(Window.partitionBy("column_name", slice_).orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))).filter(
        F.col("rank") <= k
    )
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    return ranked.crossJoin(total).select(
        "column_name",
        F.col("rank").cast("int"),
        "value",
        F.col("count").cast("bigint"),
        (F.col("count") / F.col("_rows")).alias("share"),
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column; the last bin also holds the maximum."""
    values = long_values(df, columns)
    ranges = values.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))

    def lower(b: Column) -> Column:
        return F.col("_lo") + (b - F.lit(1)) * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)), F.lit(bins))
    binned = values.join(F.broadcast(ranges), "column_name").withColumn(
        "_b0", F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.coalesce(guess, F.lit(1))).cast("int")
    )
    # Nudge by one bin where floating point put a value across a bound.
    fixed = binned.withColumn(
        "bin",
        F.when((F.col("_b0") > 1) & (F.col("value") < lower(F.col("_b0"))), F.col("_b0") - 1)
        .when((F.col("_b0") < bins) & (F.col("value") >= lower(F.col("_b0") + 1)), F.col("_b0") + 1)
        .otherwise(F.col("_b0")),
    )
    counts = fixed.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int"),
        lower(F.col("bin")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each column pair over rows where both are present."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"_n{i}"),
            F.covar_samp(x, y).alias(f"_c{i}"),
            F.stddev_samp(x).alias(f"_sx{i}"),
            F.stddev_samp(y).alias(f"_sy{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        denom = F.col(f"_sx{i}") * F.col(f"_sy{i}")
        pearson = F.when((F.col(f"_n{i}") >= 2) & (denom > 0), F.col(f"_c{i}") / denom)
        rows.append(
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.col(f"_n{i}").cast("bigint").alias("pairs"),
                pearson.alias("pearson"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Each distinct set of null columns (in table order) and how many rows have it."""
    pattern = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns]))
    return df.groupBy(pattern.alias("missing_columns")).agg(F.count(F.lit(1)).alias("rows"))


def _sketch_input(field) -> Column:
    """A value the HLL sketch accepts (int, bigint or string) that keeps values distinct."""
    c = F.col(field.name)
    if isinstance(field.dataType, (IntegerType, LongType, StringType)):
        return c
    if isinstance(field.dataType, DateType):
        return F.unix_date(c)
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(c)
    return c.cast("string")


def approximate_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact null counts, HyperLogLog distinct estimates and approximate medians, in one scan.

    Distinct counts come from mergeable HLL sketches (2^14 buckets: about 0.8% relative
    error), which hold small sets of values in full and so count them exactly.
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f.name}__missing"),
            # The sketch passes over empty text, which is a value like any other.
            (
                F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f), lg_config_k))
                + F.coalesce(F.max((_sketch_input(f).cast("string") == "").cast("int")), F.lit(0))
            ).alias(f"{f.name}__hll"),
        ]
        if _is_numeric(f.dataType):
            aggs.append(F.percentile_approx(c.cast("double"), 0.5, 10000).alias(f"{f.name}__median"))
    wide = df.agg(*aggs).first()
    spark = df.sparkSession
    rows = []
    for f in fields:
        estimate = wide[f"{f.name}__hll"]
        median = wide[f"{f.name}__median"] if _is_numeric(f.dataType) else None
        rows.append((f.name, int(wide[f"{f.name}__missing"]), int(estimate), median))
    return spark.createDataFrame(
        rows, "column_name string, missing bigint, distinct_estimate bigint, median_estimate double"
    )


def grouped_approx_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate quantiles of a value per group (bounded memory per group)."""
    out = df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.col(value_col), list(quantiles), accuracy).alias("_q"),
    )
    return out.select(group_col, "_n", *[F.col("_q").getItem(i).alias(f"q{i}") for i in range(len(quantiles))])

