"""Seeded, partition-independent selections: stratified train/test split, defect injection.

Rows are ordered by a seeded hash of their key (ties broken by the key), so which rows are
chosen depends only on the seed and the key, never on partitioning or row order. Exact
quotas come from ``seeded_quota_keys``: the k-th key of each group is found by counting
hash-prefix buckets and ranking only one bucket, and then every row is classified with a
plain comparison against that threshold.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.ranking import seeded_hash, seeded_quota_keys


def stratified_quotas(class_counts: dict[int, int], test_share: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(share * n) overall, floors first, leftovers by largest remainder.

    Ties in the remainder go to the larger label.
    """
    n = sum(class_counts.values())
    share = Fraction(str(test_share))
    total = -((-share * n).numerator // (share * n).denominator) if n else 0
    exact = {label: Fraction(total * count, n) for label, count in class_counts.items()} if n else {}
    quotas = {label: int(q.numerator // q.denominator) for label, q in exact.items()}
    leftover = total - sum(quotas.values())
    order = sorted(exact, key=lambda lab: (exact[lab] - quotas[lab], lab), reverse=True)
    for label in order[:leftover]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, label_col: str = "label", key_col: str = "record_id", test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact per-class test counts."""
    counts = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratified_quotas(counts, test_share)
    hashed = df.withColumn("_h", seeded_hash(seed, key_col))
    spark = df.sparkSession
    wanted = [(label, 0, k) for label, k in quotas.items() if k > 0]
    if not wanted:
        return hashed.drop("_h").withColumn("split", F.lit("train"))
    quota_df = spark.createDataFrame(wanted, f"{label_col} int, quota_id int, k long")
    # One threshold per class: a bounded result, fetched to build a literal predicate.
    thresholds = seeded_quota_keys(hashed, [label_col], "_h", key_col, quota_df).collect()
    is_test = F.lit(False)
    for t in thresholds:
        below = (F.col("_h") < F.lit(t["_thr_hash"])) | (
            (F.col("_h") == F.lit(t["_thr_hash"])) & (F.col(key_col) <= F.lit(t["_thr_tie"]))
        )
        is_test = is_test | ((F.col(label_col) == F.lit(t[label_col])) & below)
    return hashed.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h")


def inject_defects(
    df: DataFrame,
    key_col: str = "record_id",
    seed: int = 42,
    shares: tuple[tuple[str, int], ...] = (("missing_id", 12), ("missing_label", 10), ("sentinel_bill", 20)),
    sentinel: float = -9999.0,
) -> DataFrame:
    """Corrupt disjoint, seeded sets of exactly floor(n / d) rows for each (defect, d).

    The first set loses its patient id, the second its label, the third gets the
    placeholder bill. ``defect`` names the change ('none' for untouched rows).
    """
    n = df.count()
    sizes = [(name, n // d) for name, d in shares]
    hashed = df.withColumn("_h", seeded_hash(seed, key_col, "defects")).withColumn("_g", F.lit(0))
    cumulative, upto = [], 0
    for i, (_, size) in enumerate(sizes):
        upto += size
        cumulative.append((0, i, upto))
    spark = df.sparkSession
    quota_df = spark.createDataFrame([q for q in cumulative if q[2] > 0], "_g int, quota_id int, k long")
    # At most one threshold per defect kind.
    found = {r["quota_id"]: r for r in seeded_quota_keys(hashed, ["_g"], "_h", key_col, quota_df).collect()}
    defect = None
    for i, (name, size) in enumerate(sizes):
        if size == 0 or i not in found:
            continue
        t = found[i]
        below = (F.col("_h") < F.lit(t["_thr_hash"])) | (
            (F.col("_h") == F.lit(t["_thr_hash"])) & (F.col(key_col) <= F.lit(t["_thr_tie"]))
        )
        defect = F.when(below, F.lit(name)) if defect is None else defect.when(below, F.lit(name))
    defect = F.lit("none") if defect is None else defect.otherwise(F.lit("none"))
    marked = hashed.withColumn("defect", defect).drop("_h", "_g")
    return marked.withColumns(
        {
            "patient_id": F.when(F.col("defect") == "missing_id", F.lit(None).cast("string")).otherwise(
                F.col("patient_id")
            ),
            "readmission_30d": F.when(F.col("defect") == "missing_label", F.lit(None).cast("int")).otherwise(
                F.col("readmission_30d")
            ),
            "total_bill_usd": F.when(F.col("defect") == "sentinel_bill", F.lit(sentinel)).otherwise(
                F.col("total_bill_usd")
            ),
        }
    )

