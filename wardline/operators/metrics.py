"""Classifier metrics as Spark aggregations.

The four confusion cells come from one ``agg`` of ``count_if``; accuracy, precision,
recall and F1 (positive class) follow, each 0 when its denominator is 0. ROC AUC is the
share of positive-negative pairs where the positive scores higher, ties counting half,
computed exactly from per-score counts and ordered running sums (no pairwise join, no
single-partition window); it is null when a class is absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ranking import cumulative_before


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_metrics(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """rows, tp, fp, tn, fn, accuracy, precision, recall and f1 (per group if given)."""
    y, p = F.col(label_col), F.col(prediction_col)
    counts = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        *group_cols,
        "rows",
        "tp",
        "fp",
        "tn",
        "fn",
        _ratio(tp + tn, F.col("rows")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def roc_auc(
    df: DataFrame,
    label_col: str = "label",
    score_col: str = "score",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact ROC AUC per group (``roc_auc`` column); null when a class is absent."""
    groups = list(group_cols)
    y = F.col(label_col)
    per_score = df.groupBy(*groups, score_col).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )
    with_below = cumulative_before(per_score, groups, score_col, ["_neg"])
    agg = with_below.groupBy(*groups).agg(
        F.sum(
            F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg").cast("double") / 2.0)
        ).alias("_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    auc = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        F.col("_wins") / (F.col("_p").cast("double") * F.col("_n").cast("double")),
    )
    return agg.select(*groups, auc.alias("roc_auc"))


def classifier_report(
    df: DataFrame,
    label_col: str = "label",
    score_col: str = "score",
    threshold: float = 0.5,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Confusion cells, the four ratio metrics and ROC AUC; prediction is score > threshold."""
    predicted = df.withColumn("_prediction", (F.col(score_col) > F.lit(threshold)).cast("int"))
    cm = confusion_metrics(predicted, label_col, "_prediction", group_cols)
    auc = roc_auc(df, label_col, score_col, group_cols)
    if group_cols:
        return cm.join(auc, list(group_cols), "left")
    return cm.crossJoin(auc)
