"""The readmission classifier: boosted trees on numbers and 0/1 indicators of categories.

Features are the numeric inputs (missing values filled with the training median) plus one
indicator per observed value of each category; a value not seen in training (or a missing one)
falls into one extra slot. The trees are grown by ``wardline.operators.boosting``.

A fitted model is kept per session and input, so several jobs of one run train once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.boosting import BoostedTrees, fit_boosted_trees
from wardline.presets import GBT_SETTINGS, MODEL_CATEGORY_FEATURES, MODEL_NUMERIC_FEATURES, GbtSettings

_FITTED: dict[tuple, BoostedTrees] = {}


def fit_model(train: DataFrame, cache_key: tuple | None = None, settings: GbtSettings = GBT_SETTINGS) -> BoostedTrees:
    """Fit the classifier on labelled rows (column ``label``), once per cache key.

    ``train`` is read twice, so it should be a stored table or a selection from one.
    """
    if cache_key is not None and cache_key in _FITTED:
        return _FITTED[cache_key]
    model = fit_boosted_trees(train, MODEL_NUMERIC_FEATURES, MODEL_CATEGORY_FEATURES, settings)
    if cache_key is not None:
        _FITTED[cache_key] = model
    return model


def positive_probability(model: BoostedTrees, df: DataFrame, name: str = "probability_raw") -> DataFrame:
    """Add the model's unrounded positive-class probability."""
    return df.withColumn(name, model.probability())


def one_hot_long(
    df: DataFrame,
    key_col: str = "record_id",
    numeric: Sequence[str] = MODEL_NUMERIC_FEATURES,
    categories: Sequence[str] = MODEL_CATEGORY_FEATURES,
) -> DataFrame:
    """The feature table in long form: (key, feature, value), zeros included.

    One feature per numeric column (its value as a double), and one ``<column>_<value>``
    indicator per distinct non-null category value observed in ``df``.
    """
    numeric_rows = df.select(
        key_col,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric])
        ).alias("_f"),
    ).select(key_col, "_f.feature", "_f.value")
    stacked = df.select(
        key_col,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("held")) for c in categories])
        ).alias("_c"),
    ).select(key_col, "_c.column", "_c.held")
    observed = stacked.filter(F.col("held").isNotNull()).select("column", F.col("held").alias("level")).distinct()
    indicators = stacked.join(observed, "column").select(
        key_col,
        F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("feature"),
        F.when(F.col("held") == F.col("level"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
    )
    return numeric_rows.unionByName(indicators)
