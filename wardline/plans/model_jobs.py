"""Model jobs: features, the seeded split, the boosted-tree fit, predictions and metrics.

All of them share one split and one fitted model per session and state of the input files, so a
run that asks for several of them trains once, and changed files lead to a new split and model.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import round_half_even
from wardline.operators.alerts import add_notes
from wardline.operators.boosting import BoostedTrees
from wardline.operators.metrics import classifier_report
from wardline.operators.model import fit_model, one_hot_long, positive_probability
from wardline.operators.quality import validation_report as report_of
from wardline.operators.sampling import inject_defects as corrupt
from wardline.operators.sampling import stratified_split as split_rows
from wardline.operators.scoring import alert_priority, risk_tier
from wardline.plans.common import SCORE_COLUMNS, clean_current_rows, latest_current_rows, publish_alerts
from wardline.plans.quality_jobs import audit_summary
from wardline.plans.score_jobs import usable_score
from wardline.presets import DISCHARGE_RULES, GBT_SETTINGS, MODEL_CATEGORY_FEATURES, MODEL_NUMERIC_FEATURES
from wardline.sources.storage import new_run_dir, published_place, read_published, write_table
from wardline.sources.tables import RISK_SCORE_SCHEMA, read_discharges, read_risk_scores

MODEL_COLUMNS = (*MODEL_NUMERIC_FEATURES, *MODEL_CATEGORY_FEATURES)

_LOG = logging.getLogger(__name__)
_CLEAN: dict[tuple, DataFrame] = {}


def _key(spark: SparkSession, data_dir: str) -> tuple:
    """Names the session, the settings and the input's files as they are now, not just their folder."""
    files = read_discharges(spark, data_dir).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    state = files.groupBy(*files.columns).count().agg(F.bit_xor(F.xxhash64(*files.columns, "count"))).first()[0]
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), state, GBT_SETTINGS.seed, GBT_SETTINGS.test_share)


def _clean_with_split(spark: SparkSession, data_dir: str) -> tuple[tuple, DataFrame]:
    """The input's key, and its clean rows with ``label`` and ``split`` (null unless the label is 0 or 1).

    Merging record versions is the dear part of every model job, so the merged rows are stored once
    and the split, training and scoring all read them from there.
    """
    key = _key(spark, data_dir)
    if key not in _CLEAN:
        merged = clean_current_rows(spark, data_dir, *SCORE_COLUMNS, *MODEL_COLUMNS)
        wanted = dict.fromkeys(["record_id", *SCORE_COLUMNS, *MODEL_COLUMNS])
        stored = write_table(
            merged.select(*wanted, F.col("readmission_30d").alias("label")), f"{new_run_dir(spark, 'clean_with_split')}/clean"
        )
        labelled = F.col("label").isin(0, 1)
        split = split_rows(stored.filter(labelled), "label", "record_id", GBT_SETTINGS.test_share, GBT_SETTINGS.seed)
        others = stored.filter(~labelled | F.col("label").isNull()).withColumn("split", F.lit(None).cast("string"))
        _CLEAN[key] = split.unionByName(others)
    return key, _CLEAN[key]


def _fitted(key: tuple, clean: DataFrame) -> BoostedTrees:
    return fit_model(clean.filter(F.col("split") == "train"), cache_key=key)


def fitted_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    return _fitted(*_clean_with_split(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled clean records with exact class quotas."""
    _, clean = _clean_with_split(spark, data_dir)
    return clean.filter(F.col("split").isNotNull()).select("record_id", "label", "split")


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature table in long form, one row per record and feature."""
    return one_hot_long(clean_current_rows(spark, data_dir, *MODEL_COLUMNS))


def gbt_model_fit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the boosted trees on the training split, save the model, and describe the fit."""
    key, clean = _clean_with_split(spark, data_dir)
    model = _fitted(key, clean)
    run = new_run_dir(spark, "gbt_model_fit", output_dir)
    path = f"{run}/model"
    model.save(spark, path)
    train_rows = clean.filter(F.col("split") == "train").count()
    return spark.createDataFrame(
        [(path, len(model.trees), GBT_SETTINGS.depth, GBT_SETTINGS.learning_rate, model.n_features, train_rows)],
        "model_path string, trees int, max_depth int, learning_rate double, features int, train_rows bigint",
    )


def _scored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    key, clean = _clean_with_split(spark, data_dir)
    return positive_probability(_fitted(key, clean), clean)


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model probability (4 places) for every clean record, with the record's split."""
    return _scored_clean(spark, data_dir).select(
        "record_id", round_half_even("probability_raw", 4).alias("probability"), "split"
    )


def _test_scores(key: tuple, clean: DataFrame) -> DataFrame:
    return positive_probability(_fitted(key, clean), clean.filter(F.col("split") == "test"))


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out 0/1 predictions: 1 when the unrounded probability exceeds 0.5."""
    scored = _test_scores(*_clean_with_split(spark, data_dir))
    return scored.select("record_id", "label", (F.col("probability_raw") > 0.5).cast("int").alias("prediction"))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 80% split and report held-out accuracy, precision, recall, F1, ROC AUC.

    If training itself fails the scorer is reported as the scorecard with null metrics.
    """
    # Merged and stored first, so that an input that can't be read fails the job instead of passing for failed training.
    key, clean = _clean_with_split(spark, data_dir)
    counts = {r["split"]: r["n"] for r in clean.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    train_rows, test_rows = counts.get("train", 0), counts.get("test", 0)
    try:
        _fitted(key, clean)
    except Exception:
        _LOG.exception("training failed; the scorecard takes over")
        return spark.createDataFrame(
            [("scorecard", train_rows, test_rows, None, None, None, None, None)],
            "scorer string, train_rows bigint, test_rows bigint, accuracy double, precision double, "
            "recall double, f1 double, roc_auc double",
        )
    # The report goes over the scores several times.
    scores = write_table(
        _test_scores(key, clean).select("label", "probability_raw"), f"{new_run_dir(spark, 'train_and_evaluate')}/test_scores"
    )
    report = classifier_report(scores, "label", "probability_raw")
    return report.select(
        F.lit("gbt").alias("scorer"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.lit(test_rows).cast("bigint").alias("test_rows"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


def end_to_end_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole daily run: audit and validate the raw feed, train, score, export alerts.

    A failed validation is recorded but does not stop scoring.
    """
    run = new_run_dir(spark, "end_to_end_run", output_dir)
    raw = read_discharges(spark, data_dir)
    write_table(audit_summary(raw), f"{run}/audit")
    write_table(report_of(raw, DISCHARGE_RULES), f"{run}/validation")
    scored = _scored_clean(spark, data_dir).withColumn(
        "readmission_probability", round_half_even("probability_raw", 4)
    )
    tiered = scored.withColumn("risk_tier", risk_tier(F.col("readmission_probability"))).withColumn(
        "alert_priority", alert_priority(F.col("risk_tier"))
    )
    alerts = add_notes(tiered.filter(F.col("risk_tier") == "High"))
    return publish_alerts(alerts, data_dir, "end_to_end_run", output_dir)


def backlog_of(current: DataFrame, scores: DataFrame) -> DataFrame:
    """Current rows without a usable score made since they were received, and the ``reason``.

    A record is ``unscored``, has only ``unusable`` scores, or was ``corrected`` after its last usable one.
    """
    known = scores.groupBy("record_id").agg(F.max(F.when(usable_score(), F.col("scored_at"))).alias("_usable_at"), F.lit(True).alias("_scored"))
    reason = F.when(F.col("_scored").isNull(), "unscored").when(F.col("_usable_at").isNull(), "unusable").otherwise("corrected")
    missing = F.col("_usable_at").isNull() | (F.col("_usable_at") < F.col("received_at"))
    return current.join(known, "record_id", "left").where(missing).withColumn("reason", reason).drop("_usable_at", "_scored")


def score_backlog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every current record that has no up-to-date score, and add the scores to the score table.

    The score table takes over the stored scores of ``data_dir`` and only ever grows: a run appends
    what the table lacks, so one that broke off is completed by the next, and a run with nothing left to
    score returns no rows. New scores count as made when the newest record was received; their model version names that day.
    """
    place = published_place(spark, data_dir, "scores", output_dir)
    keys = ["record_id", "model_version", "scored_at"]
    given, table = read_risk_scores(spark, data_dir).dropDuplicates(keys), read_published(spark, place, RISK_SCORE_SCHEMA)
    fresh = given if table is None else given.join(table.select(*keys), keys, "left_anti")
    current = latest_current_rows(spark, data_dir, *MODEL_COLUMNS)
    run = new_run_dir(spark, "score_backlog", output_dir)
    waiting = write_table(backlog_of(current, fresh if table is None else table.unionByName(fresh)), f"{run}/waiting")
    scored = write_table(
        positive_probability(fitted_model(spark, data_dir), waiting)
        .withColumn("readmission_probability", round_half_even("probability_raw", 4))
        .withColumn("risk_tier", risk_tier(F.col("readmission_probability")))
        .withColumn("alert_priority", alert_priority(F.col("risk_tier")))
        .select("record_id", "reason", "readmission_probability", "risk_tier", "alert_priority"),
        f"{run}/scored",
    )
    newest = read_discharges(spark, data_dir).agg(F.max("received_at").alias("scored_at"))
    added = scored.crossJoin(F.broadcast(newest)).select(
        "record_id",
        F.concat(F.lit("gbt-"), F.date_format("scored_at", "yyyy-MM-dd")).alias("model_version"),
        F.col("readmission_probability").alias("probability"),
        "scored_at",
    )
    fresh.select(*added.columns).unionByName(added).write.mode("append").parquet(place)
    return scored


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records with seeded, disjoint defects planted at fixed rates, for gate tests."""
    corrupted = corrupt(clean_current_rows(spark, data_dir, "patient_id"), "record_id", seed=42)
    return corrupted.select("record_id", "patient_id", "readmission_30d", "total_bill_usd", "defect")
