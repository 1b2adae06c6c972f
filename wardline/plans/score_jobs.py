"""Jobs over stored model scores, and the default scorecard judged as a classifier."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import nan_to_null, round_half_even
from wardline.operators.metrics import classifier_report
from wardline.operators.ranking import cumulative_before
from wardline.operators.regression import fit_logistic
from wardline.operators.scoring import alert_priority, flag_fires, risk_tier, risk_tier_right_closed
from wardline.operators.versions import latest_rows
from wardline.plans.common import SCORE_COLUMNS, clean_current_rows, default_scored, latest_current_rows
from wardline.presets import DEFAULT_SCORECARD, TIER_CUTS
from wardline.sources.storage import new_run_dir, write_table
from wardline.sources.tables import read_risk_scores


def usable_score() -> Column:
    """Whether a stored score is a probability (null and NaN are none)."""
    return F.col("probability").between(0, 1) & ~F.isnan("probability")


def latest_score_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record and model version, the score with the latest scored_at."""
    return latest_rows(read_risk_scores(spark, data_dir), ["record_id", "model_version"], "scored_at")


def latest_score(spark: SparkSession, data_dir: str, usable_only: bool = False) -> DataFrame:
    """For each record, its latest (usable) score over all versions (ties: larger version text)."""
    scores = read_risk_scores(spark, data_dir)
    latest = (scores.where(usable_score()) if usable_only else scores).groupBy("record_id").agg(
        F.max(F.struct("scored_at", "model_version", "probability")).alias("_s")
    )
    return latest.select("record_id", "_s.model_version", "_s.probability", "_s.scored_at")


def _model_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    current = latest_current_rows(spark, data_dir, "prev_admissions_12m").select("record_id", "prev_admissions_12m")
    scored = latest_score(spark, data_dir).join(current, "record_id")
    prob = round_half_even(nan_to_null("probability"), 4)
    with_tier = scored.withColumn("probability", prob).withColumn("risk_tier", risk_tier(F.col("probability")))
    return with_tier.withColumn("alert_priority", alert_priority(F.col("risk_tier")))


def model_score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier every current record by its latest stored probability, without retraining."""
    return _model_tiers(spark, data_dir).select(
        "record_id", "model_version", "probability", "risk_tier", "alert_priority"
    )


def risk_tier_right_closed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed tiers of stored probabilities, per record and model version."""
    latest = latest_score_per_version(spark, data_dir)
    return latest.select(
        "record_id", "model_version", "probability", risk_tier_right_closed(F.col("probability")).alias("risk_tier")
    )


def tier_boundary_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores whose rounded left-closed tier differs from the right-closed tier."""
    latest = latest_score_per_version(spark, data_dir)
    tiers = latest.select(
        "record_id",
        "model_version",
        "probability",
        risk_tier(round_half_even(nan_to_null("probability"), 4)).alias("tier_left"),
        risk_tier_right_closed(F.col("probability")).alias("tier_right"),
    )
    return tiers.filter(F.col("tier_right").isNull() | (F.col("tier_left") != F.col("tier_right")))


def _labelled_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Each record's latest score of each model version, with its current label (0 or 1) and named columns."""
    labels = latest_current_rows(spark, data_dir, "readmission_30d", *columns).select("record_id", F.col("readmission_30d").alias("label"), *columns)
    return latest_score_per_version(spark, data_dir).join(labels, "record_id").filter(
        F.col("label").isin(0, 1) & nan_to_null("probability").isNotNull()
    )


def alert_cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What alerting from each stored probability on would catch and miss, per model version."""
    cutoffs = (
        _labelled_scores(spark, data_dir)
        .groupBy("model_version", F.col("probability").alias("cutoff"))
        .agg(F.count("*").alias("pairs"), F.sum("label").alias("positives"))
    )
    totals = cutoffs.groupBy("model_version").agg(F.sum("pairs").alias("all_pairs"), F.sum("positives").alias("all_positives"))
    below = cumulative_before(cutoffs, ["model_version"], "cutoff", ["pairs", "positives"]).join(totals, "model_version")
    alerts, caught = F.col("all_pairs") - F.col("pairs_before"), F.col("all_positives") - F.col("positives_before")
    return below.select(
        "model_version",
        "cutoff",
        alerts.alias("alerts"),
        caught.alias("caught"),
        F.col("positives_before").alias("missed"),
        (caught / alerts).alias("precision"),
        F.coalesce(F.try_divide(caught, F.col("all_positives")), F.lit(0.0)).alias("recall"),
    )


def model_metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five classifier metrics of each stored model version against current labels."""
    pairs = _labelled_scores(spark, data_dir)
    report = classifier_report(pairs, "label", "probability", group_cols=["model_version"])
    return report.select("model_version", "rows", "accuracy", "precision", "recall", "f1", "roc_auc")


def model_vs_scorecard_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulation of default-scorecard tiers against stored-model tiers (clean rows)."""
    scorecard = default_scored(clean_current_rows(spark, data_dir, *SCORE_COLUMNS)).select(
        "record_id", F.col("risk_tier").alias("scorecard_tier")
    )
    model = _model_tiers(spark, data_dir).select("record_id", F.col("risk_tier").alias("model_tier"))
    joined = scorecard.join(model, "record_id", "left").withColumn(
        "model_tier", F.coalesce(F.col("model_tier"), F.lit("Unscored"))
    )
    return joined.groupBy("scorecard_tier", "model_tier").agg(F.count(F.lit(1)).alias("rows"))


def scorecard_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default scorecard as a classifier: confusion cells, ratios and ROC AUC."""
    scored = default_scored(clean_current_rows(spark, data_dir, *SCORE_COLUMNS)).filter(
        F.col("readmission_30d").isin(0, 1) & F.col("readmission_probability").isNotNull()
    )
    return classifier_report(scored, "readmission_30d", "readmission_probability").select(
        "rows", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def model_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and discharge month: mean stored probability against the label rate.

    Uses the latest score per record and version, paired with the current record's label
    (0 or 1) and discharge month; null and NaN probabilities are left out. A growing gap
    between the two rates shows a model drifting out of calibration.
    """
    current = latest_current_rows(spark, data_dir, "readmission_30d", "discharge_date").select(
        "record_id", F.col("readmission_30d").alias("label"), "discharge_date"
    )
    pairs = latest_score_per_version(spark, data_dir).join(current, "record_id").filter(
        F.col("label").isin(0, 1) & nan_to_null("probability").isNotNull() & F.col("discharge_date").isNotNull()
    )
    monthly = pairs.groupBy("model_version", F.date_trunc("month", "discharge_date").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("observed_rate"),
    )
    return monthly.withColumn("calibration_gap", F.col("mean_probability") - F.col("observed_rate"))


def refit_scorecard(spark: SparkSession, data_dir: str, penalty: float = 0.005) -> DataFrame:
    """The default scorecard's terms with the odds ratios that observed readmissions give them.

    Terms hold or not, so that all rows come down to a few hundred patterns, which the fit works on.
    """
    card = DEFAULT_SCORECARD
    flags = {f.column: (f.weight, flag_fires(f, card.nulls_as_zero)) for f in card.flags}
    departments = {name: (weight, F.coalesce(F.col(card.department_column) == name, F.lit(False))) for name, weight in card.department_weights}
    terms = flags | departments
    rows = clean_current_rows(spark, data_dir, *SCORE_COLUMNS).where(F.col("readmission_30d").isin(0, 1))
    held = F.array(*(holds.cast("int") for _, holds in terms.values()))
    patterns = rows.groupBy(held.alias("held"), F.col("readmission_30d").alias("label")).count().collect()  # a few for each term
    x = np.array([p["held"] for p in patterns], float).reshape(-1, len(terms))
    labels, counts = (np.array([p[c] for p in patterns], float) for c in ("label", "count"))
    fitted = np.exp(fit_logistic(x, labels, counts, penalty)).tolist() if len(set(labels)) == 2 else [None] * (len(terms) + 1)
    weights = [card.intercept, *(weight for weight, _ in terms.values())]
    records = [counts.sum(), *(counts @ x)]
    found = [(t, float(w), o, int(n)) for t, w, o, n in zip(["intercept", *terms], weights, fitted, records, strict=True)]
    return spark.createDataFrame(found, "term string, set_weight double, odds_ratio double, records bigint")


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores corrected to the readmission rates observed at each score, and the tiers of both.

    Each model version has one curve that never falls, fitted to all its labelled scores. Scores are
    merged and written once, so that the versions' parts of the result only read them.
    """
    run = new_run_dir(spark, "calibrated_scores")
    current = latest_current_rows(spark, data_dir, "record_id").select("record_id")
    latest = latest_score(spark, data_dir, usable_only=True).join(current, "record_id")
    scores = write_table(latest.select("record_id", "model_version", "probability"), f"{run}/scores")
    labels = latest_current_rows(spark, data_dir, "readmission_30d").select("record_id", F.col("readmission_30d").cast("double").alias("label"))
    usable = latest_rows(read_risk_scores(spark, data_dir).where(usable_score()), ["record_id", "model_version"], "scored_at")
    pairs = write_table(
        usable.join(labels.where(F.col("label").isin(0, 1)), "record_id")
        .groupBy("model_version", "probability")
        .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")),
        f"{run}/pairs",
    )
    versions = [r[0] for r in pairs.select("model_version").distinct().collect()]  # as many as there were models
    fit = IsotonicRegression(featuresCol="probability", labelCol="label", weightCol="weight", predictionCol="calibrated").fit
    corrected = scores.where(~F.col("model_version").isin(versions)).withColumn("calibrated", F.lit(None).cast("double"))
    for version in versions:
        of_version = F.col("model_version") == version
        corrected = corrected.union(fit(pairs.where(of_version)).transform(scores.where(of_version)))
    tier = lambda column: risk_tier(round_half_even(column, 4))
    return corrected.withColumns({"risk_tier": tier("probability"), "calibrated_tier": tier("calibrated")})


def recall_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the stored scores in every group of readmitted patients, against the version's own."""
    names = ("department", "discharge_disposition", "insurance_type", "age_group")
    returned = _labelled_scores(spark, data_dir, *names[:3], "age").where("label = 1")
    missed = F.count_if(round_half_even("probability", 4) < float(TIER_CUTS.high))
    cells = (
        returned.withColumn("age_group", F.when(F.col("age") >= 75, "75+").when(F.col("age") < 75, "under 75"))
        .groupBy("model_version", *names)
        .agg(F.count("*").alias("returned"), missed.alias("missed"))
    )
    choices = [c for n in range(1, len(names) + 1) for c in combinations(names, n)]
    as_chosen = [
        F.struct(F.lit("+".join(c)).alias("grouped_by"), *((F.col(n) if n in c else F.lit(None).cast("string")).alias(n) for n in names)) for c in choices
    ]
    sums = F.sum("returned").alias("returned"), F.sum("missed").alias("missed")
    groups = cells.select("model_version", "returned", "missed", F.inline(F.array(*as_chosen))).groupBy("model_version", "grouped_by", *names).agg(*sums)
    recall = lambda: 1 - F.col("missed") / F.col("returned")
    overall = cells.groupBy("model_version").agg(*sums).select("model_version", recall().alias("overall"))
    return groups.withColumn("recall", recall()).join(overall, "model_version").select(
        "model_version", "grouped_by", *names, "returned", "missed", "recall", (F.col("recall") - F.col("overall")).alias("gap")
    )
