"""Jobs that publish alerts, keep their history and plan the calls that follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import nan_to_null
from wardline.operators.alerts import add_notes
from wardline.operators.cleaning import clean_condition
from wardline.operators.scoring import alert_priority
from wardline.plans.common import ALERT_COLUMNS, SCORE_COLUMNS, clean_current_rows, default_alerts, default_scored, publish_alerts
from wardline.plans.score_jobs import latest_score
from wardline.presets import MODEL_FACTORS, MODEL_NOTE_TEMPLATE, MORNING_RUN_SECONDS_UTC, TIER_CUTS
from wardline.sources.csv import read_csv
from wardline.sources.storage import publish_table, published_place
from wardline.sources.tables import DISCHARGE_SCHEMA, read_discharges, read_facilities

_DAY = 86_400_000_000  # microseconds
CALL_WITHIN_HOURS = 48


def alerts_from_saved_csv(spark: SparkSession, saved: str, output_dir: str | None = None) -> DataFrame:
    """Alerts for a clean discharge table saved earlier as CSV files, which is not cleaned again."""
    return publish_alerts(default_alerts(read_csv(spark, saved, DISCHARGE_SCHEMA)), saved, "alerts_from_saved_csv", output_dir)


def model_alert_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alerts of clean records by their latest stored model score, with the model's factors and note."""
    score = latest_score(spark, data_dir).select("record_id", nan_to_null("probability").alias("readmission_probability"))
    scored = clean_current_rows(spark, data_dir, *SCORE_COLUMNS).join(score, "record_id")
    high = scored.where((F.col("readmission_probability") > float(TIER_CUTS.high)) & (F.col("readmission_probability") <= 1)).withColumn("risk_tier", F.lit("High"))
    noted = add_notes(high.withColumn("alert_priority", alert_priority(F.col("risk_tier"))), MODEL_FACTORS, MODEL_NOTE_TEMPLATE)
    return publish_alerts(noted, data_dir, "model_alert_export", output_dir)


def judged_versions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Every version of every record as if it were the current one: ``alert`` is its alert, or null."""
    wanted = {"record_id", "received_at", "total_bill_usd", "readmission_30d", *SCORE_COLUMNS, *columns}
    versions = read_discharges(spark, data_dir).select(*sorted(wanted)).dropDuplicates(["record_id", "received_at"])
    judged = add_notes(default_scored(versions))
    alerts = clean_condition() & (F.col("risk_tier") == "High")
    return judged.select("record_id", "received_at", *columns, F.when(alerts, F.struct(*ALERT_COLUMNS[1:])).alias("alert"))


def alert_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Periods in which a record's alert stood unchanged; the open ones are today's alerts.

    The published table is made from all arrivals each time, so merging some again changes nothing.
    The versions of one record are put in order by one task.
    """
    in_order = Window.partitionBy("record_id").orderBy("received_at")
    period = F.sum(F.when(F.col("alert").eqNullSafe(F.col("_before")), 0).otherwise(1)).over(in_order)
    periods = (
        judged_versions(spark, data_dir)
        .withColumn("_before", F.lag("alert").over(in_order))
        .withColumn("_until", F.lead("received_at").over(in_order))
        .withColumn("_period", period)
        .where("alert is not null")
        .groupBy("record_id", "_period")
        .agg(
            F.first("alert").alias("alert"),
            F.min("received_at").alias("valid_from"),
            F.max(F.struct("received_at", "_until"))["_until"].alias("valid_to"),
            F.count("*").alias("versions"),
        )
    )
    history = periods.select("record_id", "alert.*", "valid_from", "valid_to", "versions")
    return publish_table(history, published_place(spark, data_dir, "alert_history", output_dir))


def next_morning_run(moment: Column) -> Column:
    """The first daily run at or after a moment."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros + F.pmod(F.lit(MORNING_RUN_SECONDS_UTC * 1_000_000) - micros, F.lit(_DAY)))


def local_time(moment: Column, zone: Column) -> Column:
    """A moment by the clocks of a time zone, without regard to the session's own zone."""
    seconds = (F.unix_micros(moment) / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def outreach_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each open alert was published, by when to call, and on which working day to escalate."""
    record = Window.partitionBy("record_id")
    quiet = F.max(F.when(F.col("alert").isNull(), F.col("received_at"))).over(record)
    opened = (
        judged_versions(spark, data_dir, "facility_id")
        .withColumn("_quiet", quiet)
        .where("alert is not null and (_quiet is null or received_at > _quiet)")
        .groupBy("record_id")
        .agg(F.min("received_at").alias("opened_at"), F.max(F.struct("received_at", "facility_id", F.col("alert.alert_priority").alias("priority"))).alias("now"))
    )
    due = opened.withColumn("published_at", next_morning_run(F.col("opened_at"))).withColumn(
        "call_due_at", F.timestamp_micros(F.unix_micros("published_at") + CALL_WITHIN_HOURS * 3_600_000_000)
    )
    zones = read_facilities(spark, data_dir).select("facility_id", "time_zone")
    local = due.withColumn("facility_id", F.col("now.facility_id")).join(zones, "facility_id", "left").withColumn("_local", local_time(F.col("call_due_at"), F.col("time_zone")))
    weekday = F.weekday("_local")  # 0 is Monday
    return local.select(
        "record_id",
        "facility_id",
        F.col("now.priority").alias("alert_priority"),
        "opened_at",
        "published_at",
        "call_due_at",
        F.substring(F.col("_local").cast("string"), 1, 16).alias("call_due_local"),
        F.date_add(F.col("_local").cast("date"), F.when(weekday == 4, 3).when(weekday == 5, 2).otherwise(1)).alias("escalate_on"),
    )
