"""Operational reports for the data and care-coordination teams.

* ``version_changes``: what corrections change between a record's first and current
  version, so the data team can see which senders fix labels, ids or bills late.
* ``feed_arrival_lag``: per facility and discharge day, how many records first arrived
  after that day's morning run, and how late.
* ``facility_alert_load``: flagship alerts per facility and ISO week, per 100 beds, for
  staffing the coordinator team.
* ``patient_readmission_history``: each patient's discharges in order, with the gap from
  the previous discharge, to see returns within 30 days across facilities.
* ``label_vs_observed_return``: per facility, how often the stored 30-day readmission label
  agrees with a return actually seen in the patient history.
* ``sender_quality_trend``: per facility and receipt week, how many stored rows fail each
  validation rule, to rank senders for follow-up.
* ``silent_senders``: periods in which a facility sent nothing, since discharges that never
  land are neither gated nor alerted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import is_blank, morning_run_after, strip_ws, utc_date
from wardline.operators.ranking import previous_in_group
from wardline.operators.quality import validation_report
from wardline.operators.versions import version_ledger, version_stats
from wardline.plans.common import SCORE_COLUMNS, clean_current_rows, current_rows, default_alerts, latest_current_rows
from wardline.presets import DISCHARGE_RULES, MORNING_RUN_SECONDS_UTC, SENTINEL_BILL
from wardline.sources.tables import DISCHARGE_COLUMNS, read_discharges, read_facilities

_COMPARED = [c for c in DISCHARGE_COLUMNS if c not in ("record_id", "received_at", "source_file")]


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with two or more versions: the columns its corrections changed."""
    feed = read_discharges(spark, data_dir)
    others = [c for c in DISCHARGE_COLUMNS if c not in ("record_id", "received_at")]
    ends = feed.groupBy("record_id").agg(
        F.min(F.struct("received_at", *others)).alias("_first"),
        F.max(F.struct("received_at", *others)).alias("_last"),
    )
    stats = version_stats(version_ledger(feed))
    joined = ends.join(stats, "record_id").filter(F.col("versions") >= 2)
    first, last = F.col("_first"), F.col("_last")
    changed = F.array_compact(
        F.array(*[F.when(~first[c].eqNullSafe(last[c]), F.lit(c)) for c in _COMPARED])
    )
    sentinel = F.lit(float(SENTINEL_BILL))
    return joined.select(
        "record_id",
        last["facility_id"].alias("facility_id"),
        "versions",
        "first_received_at",
        last["received_at"].alias("received_at"),
        changed.alias("changed_columns"),
        (first["readmission_30d"].isNull() & last["readmission_30d"].isNotNull()).alias("label_filled"),
        (
            F.coalesce(first["total_bill_usd"] == sentinel, F.lit(False))
            & ~F.coalesce(last["total_bill_usd"] == sentinel, F.lit(False))
        ).alias("bill_replaced"),
        (is_blank(first["patient_id"]) & ~is_blank(last["patient_id"])).alias("id_filled"),
    )


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and discharge day: records, records first received after the morning run."""
    cur = current_rows(spark, data_dir, "facility_id", "discharge_date").filter(F.col("discharge_date").isNotNull())
    run_at = morning_run_after("discharge_date", MORNING_RUN_SECONDS_UTC)
    late = F.col("first_received_at") > run_at
    days_late = F.datediff(utc_date("first_received_at"), F.col("discharge_date")) - F.lit(1)
    grouped = cur.groupBy("facility_id", "discharge_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.max(F.when(late, days_late)).cast("int").alias("max_days_late"),
    )
    return grouped.withColumn("late_share", F.col("late_records") / F.col("records")).select(
        "facility_id", "discharge_date", "records", "late_records", "late_share", "max_days_late"
    )


def facility_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship alerts per facility and ISO week (Monday start), with the load per 100 beds."""
    alerts = default_alerts(clean_current_rows(spark, data_dir, *SCORE_COLUMNS, "facility_id", "discharge_date")).filter(F.col("discharge_date").isNotNull())
    weekly = alerts.groupBy("facility_id", F.date_trunc("week", "discharge_date").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("alert_priority") == "URGENT").alias("urgent_alerts"),
    )
    beds = read_facilities(spark, data_dir).select("facility_id", "beds")
    return weekly.join(beds, "facility_id", "left").select(
        "facility_id",
        "week",
        "alerts",
        "urgent_alerts",
        "beds",
        F.try_divide(F.col("alerts") * F.lit(100.0), F.col("beds").cast("double")).alias("alerts_per_100_beds"),
    )


def sender_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility, ISO receipt week (UTC, Monday start) and rule: rows, failures and share.

    The five rules run as one grouped aggregation over all stored rows, repeats included.
    """
    feed = read_discharges(spark, data_dir).withColumn(
        "week", F.date_trunc("week", utc_date("received_at")).cast("date")
    )
    report = validation_report(feed, DISCHARGE_RULES, ["facility_id", "week"])
    rows = F.col("passed") + F.col("failed")
    return report.select(
        "facility_id",
        "week",
        "rule",
        rows.alias("rows"),
        "failed",
        (F.col("failed") / rows).alias("failed_share"),
    )


def silent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility, each longest run of days on which no row was received from it.

    The watch runs from the first to the last day with any receipt (UTC) and covers every facility
    of the feed and the facility table, so one that never sent is silent throughout.
    """
    heard = (
        read_discharges(spark, data_dir)
        .select("facility_id", utc_date("received_at").alias("day"))
        .filter(F.col("facility_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    names = read_facilities(spark, data_dir).groupBy("facility_id").agg(F.max("facility_name").alias("facility_name"))
    watched = heard.select("facility_id").union(names.select("facility_id")).filter("facility_id is not null").distinct()
    # The days just before and after the watch close the gaps at its ends.
    edges = heard.agg(
        F.array(
            F.struct(F.date_sub(F.min("day"), 1).alias("day"), F.lit(False).alias("last")),
            F.struct(F.date_add(F.max("day"), 1).alias("day"), F.lit(True).alias("last")),
        ).alias("edges")
    )
    days = heard.withColumn("last", F.lit(False)).unionByName(watched.crossJoin(edges).select("facility_id", F.inline("edges")))
    following = F.lead(F.struct("day", "last")).over(Window.partitionBy("facility_id").orderBy("day"))
    gaps = days.select("facility_id", "day", following.alias("next")).filter(F.datediff("next.day", "day") > 1)
    return gaps.join(names, "facility_id", "left").select(
        "facility_id",
        "facility_name",
        F.date_add("day", 1).alias("silent_from"),
        F.date_sub("next.day", 1).alias("silent_to"),
        (F.datediff("next.day", "day") - 1).alias("days"),
        F.col("next.last").alias("ongoing"),
    )


def patient_readmission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's current discharges in (discharge_date, record_id) order.

    Patients are keyed by the trimmed, upper-cased id; rows without an id or a discharge
    date are left out. gap_days is this admission minus the previous discharge, and
    returned_within_30d is true when that gap is 0 to 30 days.
    """
    cur = latest_current_rows(spark, data_dir, "patient_id", "facility_id", "admit_date", "discharge_date").filter(~is_blank("patient_id") & F.col("discharge_date").isNotNull())
    keyed = cur.select(
        F.upper(strip_ws("patient_id")).alias("patient_key"),
        "record_id",
        "facility_id",
        "admit_date",
        "discharge_date",
    )
    ordered = previous_in_group(keyed, ["patient_key"], "discharge_date", "record_id", ["facility_id"])
    gap = F.datediff(F.col("admit_date"), F.col("previous.discharge_date"))
    return ordered.select(
        "patient_key",
        "record_id",
        "facility_id",
        "admit_date",
        "discharge_date",
        F.col("position").alias("visit_number"),
        F.col("previous.record_id").alias("previous_record_id"),
        F.col("previous.facility_id").alias("previous_facility_id"),
        F.col("previous.discharge_date").alias("previous_discharge_date"),
        gap.cast("int").alias("gap_days"),
        F.coalesce(gap.between(0, 30), F.lit(False)).alias("returned_within_30d"),
    )


def label_vs_observed_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: labelled records, label positives, observed returns within 30 days, agreement.

    A record has an observed return when the same patient's next discharge in the history
    was admitted 0 to 30 days after it. Records need a patient id, a discharge date and a
    label of 0 or 1.
    """
    history = patient_readmission_history(spark, data_dir)
    returned = (
        history.filter(F.col("returned_within_30d"))
        .select(F.col("previous_record_id").alias("record_id"))
        .distinct()
        .withColumn("observed", F.lit(True))
    )
    labels = latest_current_rows(spark, data_dir, "readmission_30d").select("record_id", F.col("readmission_30d").alias("label"))
    rows = (
        history.select("record_id", "facility_id")
        .join(labels, "record_id")
        .filter(F.col("label").isin(0, 1))
        .join(returned, "record_id", "left")
        .withColumn("observed", F.coalesce(F.col("observed"), F.lit(False)))
    )
    label_pos = F.col("label") == 1
    grouped = rows.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.count_if(label_pos).alias("label_positive"),
        F.count_if(F.col("observed")).alias("observed_return"),
        F.count_if(label_pos & F.col("observed")).alias("both"),
        F.count_if(label_pos == F.col("observed")).alias("agree"),
    )
    return grouped.withColumn("agreement", F.col("agree") / F.col("labelled_rows"))
