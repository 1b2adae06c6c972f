"""Care episodes: a patient's stays that overlap or follow each other on the same day.

Stays that begin on the same day are merged first, inside every task. What is left is at most one
row per patient and day, so that the windows below stay short even for a patient who is a third of
all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import is_blank, strip_ws


def patient_key(column: str = "patient_id") -> Column:
    """How patients are told apart: by their id without outer white space, in upper case."""
    return F.upper(strip_ws(column))


def traceable_stays(rows: DataFrame) -> DataFrame:
    """Rows with a patient and a stay that does not end before it begins."""
    return rows.where(~is_blank("patient_id") & (F.col("discharge_date") >= F.col("admit_date")))


def admission_days(rows: DataFrame) -> DataFrame:
    """(``patient_key``, ``admit_date``, ``episode``, ...): every day on which traceable stays begin."""
    days = (
        traceable_stays(rows)
        .groupBy(patient_key().alias("patient_key"), "admit_date")
        .agg(F.max("discharge_date").alias("last_day"), F.count("*").alias("stays"), F.collect_set("facility_id").alias("sites"))
    )
    in_order = Window.partitionBy("patient_key").orderBy("admit_date")
    so_far = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("admit_date") <= so_far, 0).otherwise(1)
    return days.withColumn("_begins", begins).withColumn("episode", F.sum("_begins").over(in_order).cast("int")).drop("_begins")


def care_episodes(days: DataFrame) -> DataFrame:
    """One row for each episode of ``admission_days``, with the way to the patient's next one."""
    episodes = days.groupBy("patient_key", "episode").agg(
        F.min("admit_date").alias("start_date"),
        F.max("last_day").alias("end_date"),
        F.sum("stays").alias("stays"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sites")))).cast("long").alias("facilities"),
    )
    following = F.lead("start_date").over(Window.partitionBy("patient_key").orderBy("episode"))
    gap = F.datediff("next_start", "end_date")
    return episodes.withColumn("next_start", following).withColumns(
        {"days_to_next": gap, "returned_30d": F.coalesce(gap <= 30, F.lit(False))}
    )


def with_episode(rows: DataFrame, days: DataFrame, episodes: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the named columns of the episode that holds their stay, null where there is none."""
    found = days.select("patient_key", "admit_date", "episode").join(episodes.select("patient_key", "episode", *columns), ["patient_key", "episode"])
    traced = traceable_stays(rows).select("record_id", patient_key().alias("patient_key"), "admit_date").join(found, ["patient_key", "admit_date"])
    return rows.join(traced.select("record_id", *columns), "record_id", "left")
