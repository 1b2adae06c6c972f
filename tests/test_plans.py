"""Physical-plan properties: one scan per suite, pruned columns, pushed filters, no Python."""

from wardline.plans import discharge_jobs, profile_jobs, quality_jobs
from wardline.operators.quality import validation_report
from wardline.presets import DISCHARGE_RULES
from wardline.sources.tables import read_discharges


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_suite_is_one_scan_and_one_aggregate(spark, small_dir):
    plan = _plan(validation_report(read_discharges(spark, small_dir), DISCHARGE_RULES))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") <= 1


def test_column_profile_scans_once_whatever_the_column_count(spark, small_dir):
    plan = _plan(profile_jobs.profile_columns(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_rates_read_only_the_needed_columns_with_pushed_filters(spark, small_dir):
    plan = _plan(quality_jobs.department_readmission_rate(spark, small_dir))
    assert "ReadSchema: struct<department:string,readmission_30d:int>" in plan
    assert "IsNotNull(department)" in plan and "IsNotNull(readmission_30d)" in plan


def test_flagship_shuffles_once_for_the_version_merge(spark, small_dir):
    plan = _plan(discharge_jobs.high_risk_alerts_frame(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning(record_id") == 1


def test_flagship_scoring_runs_in_whole_stage_codegen(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(discharge_jobs.high_risk_alerts_frame(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Nodes inside a whole-stage codegen stage are printed with a "*(n)" prefix.
    note_nodes = [line for line in plan.split("\n") if "format_string(" in line]
    assert note_nodes and all("*(" in line for line in note_nodes)
