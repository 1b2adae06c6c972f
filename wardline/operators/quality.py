"""Declarative data-quality rules, compiled so that a whole suite is one aggregation.

A suite of ``Rule`` specs becomes a single ``agg`` of ``count_if`` expressions (one scan,
partial aggregation before any shuffle), then ``inline`` turns the one wide row into one
row per rule. Two readings of a rule are offered:

* ``report``: a row fails only when a present value breaks the rule (a null passes an
  in-set or range rule), and passed = rows - failed;
* ``strict``: a row passes only when its value is present and satisfies the rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import is_blank
from wardline.operators.cleaning import missing_id, missing_label, sentinel_bill
from wardline.presets import Rule


def _missing(rule: Rule) -> Column:
    return is_blank(rule.column) if rule.blank_is_missing else F.col(rule.column).isNull()


def _satisfies(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "in_set":
        return c.isin(list(rule.values))
    if rule.kind == "between":
        return c.between(F.lit(rule.low), F.lit(rule.high))
    if rule.kind == "present":
        return F.lit(True)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def fails(rule: Rule) -> Column:
    """Report reading: does this row fail the rule?"""
    if rule.kind == "present":
        return _missing(rule)
    return F.coalesce(~_satisfies(rule), F.lit(False))


def passes_strictly(rule: Rule) -> Column:
    """Strict reading: is the value present and does it satisfy the rule?"""
    return ~_missing(rule) & F.coalesce(_satisfies(rule), F.lit(False))


def _stack(counts: DataFrame, keep: Sequence[str], structs: list[Column]) -> DataFrame:
    return counts.select(*keep, F.inline(F.array(*structs)))


def validation_report(df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per rule (and group): rule, success, passed, failed; one scan for the suite."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(fails(r)).alias(f"_f{i}") for i, r in enumerate(rules)]
    counts = df.groupBy(*group_cols).agg(*aggs)
    return report_from_counts(counts, rules, group_cols)


def report_from_counts(counts: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()) -> DataFrame:
    """Stack ``_rows`` and ``_f<i>`` failure counts into one row per rule."""
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    structs = []
    for i, r in enumerate(rules):
        failed = F.coalesce(F.col(f"_f{i}"), F.lit(0)).cast("bigint")
        structs.append(
            F.struct(
                F.lit(r.name).alias("rule"),
                (failed == 0).alias("success"),
                (rows - failed).alias("passed"),
                failed.alias("failed"),
            )
        )
    return _stack(counts, group_cols, structs)


def rule_pass_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, passed (strict reading), total."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(passes_strictly(r)).alias(f"_p{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    structs = [
        F.struct(F.lit(r.name).alias("rule"), F.col(f"_p{i}").alias("passed"), F.col("_rows").alias("total"))
        for i, r in enumerate(rules)
    ]
    return _stack(counts, [], structs)


def suite_success(report: DataFrame, rules_total: int) -> DataFrame:
    """Whole-suite verdict from a validation report."""
    return report.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count_if("success").cast("int").alias("rules_passed"),
        F.lit(rules_total).cast("int").alias("rules_total"),
    )


def gate_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows, missing ids, missing labels and placeholder bills (independent counts)."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing_id()).alias("missing_patient_id"),
        F.count_if(missing_label()).alias("missing_label"),
        F.count_if(sentinel_bill()).alias("sentinel_bills"),
    )


def gate_status(*counts: str) -> Column:
    """BLOCKED when any defect count is above 0, else OK."""
    any_defect = F.lit(False)
    for c in counts:
        any_defect = any_defect | (F.col(c) > 0)
    return F.when(any_defect, F.lit("BLOCKED")).otherwise(F.lit("OK"))
