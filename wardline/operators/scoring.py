"""Scorecards and risk tiers as Column expressions.

A ``Scorecard`` compiles to one expression: an intercept plus flag terms, linear terms and
a department weight, summed in exact decimals (binary floats would put some sums that land
exactly on a threshold one tier too low), clipped, optionally rounded, then cast to double.
Tiering compares the exact decimal when it is available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardline.functions import clip, decimal_lit, nan_to_null, round_half_even
from wardline.presets import TIER_CUTS, URGENT_MIN_PRIOR, Flag, Scorecard, TierCuts

_SCORE_TYPE = DecimalType(20, 6)


def flag_fires(flag: Flag, nulls_as_zero: bool) -> Column:
    """Whether a scorecard's flag holds for a row; null is no."""
    c = F.col(flag.column)
    if flag.values:
        return F.coalesce(c.isin(list(flag.values)), F.lit(False))
    if nulls_as_zero:
        c = F.coalesce(c, F.lit(0))
    return F.coalesce(c >= F.lit(flag.threshold), F.lit(False))


def department_weight(card: Scorecard) -> Column:
    """Exact-text lookup of the department weight; unknown text gets the preset's rule."""
    dept = F.col(card.department_column)
    expr = None
    for name, weight in card.department_weights:
        cond = dept == F.lit(name)
        expr = F.when(cond, decimal_lit(weight)) if expr is None else expr.when(cond, decimal_lit(weight))
    if card.unknown_department is not None:
        return expr.otherwise(decimal_lit(card.unknown_department))
    return expr


def exact_score(card: Scorecard) -> Column:
    """The unclipped score as an exact decimal (null when the preset says so)."""
    total = decimal_lit(card.intercept).cast(_SCORE_TYPE)
    for flag in card.flags:
        total = total + F.when(flag_fires(flag, card.nulls_as_zero), decimal_lit(flag.weight)).otherwise(
            decimal_lit("0")
        )
    for column, coefficient in card.linear:
        value = F.col(column)
        if card.nulls_as_zero:
            value = F.coalesce(value, F.lit(0))
        total = total + value.cast(DecimalType(12, 0)) * decimal_lit(coefficient)
    total = total + department_weight(card)
    return total.cast(_SCORE_TYPE)


def clipped_score(card: Scorecard, raw: Column | None = None) -> Column:
    """Clip (and round) the exact score; pass ``raw`` as a column reference to avoid
    repeating the whole score expression inside the clip."""
    lo, hi = card.clip
    base = exact_score(card) if raw is None else raw
    s = clip(base, decimal_lit(lo).cast(_SCORE_TYPE), decimal_lit(hi).cast(_SCORE_TYPE))
    if card.round_places is not None:
        s = round_half_even(s, card.round_places)
    return s.cast(_SCORE_TYPE)


def risk_tier(score: Column, cuts: TierCuts = TIER_CUTS) -> Column:
    """High at ``>= high``, Medium at ``>= medium``, else Low; null (and NaN) is Low."""
    return (
        F.when(score >= F.lit(float(cuts.high)), F.lit("High"))
        .when(score >= F.lit(float(cuts.medium)), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def risk_tier_exact(score: Column, cuts: TierCuts = TIER_CUTS) -> Column:
    """Tier of an exact decimal score, compared against exact decimal cuts."""
    return (
        F.when(score >= decimal_lit(cuts.high), F.lit("High"))
        .when(score >= decimal_lit(cuts.medium), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def risk_tier_right_closed(score: Column, cuts: TierCuts = TIER_CUTS) -> Column:
    """Right-closed bins on the unrounded score: (-1, .40] Low, (.40, .65] Medium, (.65, 1] High.

    Null, NaN or a value outside (-1, 1] has no tier.
    """
    p = nan_to_null(score)
    return (
        F.when((p > F.lit(-1.0)) & (p <= F.lit(float(cuts.medium))), F.lit("Low"))
        .when((p > F.lit(float(cuts.medium))) & (p <= F.lit(float(cuts.high))), F.lit("Medium"))
        .when((p > F.lit(float(cuts.high))) & (p <= F.lit(1.0)), F.lit("High"))
    )


def tier_of_probability(prob: Column, places: int = 4, cuts: TierCuts = TIER_CUTS) -> Column:
    """Tier a model probability: round half to even first; NaN and null are Low."""
    return risk_tier(round_half_even(nan_to_null(prob), places), cuts)


def alert_priority(
    tier: Column, prior: Column | str = "prev_admissions_12m", min_prior: int = URGENT_MIN_PRIOR
) -> Column:
    """URGENT for a High row with at least ``min_prior`` prior admissions, else STANDARD."""
    prior_col = F.col(prior) if isinstance(prior, str) else prior
    return F.when((tier == F.lit("High")) & F.coalesce(prior_col >= min_prior, F.lit(False)), "URGENT").otherwise(
        "STANDARD"
    )


def apply_scorecard(
    df: DataFrame,
    card: Scorecard,
    probability_col: str = "readmission_probability",
    tier_col: str = "risk_tier",
    priority_col: str | None = "alert_priority",
) -> DataFrame:
    """Add the probability (double), the tier and optionally the priority of a scorecard."""
    staged = df.withColumn("_raw_score", exact_score(card))
    out = staged.withColumn("_exact_score", clipped_score(card, F.col("_raw_score"))).drop("_raw_score")
    out = out.withColumn(tier_col, risk_tier_exact(F.col("_exact_score")))
    out = out.withColumn(probability_col, F.col("_exact_score").cast("double"))
    if priority_col:
        prior = F.col("prev_admissions_12m")
        if card.nulls_as_zero:
            prior = F.coalesce(prior, F.lit(0))
        out = out.withColumn(priority_col, alert_priority(F.col(tier_col), prior))
    return out.drop("_exact_score")
