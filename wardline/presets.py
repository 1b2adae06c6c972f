"""Hospital-readmission presets: column names, rule sets, scorecards, factors and note texts.

The operators are table-agnostic; everything specific to the discharge feed lives here
as small frozen dataclasses and plain constants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The twelve columns a discharge feed file carries, in their expected header order.
FEED_COLUMNS: tuple[str, ...] = (
    "patient_id",
    "age",
    "department",
    "admit_date",
    "discharge_date",
    "length_of_stay",
    "discharge_disposition",
    "insurance_type",
    "prev_admissions_12m",
    "num_medications",
    "total_bill_usd",
    "readmission_30d",
)
FEED_INT_COLUMNS = ("age", "length_of_stay", "prev_admissions_12m", "num_medications", "readmission_30d")
FEED_DATE_COLUMNS = ("admit_date", "discharge_date")
FEED_DOUBLE_COLUMNS = ("total_bill_usd",)

# The five department names the scorecards know, spelled exactly.
DEPARTMENTS: tuple[str, ...] = ("Cardiology", "Oncology", "Orthopedics", "Neurology", "General Medicine")

# Discharge settings treated as a higher-risk transition.
HIGH_RISK_DISPOSITIONS: tuple[str, ...] = ("AMA", "Skilled Nursing", "Rehab Facility")

# Placeholder written into the bill column when the real bill is unknown.
SENTINEL_BILL = -9999

# Valid bill range for the validation suite, inclusive.
BILL_MIN = 500
BILL_MAX = 200000

# Numeric columns of the discharge table that profiling describes.
NUMERIC_PROFILE_COLUMNS: tuple[str, ...] = (
    "age",
    "length_of_stay",
    "prev_admissions_12m",
    "num_medications",
    "total_bill_usd",
    "readmission_30d",
)
# Categorical columns whose most common values profiling lists.
CATEGORICAL_PROFILE_COLUMNS: tuple[str, ...] = (
    "facility_id",
    "patient_id",
    "department",
    "discharge_disposition",
    "insurance_type",
)

# Model features: numeric inputs and one-hot categories.
MODEL_NUMERIC_FEATURES: tuple[str, ...] = ("age", "length_of_stay", "prev_admissions_12m", "num_medications")
MODEL_CATEGORY_FEATURES: tuple[str, ...] = ("department", "discharge_disposition", "insurance_type")


@dataclass(frozen=True)
class Flag:
    """A scorecard term ``weight * [column >= threshold]`` or ``weight * [column in values]``."""

    column: str
    weight: str
    threshold: int | None = None
    values: tuple[str, ...] = ()


@dataclass(frozen=True)
class Scorecard:
    """An additive risk score, summed exactly in decimals and clipped.

    ``linear`` terms add ``coefficient * value``. ``department_weights`` is looked up by
    exact text; ``unknown_department`` is the weight for any other text or null, or
    ``None`` to make the whole score null. With ``nulls_as_zero`` missing numbers count
    as 0 (the daily workflow's behaviour); otherwise a null flag input fires nothing and
    a null linear input makes the score null.
    """

    name: str
    intercept: str
    flags: tuple[Flag, ...]
    department_weights: tuple[tuple[str, str], ...]
    clip: tuple[str, str]
    linear: tuple[tuple[str, str], ...] = ()
    unknown_department: str | None = None
    nulls_as_zero: bool = False
    round_places: int | None = 4
    department_column: str = "department"


# Default scorecard: threshold flags, a disposition flag and a department weight.
DEFAULT_SCORECARD = Scorecard(
    name="default",
    intercept="0.10",
    flags=(
        Flag("age", "0.12", threshold=75),
        Flag("length_of_stay", "0.10", threshold=14),
        Flag("prev_admissions_12m", "0.12", threshold=3),
        Flag("num_medications", "0.10", threshold=12),
        Flag("discharge_disposition", "0.07", values=HIGH_RISK_DISPOSITIONS),
    ),
    department_weights=(
        ("Cardiology", "0.10"),
        ("Oncology", "0.20"),
        ("Orthopedics", "0.16"),
        ("Neurology", "0.13"),
        ("General Medicine", "0.18"),
    ),
    clip=("0.05", "0.95"),
)

# Build scorecard: linear in prior admissions.
BUILD_SCORECARD = Scorecard(
    name="build",
    intercept="0.08",
    linear=(("prev_admissions_12m", "0.11"),),
    flags=(
        Flag("length_of_stay", "0.08", threshold=8),
        Flag("num_medications", "0.07", threshold=10),
        Flag("age", "0.05", threshold=70),
    ),
    department_weights=(
        ("Cardiology", "0.20"),
        ("Oncology", "0.16"),
        ("Orthopedics", "0.09"),
        ("Neurology", "0.12"),
        ("General Medicine", "0.14"),
    ),
    clip=("0.01", "0.95"),
)

# Daily-workflow scorecard: linear in prior admissions, missing numbers count as 0,
# unknown departments weigh 0.08, and the score is not rounded.
DAILY_SCORECARD = Scorecard(
    name="daily",
    intercept="0.08",
    linear=(("prev_admissions_12m", "0.09"),),
    flags=(
        Flag("length_of_stay", "0.08", threshold=10),
        Flag("num_medications", "0.06", threshold=12),
        Flag("age", "0.05", threshold=75),
    ),
    department_weights=(
        ("Cardiology", "0.12"),
        ("Oncology", "0.14"),
        ("Orthopedics", "0.09"),
        ("Neurology", "0.10"),
        ("General Medicine", "0.11"),
    ),
    unknown_department="0.08",
    clip=("0.02", "0.95"),
    nulls_as_zero=True,
    round_places=None,
)

SCORECARDS = {c.name: c for c in (DEFAULT_SCORECARD, BUILD_SCORECARD, DAILY_SCORECARD)}


@dataclass(frozen=True)
class TierCuts:
    """Left-closed tier thresholds: High at ``>= high``, Medium at ``>= medium``, else Low."""

    high: str = "0.65"
    medium: str = "0.40"


TIER_CUTS = TierCuts()

# Priority rule: a High row with at least this many prior admissions is URGENT.
URGENT_MIN_PRIOR = 2


@dataclass(frozen=True)
class Factor:
    """A named reason a row is high risk, checked in declared order."""

    column: str
    label: str
    threshold: int | None = None
    values: tuple[str, ...] = ()


@dataclass(frozen=True)
class FactorList:
    factors: tuple[Factor, ...]
    fillers: tuple[str, str]


# Default factor list, in priority order, with the two filler reasons.
DEFAULT_FACTORS = FactorList(
    factors=(
        Factor("prev_admissions_12m", "frequent admissions in the last 12 months", threshold=3),
        Factor("num_medications", "high medication complexity at discharge", threshold=12),
        Factor("length_of_stay", "prolonged recent inpatient stay", threshold=14),
        Factor("discharge_disposition", "higher-risk discharge transition setting", values=HIGH_RISK_DISPOSITIONS),
    ),
    fillers=("recent acute episode", "ongoing transition-of-care needs"),
)

# Build-preset factor list.
BUILD_FACTORS = FactorList(
    factors=(
        Factor("prev_admissions_12m", "multiple admissions in the past year", threshold=2),
        Factor("num_medications", "high medication burden", threshold=10),
        Factor("length_of_stay", "long recent inpatient stay", threshold=8),
        Factor("age", "advanced age with higher care coordination needs", threshold=70),
    ),
    fillers=("recent complex hospitalization", "ongoing transition-of-care needs"),
)

# Coordinator note of the default preset; %s slots are patient_id, factor 1, factor 2.
DEFAULT_NOTE_TEMPLATE = (
    "Patient %s is in the High risk tier, driven mainly by %s and %s. "
    "Please complete a care coordinator phone call within 48 hours and verify medication access "
    "plus scheduled follow-up. Document barriers immediately and escalate unresolved issues to the "
    "attending team by next business day."
)

# Coordinator note of the build preset; %s slots are patient_id, factor 1, factor 2.
BUILD_NOTE_TEMPLATE = (
    "Patient %s is in the High readmission risk tier. The top contributing factors are %s and %s. "
    "Complete a care coordinator phone call within 48 hours and confirm follow-up appointments "
    "and medication access."
)

# Factor list and coordinator note for alerts by a stored model score; %s slots as above.
MODEL_FACTORS = FactorList(
    factors=(
        Factor("prev_admissions_12m", "multiple admissions in the last year", threshold=2),
        Factor("num_medications", "high medication burden", threshold=10),
        Factor("length_of_stay", "long length of stay", threshold=8),
    ),
    fillers=("recent complex discharge", "ongoing transition-of-care needs"),
)
MODEL_NOTE_TEMPLATE = (
    "Patient %s is High risk for 30-day readmission, driven primarily by %s and %s. "
    "Please complete a care coordinator phone call within 48 hours and perform a focused medication "
    "reconciliation with appointment confirmation. Document outreach outcome and escalate unresolved "
    "barriers to the attending team before the end of the next business day."
)

# Request to a chat model about a feed file that fails the gate (%s slots: the three defect counts),
# and the notice that stands in for an unusable reply.
NOTICE_REQUEST = (
    "Today's data feed is blocked. Missing patient IDs: %s. Missing outcomes: %s. Bad billing codes: %s. "
    "Rewrite into 2 plain-language sentences for clinical ops."
)
NOTICE_FALLBACK = "Data feed blocked. Please investigate source quality issues before morning huddle."

# Instruction given to a note-writing chat model, ahead of the patient's fields.
NOTE_PROMPT_INSTRUCTION = (
    "You are a hospital care coordinator. Write exactly 3 sentences in a clinical, non-alarmist tone. "
    "Sentence 1: state that the patient is High risk and name the top two contributing factors based on "
    "the provided fields. "
    "Sentence 2: recommend one specific follow-up action a care coordinator can execute immediately. "
    "Sentence 3: include a clear timeframe and coordination detail."
)
# The patient fields the prompt lists, in order.
NOTE_PROMPT_FIELDS: tuple[str, ...] = (
    "patient_id",
    "age",
    "department",
    "length_of_stay",
    "prev_admissions_12m",
    "num_medications",
    "discharge_disposition",
)

# Daily digest texts: the daily workflow's note (%s slots: prior admissions, stay) and the
# URGENT line, which quotes the note's first sentence (%s slots: patient id, department, sentence).
DAILY_NOTE_TEMPLATE = (
    "Patient is High risk mainly due to prior admissions (%s) and length of stay (%s days)."
)
DAILY_URGENT_LINE = "\u26a0\ufe0f Patient %s \u2014 %s \u2014 %s"
NO_URGENT_TODAY = "No URGENT patients today."
DIGEST_MESSAGE_TEMPLATE = (
    "Daily readmission summary (previous-day discharges)\nHigh: %s\nMedium: %s\nLow: %s\n"
    "URGENT count: %s\n%s"
)

# Morning run-summary texts.
ROSTER_HEADING = "URGENT patients requiring immediate follow-up:"
NO_DATA_AVAILABLE = "No data available."
NO_DATA_RECEIVED = "No data received"
ISSUE_TEMPLATES: tuple[str, str, str] = (
    "Missing patient_ids: %s",
    "Missing readmission_30d: %s",
    "Sentinel -9999 bills: %s",
)

# The morning run for discharge day d happens at this UTC time of day on d + 1.
MORNING_RUN_SECONDS_UTC = 7 * 3600 + 30 * 60


@dataclass(frozen=True)
class Rule:
    """A declarative data-quality rule over one column.

    ``kind`` is ``present`` (not null and, for text, not blank), ``in_set`` or
    ``between``. ``validation_report`` counts a row as failing only when a present value
    breaks an ``in_set`` or ``between`` rule; ``rule_pass_counts`` counts a row as passing
    only when its value is present and satisfies the rule.
    """

    name: str
    column: str
    kind: str
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    blank_is_missing: bool = False


# The five-rule validation suite of the discharge feed.
DISCHARGE_RULES: tuple[Rule, ...] = (
    Rule("patient_id present", "patient_id", "present", blank_is_missing=True),
    Rule("readmission_30d present", "readmission_30d", "present"),
    Rule("readmission_30d in [0,1]", "readmission_30d", "in_set", values=(0, 1)),
    Rule("total_bill_usd in [500, 200000]", "total_bill_usd", "between", low=BILL_MIN, high=BILL_MAX),
    Rule("department approved", "department", "in_set", values=DEPARTMENTS),
)


@dataclass(frozen=True)
class GbtSettings:
    """Boosted-tree settings: 100 trees of depth 3, learning rate 0.1, log loss, no subsampling."""

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 128
    test_share: float = 0.2
    extra: dict = field(default_factory=dict)


GBT_SETTINGS = GbtSettings()
