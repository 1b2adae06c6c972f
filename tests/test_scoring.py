"""Scorecards, tiers, priorities, factors and notes on hand-made edge rows."""

from pyspark.sql import functions as F

from builders import discharges
from wardline.operators.alerts import add_notes, top_factors
from wardline.operators.scoring import apply_scorecard, risk_tier_right_closed, tier_of_probability
from wardline.presets import BUILD_SCORECARD, DAILY_SCORECARD, DEFAULT_SCORECARD


def _score(spark, card, rows):
    df = apply_scorecard(discharges(spark, rows), card)
    return {r.record_id: (r.readmission_probability, r.risk_tier, r.alert_priority) for r in df.collect()}


def test_daily_scorecard_lands_exactly_on_the_high_cut(spark):
    # 0.08 + 5 * 0.09 + 0.12 = 0.65 exactly; binary floats would give 0.6499999...
    got = _score(spark, DAILY_SCORECARD, [dict(record_id=1, prev_admissions_12m=5, department="Cardiology")])
    assert got[1] == (0.65, "High", "URGENT")


def test_daily_scorecard_defaults_unknown_department_and_null_numbers(spark):
    rows = [
        dict(record_id=1, department="cardiology", prev_admissions_12m=None, age=None),
        dict(record_id=2, department=None),
    ]
    got = _score(spark, DAILY_SCORECARD, rows)
    assert got[1][0] == 0.16 and got[2][0] == 0.16


def test_build_scorecard_clips_and_nulls(spark):
    rows = [
        dict(record_id=1, prev_admissions_12m=5, department="Cardiology", length_of_stay=9, num_medications=11, age=71),
        dict(record_id=2, department="Emergency"),
        dict(record_id=3, prev_admissions_12m=None),
    ]
    got = _score(spark, BUILD_SCORECARD, rows)
    assert got[1][0] == 0.95
    assert got[2][0] is None and got[2][1] == "Low"
    assert got[3][0] is None


def test_default_scorecard_terms_and_priority(spark):
    rows = [
        dict(record_id=1, age=80, length_of_stay=14, prev_admissions_12m=3, num_medications=12,
             discharge_disposition="AMA", department="Oncology"),
        dict(record_id=2, age=80, prev_admissions_12m=1, department="Oncology", discharge_disposition="AMA",
             num_medications=12, length_of_stay=14),
        dict(record_id=3, department="Neurology "),
        dict(record_id=4, age=None, discharge_disposition=None),
    ]
    got = _score(spark, DEFAULT_SCORECARD, rows)
    assert got[1] == (0.81, "High", "URGENT")
    assert got[2] == (0.69, "High", "STANDARD")
    assert got[3] == (None, "Low", "STANDARD")
    assert got[4] == (0.2, "Low", "STANDARD")


def test_tier_boundaries_left_and_right_closed(spark):
    df = spark.createDataFrame([(0.3999,), (0.40,), (0.6499,), (0.65,), (0.64996,), (float("nan"),), (None,), (1.5,)], "p double")
    got = df.select(tier_of_probability(F.col("p")).alias("l"), risk_tier_right_closed(F.col("p")).alias("r")).collect()
    assert [r.l for r in got] == ["Low", "Medium", "Medium", "High", "High", "Low", "Low", "High"]
    assert [r.r for r in got] == ["Low", "Low", "Medium", "Medium", "Medium", None, None, None]


def test_factors_in_declared_order_with_fillers(spark):
    rows = [
        dict(record_id=1, prev_admissions_12m=5, num_medications=19, length_of_stay=2, discharge_disposition="Rehab Facility"),
        dict(record_id=2, prev_admissions_12m=0, num_medications=18, length_of_stay=19, discharge_disposition="Rehab Facility"),
        dict(record_id=3, prev_admissions_12m=2, num_medications=9, length_of_stay=11, discharge_disposition="AMA"),
        dict(record_id=4, prev_admissions_12m=None, num_medications=None, length_of_stay=None, discharge_disposition=None),
    ]
    df = discharges(spark, rows).select("record_id", top_factors().alias("f"))
    got = {r.record_id: r.f for r in df.collect()}
    assert got[1] == ["frequent admissions in the last 12 months", "high medication complexity at discharge"]
    assert got[2] == ["high medication complexity at discharge", "prolonged recent inpatient stay"]
    assert got[3] == ["higher-risk discharge transition setting", "recent acute episode"]
    assert got[4] == ["recent acute episode", "ongoing transition-of-care needs"]


def test_note_only_for_high_rows(spark):
    df = discharges(spark, [dict(record_id=1, patient_id=" P0000000009 ")]).withColumn("risk_tier", F.lit("High"))
    df = df.unionByName(discharges(spark, [dict(record_id=2)]).withColumn("risk_tier", F.lit("Medium")))
    notes = {r.record_id: r.intervention_note for r in add_notes(df).collect()}
    assert notes[1].startswith("Patient  P0000000009  is in the High risk tier, driven mainly by recent acute episode")
    assert notes[2] == ""


def test_offline_note_writer_reproduces_rule_based_notes(spark, odd_dir):
    from wardline.plans.discharge_jobs import generate_notes_job, intervention_notes

    written = {r.record_id: r.intervention_note for r in generate_notes_job(spark, odd_dir).collect()}
    expected = {r.record_id: r.intervention_note for r in intervention_notes(spark, odd_dir).collect()}
    assert written and written == expected


def test_note_writer_replies_are_stripped_and_keyed(spark):
    from wardline.operators.alerts import generate_notes

    # Invented prompts and a stand-in writer for the test; no model is called.
    df = spark.createDataFrame([(1, "a"), (2, "bb"), (3, "")], "record_id bigint, prompt string")

    def factory():
        return lambda prompts, temperature: [f"  note {len(p)} at {temperature}\n" for p in prompts]

    got = {r.record_id: r.intervention_note for r in generate_notes(df, factory).collect()}
    assert got == {1: "note 1 at 0.2", 2: "note 2 at 0.2", 3: "note 0 at 0.2"}
