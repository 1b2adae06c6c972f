"""Scalar helpers: null tests, clipping, half-even rounding, lenient parsing, trimming, dates."""

import datetime as dt

from pyspark.sql import functions as F

from wardline.functions import (
    clip,
    decimal_lit,
    field_trim,
    first_sentence,
    is_blank,
    leading_int_is_one,
    nan_to_null,
    parse_date_text,
    parse_double_text,
    parse_int_text,
    round_half_even,
    strip_ws,
    utc_date,
)


def test_blank_and_trim(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), (" P1 ",), ("P1 ",), ("\tx\r",)], "s string")
    got = df.select(is_blank("s").alias("b"), strip_ws("s").alias("t"), field_trim("s").alias("f")).collect()
    assert [r.b for r in got] == [True, True, True, False, False, False]
    assert [r.t for r in got] == [None, "", "", "P1", "P1", "x"]
    assert [r.f for r in got] == [None, None, None, "P1", "P1 ", "x"]


def test_lenient_numbers_and_dates(spark):
    rows = [("1",), ("1.0",), ("01",), (" 1",), ("2",), ("1.5",), ("-9999.00",), ("abc",), ("NaN",), ("1e3",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(
        parse_int_text("s").alias("i"), parse_double_text("s").alias("d"), leading_int_is_one("s").alias("one")
    ).collect()
    assert [r.i for r in got] == [1, 1, 1, None, 2, None, -9999, None, None, 1000, None]
    assert got[6].d == -9999.0 and got[7].d is None and got[8].d is None
    assert [r.one for r in got] == [True, True, True, False, False, True, False, False, False, True, False]
    dates = spark.createDataFrame([("2025-02-28",), ("2025-02-30",), ("2025-2-3",), (None,)], "s string")
    assert [r.d for r in dates.select(parse_date_text("s").alias("d")).collect()] == [
        dt.date(2025, 2, 28), None, None, None
    ]


def test_clip_round_and_nan(spark):
    df = spark.createDataFrame([(1.2,), (-0.5,), (None,), (0.12345,), (float("nan"),)], "x double")
    got = df.select(
        clip("x", F.lit(0.0), F.lit(1.0)).alias("c"),
        round_half_even("x", 4).alias("r"),
        nan_to_null("x").alias("n"),
    ).collect()
    assert [r.c for r in got[:3]] == [1.0, 0.0, None]
    assert got[3].r == 0.1234
    assert got[4].n is None and got[0].n == 1.2
    exact = spark.range(1).select((decimal_lit("0.08") + F.lit(5).cast("decimal(12,0)") * decimal_lit("0.09")
                                   + decimal_lit("0.12")).alias("s")).first().s
    assert str(exact) == "0.65"


def test_first_sentence_and_utc_date(spark):
    df = spark.createDataFrame(
        [("Patient is High risk (2). Call within 48 hours.", dt.datetime(2025, 3, 1, 23, 30))], "s string, t timestamp"
    )
    r = df.select(first_sentence("s").alias("f"), utc_date("t").alias("d")).first()
    assert r.f == "Patient is High risk (2)." and r.d == dt.date(2025, 3, 1)
