"""Scalar expressions on hand-made values."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tickflow.functions import (
    event_day,
    ingest_day,
    money_text,
    pct_change,
    percent_text,
    trend,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "stamp, day",
    [
        ("2026-02-28 23:59:59", "2026-02-28"),
        ("2026-02-28T10:00:00.123", "2026-02-28"),
        ("  2026-02-01 00:00:01  ", "2026-02-01"),
        ("2026-02-30 10:00:00", None),
        ("2026-02-28 24:00:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2026-02-28", None),
    ],
)
def test_ingest_day(spark, stamp, day):
    assert one(spark, ingest_day, stamp, "string") == day


def test_event_day_is_utc(spark):
    assert one(spark, event_day, 1769903999, "bigint") == "2026-01-31"
    assert one(spark, event_day, 1769904000, "bigint") == "2026-02-01"


@pytest.mark.parametrize(
    "value, text",
    [(67000.5, "67,000.50"), (0.125, "0.12"), (0.375, "0.38"), (2.675, "2.67"), (-0.001, "-0.00"), (-1234567.891, "-1,234,567.89")],
)
def test_money_text_matches_python_format(spark, value, text):
    assert one(spark, money_text, value, "double") == text == f"{value:,.2f}"


def test_percent_text_has_no_grouping(spark):
    assert one(spark, percent_text, 1234.5, "double") == "1234.50" == f"{1234.5:.2f}"


def test_pct_change_and_trend(spark):
    rows = [(100.0, 110.0), (0.0, 5.0), (100.0, 100.0), (100.0, 55.0), (None, 10.0)]
    df = spark.createDataFrame(rows, "prev double, price double").withColumn("diff", F.col("price") - F.col("prev"))
    out = df.select(
        pct_change(F.col("diff"), F.col("prev")).alias("pct"), trend(F.col("prev"), F.col("diff")).alias("t")
    ).collect()
    assert [(r.pct, r.t) for r in out] == [
        (10.0, "UP"),
        (0.0, "UP"),
        (0.0, "FLAT"),
        (-45.0, "DOWN"),
        (None, "START"),
    ]


@pytest.mark.parametrize("value", [1234567890123456.8, -1234567890123456.8, 93456789012345.1, 2.0**43 - 0.002, 2.0**52 + 1, 9e18, 2.0**40 - 0.001])
def test_large_figures_keep_their_exact_cents(spark, value):
    assert one(spark, money_text, value, "double") == f"{value:,.2f}"


def test_very_large_figures_have_all_their_digits(spark):
    rng = random.Random(3)
    values = [2.0**63, -(2.0**64), 1e19, 1e22, 1e23, -1.5e300, 1.7976931348623157e308] + [rng.random() * 2.0 ** rng.randrange(63, 1024) * 2 for _ in range(300)]
    values = [v for v in values if abs(v) < float("inf")]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", money_text(F.col("x")).alias("y")).collect()
    assert [r.y for r in rows] == [f"{r.x:,.2f}" for r in rows]
