"""Tick activity per symbol and day: how many distinct ticks each symbol has and its share of the day.

The share shows how skewed the feed is (one symbol can carry a large part of all ticks), which is
what partial aggregation and salting have to absorb, and a symbol missing from a day shows a gap.
Repeats of one ``seq`` count once. The per-day totals are a window over one row per symbol and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timekeys import event_day


def symbol_activity(ticks: DataFrame) -> DataFrame:
    """``(date, symbol, ticks, day_ticks, share)`` over ticks with a symbol and an event time."""
    distinct = (
        ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
        .select("seq", "symbol", "timestamp")
        .dropDuplicates(["seq"])
    )
    counted = distinct.groupBy(event_day(F.col("timestamp")).alias("date"), "symbol").agg(
        F.count(F.lit(1)).alias("ticks")
    )
    day_total = F.sum("ticks").over(Window.partitionBy("date"))
    return counted.withColumn("day_ticks", day_total).withColumn("share", F.col("ticks") / F.col("day_ticks"))


# DuckDB statement over a view ``ticks``.
SYMBOL_ACTIVITY_SQL = """
WITH distinct_ticks AS (
  SELECT DISTINCT ON (seq) seq, symbol, "timestamp" FROM ticks
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), counted AS (
  SELECT strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d') AS date, symbol, count(*) AS ticks
  FROM distinct_ticks GROUP BY ALL
)
SELECT date, symbol, ticks, sum(ticks) OVER (PARTITION BY date) AS day_ticks,
       ticks / sum(ticks) OVER (PARTITION BY date) AS share
FROM counted
"""
