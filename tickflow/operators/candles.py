"""Open, high, low and close prices per symbol and time span, for charts.

Ticks are first summed up into one-minute candles; hourly and daily ones follow from those, so every
tick is read once and only candles are fanned out to the widths. All aggregates are partial first, so a
busy symbol costs one row per task and minute on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.cleanse import silver_rule

# Width names and their seconds; each is a multiple of the first.
WIDTHS = {"1m": 60, "1h": 3600, "1d": 86_400}


def price_candles(ticks: DataFrame, widths: dict[str, int] = WIDTHS) -> DataFrame:
    """``(width, candle_start, symbol, open, high, low, close, ticks)`` over the ticks kept by the silver rule.

    Repeats of one ``seq`` count once. Of ticks in the same second the smaller ``seq`` opens and the greater
    closes. Spans without a tick give no row; an empty symbol is a group.
    """
    shortest, t = min(widths.values()), F.col("timestamp")
    kept = ticks.where(silver_rule()).select("seq", "symbol", "price_usd", "timestamp").dropDuplicates(["seq"])
    tick = F.struct("timestamp", "seq", "price_usd")
    minutes = kept.groupBy("symbol", (t - F.pmod(t, F.lit(shortest))).alias("start")).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"),
        F.max("price_usd").alias("high"), F.min("price_usd").alias("low"), F.count("*").alias("ticks"),
    )
    spans = F.array(*[F.struct(F.lit(name).alias("width"), F.lit(seconds).alias("seconds")) for name, seconds in widths.items()])
    fanned = minutes.withColumn("span", F.explode(spans))
    start = F.col("start") - F.pmod("start", "span.seconds")
    candles = fanned.groupBy(F.col("span.width").alias("width"), start.alias("start"), "symbol").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("ticks").alias("ticks"),
    )
    return candles.select(
        "width", F.timestamp_seconds("start").alias("candle_start"), "symbol",
        F.col("first.price_usd").alias("open"), "high", "low", F.col("last.price_usd").alias("close"), "ticks",
    )


# DuckDB statement over a view ``ticks``.
PRICE_CANDLES_SQL = """
WITH kept AS (
  SELECT DISTINCT seq, symbol, price_usd, "timestamp" AS t FROM ticks
  WHERE symbol IS NOT NULL AND price_usd IS NOT NULL AND "timestamp" IS NOT NULL
    AND NOT isnan(price_usd) AND price_usd > 0
), widths AS (SELECT * FROM (VALUES ('1m', 60), ('1h', 3600), ('1d', 86400)) AS w(width, seconds))
SELECT width, make_timestamp((t - (t % seconds + seconds) % seconds) * 1000000) AS candle_start, symbol,
       first(price_usd ORDER BY t, seq) AS open, max(price_usd) AS high, min(price_usd) AS low,
       last(price_usd ORDER BY t, seq) AS close, count(*) AS ticks
FROM kept, widths
GROUP BY ALL
"""
