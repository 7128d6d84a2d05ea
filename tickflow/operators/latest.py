"""Latest tick per symbol and the ties it has to break.

Ticks are cut to the second and arrive unkeyed over several partitions, so several ticks of one
symbol can share its greatest second. Four views of that:

* ``latest_time_per_symbol``: the per-symbol maximum time alone;
* ``ticks_at_latest_time``: every tick at that maximum, by joining back to it;
* ``latest_tick_any_tie``: one of those ticks per symbol, whichever the engine meets;
* ``latest_tick``: the tick at that maximum with the greatest ``seq`` (arrival order).

``same_second_ticks`` lists the symbol-seconds that hold more than one distinct tick.
All aggregations are ``max`` / ``max_by`` with map-side partial aggregation, so a hot symbol sends
one row per task through the shuffle rather than all of its ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.sizing import broadcast_if_small


def _timed(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())


def latest_time_per_symbol(ticks: DataFrame) -> DataFrame:
    """``(symbol, max_timestamp)``; null symbols form one group; null when all times are null."""
    return ticks.groupBy("symbol").agg(F.max("timestamp").alias("max_timestamp"))


def ticks_at_latest_time(ticks: DataFrame) -> DataFrame:
    """All ticks at their symbol's greatest time, every tie and repeat kept (an inner equi-join).

    The per-symbol maxima are one row per symbol; they are broadcast after a size check and the
    ticks are not shuffled. Null symbols and times never match.
    """
    timed = _timed(ticks.select("seq", "symbol", "price_usd", "timestamp"))
    maxima = broadcast_if_small(timed.groupBy("symbol").agg(F.max("timestamp").alias("timestamp")))
    return timed.join(maxima, ["symbol", "timestamp"], "inner").select("seq", "symbol", "price_usd", "timestamp")


def latest_tick_any_tie(ticks: DataFrame) -> DataFrame:
    """One ``(symbol, price_usd, timestamp)`` per symbol at its greatest time; any tied price."""
    return (
        _timed(ticks)
        .groupBy("symbol")
        .agg(F.max_by("price_usd", "timestamp").alias("price_usd"), F.max("timestamp").alias("timestamp"))
    )


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """For each ``keys`` group, the ``values`` of the row greatest in ``order`` (compared in turn)."""
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def latest_tick(ticks: DataFrame) -> DataFrame:
    """``(symbol, seq, price_usd, timestamp)``: greatest time per symbol, ties to the greatest seq."""
    return latest_by(_timed(ticks), ["symbol"], ["timestamp", "seq"], ["seq", "price_usd", "timestamp"])


def same_second_ticks(ticks: DataFrame) -> DataFrame:
    """``(symbol, timestamp, ticks)`` for symbol-seconds held by two or more distinct ``seq``.

    Copies are removed over ``(symbol, timestamp, seq)`` and then counted, each aggregated partially
    before its shuffle, so a second that holds very many ticks is not one task's work.
    """
    return (
        _timed(ticks.select("symbol", "timestamp", "seq"))
        .dropDuplicates(["symbol", "timestamp", "seq"])
        .groupBy("symbol", "timestamp")
        .agg(F.count(F.lit(1)).alias("ticks"))
        .where(F.col("ticks") >= 2)
    )


# DuckDB statements over a view ``ticks``.
LATEST_TIME_PER_SYMBOL_SQL = """
SELECT symbol, max("timestamp") AS max_timestamp FROM ticks GROUP BY symbol
"""

TICKS_AT_LATEST_TIME_SQL = """
SELECT t.seq, t.symbol, t.price_usd, t."timestamp"
FROM ticks t
JOIN (SELECT symbol, max("timestamp") AS m FROM ticks
      WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY symbol) x
  ON t.symbol = x.symbol AND t."timestamp" = x.m
"""

LATEST_TICK_SQL = """
SELECT symbol, seq, price_usd, "timestamp"
FROM ticks
WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC) = 1
"""

SAME_SECOND_TICKS_SQL = """
SELECT symbol, "timestamp", count(DISTINCT seq) AS ticks
FROM ticks
WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY symbol, "timestamp"
HAVING count(DISTINCT seq) >= 2
"""
