"""The symbols whose closing price rose or fell most from one UTC day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.cleanse import silver_rule

_DAY_SECONDS = 86_400


def daily_closes(ticks: DataFrame) -> DataFrame:
    """``(day, symbol, close)``: the last finite price of each symbol and UTC day (days since 1970), later arrivals winning ties."""
    kept = ticks.where(silver_rule() & (F.col("price_usd") < float("inf")))
    day = F.floor(F.col("timestamp") / _DAY_SECONDS).cast("int")
    last = F.max(F.struct("timestamp", "seq", "price_usd"))
    return kept.groupBy(day.alias("day"), "symbol").agg(last.alias("last")).select("day", "symbol", F.col("last.price_usd").alias("close"))


def daily_top_movers(ticks: DataFrame, top: int = 10) -> DataFrame:
    """``(date, direction, rank, symbol, close, previous_close, change_pct)``: the ``top`` rises and falls of each day.

    A symbol without a close on the calendar day before, or with the same one, is left out. Ties go to the
    symbol that comes first. Windows run over one row per symbol and day.
    """
    by_day = Window.partitionBy("symbol").orderBy("day")
    before = F.when(F.lag("day").over(by_day) == F.col("day") - 1, F.lag("close").over(by_day))
    moved = (
        daily_closes(ticks)
        .withColumn("previous_close", before)
        .withColumn("change_pct", (F.col("close") - F.col("previous_close")) / F.col("previous_close") * 100)
        .where("change_pct != 0")
        .withColumn("direction", F.when(F.col("change_pct") > 0, "up").otherwise("down"))
    )
    rank = F.row_number().over(Window.partitionBy("day", "direction").orderBy(F.abs("change_pct").desc(), "symbol"))
    return moved.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.date_format(F.date_from_unix_date("day"), "yyyy-MM-dd").alias("date"),
        "direction", "rank", "symbol", "close", "previous_close", "change_pct",
    )


# DuckDB statement over a view ``ticks``.
DAILY_TOP_MOVERS_SQL = """
WITH closes AS (
  SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, symbol,
         last(price_usd ORDER BY "timestamp", seq) AS close
  FROM ticks
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND price_usd > 0 AND isfinite(price_usd)
  GROUP BY ALL
), moves AS (
  SELECT now.day, now.symbol, now.close, old.close AS previous_close,
         (now.close - old.close) / old.close * 100 AS change_pct
  FROM closes now JOIN closes old ON old.symbol = now.symbol AND old.day + 1 = now.day
), ranked AS (
  SELECT *, CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction,
         row_number() OVER (PARTITION BY day, change_pct > 0 ORDER BY abs(change_pct) DESC, symbol) AS rank
  FROM moves WHERE change_pct <> 0
)
SELECT strftime(day, '%Y-%m-%d') AS date, direction, rank, symbol, close, previous_close, change_pct
FROM ranked WHERE rank <= 10
"""
