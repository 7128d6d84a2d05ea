"""Daily, weekly and monthly price summaries, merged from stored daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.timekeys import DAY_FORMAT
from tickflow.operators.totals import exact_mean, merge_totals

# Weeks begin on Monday.
PERIODS = ("day", "week", "month")


def period_summary(totals: DataFrame) -> DataFrame:
    """``(period, period_start, symbol, high_price, low_price, avg_price, ticks)`` of totals per date and symbol.

    A date may have several totals, from different runs say. Totals without a date form a group in each period.
    """
    first_day = lambda period: F.date_format(F.date_trunc(period, F.to_date("date")), DAY_FORMAT)
    periods = F.array(*[F.struct(F.lit(p).alias("period"), first_day(p).alias("period_start")) for p in PERIODS])
    # Days are merged first: a total goes into three periods only once.
    days = merge_totals(totals, ["date", "symbol"])
    spread = days.withColumn("_of", F.explode(periods)).select("*", "_of.*")
    merged = merge_totals(spread, ["period", "period_start", "symbol"])
    return merged.select("period", "period_start", "symbol", "high_price", "low_price", exact_mean().alias("avg_price"), "ticks")
