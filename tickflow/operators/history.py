"""The history of each symbol's last reported price, as stretches of time in which it stays the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def price_changes_of(alerts: DataFrame, initial_state: DataFrame) -> DataFrame:
    """``(symbol, valid_from, price_usd)``: the saved prices, without a start, and each report that changed a price.

    A run of alerts adds only the rows of its own changes, so the table can grow by appending them.
    """
    changed = alerts.where(~F.col("price_usd").eqNullSafe(F.col("previous_price")))
    saved = initial_state.where("price_usd is not null").select("symbol", F.lit(None).cast("timestamp").alias("valid_from"), "price_usd")
    return saved.union(changed.select("symbol", F.col("bucket_start").alias("valid_from"), "price_usd"))


def price_stretches(changes: DataFrame) -> DataFrame:
    """``changes`` with ``valid_to``, the start of the symbol's next price; null for the price that still holds."""
    following = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy(F.asc_nulls_first("valid_from")))
    return changes.withColumn("valid_to", following).select("symbol", "valid_from", "price_usd", "valid_to")


def state_before(stretches: DataFrame, moment: Column) -> DataFrame:
    """``(symbol, price_usd)`` as they stood just before ``moment``: what alerts restarted from there compare with."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") < moment)
    return stretches.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment))).select("symbol", "price_usd")
