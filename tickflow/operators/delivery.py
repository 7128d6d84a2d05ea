"""When a slow sender gets to each alert: delivery rounds over a whole history of alerts, in one plan.

A round begins at every multiple of ``round_seconds`` and tries a fixed number of messages, the longest waiting first. The
backlog before a bucket of alerts follows from how many came earlier and how many rounds have passed, so that only a table
with one row per bucket is put in order; each alert then finds its round by its place in the queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.sizing import broadcast_if_small

ROUND_SECONDS = 30
PER_ROUND = 3


def delivery_rounds(alerts: DataFrame, per_round: int = PER_ROUND, round_seconds: int = ROUND_SECONDS) -> DataFrame:
    """``alerts`` (bucket_start, symbol, ...) with ``sent_round``, the start of the round that tries them."""
    number = F.floor(F.unix_seconds("bucket_start") / round_seconds)
    arrived = alerts.groupBy("bucket_start").count().withColumn("_round", number)
    # One row per bucket in which anything was reported.
    before = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # What came less what could be sent; the queue was last empty where that was least.
    balance = F.coalesce(F.sum("count").over(before), F.lit(0)) - F.col("_round") * per_round
    queues = arrived.withColumn("_balance", balance).select(
        "bucket_start", "_round", (F.col("_balance") - F.min("_balance").over(so_far)).alias("_backlog")
    )
    place = F.row_number().over(Window.partitionBy("bucket_start").orderBy("symbol")) - 1
    waited = F.floor((F.col("_backlog") + place) / per_round)
    return alerts.join(broadcast_if_small(queues), "bucket_start").withColumn(
        "sent_round", F.timestamp_seconds((F.col("_round") + waited) * round_seconds)
    ).drop("_round", "_backlog")
