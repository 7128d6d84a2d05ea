"""What the watermark of the moving average cuts off: a report per micro-batch, and the windows to repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.replay import batched_panes, changelog_of, compact_changelog, too_late
from tickflow.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS, mean_of, windows_of_panes, with_window_bounds


def _missed(panes: DataFrame) -> DataFrame:
    """Each pane repeated for every window that was closed when its records arrived."""
    late = panes.where(too_late(F.col("pane") + SLIDE_SECONDS))
    return windows_of_panes(late).where(too_late(F.col("ws") + WINDOW_SECONDS))


def late_data_report(records: DataFrame) -> DataFrame:
    """Per hourly micro-batch of topic records, how many were late and how many window values they missed.

    Columns: batch_id, batch_hour, records, timed (with an event time), late (missed by one of their windows or more), lost (missed by all) and
    late_windows (windows and symbols, a null one included, that miss a record of the batch).
    """
    panes = batched_panes(records)
    number = lambda condition: F.sum(F.when(condition, F.col("records")).otherwise(0))
    counts = panes.groupBy("batch_id", "batch_hour").agg(
        F.sum("records").alias("records"),
        number(F.col("pane").isNotNull()).alias("timed"),
        number(too_late(F.col("pane") + SLIDE_SECONDS)).alias("late"),
        number(too_late(F.col("pane") + WINDOW_SECONDS)).alias("lost"),
    )
    windows = _missed(panes).select("batch_id", "ws", "symbol").distinct().groupBy("batch_id").agg(F.count("*").alias("late_windows"))
    return counts.join(windows, "batch_id", "left").na.fill(0, ["late_windows"])


def window_repairs(records: DataFrame) -> DataFrame:
    """The windows that miss a late record, with their published and their correct mean.

    Columns: window_start, window_end, symbol, published_avg (null if the window was never published), avg_price and missed, the
    number of records missed.
    """
    panes = batched_panes(records)
    missed = _missed(panes).groupBy("ws", "symbol").agg(F.sum("records").alias("missed"))
    sums = windows_of_panes(panes.where(F.col("pane").isNotNull())).groupBy("ws", "symbol").agg(
        F.sum("price_sum").alias("price_sum"), F.sum("price_count").alias("price_count")
    )
    correct = sums.select(F.col("ws").alias("_ws"), F.col("symbol").alias("_symbol"), mean_of().alias("avg_price"))
    found = missed.join(correct, (F.col("ws") == F.col("_ws")) & F.col("symbol").eqNullSafe(F.col("_symbol")))
    published = compact_changelog(changelog_of(panes)).select(
        F.col("window_start").alias("_start"), F.col("symbol").alias("_of"), F.col("avg_price").alias("published_avg")
    )
    same = (F.col("window_start") == F.col("_start")) & F.col("symbol").eqNullSafe(F.col("_of"))
    return with_window_bounds(found).join(published, same, "left").select(
        "window_start", "window_end", "symbol", "published_avg", "avg_price", "missed"
    )


def repaired(published: DataFrame, repairs: DataFrame) -> DataFrame:
    """``published`` (window_start, window_end, symbol, avg_price) with the repaired windows replaced or added."""
    right = repairs.select(F.col("window_start").alias("_start"), F.col("symbol").alias("_of"))
    same = (F.col("window_start") == F.col("_start")) & F.col("symbol").eqNullSafe(F.col("_of"))
    columns = ["window_start", "window_end", "symbol", "avg_price"]
    return published.select(columns).join(right, same, "left_anti").union(repairs.select(columns))
