"""How well each exchange connection delivers: frames, usable ticks, silences and delays.

A connection can carry a large part of all frames, so none is ordered as a whole: silences are found within
minutes first and then between them, and delays are counted per value before their quantiles are read off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.envelopes import KEPT_FRAMES_SQL, frame_event_times


def _longest_silences(frames: DataFrame) -> DataFrame:
    """``(conn_id, longest_silence_ms)``: the greatest time between neighbouring frames; 0 for a single frame."""
    ms = F.unix_millis("received_at")
    at = frames.select("conn_id", ms.alias("ms"), F.floor(ms / 60_000).alias("minute"))
    within = F.col("ms") - F.lag("ms").over(Window.partitionBy("conn_id", "minute").orderBy("ms"))
    minutes = at.withColumn("gap", within).groupBy("conn_id", "minute").agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.max("gap").alias("gap")
    )
    between = F.col("first") - F.lag("last").over(Window.partitionBy("conn_id").orderBy("minute"))
    return minutes.withColumn("gap", F.greatest("gap", between)).groupBy("conn_id").agg(
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_silence_ms")
    )


def connection_report(frames: DataFrame) -> DataFrame:
    """One row per ``conn_id``: its frames, usable ticks, first and last frame, longest silence and delay quantiles.

    A tick's delay is its receipt minus the exchange's event time, in whole milliseconds. The quantiles are
    exact: the least delay that at least half (or 99 %) of the ticks do not exceed; null without a tick.
    """
    delay = F.unix_millis("received_at") - F.col("event_ms")
    counted = frame_event_times(frames, ["conn_id", "received_at"]).groupBy("conn_id", delay.alias("delay")).agg(
        F.count("*").alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    ticks = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy("conn_id")
    ranked = counted.withColumn("total", F.sum(ticks).over(whole)).withColumn("upto", F.sum(ticks).over(whole.orderBy("delay")))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("delay")))

    report = ranked.groupBy("conn_id").agg(
        F.sum("n").alias("frames"), F.sum(ticks).alias("ticks"), F.min("first").alias("first_received"), F.max("last").alias("last_received"),
        quantile(50).alias("delay_p50_ms"), quantile(99).alias("delay_p99_ms"),
    )
    return report.join(_longest_silences(frames), "conn_id").select(
        "conn_id", "frames", "ticks", "first_received", "last_received", "longest_silence_ms", "delay_p50_ms", "delay_p99_ms"
    )


# DuckDB statement over a view ``ticker_frames``.
CONNECTION_REPORT_SQL = f"""
WITH kept AS ({KEPT_FRAMES_SQL}), timed AS (
  SELECT f.conn_id, f.received_at, floor(epoch_us(f.received_at) / 1000)::BIGINT AS ms, k.e_ms
  FROM ticker_frames f LEFT JOIN kept k USING (frame_id)
), spaced AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY conn_id ORDER BY ms) AS gap FROM timed
)
SELECT conn_id, count(*) AS frames, count(e_ms) AS ticks, min(received_at) AS first_received, max(received_at) AS last_received,
       coalesce(max(gap), 0) AS longest_silence_ms,
       quantile_disc(ms - e_ms, 0.5) AS delay_p50_ms, quantile_disc(ms - e_ms, 0.99) AS delay_p99_ms
FROM spaced
GROUP BY conn_id
"""
