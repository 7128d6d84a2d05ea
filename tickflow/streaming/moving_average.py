"""Streaming moving average: 5-minute mean price per symbol, sliding by 1 minute, 1-minute watermark.

The tick topic is decoded with the tick schema (no cleansing), the event time is watermarked one
minute behind the greatest time seen, and each micro-batch emits the windows it changed (update
mode). A ``foreachBatch`` sink appends them with the batch id to a SQL table. Offsets and window
state live in the checkpoint, so a restart resumes without loss; a window closes once the
watermark passes its end, and records arriving for closed windows are dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.timekeys import event_time
from tickflow.operators.records import decode_tick_records
from tickflow.operators.windows import flatten_window
from tickflow.streaming.progress import LateRowLog

WINDOW = "5 minutes"
SLIDE = "1 minute"
WATERMARK_DELAY = "1 minute"


def windowed_means(
    ticks: DataFrame, window: str = WINDOW, slide: str = SLIDE, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Watermarked sliding-window means of decoded ticks (batch or stream)."""
    timed = ticks.withColumn("event_time", event_time(F.col("timestamp")))
    grouped = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window, slide), F.col("symbol"))
        .agg(F.avg("price_usd").alias("avg_price"))
    )
    return flatten_window(grouped).select("window_start", "window_end", "symbol", "avg_price")


# Spark runs an extra batch without data whenever the watermark could evict state. Such a batch
# emits nothing in update mode but takes a batch id and moves the late-row cut forward; the job
# turns it off so that batch ``k`` is the k-th batch of records and its late-row cut is the
# watermark from two batches back (greatest event time through batch ``k - 2``, minus the delay).
_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def start_moving_average(
    records: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    late_log: str | None = None,
) -> StreamingQuery:
    """Start the job over a stream of topic records; ``sink`` receives each batch's changed windows.

    ``state_partitions`` sets the number of window-state partitions on the first start; the
    checkpoint keeps that number for every restart, so size it for the cluster, not the session.
    ``late_log`` names a folder for the stream's count of dropped rows per batch (``read_late_rows``).
    """
    means = windowed_means(decode_tick_records(records, keep=[]))
    writer = means.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if late_log:
        name = f"moving_average_{uuid.uuid4().hex}"
        writer = writer.queryName(name)
        records.sparkSession.streams.addListener(LateRowLog(records.sparkSession, late_log, name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = {_NO_DATA_BATCHES: "false"}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    spark = records.sparkSession
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # The query copies the session's settings when it starts.
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
