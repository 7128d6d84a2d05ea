"""Named queries over a data folder holding the tick tables as ``<name>.parquet``.

Each function takes ``(spark, folder)`` and returns a DataFrame; jobs that write (topics, landing
files, silver, SQL tables) do so under a fresh folder of the session's checkpoint directory and
return what they wrote, read back. The tables are:

* ``ticks``: typed ticks as landed, with ``seq`` (arrival order);
* ``tick_topic``: records of the tick topic in the Kafka source's shape;
* ``bronze_lines``: raw landing-zone JSON lines;
* ``ticker_frames``: raw exchange websocket frames;
* ``alert_state``: last reported price per symbol before a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import activity, candles, changes, connections, history, lateness, latest, movers, records
from tickflow.schemas import TOPIC_RECORD_SCHEMA
from tickflow.session import run_folder, use_utc
from tickflow.sources.tables import read_named, replace_candles, stream_named
from tickflow.sources.webhook import WebhookSender
from tickflow.streaming.alerts import ALERT_COLUMNS, read_outbox, start_alerts
from tickflow.streaming.control import stop_after_batches
from tickflow.streaming.moving_average import start_moving_average
from tickflow.streaming.silver import read_daily_silver, refresh_daily_summary, start_silver

# Objects of the landing zone hold this many records, as its readers expect.
RECORDS_PER_OBJECT = 3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_named(spark, folder, name)


# Ticks: cleansing and daily summaries.


# Ticks: moving average, latest tick, price changes.


def latest_time_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_time_per_symbol(_table(spark, folder, "ticks"))


def ticks_at_latest_time(spark: SparkSession, folder: str) -> DataFrame:
    return latest.ticks_at_latest_time(_table(spark, folder, "ticks"))


def latest_tick_any_tie(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_tick_any_tie(_table(spark, folder, "ticks"))


def latest_tick(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_tick(_table(spark, folder, "ticks"))


def same_second_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return latest.same_second_ticks(_table(spark, folder, "ticks"))


def symbol_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ticks per symbol and UTC event day, with the symbol's share of the day."""
    return activity.symbol_activity(_table(spark, folder, "ticks"))


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten symbols whose close rose most, and the ten that fell most, for each UTC day."""
    return movers.daily_top_movers(_table(spark, folder, "ticks"))


def price_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute, hourly and daily candles per symbol, written as a gold table."""
    return replace_candles(candles.price_candles(_table(spark, folder, "ticks")), run_folder(spark, "price_candles") + "/candles")


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and 30-second event-time bucket, the latest price against the previous report."""
    return changes.price_changes(_table(spark, folder, "ticks"))


def alert_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes rendered as alert text and webhook payloads."""
    rendered = changes.alert_texts(changes.price_changes(_table(spark, folder, "ticks")))
    return rendered.select(
        "symbol", "bucket_start", "trend", "price_text", "previous_text", "change_text", "pct_text", "message",
        "payload",
    )


# Topic records and landing lines.


def decode_tick_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record value decoded into tick columns; unreadable values give nulls."""
    return records.decode_tick_records(_table(spark, folder, "tick_topic"))


def tick_message_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks encoded as topic values and decoded again."""
    return records.tick_roundtrip(_table(spark, folder, "ticks"))


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-zone lines parsed with the explicit tick schema."""
    return records.scan_bronze_lines(_table(spark, folder, "bronze_lines"))


def late_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly micro-batch of the topic, the records that came too late and the window values they missed."""
    return lateness.late_data_report(_table(spark, folder, "tick_topic"))


# Exchange frames.


def feed_connection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Frames, usable ticks, longest silence and delays of each exchange connection."""
    return connections.connection_report(_table(spark, folder, "ticker_frames"))


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_named(spark, folder, "tick_topic", TOPIC_RECORD_SCHEMA)


def stream_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert job over the tick topic, from the saved prices, until its first batch is reported."""
    use_utc(spark)
    work = run_folder(spark, "stream_alert_job")
    query = start_alerts(
        _topic_stream(spark, folder),
        f"{work}/checkpoints/alerts",
        f"{work}/outbox",
        WebhookSender(None),
        initial_state=read_named(spark, folder, "alert_state"),
    )
    # The whole topic is available at start, so it arrives in the first micro-batch.
    stop_after_batches(query, 1)
    return read_outbox(spark, f"{work}/outbox").select(*ALERT_COLUMNS)


def stream_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the tick topic from its earliest record into silver stored by ingest day; returns silver."""
    use_utc(spark)
    work = run_folder(spark, "stream_silver_job")
    start_silver(_topic_stream(spark, folder), f"{work}/silver", f"{work}/checkpoints/silver").awaitTermination()
    return read_daily_silver(spark, f"{work}/silver")


def daily_summary_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the topic up to its last UTC day, then add that day's records; returns the summaries which that replaced."""
    topic, work = _table(spark, folder, "tick_topic"), run_folder(spark, "daily_summary_refresh_job")
    last_day = topic.agg(F.unix_micros(F.date_trunc("day", F.max("timestamp")))).first()[0]
    is_new = F.unix_micros("timestamp") >= F.lit(last_day)
    refresh_daily_summary(topic.where(~is_new), 0, f"{work}/silver", f"{work}/summary")
    return refresh_daily_summary(topic.where(is_new), 1, f"{work}/silver", f"{work}/summary")
