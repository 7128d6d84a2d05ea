"""Schemas of the tick data model.

A tick is one price observation: ``symbol``, ``price_usd``, ``timestamp`` (event time in epoch
seconds) and ``ingest_time`` (the producer's wall clock as ``yyyy-MM-dd HH:mm:ss`` text). Every field
is nullable; consumers parse with an explicit schema so one bad record cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four producer fields, as every consumer of the tick topic and the landing zone declares them.
TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("ingest_time", T.StringType()),
    ]
)
TICK_FIELDS = [f.name for f in TICK_SCHEMA.fields]

# Records as a topic source delivers them (the Kafka source's columns).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Raw frames as a websocket receiver records them.
TICKER_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("conn_id", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)

# Cleansed topic records, stored by ingest day.
DAILY_SILVER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("ingest_time", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_day", T.StringType()),
    ]
)

DAILY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
    ]
)

# The moving-average changelog table: changed windows appended with their micro-batch id.
MOVING_AVERAGE_CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Last price reported per symbol by the alert job.
ALERT_STATE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("price_usd", T.DoubleType())]
)
