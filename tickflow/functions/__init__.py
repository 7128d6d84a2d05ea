"""Scalar column expressions: JSON codec, envelope fields, time keys and alert text.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage code generation.
"""

from tickflow.functions.alerting import (
    alert_message,
    money_text,
    pct_change,
    percent_text,
    price_diff,
    trend,
    webhook_payload,
)
from tickflow.functions.codec import (
    encode_tick_value,
    json_text,
    parse_one_object,
    parse_tick_json,
    typed_tick_fields,
)
from tickflow.functions.timekeys import event_day, event_time, ingest_day, instant_bucket, second_bucket

__all__ = [
    "alert_message",
    "encode_tick_value",
    "event_day",
    "event_time",
    "ingest_day",
    "instant_bucket",
    "json_text",
    "parse_one_object",
    "money_text",
    "parse_tick_json",
    "pct_change",
    "percent_text",
    "price_diff",
    "second_bucket",
    "trend",
    "typed_tick_fields",
    "webhook_payload",
]
