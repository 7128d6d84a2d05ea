"""Tick records on the topic and in the landing zone: encode, decode and scan.

The topic carries each tick as an unkeyed UTF-8 JSON object ``{"symbol", "price_usd", "timestamp",
"ingest_time"}``. Consumers decode with an explicit schema: a value that is not one JSON object
(truncated, empty, ``null``, invalid bytes) gives all-null fields instead of failing, and a field of
the wrong JSON type is null on its own. The landing zone holds the same objects as text lines.
All operators here are row-wise: no shuffle, and they work on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.codec import encode_tick_value, fence_holds, parse_fence, parse_tick_json, typed_tick_fields
from tickflow.schemas import TICK_FIELDS

_TEXT = "_json_text"
_PARSED = "_json_parsed"
_FENCE = "_json_fence"


def _decode_text(df: DataFrame, text: Column, keep: list[str], utf8_checked: bool) -> DataFrame:
    """Parse once in a fenced projection, then apply the per-field type checks to the parsed struct."""
    staged = df.select(*keep, text.alias(_TEXT), parse_tick_json(text).alias(_PARSED), parse_fence().alias(_FENCE))
    t = F.col(_TEXT)
    readable = fence_holds(F.col(_FENCE))
    if utf8_checked:
        readable = readable & F.is_valid_utf8(t)
    typed = staged.select(*keep, *typed_tick_fields(F.col(_PARSED), t, readable), parse_fence().alias(_FENCE))
    # A second fence: later conditions compare the finished fields instead of checking their JSON types again.
    return typed.select(*keep, *[F.when(fence_holds(F.col(_FENCE)), F.col(name)).alias(name) for name in TICK_FIELDS])


def decode_tick_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to ``keep + (symbol, price_usd, timestamp, ingest_time)``; no record is dropped.

    ``keep`` defaults to ``partition`` and ``offset``. Values that are not valid UTF-8 give all-null
    fields rather than a parse of replacement characters.
    """
    keep = ["partition", "offset"] if keep is None else keep
    return _decode_text(records, F.col("value").cast("string"), keep, utf8_checked=True)


def scan_bronze_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Landing-zone JSON lines to ``keep + tick fields`` with the explicit tick schema; none dropped.

    A quoted price such as ``"41.5"`` is null rather than turning the column into text.
    """
    keep = ["object_key", "line_no"] if keep is None else keep
    return _decode_text(lines, F.col(line_col), keep, utf8_checked=False)


def landed_partition(object_key: Column) -> Column:
    """The topic partition named in a landing object's key (``.../partition=2/...``), null if there is none."""
    return F.regexp_extract(object_key, "partition=([0-9]+)", 1).try_cast("int")


def tick_records(ticks: DataFrame) -> DataFrame:
    """Ticks as topic records: ``key`` (always null) and ``value`` (UTF-8 JSON of the tick fields)."""
    return ticks.select(F.lit(None).cast("binary").alias("key"), encode_tick_value().alias("value"))


def tick_roundtrip(ticks: DataFrame) -> DataFrame:
    """Encode each tick as a topic value and decode it again, carrying ``seq`` alongside."""
    encoded = ticks.select("seq", encode_tick_value().alias("value"))
    return decode_tick_records(encoded, keep=["seq"])


# DuckDB statement over a view ``bronze_lines``: the four fields by JSON type, all null unless the
# line is one JSON object.
BRONZE_SCAN_SQL = """
WITH parsed AS (
  SELECT object_key, line_no,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM bronze_lines
)
SELECT object_key, line_no,
       CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
       CASE WHEN json_type(j, '$.price_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(j, '$.price_usd') AS DOUBLE) END AS price_usd,
       CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS "timestamp",
       CASE WHEN json_type(j, '$.ingest_time') = 'VARCHAR' THEN json_extract_string(j, '$.ingest_time') END AS ingest_time
FROM parsed
"""
