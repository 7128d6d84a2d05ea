"""Price changes between consecutive reports, the table form of the alert loop.

Per symbol and reporting bucket, the reported tick is the latest one (greatest time, ties to the
greatest arrival order). Each report is compared with the symbol's previous report (``lag`` over
the symbol's buckets): the change, the percent change and the trend START / UP / DOWN / FLAT.

Plan: the per-bucket choice is a ``max_by`` aggregate with map-side partial aggregation (one
shuffle on ``(symbol, bucket)``); the ``lag`` then shuffles only one row per symbol and bucket.
A symbol's window partition holds its buckets, bounded by time span / bucket length rather than by
its tick count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.alerting import (
    START,
    alert_message,
    money_text,
    pct_change,
    percent_text,
    price_diff,
    trend,
    webhook_payload,
)
from tickflow.functions.timekeys import second_bucket
from tickflow.operators.latest import latest_by

BUCKET_SECONDS = 30


def finite_priced(ticks: DataFrame) -> DataFrame:
    """Ticks with symbol and time, and a price that is not null, NaN or infinite."""
    price = F.col("price_usd")
    return ticks.where(
        F.col("symbol").isNotNull()
        & F.col("timestamp").isNotNull()
        & price.isNotNull()
        & ~F.isnan(price)
        & (F.abs(price) != F.lit(float("inf")))
    )


def with_change(reports: DataFrame, previous_col: str = "previous_price") -> DataFrame:
    """Add ``diff``, ``pct_change`` and ``trend`` from ``price_usd`` and the previous price."""
    prev = F.col(previous_col)
    return (
        reports.withColumn("diff", price_diff(F.col("price_usd"), prev))
        .withColumn("pct_change", pct_change(F.col("diff"), prev))
        .withColumn("trend", trend(prev, F.col("diff")))
    )


def price_changes(ticks: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per (symbol, bucket): the bucket's latest tick against the symbol's previous report.

    Columns: symbol, bucket_start, seq, price_usd, timestamp, previous_price, diff, pct_change, trend.
    """
    bucketed = finite_priced(ticks.select("seq", "symbol", "price_usd", "timestamp")).withColumn(
        "bucket_start", second_bucket(F.col("timestamp"), bucket_seconds)
    )
    reports = latest_by(
        bucketed, ["symbol", "bucket_start"], ["timestamp", "seq"], ["seq", "price_usd", "timestamp"]
    )
    by_symbol = Window.partitionBy("symbol").orderBy("bucket_start")
    return with_change(reports.withColumn("previous_price", F.lag("price_usd").over(by_symbol))).select(
        "symbol", "bucket_start", "seq", "price_usd", "timestamp", "previous_price", "diff", "pct_change", "trend"
    )


def alert_texts(changes: DataFrame) -> DataFrame:
    """Render price changes as figures, a one-line message and the webhook payload.

    ``previous_text``, ``change_text`` and ``pct_text`` are null for START rows.
    """
    is_start = F.col("trend") == START
    rendered = (
        changes.withColumn("price_text", money_text(F.col("price_usd")))
        .withColumn("previous_text", F.when(~is_start, money_text(F.col("previous_price"))))
        .withColumn("change_text", F.when(~is_start, money_text(F.abs(F.col("diff")))))
        .withColumn("pct_text", F.when(~is_start, percent_text(F.col("pct_change"))))
    )
    message = alert_message(
        F.col("symbol"),
        F.col("trend"),
        F.col("price_text"),
        F.col("previous_text"),
        F.col("change_text"),
        F.col("pct_text"),
    )
    return rendered.withColumn("message", message).withColumn("payload", webhook_payload(F.col("message")))


# DuckDB statement over a view ``ticks``.
PRICE_CHANGES_SQL = """
WITH reports AS (
  SELECT symbol, make_timestamp(("timestamp" - ("timestamp" % 30 + 30) % 30) * 1000000) AS bucket_start,
         seq, price_usd, "timestamp"
  FROM ticks
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND price_usd IS NOT NULL
    AND NOT isnan(price_usd) AND NOT isinf(price_usd)
  QUALIFY row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY "timestamp" DESC, seq DESC) = 1
), paired AS (
  SELECT *, lag(price_usd) OVER (PARTITION BY symbol ORDER BY bucket_start) AS previous_price FROM reports
)
SELECT symbol, bucket_start, seq, price_usd, "timestamp", previous_price,
       price_usd - previous_price AS diff,
       CASE WHEN previous_price IS NULL THEN NULL WHEN previous_price = 0 THEN 0.0
            ELSE (price_usd - previous_price) / previous_price * 100 END AS pct_change,
       CASE WHEN previous_price IS NULL THEN 'START'
            WHEN price_usd - previous_price > 0 THEN 'UP'
            WHEN price_usd - previous_price < 0 THEN 'DOWN' ELSE 'FLAT' END AS trend
FROM paired
"""

# DuckDB statement over a view ``ticks``: the price changes rendered with this library's wording.
ALERT_TEXTS_SQL = f"""
WITH changes AS ({PRICE_CHANGES_SQL}), texts AS (
  SELECT symbol, bucket_start, trend,
         format('{{:,.2f}}', price_usd) AS price_text,
         CASE WHEN trend <> 'START' THEN format('{{:,.2f}}', previous_price) END AS previous_text,
         CASE WHEN trend <> 'START' THEN format('{{:,.2f}}', abs(diff)) END AS change_text,
         CASE WHEN trend <> 'START' THEN format('{{:.2f}}', pct_change) END AS pct_text
  FROM changes
), messages AS (
  SELECT *,
         CASE WHEN trend = 'START' THEN symbol || ' enters the report at ' || price_text || ' USD'
              ELSE 'Trend ' || trend || ' for ' || symbol || ' from ' || previous_text || ' to ' || price_text || ' USD'
                   || CASE WHEN trend = 'FLAT' THEN '' ELSE ', moving by ' || change_text || ' USD or ' || pct_text || ' percent' END
         END AS message
  FROM texts
)
SELECT symbol, bucket_start, trend, price_text, previous_text, change_text, pct_text, message,
       CAST(json_object('content', 'PRICE ALERT: ' || message) AS VARCHAR) AS payload
FROM messages
"""
