"""Price-change arithmetic and alert text.

A change compares a current price with the last one reported for the symbol. Figures are the
double's exact value rounded to two decimals, half to even, as Python's ``,.2f`` and ``.2f`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START, UP, DOWN, FLAT = "START", "UP", "DOWN", "FLAT"

# Prefix of every webhook message.
ALERT_PREFIX = "PRICE ALERT: "


def price_diff(price: Column, previous: Column) -> Column:
    """Current minus previous price; null when there is no previous price."""
    return price - previous


def pct_change(diff: Column, previous: Column) -> Column:
    """``diff / previous * 100``, or 0 when the previous price is 0; null without a previous price."""
    return F.when(previous.isNull(), F.lit(None).cast("double")).when(previous == 0, F.lit(0.0)).otherwise(
        diff / previous * 100
    )


def trend(previous: Column, diff: Column) -> Column:
    """START without a previous price, else UP, DOWN or FLAT by the sign of ``diff``.

    A NaN difference has no sign and counts as FLAT (Spark orders NaN above every number).
    """
    return (
        F.when(previous.isNull(), F.lit(START))
        .when((diff > 0) & ~F.isnan(diff), F.lit(UP))
        .when(diff < 0, F.lit(DOWN))
        .otherwise(F.lit(FLAT))
    )


# Very large figures are written out in parts of this many digits.
_PART_DIGITS = 12


def _multiplied(parts: Column, factor: Column) -> Column:
    """A whole number in parts, the lowest first, times a factor of at most 2**20."""

    def carry_on(done: Column, part: Column) -> Column:
        total = part * factor + done["carry"]
        low = F.array(total % 10**_PART_DIGITS)
        return F.struct(F.call_function("div", total, F.lit(10**_PART_DIGITS)).alias("carry"), F.concat(done["parts"], low).alias("parts"))

    start = F.struct(F.lit(0).cast("bigint").alias("carry"), F.array().cast("array<bigint>").alias("parts"))
    return F.aggregate(parts, start, carry_on, lambda done: F.concat(done["parts"], F.array(done["carry"])))


def _whole_digits(size: Column) -> Column:
    """All digits of a finite double from 2**63 on: a whole number below 2**55 that is doubled so many times."""
    doublings = F.floor(F.log2(size)).cast("int") - 53
    start = (size / F.pow(F.lit(2.0), doublings)).cast("bigint")
    parts = F.array(start % 10**_PART_DIGITS, F.call_function("div", start, F.lit(10**_PART_DIGITS)))
    parts = _multiplied(parts, F.pow(F.lit(2.0), doublings % 20).cast("bigint"))
    turns = F.array_repeat(F.lit(0), F.floor(doublings / 20).cast("int"))
    parts = F.aggregate(turns, parts, lambda number, _: _multiplied(number, F.lit(1 << 20)))
    return F.regexp_replace(F.array_join(F.transform(F.reverse(parts), lambda p: F.lpad(p.cast("string"), _PART_DIGITS, "0")), ""), "^0+", "")


def money_text(x: Column) -> Column:
    """Two decimals, integer part grouped by commas: 67000.5 gives ``67,000.50``, -0.001 ``-0.00``.

    Spark formats a double from its shortest decimal form, which for large figures has too few digits. From 2**40
    on, whole units and cents are therefore formatted apart; from 2**63 on, there are only whole units.
    """
    size = F.abs(x)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.floor(size)
    cents = F.format_number(size - whole, 2)
    whole_text = F.format_number(F.when(cents.startswith("1"), whole + 1).otherwise(whole), 0)
    large = F.concat(sign, whole_text, F.substring(cents, 2, 3))
    huge = F.concat(sign, F.regexp_replace(_whole_digits(size), r"(?<=\d)(?=(\d{3})+$)", ","), F.lit(".00"))
    finite = size < float("inf")
    return F.when((size >= 2.0**40) & (size < 2.0**63), large).when((size >= 2.0**63) & finite, huge).otherwise(F.format_number(x, 2))


def percent_text(x: Column) -> Column:
    """Two decimals without grouping: 1234.5 gives ``1234.50``."""
    return F.regexp_replace(money_text(x), ",", "")


def alert_message(
    symbol: Column,
    trend_col: Column,
    price_text: Column,
    previous_text: Column,
    change_text: Column,
    pct_text: Column,
) -> Column:
    """One line with the symbol and its price, and for later reports the trend and what it is measured against."""
    moved = F.concat(F.lit(", moving by "), change_text, F.lit(" USD or "), pct_text, F.lit(" percent"))
    return F.when(trend_col == START, F.concat(symbol, F.lit(" enters the report at "), price_text, F.lit(" USD"))).otherwise(
        F.concat(
            F.lit("Trend "), trend_col, F.lit(" for "), symbol, F.lit(" from "), previous_text, F.lit(" to "), price_text,
            F.lit(" USD"), F.when(trend_col == FLAT, F.lit("")).otherwise(moved),
        )
    )


def webhook_payload(message: Column, prefix: str = ALERT_PREFIX) -> Column:
    """The webhook body ``{"content": prefix + message}`` as JSON text."""
    return F.to_json(F.struct(F.concat(F.lit(prefix), message).alias("content")))
