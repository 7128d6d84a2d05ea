"""Time conversions and day and bucket keys. All wall-clock texts are UTC (see ``tickflow.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"

# An ingest stamp as written by producers: optional blanks, yyyy-MM-dd, a blank or T, HH:mm:ss,
# an optional fraction, optional blanks. Group 1 is the date and time without the fraction.
_STAMP = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?\s*$"


def event_time(epoch_seconds: Column) -> Column:
    """The instant ``epoch_seconds`` after 1970-01-01 00:00:00 UTC, as a timestamp."""
    return F.timestamp_seconds(epoch_seconds)


def ingest_day(stamp: Column) -> Column:
    """The ``yyyy-MM-dd`` day of an ingest stamp as written, with no zone shift.

    Accepts ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``, an optional fraction and surrounding
    blanks. Null, junk and impossible date-times (2026-02-30, 24:00:00) give null.
    """
    # One match; the only letter the match can hold is the T separator.
    date_time = F.translate(F.regexp_extract(stamp, _STAMP, 1), "T", " ")
    valid = F.try_to_timestamp(date_time, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when((date_time != "") & valid, F.substring(date_time, 1, 10))


def event_day(epoch_seconds: Column) -> Column:
    """The UTC calendar day of an epoch-seconds event time, as ``yyyy-MM-dd``."""
    return F.date_format(event_time(epoch_seconds), DAY_FORMAT)


def second_bucket(epoch_seconds: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding an epoch-seconds time, as a timestamp."""
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def instant_bucket(ts: Column, seconds: int) -> Column:
    """A timestamp cut down to a multiple of ``seconds`` since the epoch (sub-second exact)."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
