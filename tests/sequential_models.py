"""Plain-Python statements of the topic decoding and the two replays, for brute-force comparison."""

from __future__ import annotations

import datetime
import json
import math
from collections import defaultdict

INT64 = (-(2**63), 2**63 - 1)


def decode_value(value: bytes | None) -> tuple:
    """(symbol, price_usd, timestamp, ingest_time) of a topic value, by JSON type."""
    if value is None:
        return (None, None, None, None)
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return (None, None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None, None)

    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    price = obj.get("price_usd")
    price = float(price) if isinstance(price, (int, float)) and not isinstance(price, bool) else None
    ts = obj.get("timestamp")
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) and INT64[0] <= ts <= INT64[1] else None
    return (text("symbol"), price, ts, text("ingest_time"))


def _epoch_us(ts: datetime.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=datetime.timezone.utc)
    return (ts - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(microseconds=1)


def _utc(us: int) -> datetime.datetime:
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=us)


def alert_replay(records, state: dict, bucket_seconds: int = 30):
    """records: (partition, offset, append_time, value). Returns alert rows and the final state."""
    step = bucket_seconds * 1_000_000
    buckets = defaultdict(list)
    for partition, offset, append_time, value in records:
        us = _epoch_us(append_time)
        buckets[us - us % step].append((partition, offset, decode_value(value)))
    state = dict(state)
    out = []
    for b in sorted(buckets):
        best = {}
        for partition, offset, (sym, price, ts, _) in buckets[b]:
            if sym is None or ts is None or price is None or math.isnan(price):
                continue
            k = (ts, partition, offset)
            if sym not in best or k > best[sym][0]:
                best[sym] = (k, partition, offset, price, ts)
        for sym, (_, partition, offset, price, ts) in best.items():
            prev = state.get(sym)
            if prev is None:
                diff = pct = None
                trend = "START"
            else:
                diff = price - prev
                pct = 0.0 if prev == 0 else diff / prev * 100
                trend = "UP" if diff > 0 else "DOWN" if diff < 0 else "FLAT"
            out.append((_utc(b), sym, partition, offset, price, ts, prev, diff, pct, trend))
            state[sym] = price
    return out, state


def late_data_changelog(records, window=300, slide=60, delay=60):
    """records: (append_time, value). Batches are the UTC hours that hold records."""
    hours = defaultdict(list)
    for append_time, value in records:
        us = _epoch_us(append_time)
        hours[us - us % 3_600_000_000].append(decode_value(value))
    maxima = []
    sums = defaultdict(lambda: [0.0, 0])
    out = []
    running_max = None
    for k, h in enumerate(sorted(hours)):
        times = [ts for (_, _, ts, _) in hours[h] if ts is not None]
        if times:
            running_max = max(times) if running_max is None else max(running_max, max(times))
        maxima.append(running_max)
        cut = maxima[k - 2] - delay if k >= 2 and maxima[k - 2] is not None else None
        touched = set()
        for sym, price, ts, _ in hours[h]:
            if ts is None:
                continue
            pane = ts - ts % slide
            for ws in range(pane - (window - slide), pane + 1, slide):
                if cut is not None and ws + window <= cut:
                    continue
                acc = sums[(ws, sym)]
                if price is not None:
                    acc[0] += price
                    acc[1] += 1
                touched.add((ws, sym))
        for ws, sym in touched:
            s, c = sums[(ws, sym)]
            out.append((k, _utc(ws * 1_000_000), _utc((ws + window) * 1_000_000), sym, s / c if c else None))
    return out
