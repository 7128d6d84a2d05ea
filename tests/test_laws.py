"""Stated properties of the queries, checked over the shared test tables."""

import datetime
import math
import struct

import pytest
from pyspark.sql import functions as F
from tickflow.plans import queries as q
from tickflow.sources.tables import read_named


def test_any_tie_rows_are_rows_at_the_latest_time(spark, sf01):
    tied = {(r.symbol, r.price_usd if r.price_usd is None or not math.isnan(r.price_usd) else "nan", r.timestamp)
            for r in q.ticks_at_latest_time(spark, sf01).collect()}
    picked = q.latest_tick_any_tie(spark, sf01).collect()
    assert len(picked) == len({s for s, _, _ in tied})
    for r in picked:
        price = r.price_usd if r.price_usd is None or not math.isnan(r.price_usd) else "nan"
        assert (r.symbol, price, r.timestamp) in tied


def _bits(v):
    return None if v is None else struct.pack("<d", v)


def test_roundtrip_is_bit_exact(spark, sf01):
    ticks = read_named(spark, sf01, "ticks").collect()
    back = q.tick_message_roundtrip(spark, sf01).collect()

    def key(r):
        return (r.seq, r.symbol, _bits(r.price_usd), r.timestamp, r.ingest_time)

    assert sorted(map(key, back), key=repr) == sorted(map(key, ticks), key=repr)


def test_same_second_surplus(spark, sf01):
    rows = read_named(spark, sf01, "ticks").where("symbol IS NOT NULL AND timestamp IS NOT NULL").select("symbol", "timestamp", "seq").distinct().collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.symbol, r.timestamp), set()).add(r.seq)
    surplus = sum(len(v) - 1 for v in groups.values())
    got = q.same_second_ticks(spark, sf01).agg(F.sum(F.col("ticks") - 1)).first()[0]
    assert got == surplus
