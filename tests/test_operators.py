"""Operators on small hand-made rows, including odd ones."""

import math

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tickflow.operators import changes, latest, records

TICK_DDL = "seq bigint, symbol string, price_usd double, timestamp bigint, ingest_time string"
T0 = 1704067200


def ticks(spark, rows):
    return spark.createDataFrame(rows, TICK_DDL)


# Made-up ticks for the test, with incomplete, non-positive and odd rows among them.
CLEANSE_ROWS = [
    (1, "BTC", 100.0, T0 + 10, "2024-01-01 00:00:11"),
    (1, "BTC", 100.0, T0 + 10, "2024-01-01 00:00:11"),
    (2, "BTC", 130.0, T0 + 20, "2024-01-01 00:00:21"),
    (3, "BTC", 200.0, T0 + 86399, "2024-01-02 00:00:01"),
    (4, "ETH", 50.0, T0 + 30, None),
    (5, "ETH", 70.0, T0 + 40, "junk"),
    (6, "ETH", 0.0, T0 + 50, "2024-01-01 00:00:51"),
    (7, "ETH", -1.0, T0 + 50, "2024-01-01 00:00:51"),
    (8, "ETH", float("nan"), T0 + 50, "2024-01-01 00:00:51"),
    (9, "ETH", None, T0 + 50, "2024-01-01 00:00:51"),
    (10, None, 10.0, T0 + 60, "2024-01-01 00:01:01"),
    (11, "SOL", 10.0, None, "2024-01-01 00:01:11"),
    (12, "", float("inf"), T0 + 70, "2024-01-01T00:01:12.5"),
]


def test_latest_tick_breaks_ties_by_seq(spark):
    # Made-up ticks for the test.
    rows = [
        (1, "BTC", 100.0, T0 + 5, None),
        (3, "BTC", 110.0, T0 + 9, None),
        (2, "BTC", 120.0, T0 + 9, None),
        (4, "BTC", 1.0, None, None),
        (5, None, 1.0, T0 + 100, None),
        (6, "ETH", None, T0 + 1, None),
        (6, "ETH", None, T0 + 1, None),
    ]
    df = ticks(spark, rows)
    assert {(r.symbol, r.seq, r.price_usd) for r in latest.latest_tick(df).collect()} == {("BTC", 3, 110.0), ("ETH", 6, None)}
    tied = latest.ticks_at_latest_time(df).collect()
    assert sorted(r.seq for r in tied) == [2, 3, 6, 6]
    any_tie = {r.symbol: r.price_usd for r in latest.latest_tick_any_tie(df).collect()}
    assert any_tie["BTC"] in (110.0, 120.0) and any_tie["ETH"] is None
    maxima = {r.symbol: r.max_timestamp for r in latest.latest_time_per_symbol(df).collect()}
    assert maxima == {"BTC": T0 + 9, None: T0 + 100, "ETH": T0 + 1}
    same = {(r.symbol, r.timestamp, r.ticks) for r in latest.same_second_ticks(df).collect()}
    assert same == {("BTC", T0 + 9, 2)}


def test_price_changes_and_alert_texts(spark):
    # Made-up ticks for the test.
    rows = [
        (1, "BTC", 90.0, T0 + 1, None),
        (2, "BTC", 100.0, T0 + 2, None),
        (3, "BTC", 120.0, T0 + 31, None),
        (4, "BTC", 110.0, T0 + 31, None),
        (5, "BTC", float("inf"), T0 + 40, None),
        (6, "ETH", 0.0, T0 + 61, None),
        (7, "ETH", 5.0, T0 + 91, None),
        (8, "BTC", 110.0, T0 + 121, None),
        (9, "BTC", 55.0, T0 + 150, None),
        (10, "BTC", 67000.5, T0 + 180, None),
    ]
    out = changes.alert_texts(changes.price_changes(ticks(spark, rows))).orderBy("symbol", "bucket_start").collect()
    got = [(r.symbol, r.trend, r.price_usd, r.previous_price, r.pct_change) for r in out]
    assert got == [
        ("BTC", "START", 100.0, None, None),
        ("BTC", "UP", 110.0, 100.0, 10.0),
        ("BTC", "FLAT", 110.0, 110.0, 0.0),
        ("BTC", "DOWN", 55.0, 110.0, -50.0),
        ("BTC", "UP", 67000.5, 55.0, (67000.5 - 55.0) / 55.0 * 100),
        ("ETH", "START", 0.0, None, None),
        ("ETH", "UP", 5.0, 0.0, 0.0),
    ]
    last = out[4]
    assert last.price_text == "67,000.50" and last.previous_text == "55.00"
    assert last.change_text == f"{abs(67000.5 - 55.0):,.2f}" and last.pct_text == f"{(67000.5 - 55.0) / 55.0 * 100:.2f}"
    assert "UP" in last.message and "67,000.50" in last.message and "55.00" in last.message
    start = out[0]
    assert start.previous_text is None and start.change_text is None and start.pct_text is None
    assert start.payload.startswith('{"content":') and "BTC" in start.payload


# Made-up exchange frames for the test, malformed ones included.
ENVELOPES = [
    (1, '{"stream":"btcusdt@ticker","data":{"c":"42000.50","E":1704067200999}}', ("BTC", 42000.5, 1704067200)),
    (2, '{"stream":"ethusdt@ticker","data":{"e":"x","E":1704067201000,"c":"2300","C":9}}', ("ETH", 2300.0, 1704067201)),
    (3, '{"stream":"ethbtc@ticker","data":{"c":"0.05","E":1704067202000}}', ("ETHBTC@TICKER", 0.05, 1704067202)),
    (4, '{"stream":"solusdt@ticker","data":{"c":" 7.5 ","E":1704067203000}}', ("SOL", 7.5, 1704067203)),
    (5, '{"stream":"xrpusdt@ticker","data":{"c":1.25,"E":1704067204000}}', ("XRP", 1.25, 1704067204)),
    (6, '{"stream":"solusdt@ticker","data":{"c":"n/a","E":1704067203000}}', None),
    (7, '{"result":null,"id":3}', None),
    (8, "not json", None),
    (9, "ping", None),
    (10, '{"stream":"solusdt@ticker","data":{"c":"1","e":"x"}}', None),
    (11, '{"stream":"solusdt@ticker","data":{"c":"1","E":1.5}}', None),
    (12, '{"stream":"btcusdt@depth20","data":{"E":1704067200999,"bids":[]}}', None),
    (13, '{"stream":"solusdt@ticker"}', None),
    (14, '{"stream":"solusdt@ticker","data":{"c":"1","E":17', None),
    (15, '{"stream":"ausdt@ticker","data":{"c":"1_000","E":1000}}', ("A", 1000.0, 1)),
    (16, '{"stream":"ausdt@ticker","data":{"c":"-Infinity","E":1000}}', ("A", -math.inf, 1)),
    (17, '{"stream":"ausdt@ticker","data":{"c":NaN,"E":1000}}', None),
    (18, '{"stream":"ausdt@ticker","data":{"c":"1","E":1000}}] junk', None),
]


def test_decoding_rules_on_odd_values(spark):
    # Made-up record values: wrong types, NaN tokens, truncation and invalid bytes.
    values = [
        b'{"symbol": "A", "price_usd": 1, "timestamp": 5, "ingest_time": " x "}',
        b'{"ingest_time": "t", "timestamp": 5, "price_usd": "41.5", "symbol": "A", "exchange": "z"}',
        b'{"symbol": "A", "price_usd": NaN, "timestamp": 5.5}',
        b'{"symbol": "A", "price_usd": -Infinity, "timestamp": null}',
        b'{"symbol": "A", "price_usd": 1.0, "timestamp": 5',
        b"",
        b"null",
        b"{}",
        b'\xff\xfe\x00garbage',
        b'{"symbol": "\xc3\xa9\xff", "price_usd": 2.0}',
        None,
    ]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "offset bigint, partition int, value binary")
    got = {r.offset: (r.symbol, r.price_usd, r.timestamp, r.ingest_time) for r in records.decode_tick_records(df).collect()}
    assert got[0] == ("A", 1.0, 5, " x ")
    assert got[1] == ("A", None, 5, "t")
    assert got[2][0] == "A" and math.isnan(got[2][1]) and got[2][2] is None
    assert got[3] == ("A", -math.inf, None, None)
    for i in range(4, 11):
        assert got[i] == (None, None, None, None), i


def test_roundtrip_and_publish_keep_every_bit(spark):
    # Made-up ticks for the test.
    rows = [
        (1, "A", 0.1 + 0.2, 5, "2026-02-01 00:00:00"),
        (2, "Ünïcode ✓", float("nan"), None, "  padded  "),
        (3, None, float("inf"), -1, None),
        (3, None, float("inf"), -1, None),
        (4, 'quote " and \\ back', -0.0, 2**62, "line\nbreak"),
        (5, "", 5e-324, 0, ""),
    ]
    df = ticks(spark, rows)
    back = records.tick_roundtrip(df).collect()
    assert_same_rows(back, df.collect(), "roundtrip")
    by_seq = {r.seq: r for r in back}
    assert by_seq[1].price_usd == 0.1 + 0.2 and by_seq[5].price_usd == 5e-324
    assert math.copysign(1.0, by_seq[4].price_usd) == -1.0
    published = records.tick_records(df)
    assert published.where("key IS NOT NULL").count() == 0
    decoded = records.decode_tick_records(published, keep=[])
    assert_same_rows(decoded.collect(), df.drop("seq").collect(), "publish")


def test_bronze_scan_ignores_text_prices(spark):
    lines = spark.createDataFrame(
        [
            ("k", 0, '{"price_usd": "41.5", "symbol": "A", "timestamp": 1, "ingest_time": "t"}'),
            ("k", 1, '{"symbol": "A", "price_usd": 2.5, "exchange": "x"}'),
            ("k", 2, '{"symbol": "A", "price_u'),
        ],
        "object_key string, line_no int, line string",
    )
    got = {r.line_no: (r.symbol, r.price_usd, r.timestamp, r.ingest_time) for r in records.scan_bronze_lines(lines).collect()}
    assert got == {0: ("A", None, 1, "t"), 1: ("A", 2.5, None, None), 2: (None, None, None, None)}


def test_decoding_is_strict_about_json_types(spark):
    # Made-up record values with fields of the wrong JSON type and trailing text.
    values = [
        b'{"symbol": 123, "price_usd": 1.5, "timestamp": 5, "ingest_time": ["a"]}',
        b'{"symbol": "A", "price_usd": "NaN", "timestamp": 5, "ingest_time": "t"}',
        b'{"symbol": "A", "price_usd": "Infinity"}',
        b'{"symbol": "A", "price_usd": 2.0} trailing',
        b'  {"symbol": "A", "price_usd": 2.0}  ',
        b'{"symbol": "say \\"symbol\\": \\"x\\"", "price_usd": 3.0}',
    ]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "offset bigint, partition int, value binary")
    got = {r.offset: (r.symbol, r.price_usd, r.timestamp, r.ingest_time) for r in records.decode_tick_records(df).collect()}
    assert got[0] == (None, 1.5, 5, None)
    assert got[1] == ("A", None, 5, "t")
    assert got[2] == ("A", None, None, None)
    assert got[3] == (None, None, None, None)
    assert got[4] == ("A", 2.0, None, None)
    assert got[5] == ('say "symbol": "x"', 3.0, None, None)


def test_non_finite_prices_are_written_as_bare_tokens(spark):
    df = ticks(spark, [(1, "A", float("nan"), 1, None), (2, "B", float("inf"), 2, None), (3, "C", float("-inf"), 3, None)])
    texts = sorted(bytes(r.value).decode() for r in records.tick_records(df).collect())
    assert texts == [
        '{"symbol":"A","price_usd":NaN,"timestamp":1}',
        '{"symbol":"B","price_usd":Infinity,"timestamp":2}',
        '{"symbol":"C","price_usd":-Infinity,"timestamp":3}',
    ]


def test_json_types_count_at_the_top_level_only(spark):
    """Made-up values whose nested or trailing parts repeat the field names."""
    cases = {
        '{"symbol":"A","price_usd":1.0,"timestamp":5,"extra":{"price_usd":"9"}}': ("A", 1.0, 5),
        '{"symbol":5,"price_usd":2.0,"extra":{"symbol":"z"}}': (None, 2.0, None),
        '{"symbol":{"symbol":"x"},"price_usd":"NaN"}': (None, None, None),
        '{"symbol":"a"}{"symbol":"b"}': (None, None, None),
        '{"symbol":"a"} }': (None, None, None),
        '{"symbol":"A","price_usd":1.0}] junk': (None, None, None),
        """{'symbol':"A"}""": (None, None, None),
        '{"symbol":"A","price_usd":-Infinity,"extra":{"price_usd":"9"}}': ("A", -math.inf, None),
        '{"symbol":"A","price_usd":true,"timestamp":7}': ("A", None, 7),
    }
    lines = spark.createDataFrame([(c,) for c in cases], "line string")
    got = {r.line: (r.symbol, r.price_usd, r.timestamp) for r in records.scan_bronze_lines(lines, keep=["line"]).collect()}
    assert got == cases
