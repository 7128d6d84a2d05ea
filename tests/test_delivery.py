"""The delivery ledger, the alert state as base and changes, and its history."""

import datetime
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from tickflow.operators.delivery import delivery_rounds
from tickflow.streaming.alerts import ReportedPrices
from tickflow.streaming.delivery import AlertDelivery, read_ledger


class NotingSender:
    """Writes each message to a file of its own; every third fails (made up for the test)."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, payload):
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(payload)
        if payload.endswith("0"):
            raise ConnectionError("made-up failure")
        return 204


# Alerts per 30-second bucket: bursts, a pause in which the queue empties, and a late one.
BURSTS = {0: 7, 1: 2, 2: 0, 3: 5, 4: 1, 20: 4, 21: 0, 22: 9}


def rounds_by_hand(per_round):
    """The round of each (bucket, symbol), by working the queue off one round after the other."""
    queue, tried, now = [], {}, 0
    while queue or now <= max(BURSTS):
        queue += [(now, f"S{i}") for i in range(BURSTS.get(now, 0))]
        tried |= dict.fromkeys(queue[:per_round], now)
        queue, now = queue[per_round:], now + 1
    return tried


def test_rounds_of_delivery_tables_and_plan_agree(spark, workdir):
    sent, per_round = f"{workdir}/sent", 3
    os.makedirs(sent)
    for bucket, alerts in BURSTS.items():
        rows = spark.range(alerts).selectExpr("concat('S', id) AS symbol", f"concat({bucket}, ' ', id) AS payload")
        rows.coalesce(1).write.parquet(f"{workdir}/outbox/batch_id={bucket}")
    todo, now = sorted(BURSTS), 0
    # The whole outbox is there from the start, so only its order matters here; each round starts anew, as after a restart.
    expected = sorted((b, f"S{i}") for b in todo for i in range(BURSTS[b]))
    left = True
    while left:
        left = AlertDelivery(spark, f"{workdir}/outbox", f"{workdir}/ledger", NotingSender(sent), per_round).run_round(now)
        now += 1
    ledger = read_ledger(spark, f"{workdir}/ledger").collect()
    assert sorted((r.sent_round, r.batch_id, r.symbol) for r in ledger) == [(i // per_round, *key) for i, key in enumerate(expected)]
    assert len(os.listdir(sent)) == len(expected) == len(set(open(f).read() for f in glob.glob(f"{sent}/*")))
    assert {r.status for r in ledger} == {204, None}


@pytest.mark.parametrize("per_round", [1, 3, 100])
def test_planned_rounds_match_a_queue_worked_off_by_hand(spark, per_round):
    at = lambda bucket: datetime.datetime(2026, 2, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=30 * bucket)
    rows = [(at(b), f"S{i}") for b, n in BURSTS.items() for i in range(n)]
    planned = delivery_rounds(spark.createDataFrame(rows, "bucket_start timestamp, symbol string"), per_round)
    number = lambda column: ((F.unix_seconds(column) - int(at(0).timestamp())) / 30).cast("int")
    got = planned.select(number("bucket_start"), "symbol", number("sent_round")).collect()
    assert {(b, s): r for b, s, r in got} == rounds_by_hand(per_round)


def test_a_slow_sender_leaves_alerts_to_later_batches(spark, workdir):
    delivery = AlertDelivery(spark, f"{workdir}/outbox", f"{workdir}/ledger", NotingSender(workdir), per_round=2)
    for batch in range(3):
        spark.range(3).selectExpr("concat('S', id) AS symbol", "'x' AS payload").write.parquet(f"{workdir}/outbox/batch_id={batch}")
        assert delivery.run_round(batch, new_batch=batch)
    assert delivery.run_until_empty(3) == 5
    rounds = sorted((r.batch_id, r.symbol, r.sent_round) for r in read_ledger(spark, f"{workdir}/ledger").collect())
    assert rounds == [(i // 3, f"S{i % 3}", i // 2) for i in range(9)]


def test_a_batch_writes_only_the_prices_it_changed(spark, workdir):
    prices = lambda **of: spark.createDataFrame(list(of.items()), "symbol string, price_usd double")
    store = ReportedPrices(spark, f"{workdir}/state", batches_per_base=3)
    store.seed(prices(A=1.0, B=2.0, C=3.0))
    for batch in range(7):
        store.write(batch, prices(A=10.0 + batch))
    assert spark.read.parquet(f"{workdir}/state/changes/batch=4").count() == 1
    assert store.batches("base") == {-1, 2, 5}
    for again in (store, ReportedPrices(spark, f"{workdir}/state")):
        for batch in range(8):
            want = {"A": 9.0 + batch if batch else 1.0, "B": 2.0, "C": 3.0}
            assert {r.symbol: r.price_usd for r in again.before(batch).collect()} == want
