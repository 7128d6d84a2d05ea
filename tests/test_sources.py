"""Connectors: the record-folder topic and the webhook sender."""

import os
import time
import urllib.error
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from tickflow.sources import  webhook
from tickflow.sources.webhook import WebhookSender
from tickflow.streaming.alerts import ReportedPrices


def test_webhook_without_url_sends_nothing():
    assert WebhookSender(None)('{"content": "x"}') is None
    assert WebhookSender("")('{"content": "x"}') is None


def test_a_hanging_webhook_does_not_hold_up_the_task():
    sent = []

    def slow(payload):
        sent.append(payload)
        time.sleep(30)

    started = time.monotonic()
    tried = webhook._try_in_time(slow, seconds=1.0)([str(i) for i in range(100)])
    assert time.monotonic() - started < 5 and len(sent) == webhook.SENDERS_PER_TASK
    assert sorted(str(i) for i, _ in tried) == sorted(sent) and {status for _, status in tried} == {None}


def test_every_alert_is_sent_once_and_failures_are_skipped():
    sent = []

    def sender(payload):
        sent.append(payload)
        if payload == "7":
            raise OSError("made-up failure")
        return 204

    tried = webhook._try_in_time(sender, seconds=float("inf"))([str(i) for i in range(50)])
    assert sorted(sent, key=int) == [str(i) for i in range(50)]
    assert sorted(tried) == [(i, None if i == 7 else 204) for i in range(50)]


@pytest.mark.parametrize(
    "answer, status",
    [(SimpleNamespace(status=204), 204), (urllib.error.HTTPError("http://hook", 500, "made up", None, None), 500), (OSError("made up"), None)],
)
def test_webhook_reports_the_status(monkeypatch, answer, status):
    requests = []

    def urlopen(request, timeout):
        requests.append((request.full_url, request.data, request.get_method(), timeout))
        if isinstance(answer, Exception):
            raise answer
        return nullcontext(answer)

    monkeypatch.setattr(webhook.urllib.request, "urlopen", urlopen)
    assert WebhookSender("http://hook", timeout=3.0)("{}") == status
    assert requests == [("http://hook", b"{}", "POST", 3.0)]


def test_an_interrupted_first_state_is_written_again(spark, workdir):
    os.makedirs(f"{workdir}/prices/base/batch=-1")
    state = ReportedPrices(spark, f"{workdir}/prices")
    state.seed(spark.sql("SELECT 'A' AS symbol, 2.5D AS price_usd"))
    assert [tuple(r) for r in state.before(0).collect()] == [("A", 2.5)]
