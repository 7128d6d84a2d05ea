"""Messages to a chat webhook.

One POST per message with a 10 s timeout, several at a time, from the executors, never retried. Without a URL nothing is
sent. A task stops taking messages when its time is up, so that a webhook that hangs cannot hold up the job, and
reports those it has tried: the caller keeps the others for later. Failures are logged.
"""

from __future__ import annotations

import logging
import sys
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

log = logging.getLogger(__name__)

DEFAULT_TIMEOUT_SECONDS = 10.0
SENDERS_PER_TASK = 16
BATCH_SECONDS = 20.0


class WebhookSender:
    """Posts a JSON payload text to ``url``; returns the HTTP status, or None when nothing was sent."""

    def __init__(self, url: str | None, timeout: float = DEFAULT_TIMEOUT_SECONDS):
        self.url = url or ""
        self.timeout = timeout

    def __call__(self, payload: str) -> int | None:
        if not self.url:
            log.debug("no webhook URL configured; alert not sent")
            return None
        request = urllib.request.Request(
            self.url,
            data=payload.encode("utf-8"),
            headers={"Content-Type": "application/json"},
            method="POST",
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                status = response.status
        except urllib.error.HTTPError as err:
            status = err.code
        except Exception as err:  # delivery is best effort
            log.error("webhook delivery failed: %s", err)
            return None
        if status >= 400:
            log.error("webhook returned HTTP %s", status)
        return status


def _try_in_time(sender: Callable[[str], object], seconds: float):
    """A function from payloads to the ``(index, status)`` of those handed to ``sender`` within ``seconds``."""

    def send(payloads: list[str]) -> list[tuple[int, int | None]]:
        deadline, lock = time.monotonic() + seconds, threading.Lock()
        waiting, tried, statuses = iter(enumerate(payloads)), [], {}

        def work() -> None:
            while True:
                with lock:
                    at, payload = next(waiting, (None, None)) if time.monotonic() < deadline else (None, None)
                    if at is None:
                        return
                    tried.append(at)
                try:
                    status = sender(payload)
                    statuses[at] = status if isinstance(status, int) else None
                except Exception as err:  # one failed message must not fail or repeat the others
                    log.error("message delivery failed: %s", err)

        # Daemon threads: one that still waits for an answer does not keep the task from ending.
        threads = [threading.Thread(target=work, daemon=True) for _ in range(min(SENDERS_PER_TASK, len(payloads)))]
        for thread in threads:
            thread.start()
        for thread in threads:
            thread.join(None if seconds == float("inf") else max(0.0, deadline - time.monotonic()))
        with lock:
            deadline = 0.0
            return [(at, statuses.get(at)) for at in tried]

    return send


def try_messages(messages: DataFrame, sender: Callable[[str], object], payload_col: str = "payload", seconds: float = BATCH_SECONDS) -> DataFrame:
    """The rows of ``messages`` that were sent, or failed to be, with the HTTP ``status`` in place of the payload.

    Every evaluation of the result sends, so write it once and read what was written. Each task gives up after ``seconds``.
    """
    # The sender ships with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    send, keys = _try_in_time(sender, seconds), [c for c in messages.columns if c != payload_col]

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is not None and rows.num_rows:
            tried = send(rows.column(payload_col).to_pylist())
            kept = rows.select(keys).take(pa.array([at for at, _ in tried], pa.int64()))
            yield from kept.append_column("status", pa.array([status for _, status in tried], pa.int32())).to_batches()

    schema = T.StructType([*(messages.schema[k] for k in keys), T.StructField("status", T.IntegerType())])
    return messages.select(*keys, payload_col).mapInArrow(convert, schema)
