"""Driving a started streaming query from a job."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def stop_after_batches(query: StreamingQuery, batches: int = 1, timeout_seconds: float | None = None) -> None:
    """Wait until ``batches`` micro-batches have completed, then stop the query.

    Raises the query's own error if it failed, and ``TimeoutError`` if it did not get that
    far within ``timeout_seconds`` (None: no limit).
    """
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] >= batches - 1:
                return
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"query did not complete {batches} micro-batches in {timeout_seconds} s")
            time.sleep(0.05)
    finally:
        error = query.exception()
        query.stop()
        if error is not None:
            raise error
