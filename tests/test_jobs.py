"""Batch jobs: landing zone to silver to the SQL daily summary, and frames through the topic."""

import math
import os

import pytest
from tickflow.plans import queries as q
from tickflow.sources.tables import read_named


def write_landing(folder, partition, lines):
    path = os.path.join(folder, f"partition={partition}")
    os.makedirs(path, exist_ok=True)
    for i in range(0, len(lines), 3):
        with open(os.path.join(path, f"part-{i:05d}.json"), "w") as fh:
            fh.write("\n".join(lines[i : i + 3]) + "\n")


# Made-up landing lines for the test: a quoted price, an extra field and a truncated line among them.
LINES = [
    '{"symbol": "BTC", "price_usd": 100.0, "timestamp": 1704067210, "ingest_time": "2024-01-01 00:00:11"}',
    '{"symbol": "BTC", "price_usd": 100.0, "timestamp": 1704067210, "ingest_time": "2024-01-01 00:00:11"}',
    '{"timestamp": 1704067220, "symbol": "BTC", "ingest_time": "2024-01-01 00:00:21", "price_usd": 130}',
    '{"symbol": "BTC", "price_usd": 200.0, "timestamp": 1704153599, "ingest_time": "2024-01-02 00:00:01"}',
    '{"symbol": "ETH", "price_usd": 50.0, "timestamp": 1704067230}',
    '{"symbol": "ETH", "price_usd": 70.0, "timestamp": 1704067240, "ingest_time": "junk", "exchange": "x"}',
    '{"symbol": "ETH", "price_usd": "41.5", "timestamp": 1704067250, "ingest_time": "2024-01-01 00:00:51"}',
    '{"symbol": "ETH", "price_usd": -1.0, "timestamp": 1704067250, "ingest_time": "2024-01-01 00:00:51"}',
    '{"symbol": "SOL", "price_usd": Infinity, "timestamp": 1704067260, "ingest_time": "2024-01-01 00:01:01"}',
    '{"symbol": "SOL", "price_us',
]


@pytest.mark.parametrize(
    "job",
    [
         q.stream_alert_job,
         q.late_data_report,
    ],
)
def test_jobs_run_on_empty_tables(spark, sf001, tmp_path_factory, job):
    folder = str(tmp_path_factory.getbasetemp() / "empty_tables")
    for name in ("tick_topic", "ticker_frames", "bronze_lines", "alert_state"):
        read_named(spark, sf001, name).limit(0).write.mode("ignore").parquet(f"{folder}/{name}.parquet")
    assert job(spark, folder).count() == 0
