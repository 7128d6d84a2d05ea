"""The command-line jobs chained over a small frames table."""

import os
from tickflow.operators.records import decode_tick_records
from tickflow.plans import cli


def test_alerts_command_writes_the_outbox(spark, sf001, workdir):
    topic = f"{workdir}/topic"
    cli.main(["ingest", "--frames", os.path.join(sf001, "ticker_frames.parquet"), "--topic-dir", topic], spark)
    cli.main(["alerts", "--topic-dir", topic, "--checkpoint", f"{workdir}/ck", "--outbox", f"{workdir}/outbox", "--available-now"], spark)
    outbox = spark.read.parquet(f"{workdir}/outbox")
    assert outbox.count() == outbox.select("symbol").distinct().count() > 0
    assert {r.trend for r in outbox.collect()} == {"START"}
