"""Command-line entry points for the jobs, for ``spark-submit`` or ``python -m tickflow.plans.cli``.

    ingest          frames (Parquet folder) -> tick topic, as a batch or a stream
    land            tick topic -> bronze JSON files, as a stream
    compact         bronze files -> a new landing folder of few files
    silver          bronze files -> silver Parquet (replaced)
    stream-silver   tick topic -> silver Parquet by ingest day, as a stream
    refresh         tick topic -> daily summaries of the ingest days that new records touch (Parquet), as a stream
    gold            silver -> daily summary SQL table (replaced)
    moving-average  tick topic -> moving-average changelog SQL table, as a stream
    alerts          tick topic -> alert outbox and webhook, as a stream
    backfill        tick topic -> whole moving-average history (Parquet), as one batch
    replay-alerts   tick topic -> alerts for 30-second append-time batches and the final state (Parquet)

The topic is ``--kafka SERVERS`` or ``--topic-dir FOLDER`` (a record folder). Streams run until
stopped, or until drained with ``--available-now``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tickflow.operators.records import decode_tick_records
from tickflow.operators.replay import alert_replay, alert_state_after
from tickflow.operators.windows import moving_average
from tickflow.plans import jobs
from tickflow.schemas import ALERT_STATE_SCHEMA, TICKER_FRAME_SCHEMA
from tickflow.session import build_session, use_utc
from tickflow.sources.jdbc import ChangelogAppender, JdbcTarget
from tickflow.sources.landing import LINES_PER_FILE, compact_lines, read_landed_lines, start_landing
from tickflow.sources.topic import DEFAULT_TOPIC, FileTopic, KafkaTopic
from tickflow.sources.webhook import WebhookSender
from tickflow.streaming.alerts import TRIGGER_INTERVAL, start_alerts
from tickflow.streaming.ingest import publish_envelopes, start_envelope_ingest
from tickflow.streaming.moving_average import start_moving_average
from tickflow.streaming.silver import start_silver, start_summary_refresh


def _topic(spark: SparkSession, args: argparse.Namespace) -> FileTopic | KafkaTopic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, args.starting_offsets, args.max_offsets)
    if args.topic_dir:
        return FileTopic(spark, args.topic_dir, args.topic)
    raise SystemExit("give --kafka or --topic-dir")


def _jdbc(args: argparse.Namespace) -> JdbcTarget:
    props = {k: v for k, v in {"user": args.jdbc_user, "password": args.jdbc_password, "driver": args.jdbc_driver}.items() if v}
    return JdbcTarget(args.jdbc_url, props, doubles_as_text=args.doubles_as_text)


def _topic_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--kafka", help="bootstrap servers of the Kafka cluster")
    p.add_argument("--topic-dir", help="folder of a record-folder topic")
    p.add_argument("--topic", default=DEFAULT_TOPIC)
    p.add_argument("--starting-offsets", default="earliest", help="where a new Kafka stream starts: earliest, latest or JSON")
    p.add_argument("--max-offsets", type=int, help="Kafka records per micro-batch at most")


def _jdbc_args(p: argparse.ArgumentParser, table: str) -> None:
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password")
    p.add_argument("--jdbc-driver")
    p.add_argument("--table", default=table)
    p.add_argument("--doubles-as-text", action="store_true", help="for databases without NaN or infinity")


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="tickflow")
    sub = root.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest")
    _topic_args(p)
    p.add_argument("--frames", required=True, help="Parquet folder of ticker frames")
    p.add_argument("--checkpoint", help="stream the frames folder with this checkpoint")
    p.add_argument("--available-now", action="store_true")

    p = sub.add_parser("land")
    _topic_args(p)
    p.add_argument("--landing", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--records-per-file", type=int, help="lines per file at most")
    p.add_argument("--available-now", action="store_true")

    p = sub.add_parser("silver")
    p.add_argument("--landing", required=True)
    p.add_argument("--silver", required=True)

    p = sub.add_parser("compact")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True, help="new landing folder")
    p.add_argument("--lines-per-file", type=int, default=LINES_PER_FILE)

    for name in ("stream-silver", "refresh"):
        p = sub.add_parser(name)
        _topic_args(p)
        p.add_argument("--silver", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--available-now", action="store_true")
    p.add_argument("--summary", required=True, help="Parquet folder of the daily summary")

    p = sub.add_parser("gold")
    p.add_argument("--silver", required=True)
    _jdbc_args(p, jobs.DAILY_SUMMARY_TABLE)

    p = sub.add_parser("moving-average")
    _topic_args(p)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--available-now", action="store_true")
    _jdbc_args(p, jobs.MOVING_AVERAGE_TABLE)

    p = sub.add_parser("alerts")
    _topic_args(p)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--outbox", required=True)
    p.add_argument("--webhook-url", default="")
    p.add_argument("--initial-state", help="Parquet folder of (symbol, price_usd) to start from")
    p.add_argument("--trigger", default=TRIGGER_INTERVAL)
    p.add_argument("--available-now", action="store_true")

    p = sub.add_parser("backfill")
    _topic_args(p)
    p.add_argument("--out", required=True, help="Parquet folder for the moving averages (replaced)")

    p = sub.add_parser("replay-alerts")
    _topic_args(p)
    p.add_argument("--initial-state", help="Parquet folder of (symbol, price_usd) to start from")
    p.add_argument("--out", required=True, help="Parquet folder for the alerts (replaced)")
    p.add_argument("--state-out", help="Parquet folder for the state after the replay (replaced)")
    return root


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    spark = spark or build_session(app_name=f"tickflow-{args.command}")
    use_utc(spark)
    query = None
    if args.command == "ingest":
        topic = _topic(spark, args)
        if args.checkpoint:
            frames = spark.readStream.schema(TICKER_FRAME_SCHEMA).parquet(args.frames)
            query = start_envelope_ingest(frames, topic, args.checkpoint, available_now=args.available_now)
        else:
            publish_envelopes(spark.read.parquet(args.frames), topic)
    elif args.command == "land":
        query = start_landing(
            _topic(spark, args).read_stream(), args.landing, args.checkpoint, args.records_per_file,
            available_now=args.available_now,
        )
    elif args.command == "silver":
        jobs.silver_job(spark, args.landing, args.silver)
    elif args.command == "compact":
        compact_lines(read_landed_lines(spark, args.landing), args.out, args.lines_per_file)
    elif args.command == "stream-silver":
        query = start_silver(_topic(spark, args).read_stream(), args.silver, args.checkpoint, available_now=args.available_now)
    elif args.command == "refresh":
        query = start_summary_refresh(
            _topic(spark, args).read_stream(), args.silver, args.summary, args.checkpoint, available_now=args.available_now
        )
    elif args.command == "gold":
        jobs.gold_job(spark, args.silver, _jdbc(args), args.table)
    elif args.command == "moving-average":
        query = start_moving_average(
            _topic(spark, args).read_stream(), ChangelogAppender(_jdbc(args), args.table), args.checkpoint,
            available_now=args.available_now,
        )
    elif args.command == "alerts":
        initial = spark.read.schema(ALERT_STATE_SCHEMA).parquet(args.initial_state) if args.initial_state else None
        query = start_alerts(
            _topic(spark, args).read_stream(), args.checkpoint, args.outbox, WebhookSender(args.webhook_url),
            initial_state=initial, processing_time=args.trigger, available_now=args.available_now,
        )
    elif args.command == "backfill":
        decoded = decode_tick_records(_topic(spark, args).read(), keep=[])
        moving_average(decoded).write.mode("overwrite").parquet(args.out)
    elif args.command == "replay-alerts":
        initial = (
            spark.read.schema(ALERT_STATE_SCHEMA).parquet(args.initial_state)
            if args.initial_state
            else spark.createDataFrame([], ALERT_STATE_SCHEMA)
        )
        alerts = alert_replay(_topic(spark, args).read(), initial)
        alerts.write.mode("overwrite").parquet(args.out)
        if args.state_out:
            alert_state_after(spark.read.parquet(args.out), initial).write.mode("overwrite").parquet(args.state_out)
    if query is not None:
        query.awaitTermination()


if __name__ == "__main__":
    main()
