"""Silver by ingest day: new topic records are added to it, and only the days they touch are summarised again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.timekeys import ingest_day
from tickflow.operators.cleanse import cleanse_silver
from tickflow.operators.daily import summary_of_totals
from tickflow.operators.records import decode_tick_records
from tickflow.operators.totals import TOTALS, merge_totals, price_totals
from tickflow.schemas import DAILY_SILVER_SCHEMA, DAILY_SUMMARY_SCHEMA
from tickflow.sources.fs import list_names


def silver_records(records: DataFrame) -> DataFrame:
    """Topic records kept by the silver rule, decoded, with ``event_time`` and ``ingest_day``; nothing is deduplicated."""
    return cleanse_silver(decode_tick_records(records)).withColumn("ingest_day", ingest_day(F.col("ingest_time")))


def start_silver(
    records: DataFrame, silver_path: str, checkpoint: str, first_offsets: dict[int, int] | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start appending a stream of topic records to silver, stored by ingest day; ``available_now`` drains and stops.

    The topic's reader sets where a new stream starts and how much a micro-batch takes. ``first_offsets`` also
    skips the records before an offset, by partition, for topics without an offset index. The checkpoint and
    the sink's log of files take every record exactly once across restarts.
    """
    if first_offsets:
        first = F.create_map(*[F.lit(x) for item in first_offsets.items() for x in item])
        records = records.where(F.col("offset") >= F.coalesce(F.try_element_at(first, F.col("partition")), F.lit(0)))
    writer = silver_records(records).writeStream.format("parquet").partitionBy("ingest_day").option("path", silver_path)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SILVER_SCHEMA).parquet(silver_path)


_DAY, _UPTO = "ingest_day=", "upto="
_DAY_TOTALS = f"symbol string, {TOTALS}, ingest_day string"


def _earlier_totals(spark: SparkSession, path: str, days: list[str], run: int) -> DataFrame:
    """The price totals of ``days`` (folder names) as they were before ``run``: one small table for each day."""
    found = []
    for day in days:
        versions = [int(name[len(_UPTO):]) for name in list_names(spark, f"{path}/{day}") if name.startswith(_UPTO)]
        found += [f"{path}/{day}/{_UPTO}{v}" for v in [max((v for v in versions if v < run), default=None)] if v is not None]
    if not found:
        return spark.createDataFrame([], _DAY_TOTALS)
    return spark.read.schema(_DAY_TOTALS).option("basePath", path).parquet(*found)


def refresh_daily_summary(records: DataFrame, run: int, silver_path: str, summary_path: str) -> DataFrame:
    """Add one run's topic records to silver and replace the daily summary of the ingest days they touch.

    Returns the summary rows written. Silver keeps each run in a folder of its own, so a run that is repeated,
    after a crash say, replaces its rows. Beside the summary lie the price totals of each day after each run that touched it: a run
    merges its own into the newest ones and reads no earlier ticks. Records that the silver rule drops touch no day; ticks
    without an ingest day share the null date.
    """
    spark, totals_path = records.sparkSession, f"{summary_path.rstrip('/')}_totals"
    added = f"{silver_path}/run={run}"
    silver_records(records).write.mode("overwrite").partitionBy("ingest_day").parquet(added)
    days = [name for name in list_names(spark, added) if name.startswith(_DAY)]
    if not days:
        return spark.createDataFrame([], DAILY_SUMMARY_SCHEMA)
    keys = ["ingest_day", "symbol"]
    names = [*keys, *(c.split()[0] for c in TOTALS.split(", "))]
    new = price_totals(spark.read.schema(DAILY_SILVER_SCHEMA).parquet(added), keys)
    merged = merge_totals(new.select(names).union(_earlier_totals(spark, totals_path, days, run).select(names)), keys)
    replace = {"partitionOverwriteMode": "dynamic"}
    merged.withColumn("upto", F.lit(run)).write.mode("overwrite").options(**replace).partitionBy("ingest_day", "upto").parquet(totals_path)
    current = _earlier_totals(spark, totals_path, days, run + 1).withColumnRenamed("ingest_day", "date")
    summary_of_totals(current).write.mode("overwrite").options(**replace).partitionBy("date").parquet(summary_path)
    written = [f"{summary_path}/date={day[len(_DAY):]}" for day in days]
    names = DAILY_SUMMARY_SCHEMA.fieldNames()
    return spark.read.schema(DAILY_SUMMARY_SCHEMA).option("basePath", summary_path).parquet(*written).select(*names)


def read_daily_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    names = DAILY_SUMMARY_SCHEMA.fieldNames()
    return spark.read.schema(DAILY_SUMMARY_SCHEMA).parquet(summary_path).select(*names)


def start_summary_refresh(
    records: DataFrame, silver_path: str, summary_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start refreshing the daily summary from a stream of topic records, one run per micro-batch."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, run: refresh_daily_summary(batch, run, silver_path, summary_path)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
