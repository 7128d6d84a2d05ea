"""Streaming price-change alerts.

Every trigger (30 s of processing time by default), each symbol's latest record in the micro-batch
is compared with the last price reported for it; one alert per symbol is written to an outbox
table keyed by ``(batch_id, symbol)``, then sent to the webhook in this or a later batch, and the reported prices advance even
when delivery fails. There is no threshold and no expiry: every symbol in a batch is reported,
and an older tick arriving later is still reported.

The last-price state is a base table and, per batch since then, a table of the prices that the batch changed; now and
then the changes are merged into a new base. Each batch reads the state before its own id, so a batch replayed after a failure sees
the same state and rewrites the same outbox rows and changes. As nothing is removed, alerts can be restarted from any batch.
The per-batch work is distributed: the latest record per symbol is a ``max_by`` aggregate with map-side partial
aggregation (a hot symbol adds one row per task to the shuffle), and the join to the state is per symbol.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.changes import alert_texts, with_change
from tickflow.operators.replay import decode_topic, latest_record_per_symbol
from tickflow.operators.sizing import broadcast_if_small
from tickflow.schemas import ALERT_STATE_SCHEMA
from tickflow.sources.fs import exists, list_names
from tickflow.streaming.delivery import MOST_PER_ROUND, AlertDelivery

TRIGGER_INTERVAL = "30 seconds"
BATCHES_PER_BASE = 50
_BATCH = "batch="
_SEED = -1

ALERT_COLUMNS = ["symbol", "price_usd", "timestamp", "previous_price", "diff", "pct_change", "trend"]


class ReportedPrices:
    """Last reported price per symbol: ``base`` tables of all prices after a batch, and the ``changes`` of each batch."""

    def __init__(self, spark: SparkSession, path: str, batches_per_base: int = BATCHES_PER_BASE):
        self.spark, self.path, self.batches_per_base = spark, path.rstrip("/"), batches_per_base
        self._known: dict[str, set[int]] = {}

    def batches(self, kind: str) -> set[int]:
        """Batches with a complete table; one that a crash interrupted has no ``_SUCCESS`` yet. Listed once, then kept in mind."""
        if kind not in self._known:
            folder = f"{self.path}/{kind}"
            names = [n for n in list_names(self.spark, folder) if n.startswith(_BATCH)]
            self._known[kind] = {int(n[len(_BATCH):]) for n in names if exists(self.spark, f"{folder}/{n}/_SUCCESS")}
        return self._known[kind]

    def _store(self, kind: str, batch_id: int, prices: DataFrame) -> None:
        prices.select("symbol", "price_usd").write.mode("overwrite").parquet(f"{self.path}/{kind}/{_BATCH}{batch_id}")
        self.batches(kind).add(batch_id)

    def seed(self, initial: DataFrame | None) -> None:
        """Start from ``initial`` (symbol, price_usd) unless state already exists (a restart)."""
        if initial is not None and not self.batches("base") and not self.batches("changes"):
            self._store("base", _SEED, initial)

    def before(self, batch_id: int) -> DataFrame:
        """The state as it was when batch ``batch_id`` started."""
        base = max((b for b in self.batches("base") if b < batch_id), default=None)
        later = [b for b in self.batches("changes") if b < batch_id and (base is None or b > base)]
        tables = [("base", base)] * (base is not None) + [("changes", b) for b in sorted(later)]
        if not tables:
            return self.spark.createDataFrame([], ALERT_STATE_SCHEMA)
        # The batch that set a price is read off the path; the newest one counts.
        rows = self.spark.read.schema(ALERT_STATE_SCHEMA).option("recursiveFileLookup", "true").parquet(
            *[f"{self.path}/{kind}/{_BATCH}{b}" for kind, b in tables]
        )
        if len(tables) == 1:
            return rows
        batch = F.regexp_extract(F.col("_metadata.file_path"), f"{_BATCH}(-?[0-9]+)/[^/]*$", 1).cast("bigint")
        return rows.withColumn("batch", batch).groupBy("symbol").agg(F.max_by("price_usd", "batch").alias("price_usd"))

    def write(self, batch_id: int, changed: DataFrame) -> None:
        """Add the prices that a batch changed, and from time to time a new base."""
        self._store("changes", batch_id, changed)
        since = [b for b in self.batches("changes") if b > max((x for x in self.batches("base") if x <= batch_id), default=_SEED - 1)]
        if len(since) >= self.batches_per_base:
            self._store("base", batch_id, self.before(batch_id + 1))


def compare_with_state(latest: DataFrame, state: DataFrame) -> DataFrame:
    """Latest record per symbol against the state's price: previous_price, diff, pct_change, trend."""
    previous = broadcast_if_small(
        state.select("symbol", F.col("price_usd").alias("previous_price")), materialize=False
    )
    return with_change(latest.join(previous, "symbol", "left"))


class AlertBatch:
    """The ``foreachBatch`` body of the alert job."""

    def __init__(self, state: ReportedPrices, outbox_path: str, delivery: AlertDelivery):
        self.state = state
        self.outbox_path = outbox_path.rstrip("/")
        self.delivery = delivery

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous = self.state.before(batch_id)
        latest = latest_record_per_symbol(decode_topic(batch_df), ["symbol"])
        alerts = alert_texts(compare_with_state(latest, previous))
        # One folder per batch: a replayed batch overwrites its own rows; readers see batch_id.
        target = f"{self.outbox_path}/batch_id={batch_id}"
        alerts.write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target)
        if not written.isEmpty():
            self.state.write(batch_id, written.where(~F.col("price_usd").eqNullSafe(F.col("previous_price"))))
        self.delivery.run_round(batch_id, new_batch=batch_id)


def alert_delivery(
    spark: SparkSession, checkpoint: str, outbox_path: str, sender: Callable[[str], object], per_round: int = MOST_PER_ROUND
) -> AlertDelivery:
    """The delivery of an alert job, with its ledger under the job's checkpoint."""
    return AlertDelivery(spark, outbox_path, ledger_of(checkpoint), sender, per_round)


def ledger_of(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/tried_alerts"


def start_alerts(
    records: DataFrame,
    checkpoint: str,
    outbox_path: str,
    sender: Callable[[str], object],
    initial_state: DataFrame | None = None,
    processing_time: str = TRIGGER_INTERVAL,
    available_now: bool = False,
    per_round: int = MOST_PER_ROUND,
) -> StreamingQuery:
    """Start the alert job over a stream of topic records.

    The reported-price state is kept under ``checkpoint``; ``initial_state`` seeds it on first start. Each batch is also a
    round of delivery for at most ``per_round`` alerts; ``alert_delivery`` sends what still waits after the last one.
    """
    state = ReportedPrices(records.sparkSession, f"{checkpoint.rstrip('/')}/reported_prices")
    state.seed(initial_state)
    delivery = alert_delivery(records.sparkSession, checkpoint, outbox_path, sender, per_round)
    writer = records.writeStream.foreachBatch(AlertBatch(state, outbox_path, delivery)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Every alert written so far, with its ``batch_id``."""
    return spark.read.parquet(outbox_path)
