"""Delivery of alerts from the outbox: every alert is tried once, however slow the webhook is.

The ledger is a table of tries. A round takes the alerts of the outbox that have no entry in it, oldest first, tries as many as
time allows, and records them; what it leaves over, later rounds try. Outbox and ledger are both
stored by ``batch_id``, and a round reads only the batches that still have alerts waiting. A restart
finds those by comparing the two tables. Tries are recorded when their round ends: if it is cut short by a crash,
its messages are tried again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.fs import exists, list_names
from tickflow.sources.webhook import BATCH_SECONDS, try_messages

# More than a round can try; keeps a long backlog from being loaded at once.
MOST_PER_ROUND = 50_000
_TASKS = 8
_LEDGER = "symbol string, sent_round bigint, status int, batch_id bigint"


class AlertDelivery:
    """Sends the alerts of ``outbox_path`` in rounds of at most ``per_round`` messages and ``seconds``."""

    def __init__(
        self,
        spark: SparkSession,
        outbox_path: str,
        ledger_path: str,
        sender: Callable[[str], object],
        per_round: int = MOST_PER_ROUND,
        seconds: float = BATCH_SECONDS,
    ):
        self.spark, self.sender, self.per_round, self.seconds = spark, sender, per_round, seconds
        self.outbox_path, self.ledger_path = outbox_path.rstrip("/"), ledger_path.rstrip("/")
        self._open: set[int] | None = None

    def _batches(self, path: str, batches: set[int], schema: str) -> DataFrame:
        folders = [f"{path}/batch_id={b}" for b in sorted(batches) if exists(self.spark, f"{path}/batch_id={b}")]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(*folders)

    def waiting(self, batches: set[int]) -> DataFrame:
        """``(batch_id, symbol, payload)`` of the alerts in ``batches`` that no round has tried."""
        tried = self._batches(self.ledger_path, batches, _LEDGER)
        alerts = self._batches(self.outbox_path, batches, "symbol string, payload string, batch_id bigint")
        return alerts.select("batch_id", "symbol", "payload").join(tried, ["batch_id", "symbol"], "left_anti")

    def run_round(self, round_id: int, new_batch: int | None = None) -> bool:
        """Try the alerts that have waited longest; true if some still wait afterwards."""
        if self._open is None:
            written = {int(n[len("batch_id="):]) for n in list_names(self.spark, self.outbox_path) if n.startswith("batch_id=")}
            self._open = self._still_open(written)
        if new_batch is not None:
            self._open.add(new_batch)
        if self._open:
            chosen = self.waiting(self._open).orderBy("batch_id", "symbol").limit(self.per_round)
            tried = try_messages(chosen.repartition(_TASKS) if self.per_round > _TASKS else chosen, self.sender, seconds=self.seconds)
            entries = tried.select("symbol", F.lit(round_id).cast("bigint").alias("sent_round"), "status", "batch_id")
            entries.write.mode("append").partitionBy("batch_id").parquet(self.ledger_path)
            self._open = self._still_open(self._open)
        return bool(self._open)

    def _still_open(self, batches: set[int]) -> set[int]:
        return {r.batch_id for r in self.waiting(batches).select("batch_id").distinct().collect()}

    def run_until_empty(self, first_round: int) -> int:
        """Run rounds, numbered from ``first_round``, until nothing waits; returns the number after the last."""
        while self.run_round(first_round):
            first_round += 1
        return first_round + 1


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Every try so far: ``symbol, sent_round, status, batch_id``; the status is null where no answer came."""
    return spark.read.schema(_LEDGER).parquet(ledger_path)
