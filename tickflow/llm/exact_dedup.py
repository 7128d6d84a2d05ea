"""Exact duplicates between an incoming batch and an immutable snapshot of earlier documents.

A snapshot keeps one row per distinct text, in buckets, and a static filter over each bucket. A batch is
first grouped on its own. The filters then screen its distinct digests: those that a filter rules out
are new, and only the others meet the snapshot's buckets, where all 32 bytes of the digest decide.
Texts are equal if they are identical without ASCII white space. Of equal texts the longest stays,
then the one with the smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.fuse_filter import build_filter, may_contain

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_KEYS_PER_BUCKET = 200_000


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, chars, digest)``: code points of the text, and SHA-256 of it without white space; null counts as empty."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            digests = [hashlib.sha256(t.encode().translate(None, _WHITE_SPACE)).digest() for t in texts]
            chars = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), chars, pa.array(digests, pa.binary())], names=["doc_id", "chars", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(convert, f"doc_id {kind}, chars bigint, digest binary")


def group_copies(rows: DataFrame) -> DataFrame:
    """``(digest, copies, best)`` per distinct text; the smallest ``best`` is the row that stays. Aggregated partially first."""
    return rows.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").alias("id"))).alias("best")
    )


class Snapshot:
    """An immutable set of distinct texts under ``path``: ``texts`` by bucket, and ``filters``, one per bucket."""

    def __init__(self, spark: SparkSession, path: str):
        self.texts = spark.read.parquet(f"{path}/texts")
        self.filters = spark.read.parquet(f"{path}/filters")
        self.buckets = self.filters.agg(F.max("buckets")).first()[0] or 1

    @classmethod
    def write(cls, groups: DataFrame, path: str) -> Snapshot:
        """Store the output of ``group_copies`` as a new snapshot."""
        spark = groups.sparkSession
        groups.write.parquet(f"{path}/texts")
        stored = spark.read.parquet(f"{path}/texts")
        buckets = max(1, -(-stored.count() // _KEYS_PER_BUCKET))

        def build(keys: pd.DataFrame) -> pd.DataFrame:
            packed = build_filter(keys["key"].to_numpy().view("<u8"))
            return pd.DataFrame({"bucket": keys["bucket"].iloc[:1], "buckets": buckets, "filter": [packed]})

        keyed = stored.select(F.xxhash64("digest").alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
        keyed.groupBy("bucket").applyInPandas(build, "bucket bigint, buckets bigint, filter binary").write.parquet(f"{path}/filters")
        return cls(spark, path)

    def screen(self, groups: DataFrame) -> DataFrame:
        """``groups`` with ``maybe``: false where the text is certainly not in the snapshot."""
        # A batch much larger than the snapshot is dealt to several tasks per filter.
        parts = max(1, -(-groups.count() // (_KEYS_PER_BUCKET * self.buckets)))
        keyed = groups.select("digest", F.xxhash64("digest").alias("key")).select(
            "digest", "key", F.pmod("key", F.lit(self.buckets)).alias("bucket"), F.pmod(F.hash("digest"), F.lit(parts)).cast("bigint").alias("part")
        )
        filters = self.filters.select("bucket", "filter", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")).alias("part"))

        def check(keys: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
            if keys.empty or stored.empty:
                return keys[["digest"]].assign(maybe=False)
            return keys[["digest"]].assign(maybe=may_contain(stored["filter"].iloc[0], keys["key"].to_numpy().view(np.uint64)))

        screened = keyed.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInPandas(check, "digest binary, maybe boolean")
        return groups.join(screened, "digest")


def resolve_copies(rows: DataFrame, snapshot_rows: DataFrame, path: str) -> DataFrame:
    """Which row of each set of equal texts stays, over a snapshot's rows and a new batch of ``text_digests``.

    ``(doc_id, keep_id, group_size, kept, digest)``, one row for each input row. Rows that repeat an id
    with the same text count as copies and stay or go together. ``path`` is a new folder for the snapshot.
    """
    snapshot = Snapshot.write(group_copies(snapshot_rows), f"{path}/snapshot")
    group_copies(rows).write.parquet(f"{path}/batch")
    incoming = snapshot.screen(rows.sparkSession.read.parquet(f"{path}/batch"))
    columns = ["digest", "copies", "best"]
    # A false positive of a filter meets no equal digest here and stays a group of its own.
    met = snapshot.texts.select(columns).union(incoming.where("maybe").select(columns))
    settled = met.groupBy("digest").agg(F.sum("copies").alias("copies"), F.min("best").alias("best"))
    # Stored first, so that Spark can split a join partition in which one text holds most rows.
    settled.union(incoming.where("not maybe").select(columns)).write.parquet(f"{path}/groups")
    groups = rows.sparkSession.read.parquet(f"{path}/groups")
    return snapshot_rows.union(rows).join(groups, "digest").select(
        "doc_id", F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("best.id")).alias("kept"), "digest"
    )


def exact_duplicates(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``resolve_copies`` over one table: ids grow with arrival, so the lower half is the snapshot and the upper half the batch."""
    text_digests(docs, id_col, text_col).write.parquet(f"{path}/rows")
    rows = docs.sparkSession.read.parquet(f"{path}/rows")
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    earlier = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return resolve_copies(rows.where(~earlier), rows.where(earlier), path)
