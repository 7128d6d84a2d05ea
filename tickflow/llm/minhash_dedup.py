"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with the same set of shingles are one class from the start, so copies never form pairs. A SuperMinHash
signature of each class is cut into bands; classes that agree on a band share a bucket and may be similar. With 32
bands of 4 registers a pair at similarity 0.8 shares no bucket once in 20 million cases. Every bucket is filed under its smallest
id, which brings the many buckets of one family of near-copies together once. Tasks then compare whole sets, so a
link is exact, and leave out pairs that are connected already. Groups too large for a task are cut into blocks, each
pair of which is a task of its own. Links are joined to components over tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.superminhash import Shingler, _mix, signatures
from tickflow.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS, BAND_REGISTERS = 32, 4
# Shingles that a task holds at a time on average.
_SHINGLES_PER_TASK = 1 << 20
_ROWS_AT_ONCE = 256


def _band_codes(sets: list[np.ndarray]) -> np.ndarray:
    """For each set one 64-bit code a band, different in every band."""
    registers = signatures(sets, BANDS * BAND_REGISTERS).reshape(len(sets), BANDS, BAND_REGISTERS)
    codes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
    for place in range(BAND_REGISTERS):
        codes = _mix(codes + registers[:, :, place])
    return codes.view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``(id, n_shingles, set_key, bands)`` of ``(id, text)`` rows; texts without words have no key."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                sets = [shingles(text.as_py()) for text in rows.column(1)]
                keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, _band_codes(sets).ravel())
                columns = [rows.column(0), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), bands]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(convert, "id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(id, codes)``: the distinct shingle hashes of each text, packed as 64-bit integers."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                packed = pa.array([shingles(text.as_py()).tobytes() for text in rows.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), packed], names=["id", "codes"])

    return docs.mapInArrow(convert, "id bigint, codes binary")


def similar_sets(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT) -> Iterator[tuple[int, int]]:
    """Links that connect what pairs of ``sets`` with at least ``percent`` similarity connect.

    Each set in turn meets those that no link has reached yet. A shingle that only one set holds counts for
    its size alone, and a set that shares too few with any other is left out at once.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[code] > 1
    code, owner = code[shared], owner[shared]
    common = np.bincount(owner, minlength=len(sets))
    able = (100 * common >= percent * sizes) & (sizes > 0)
    code, owner = code[able[owner]], owner[able[owner]]
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    own = [code[a:b] for a, b in zip(starts[:-1], starts[1:])]
    left = np.flatnonzero(able)
    marked = np.zeros(len(values), bool)
    pending: list[int] = []
    stale = 0
    while len(left):
        if not pending:
            pending, left, stale = [int(left[0])], left[1:], stale + 1
            if not len(left):
                return
        at = pending.pop()
        # The codes of sets that were reached meanwhile are dropped now and then.
        if stale:
            waits = np.zeros(len(sets), bool)
            waits[left] = True
            keep = waits[owner]
            code, owner, stale = code[keep], owner[keep], 0
        marked[own[at]] = True
        overlap = np.bincount(owner[marked[code]], minlength=len(sets))[left]
        marked[own[at]] = False
        near = 100 * overlap >= percent * (sizes[at] + sizes[left] - overlap)
        if near.any():
            found, left, stale = left[near].tolist(), left[~near], 1
            pending += found
            yield from ((at, other) for other in found)


def _links(percent: int):
    def link(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["leader", "low", "high"], kind="stable")
        keys = part[["leader", "low", "high"]].to_numpy()
        edges = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
        ids, packed = part["id"].to_numpy(), part["codes"].to_numpy()
        found = []
        for first, last in zip(edges[:-1], edges[1:]):
            sets = [np.frombuffer(x, np.uint64) for x in packed[first:last]]
            found += [(ids[first + a], ids[first + b]) for a, b in similar_sets(sets, percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return link


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for each row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent`` % of their union;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the row that has it. A-Z count as
    a-z, ASCII white space separates words, and a text with fewer words is one shingle. Null, empty and blank texts are linked with
    nothing. Ids are integers; rows that share one are one document to the links, and rows without one get the component of their equals.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "minhash")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    _sketches(texts, words).write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    classes = marked.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    classes.where(F.col("id").isNotNull()).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    filed = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = filed.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    filed.join(buckets, "bucket").select("leader", "id", "n_shingles").distinct().write.parquet(f"{folder}/groups")
    members = spark.read.parquet(f"{folder}/groups")

    # The ids are the narrow side: hashing them spares sorting the texts. Repeated rows lie together after the join.
    asked = members.select("id").distinct().hint("shuffle_hash")
    _shingle_sets(texts.join(asked, "id", "left_semi").distinct(), words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    weights = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / _SHINGLES_PER_TASK).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = members.join(weights, "leader").select("leader", "id", "n_shingles", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("leader", "id", "n_shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tasks = 1 + (dealt.agg(F.sum("n_shingles")).first()[0] or 0) // _SHINGLES_PER_TASK
    part = F.pmod(F.xxhash64("leader", "low", "high"), F.lit(tasks))
    links = dealt.withColumn("part", part).join(sets, "id").groupBy("part").applyInPandas(_links(percent), "a bigint, b bigint")

    components = connected_components(links)
    merged = classes.join(components, classes["id"] == components["node"], "left").select(
        "set_key", F.coalesce("component", "id").alias("component")
    )
    merged.write.parquet(f"{folder}/components")
    found = marked.drop("bands").join(spark.read.parquet(f"{folder}/components"), "set_key", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
