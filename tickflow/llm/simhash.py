"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Equal fingerprints are one class from the start, so copies never form pairs. Classes are linked
through a hierarchical index in Gray order. Its upper nodes are shared masked bit patterns: with the
fingerprint cut into ``distance + 4`` bands, two fingerprints within ``distance`` bits agree on four
of them, so each fingerprint is filed under every choice of four bands. Spark spreads these nodes
over tasks. Within a task fingerprints are sorted by Gray rank, which puts like patterns side by
side; a tree over that order keeps for each group the bits all its members share, and two groups are
dropped together once the differences in their shared bits exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.session import run_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SHARED_BANDS = 4
# Fingerprints a task links at a time on average, and group pairs it compares at once.
_ROWS_PER_GROUP = 40_000
_PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased and words are what ASCII white space separates. Each shingle, repeats
    included, votes with its XXH64; a bit is set if over half the shingles have it.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(parts) - words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(words, len(parts)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(convert, f"`{id_col}` {kind}, fingerprint bigint")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, distance: int, node: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct ``codes`` within ``distance`` bits of each other that agree on the bits of ``node``."""
    order = np.argsort(_gray_rank(codes), kind="stable")
    # levels[0] are the codes; above, each group of two has the bits its members share and their values.
    levels = [(codes[order], np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        bits, shared = levels[-1]
        if len(bits) % 2:
            bits, shared = np.append(bits, bits[-1]), np.append(shared, shared[-1])
        same = shared[::2] & shared[1::2] & ~(bits[::2] ^ bits[1::2])
        levels.append((bits[::2] & same, same))
    fixed = np.uint64(node)
    pending = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while pending:
        level, left, right = pending.pop()
        if len(left) > _PAIRS_AT_ONCE:
            half = len(left) // 2
            pending += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        bits, shared = levels[level]
        differ = (bits[left] ^ bits[right]) & shared[left] & shared[right]
        keep = (np.bitwise_count(differ) <= distance) & ((differ & fixed) == 0)
        left, right = left[keep], right[keep]
        if not level:
            found = left != right
            yield order[left[found]], order[right[found]]
        elif len(left):
            below = len(levels[level - 1][0])
            a = np.concatenate([2 * left, 2 * left, 2 * left + 1, 2 * left + 1])
            b = np.concatenate([2 * right, 2 * right + 1, 2 * right, 2 * right + 1])
            inside = (a <= b) & (b < below)
            pending.append((level - 1, a[inside], b[inside]))


def _forest(ids: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each row the index of a row in its component with the smallest id, by hooking and pointer jumping."""
    rank = np.empty(len(ids), np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    root = np.arange(len(ids))
    for a, b in pairs:
        a, b = rank[a], rank[b]
        while len(a):
            x, y = root[a], root[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    by_rank = np.argsort(rank, kind="stable")
    return by_rank[root[rank]]


def _links(distance: int, masks: list[int]):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        codes, ids = group["fingerprint"].to_numpy().view("<u8"), group["id"].to_numpy()
        root = ids[_forest(ids, close_pairs(codes, distance, masks[group["mask"].iloc[0]]))]
        return pd.DataFrame({"a": ids, "b": root})[ids != root]

    return link


def near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most ``distance``
    bits. Null, empty and blank texts have fingerprint 0, which links like any other. Ids are integers.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    fingerprints(docs, words, id_col, text_col).write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    marked.groupBy("fingerprint").agg(F.min(id_col).alias("id")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    edges = np.linspace(0, 64, distance + _SHARED_BANDS + 1).astype(int)
    bands = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:])]
    masks = [sum(chosen) for chosen in combinations(bands, _SHARED_BANDS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    groups = max(1, -(-classes.count() // _ROWS_PER_GROUP))
    nodes = F.array(*[
        F.struct(F.lit(i).alias("mask"), F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m))), F.lit(groups)).alias("part"))
        for i, m in enumerate(signed)
    ])
    filed = classes.where(F.col("id").isNotNull()).select("fingerprint", "id", F.explode(nodes).alias("node"))
    links = filed.select("fingerprint", "id", "node.mask", "node.part").groupBy("mask", "part").applyInPandas(
        _links(distance, masks), "a bigint, b bigint"
    )
    components = connected_components(links)
    merged = classes.join(components, classes["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(merged, "fingerprint").select(id_col, "fingerprint", "component_id")
