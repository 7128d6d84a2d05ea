"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size, and so are queries; every pair of blocks is one group.
Within a group each dimension has a list of the block's vectors in sorted order. A search reads all
lists in step from the end that favours the query, scores the vectors it meets, and stops once no
unseen vector can reach the k-th best score: none can exceed the sum of the values last read. The best
of all blocks are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
_BLOCK_VECTORS = 16_384
_BLOCK_QUERIES = 2_048
_FIRST_DEPTH = 32


def threshold_top_k(
    vectors: np.ndarray, ids: np.ndarray, orders: np.ndarray, query: np.ndarray, k: int, repeated: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ids of ``vectors`` and their best scores, ties to smaller ids. ``orders[:, d]`` sorts dimension d upward.

    ``repeated`` tells whether ``ids`` may hold an id more than once.
    """
    n = len(vectors)
    used = np.flatnonzero(query)
    up = query[used] > 0
    seen = np.zeros(n, bool)
    best_ids, best = np.empty(0, ids.dtype), np.empty(0, vectors.dtype)
    depth, step = 0, max(_FIRST_DEPTH, k)
    while depth < n:
        upto = min(n, depth + step)
        if len(used):
            rows = np.concatenate([orders[n - upto : n - depth, used[up]].ravel(), orders[depth:upto, used[~up]].ravel()])
            last = np.where(up, orders[n - upto, used], orders[upto - 1, used])
            bound = vectors[last, used] @ query[used]
        else:
            rows, upto, bound = np.arange(n), n, 0
        fresh = np.zeros(n, bool)
        fresh[rows] = True
        fresh &= ~seen
        seen |= fresh
        new = np.flatnonzero(fresh)
        best_ids, best = np.concatenate([best_ids, ids[new]]), np.concatenate([best, vectors[new] @ query])
        if repeated:
            down = np.argsort(-best, kind="stable")
            first = down[np.unique(best_ids[down], return_index=True)[1]]
            best_ids, best = best_ids[first], best[first]
        if len(best) > k:
            near = best >= np.partition(best, len(best) - k)[len(best) - k]
            best_ids, best = best_ids[near], best[near]
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
        # An unseen vector that only ties could still have the smaller id.
        if len(best) == k and best[-1] > bound:
            break
        depth, step = upto, 2 * step
    return best_ids, best


def _search(k: int):
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(block):
            width = max(queries["v"].map(len).max(), block["v"].map(len).max())
            as_matrix = lambda rows: np.stack([np.pad(v, (0, width - len(v))) for v in rows])
            vectors, ids, wanted = as_matrix(block["v"]), block["id"].to_numpy(), as_matrix(queries["v"])
            # Doubles are exact below 2 ** 53 and much faster to multiply.
            if width * float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) < 2**53:
                vectors, wanted = vectors.astype(float), wanted.astype(float)
            orders = np.argsort(vectors, axis=0, kind="stable")
            repeated = len(np.unique(ids)) < len(ids)
            for query_id, query in zip(queries["id"], wanted):
                # One more than k, as the query's own vector may be among them.
                near, scores = threshold_top_k(vectors, ids, orders, query, k + 1, repeated)
                other = near != query_id
                found["query_id"] += [query_id] * int(other.sum())
                found["vec_id"] += near[other].tolist()
                found["score"] += scores[other].astype(np.int64).tolist()
        return pd.DataFrame(found).astype("int64")

    return search


def top_k_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` other vectors with the highest inner product for each query row.

    Components count as whole multiples of 1/1024, rounded down, so scores are exact integers; they must
    fit a 64-bit integer. Vectors that are null or empty, or hold null, NaN or infinite components, or have no id, take no part; a
    shorter vector counts as padded with zeros. Ids are integers; different vectors under one id are all searched and all ask, and the
    best score of each pair of ids counts.
    """
    v = F.col(vector_col)
    finite = v.isNotNull() & F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    scaled = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    named = F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(v) > 0)
    rows = vectors.where(named).select(
        F.col(id_col).cast("bigint").alias("id"), scaled.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    usable = rows.groupBy("id", "v").agg(F.max("asks").alias("asks"))
    total, asked = usable.select("id", "asks").agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-total // _BLOCK_VECTORS)), max(1, -(-asked // _BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    candidates = usable.select("id", "v", deal(blocks).alias("block"), every(query_blocks).alias("asking"))
    queries = usable.where("asks").select("id", "v", deal(query_blocks).alias("asking"), every(blocks).alias("block"))
    found = (
        queries.groupBy("block", "asking")
        .cogroup(candidates.groupBy("block", "asking"))
        .applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
