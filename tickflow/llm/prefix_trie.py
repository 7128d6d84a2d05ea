"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns, named by a chained digest. The few nodes that very many conversations
pass through form the trunk; what hangs from it is dealt in whole branches to tasks. A task gives each distinct digest a slot
by minimal perfect hashing, scatters counts into flat arrays, and adds up subtrees through an array of
parent slots, deepest nodes first. The branches' sums then enter the trunk, which is added up in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.slots import DIGEST, SlotTable
from tickflow.session import run_folder

ROOT = bytes(16)
# A node is in the trunk if more conversations than this pass it, or more than a share of all turns that keeps the trunk small.
_BRANCH_CONVERSATIONS = 10_000
_TRUNK_NODES = 1 << 16
_STEPS_PER_TASK = 200_000
_IDS_PER_PIECE = 1 << 16

_STEP = "part bigint, digest binary, parent binary, depth bigint, conv_id bigint, bytes bigint, n_convs bigint, children bigint, leaves bigint, saved bigint"
_NODE = "digest binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(conv_id, path, bytes)``: the digests of a conversation's nodes from the root on, and the size of each node's last text."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column(1):
            path, size = [ROOT], [0]
            for turn in turns.as_py() or []:
                role, text = ((turn or {}).get(k) or "" for k in ("role", "text"))
                role, text = role.encode(), text.encode()
                path.append(hashlib.blake2b(path[-1] + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest())
                size.append(len(text))
            paths.append(path)
            sizes.append(size)
        columns = [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "path", "bytes"])


def _steps(trunk: frozenset[bytes], tasks: int, inside: bool):
    """Each conversation's nodes ``inside`` the trunk, or those below it, dealt by the first of them."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                first = next((i for i, digest in enumerate(path) if digest not in trunk), len(path))
                part = 0 if inside or first == len(path) else int.from_bytes(path[first][:8], "little") % tasks
                rows += [(part, path[i], path[max(i - 1, 0)], i, conv_id, sizes[i]) for i in (range(first) if inside else range(first, len(path)))]
            part, digest, parent, depth, conv_id, size = zip(*rows) if rows else [()] * 6
            number = lambda values: pa.array(values, pa.int64())
            one, none = number([1] * len(rows)), number([0] * len(rows))
            columns = [number(part), pa.array(digest, pa.binary()), pa.array(parent, pa.binary()), number(depth), number(conv_id), number(size), one, none, none, none]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _STEP.split(", ")])

    return deal


def add_up(steps: pd.DataFrame) -> pd.DataFrame:
    """One row per distinct digest of ``steps`` with the sums over its subtree.

    ``children``, ``leaves`` and ``saved`` are what a node has below it outside of these rows.
    """
    digests = np.frombuffer(b"".join(steps["digest"]), DIGEST)
    parents = np.frombuffer(b"".join(steps["parent"]), DIGEST)
    table = SlotTable(np.unique(digests))
    slot = table.find(digests)
    count = lambda: np.zeros(len(table.digests), np.int64)
    depth, size, conv_id, above = count(), count(), np.full(len(table.digests), np.iinfo(np.int64).max), np.empty(len(table.digests), DIGEST)
    depth[slot], size[slot], above[slot] = steps["depth"], steps["bytes"], parents
    np.minimum.at(conv_id, slot, steps["conv_id"].to_numpy())
    n_convs, children, leaves, saved = count(), count(), count(), count()
    for total, column in ((n_convs, "n_convs"), (children, "children"), (leaves, "leaves"), (saved, "saved")):
        np.add.at(total, slot, steps[column].to_numpy())
    parent = np.where(depth > 0, table.find(above), -1)
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved += (n_convs - 1) * size
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    packed = lambda values: [x.tobytes() for x in values]
    parent_conv = pd.array(conv_id[parent], "Int64")
    parent_conv[parent < 0] = pd.NA
    return pd.DataFrame({
        "digest": packed(table.digests), "parent": packed(above), "depth": depth, "conv_id": conv_id, "parent_conv_id": parent_conv,
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
    })


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``(digest, conv_id)`` rows to ``(digest, first, ids)``, the decimal ids of up to a piece's number of rows joined by commas."""
    for batch in batches:
        for start in range(0, batch.num_rows, _IDS_PER_PIECE):
            rows = zip(*(c.to_pylist() for c in batch.slice(start, _IDS_PER_PIECE).columns))
            pieces = [(digest, [i for _, i in group]) for digest, group in groupby(rows, lambda r: r[0])]
            columns = [pa.array([d for d, _ in pieces], pa.binary()), pa.array([ids[0] for _, ids in pieces], pa.int64()), pa.array([",".join(map(str, ids)) for _, ids in pieces])]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "first", "ids"])


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces to ``(digest, ends_sha256)``; a node's pieces may stretch over many batches."""
    pack = lambda digest, state: pa.RecordBatch.from_arrays([pa.array([digest], pa.binary()), pa.array([state.hexdigest()])], names=["digest", "ends_sha256"])
    current, state = None, None
    for batch in batches:
        done, hexes = [], []
        for digest, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            if digest == current:
                state.update(b",")
            else:
                if state is not None:
                    done.append(current)
                    hexes.append(state.hexdigest())
                current, state = digest, hashlib.sha256()
            state.update(ids.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary()), pa.array(hexes, pa.string())], names=["digest", "ends_sha256"])
    if state is not None:
        yield pack(current, state)


def _ends(paths: DataFrame) -> DataFrame:
    """``(digest, ends_sha256)`` of nodes that are the end of a conversation: the hash of those conversations' ids in ascending order."""
    last = paths.select(F.element_at("path", -1).alias("digest"), "conv_id")
    # Ranges split the ends of one node, too, so that no task has to sort all copies of a conversation.
    pieces = last.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id").mapInArrow(_pieces, "digest binary, first bigint, ids string")
    ordered = pieces.repartition("digest").sortWithinPartitions("digest", "first").select("digest", "ids")
    return ordered.mapInArrow(_hashes, "digest binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations``, the empty sequence included.

    ``turns_col`` is an array of ``role`` and ``text``. Columns: ``conv_id``, the smallest id of a conversation that starts with the sequence;
    ``depth``, its turns; ``parent_conv_id``, the ``conv_id`` of the node one turn shorter (null for the root); ``n_convs``, the conversations that start
    with it; ``n_children``; ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, over its subtree, the bytes of
    a node's last text times all its conversations but one; ``ends_sha256``, the hash of the ids that end here.

    A null role, text or turn counts as empty, null turns as none. Rows without an id are left out; rows that share one
    count each. Without rows there is no node. One conversation must fit into a task's memory.
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "prefix_trie")
    rows = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("conv_id"), F.col(turns_col).alias("turns"))
    rows.mapInArrow(_paths, "conv_id bigint, path array<binary>, bytes array<bigint>").write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    steps = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    busy = max(_BRANCH_CONVERSATIONS, steps // _TRUNK_NODES)
    passed = paths.select(F.explode("path").alias("digest")).groupBy("digest").count().where(F.col("count") > busy)
    trunk = frozenset([ROOT, *(bytes(r.digest) for r in passed.select("digest").collect())])

    tasks = 1 + steps // _STEPS_PER_TASK
    paths.mapInArrow(_steps(trunk, tasks, inside=False), _STEP).groupBy("part").applyInPandas(add_up, _NODE).write.parquet(f"{folder}/branches")
    branches = spark.read.parquet(f"{folder}/branches")

    # The trunk has a bounded number of nodes, counted before they meet, and gets one row for each from its branches.
    walked = paths.mapInArrow(_steps(trunk, tasks, inside=True), _STEP).groupBy("part", "digest", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    hanging = branches.where(F.col("parent_conv_id").isNull()).groupBy(F.col("parent").alias("digest")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    met = walked.join(hanging, "digest", "left").na.fill(0, ["children", "leaves", "saved"])
    met.select(*[c.split()[0] for c in _STEP.split(", ")]).groupBy("part").applyInPandas(add_up, _NODE).write.parquet(f"{folder}/trunk")
    top = spark.read.parquet(f"{folder}/trunk")

    above = top.select(F.col("digest").alias("parent"), F.col("conv_id").alias("above"))
    nodes = top.union(
        branches.join(F.broadcast(above), "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*top.columns)
    )
    ended = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return nodes.join(_ends(paths), "digest", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ended
    )
