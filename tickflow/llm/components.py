"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import run_folder


def _hook(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them, the node included.

    ``upward`` moves the neighbours above the node (large-star); otherwise those below it, and itself
    (small-star). Minima are aggregated partially, so a hub costs one row per task on the wire.
    """
    around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    least = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = around.join(least, around["a"] == least["node"])
    if upward:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links between integer nodes to ``(node, component)``, for nodes with a link only.

    ``component`` is the smallest node reachable. Large-star and small-star steps alternate until the
    links form stars; each pass writes its links to the shared checkpoint folder.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    current = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    before, step = None, 0
    while True:
        path = f"{folder}/{step}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38)))")).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", F.col("b").alias("component")).distinct()
            )
        before, step = state, step + 1
        current = _hook(_hook(current, upward=True), upward=False)
