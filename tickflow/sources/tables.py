"""Parquet tables: the named input tables of a data folder, and the silver zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.sources.fs import is_folder


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_named(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream that starts with the files it has now."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source watches folders; a table that is a single file is picked out of its folder.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace the whole silver table at ``path``."""
    silver.write.mode("overwrite").parquet(path)


def replace_candles(candles: DataFrame, path: str) -> DataFrame:
    """Replace the candle table at ``path``, one folder per width; returns it read back."""
    candles.write.mode("overwrite").partitionBy("width").parquet(path)
    return candles.sparkSession.read.schema(candles.schema).parquet(path).select(*candles.columns)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
