"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns what the next one reads: documents with something to
read, one of each set of equal texts, one of each group of near-duplicates, personal data replaced by
its kind, and the packed sequences. ``run`` writes every stage as Parquet under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.exact_dedup import exact_duplicates
from tickflow.llm.models import UNKNOWN_LANGUAGE, language_model, predict_language
from tickflow.llm.names import free_name
from tickflow.llm.packing import pack_documents
from tickflow.llm.personal_data import redact
from tickflow.llm.simhash import near_duplicates
from tickflow.session import run_folder
from tickflow.sources.tables import read_named


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with an integer of each row's own that grows with doc_id, and that column's name. Rows equal in id and text become one."""
    key = free_name(docs, "row_key")
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    rows = docs.dropDuplicates(["doc_id", "text"]).orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    # Stored, since computing the rows again could number them differently.
    path = run_folder(spark, "row_keys")
    rows.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def _without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    # The keys are the narrow side: hashing them spares sorting the texts.
    return rows.join(dropped.hint("shuffle_hash"), key, "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, as there is nothing to read in them, and name the language of those that lack one.

    A document stays without a language if there is none to learn from.
    """
    labelled = "lang" in docs.columns
    names = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    found = predict_language(docs, language_model(docs) if labelled else None, tuple(docs.columns), names)
    language = F.col(names[0])
    if labelled:
        found = found.withColumn("lang", F.coalesce("lang", F.when(language != UNKNOWN_LANGUAGE, language)))
    return found.where((language != UNKNOWN_LANGUAGE) | F.col("text").rlike(r"\p{L}")).select(docs.columns)


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the longest of equal texts, also where different texts share an id or have none."""
    rows, key = _keyed(spark, docs)
    found = exact_duplicates(rows, run_folder(spark, "exact_dedup"), id_col=key)
    return _without(rows, found.where("not kept").select(F.col("doc_id").alias(key)), key).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, also where documents share an id or have none."""
    rows, key = _keyed(spark, docs)
    found = near_duplicates(rows, id_col=key)
    return _without(rows, found.where(F.col(key) != F.col("component_id")).select(key), key).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace e-mail addresses, numbers and the like by their kind, and count characters anew."""
    hidden = redact(docs)
    return hidden.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_equal),
    ("near_dedup", drop_similar),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    out = run_folder(spark, "corpus_pipeline")
    docs = read_named(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
