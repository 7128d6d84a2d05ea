"""The corpus queries over a data folder: each applies one operator to a whole table.

Every function takes ``(spark, folder)``, where ``folder`` holds ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bpe import encode_and_decode
from tickflow.llm.exact_dedup import exact_duplicates
from tickflow.llm.lexical_search import top_documents
from tickflow.llm.minhash_dedup import near_duplicates as similar_by_shingles
from tickflow.llm.models import language_model, predict_language, quality_model, score_quality, score_toxicity, toxicity_model
from tickflow.llm.packing import pack_documents
from tickflow.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from tickflow.llm.personal_data import find_personal_data
from tickflow.llm.secrets import BASE_KINDS as SECRET_KINDS
from tickflow.llm.secrets import BlobLedger
from tickflow.llm.simhash import near_duplicates
from tickflow.llm.spans import count_kind, joined_spans, of_kinds
from tickflow.llm.vector_search import top_k_neighbours
from tickflow.session import run_folder
from tickflow.sources.tables import read_named


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to."""
    coded = encode_and_decode(read_named(spark, folder, "documents"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces that fill training sequences of 2048 tokens."""
    return pack_documents(read_named(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        "doc_id",
        *[count_kind(F.col(spans), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(joined_spans(of_kinds(F.col(spans), kinds)), 256).alias("base_sha256"),
        joined_spans(F.col(spans)).alias("spans"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    return _span_report(find_personal_data(read_named(spark, folder, "documents")), "personal_data", PERSONAL_KINDS)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets in every document, scanned through a ledger that starts empty."""
    ledger = BlobLedger(spark, run_folder(spark, "secret_ledger"))
    return _span_report(ledger.scan(read_named(spark, folder, "documents")), "secrets", SECRET_KINDS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    return near_duplicates(read_named(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest id among the documents that share at least 80 % of their pairs of neighbouring words, directly or over others."""
    return similar_by_shingles(read_named(spark, folder, "documents"), words=2)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return top_documents(read_named(spark, folder, "documents"), read_named(spark, folder, "benchmark"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with an equal text."""
    found = exact_duplicates(read_named(spark, folder, "documents"), run_folder(spark, "exact_dedup"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return top_k_neighbours(read_named(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def _part(divisor: int) -> Column:
    """A repeatable split of the documents: the checksum of the id's text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of two thirds of them."""
    docs, held_out = read_named(spark, folder, "documents"), _part(3) == 1
    model = quality_model(docs, read_named(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of two thirds of them."""
    docs, held_out = read_named(spark, folder, "documents"), _part(3) == 1
    model = toxicity_model(docs, read_named(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity_score").alias("score"), (F.col("toxicity_score") >= 0.7).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = read_named(spark, folder, "documents"), _part(4) == 2
    found = predict_language(docs, language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
