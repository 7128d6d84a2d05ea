"""Text classifiers on tables: fit one on a bounded sample of labelled rows, apply it to every row.

A sample is the labelled rows whose ids have the smallest hashes, so it is the same on every run. Its size
is a parameter; only ids and labels are compared to choose it, and only its texts reach the driver.
Scores depend on the text alone. With no labelled row at all, scores are 0.5 and languages ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.language import ByteNetwork, fit_language
from tickflow.llm.names import free_name
from tickflow.llm.quality import QualityModel, fit_quality
from tickflow.llm.toxicity import ToxicityModel, fit_toxicity

SAMPLE_ROWS = 4500
# Characters that the sample of a model may hold in all. Beyond that its longest texts give evenly spread pieces.
SAMPLE_CHARS = 24_000_000
_PIECE_CHARS = 500
UNKNOWN_LANGUAGE = "und"
_ROWS_AT_ONCE = 128
_LETTER = regex.compile(r"\p{L}")


def _spread(text: Column, chars: Column) -> Column:
    """``text`` if it has at most ``chars`` characters, else pieces of it from start to end that have about as many."""
    pieces = F.greatest(F.lit(2), F.floor(chars / _PIECE_CHARS)).cast("int")
    # The first piece starts the text and the last one ends it.
    start = lambda i: F.floor(i * (F.length(text) - _PIECE_CHARS) / (pieces - 1)).cast("int") + 1
    taken = F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.substring(text, start(i), F.lit(_PIECE_CHARS)))
    return F.when(F.length(text) <= F.greatest(chars, F.lit(2 * _PIECE_CHARS)), text).otherwise(F.array_join(taken, "\n"))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS
) -> tuple[list[str], list]:
    """Texts and labels of at most ``rows`` rows of ``labels`` (doc_id, ``label``) with a label, joined to ``docs``.

    Texts are whole while the sample has at most ``chars`` characters. In a larger one every text may keep the same number of
    characters, at least ``chars`` / ``rows``, and those that are longer give pieces spread over all of their length.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").alias("_text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").limit(rows)
    sizes = sorted(r[0] for r in sample.select(F.length("_text")).collect())
    found = sample.select("doc_id", _spread(F.col("_text"), F.lit(_fair_share(sizes, chars))).alias("_text"), "_label").collect()
    found.sort(key=lambda r: (r.doc_id * 2654435761 % 2**32, r._text) if isinstance(r.doc_id, int) else (0, r._text))
    return [r._text for r in found], [r._label for r in found]


def _fair_share(sizes: list[int], total: int) -> int:
    """The greatest size to which all of the ascending ``sizes`` must be cut to add up to ``total`` at most."""
    for at, size in enumerate(sizes):
        if size * (len(sizes) - at) > total:
            return total // (len(sizes) - at)
        total -= size
    return max(sizes, default=0)


def _scored(docs: DataFrame, keep: list[str], fields: list[T.StructField], score: Callable[[list], list[pa.Array]]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the arrays that ``score`` gives for lists of texts."""
    names = [f.name for f in fields]
    keep = [c for c in keep if c not in names]

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], *score(rows.column(0).to_pylist())], names=[*keep, *names])

    schema = T.StructType([*(docs.schema[c] for c in keep), *fields])
    return docs.select(F.col("text").alias(free_name(docs, "_scored_text")), *keep).mapInArrow(convert, schema)


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    return fit_quality(*labelled_texts(docs, labels, "quality", rows))


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``quality_score``: the probability that a text is good. Null counts as empty."""
    field = T.StructField("quality_score", T.DoubleType())
    return _scored(docs, list(keep), [field], lambda texts: [pa.array(map(model.score, texts), pa.float64())])


def toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """One third of the sample is toxic at most, so that rare toxic texts count."""
    toxic = labelled_texts(docs, labels.where("toxic = 1"), "toxic", rows // 3)
    clean = labelled_texts(docs, labels.where("toxic = 0"), "toxic", rows - rows // 3)
    return fit_toxicity(toxic[0] + clean[0], toxic[1] + clean[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``toxicity_score``: the probability that a text is toxic. Null counts as empty."""
    field = T.StructField("toxicity_score", T.DoubleType())
    return _scored(docs, list(keep), [field], lambda texts: [pa.array(model.scores(texts), pa.float64())])


def language_model(docs: DataFrame, rows: int = SAMPLE_ROWS) -> ByteNetwork | None:
    """Learn from the ``lang`` of ``docs``."""
    texts, labels = labelled_texts(docs, docs, "lang", rows)
    return fit_language(texts, labels) if texts else None


def predict_language(
    docs: DataFrame, model: ByteNetwork | None, keep: tuple[str, ...] = ("doc_id",), names: tuple[str, str] = ("lang_pred", "lang_score")
) -> DataFrame:
    """``keep``, the language and its score under ``names``; texts that are null or have no letter are ``und`` with score 0."""

    def predict(texts: list[str | None]) -> list[pa.Array]:
        if model is None:
            return [pa.array([UNKNOWN_LANGUAGE] * len(texts)), pa.array([0.0] * len(texts))]
        languages, scores = model.predict(texts)
        written = [bool(t) and _LETTER.search(t) is not None for t in texts]
        return [
            pa.array([x if ok else UNKNOWN_LANGUAGE for x, ok in zip(languages, written)], pa.string()),
            pa.array([float(x) if ok else 0.0 for x, ok in zip(scores, written)], pa.float64()),
        ]

    fields = [T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())]
    return _scored(docs, list(keep), fields, predict)
