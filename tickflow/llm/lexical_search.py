"""Ranked lexical search of many queries at once, exact, with hashed max-sketches as upper bounds.

A first pass over the documents counts them, their terms and the documents that hold each query term. In the second, the impacts of a
document's terms fold into a short vector by hashed term, each place keeping the greatest. Looking the
query terms up in it gives a bound that no score of the document exceeds. Documents are scored exactly in descending order of their
bounds until the next bound is below a query's k-th best score. Every task keeps its best documents, and the best of those remain.
All arithmetic is on integers, so scores do not depend on how the documents are split.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SKETCH_PLACES = 1024
_DOCS_AT_ONCE = 256
_RESCORED_AT_ONCE = 32
# Queries whose terms travel to the tasks together; more of them take further passes.
_QUERIES_AT_ONCE = 1000
_N_DOCS, _N_TERMS = -1, -2

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def impact(count, length_norm):
    """What a term that occurs ``count`` times adds to a score, before its weight; grows with ``count``."""
    return 1_000_000_000 * count // (1000 * count + 20 * length_norm)


@dataclass
class QueryBlock:
    """Queries as runs of ``places`` (indices of ``terms``) that begin at ``starts``."""

    ids: np.ndarray
    terms: dict[bytes, int]
    places: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, queries: dict[int, set[bytes]]) -> QueryBlock:
        terms = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
        runs = [sorted(terms[t] for t in query) for query in queries.values()]
        return cls(np.array(list(queries), np.int64), terms, np.concatenate(runs).astype(np.int64), np.cumsum([0, *map(len, runs)])[:-1])


def _frequencies(block: QueryBlock):
    """``(term, documents)`` of the query terms in a task's texts, and under negative numbers its documents and terms in all."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = block.terms.keys(), Counter()
        for batch in batches:
            for text in batch.column(0):
                terms = terms_of(text.as_py())
                if terms:
                    found[_N_DOCS] += 1
                    found[_N_TERMS] += len(terms)
                    found.update(block.terms[t] for t in known & set(terms))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], names=["term", "n"])

    return count


class _Best:
    """The best documents of one query so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores > 0
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def _search(block: QueryBlock, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hashes of bytes hold within a process only, and so do the sketches.
        hashed = np.array([hash(t) % _SKETCH_PLACES for t in block.terms], np.int64)
        ends = [*block.starts[1:], len(block.places)]
        # A column for each query; its products with the sketches are whole numbers that doubles hold exactly.
        wanted = np.zeros((_SKETCH_PLACES, len(block.ids)))
        np.add.at(wanted, (hashed[block.places], np.repeat(np.arange(len(block.ids)), np.subtract(ends, block.starts))), weights[block.places])
        best = [_Best(k) for _ in block.ids]
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCS_AT_ONCE):
                rows = batch.slice(start, _DOCS_AT_ONCE)
                ids = rows.column(0).to_numpy(zero_copy_only=False)
                counts = [Counter(terms_of(text.as_py())) for text in rows.column(1)]
                norms = [50 + 50 * c.total() * n_docs // n_terms for c in counts]
                sketches = np.zeros((len(ids), _SKETCH_PLACES))
                for sketch, count, norm in zip(sketches, counts, norms):
                    places = np.fromiter(map(hash, count), np.int64, len(count)) % _SKETCH_PLACES
                    np.maximum.at(sketch, places, impact(np.fromiter(count.values(), np.int64, len(count)), norm))
                bounds = sketches @ wanted
                exact, scored = np.zeros((len(ids), len(weights)), np.int64), np.zeros(len(ids), bool)
                least = np.array([b.least for b in best])
                for query in np.flatnonzero((bounds >= least).any(axis=0)):
                    own = slice(block.starts[query], ends[query])
                    order = np.argsort(-bounds[:, query], kind="stable")
                    for at in range(0, len(order), _RESCORED_AT_ONCE):
                        near = order[at : at + _RESCORED_AT_ONCE]
                        near = near[bounds[near, query] >= best[query].least]
                        if not len(near):
                            break
                        for row in near[~scored[near]].tolist():
                            terms = counts[row].keys() & block.terms.keys()
                            held = np.fromiter((counts[row][t] for t in terms), np.int64, len(terms))
                            exact[row, [block.terms[t] for t in terms]] = impact(held, norms[row])
                        scored[near] = True
                        best[query].add(ids[near], exact[near[:, None], block.places[own]] @ weights[block.places[own]])
        columns = [np.repeat(block.ids, [len(b.ids) for b in best]), np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return search


def _query_blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """Queries in order of their ids; rows that share an id make up one query."""
    merged = queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).orderBy("item_id").toLocalIterator()
    while rows := list(islice(merged, _QUERIES_AT_ONCE)):
        if found := {r.item_id: terms for r in rows if (terms := set(terms_of(r.text)))}:
            yield QueryBlock.of(found)


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    A score sums, over a query's distinct terms, the term's weight (greater the fewer documents hold it) times an impact that saturates
    with its count and shrinks with the document's length. Only scores above 0 are ranked, equal ones by ascending ``doc_id``. Null texts have
    no terms. Queries without an id are left out; documents without one count in the statistics only. Ids are integers.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    asked = queries.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    found = []
    for block in _query_blocks(asked):
        counted = texts.select("text").mapInArrow(_frequencies(block), "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()
        frequency = dict(map(tuple, counted))
        n_docs = frequency.get(_N_DOCS, 0)
        weight = lambda held: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        weights = np.array([weight(frequency.get(i, 0)) for i in range(len(block.terms))], np.int64)
        search = _search(block, weights, n_docs, frequency.get(_N_TERMS, 1), k)
        found.append(texts.where("doc_id is not null").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint"))
    if not found:
        return texts.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
