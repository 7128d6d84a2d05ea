"""Near-duplicates, conversation prefixes and lexical search against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickflow.llm import lexical_search, minhash_dedup, prefix_trie
from tickflow.llm.slots import DIGEST, SlotTable
from tickflow.llm.superminhash import signatures

ODD = [None, "", " \n\t", "a", "A", "Ünï çödé 😀", "same text here", "same  TEXT\nhere", "x" * 30_000, "ab " * 9000, "ab " * 9000]


def shingle_set(text, words):
    parts = (text or "").encode().lower().split()
    return {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


def linked(sets, percent=80):
    """For each set the smallest index reachable over similar pairs, by comparing all of them."""
    similar = [[b for b, t in enumerate(sets) if s and t and 100 * len(s & t) >= percent * len(s | t)] for s in sets]
    group = list(range(len(sets)))
    while (new := [min([group[i], *(group[j] for j in near)]) for i, near in enumerate(similar)]) != group:
        group = new
    return group


def edited_family(rng, size, words, edits):
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    family = []
    for _ in range(size):
        copy = list(base)
        for at in rng.sample(range(words), rng.randrange(edits)):
            copy[at] = f"e{rng.randrange(10**6)}"
        family.append(" ".join(copy))
    return family


@pytest.mark.parametrize("words", [2, 5])
@pytest.mark.parametrize("shingles_per_task", [minhash_dedup._SHINGLES_PER_TASK, 2000])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, words, shingles_per_task):
    monkeypatch.setattr(minhash_dedup, "_SHINGLES_PER_TASK", shingles_per_task)
    rng = random.Random(words)
    texts = ODD + edited_family(rng, 60, 80, 9) + edited_family(rng, 20, 12, 3) + edited_family(rng, 5, 400, 60)
    sets = [shingle_set(t, words) for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, bands string")
    rows = minhash_dedup.near_duplicates(docs, words).collect()
    group = linked(sets)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert len(set(group)) < len(texts) - 20


def test_near_duplicates_of_no_rows_and_of_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "one text"), (3, "one text"), (3, "one text"), (None, "alone"), (7, None)], "doc_id bigint, text string")
    found = sorted(map(str, map(tuple, minhash_dedup.near_duplicates(docs, 2).collect())))
    assert found == ["(3, 1, 3, True)", "(3, 1, 3, True)", "(7, 0, 7, True)", "(None, 1, 3, False)", "(None, 1, None, True)"]
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 30, 1000])
def test_signatures_estimate_similarity(size):
    rng = np.random.default_rng(size)
    agree = []
    for _ in range(200):
        codes = rng.integers(0, 2**64, 2 * size, dtype=np.uint64)
        shared = -(-4 * size // 5)
        a, b = signatures([codes[:size], np.concatenate([codes[:shared], codes[size : 2 * size - shared]])])
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - shared / (2 * size - shared)) < 0.01
    assert np.std(agree) < (0.25 / 128) ** 0.5


def test_slots_are_distinct_and_unknown_digests_have_none():
    for n in (0, 1, 5, 5000):
        digests = np.frombuffer(np.random.default_rng(n).bytes(32 * n), DIGEST)
        known = SlotTable(digests[:n])
        assert sorted(known.find(digests[:n])) == list(range(n)) and (known.find(digests[n:]) == -1).all()


def trie(conversations):
    """The nodes of ``(conv_id, turns)`` rows, each computed on its own."""
    named = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in conversations]
    nodes = {turns[:d] for _, turns in named for d in range(len(turns) + 1)}
    through = {n: [(c, t) for c, t in named if t[: len(n)] == n] for n in nodes}
    inner = {n[:-1] for n in nodes if n}
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        ends = ",".join(str(c) for c, t in sorted(through[n]) if t == n)
        yield (
            min(c for c, _ in through[n]), len(n), min(c for c, _ in through[n[:-1]]) if n else None, len(through[n]),
            sum(len(m) == len(n) + 1 for m in below), sum(m not in inner for m in below),
            sum((len(through[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("busy", [prefix_trie._BRANCH_CONVERSATIONS, 2])
@pytest.mark.parametrize("ids_per_piece", [prefix_trie._IDS_PER_PIECE, 3])
def test_prefix_trie_matches_nodes_computed_alone(spark, monkeypatch, busy, ids_per_piece):
    monkeypatch.setattr(prefix_trie, "_BRANCH_CONVERSATIONS", busy)
    monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", ids_per_piece)
    monkeypatch.setattr(prefix_trie, "_STEPS_PER_TASK", 50)
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "é", "", None]))
    rows = [(i * 7, [turn() for _ in range(rng.randrange(5))]) for i in range(150)]
    rows += [(2000 + i, [("user", "hi")] * 3) for i in range(20)] + [(5000, None), (5001, [("user", "x" * 9000)] * 60)]
    table = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>").withColumn("path", prefix_trie.F.lit(1))
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, prefix_trie.prefix_trie(table).collect()), key=key) == sorted(trie(rows), key=key)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def ranked(texts, queries, k):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = {i: Counter(terms(t)) for i, t in texts}
    n, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    for item, query in queries:
        scores = Counter()
        for term in set(terms(query)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
            for i, c in counts.items():
                scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * (50 + 50 * c.total() * n // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


@pytest.mark.parametrize("queries_at_once", [1000, 3])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(lexical_search, "_QUERIES_AT_ONCE", queries_at_once)
    rng = random.Random(2)
    words = [f"W{i}" for i in range(60)] + ["Élan", "naïve-ish", "don't"]
    text = lambda longest: rng.choice([" ", ", "]).join(rng.choices(words, weights=[1 / (i + 1) for i in range(63)], k=rng.randrange(longest)))
    texts = [*enumerate(ODD), *((100 + i, text(60)) for i in range(500)), *((700 + i, "w1 w2 w50") for i in range(30))]
    queries = [(i, text(12)) for i in range(8)] + [(20, None), (21, "w1 W1 w50"), (22, "nowhere")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3).selectExpr("*", "1 AS score")
    asked = spark.createDataFrame([*queries, (None, "w1")], "item_id bigint, text string")
    assert sorted(map(tuple, lexical_search.top_documents(docs, asked, 10).collect())) == sorted(ranked(texts, queries, 10))
    assert lexical_search.top_documents(docs.limit(0), asked).count() == 0 == lexical_search.top_documents(docs, asked.limit(0)).count()
