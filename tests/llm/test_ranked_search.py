"""Ranked search against scores computed document by document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ordwise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_search(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    found = []
    for item, text in queries:
        scored = []
        for doc_id, c, n in counts:
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_terms, window, at_once", [(5_000_000, 2048, 2000), (3000, 16, 3)])
def test_best_documents_equal_all_scores(spark, monkeypatch, shard_terms, window, at_once):
    monkeypatch.setattr(ranked_search, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(ranked_search, "WINDOW", window)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "BROADCAST_TERMS", at_once * 5)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeÉ字7", k=rng.randint(1, 4))) for _ in range(400)]
    often = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 3, rng.choice(" ,.-\n").join(rng.choices(words, often, k=rng.randint(1, 300)))) for i in range(500)]
    docs += [(5000 + i, docs[i][1]) for i in range(40)]  # copies tie
    docs += [(7000, None), (7001, ""), (7002, "... !"), (7003, "word " * 70_000), (7004, "only Here")]
    queries = [(i, " ".join(rng.choices(words, often, k=rng.randint(1, 30)))) for i in range(30)]
    queries += [(50, None), (51, "-"), (52, "unknownterm"), (53, "ONLY here here word"), (54, docs[3][1])]
    index = ranked_search.build_index(spark.createDataFrame(
        [(i, t, "x", 1) for i, t in docs], "doc_id int, text string, term string, shard int").repartition(3))
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries + queries[:2]], "item_id int, text string, weight int")
    for k in (20, 3):
        got = sorted(tuple(r) for r in ranked_search.search(index, asked, k).collect())
        assert got == slow_search(docs, queries, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in ranked_search.search(ranked_search.build_index(docs), queries).collect()] == [(1, 1, 1)]
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), queries).collect() == []
    assert ranked_search.search(ranked_search.build_index(docs), queries.limit(0)).collect() == []
