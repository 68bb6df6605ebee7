"""Runs of repeated words against a brute-force search, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from ordwise.llm import periodic_runs


def slow_runs(words, min_words=6, min_times=4):
    """(start, length, period) of every run, by trying every period."""
    found = {}
    for q in range(1, len(words) // min_times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(min_words, min_times * q):
                found.setdefault((i, length), q)  # the smallest period comes first
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def texts():
    rng = random.Random(11)
    made = []
    for k in range(400):
        words = rng.choices("abcdef"[:rng.randint(1, 6)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):
            part = rng.choices("abcdef"[:rng.randint(1, 6)], k=rng.randint(1, 9))
            at = rng.randint(0, len(words))
            words[at:at] = (part * rng.randint(2, 9))[:-rng.randint(1, 3)]
        made.append(words)
    return made


def test_runs_equal_brute_force():
    for words in texts():
        numbers = {w: i for i, w in enumerate(sorted(set(words)))}
        if words:
            found = periodic_runs.find_runs(np.array([numbers[w] for w in words]))
            assert sorted((s, n, q) for (s, n), q in found.items()) == slow_runs(words), words


def test_documents_are_handled_apart_and_collapsed(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 300)
    made = [" \t".join(w) for w in texts()]
    made += [None, "", " \n", "x " * 30_000, "é " * 9, "same same same", "A a A a A a A a", *made[:3]]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(made)], "doc_id int, text string, n_words int, runs string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(made)
    for i, text in enumerate(made):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = slow_runs(words) if len(words) < 1000 else [(0, 30_000, 1)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert got[i].n_words == len(words)
        assert [(r.start, r.length, r.period) for r in got[i].runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c c c c c c c c"), (2, None)], "doc_id long, text string")
    one, two = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 0, 8, 2, 4000, digest("0,8,2\n8,8,1\n"), digest("a b c"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert periodic_runs.run_digests(docs.limit(0)).collect() == []
