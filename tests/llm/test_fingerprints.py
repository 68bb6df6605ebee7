"""Fingerprints and their links against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from ordwise.llm import fingerprints


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, most_bits):
    """Smallest key each key reaches, of {key: fingerprint}."""
    least = {i: i for i in values}
    pairs = [(a, b) for a, b in itertools.combinations(values, 2) if (values[a] ^ values[b]).bit_count() <= most_bits]
    for _ in values:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeÄÉ字", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(40)]
    for text in texts[:30]:  # copies with a word changed, and with other white space and case
        w = text.split(" ")
        w[rng.randrange(len(w))] = "Changed"
        texts += [" ".join(w), "\n".join(w).upper().replace("É", "é")]
    texts += [None, "", " \t\n", "one", "ONE two", "one two", "no break space", "word " * 50_000]
    return list(enumerate(texts, 5))


def test_components_equal_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in rows], "doc_id int, text string, fingerprint int, value string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.near_duplicates(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows}
    least = components(prints, 3)
    assert {i: (f & (1 << 64) - 1, c) for i, (f, c) in got.items()} == {i: (prints[i], least[i]) for i in prints}
    assert len(set(least.values())) < len(set(prints.values()))


@pytest.mark.parametrize("most_bits", [0, 1, 2, 3, 5])
def test_close_pairs_find_every_pair(spark, most_bits):
    rng = random.Random(most_bits)
    values = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1, 1 << 63}
    for v in list(values):
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                v ^= 1 << bit
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = fingerprints.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), most_bits)
    got = {frozenset((r.a, r.b)) for r in found.collect()}
    assert got == {frozenset(p) for p in itertools.combinations(signed, 2)
                   if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= most_bits}


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (9, "a b c")], "doc_id long, text string")
    got = sorted(tuple(r) for r in fingerprints.near_duplicates(docs).select(
        F.coalesce("doc_id", F.lit(-1)), F.coalesce("component_id", F.lit(-1))).collect())
    assert got == [(-1, -1), (3, 3), (3, 3), (9, 3)]
    assert fingerprints.near_duplicates(docs.limit(0)).collect() == []
