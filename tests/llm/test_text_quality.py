"""Document quality against a plain Kneser-Ney model, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from ordwise.llm import ngram_model, text_quality, tokens

DOCS = "doc_id long, lang string, text string, row int, lowest string, kept int"


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return tokens.tokenizer_path("word_bpe_49k.json")


def documents(spark, rows):
    """Documents with extra columns whose names the job uses itself."""
    return spark.createDataFrame([(*r, 1, "extra", 2) for r in rows], DOCS)


def prose(rng, words):
    return " ".join("".join(rng.choices(["the", "re", "in", "an", "to", "er", "on"], k=rng.randint(1, 4)))
                    for _ in range(words))


def discounts(counts):
    n = Counter(counts)
    if not (n[1] and n[2] and n[3]):
        return [0, 0.5, 0.5, 0.5]
    y = n[1] / (n[1] + 2 * n[2])
    return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k) for k in (1, 2, 3))]


def plain_log_perplexity(ids, others, vocabulary):
    """Modified Kneser-Ney over pairs of tokens, straight from its definition."""
    pairs = Counter(p for o in others for p in zip(o, o[1:]))
    follows = Counter(b for _, b in pairs)
    off, low_off = discounts(pairs.values()), discounts(follows.values())
    kinds = sum(follows.values())
    # the discount of each token that follows any other goes to all tokens alike
    spare = sum(low_off[min(n, 3)] for n in follows.values()) / kinds if kinds else 1
    total = 0.0
    for a, b in zip(ids, ids[1:]):
        low = (follows[b] - low_off[min(follows[b], 3)]) / kinds + spare / vocabulary if kinds else 1 / vocabulary
        after = [n for (x, _), n in pairs.items() if x == a]
        if after:
            n = pairs[a, b]
            total += math.log((n - off[min(n, 3)]) / sum(after) + sum(off[min(k, 3)] for k in after) / sum(after) * low)
        else:
            total += math.log(low)
    return -total / (len(ids) - 1)


@pytest.mark.parametrize("range_bytes", [1000, 1 << 28])
def test_log_perplexity_equals_the_plain_model(spark, tokenizer, monkeypatch, range_bytes):
    monkeypatch.setattr(ngram_model, "RANGE_BYTES", range_bytes)
    rng = random.Random(5)
    rows = [(i, rng.choice(["en", "de", None]), prose(rng, rng.randint(0, 60))) for i in range(40)]
    rows += [(40, "en", rows[0][2]), (41, "en", None), (42, "fr", "alone in its language"), (42, "fr", None), (43, "en", "a"),
             rows[3]]
    encoder = tokens.encoder(tokenizer)
    ids = [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(r[2] for r in rows)]
    half = [ngram_model.half_of(ngram_model.pair_hashes(np.array(i))) for i in ids]
    expected = [
        (doc_id, lang or "", round(plain_log_perplexity(
            ids[i], [o for j, o in enumerate(ids) if rows[j][1] == lang and half[j] != half[i]],
            encoder.tokenizer.get_vocab_size()), 6) if len(ids[i]) > 1 else 0)
        for i, (doc_id, lang, _) in enumerate(rows)]
    got = text_quality.score(documents(spark, rows).repartition(3), tokenizer).collect()
    assert sorted((r.doc_id, r.lang or "", round(r.log_perplexity, 6)) for r in got) == sorted(expected)


def test_hashes_give_their_tokens_back():
    ids = np.array([0, 1, 65535, 65535, 7, 49151])
    first, second = ngram_model.pair_tokens(ngram_model.pair_hashes(ids))
    assert (first.tolist(), second.tolist()) == (ids[:-1].tolist(), ids[1:].tolist())


def test_near_copies_share_a_half():
    rng = np.random.default_rng(1)
    same = 0
    for _ in range(400):
        ids = rng.integers(0, 49152, 500)
        copy = ids.copy()
        copy[rng.integers(0, 500, 10)] = 3
        same += ngram_model.half_of(ngram_model.pair_hashes(ids)) == ngram_model.half_of(ngram_model.pair_hashes(copy))
    assert same > 360


def test_noise_and_patterns_are_rejected_and_prose_and_copies_kept(spark, tokenizer):
    rng = random.Random(1)
    good = [(i, "en", prose(rng, 200)) for i in range(200)]
    good += [(200 + i, "en", good[i % 3][2]) for i in range(30)]
    noise = [(i, "en", " ".join("".join(rng.choices("qxzjkvw#&|", k=5)) for _ in range(200))) for i in range(300, 305)]
    listed = [(i, "en", " ".join(f"{rng.choice('abc')} | the |" for _ in range(60))) for i in range(400, 410)]
    docs = documents(spark, [*good, *noise, *listed, (500, None, None), (501, "en", "")])
    judged = text_quality.judge_documents(docs, tokenizer).collect()
    assert {r.doc_id for r in judged if r.kept} == {i for i, _, _ in good}
    assert all(r.log_perplexity > r.highest for r in judged if 300 <= r.doc_id < 305)
    left = text_quality.good_documents(docs, tokenizer)
    assert left.columns == docs.columns and left.count() == len(good)


def test_empty_table(spark, tokenizer):
    assert text_quality.good_documents(documents(spark, []), tokenizer).count() == 0
