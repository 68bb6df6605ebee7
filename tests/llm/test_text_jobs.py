"""Text jobs against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import glob
import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from ordwise import session
from ordwise.llm import mixing, near_duplicates, packing, text_quality, token_files, tokens

DOCS = "doc_id long, lang string, source string, text string, n_chars long, size string, copies int"


def documents(spark, rows):
    """Documents with two extra columns whose names the jobs use themselves."""
    return spark.createDataFrame(
        [(i, lang, source, text, len(text or ""), "extra", 7) for i, lang, source, text in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    made = []
    for i in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(6)]
        made.append((i, "en", f"s{i % 3}", "\n".join(lines)))
    for i in range(60, 90):  # near copies of earlier documents: one word changed
        text = made[i % 20][3].split(" ")
        text[rng.randrange(len(text))] = "changed"
        made.append((i, "en", "s0", " ".join(text)))
    made += [(90, None, None, None), (91, "de", None, ""), (92, "de", "s1", " \n\t "), (93, "en", "s2", made[0][3]),
             (94, "en", "s2", "one two"), (95, "en", "s2", "one two"), (96, "en", "s0", "long words " * 20_000)]
    return made


def test_near_duplicates_equal_all_pairs(spark, rows):
    sets = {}
    for i, _, _, text in rows:
        w = (text or "").encode().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    links, least = dict.fromkeys(sets, 0), {i: i for i in sets}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in sets:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = near_duplicates.near_duplicates(documents(spark, rows)).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(i, least[i], links[i]) for i in sets}
    kept = near_duplicates.one_per_class(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if least[i] == i)


def test_bands_reach_the_target_recall():
    bands, per_band = near_duplicates.bands_and_rows(0.8, 0.9995)
    assert 1 - (1 - 0.8**per_band) ** bands >= 0.9995


def test_large_clusters_are_compared_across_blocks(spark, rows, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 1)
    assert {tuple(r) for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()} == whole


def test_pipeline_leaves_out_documents_of_repeated_lines_alone(spark):
    texts = ["One line of the text\n\nand another one", "and another one\n \nOne line of the text", " \n", None, "New words"]
    docs = documents(spark, [(i, "en", "s", text) for i, text in enumerate(texts)])
    left = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in left.collect()} == {0: texts[0], 2: " \n", 3: None, 4: "New words"}
    assert left.columns == docs.columns


def test_text_rules():
    assert text_quality.text_rules("") == (0, 0, 0, 0, 0)
    assert text_quality.text_rules("a b c a b c\nx #\nx #") == (10, 10, 2, 1, 6)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    docs = documents(spark, [(i, "en", ["a", "b", "c", None][i % 4], "w " * rng.randint(0, 30)) for i in range(4000)])
    taken = mixing.mix(docs)
    words, target = {}, {}
    for r in taken.collect():
        words[r.source] = words.get(r.source, 0) + len(r.text.split())
    for r in mixing.plan_mix(docs).collect():
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(len(r.text.split()) for r in docs.collect()))
    for source, wanted in target.items():
        assert abs(words[source] - wanted) <= 30
    assert taken.columns == docs.columns


def test_targets_stop_at_their_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 27.0, "b": 3.0, "c": 81.0, None: 0.0}


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR names no tokenizers")


ODD_TEXTS = ["a b  c\n\n d. x,y  ", "don't, 'tis. a\x1cb !  x", "x²,3.4 café, é,   <|endoftext|> a \n<|endoftext|>b", "",
             " ,a.b,, c..", "你好,世界.  \r\n\t'LL we'LL, Word.Word,"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_whole_texts(tokenizer_dir, name):
    encoder = tokens.encoder(tokens.tokenizer_path(name))
    for text, ids in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_reads_few_texts_ahead(tokenizer_dir):
    texts = iter(["some words " * 1000] * 100)
    next(tokens.encoder(tokens.tokenizer_path("word_bpe_49k.json")).encode(texts))
    assert len(list(texts)) >= 80


def test_packing_hands_few_texts_to_a_worker_at_once(spark, rows, tokenizer_dir, monkeypatch):
    at_once, write = {}, session.materialize

    def recorded(df, label):
        at_once[label] = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        return write(df, label)

    monkeypatch.setattr(session, "materialize", recorded)
    packing.pack(documents(spark, rows), tokens.tokenizer_path("word_bpe_49k.json"))
    assert at_once["packed"] <= 1000 < at_once["packed-leftovers"]


def test_token_files_round_trip(spark, rows, tokenizer_dir, tmp_path):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    files, dictionary = token_files.write_token_files(documents(spark, rows), str(tmp_path / "ids"), path)
    expected = [np.frombuffer(i, "<u4").tolist() + [2] for i in tokens.encoder(path).encode(r[3] for r in rows)]
    one = token_files.TokenFile(files.orderBy("shard").first().file, dictionary)
    assert one.ids(0).tolist() == expected[0]
    with pytest.raises(ValueError):
        token_files.TokenFile(files.first().file, b"another dictionary")
    got = sorted(token_files.describe_token_files(files, dictionary).collect())
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    assert [tuple(r) for r in got] == [
        (row[0], start, len(e), zlib.crc32(np.array(e, "<u4").tobytes())) for row, start, e in zip(rows, starts, expected)]


def test_packing_places_every_token_once(spark, rows, tokenizer_dir):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack(documents(spark, rows).repartition(5), path, size=256, open_windows=3).collect()
    ids = {row[0]: i + b"\2\0\0\0" for row, i in zip(rows, tokens.encoder(path).encode(r[3] for r in rows))}
    at = dict.fromkeys(ids, 0)
    for p in sorted(pieces):
        assert p.start == at[p.doc_id] and p.doc_tokens == len(ids[p.doc_id]) // 4
        at[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][4 * p.start:4 * at[p.doc_id]])
    assert at == {i: len(v) // 4 for i, v in ids.items()}
    lengths: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + p.length
    padding = sum(256 - n for n in lengths.values() if n & (n - 1))
    assert max(lengths.values()) <= 256 and padding <= 0.13 * sum(lengths.values())
