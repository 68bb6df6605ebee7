"""Near-duplicate documents: MinHash banding, then exact Jaccard on full shingle sets.

A document's shingles are its runs of five words. Minimum hashes of its shingle
set are cut into bands; the number of bands and rows is chosen so that a pair at
the threshold meets in some band with the target probability. Documents with
equal shingle sets are handled as one, so a text copied a thousand times costs
as much as a single one.

Documents that share a band are gathered into clusters. A cluster's texts are
brought together, in blocks where it is large, and every pair in it is compared
on the full sets by a product of 0/1 matrices inside the task. A task returns a
row per document, its number of links and the smallest document it reaches, so
no pair is ever written, and none is left out.

A text of one to four words is a single shingle; a NULL or wordless text links
to nothing. Repeated rows count as copies. Rows without a doc_id are left out.
Extra columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.operators.components import connected
from ordwise.tables import load

SHINGLE, THRESHOLD = 5, 0.8
SIGNATURES = "doc_id long, text_set binary, shingles long, bands array<long>"
LINKS = "doc_id long, reaches long, links long"
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_and_rows(threshold: float = THRESHOLD, recall: float = 0.9995, most_hashes: int = 128) -> tuple[int, int]:
    """The most rows per band, and the fewest such bands, that reach ``recall`` at ``threshold``."""
    for rows in range(most_hashes, 0, -1):
        for bands in range(1, most_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError("no banding of so few hashes reaches this recall")


class _WordHashes(dict):
    """64-bit hash per word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORD_HASHES = _WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of SHINGLE words."""
    words = (text or "").encode().split()
    h = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    runs = max(len(h) - SHINGLE + 1, min(len(h), 1))
    total = np.zeros(runs, np.uint64)
    for i in range(min(SHINGLE, len(h))):
        total = mixed(total + h[i:i + runs])
    return np.unique(total)


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band, from ``rows`` minimum hashes each."""
    turn = np.random.default_rng(5).integers(1, 1 << 63, (2, bands * rows, 1), np.uint64) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start:start + 4096] * turn[0] + turn[1]).min(axis=1))
    band = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        band = mixed(band + row)
    return band.view(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document a digest of its shingle set, the set's size and its band hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                s = shingle_set(text.as_py())
                out.append((doc_id, xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, len(s),
                            band_hashes(s, bands, rows) if len(s) else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*out) if out else [[]] * 4, (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64())))],
                ["doc_id", "text_set", "shingles", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull()).mapInArrow(
        sign, SIGNATURES)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections; shingles of a single set can't add to any."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, at, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n[at] > 1
    owner, column = owner[common], (np.cumsum(n > 1) - 1)[at[common]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], column[part] - start] = 1
        shared += has @ has.T
    return shared


def links_within(ids: list[int], blocks: list[int], copies: list[int], texts: list[str],
                 threshold: float, across: bool) -> list[tuple[int, int, int]]:
    """(doc_id, smallest doc_id reached, linked documents) within a block, or ``across`` two blocks."""
    sets = [shingle_set(t) for t in texts]
    size, block, ids_ = np.array([len(s) for s in sets]), np.array(blocks), np.array(ids)
    shared = _shared(sets)
    linked = shared >= threshold * (size[:, None] + size - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if across:
        linked &= block[:, None] != block
    reached, before = ids_.copy(), None
    while before is None or (reached != before).any():
        before = reached
        reached = np.minimum(before, np.where(linked, before, np.iinfo(np.int64).max).min(axis=1))
    return list(zip(ids, reached.tolist(), (linked @ np.array(copies)).tolist()))


def _verified(members: DataFrame, threshold: float) -> DataFrame:
    """Links of every document of ``members`` (cluster, first, second, block, doc_id, copies, text)."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for i in range(0, b.num_rows, 256)
                for row in zip(*(c.to_pylist() for c in b.slice(i, 256).columns)))
        for (_, first, second), group in itertools.groupby(rows, key=lambda r: r[:3]):
            _, _, _, blocks, ids, copies, texts = zip(*group)
            found = links_within(ids, blocks, copies, texts, threshold, first != second)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                             ["doc_id", "reaches", "links"])

    group = ["cluster", "first", "second"]
    return members.select(*group, "block", "doc_id", "copies", "text").repartition(*group) \
        .sortWithinPartitions(*group).mapInArrow(verify, LINKS)


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = 0.9995) -> DataFrame:
    """doc_id, class_id and n_links of every document of ``docs`` (doc_id, text).

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of ``threshold`` or more. Documents that links connect form a
    class, named after its smallest doc_id.
    """
    bands, rows = bands_and_rows(threshold, recall)
    signed = session.materialize(signatures(docs, bands, rows), "signatures")
    texts = session.materialize(
        signed.filter(F.col("text_set").isNotNull()).groupBy("text_set").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
            F.first("shingles").alias("shingles"), F.first("bands").alias("bands")), "distinct-texts")
    # a document per band hash; the smallest of a band stands for it
    banded = texts.select("first_id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    clusters = connected(banded.join(met, "band").select("first_id", "hub").distinct(), "first_id", "hub")
    members = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    sized = session.materialize(
        members.join(texts.drop("bands", "text_set"), F.col("node") == F.col("first_id"))
        .select(F.col("component").alias("cluster"), F.col("node").alias("_id"), "copies", "shingles"), "clusters")
    blocks = sized.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("shingles") / BLOCK_SHINGLES))
        .cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int")
    placed = (
        sized.join(blocks, "cluster").withColumn("block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("first", F.least("block", "_other")).withColumn("second", F.greatest("block", "_other"))
    )
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    needed = own.join(sized.select("_id"), F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
    found = session.materialize(
        _verified(needed.join(placed, F.col("doc_id") == F.col("_id")), threshold), "links")
    classes = connected(found, "doc_id", "reaches").withColumnRenamed("node", "first_id")
    degrees = found.groupBy(F.col("doc_id").alias("first_id")).agg(F.sum("links").alias("links"))
    known = texts.select("text_set", "first_id", "copies").join(classes, "first_id", "left").join(
        degrees, "first_id", "left")
    return signed.select("doc_id", "text_set").join(known, "text_set", "left").select(
        "doc_id", F.coalesce("component", "first_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))


def one_per_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate class; rows without a doc_id stay."""
    later = near_duplicates(docs, **options).filter(F.col("doc_id") != F.col("class_id")).select(
        F.col("doc_id").alias("_later"))
    kept = docs.join(later, F.col("doc_id") == F.col("_later"), "left_anti")
    named = kept.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return named.unionByName(kept.filter(F.col("doc_id").isNull()))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every stored document."""
    return near_duplicates(load(spark, tables_dir, "documents").select("doc_id", "text"))
