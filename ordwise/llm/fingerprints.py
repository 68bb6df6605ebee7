"""Near-duplicate documents by 64-bit fingerprints that differ in a few bits.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it set, so texts that share most shingles get fingerprints a few bits
apart. Such fingerprints are found by multi-index hashing. They are cut into so few
segments that two fingerprints within the allowed distance differ by one bit at most
in some segment. All segment values lie in a table, and every fingerprint looks up
its own values and those one bit away. What it finds is verified on all 64 bits.

Of two values one bit apart only the one with the bit set looks up the other, which
halves the lookups and finds each pair once. Equal fingerprints count as one, so a
text copied a million times costs as much as a single one. Lookups are an equi-join
on segment values, which adaptive execution splits where one value is common.

A text of fewer words than a shingle is a single shingle. NULL and wordless texts
have fingerprint zero and link like any other. Repeated rows are kept. Rows without a
doc_id get a fingerprint, but no component. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.operators.components import connected
from ordwise.tables import load

BITS, SHINGLE, SEED = 64, 3, 42


def fingerprint(text: bytes | None) -> int:
    """The bits that more than half of the text's shingles have set in their XXH64."""
    words = (text or b"").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    runs = max(len(words) - SHINGLE + 1, 1)
    shingles = map(b" ".join, (zip(*(words[i:] for i in range(SHINGLE))) if len(words) >= SHINGLE else [words]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", runs)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, runs, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint, as a signed long, of every row of ``docs`` (doc_id, text)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py()) for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, fingerprint long")


def _entries(fingerprint: Column, segment: int, segments: int, ball: bool) -> Column:
    """Table keys of one segment of a fingerprint, with those one set bit away if ``ball``."""
    low, high = BITS * segment // segments, BITS * (segment + 1) // segments
    mask = ((1 << high) - (1 << low)) & ((1 << BITS) - 1)
    value = fingerprint.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))
    own = F.array(F.struct(F.lit(segment).alias("segment"), value.alias("value"), F.lit(False).alias("turned")))
    if not ball:
        return own
    single = [F.lit((1 << b) - (1 << BITS) if b == BITS - 1 else 1 << b) for b in range(low, high)]
    set_bits = F.filter(F.array(*single), lambda bit: value.bitwiseAND(bit) != 0)
    return F.concat(own, F.transform(set_bits, lambda bit: F.struct(
        F.lit(segment).alias("segment"), value.bitwiseXOR(bit).alias("value"), F.lit(True).alias("turned"))))


def close_pairs(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """(a, b) for different values of ``prints`` (fingerprint) with at most ``most_bits`` unequal bits.

    ``prints`` holds each value once. A pair may come more than once, but
    never in both orders by the same segment.
    """
    segments = most_bits // 2 + 1  # if every segment differed in two bits, more than most_bits would

    def keys(ball: bool) -> Column:
        return F.explode(F.concat(*(_entries(F.col("fingerprint"), s, segments, ball) for s in range(segments))))

    table = prints.select(F.col("fingerprint").alias("b"), keys(False).alias("_k")).select("b", "_k.segment", "_k.value")
    lookups = prints.select(F.col("fingerprint").alias("a"), keys(True).alias("_k")).select("a", "_k.*")
    return lookups.join(table, ["segment", "value"]).filter(
        (F.col("turned") | (F.col("a") < F.col("b")))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, most_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in ``most_bits`` bits or fewer are
    linked. ``component_id`` is the smallest doc_id that links lead to.
    """
    signed = session.materialize(fingerprints(docs), "fingerprints")
    prints = session.materialize(
        signed.filter(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints")
    pairs = close_pairs(prints.select("fingerprint"), most_bits)
    first = {end: prints.select(F.col("fingerprint").alias(end), F.col("first_id").alias(f"{end}_id")) for end in "ab"}
    components = connected(pairs.join(first["a"], "a").join(first["b"], "b"), "a_id", "b_id")
    named = prints.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("_component"))
    return signed.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("_component")).alias("component_id"))


def run_fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and component of every stored document."""
    found = near_duplicates(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0"))
