"""Perplexity of texts under a modified Kneser-Ney model of pairs of neighbouring tokens.

Tokens come from a fixed vocabulary, so what is kept per token is bounded, while the
table of pairs grows with the texts. A pair's 32-bit hash is its two token ids, mixed
one to one: different pairs never meet, and ids can be had back from it.

1. Texts are cut once. Each task packs its pairs into sorted hash arrays, one for
   each language and hash range.
2. Spark adds up the arrays of a range into one sorted hash array with counts, and
   the counts into figures per token: how often it leads a pair, how many pairs
   it leads once, twice or more, and how many different tokens it follows.
3. The packed pairs meet their range's array. A frequent pair's documents are spread
   over many tasks, which all read the same array.

Texts fall into two halves, and each is scored by the model of the other half, so none
is known from itself. The half depends on a text's least pair hash: equal texts share
it, and near copies nearly always do.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordwise import session
from ordwise.llm import store

FACTOR = 0x9E3779B1  # odd, so multiplying by it modulo 2**32 can be undone
INVERSE = pow(FACTOR, -1, 1 << 32)
VOCABULARY = 1 << 16  # token ids must lie below it
RANGE_BYTES = 256 << 20  # text per hash range
BATCH_TOKENS = 3_000_000  # tokens a task packs at once
PACKED = "batch long, language long, hashes_from int, members binary, pairs binary"
COUNTED = "language long, hashes_from int, hashes binary, counts binary"
TOKEN_FIGURES = ["total", "leads", "once", "twice", "thrice", "four_times", "follows"]


def pair_hashes(ids: np.ndarray) -> np.ndarray:
    """A hash for each token and its next one."""
    ids = ids.astype(np.uint32)
    return (ids[:-1] * np.uint32(VOCABULARY) + ids[1:]) * np.uint32(FACTOR)


def pair_tokens(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and second token id of each hash."""
    code = hashes * np.uint32(INVERSE)
    return code >> 16, code & np.uint32(VOCABULARY - 1)


def half_of(hashes: np.ndarray) -> int:
    """Which half a text belongs to, by the least of its remixed hashes."""
    if not len(hashes):
        return 0
    least = int(((hashes ^ (hashes >> 15)) * np.uint32(0x85EBCA6B)).min())
    return (least * 0xC2B2AE35 >> 16) & 1


def pressed(*arrays: np.ndarray) -> bytes:
    """Arrays of 32-bit numbers of one length, byte by byte, which compresses well."""
    return zstandard.compress(np.stack([a.astype("<u4") for a in arrays]).view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpressed(data: bytes, arrays: int) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, -1).T).view("<u4").reshape(arrays, -1)


def packed_pairs(rows: list[int], languages: list[int], hashes: list[np.ndarray],
                 ranges: int) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """PACKED rows: per language and range the texts, and sorted (hash step, 2 * text + half, times)."""
    batch = xxhash.xxh3_64_intdigest(np.array(rows, np.int64).tobytes()) >> 1
    halves = list(map(half_of, hashes))
    for language in set(languages):
        own = [i for i, found in enumerate(languages) if found == language]
        text = np.repeat(np.arange(len(own), dtype=np.uint64), [len(hashes[i]) for i in own])
        keys, times = np.unique(np.concatenate([hashes[i] for i in own]).astype(np.uint64) << np.uint64(32) | text,
                                return_counts=True)
        found = keys >> np.uint64(32)
        bounds = np.searchsorted(found, (np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(ranges))
        names, sides = np.array([rows[i] for i in own], np.int64), np.array([halves[i] for i in own], np.uint32)
        for part in np.flatnonzero(np.diff(bounds)):
            at = slice(bounds[part], bounds[part + 1])
            members, member = np.unique(keys[at] & np.uint64(0xFFFFFFFF), return_inverse=True)
            yield (batch, language, int(part), names[members].tobytes(), pressed(
                np.diff(found[at], prepend=np.uint64(0)), 2 * member + sides[members][member], times[at]))


def unpacked(pairs: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, half and times of each packed pair."""
    steps, member, times = unpressed(pairs, 3)
    return np.cumsum(steps, dtype=np.uint32), member >> 1, member & 1, times


def added(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes, sorted, and the sums of their (2, n) counts."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint32(1)))
    return hashes[starts], np.add.reduceat(counts[:, order], starts, axis=1)


def count_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """COUNTED rows, one per packed row: its different hashes and how often each half has them."""
    for batch in batches:
        for language, part, pairs in zip(*(batch[c].to_pylist() for c in ("language", "hashes_from", "pairs"))):
            hashes, _, half, times = unpacked(pairs)
            times = times.astype(np.int64)
            yield counted(language, part, *added(hashes, np.stack([times * (half == 0), times * (half == 1)])))


def counted(language: int, part: int, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    steps = np.diff(hashes, prepend=np.uint32(0))
    return pa.RecordBatch.from_pydict(
        {"language": pa.array([language], pa.int64()), "hashes_from": pa.array([part], pa.int32()),
         "hashes": pa.array([pressed(steps)], pa.binary()),
         "counts": pa.array([pressed(*np.minimum(counts, 0xFFFFFFFF))], pa.binary())})


def read_counts(hashes: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpressed(hashes, 1)[0], dtype=np.uint32), unpressed(counts, 2).astype(np.int64)


def merge_counts(key: tuple, table: pa.Table) -> pa.Table:
    """One sorted hash array from all of a language and range."""
    parts = [read_counts(h, c) for h, c in zip(table["hashes"].to_pylist(), table["counts"].to_pylist())]
    merged = added(np.concatenate([h for h, _ in parts]), np.concatenate([c for _, c in parts], axis=1))
    return pa.Table.from_batches([counted(key[0].as_py(), key[1].as_py(), *merged)])


def token_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """TOKEN_FIGURES of each array's tokens, per half."""
    for batch in batches:
        for language, hashes, counts in zip(*(batch[c].to_pylist() for c in ("language", "hashes", "counts"))):
            hashes, counts = read_counts(hashes, counts)
            first, second = pair_tokens(hashes)
            for half, n in enumerate(counts):
                figures = np.stack([
                    np.bincount(first, n, VOCABULARY), np.bincount(first, n > 0, VOCABULARY),
                    *(np.bincount(first, n == k, VOCABULARY) for k in (1, 2, 3, 4)),
                    np.bincount(second, n > 0, VOCABULARY)]).astype(np.int64)
                known = np.flatnonzero(figures.any(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(known), language)), pa.array(np.full(len(known), half, np.int32)),
                     pa.array(known), *map(pa.array, figures[:, known])],
                    ["language", "half", "token", *TOKEN_FIGURES])


def discounts(times: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many things were counted 1, 2, 3 and 4 times.

    Where there are too few to tell, half of a count of one goes.
    """
    n1, n2, n3, n4 = map(float, times)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


class HalfModel:
    """What one half's counts say about a pair: its figures per token, and discounts."""

    def __init__(self, figures: np.ndarray, vocabulary: int) -> None:
        self.total, leads, once, twice, _, _, follows = figures
        self.off = discounts(figures[2:6].sum(axis=1))
        left = self.off[1] * once + self.off[2] * twice + self.off[3] * (leads - once - twice)
        self.backed_off = np.divide(left, self.total, out=np.ones(len(left)), where=self.total > 0)
        off = discounts(np.bincount(np.minimum(follows, 5), minlength=6)[1:5])[np.minimum(follows, 3)]
        everything = follows.sum()
        self.follows = ((follows - off + off.sum() / vocabulary) / everything if everything
                        else np.full(len(follows), 1 / vocabulary))

    def log_probability(self, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Natural logarithm of each second token's probability after the first, for pairs counted ``n`` times."""
        seen = (n - self.off[np.minimum(n, 3)]) / np.maximum(self.total[first], 1)
        return np.log(seen + self.backed_off[first] * self.follows[second])


def add_texts(table: pa.Table) -> pa.Table:
    """row, pairs and log_probability of each text of a batch, from those of every hash range."""
    rows, pairs, logs = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (
        ("members", np.int64), ("pairs", np.int64), ("logs", np.float64)))
    rows, at = np.unique(rows, return_inverse=True)
    return pa.table({"row": rows, "pairs": np.bincount(at, pairs).astype(np.int64),
                     "log_probability": np.bincount(at, logs)})


def log_probabilities(cut: DataFrame, vocabulary: int) -> DataFrame:
    """row, pairs and log_probability (their sum) of each text in ``cut`` (PACKED)."""
    spark = cut.sparkSession
    folder = session.new_work_dir(spark, "pair-model")
    cut.select("language", "hashes_from", "pairs").mapInArrow(count_packed, COUNTED) \
        .groupBy("language", "hashes_from").applyInArrow(merge_counts, COUNTED) \
        .write.partitionBy("language", "hashes_from").parquet(f"{folder}/pairs")
    model = spark.read.schema(COUNTED).parquet(f"{folder}/pairs")
    fields = "language long, half int, token long, " + ", ".join(f"{c} long" for c in TOKEN_FIGURES)
    model.mapInArrow(token_figures, fields).groupBy("language", "half", "token").agg(
        *(F.sum(c).alias(c) for c in TOKEN_FIGURES)) \
        .write.partitionBy("language").parquet(f"{folder}/tokens")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = store.locate(folder)

        @functools.lru_cache(maxsize=1)
        def halves(language: int) -> list[HalfModel]:
            table = pq.read_table(f"{path}/tokens/language={language}", filesystem=fs, partitioning=None)
            figures = np.zeros((2, len(TOKEN_FIGURES), VOCABULARY), np.int64)
            for i, name in enumerate(TOKEN_FIGURES):
                figures[table["half"].to_numpy(), i, table["token"].to_numpy()] = table[name].to_numpy()
            return [HalfModel(f, vocabulary) for f in figures]

        @functools.lru_cache(maxsize=1)
        def pairs_of(language: int, part: int) -> tuple[np.ndarray, np.ndarray]:
            table = pq.read_table(f"{path}/pairs/language={language}/hashes_from={part}", filesystem=fs,
                                  partitioning=None)
            return read_counts(table["hashes"][0].as_py(), table["counts"][0].as_py())

        for batch in batches:
            for number, language, part, members, pairs in zip(*(c.to_pylist() for c in batch.columns)):
                known, counts = pairs_of(language, part)
                hashes, member, half, times = unpacked(pairs)
                first, second = pair_tokens(hashes)
                n = counts[1 - half.astype(np.int64), np.searchsorted(known, hashes)]
                logs = np.empty(len(hashes))
                for side, model in enumerate(halves(language)):
                    at = half != side
                    logs[at] = model.log_probability(first[at], second[at], n[at])
                yield pa.RecordBatch.from_pydict({
                    "batch": [number], "members": [members],
                    "pairs": [np.bincount(member, times).astype(np.int64).tobytes()],
                    "logs": [np.bincount(member, times * logs).tobytes()]})

    # ranges stay together, so a task reads few arrays; the members' bytes split those of frequent pairs
    near = cut.select("batch", "language", "hashes_from", "members", "pairs").repartitionByRange(
        "language", "hashes_from", F.xxhash64("members")).sortWithinPartitions("language", "hashes_from")
    # a batch's texts are bounded, so its ranges come together packed, not as a row for each text and range
    return near.mapInArrow(score, "batch long, members binary, pairs binary, logs binary").groupBy("batch") \
        .applyInArrow(add_texts, "row long, pairs long, log_probability double") \
        .groupBy("row").agg(F.sum("pairs").alias("pairs"), F.sum("log_probability").alias("log_probability"))
