"""Ranked lexical search: an inverted index in shards, searched by Block-Max MaxScore.

The index has a row per shard and term. Its postings, documents of the shard by number
with how often they hold the term, are packed in blocks, and beside each block stand its
last document, the most occurrences in it and the fewest terms of a document in it. These
bound a block's scores whatever the size of the whole collection, so shards can be added
to a stored index without touching the others.

A search takes the posting lists of its terms, shard by shard. With the best scores so
far known, the lists whose bounds together can't reach them are left aside: a document
that only they hold can't be among the best. The other, essential lists give candidates
with part of their score. The lists left aside are then asked for each candidate, and
block maxima reject most of them before any block is unpacked. The best of all shards
are merged at the end, so no posting and no candidate leaves its shard.

Terms are runs of ASCII letters and digits and of all other characters outside ASCII,
with A to Z lower-cased. A document's score for a query is a sum over the query's terms,
repeats included, of weight * ((10**9 * tf) // (1000 * tf + 12 * m)). The weight falls with
the share of documents that hold the term, tf is its number of occurrences in the document,
and m grows with the document's length: 75 + 25 * length // mean length. All but the weight's
logarithm is integer arithmetic, so a score doesn't depend on how documents are dealt out.

NULL and termless texts match nothing. Documents and queries without an id are left
out. Repeated documents are ranked one by one; repeated queries count once. Extra columns are ignored.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordwise import session
from ordwise.tables import load

BLOCK = 64
SHARD_TERMS = 2_500_000
WINDOW = 2048
QUERIES_AT_ONCE = 2000
BROADCAST_TERMS = 200_000  # query terms, 20 to 30 bytes each, that every task may hold
INDEX = ("shard long, term string, documents long, ends array<int>, most array<int>, least array<int>, "
         "postings binary, doc_ids array<long>, lengths array<int>")
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_FOLDED = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLDED).split()


def _widths(largest: np.ndarray) -> np.ndarray:
    """Bytes per value in a block: 1, 2 or 4."""
    return np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))


def _spans(ends: np.ndarray) -> np.ndarray:
    """How far each block's last document is from the one of the block before."""
    return np.diff(ends, prepend=-1)


def _packed(gaps: np.ndarray, times: np.ndarray, block: np.ndarray, sizes: np.ndarray, spans: np.ndarray,
            most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All blocks' bytes in a row, gaps before times, and where each block begins (an entry more for the end)."""
    gap_width, time_width = _widths(spans), _widths(most)
    begins = np.append(0, np.cumsum(sizes * (gap_width + time_width)))
    packed = np.zeros(begins[-1], np.uint8)
    inside = np.arange(len(block)) - (np.cumsum(sizes) - sizes)[block]
    for values, width, at in ((gaps, gap_width, begins[:-1]), (times, time_width, begins[:-1] + sizes * gap_width)):
        for byte in range(4):
            has = width[block] > byte
            packed[(at[block] + inside * width[block] + byte)[has]] = values[has] >> 8 * byte & 255
    return packed, begins


def shard_rows(shard: int, doc_ids: list[int], texts: list[np.ndarray], names: list[bytes]) -> pa.RecordBatch:
    """Index rows of one shard: its documents (term NULL), then a row per term.

    ``texts`` has the numbers of each document's terms, ``names`` the term of each number.
    """
    lengths = np.array([len(t) for t in texts])
    key = np.sort(np.concatenate(texts) << 32 | np.repeat(np.arange(len(texts)), lengths))
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    times, term, doc = np.diff(first, append=len(key)), key[first] >> 32, key[first] & 0xFFFFFFFF
    starts = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    documents = np.diff(starts, append=len(term))
    blocks = -(-documents // BLOCK)
    inside = np.arange(len(term)) - np.repeat(starts, documents)
    opens = np.flatnonzero(inside % BLOCK == 0)
    sizes = np.diff(opens, append=len(term))
    list_of_block = np.append(0, np.cumsum(blocks))
    ends = doc[opens + sizes - 1]
    before = np.append(-1, ends[:-1])
    before[list_of_block[:-1]] = -1
    gaps = np.diff(doc, prepend=-1)
    gaps[starts] = doc[starts] + 1
    most, least = np.maximum.reduceat(times, opens), np.minimum.reduceat(lengths[doc], opens)
    packed, begins = _packed(gaps, times, np.repeat(np.arange(len(opens)), sizes), sizes, ends - before, most)

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append([0], list_of_block), pa.int32()), pa.array(values, pa.int32()))

    n = len(starts)
    postings = pa.Array.from_buffers(pa.binary(), n + 1, [
        None, pa.py_buffer(np.append(0, begins[list_of_block]).astype(np.int32)), pa.py_buffer(packed)])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n + 1, shard)), pa.array([None, *(names[t] for t in term[starts])], pa.binary()).cast(pa.string()),
         pa.array(np.append(len(texts), documents)), lists(ends), lists(most), lists(least), postings,
         pa.array([doc_ids, *[None] * n], pa.list_(pa.int64())), pa.array([lengths, *[None] * n], pa.list_(pa.int32()))],
        [c.split()[0] for c in INDEX.split(", ")])


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), written as a table.

    Each task makes shards of about SHARD_TERMS terms from what it reads, so
    nothing is shuffled. Shards are numbered by task, which is why the index
    has to be written before it is read.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = itertools.count(TaskContext.get().partitionId() << 32)

        def empty() -> tuple[defaultdict, list, list]:
            return defaultdict(itertools.count().__next__), [], []

        numbers, ids, texts = empty()
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                if found := terms(text.as_py()):
                    ids.append(doc_id)
                    texts.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
                    size += len(found)
                if size >= SHARD_TERMS:
                    yield shard_rows(next(shards), ids, texts, list(numbers))
                    numbers, ids, texts = empty()
                    size = 0
        if ids:
            yield shard_rows(next(shards), ids, texts, list(numbers))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")
    return session.materialize(rows.mapInArrow(index, INDEX), "index")


class Postings:
    """A term's documents in one shard, unpacked block by block as they are asked for."""

    def __init__(self, row: dict, sizes: np.ndarray) -> None:
        """``sizes`` has m of every document of the shard, by number; ``least`` of ``row`` is given as m too."""
        self.ends, self.most, self.data, self.sizes = row["ends"], row["most"], row["postings"], sizes
        self.bounds = impact(self.most, row["least"])
        self.bound = int(self.bounds.max())
        self.widths = np.stack([_widths(_spans(self.ends)), _widths(self.most)])
        held = np.full(len(self.ends), BLOCK)
        held[-1] = row["documents"] - BLOCK * (len(held) - 1)
        self.held, self.begins = held, np.append(0, np.cumsum(held * self.widths.sum(axis=0)))
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and the term's impact in each."""
        if b not in self.unpacked:
            n, (gap, time), at = int(self.held[b]), self.widths[:, b], int(self.begins[b])
            docs = np.cumsum(np.frombuffer(self.data, f"<u{gap}", n, at), dtype=np.int64)
            docs += self.ends[b - 1] if b else -1
            times = np.frombuffer(self.data, f"<u{time}", n, at + n * int(gap)).astype(np.int64)
            self.unpacked[b] = docs, impact(times, self.sizes[docs])
        return self.unpacked[b]

    def blocks(self, wanted: list[int]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.block(b) for b in wanted]
        return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def impact(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    times = times.astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 12 * m)


def best_documents(lists: list[tuple[int, Postings]], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc_ids, scores) of the ``k`` best documents of a shard for a query of (weight, postings)."""
    lists = sorted(lists, key=lambda x: x[0] * x[1].bound)
    reach = np.append(0, np.cumsum([weight * p.bound for weight, p in lists]))  # most that the first lists add up to
    best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for low in range(0, len(doc_ids), WINDOW):
        high = min(low + WINDOW, len(doc_ids))
        aside = int(np.searchsorted(reach[1:], least))  # lists that can't reach ``least`` together
        if aside == len(lists):
            break
        total = np.zeros(high - low, np.int64)
        for weight, p in lists[aside:]:
            first, last = np.searchsorted(p.ends, [low, high - 1])
            if first < len(p.ends):
                docs, impacts = p.blocks(list(range(first, min(last + 1, len(p.ends)))))
                part = slice(*np.searchsorted(docs, [low, high]))
                total[docs[part] - low] += weight * impacts[part]
        found = np.flatnonzero(total)
        total, found = total[found], found + low
        for i in range(aside - 1, -1, -1):
            weight, p = lists[i]
            stays = total + reach[i + 1] >= least
            total, found = total[stays], found[stays]
            if not len(found):
                break
            block = np.searchsorted(p.ends, found)
            inside = block < len(p.ends)
            highest = np.where(inside, weight * p.bounds[np.minimum(block, len(p.ends) - 1)], 0)
            stays = total + reach[i] + highest >= least
            total, found, asked = total[stays], found[stays], block[stays & inside]
            if len(asked):
                docs, impacts = p.blocks(np.unique(asked).tolist())
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total += np.where(docs[at] == found, weight * impacts[at], 0)
        best, scores = np.append(best, doc_ids[found]), np.append(scores, total)
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        least = int(scores[-1]) if len(scores) == k else 1
    return best, scores


def _query_terms(queries: DataFrame) -> DataFrame:
    """item_id, term and how often the query has it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, t) for i, text in zip(batch["item_id"].to_pylist(), batch["text"].cast(pa.binary()))
                     for t in terms(text.as_py())]
            ids, names = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(names, pa.binary()).cast(pa.string())], ["item_id", "term"])

    return queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("item_id IS NOT NULL") \
        .distinct().mapInArrow(split, "item_id long, term string").groupBy("item_id", "term").agg(
        F.count(F.lit(1)).alias("times"))


def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for every row of ``queries`` (item_id, text).

    Only scores above 0 count; equal ones rank by doc_id. Queries are dealt
    into groups of about QUERIES_AT_ONCE, so a term that all of them share has a bounded list of queries.
    """
    shards = index.filter("term IS NULL")
    n_docs, n_terms = shards.agg(
        F.sum("documents"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    if not n_docs:
        return index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    asked = session.materialize(_query_terms(queries), "query-terms")
    n_items, n_asked = asked.agg(F.count_distinct("item_id"), F.count(F.lit(1))).first()
    groups = -(-n_items // QUERIES_AT_ONCE)

    def spread(df: DataFrame) -> DataFrame:  # few terms go to the index, else both meet by term
        return F.broadcast(df) if n_asked <= BROADCAST_TERMS else df

    known = index.join(spread(asked.select("term").distinct()), "term", "left_semi").groupBy("term").agg(
        F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.col("df") + 1)))
    group = F.pmod(F.xxhash64("item_id"), F.lit(max(groups, 1))).cast("int").alias("group")
    wanted = asked.join(known.withColumn("weight", weight).filter("weight > 0"), "term").groupBy("term", group).agg(
        F.collect_list(F.struct("item_id", (F.col("times") * F.col("weight")).alias("weight"))).alias("asked"))
    lists = index.join(spread(wanted), "term").unionByName(
        shards.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1)))), allowMissingColumns=True)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            columns = {c: batch[c] for c in batch.schema.names}
            for i in range(batch.num_rows):
                yield {c: v[i] for c, v in columns.items()}

    def numbers(value: pa.Scalar) -> np.ndarray:
        return value.values.to_numpy().astype(np.int64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in itertools.groupby(rows(batches), key=lambda r: (r["shard"].as_py(), r["group"].as_py())):
            of_shard = next(shard)
            doc_ids = numbers(of_shard["doc_ids"])
            m = 75 + 25 * numbers(of_shard["lengths"]) * n_docs // n_terms
            of_item: dict[int, list[tuple[int, Postings]]] = defaultdict(list)
            for row in shard:
                postings = Postings({
                    "ends": numbers(row["ends"]), "most": numbers(row["most"]), "postings": row["postings"].as_py(),
                    "least": 75 + 25 * numbers(row["least"]) * n_docs // n_terms, "documents": row["documents"].as_py()}, m)
                for item in row["asked"].as_py():
                    of_item[item["item_id"]].append((item["weight"], postings))
            for item_id, lists_ in of_item.items():
                best, scores = best_documents(lists_, doc_ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), item_id)), pa.array(best), pa.array(scores)], ["item_id", "doc_id", "score"])

    found = lists.repartition("shard", "group").sortWithinPartitions("shard", "group", F.col("term").asc_nulls_first()) \
        .mapInArrow(searched, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 stored documents that match each benchmark item best."""
    index = build_index(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return search(index, load(spark, tables_dir, "benchmark").select("item_id", "text"))
