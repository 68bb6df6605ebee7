"""Text that repeats itself word for word, found and collapsed to one period.

A run is a stretch of words that repeats with some smallest period, at least
``min_times`` times over, and that its neighbouring words don't continue. The first
and second period of a run are a maximal pair: two places from which the text reads
alike up to the run's end, with different words before them. And a maximal pair as far
apart as a period, alike over at least ``min_times - 1`` of them, is a run, without any
extension. So runs are read off the text's LCP intervals:

* Suffixes are sorted by doubling, for a batch of documents at once. Only suffixes that
  still share their prefix with another one take part in the next round.
* A suffix stays a candidate only if another one is close enough to it for what they
  share. Ordinary text, repeated lines included, ends here.
* The candidates' LCP intervals are joined bottom-up. An interval lists its places by
  position, each with the class of its left word. Joining a smaller list to a larger one
  compares every place with its neighbours on both sides; neighbours of different
  classes are maximal pairs. A run's smallest period always shows up this way, as two
  places that far apart have no third one between them.

Words are told apart by ASCII white space. A NULL text has none. Documents are taken
whole, however long, and each row is handled by itself, so repeated rows give repeated
results. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_TIMES = 6, 4
BATCH_WORDS = 400_000
COLLAPSED = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """A number per word; equal words of one text share it, those of two texts never do."""
    fresh, numbers = count(), []
    for words in texts:
        known: dict[bytes, int] = defaultdict(fresh.__next__)
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    return np.concatenate(numbers)


def sorted_prefixes(words: np.ndarray, min_words: int, min_times: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all places by their first 1, 2, 4, ... words, and the places that may begin a period of a run.

    Each array of ranks has an entry more, for the end of the words. A rank is
    the number of places that come before, so places that share it are alike.
    """
    n, size = len(words), 1
    counts = np.bincount(words)
    ranks = np.append((np.cumsum(counts) - counts)[words], -1)
    levels, active, near = [], np.arange(n), np.zeros(n, bool)
    while True:
        levels.append(ranks.astype(np.int32))
        key = np.sort(ranks[active] << 32 | active)
        places = key & 0xFFFFFFFF
        alike = key[1:] >> 32 == key[:-1] >> 32
        most = 2 * size - 1  # places alike over more words meet again in the next round
        if most + most // (min_times - 1) >= min_words:
            close = np.flatnonzero(alike & (np.diff(places) <= most // (min_times - 1)))
            near[places[close]] = near[places[close + 1]] = True
        active = places[np.append(alike, False) | np.append(False, alike)]
        if not len(active):
            return levels, np.flatnonzero(near)
        group, following = ranks[active], ranks[np.minimum(active + size, n)]
        order = np.argsort(group << 32 | following + 1)
        active, group, following = active[order], group[order], following[order]
        other_group = np.append(True, group[1:] != group[:-1])
        other_rank = other_group | np.append(True, following[1:] != following[:-1])
        before = [np.maximum.accumulate(np.where(new, np.arange(len(active)), 0)) for new in (other_rank, other_group)]
        ranks = ranks.copy()
        ranks[active] = group + before[0] - before[1]
        size *= 2


def shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words each place of ``a`` and ``b`` have in common from there on."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        total += (levels[level][a + total] == levels[level][b + total]).astype(np.int64) << level
    return total


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> dict[tuple[int, int], int]:
    """Period of every run by (start, length), of words given as numbers from 0."""
    levels, places = sorted_prefixes(words, min_words, min_times)
    places = places[np.argsort(levels[-1][places])]
    left = np.append(-1, words).tolist()  # the class of each place
    found: dict[tuple[int, int], int] = {}

    def joined(one: list[int], other: list[int], shared: int) -> list[int]:
        few, many = sorted((one, other), key=len)
        for place in few:
            at = bisect_left(many, place)
            for neighbour in many[max(at - 1, 0):at + 1]:
                period = abs(place - neighbour)
                if (period * (min_times - 1) <= shared and period + shared >= min_words
                        and left[place] != left[neighbour]):
                    span = min(place, neighbour), period + shared
                    found[span] = min(period, found.get(span, period))
        if len(few) == 1:
            insort(many, few[0])
        else:
            many += few
            many.sort()
        return many

    # lists of places, each with the number of words it shares with the one below
    intervals: list[tuple[int, list[int]]] = []
    depths = shared_words(levels, places[:-1], places[1:]).tolist()
    for place, depth in zip(places.tolist(), [0, *depths]):
        while len(intervals) > 1 and intervals[-1][0] > depth:
            shared, upper = intervals.pop()
            below, lower = intervals.pop()
            intervals.append((below, joined(lower, upper, shared)))
        if depth * min_times < min_words * (min_times - 1):  # too little to make a run with anything before
            intervals.clear()
        intervals.append((depth, [place]))
    while len(intervals) > 1:
        shared, upper = intervals.pop()
        below, lower = intervals.pop()
        intervals.append((below, joined(lower, upper, shared)))
    return found


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> DataFrame:
    """doc_id, n_words, runs and the collapsed text of every row of ``docs`` (doc_id, text).

    ``runs`` has the first word's number, the length and the smallest period
    of every run of at least ``min_words`` words, by start and period. The
    text is its words joined by single spaces, without those that lie in a
    run after its first period.
    """

    def collapsed(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([len(words) for words in texts])
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        if ends[-1]:
            for (start, length), period in find_runs(_numbered(texts), min_words, min_times).items():
                doc = int(np.searchsorted(ends, start, side="right"))
                runs[doc].append((start - int(ends[doc]) + len(texts[doc]), period, length))
        kept = []
        for words, spans in zip(texts, runs):
            if spans:
                spans.sort()
                keep = np.ones(len(words), bool)
                for start, period, length in spans:
                    keep[start + period:start + length] = False
                words = compress(words, keep.tolist())
            kept.append(b" ".join(words))
        spans = [[{"start": s, "length": n, "period": p} for s, p, n in found] for found in runs]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()), pa.array(spans, SPANS),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= BATCH_WORDS or len(ids) >= BATCH_WORDS:
                    yield collapsed(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield collapsed(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collapse, COLLAPSED)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs equally long the first counts as longest, then that of the smallest period.
    """
    found = collapse_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("least"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start"),
        (-F.col("_longest.least")).alias("length"), F.col("_longest.period"),
        F.floor(-1000 * F.col("_longest.least") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
