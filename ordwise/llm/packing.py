"""Pack token sequences of one length with little padding.

Each partition keeps a fixed number of open windows. A document goes where it
leaves the least room. When it fits nowhere, the fullest window is emitted; if
that would leave more than ``most_padding`` empty, the start of the document
fills it first, so documents are cut only where padding would be large.
Documents longer than a window fill whole windows, and their rest is placed.

Windows still open at a partition's end are merged: groups of partitions join
their leftovers into full windows, level by level, until one group is left. Its
last tokens form sequences whose lengths are powers of two, which need no
padding.

Memory is bounded by the open windows and the text at hand. NULL and empty
texts hold the end id alone. Repeated rows are packed as often as they occur.
Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.llm import tokens
from ordwise.tables import load

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, part long, ids binary")
SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")[:-1]] + [("ids", pa.binary())])
FAN_IN = 64
# a piece: doc_id, ids before it in its document, its ids, ids of the document
Piece = tuple[int | None, int, bytes, int]


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[:4 * at], total), (doc_id, start + at, ids[4 * at:], total)


def _tokens(piece: Piece) -> int:
    return len(piece[2]) // 4


def best_fit(documents: Iterable[Piece], size: int, open_windows: int, most_padding: int,
             leftovers: list[list[Piece]]) -> Iterator[list[Piece]]:
    """Full windows in order of emission; what stays open is added to ``leftovers``."""
    windows: list[tuple[int, list[Piece]]] = []  # (free, pieces)
    for piece in documents:
        while _tokens(piece) >= size:
            full, piece = _cut(piece, size)
            yield [full]
        while need := _tokens(piece):
            fitting = [w for w in windows if w[0] >= need]
            if fitting:
                best = min(fitting, key=lambda w: w[0])
                windows.remove(best)
                free, pieces = best
            elif len(windows) < open_windows:
                free, pieces = size, []
            else:
                fullest = min(windows, key=lambda w: w[0])
                windows.remove(fullest)
                free, pieces = fullest
                if free > most_padding:
                    filling, piece = _cut(piece, free)
                    pieces.append(filling)
                yield pieces
                continue
            pieces.append(piece)
            if free == need:
                yield pieces
            else:
                windows.append((free - need, pieces))
            break
    leftovers += [pieces for _, pieces in windows]


def merge_leftovers(pieces: Iterable[Piece], size: int, last: bool,
                    leftovers: list[list[Piece]]) -> Iterator[list[Piece]]:
    """Join pieces into full windows; the rest is left over or, at last, cut to powers of two."""
    window: list[Piece] = []
    free = size
    for piece in pieces:
        while _tokens(piece) >= free:
            filling, piece = _cut(piece, free)
            yield [*window, filling]
            window, free = [], size
        if piece[2]:
            window.append(piece)
            free -= _tokens(piece)
    if not last:
        leftovers += [window] if window else []
        return
    rest = size - free
    while rest:
        length = 1 << (rest.bit_length() - 1)
        sequence, room = [], length
        while room:
            piece = window.pop(0)
            if _tokens(piece) > room:
                piece, later = _cut(piece, room)
                window.insert(0, later)
            sequence.append(piece)
            room -= _tokens(piece)
        yield sequence
        rest -= length


def _batches(level: int, part: int, windows: Iterator[list[Piece]],
             leftovers: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
    """Rows of finished windows, then of leftovers, which keep their ids and have no sequence."""
    rows: list[tuple] = []
    for number, window in enumerate(windows):
        offset = 0
        for doc_id, start, ids, total in window:
            rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total,
                         level << 57 | part << 27 | number, offset, None, None))
            offset += len(ids) // 4
        if len(rows) >= 10_000:
            yield _batch(rows)
            rows = []
    rows += [(doc_id, start, len(ids) // 4, None, total, None, None, part, ids)
             for window in leftovers for doc_id, start, ids, total in window]
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)


def pack(docs: DataFrame, tokenizer: str, *, size: int = 4096, open_windows: int = 32,
         most_padding: int = 32, end_id: int = 2) -> DataFrame:
    """The pieces of every document of ``docs`` (doc_id, text) and their places in sequences."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        encoder = tokens.encoder(tokenizer)

        def documents() -> Iterator[Piece]:
            for batch in batches:
                texts = (t.as_py() for t in batch["text"])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
                    yield doc_id, 0, ids + end, len(ids) // 4 + 1

        left: list[list[Piece]] = []
        yield from _batches(0, TaskContext.get().partitionId(),
                            best_fit(documents(), size, open_windows, most_padding, left), left)

    def merger(level: int, last: bool):
        def merge(key: tuple, table: pa.Table) -> pa.Table:
            pieces = zip(*(table[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")))
            left: list[list[Piece]] = []
            return pa.Table.from_batches(
                _batches(level, key[0].as_py(), merge_leftovers(pieces, size, last, left), left), SCHEMA)
        return merge

    with session.few_texts_at_once(docs.sparkSession):
        placed = session.materialize(
            docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(place, PIECES), "packed")
    done = placed.filter(F.col("part").isNull())
    level, parts = 0, placed.agg(F.max("part")).first()[0]
    while parts is not None:
        level, parts = level + 1, parts // FAN_IN
        left = placed.filter(F.col("part").isNotNull()).withColumn("part", F.floor(F.col("part") / FAN_IN))
        merged = left.groupBy("part").applyInArrow(merger(level, parts == 0), PIECES)
        placed = session.materialize(merged, "packed-leftovers")
        done = done.unionByName(placed.filter(F.col("part").isNull()))
        if parts == 0:
            break
    return done.drop("part", "ids")


def run_pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return pack(docs, tokens.tokenizer_path("word_bpe_49k.json", tokenizer_dir))
