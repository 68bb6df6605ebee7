"""Token files: documents' ids compressed one by one with a shared dictionary.

A zstandard dictionary is trained on the serialized ids of a bounded sample of
documents, so that even short documents compress well alone. Files hold the
documents in ascending doc_id order:

    magic, dictionary hash        header
    one zstandard frame each      ids, unsigned little-endian
    offset index                  doc_id, offset, length, ids per document
    index length, magic           trailer

Any document is found through the offset index and read alone. A reader checks
the dictionary against the hash. Each attempt of a task writes files of its
own; only the files that the returned table names count.

NULL and empty texts hold the end id alone. A NULL doc_id sorts first. Repeated
rows are stored as often as they occur. An empty table writes no file. Extra
columns are ignored.
"""

from __future__ import annotations

import hashlib
import itertools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ordwise import session
from ordwise.llm import store, tokens
from ordwise.tables import load

MAGIC = b"TOKFILE1"
NO_ID = np.iinfo("<i8").min
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u8"), ("n_tokens", "<u8")])
FILES = "shard long, file string, n_tokens long"
DICTIONARY_BYTES = 112_640
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 1000, 16_384


def _serialized(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _id_width(path: str) -> int:
    return 2 if tokens.encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else 4


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = SAMPLE_DOCUMENTS) -> bytes:
    """A dictionary from the ids of the ``sample`` documents lowest in a hash order.

    At most SAMPLE_BYTES of a document's ids are used, so what reaches the
    driver is bounded. Samples too small to train on serve as the dictionary
    themselves.
    """
    width = _id_width(tokenizer)
    chosen = docs.filter(F.length("text") > 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(
        F.substring("text", 1, SAMPLE_BYTES).alias("text"))
    texts = (row["text"] for row in chosen.toLocalIterator())
    samples = [_serialized(ids, width)[:SAMPLE_BYTES] for ids in tokens.encoder(tokenizer).encode(texts)]
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _compression_dict(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if len(raw) >= 8 else None


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int = 2,
                      level: int = 3) -> tuple[DataFrame, bytes]:
    """Write all of ``docs`` (doc_id, text); returns (shard, file, n_tokens) and the dictionary.

    Shards follow each other in doc_id order.
    """
    store.make_folder(folder)
    raw = train_dictionary(docs, tokenizer)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        width, encoder = _id_width(tokenizer), tokens.encoder(tokenizer)
        packer = zstandard.ZstdCompressor(level=level, dict_data=_compression_dict(raw))
        end = np.array([end_id], "<u4").tobytes()
        name = store.new_name(folder, "ids", ".tok")
        fs, path = store.locate(name)
        index, total = [], 0
        with fs.open_output_stream(path, compression=None) as out:
            out.write(MAGIC + bytes([width]) + hashlib.sha256(raw).digest())
            at = len(MAGIC) + 33
            for batch in itertools.chain([first], batches):
                texts = (t.as_py() for t in batch["text"])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
                    frame = packer.compress(_serialized(ids + end, width))
                    out.write(frame)
                    count = len(ids) // 4 + 1
                    index.append((NO_ID if doc_id is None else doc_id, at, len(frame), count))
                    at += len(frame)
                    total += count
            table = np.array(index, INDEX).tobytes()
            out.write(table + struct.pack("<Q", len(table)) + MAGIC)
        shard = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [name], "n_tokens": [total]})

    return session.materialize(ordered.mapInArrow(write, FILES), "token-files"), raw


class TokenFile:
    """One token file; ``ids(i)`` reads the i-th document alone."""

    def __init__(self, name: str, dictionary: bytes) -> None:
        fs, path = store.locate(name)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        length, = struct.unpack("<Q", self.file.read_at(8, size - 8 - len(MAGIC)))
        head = self.file.read_at(len(MAGIC) + 33, 0)
        if head[:len(MAGIC)] != MAGIC or head[len(MAGIC) + 1:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was not written with this dictionary")
        self.width = head[len(MAGIC)]
        self.index = np.frombuffer(self.file.read_at(length, size - 8 - len(MAGIC) - length), INDEX)
        self.unpacker = zstandard.ZstdDecompressor(dict_data=_compression_dict(dictionary))

    def _decode(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(self.unpacker.decompress(frame), f"<u{self.width}").astype("<u4")

    def ids(self, i: int) -> np.ndarray:
        return self._decode(self.file.read_at(int(self.index["length"][i]), int(self.index["offset"][i])))

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) of all documents, read in long stretches."""
        spans = list(zip(self.index["offset"].tolist(), self.index["length"].tolist()))
        at = 0
        for start, size in store.coalesced_ranges(spans, 0, 1 << 23):
            data = self.file.read_at(size, start)
            while at < len(spans) and spans[at][0] < start + size:
                offset, length = spans[at][0] - start, spans[at][1]
                doc_id = int(self.index["doc_id"][at])
                yield None if doc_id == NO_ID else doc_id, self._decode(data[offset:offset + length])
                at += 1


def describe_token_files(files: DataFrame, dictionary: bytes) -> DataFrame:
    """Per document read back: doc_id, start, n_tokens and the CRC-32 of its ids."""
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)  # one row per file
    placed = files.select("shard", "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["base"].to_pylist()):
                rows = []
                for doc_id, ids in TokenFile(name, dictionary):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return placed.repartition(tasks, "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files and describe what the files hold."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    path = tokens.tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    files, dictionary = write_token_files(docs, session.new_work_dir(spark, "tokens"), path)
    return describe_token_files(files, dictionary)
