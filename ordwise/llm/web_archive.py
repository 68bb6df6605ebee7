"""WARC archives with an index, read back by byte ranges.

Tasks write one gzip member per record into archive files in the shared
checkpoint folder and return an index row for each: file, offset, length, url
and payload digest. The index is stored as a table and is all a reader needs:
``read_records`` takes any selection of its rows, sorts them by place, joins
neighbours into longer byte-range reads and parses the records.

A payload of at least ``min_revisit`` bytes is stored once, in the response
record of the largest page_id; its other pages get revisit records that name
that response. Every attempt of a task writes files of its own, and only those
named in the stored index count, so retried tasks leave no wrong record.

NULL html is an empty payload, a NULL url leaves out the target header, and
control characters in urls are percent-encoded there. An empty table writes
no file. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.llm import store
from ordwise.tables import load

INDEX = "page_id long, url string, payload_digest string, file string, offset long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30
READ_GAP, READ_BYTES = 1 << 16, 1 << 23


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int,
                refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit (``refers_to`` given) holds headers only."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {target}")
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str, *, date: str = "2026-01-01T00:00:00Z",
                   min_revisit: int = 1000, level: int = 4) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns the stored index."""
    store.make_folder(folder)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    p = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    shared = (
        p.filter(F.col("size") >= min_revisit).groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    )
    revisit = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    linked = p.join(shared, "digest", "left").select(
        "page_id", "url", "digest", "size", revisit.alias("refers_to"),
        F.when(revisit.isNull(), F.col("payload")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = name = None
        at = 0
        try:
            for batch in batches:
                rows = []
                for r in batch.to_pylist():
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = store.new_name(folder, "pages", ".warc.gz"), 0
                        fs, path = store.locate(name)
                        out = fs.open_output_stream(path, compression=None)
                    packer = zlib.compressobj(level, wbits=31)
                    raw = warc_record(r["page_id"], r["url"], r["payload"] or b"", r["digest"], r["size"],
                                      r["refers_to"], date)
                    member = packer.compress(raw) + packer.flush()
                    out.write(member)
                    rows.append((r["page_id"], r["url"], r["digest"], name, at, len(member)))
                    at += len(member)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("page_id", "url", "payload_digest", "file", "offset", "length"), r)) for r in rows],
                    schema=_schema(INDEX))
        finally:
            if out is not None:
                out.close()

    return session.materialize(linked.mapInArrow(write, INDEX), "warc-index")


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in ddl.split(", "))])


def read_records(index: DataFrame, tasks: int | None = None) -> DataFrame:
    """Read the records that ``index`` rows name and describe each from its bytes.

    Rows are dealt out by file and stretch of the file, so one large archive is
    read by many tasks, each moving forward through its stretches.
    """
    stretch = F.floor(F.col("offset") / F.lit(READ_BYTES))
    tasks = tasks or max(index.sparkSession.sparkContext.defaultParallelism * 2, 8)
    placed = index.select("file", "offset", "length").repartition(tasks, "file", stretch) \
        .sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                spans.setdefault(file, []).append((offset, length))
            for file, wanted in spans.items():
                fs, path = store.locate(file)
                with fs.open_input_file(path) as f:
                    left = iter(wanted)
                    span = next(left)
                    for start, size in store.coalesced_ranges(wanted, READ_GAP, READ_BYTES):
                        f.seek(start)
                        data = f.read(size)
                        rows = []
                        while span and span[0] + span[1] <= start + size:
                            at = span[0] - start
                            rows.append(_described(zlib.decompress(data[at:at + span[1]], wbits=31)))
                            span = next(left, None)
                        yield pa.RecordBatch.from_pylist(rows, schema=_schema(RECORDS))

    return placed.mapInArrow(read, RECORDS)


def _described(raw: bytes) -> dict:
    warc, http, payload = parse_record(raw)

    def page(name: str) -> int | None:
        number = warc.get(name, "").rpartition(":")[2].rstrip(">")
        return int(number) if number else None

    revisit = warc["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
        "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
        else hashlib.sha1(payload).hexdigest(),
        "record_type": warc["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, then describe each from what the archives hold."""
    index = write_archives(load(spark, tables_dir, "pages"), session.new_work_dir(spark, "warc"))
    return read_records(index)
