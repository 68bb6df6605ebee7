"""Raw files in the shared checkpoint folder, written and read inside tasks.

Spark's own readers and writers cover tables. Archives with byte offsets need
plain files, which tasks reach through ``pyarrow.fs`` at whatever store the
folder's URI names (a local path, HDFS, S3 or GCS).
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs as pafs


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path behind ``uri``; ``file:/x`` and ``/x`` are local."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_name(folder: str, prefix: str, suffix: str) -> str:
    """A file name no other attempt of a task uses, so a retry never meets half a file."""
    return f"{folder.rstrip('/')}/{prefix}-{uuid.uuid4().hex}{suffix}"


def make_folder(uri: str) -> None:
    fs, path = locate(uri)
    fs.create_dir(path, recursive=True)


def coalesced_ranges(spans: list[tuple[int, int]], gap: int, most: int) -> list[tuple[int, int]]:
    """Join sorted (offset, length) spans into (offset, length) reads.

    Neighbours at most ``gap`` bytes apart share a read unless it would pass
    ``most`` bytes; a single longer span is one read.
    """
    reads: list[list[int]] = []
    for offset, length in spans:
        end = offset + length
        if reads and offset - reads[-1][1] <= gap and end - reads[-1][0] <= most:
            reads[-1][1] = max(reads[-1][1], end)
        else:
            reads.append([offset, end])
    return [(start, end - start) for start, end in reads]
