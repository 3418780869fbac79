"""Unpack tar, zip and gzip-compressed tar archives held in a file table.

Each archive row becomes one row per regular-file member. Members with an
absolute name or a ``..`` segment are rejected, and an archive that cannot be
read completely yields no members at all; both are reported in a quarantine
with the archive path and a reason. An archive row is bounded by Spark's 2 GB
binary limit; larger archives should be listed by path and opened in the task.
"""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snoutline.session import ship_package, small_side, work_root

UNREADABLE = "unreadable_archive"
MAX_BATCH_BYTES = 16 << 20

_OUT = pa.schema(
    [
        ("archive", pa.string()),
        ("member", pa.string()),
        ("length", pa.int64()),
        ("content", pa.binary()),
        ("reason", pa.string()),
    ]
)


def unsafe_member(name: str) -> bool:
    return name.startswith("/") or ".." in name.replace("\\", "/").split("/")


def _members(path: str, content: bytes) -> Iterator[tuple[str, bytes]]:
    blob = io.BytesIO(content)
    if path.endswith(".zip"):
        with zipfile.ZipFile(blob) as z:
            for info in z.infolist():
                if not info.is_dir():
                    yield info.filename, z.read(info)
    else:
        mode = "r:gz" if path.endswith(".tar.gz") else "r:"
        with tarfile.open(fileobj=blob, mode=mode) as t:
            for info in t:
                if info.isfile():
                    data = t.extractfile(info).read()
                    if len(data) != info.size:
                        raise tarfile.ReadError("short member")
                    yield info.name, data
            # The reader takes a damaged header for the end, but a whole archive ends with a block of zeros.
            t.fileobj.seek(t.offset)
            if any(t.fileobj.read(tarfile.BLOCKSIZE) or b"x"):
                raise tarfile.ReadError("no end of archive after the last member")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members as they are read, some megabytes at a time, and a row with a reason where an archive breaks off."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            rows, held = [], 0
            try:
                for name, data in _members(path, content or b""):
                    if unsafe_member(name):
                        rows.append({"archive": path, "member": name, "reason": "unsafe_member"})
                        continue
                    rows.append({"archive": path, "member": name, "length": len(data), "content": data})
                    held += len(data)
                    if held >= MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_OUT)
                        rows, held = [], 0
            except Exception as exc:
                rows.append({"archive": path, "reason": f"{UNREADABLE}: {type(exc).__name__}"})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_OUT)


def extract_archives(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(members, quarantine)`` from the archive rows of a ``path, content`` file table.

    ``members``: ``archive, member, length, content``; ``quarantine``:
    ``archive, member, reason``. Rows that are not archives give nothing. Archives are unpacked once, into the work folder.
    """
    ship_package(files.sparkSession)
    work_root(files.sparkSession)
    archives = files.where(F.col("path").rlike(r"\.(tar|zip|tar\.gz)$"))
    unpacked = archives.select("path", "content").mapInArrow(
        _unpack, "archive string, member string, length long, content binary, reason string"
    ).checkpoint()
    broken = unpacked.where(F.col("reason").startswith(UNREADABLE)).select("archive").distinct()
    # What came out of an archive before it broke off does not count.
    whole = unpacked.join(small_side(broken, broken.count()), "archive", "left_anti")
    members = whole.where(F.col("reason").isNull()).drop("reason")
    quarantine = whole.unionByName(unpacked.where(F.col("reason").startswith(UNREADABLE))).where(F.col("reason").isNotNull())
    return members, quarantine.select("archive", "member", "reason")
