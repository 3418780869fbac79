"""Write web pages to WARC archives, and read such archives.

Pages are sorted by key over all tasks, so the same pages give the same files. Each task
writes one gzip member per record and begins a new file once the compressed one is full. A page whose
content an earlier page has too becomes a ``revisit`` record, which holds the headers only.

Files are written under temporary names of their task attempt. Spark keeps the file list of
successful attempts only; these files then get their final names, and the list is stored as the archive's
manifest. An archive without a manifest is unfinished, and readers open only files that it names.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.llm.common import read, settle
from snoutline.session import new_work_dir, ship_package, shuffle_partitions
from snoutline.sources.files import filesystem_for, qualified

#: Compressed bytes after which a file is closed.
FILE_BYTES = 1 << 30
#: Shorter contents are stored again each time: a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
#: The time stamped on records of pages that carry none.
UNDATED = "1970-01-01T00:00:00Z"

_FILES = "staged string, file string, records long, bytes long, sha256 string"
_RECORDS = "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_BATCH_BYTES = 1 << 24


def _record_id(key: str | None) -> str:
    return "<urn:page>" if key is None else f"<urn:page:{quote(key, safe='')}>"


def _key(record_id: str) -> str | None:
    name = record_id.strip("<>").removeprefix("urn:page")
    return unquote(name[1:]) if name else None


def _record(kind: str, fields: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    raw = f"WARC/1.1\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def _page_record(key: str | None, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """``first`` is the record id of the page that holds the same content, if this one only refers to it."""
    fields = {
        "WARC-Record-ID": _record_id(key),
        "WARC-Target-URI": _record_id(key)[1:-1] if url is None else "".join(c if " " < c != "\x7f" else quote(c) for c in url),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": first}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    return _record("response" if first is None else "revisit", fields, block)


class _RollingFiles:
    """The files of one task attempt: each is closed and listed once it holds ``limit`` compressed bytes."""

    def __init__(self, root: str, staging: str, date: str, limit: int):
        self.fs, self.base = filesystem_for(root)
        self.staging = staging
        self.date, self.limit, self.out, self.done = date, limit, None, []
        context = TaskContext.get()
        self.part, self.attempt = context.partitionId(), context.taskAttemptId()

    def add(self, record: bytes) -> None:
        if self.out is None:
            name = f"pages-{self.part:05d}-{len(self.done):05d}.warc.gz"
            self.names = f"{self.staging}/{self.attempt}-{name}", name
            self.fs.create_dir(f"{self.base}/{self.staging}", recursive=True)
            self.out, self.sha, self.records, self.size = self.fs.open_output_stream(f"{self.base}/{self.names[0]}", compression=None), hashlib.sha256(), 0, 0
            about = {"WARC-Record-ID": f"<urn:file:{name}>", "WARC-Date": self.date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
            self._write(_record("warcinfo", about, b"format: WARC File Format 1.1\r\n"))
        self._write(record)
        self.records += 1
        if self.size >= self.limit:
            self.close()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.sha.update(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((*self.names, self.records, self.size, self.sha.hexdigest()))
            self.out = None


def _write_sorted(batches: Iterator[pa.RecordBatch], root: str, staging: str, date: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Write sorted rows; a row without payload says that the pages of its key and digest, which follow, only refer to ``first``."""
    files, refers = _RollingFiles(root, staging, date, limit), None
    for batch in batches:
        for key, digest, first, url, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if payload is None:
                refers = key, digest, _record_id(first)
                continue
            same = refers is not None and refers[:2] == (key, digest)
            files.add(_page_record(key, url, payload, digest, refers[2] if same else None, date))
    files.close()
    names = ["staged", "file", "records", "bytes", "sha256"]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*files.done, strict=True) if files.done else [[]] * 5, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=names)


def _publish(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """Give staged files their final names. A retried task finds those that are done and goes on."""
    fs, base = filesystem_for(root)
    for batch in batches:
        for staged, name in zip(batch["staged"].to_pylist(), batch["file"].to_pylist(), strict=True):
            if fs.get_file_info(f"{base}/{staged}").is_file:
                fs.move(f"{base}/{staged}", f"{base}/{name}")
            elif not fs.get_file_info(f"{base}/{name}").is_file:
                raise FileNotFoundError(f"{base}/{staged}")
        yield batch


def write_archive(
    pages: DataFrame, root: str, key: str = "page_id", url: str = "url", payload: str = "html", date: str = UNDATED, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write one record per row of ``pages`` to gzipped WARC files in ``root``, and return the manifest.

    The payload is text (stored as UTF-8) or bytes; null is an empty payload. Of pages with equal payloads of at least
    100 bytes, that with the smallest key holds the payload and the others refer to it; rows that repeat both key and
    payload are written alike. A null key comes first in order but never is the smallest one. A page without an address
    gets its record id as one. Other columns are not stored. An empty table gives an archive without files.
    ``root`` must not hold an archive yet.
    """
    spark = pages.sparkSession
    ship_package(spark)
    root = qualified(spark, root)
    content = F.coalesce(pages[payload].cast("binary"), F.lit(b""))
    rows = pages.select(pages[key].alias("key"), F.sha2(content, 256).alias("digest"), pages[url].cast("string").alias("url"), content.alias("payload"))
    long = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("key", "digest")
    # Only contents that occur more than once are joined; a very frequent one is split by adaptive execution.
    shared = long.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = settle(long.join(shared, "digest").where(~F.col("key").eqNullSafe(F.col("first"))).select("key", "digest", "first"))
    # A revisit travels as a row of its own to the page it is about, so the payloads are shuffled once.
    marks = revisits.select("key", "digest", F.col("first").cast("string"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
    both = rows.select("key", "digest", F.lit(None).cast("string").alias("first"), "url", "payload").unionByName(marks)
    placed = both.repartitionByRange(shuffle_partitions(spark), "key", "digest").sortWithinPartitions("key", "digest", F.col("payload").isNotNull(), "url")
    placed = placed.withColumn("key", F.col("key").cast("string"))
    staging = f"staging-{uuid.uuid4().hex[:12]}"
    placed.mapInArrow(lambda it: _write_sorted(it, root, staging, date, file_bytes), _FILES).write.parquet(f"{root}/{staging}/files")
    staged = spark.read.schema(_FILES).parquet(f"{root}/{staging}/files")
    staged.mapInArrow(lambda it: _publish(it, root), _FILES).drop("staged").write.parquet(f"{root}/manifest")
    fs, base = filesystem_for(root)
    fs.delete_dir(f"{base}/{staging}")
    return spark.read.parquet(f"{root}/manifest")


def _header(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _records(stream) -> Iterator[tuple]:
    """The pages of one archive file, each checked against its digests."""
    data = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while version := data.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a record: {version[:40]!r}")
        fields = _header(iter(data.readline, b""))
        block = data.read(int(fields["content-length"]))
        kind = fields["warc-type"]
        if kind not in ("response", "revisit"):
            continue
        inner = io.BytesIO(block)
        inner.readline()
        size = int(_header(iter(inner.readline, b""))["content-length"])
        payload, digest = inner.read() if kind == "response" else None, fields["warc-payload-digest"].removeprefix("sha256:")
        whole = fields["warc-block-digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        if not whole or payload is not None and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        refers = fields.get("warc-refers-to")
        yield _key(fields["warc-record-id"]), fields["warc-target-uri"], kind, refers and _key(refers), size, digest, payload


def _read_files(batches: Iterator[pa.RecordBatch], root: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    fs, base = filesystem_for(root)
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in _RECORDS.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    for batch in batches:
        for name in batch["file"].to_pylist():
            rows, held = [], 0
            with fs.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for record in _records(stream):
                    rows.append(record if payloads else (*record[:-1], None))
                    held += 200 + (len(record[-1] or b"") if payloads else 0)
                    if held >= _BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
            if rows:
                yield packed(rows)


def read_archive(spark: SparkSession, root: str, payloads: bool = True) -> DataFrame:
    """One row per page record of the archive in ``root``; a damaged record stops the job.

    ``key`` (text), ``url``, ``record_type`` (``response`` or ``revisit``), ``refers_to`` (the key of the page that holds a
    revisit's content), ``payload_bytes`` and ``payload_digest`` (SHA-256) of the full content, and ``payload``, which is
    null for revisits and without ``payloads``. Each task reads whole files, one record at a time.
    """
    ship_package(spark)
    root = qualified(spark, root)
    files = spark.read.parquet(f"{root}/manifest").select("file")
    spread = files.repartition(shuffle_partitions(spark), "file")
    return spread.mapInArrow(lambda it: _read_files(it, root, payloads), _RECORDS)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive in the work folder and list the records read back from it."""
    root = new_work_dir(spark, "web-archive")
    write_archive(read(spark, folder, "pages"), root)
    return read_archive(spark, root, payloads=False).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
