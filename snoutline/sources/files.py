"""File-per-row sinks and readers: sidecars, image files and archive members.

Spark writes tables as part files; some outputs of the dataset jobs are one
file per row instead (an image and its JSON sidecar). ``write_files`` does this
inside the executors with ``pyarrow.fs``, so the root can be any file system
every executor can reach (a shared mount, HDFS, or an object store URI). Each
file is first written under a temporary name and then moved into place, so a
retried task never leaves a half-written file under the final name.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_RESULT_SCHEMA = "name string, bytes long, error string"
#: Subfolders of a folder with very many files: tasks that write to different ones do not wait for each other.
SUBFOLDERS = 1024
MAX_FILES_PER_BATCH = 1000
MAX_BYTES_PER_BATCH = 8 << 20


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system on which Spark finds it, so that tasks write where Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def filesystem_for(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path on it that a qualified path names; a path without a scheme is local."""
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def _write_batches(batches: Iterator[pa.RecordBatch], root: str, name_col: str, content_col: str, spread: bool) -> Iterator[pa.RecordBatch]:
    fs, top = filesystem_for(root)
    fs.create_dir(top, recursive=True)
    made, attempt = {top}, uuid.uuid4().hex
    for batch in batches:
        names = batch.column(name_col).to_pylist()
        contents = batch.column(content_col).to_pylist()
        written, errors = [], []
        for name, content in zip(names, contents):
            if name is None or content is None or "/" in name or name in ("", ".", ".."):
                written.append(0)
                errors.append("invalid_row")
                continue
            data = content.encode("utf-8") if isinstance(content, str) else bytes(content)
            base = f"{top}/{zlib.crc32(name.encode('utf-8')) % SUBFOLDERS:03x}" if spread else top
            if base not in made:
                fs.create_dir(base, recursive=True)
                made.add(base)
            final = f"{base}/{name}"
            staging = f"{base}/.{name}.{attempt}.tmp"
            try:
                with fs.open_output_stream(staging) as out:
                    out.write(data)
                fs.move(staging, final)
                written.append(len(data))
                errors.append(None)
            except OSError as exc:
                written.append(0)
                errors.append(f"write_failed: {exc}")
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(written, pa.int64()), pa.array(errors, pa.string())],
            names=["name", "bytes", "error"],
        )


def write_files(df: DataFrame, root: str, name_col: str, content_col: str, named_by_content: bool = False, spread: bool = False) -> DataFrame:
    """Write each row's ``content_col`` (binary or text) to ``root/<name_col>``.

    Lazy: returns ``name, bytes, error`` per row once an action runs. Rows that
    share a name are reduced to one first, so the outcome does not depend on
    which task finishes last. With ``named_by_content`` such rows hold the same
    content, and need no shuffle for it. With ``spread`` the files go to subfolders
    of ``root`` by a checksum of their names, which suits millions of files: each
    subfolder is filled by one task, and a task fills one after the other.
    """
    from snoutline.session import ship_package, shuffle_partitions

    ship_package(df.sparkSession)
    root = qualified(df.sparkSession, root)
    rows = df.select(F.col(name_col).alias("_name"), F.col(content_col).alias("_content"))
    if not named_by_content:
        rows = rows.dropDuplicates(["_name"])
    if spread:
        # The number is given, as adaptive execution counts bytes: small files would go to one task more than there are cores.
        folder = F.crc32("_name") % SUBFOLDERS
        rows = rows.repartition(shuffle_partitions(df.sparkSession), folder).sortWithinPartitions(folder)
    return rows.mapInArrow(lambda it: _write_batches(it, root, "_name", "_content", spread), WRITE_RESULT_SCHEMA)


def commit_files(df: DataFrame, root: str, name_col: str, content_col: str, named_by_content: bool = False, spread: bool = False) -> dict[str, int]:
    """Run ``write_files`` and return counts of written files and of rows without a usable name or content.

    A file that could not be written stops the job, as its readers would miss it.
    """
    refused = F.col("error").startswith("write_failed")
    result = write_files(df, root, name_col, content_col, named_by_content, spread).agg(
        F.count(F.when(F.col("error").isNull(), 1)).alias("written"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
        F.max(F.when(refused, F.concat_ws(": ", "name", "error"))).alias("refused"),
    ).first()
    if result["refused"]:
        raise OSError(result["refused"])
    return {"written": int(result["written"]), "failed": int(result["failed"])}


def _listed(fs: pafs.FileSystem, folder: str) -> list[pafs.FileInfo]:
    """What a folder holds, without names that start with ``.`` or ``_``."""
    return [f for f in fs.get_file_info(pafs.FileSelector(folder)) if not f.base_name.startswith((".", "_"))]


def read_contents(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """``file_name, content`` of the files in ``root`` and its subfolders whose names match ``glob``.

    Tasks list the folders, so the number of files is no matter of the driver's memory.
    """
    from snoutline.session import shuffle_partitions, ship_package

    ship_package(spark)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                fs, base = filesystem_for(folder)
                found = [f for f in _listed(fs, base) if f.type == pafs.FileType.Directory or fnmatchcase(f.base_name, glob)]
                yield pa.RecordBatch.from_pydict({"path": pa.array([f.path for f in found], pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = filesystem_for(root)
        names, contents, size = [], [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                info = fs.get_file_info(path)
                inside = _listed(fs, path) if info.type == pafs.FileType.Directory else [info]
                for file in inside:
                    if file.type != pafs.FileType.File or not fnmatchcase(file.base_name, glob):
                        continue
                    with fs.open_input_stream(file.path) as f:
                        contents.append(f.read())
                    names.append(file.base_name)
                    size += len(contents[-1])
                    if len(names) >= MAX_FILES_PER_BATCH or size >= MAX_BYTES_PER_BATCH:
                        yield _named_contents(names, contents)
                        names, contents, size = [], [], 0
        if names:
            yield _named_contents(names, contents)

    root = qualified(spark, root)
    top = spark.createDataFrame([(root,)], "path string").mapInArrow(entries, "path string")
    return top.repartition(shuffle_partitions(spark), "path").mapInArrow(read, "file_name string, content binary")


def _named_contents(names: list[str], contents: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(contents, pa.binary())], names=["file_name", "content"])


def read_texts(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """``file_name, text`` of the files that ``read_contents`` finds."""
    return read_contents(spark, root, glob).select("file_name", F.col("content").cast("string").alias("text"))


def read_json_files(spark: SparkSession, root: str, schema: T.StructType, glob: str = "*.json") -> DataFrame:
    """One row per multi-line JSON file in ``root`` or its subfolders, with ``stem`` (file name before ``.json``) and ``_corrupt_record``."""
    full = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    parsed = read_texts(spark, root, glob).select("file_name", F.from_json("text", full, options).alias("parsed"))
    return parsed.where("parsed IS NOT NULL").select("parsed.*", F.regexp_replace("file_name", r"\.json$", "").alias("stem"))


def scan_files(spark: SparkSession, root: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """A folder tree as a table: ``path, modification_time, length, content`` (one row per file).

    Spark's ``binaryFile`` source skips empty files and names starting with ``_``
    or ``.``; its glob applies to base names and is case-sensitive.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
