"""Streaming mirror of a remote image folder.

Each poll lists the remote and the local folder; the listings arrive as a
stream in ascending ``listed_at``. A poll's rows may be spread over several
micro-batches, but all of them arrive before any row of the next poll. So a
poll is complete once a row of a later poll has been seen, and the final poll
is complete when the stream ends (``flush``).

Every batch stages its rows by poll (a replayed
batch overwrites its own partitions), then decides the changed files of every poll
that has become complete, writing each poll's copy actions to that poll's
partition of the action table. Which polls were seen and decided is kept in two
tables of a few rows, so a batch reads only listings that wait for a decision. Copies run in the executors; a failed copy is
recorded with its error and the stream goes on. Deciding a poll twice writes
the same partition again, so replays and restarts add nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snoutline.operators.registry import read_or_empty
from snoutline.operators.sync import changed_files
from snoutline.session import ship_package
from snoutline.sources.files import filesystem_for, qualified
from snoutline.sources.tables import SCHEMAS

STAGED_SCHEMA = T.StructType([*SCHEMAS["sync_listings"].fields, T.StructField("batch_id", T.LongType())])
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("remote_mtime", T.TimestampNTZType()),
        T.StructField("local_mtime", T.TimestampNTZType()),
        T.StructField("copied", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)
POLL_SCHEMA = T.StructType([T.StructField("listed_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])


def _put_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write rows so that a retried batch replaces what it wrote before."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def file_copier(spark: SparkSession, remote_root: str, local_root: str) -> Callable[[str], str | None]:
    """Copy ``remote_root/path`` to ``local_root/path``, on the file systems where Spark finds them; returns an error text or None."""
    remote_root, local_root = qualified(spark, remote_root), qualified(spark, local_root)

    def copy(path: str) -> str | None:
        try:
            src_fs, src = filesystem_for(remote_root)
            dst_fs, dst = filesystem_for(local_root)
            target = f"{dst}/{path}"
            dst_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
            pafs.copy_files(f"{src}/{path}", target, source_filesystem=src_fs, destination_filesystem=dst_fs)
            return None
        except Exception as exc:
            return f"{type(exc).__name__}: {exc}"

    return copy


def _copy_batches(batches: Iterator[pa.RecordBatch], copy: Callable[[str], str | None]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = [copy(p) for p in batch.column("path").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("path"),
                batch.column("remote_mtime"),
                batch.column("local_mtime"),
                pa.array([e is None for e in errors], pa.bool_()),
                pa.array(errors, pa.string()),
                batch.column("listed_at"),
            ],
            schema=pa.schema(
                [
                    ("path", pa.string()),
                    ("remote_mtime", batch.schema.field("remote_mtime").type),
                    ("local_mtime", batch.schema.field("local_mtime").type),
                    ("copied", pa.bool_()),
                    ("error", pa.string()),
                    ("listed_at", batch.schema.field("listed_at").type),
                ]
            ),
        )


class MirrorJob:
    """Staging, decisions and copy log of one mirror stream, under one folder."""

    def __init__(self, root: str, copy: Callable[[str], str | None] | None = None):
        self.root = root
        self.copy = copy

    @property
    def staged_path(self) -> str:
        return f"{self.root}/staged"

    @property
    def actions_path(self) -> str:
        return f"{self.root}/actions"

    def staged(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.staged_path, STAGED_SCHEMA)

    def actions(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.actions_path, ACTION_SCHEMA)

    def polls(self, spark: SparkSession, name: str) -> DataFrame:
        """Times of the polls that were ``seen`` or ``decided``: a few rows, kept apart from the listings."""
        return read_or_empty(spark, f"{self.root}/{name}", POLL_SCHEMA)

    def decide(self, spark: SparkSession, polls: list) -> None:
        """Compute, copy and record the changed files of the given complete polls; only their listings are read."""
        ship_package(spark)
        changed = changed_files(self.staged(spark).where(F.col("listed_at").isin(polls)).drop("batch_id"))
        if self.copy is None:
            done = changed.withColumn("copied", F.lit(False)).withColumn("error", F.lit("no_copier"))
        else:
            copy = self.copy
            done = changed.select("path", "remote_mtime", "local_mtime", "listed_at").mapInArrow(
                lambda it: _copy_batches(it, copy), ACTION_SCHEMA
            )
        _put_partitions(done.select(*[f.name for f in ACTION_SCHEMA.fields]), self.actions_path, "listed_at")
        # A poll is decided even when nothing changed in it.
        decided = spark.createDataFrame([(p, 0) for p in polls], POLL_SCHEMA)
        decided.coalesce(1).write.mode("append").partitionBy("batch_id").parquet(f"{self.root}/decided")

    def _open_polls(self, spark: SparkSession) -> list:
        """Polls with staged listings that are not decided yet, oldest first."""
        decided = {r.listed_at for r in self.polls(spark, "decided").collect()}
        return sorted({r.listed_at for r in self.polls(spark, "seen").collect()} - decided - {None})

    def process_batch(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        _put_partitions(rows, self.staged_path, "listed_at", "batch_id")
        _put_partitions(rows.select("listed_at", "batch_id").distinct(), f"{self.root}/seen", "batch_id")
        # The newest poll may still be arriving.
        complete = self._open_polls(spark)[:-1]
        if complete:
            self.decide(spark, complete)

    def flush(self, spark: SparkSession) -> None:
        """Decide every staged poll not decided yet; run when the stream has ended."""
        pending = self._open_polls(spark)
        if pending:
            self.decide(spark, pending)


def start_mirror(listings: DataFrame, job: MirrorJob, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = listings.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        job.process_batch(spark, batch, int(batch_id))

    writer = listings.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def listing_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None, glob: str = "*.parquet"
) -> DataFrame:
    """Folder listings landing as Parquet files in ``folder`` (those matching ``glob``), as a stream."""
    reader = spark.readStream.schema(SCHEMAS["sync_listings"]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
