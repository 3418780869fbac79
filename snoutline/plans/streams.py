"""Streaming jobs run to completion over a folder of input tables.

Each job reads its table as a stream (``availableNow``), so the same code serves
a continuously fed landing folder, and returns the rows it emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snoutline.operators.registry import ReportStore
from snoutline.plans.matching import POINT_IN_TIME_MATCHES_SQL
from snoutline.plans.sync import CHANGED_FILES_SQL
from snoutline.session import new_work_dir
from snoutline.sources.tables import table_path
from snoutline.streaming import reports as report_streaming
from snoutline.streaming import sync as sync_streaming


def landing(spark: SparkSession, folder: str, name: str) -> tuple[str, None, str]:
    """Where a table's files land, for a stream: a table is a folder of part files or a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(folder, name), None, "*.parquet") if status.isDirectory() else (folder, None, f"{name}.parquet")


def stream_match_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the reports table through search-then-register; return every emitted match."""
    work = new_work_dir(spark, "report-stream")
    store = ReportStore(f"{work}/store")
    stream = report_streaming.report_stream(spark, *landing(spark, folder, "reports"))
    query = report_streaming.start_report_matching(stream, store, f"{work}/checkpoint")
    query.awaitTermination()
    return report_streaming.emitted_matches(spark, store)


def stream_changed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder listings through the mirror job; return each poll's changed files.

    Copies go from ``<work>/remote`` to ``<work>/local``; the listings describe
    files that are not present here, so every copy is logged as failed and the
    stream carries on.
    """
    work = new_work_dir(spark, "mirror-stream")
    job = sync_streaming.MirrorJob(f"{work}/state", sync_streaming.file_copier(spark, f"{work}/remote", f"{work}/local"))
    stream = sync_streaming.listing_stream(spark, *landing(spark, folder, "sync_listings"))
    query = sync_streaming.start_mirror(stream, job, f"{work}/checkpoint")
    query.awaitTermination()
    job.flush(spark)
    return job.actions(spark).select("listed_at", "path", "remote_mtime")


STREAMED_MATCHES_SQL = f"""
SELECT query_report_id, rank, match_report_id, similarity FROM ({POINT_IN_TIME_MATCHES_SQL})
"""

STREAMED_CHANGES_SQL = f"SELECT listed_at, path, remote_mtime FROM ({CHANGED_FILES_SQL})"
