"""Folder-sync job: remote files that are missing or newer locally, per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snoutline.operators.sync import changed_files
from snoutline.sources.tables import read_table


def changed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, remote files missing locally or newer than the local copy."""
    return changed_files(read_table(spark, folder, "sync_listings"))


CHANGED_FILES_SQL = """
WITH l AS (SELECT DISTINCT listed_at, side, path, mtime FROM sync_listings),
r AS (SELECT listed_at, path, mtime AS remote_mtime FROM l WHERE side = 'remote'),
c AS (SELECT listed_at, path, max(mtime) AS local_mtime FROM l WHERE side = 'local' GROUP BY listed_at, path)
SELECT r.listed_at, r.path, r.remote_mtime, c.local_mtime
FROM r LEFT JOIN c ON c.listed_at = r.listed_at AND c.path = r.path
WHERE c.local_mtime IS NULL OR c.local_mtime < r.remote_mtime
"""
