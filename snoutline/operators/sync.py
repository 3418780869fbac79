"""Mirroring a remote image folder: which files changed since the local copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_files(listings: DataFrame) -> DataFrame:
    """Per poll, remote files missing locally or strictly newer than the local copy.

    ``listings`` holds ``listed_at, side ('remote' or 'local'), path, mtime``.
    Exact repeated rows count once. Returns ``listed_at, path, remote_mtime,
    local_mtime`` (null when the file is missing locally).
    """
    rows = listings.select("listed_at", "side", "path", "mtime").dropDuplicates()
    remote = rows.where(F.col("side") == "remote").select(
        "listed_at", "path", F.col("mtime").alias("remote_mtime")
    )
    local = rows.where(F.col("side") == "local").groupBy("listed_at", "path").agg(
        F.max("mtime").alias("local_mtime")
    )
    joined = remote.join(local, ["listed_at", "path"], "left")
    changed = F.col("local_mtime").isNull() | (F.col("local_mtime") < F.col("remote_mtime"))
    return joined.where(changed).select("listed_at", "path", "remote_mtime", "local_mtime")
