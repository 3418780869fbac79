"""Versions of a file tree, each content stored once.

A version is a list of paths with the digests of their contents. Contents lie in a table of their own, by digest, so
that a file that many paths or versions hold takes up space once, and a new version adds only what is new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snoutline.session import work_root
from snoutline.sources.versions import VersionedTable

_CONTENTS = T.StructType([T.StructField("digest", T.StringType()), T.StructField("content", T.BinaryType()), T.StructField("batch_id", T.LongType())])
_FILES = T.StructType([T.StructField(c, T.StringType()) for c in ("version", "path", "digest")] + [T.StructField("batch_id", T.LongType())])


def _next_batch(spark: SparkSession, table: VersionedTable) -> int:
    return max((p.last for p in table.parts(spark)), default=-1) + 1


@dataclass(frozen=True)
class FileVersions:
    """The versions kept in ``root``."""

    root: str

    @property
    def contents(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/contents", _CONTENTS)

    @property
    def lists(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/files", _FILES)

    def commit(self, spark: SparkSession, version: str, files: DataFrame) -> int:
        """Keep ``files`` (``path, content``) as a new version; returns the number of contents that were new.

        A null content counts as empty, and of several contents under one path the one with the smallest digest stays. Contents are
        stored before the list that names them: a commit that stops midway shows nothing, and repeating it stores no content again. A
        version never changes: committing other files under its name raises ``ValueError``, the same files do nothing.
        """
        work_root(spark)
        content = F.coalesce("content", F.lit(b""))
        rows = files.select("path", content.alias("content"), F.sha2(content, 256).alias("digest"))
        listed = rows.groupBy("path").agg(F.min("digest").alias("digest")).checkpoint()
        known = self.lists.read(spark).where(F.col("version") == version).select("path", "digest")
        if not known.isEmpty():
            if known.exceptAll(listed).isEmpty() and listed.exceptAll(known).isEmpty():
                return 0
            raise ValueError(f"version {version} holds other files")
        stored = self.contents.read(spark).select("digest")
        # One path stands for each new content, so that only its file is read for it.
        new = listed.join(stored, "digest", "left_anti").groupBy("digest").agg(F.min("path").alias("path")).checkpoint()
        count = new.count()
        if count:
            batch = _next_batch(spark, self.contents)
            fresh = rows.join(new, ["path", "digest"], "left_semi").dropDuplicates(["digest"])
            self.contents.put(spark, fresh.select("digest", "content", F.lit(batch).cast("long").alias("batch_id")), batch)
        batch = _next_batch(spark, self.lists)
        self.lists.put(spark, listed.select(F.lit(version).alias("version"), "path", "digest", F.lit(batch).cast("long").alias("batch_id")), batch)
        return count

    def files(self, spark: SparkSession) -> DataFrame:
        """``version, path, digest, first_version`` of every file; the last is the earliest version with the same content."""
        listed = self.lists.read(spark)
        first = listed.groupBy("digest").agg(F.min_by("version", "batch_id").alias("first_version"))
        return listed.join(first, "digest").select("version", "path", "digest", "first_version")

    def restore(self, spark: SparkSession, *versions: str) -> DataFrame:
        """``version, path, content, first_version`` of the files of some versions, or of all.

        Each content is checked against its digest; reading a missing or damaged one fails.
        """
        files = self.files(spark)
        if versions:
            files = files.where(F.col("version").isin(*versions))
        found = files.join(self.contents.read(spark).select("digest", "content"), "digest", "left")
        broken = F.raise_error(F.concat(F.lit("missing or damaged content of "), F.col("path")))
        content = F.when(F.sha2("content", 256) == F.col("digest"), F.col("content")).otherwise(broken.cast("binary"))
        return found.select("version", "path", content.alias("content"), "first_version")
