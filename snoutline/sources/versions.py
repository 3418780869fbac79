"""A Parquet table whose files can be replaced while others read it.

Rows arrive in numbered batches. Every write goes to a folder of its own; which folders make up the table is
written in a small list, and each change adds a new list with the next version number. A reader
takes the newest list and then sees only its folders, so a rewrite shows all at once or, if it stops
midway, not at all. A table has one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

import pyarrow.fs as pafs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snoutline.sources.files import filesystem_for, qualified

#: Folders written by this process, the only ones it may delete.
_WRITTEN: set[str] = set()


@dataclass(frozen=True)
class Part:
    """A folder with the rows of the batches ``first`` to ``last``. A ``final`` one is not written again by a retried batch."""

    folder: str
    first: int
    last: int
    rows: int
    final: bool = False


@dataclass(frozen=True)
class VersionedTable:
    """The table in ``root``; ``schema`` has a ``batch_id`` column, and ``partition_by`` names its partition columns.

    ``options`` are those of the Parquet writer.
    """

    root: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    options: tuple[tuple[str, str], ...] = ()

    def _place(self, spark: SparkSession) -> tuple[pafs.FileSystem, str]:
        return filesystem_for(qualified(spark, self.root))

    def _lists(self, spark: SparkSession) -> list[str]:
        fs, base = self._place(spark)
        found = fs.get_file_info(pafs.FileSelector(f"{base}/versions", allow_not_found=True))
        return sorted(f.path for f in found if f.path.endswith(".json"))

    def parts(self, spark: SparkSession) -> list[Part]:
        """The folders of the newest version, in order of their batches."""
        lists = self._lists(spark)
        if not lists:
            return []
        with self._place(spark)[0].open_input_stream(lists[-1]) as f:
            return [Part(**p) for p in json.loads(f.read())]

    def _commit(self, spark: SparkSession, parts: Iterable[Part]) -> None:
        fs, base = self._place(spark)
        last = self._lists(spark)[-1:]
        number = int(last[0].rsplit("/", 1)[-1].removesuffix(".json")) + 1 if last else 0
        name = f"{base}/versions/{number:010d}.json"
        fs.create_dir(f"{base}/versions", recursive=True)
        staged = f"{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(staged) as f:
            f.write(json.dumps([asdict(p) for p in sorted(parts, key=lambda p: p.first)]).encode())
        fs.move(staged, name)

    def read(self, spark: SparkSession, parts: list[Part] | None = None) -> DataFrame:
        """The rows of the newest version, or of some of its ``parts``; no rows when nothing was written yet."""
        parts = self.parts(spark) if parts is None else parts
        if not parts:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*(f"{self.root}/data/{p.folder}" for p in parts)).select(*self.schema.names)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of all batches before ``batch_id``; folders of later ones are not opened."""
        return self.read(spark, [p for p in self.parts(spark) if p.first < batch_id]).where(F.col("batch_id") < batch_id)

    def is_final(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the batch was merged or cleaned since, so that a retry must leave it alone."""
        return any(p.final and p.first <= batch_id <= p.last for p in self.parts(spark))

    def write_parts(self, spark: SparkSession, rows: DataFrame, spans: list[tuple[int, int]], final: bool, order: tuple[str, ...] = ()) -> list[Part]:
        """Write ``rows`` in one job, one part for each span of batches (in ascending order). Readers do not see them before ``replace``."""
        write = f"write={uuid.uuid4().hex}"
        if len(spans) == 1:
            rows = rows.withColumn("part", F.lit(0))
        else:
            starts = [float(first) for first, _ in spans]
            to_part = Bucketizer(splits=[*starts, math.inf], inputCol="_batch", outputCol="part")
            rows = to_part.transform(rows.withColumn("_batch", F.col("batch_id").cast("double"))).drop("_batch").withColumn("part", F.col("part").cast("int"))
        if order:
            rows = rows.sortWithinPartitions("part", *self.partition_by, *order)
        rows.write.options(compression="zstd", **dict(self.options)).partitionBy("part", *self.partition_by).parquet(f"{self.root}/data/{write}")
        _WRITTEN.add(f"{self.root}/data/{write}")
        schema = T.StructType([*self.schema.fields, T.StructField("part", T.IntegerType())])
        stored = spark.read.schema(schema).parquet(f"{self.root}/data/{write}")
        counts = {r.part: r["count"] for r in stored.groupBy("part").count().collect()}
        return [Part(f"{write}/part={i}", a, b, counts[i], final) for i, (a, b) in enumerate(spans) if i in counts]

    def replace(self, spark: SparkSession, old: list[Part], new: list[Part]) -> None:
        """Put ``new`` in the place of ``old``, in one step."""
        gone = {p.folder for p in old}
        self._commit(spark, [*(p for p in self.parts(spark) if p.folder not in gone), *new])

    def put(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        """Store a batch. A retried one replaces its earlier attempt, unless that is final."""
        if self.is_final(spark, batch_id):
            return
        new = self.write_parts(spark, rows, [(batch_id, batch_id)], final=False)
        self.replace(spark, [p for p in self.parts(spark) if p.first == p.last == batch_id], new)

    def compact(self, spark: SparkSession, rows_per_file: int, arrange=None, sets: tuple[str, ...] = ()) -> list[Part]:
        """Merge neighbouring parts that are smaller than a full file; returns the new parts.

        ``arrange`` (rows, their number) may set the columns ``sets``; merged rows are sorted by them, then by batch, so that
        scans can skip row groups.
        Contents are compared before the new files replace the small ones. Without two small neighbours nothing is
        written, so compacting again changes nothing.
        """
        groups: list[list[Part]] = [[]]
        for p in self.parts(spark):
            if p.rows >= rows_per_file:
                groups.append([])
            else:
                groups[-1].append(p)
        groups = [g for g in groups if len(g) > 1]
        if not groups:
            return []
        old = [p for g in groups for p in g]
        rows, count = self.read(spark, old), sum(p.rows for p in old)
        files = max(1, -(-count // rows_per_file))
        arranged = arrange(rows, count) if arrange else rows
        order = (*sets, "batch_id")
        ranged = arranged.repartitionByRange(files, *self.partition_by, *order)
        new = self.write_parts(spark, ranged, [(g[0].first, g[-1].last) for g in groups], True, order)
        same = [c for c in rows.columns if c not in sets]
        if _digest(rows.select(same)) != _digest(self.read(spark, new).select(same)):
            raise RuntimeError(f"{self.root}: merged files differ from those they were made of")
        self.replace(spark, old, new)
        return new

    def drop_replaced(self, spark: SparkSession) -> list[str]:
        """Delete folders that no longer belong to the table and that this process wrote; returns those of others.

        Call it when no reader uses an older version any more.
        """
        fs, base = self._place(spark)
        used = {p.folder for p in self.parts(spark)}
        left = []
        for write in fs.get_file_info(pafs.FileSelector(f"{base}/data", allow_not_found=True)):
            for part in fs.get_file_info(pafs.FileSelector(write.path)):
                folder = f"{write.base_name}/{part.base_name}"
                if not part.base_name.startswith("part=") or folder in used:
                    continue
                if f"{self.root}/data/{write.base_name}" in _WRITTEN:
                    fs.delete_dir(part.path)
                else:
                    left.append(folder)
        return left


def _digest(rows: DataFrame):
    """Number of rows and a sum over all of them that does not depend on their order."""
    return rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
