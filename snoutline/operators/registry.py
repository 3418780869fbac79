"""The report registry and the search-then-register step of the matching service.

The registry holds a report's embedding as received with its norm (the
unit vector is formed where it is used), its arrival ordinal within
its side, the names of its stored images and its contact details, all in one
keyed row. It is kept by batch and side in a table whose files can be
replaced while others read (``sources/versions.py``). A batch of new reports is processed as:

1. drop replays of reports already registered by an earlier batch;
2. quarantine reports whose embedding cannot be searched;
3. register the rest as the batch's own part (a retried
   batch replaces its earlier attempt instead of adding to it);
4. search each new report against the registry rows that arrived before it;
5. store the batch's matches in the same way.

Reads of earlier state only look at batches with a smaller number, so
re-running a batch sees exactly what its first attempt saw.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from snoutline.operators.positions import ordered_positions
from snoutline.functions.columns import l2_norm, scale_to_unit
from snoutline.operators.reports import EMBEDDING_DIM, check_reports, side_of
from snoutline.session import work_root
from snoutline.sources.versions import Part, VersionedTable

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("original_path", T.StringType()),
        T.StructField("bounded_path", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("norm", T.DoubleType()),
        T.StructField("cell", T.IntegerType()),
        T.StructField("closeness", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("side", T.StringType()),
    ]
)
MATCH_SCHEMA = T.StructType(
    [
        T.StructField("query_report_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("match_report_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
DIRECTION_SCHEMA = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("direction", T.ArrayType(T.DoubleType()))])
PHOTO_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or an empty one with the same schema when nothing was written yet."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def unit_registry(registry: DataFrame) -> DataFrame:
    """The registry with ``embedding`` replaced by the unit vector (double); zero stays zero."""
    return registry.withColumn("embedding", scale_to_unit("embedding"))


def registry_rows(new: DataFrame, prior: DataFrame, batch_id: int) -> DataFrame:
    """Registry rows for new searchable reports: ordinals continue each side's count."""
    next_ordinal = prior.groupBy("side").agg((F.max("ordinal") + 1).alias("_start"))
    # Positions are computed on the keys alone and joined back, so only keys are checkpointed.
    keys = ordered_positions(new.select("report_id", "seq", "side"), order_by=["seq", "report_id"], group_by=["side"], out="_pos")
    positioned = new.join(keys.select("report_id", "_pos"), "report_id")
    ordinal = (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_pos")).cast("long")
    stem = F.concat(F.col("side"), F.lit("_"), F.col("ordinal").cast("string"))
    return (
        positioned.join(F.broadcast(next_ordinal), "side", "left")
        .withColumn("ordinal", ordinal)
        .select(
            "report_id",
            "seq",
            "ordinal",
            F.concat(stem, F.lit("_original.jpg")).alias("original_path"),
            F.concat(stem, F.lit("_bounded.jpg")).alias("bounded_path"),
            "name",
            "email",
            "phone",
            "image_path",
            "embedding",
            "norm",
            "cell",
            "closeness",
            F.lit(batch_id).cast("long").alias("batch_id"),
            "side",
        )
    )


def register_report_batch(
    spark: SparkSession, reports: DataFrame, batch_id: int, store: ReportStore, dim: int = EMBEDDING_DIM
) -> dict[str, int]:
    """Quarantine the bad and register the good rows of one batch of raw reports. Safe to re-run for the same batch.

    Returns the quarantine counts per reason, observed while the batch's quarantine partition was written.
    """
    prior = store.reports.before(spark, batch_id)
    # Replays: find which of the batch's ids are registered already. The batch's
    # ids are the small side, which the planner sizes from the batch's files and
    # broadcasts, so the registry's id column is only scanned.
    batch_ids = reports.select("report_id").distinct()
    seen = prior.select("report_id").join(batch_ids, "report_id", "left_semi")
    fresh = reports.join(seen, "report_id", "left_anti")
    observed = Observation()
    # The registry keeps each embedding as received plus its norm; unit vectors are
    # formed inside the search tasks, so storage and shuffles carry float32 values.
    # The checked batch is stored once, and both writes read it from there.
    work_root(spark)
    checked = check_reports(fresh, dim, observation=observed).withColumn("norm", l2_norm("embedding")).withColumn("side", side_of("status")).checkpoint()
    _overwrite_partitions(
        checked.where("reason IS NOT NULL").select("report_id", "reason", F.lit(batch_id).cast("long").alias("batch_id")),
        store.quarantine_path,
        ["batch_id"],
    )
    metrics = observed.get
    good = checked.where("reason IS NULL")
    return {reason: int(metrics[reason]) for reason in ("null_embedding", "wrong_dimension", "non_finite")}
