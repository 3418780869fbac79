"""Merge the registries that several instances of the service kept apart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.operators.registry import REGISTRY_SCHEMA, ReportStore, match_registered, registry_rows
from snoutline.session import work_root

_PAIR = ["query_report_id", "match_report_id"]


def _all(tables: Sequence[DataFrame]) -> DataFrame:
    """The rows of all tables, with the number of their table in ``instance``."""
    return reduce(DataFrame.unionByName, [t.withColumn("instance", F.lit(i)) for i, t in enumerate(tables)])


def merge_registries(spark: SparkSession, stores: Sequence[ReportStore], merged: ReportStore, k: int = 5, threshold: float = 0.7) -> DataFrame:
    """Bring the reports, photos and matches of ``stores`` together in ``merged``, and return the new names.

    Ordinals are counted anew in order of arrival, and photos take the names that follow from them. A report that several instances
    hold counts once, from the first of them; a photo that belongs to no report is left out. All reports are searched again, since a match
    may lie with another instance. The merged store holds one batch, which a further run replaces with the same rows, also if the last one
    stopped midway. Erased reports stay erased.

    Returns ``report_id, instance, side, old_ordinal, old_path, ordinal, new_path``; ``instance`` counts the stores from 0.
    """
    work_root(spark)
    every = _all([s.registry(spark) for s in stores])
    names = every.groupBy("report_id").agg(
        F.min(F.struct("instance", F.col("ordinal").alias("old_ordinal"), F.col("original_path").alias("old_path"))).alias("old")
    )
    names = names.select("report_id", "old.*").checkpoint()
    rows = every.join(names.select("report_id", "instance"), ["report_id", "instance"])
    new = registry_rows(merged.in_cells(spark, rows, names.count()), spark.createDataFrame([], REGISTRY_SCHEMA), 0)
    erased = F.col("embedding").isNull()
    merged.reports.put(spark, new.withColumns({c: F.when(~erased, F.col(c)) for c in ("original_path", "bounded_path")}), 0)

    moved = merged.registry(spark).select("report_id", "side", "ordinal", F.col("original_path").alias("new_path")).join(names, "report_id")
    photos = _all([s.photos.read(spark).select("path", "length", "content") for s in stores])
    targets = moved.select("instance", F.col("old_path").alias("path"), "new_path").where("new_path IS NOT NULL")
    renamed = photos.join(targets, ["instance", "path"]).select(F.col("new_path").alias("path"), "length", "content", F.lit(0).cast("long").alias("batch_id"))
    merged.photos.put(spark, renamed, 0)
    match_registered(spark, merged, 0, k, threshold)
    return moved.select("report_id", "instance", "side", "old_ordinal", "old_path", "ordinal", "new_path")


def missed_matches(spark: SparkSession, stores: Sequence[ReportStore], merged: ReportStore) -> DataFrame:
    """``query_report_id, match_report_id`` of the merged registry's matches that none of the ``stores`` had found."""
    known = reduce(DataFrame.unionByName, [s.matches(spark).select(*_PAIR) for s in stores])
    return merged.matches(spark).select(*_PAIR).join(known, _PAIR, "left_anti")
