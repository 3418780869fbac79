"""Exact row positions in a sort order without a single-partition window.

A window partitioned only by a split or a side would put all of its rows in one
task. Instead the rows are range-partitioned on (group, order) keys so that a
large group spans several buckets; rows are numbered inside each bucket, and a
small table of per-bucket totals supplies each bucket's offset within its group.
Without weights the numbering comes from row ids of the sorted buckets, so the
rows are shuffled once (the range shuffle) and then only joined with the small
per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snoutline.session import shuffle_partitions, work_root


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    weight: str | Column | None = None,
    out: str = "position",
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order_by`` order within ``group_by``.

    With ``weight``, ``out`` is the sum of the weights of all earlier rows of the
    group (an exclusive prefix sum), which gives positions of pre-aggregated rows.
    ``order_by`` must be a total order, or tied rows get an arbitrary order.
    """
    group_by = list(group_by)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    buckets = num_buckets or shuffle_partitions(df.sparkSession)
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)

    keys = [*[F.col(g) for g in group_by], *order_cols]
    # The bucketed rows are read twice (for the per-bucket totals and for the rows
    # themselves), so they are checkpointed once: both reads then see the same
    # buckets whatever partitioning the upstream plan ends up with at run time.
    if weight is None:
        # Unweighted: after the range shuffle each bucket is sorted, and a row's rank in
        # its (group, bucket) is its row id minus the first id there; no second shuffle.
        ranged = (
            df.repartitionByRange(buckets, *keys)
            .sortWithinPartitions(*keys)
            .withColumn("_bucket", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_w", F.lit(1).cast("long"))
        )
        ranged = _checkpoint(ranged)
        firsts = ranged.groupBy(*group_by, "_bucket").agg(
            F.sum("_w").alias("_total"), F.min("_row").alias("_first")
        )
        within = F.col("_row") - F.col("_first")
    else:
        ranged = _checkpoint(
            df.repartitionByRange(buckets, *keys)
            .withColumn("_bucket", F.spark_partition_id())
            .withColumn("_w", w.cast("long"))
        )
        in_bucket = Window.partitionBy("_bucket", *group_by).orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranged = ranged.withColumn("_within", F.sum("_w").over(in_bucket) - F.col("_w"))
        firsts = ranged.groupBy(*group_by, "_bucket").agg(F.sum("_w").alias("_total"), F.lit(0).alias("_first"))
        within = F.col("_within")

    totals = firsts
    earlier = Window.partitionBy(*group_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_by)],
        F.col("_bucket").alias("_ob"),
        F.col("_first"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).cast("long").alias("_offset"),
    )
    cond = F.col("_bucket") == F.col("_ob")
    for i, g in enumerate(group_by):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = ranged.join(offsets, on=cond, how="inner")
    return joined.withColumn(out, (F.col("_offset") + within).cast("long")).drop(
        "_bucket", "_w", "_within", "_row", "_first", "_offset", "_ob", *[f"_g{i}" for i in range(len(group_by))]
    )
