"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snoutline.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b`` (longs).

    Alternates two steps that hang every node's neighbours on a smaller one, until each component is a star around
    its smallest node. Steps are checkpointed, so the plan does not grow; the number of steps grows with the
    logarithm of the longest path. No node's neighbours are ever collected.
    """
    work_root(edges.sparkSession)

    def hang(pairs: DataFrame, larger_only: bool) -> DataFrame:
        """Links each neighbour to the smallest node around the shared one."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        linked = pairs.join(least, "a")
        moved = linked.where(F.col("b") > F.col("a")) if larger_only else linked
        found = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger_only:
            found = found.unionByName(least.select("a", F.col("least").alias("b")))
        return found.where("a <> b").distinct()

    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def digest(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").select(*down).distinct().checkpoint()
    last = digest(current)
    while True:
        current = hang(hang(both_ways(current), larger_only=True), larger_only=False).checkpoint()
        now = digest(current)
        if now == last:
            break
        last = now
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
