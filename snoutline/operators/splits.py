"""Dataset splits, shards, batches, shuffles, samples and previews.

Everything here depends on row position in some order. Positions come from
``ordered_positions`` (range buckets plus per-bucket offsets), never from a
window over a whole split. Random orders are ``md5`` of the seed and the row's
key, so membership depends only on the seed and the key, not on partitioning or
input order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snoutline.operators.positions import ordered_positions
from snoutline.session import small_side

SPLITS = ("train", "validation", "test")


def seeded_order(seed: int, *parts: str | Column) -> Column:
    """A repeatable pseudo-random sort key from the seed and the given columns."""
    cols = [F.lit(str(seed))] + [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def round_half_even_ratio(n: int, numerator: int, denominator: int) -> int:
    """``round(n * numerator / denominator)`` in exact arithmetic, halves to even."""
    q, r = divmod(n * numerator, denominator)
    if 2 * r > denominator or (2 * r == denominator and q % 2 == 1):
        q += 1
    return q


def holdout_split(
    df: DataFrame, key: str, holdout: float = 0.2, seed: int = 215, first_part: str = "validation"
) -> DataFrame:
    """Unstratified exact-size split of distinct keys.

    ``h = ceil(holdout * n)`` rows are held out; ``ceil(h / 2)`` go to
    ``first_part`` and the rest to the other held-out split; the remainder is
    ``train``. Returns ``key, split``.
    """
    n = df.count()
    h = math.ceil(Fraction(str(holdout)) * n)
    first = math.ceil(Fraction(h, 2))
    second_part = "test" if first_part == "validation" else "validation"
    ordered = ordered_positions(df.select(key), order_by=[seeded_order(seed, key), F.col(key)], out="_pos")
    split = (
        F.when(F.col("_pos") < first, F.lit(first_part))
        .when(F.col("_pos") < h, F.lit(second_part))
        .otherwise(F.lit("train"))
    )
    return ordered.select(key, split.alias("split"))


def _largest_remainder(total: int, weights: list[tuple[object, int]]) -> dict[object, int]:
    """Share ``total`` in proportion to weights: floors first, then the largest remainders (ties by key)."""
    whole = sum(w for _, w in weights)
    if whole == 0 or total == 0:
        return {k: 0 for k, _ in weights}
    shares = {k: (total * w) // whole for k, w in weights}
    left = total - sum(shares.values())
    ranked = sorted(weights, key=lambda kw: (-((total * kw[1]) % whole), kw[0] is None, kw[0] or ""))
    for k, _ in ranked[:left]:
        shares[k] += 1
    return shares


def stratified_quotas(label_counts: list[tuple[object, int]], holdout: float = 0.3) -> dict[object, tuple[int, int]]:
    """Per label ``(held_out, test)`` quotas for an exact-size stratified split."""
    n = sum(c for _, c in label_counts)
    held = math.ceil(Fraction(str(holdout)) * n)
    test = math.ceil(Fraction(held, 2))
    h = _largest_remainder(held, label_counts)
    t = _largest_remainder(test, [(k, h[k]) for k, _ in label_counts])
    return {k: (h[k], t[k]) for k, _ in label_counts}


def stratified_split(df: DataFrame, key: str, label: str, holdout: float = 0.3, seed: int = 215) -> DataFrame:
    """Split in proportion to label: ``key, label, split`` with exact, reproducible sizes.

    Only the per-label counts (one row per label) reach the driver, to share the
    quotas; rows are assigned in Spark by seeded position within their label.
    """
    counts = [(r[label], int(r["count"])) for r in df.groupBy(label).count().collect()]
    quotas = stratified_quotas(counts, holdout)
    spark = df.sparkSession
    quota_df = spark.createDataFrame(
        [(k, h, t) for k, (h, t) in quotas.items()],
        f"_label {df.schema[label].dataType.simpleString()}, _held long, _test long",
    )
    ordered = ordered_positions(
        df.select(key, label), order_by=[seeded_order(seed, key), F.col(key)], group_by=[label], out="_pos"
    )
    joined = ordered.join(small_side(quota_df, len(quotas)), F.col(label).eqNullSafe(F.col("_label")))
    split = (
        F.when(F.col("_pos") < F.col("_test"), F.lit("test"))
        .when(F.col("_pos") < F.col("_held"), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return joined.select(key, label, split.alias("split"))


def positional_split(df: DataFrame, key: str, cuts: tuple[int, int] = (70, 85)) -> DataFrame:
    """Contiguous slices by position in ``key`` order: ``key, position, split``."""
    n = df.count()
    c1 = round_half_even_ratio(n, cuts[0], 100)
    c2 = round_half_even_ratio(n, cuts[1], 100)
    ordered = ordered_positions(df.select(key), order_by=[key])
    split = (
        F.when(F.col("position") < c1, F.lit("train"))
        .when(F.col("position") < c2, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ordered.select(key, "position", split.alias("split"))


def shard_plan(n: int, size: int = 224, num_shards: int | None = None) -> tuple[int, int]:
    """``(shards, step)`` for ``n`` rows: 5,000 rows a shard below size 300, else 1,000."""
    per_shard = 5000 if size < 300 else 1000
    shards = num_shards if num_shards else max(1, n // per_shard)
    return shards, n // shards + 1


def assign_shards(
    df: DataFrame, key: str, group: str = "split", size: int = 224, num_shards: int | None = None
) -> DataFrame:
    """Contiguous, near-equal shards within each group, with the file name of each shard."""
    per_shard = 5000 if size < 300 else 1000
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    shards = F.lit(num_shards) if num_shards else F.greatest(F.lit(1), F.floor(F.col("_n") / per_shard))
    counts = counts.select(F.col(group).alias("_g"), (F.floor(F.col("_n") / shards) + 1).cast("long").alias("_step"))
    ordered = ordered_positions(df.select(key, group), order_by=[key], group_by=[group], out="_pos")
    shard = F.floor(F.col("_pos") / F.col("_step")).cast("int")
    return (
        ordered.join(counts, F.col(group).eqNullSafe(F.col("_g")))
        .withColumn("shard", shard)
        .select(
            key,
            group,
            "shard",
            F.concat(F.col(group), F.lit("_"), F.format_string("%03d", F.col("shard")), F.lit(".tfrecords")).alias(
                "file_name"
            ),
        )
    )


def assign_batches(df: DataFrame, key: str, group: str = "split", size: int = 64) -> DataFrame:
    """Consecutive batches of ``size`` rows in ``key`` order within each group; the short last one is kept."""
    ordered = ordered_positions(df.select(key, group), order_by=[key], group_by=[group], out="_pos")
    return ordered.select(key, group, F.floor(F.col("_pos") / size).cast("long").alias("batch"))


def shuffle_rows(df: DataFrame, key: str, seed: int = 215, epochs: int = 3) -> DataFrame:
    """A full, repeatable random order of the rows for each epoch: ``key, epoch, position``."""
    per_epoch = df.select(key).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    ordered = ordered_positions(
        per_epoch, order_by=[seeded_order(seed, "epoch", key), F.col(key)], group_by=["epoch"]
    )
    return ordered.select(key, F.col("epoch").cast("int"), "position")


def sample_rows(df: DataFrame, key: str, n: int = 1000, seed: int = 215) -> DataFrame:
    """Exactly ``n`` independent uniform draws with replacement: ``draw, key``.

    Each draw's position is a 64-bit hash of the seed and the draw number,
    reduced modulo the row count; every row, the last included, can be drawn.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"draw int, {key} {df.schema[key].dataType.simpleString()}")
    positioned = ordered_positions(df.select(key), order_by=[key], out="_pos")
    draws = df.sparkSession.range(n).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("_pos"),
    )
    # The draws table has exactly n rows, so it is the side to broadcast when n is small.
    return positioned.join(small_side(draws, n), "_pos").select("draw", key)


def preview_rows(df: DataFrame, key: str, columns: list[str], n: int = 10) -> DataFrame:
    """The first and last ``n`` rows in ``key`` order: ``which_end, position, *columns``."""
    total = df.count()
    head = df.orderBy(F.col(key).asc()).limit(n)
    tail = df.orderBy(F.col(key).desc()).limit(n)
    first = Window.orderBy(F.col(key).asc())
    last = Window.orderBy(F.col(key).desc())
    head = head.select(
        F.lit("head").alias("which_end"), (F.row_number().over(first) - 1).cast("long").alias("position"), *columns
    )
    tail = tail.select(
        F.lit("tail").alias("which_end"),
        (F.lit(total) - F.row_number().over(last)).cast("long").alias("position"),
        *columns,
    )
    return head.unionByName(tail)


def reuse_split(current: DataFrame, saved: DataFrame | None, key: str) -> DataFrame:
    """Current rows with their saved ``split``; rows added after the save get null."""
    if saved is None:
        return current.withColumn("split", F.lit(None).cast("string"))
    return current.join(saved.select(key, "split"), key, "left")
