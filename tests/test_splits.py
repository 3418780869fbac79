"""Splits, shards, shuffles and samples: exact sizes, independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snoutline.operators import splits as sp
from snoutline.operators.positions import ordered_positions


def _keys(spark, n, partitions=3):
    return spark.range(n).select(F.format_string("k%05d", "id").alias("key")).repartition(partitions)


def test_ordered_positions_match_a_window_with_a_hot_group(spark):
    rows = [("hot", f"u{i:04d}") for i in range(300)] + [(f"g{i % 7}", f"v{i:03d}") for i in range(70)]
    df = spark.createDataFrame(rows, "g string, k string").repartition(5)
    got = ordered_positions(df, order_by=["k"], group_by=["g"], num_buckets=6)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    assert sorted(got.collect()) == sorted(want.select("g", "k", F.col("position").cast("long")).collect())


def test_stratified_quota_example():
    quotas = sp.stratified_quotas([("a", 100), ("b", 60), ("c", 40)], 0.3)
    sizes = {k: (n - h, h - t, t) for (k, n), (h, t) in zip([("a", 100), ("b", 60), ("c", 40)], quotas.values())}
    assert sizes == {"a": (70, 15, 15), "b": (42, 9, 9), "c": (28, 6, 6)}


def test_stratified_split_sizes_and_partition_independence(spark):
    rows = [(f"img{i:04d}", lab) for lab, n in (("a", 100), ("b", 60), ("c", 40)) for i in range(n * 10, n * 10 + n)]
    df = spark.createDataFrame(rows, "name string, label string")
    one = sp.stratified_split(df.repartition(1), "name", "label")
    many = sp.stratified_split(df.repartition(7), "name", "label")
    assert sorted(one.collect()) == sorted(many.collect())
    counts = {(r["label"], r["split"]): r["count"] for r in one.groupBy("label", "split").count().collect()}
    assert counts[("a", "train")] == 70 and counts[("a", "test")] == 15 and counts[("a", "validation")] == 15
    assert counts[("c", "train")] == 28 and counts[("c", "test")] == 6
    assert one.count() == len(rows)
    tiny = sp.stratified_split(df.unionByName(spark.createDataFrame([("lonely", "d")], "name string, label string")), "name", "label")
    assert tiny.count() == len(rows) + 1


def test_holdout_split_sizes(spark):
    split = sp.holdout_split(_keys(spark, 1001), "key", holdout=0.2, seed=215)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"validation": 101, "test": 100, "train": 800}


@pytest.mark.parametrize("n,size,num,expected", [
    (10000, 224, None, [5001, 4999]),
    (9999, 224, None, [9999]),
    (2500, 300, None, [1251, 1249]),
    (100, 224, 47, [3] * 33 + [1]),
])
def test_shard_sizes(spark, n, size, num, expected):
    df = _keys(spark, n).withColumn("split", F.lit("train"))
    shards = sp.assign_shards(df, "key", size=size, num_shards=num)
    sizes = [r["count"] for r in shards.groupBy("shard").count().orderBy("shard").collect()]
    assert sizes == expected
    first = shards.orderBy("key").first()
    assert first["file_name"] == "train_000.tfrecords"


def test_batches_of_64(spark):
    df = _keys(spark, 200).withColumn("split", F.when(F.col("key") < "k00050", "test").otherwise("train"))
    batches = sp.assign_batches(df, "key")
    sizes = {(r["split"], r["batch"]): r["count"] for r in batches.groupBy("split", "batch").count().collect()}
    assert sizes == {("test", 0): 50, ("train", 0): 64, ("train", 1): 64, ("train", 2): 22}


def test_shuffle_rows_is_a_permutation_per_epoch(spark):
    shuffled = sp.shuffle_rows(_keys(spark, 500), "key", seed=215, epochs=3)
    for epoch in range(3):
        positions = sorted(r["position"] for r in shuffled.where(F.col("epoch") == epoch).collect())
        assert positions == list(range(500))
    orders = [
        [r["key"] for r in shuffled.where(F.col("epoch") == e).orderBy("position").collect()] for e in range(3)
    ]
    assert orders[0] != orders[1] != orders[2]
    again = sp.shuffle_rows(_keys(spark, 500, partitions=1), "key", seed=215, epochs=3)
    assert sorted(again.collect()) == sorted(shuffled.collect())


def test_sample_rows_exact_and_repeatable(spark):
    keys = _keys(spark, 50)
    a = sp.sample_rows(keys, "key", n=1000, seed=215)
    b = sp.sample_rows(keys.repartition(1), "key", n=1000, seed=215)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    assert sorted(r["draw"] for r in rows) == list(range(1000))
    drawn = {r["key"] for r in rows}
    assert "k00049" in drawn and len(drawn) > 40


def test_positional_split_rounds_half_to_even():
    assert sp.round_half_even_ratio(5, 70, 100) == 4
    assert sp.round_half_even_ratio(15, 70, 100) == 10
    assert sp.round_half_even_ratio(150, 85, 100) == 128


def test_positions_hold_when_the_upstream_plan_repartitions_differently(spark):
    """Positions stay exact when the rows carry a large payload and the upstream
    shuffle is coalesced differently for the rows and for their keys."""
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 * 1024))
    try:
        rows = spark.range(3000).select(
            F.col("id"),
            F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"),
            F.expr("repeat('x', 20000)").alias("payload"),
        )
        upstream = rows.unionByName(rows).dropDuplicates(["id"])
        got = ordered_positions(upstream, order_by=["id"], group_by=["g"], num_buckets=8).select("id", "g", "position")
        result = sorted((r["g"], r["id"], r["position"]) for r in got.collect())
        expected = []
        for g in ("a", "b"):
            ids = [i for i in range(3000) if (i % 3 == 0) == (g == "a")]
            expected += [(g, i, p) for p, i in enumerate(ids)]
        assert result == sorted(expected)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)


def test_empty_and_tiny_inputs(spark):
    empty = spark.createDataFrame([], "key string, split string")
    assert sp.assign_shards(empty, "key").count() == 0
    assert sp.assign_batches(empty, "key").count() == 0
    tiny = spark.createDataFrame([("k2", "a", "train"), ("k1", "b", "test")], "image_key string, label string, split string")
    rows = sorted((r["which_end"], r["position"], r["image_key"]) for r in sp.preview_rows(tiny, "image_key", ["image_key"], n=10).collect())
    assert rows == [("head", 0, "k1"), ("head", 1, "k2"), ("tail", 0, "k1"), ("tail", 1, "k2")]
