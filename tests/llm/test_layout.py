"""Mixing, resharding and the corpus pipeline."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snoutline.llm.common import read
from snoutline.llm.mixing import fair_queue, mix, mix_job, targets
from snoutline.llm.resharding import cheapest_transfers, place, reshard, reshard_job, rewrite_shards, stored_shards


def test_targets_by_weight_with_full_sources():
    assert targets({"a": 100, "b": 100, "c": 100, None: 100}) == {"a": 200.0, None: 200.0, "b": pytest.approx(400 / 3), "c": pytest.approx(200 / 3)}
    assert targets({"a": 0}) == {"a": 0.0}
    assert targets({}) == {}


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_sources_come_near_their_targets(spark, tables, part):
    rows = mix_job(spark, f"{tables}/{part}").collect()
    sources = {r.doc_id: r.source for r in read(spark, f"{tables}/{part}", "documents").collect()}
    taken, target = {}, {}
    for r in rows:
        s = sources[r.doc_id]
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
        assert r.taken <= 2 * r.size
    assert len(rows) == len(sources)
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)
    assert sorted(rows) == sorted(mix_job(spark, f"{tables}/{part}").collect())


def test_mix_repeats_rows_in_order_and_takes_odd_ones(spark):
    rows = [(i, f"word {i}", s, "t") for s in ("a", "b", None) for i in range(40)] + [(1, "word 1", "a", "t"), (None, None, "a", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    found = mix(docs)
    counts = {tuple(r): r["count"] for r in found.groupBy("source").count().collect()}
    assert found.columns == docs.columns and len(counts) == 3
    size = found.selectExpr("sum(size(split(text, ' ')))").first()[0]
    assert abs(size - 1.5 * 2 * (len(rows) - 1)) <= 6
    assert mix(docs.limit(0)).count() == 0
    assert fair_queue(docs.where("text is null")).count() == 1


def test_transfers_cost_least():
    rng = np.random.default_rng(0)
    for _ in range(200):
        n, m, total = rng.integers(1, 4), rng.integers(1, 4), int(rng.integers(0, 6))
        old, new = rng.multinomial(total, np.ones(n) / n), rng.multinomial(total, np.ones(m) / m)
        cost = rng.integers(0, 6, (n, m)).astype(float)
        flow = cheapest_transfers(old, new, cost)
        ways = itertools.permutations(np.repeat(np.arange(m), new))
        best = min(sum(cost[i, j] for i, j in zip(np.repeat(np.arange(n), old), way, strict=True)) for way in ways)
        assert (flow.sum(1) == old).all() and (flow.sum(0) == new).all() and (flow * cost).sum() == pytest.approx(best)


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_shards_are_even_and_slots_gapless(spark, tables, part):
    texts = {r.doc_id: r.text for r in read(spark, f"{tables}/{part}", "documents").collect()}
    rows = reshard_job(spark, f"{tables}/{part}").collect()
    assert len(rows) == len(texts)
    sizes, slots = [0] * 16, [[] for _ in range(16)]
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) <= 1.05 * min(sizes)


def test_rewriting_only_shards_that_change(spark, tmp_path):
    rows = [(i, "x" * 99, 0 if i < 30 else 1 + i % 2, "s") for i in range(50)] + [(None, None, None, "s"), (3, "x" * 99, 0, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int, slot string")
    placed = place(docs, "old", shards=3)
    assert placed.columns == ["doc_id", "text", "old", "shard", "slot"]
    assert sorted(r.doc_id or -1 for r in placed.collect()) == sorted(r[0] or -1 for r in rows)
    even = spark.createDataFrame([(i, "y", i % 4) for i in range(60)], "doc_id long, text string, old int")
    corpus = stored_shards(str(tmp_path / "even"), even)
    assert rewrite_shards(reshard(even, "old", shards=4), "old", "doc_id", corpus) == [0, 1, 2, 3]
    before = corpus.parts(spark)
    assert rewrite_shards(reshard(even, "old", shards=4), "old", "doc_id", corpus) == [] and corpus.parts(spark) == before
    # Fewer shards: the emptied ones go, and every row is there once.
    stored = corpus.read(spark).withColumn("old", F.col("batch_id").cast("int")).drop("batch_id")
    assert rewrite_shards(reshard(stored, "old", shards=2), "old", "doc_id", corpus) == [0, 1, 2, 3]
    assert sorted(r.doc_id for r in corpus.read(spark).collect()) == list(range(60))
    assert [(p.first, p.rows) for p in corpus.parts(spark)] == [(0, 30), (1, 30)]
    assert reshard(docs.limit(0), "old").count() == 0


def test_many_equal_rows_are_spread(spark):
    docs = spark.range(6000).select(F.when(F.col("id") < 3000, 7).otherwise(F.col("id")).alias("doc_id"), F.lit("same text").alias("text"), F.lit(0).alias("old"))
    sizes = [r["count"] for r in reshard(docs, "old", shards=8).groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_pipeline(spark, tables, part):
    docs = read(spark, f"{tables}/{part}", "documents")
    result = corpus_pipeline.run(spark, f"{tables}/{part}")
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    # Shards keep the order of the mix, in which sources alternate.
    sources = [r.source for r in result.where("shard = 0").orderBy("slot").collect()]
    assert sum(a != b for a, b in zip(sources, sources[1:])) > 0.3 * len(sources)
    assert result.select("doc_id").exceptAll(docs.select("doc_id").union(docs.select("doc_id"))).count() == 0
