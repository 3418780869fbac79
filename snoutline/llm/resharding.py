"""Give a sharded corpus new shard sizes while moving as few bytes as possible.

Old shard sizes and new capacities form a transport problem: bytes that stay cost
nothing, bytes that move cost their way. A minimum-cost flow says how many bytes go
from which shard to which. Each old shard's documents, largest first, are then
cut into one block per transfer, and only shards that give or take a block are written.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snoutline.llm.common import read, settle
from snoutline.operators.positions import ordered_positions
from snoutline.session import new_work_dir, shuffle_partitions
from snoutline.sources.versions import VersionedTable

SHARDS = 16


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to send from each old to each new shard at the least total cost, by successive shortest paths.

    ``cost[i, j]`` is the cost of a byte from ``i`` to ``j``: by default 0 where it stays and 1 elsewhere.
    The sizes must add up to the capacities.
    """
    supply, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    if supply.sum() != room.sum():
        raise ValueError("the capacities must add up to the sizes")
    cost = 1.0 - np.eye(len(supply), len(room)) if cost is None else np.asarray(cost, float)
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        away = np.where(supply > 0, 0.0, np.inf)
        there = np.full(len(room), np.inf)
        back, via = np.full(len(supply), -1), np.full(len(room), -1)
        while True:
            reach = away[:, None] + cost
            nearer = reach.min(0) < there - 1e-9
            there[nearer], via[nearer] = reach.min(0)[nearer], reach.argmin(0)[nearer]
            undo = np.where(flow > 0, there - cost, np.inf)
            shorter = undo.min(1) < away - 1e-9
            if not shorter.any():
                break
            back[shorter], away[shorter] = undo.argmin(1)[shorter], undo.min(1)[shorter]
        new = int(np.where(room > 0, there, np.inf).argmin())
        path, j = [], new
        while True:
            i = int(via[j])
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = int(back[i])
            path.append((i, j, -1))
        amount = min(supply[i], room[new], *(flow[a, b] for a, b, way in path if way < 0))
        for a, b, way in path:
            flow[a, b] += way * amount
        supply[i] -= amount
        room[new] -= amount
    return flow


def _key(order: Column) -> Column:
    """Where a row comes in its old shard: large documents first, so that few move; equal rows are spread."""
    return F.struct(
        (-_size("text")).alias("less"), order.alias("order"), F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("copy")
    ).alias("key")


def _size(text: str) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _stored_in(old_shard: str) -> Column:
    return F.greatest(F.coalesce(F.col(old_shard), F.lit(0)).cast("int"), F.lit(0))


def blocks_to_move(docs: DataFrame, old_shard: str, shards: int = SHARDS, order: str = "doc_id", cost: np.ndarray | None = None) -> DataFrame:
    """The blocks into which the old shards are cut so that all ``shards`` get nearly the same number of bytes.

    ``of`` (old shard), ``shard`` (new one), and ``low`` and ``high``, the keys of the block's first row and of the next block's. There is
    at most one block for each pair of shards. Only the shards' sizes pass through the driver.
    """
    spark = docs.sparkSession
    rows = settle(docs.select(_stored_in(old_shard).alias("of"), _size("text").alias("size"), _key(F.col(order))))
    held = {r.of: r.size for r in rows.groupBy("of").agg(F.sum("size").alias("size")).collect()}
    old = [held.get(i, 0) for i in range(max([shards - 1, *held]) + 1)]
    each, more = divmod(sum(old), shards)
    flow = cheapest_transfers(old, [each + (j < more) for j in range(shards)], cost)
    spans = []
    for i, own in enumerate(flow):
        # What stays comes first, so the largest documents do not move.
        targets = sorted(np.flatnonzero(own).tolist(), key=lambda j: (j != i, j))
        cuts = np.cumsum([0, *own[targets]]).tolist()
        spans += [(i, 2 * a, 2 * b, j) for a, b, j in zip(cuts[:-1], cuts[1:], targets, strict=True)]
    spans = F.broadcast(spark.createDataFrame(spans or [(0, 0, 0, 0)], "block_of int, start long, end long, shard int"))
    # A document on the edge of a block goes where more than half of it belongs.
    middle = 2 * F.col("before") + F.col("size")
    placed = ordered_positions(rows, ["key"], ["of"], "size", "before").join(
        spans, (F.col("of") == F.col("block_of")) & (middle >= F.col("start")) & (middle < F.col("end"))
    )
    firsts = placed.groupBy("of", "shard").agg(F.min("key").alias("low"))
    return settle(firsts.withColumn("high", F.lead("low").over(Window.partitionBy("of").orderBy("low"))))


def reshard(docs: DataFrame, old_shard: str, shards: int = SHARDS, order: str = "doc_id", cost: np.ndarray | None = None) -> DataFrame:
    """The rows of ``docs`` (``text`` and others) with the ``shard`` they belong to, all of nearly the same number of bytes.

    A row counts its UTF-8 bytes and one for the separator; a null text has none. ``old_shard`` names the column with the shard a row lies
    in now: 0 up to any number; null and negative ones count as 0. ``order`` says which of equally large documents come
    first. A column named ``shard`` is replaced. No text is shuffled: a row finds its block by its key.
    """
    blocks = blocks_to_move(docs, old_shard, shards, order, cost)
    kept = [c for c in docs.columns if c != "shard"]
    keyed = docs.select(*kept, _stored_in(old_shard).alias("_of"), _key(F.col(order)).alias("_key"))
    inside = (F.col("_of") == F.col("of")) & (F.col("_key") >= F.col("low")) & (F.col("high").isNull() | (F.col("_key") < F.col("high")))
    return keyed.join(F.broadcast(blocks), inside, "left").select(*kept, F.coalesce("shard", F.pmod("_of", F.lit(shards))).cast("int").alias("shard"))


def place(docs: DataFrame, old_shard: str, shards: int = SHARDS, order: str = "doc_id") -> DataFrame:
    """``reshard`` with ``slot``: the place of a row in its shard by ``order``, from 0 without gaps; such a column is replaced."""
    placed = reshard(docs.drop("slot"), old_shard, shards, order)
    return ordered_positions(placed, [order, F.xxhash64("text")], ["shard"], out="slot").select(*(c for c in placed.columns), "slot")


def stored_shards(path: str, docs: DataFrame) -> VersionedTable:
    """The corpus in ``path``, of which each shard can be replaced on its own; rows have the columns of ``docs`` and ``batch_id``, the shard."""
    fields = [f for f in docs.schema.fields if f.name not in ("shard", "batch_id")]
    return VersionedTable(path, T.StructType([*fields, T.StructField("batch_id", T.LongType())]))


def rewrite_shards(placed: DataFrame, old_shard: str, order: str, corpus: VersionedTable) -> list[int]:
    """Bring ``corpus`` in line with ``placed`` (see ``reshard``): write the shards that gain or lose rows, and leave the others alone.

    All change at once, and a shard that is empty now is gone. Rows of a shard are stored by ``order``. Returns the shards changed.
    """
    spark = placed.sparkSession
    there = {p.first for p in corpus.parts(spark)}
    moved = placed.groupBy(F.col(old_shard).cast("int").alias("old"), "shard").count().collect()
    touched = {x for r in moved if r.old != r.shard for x in (r.old, r.shard) if x is not None} | {r.shard for r in moved if r.shard not in there}
    if not touched:
        return []
    rows = placed.where(F.col("shard").isin(sorted(touched))).withColumn("batch_id", F.col("shard").cast("long")).drop("shard")
    ranged = rows.repartitionByRange(shuffle_partitions(spark), "batch_id", order)
    new = corpus.write_parts(spark, ranged, [(s, s) for s in sorted(touched)], False, (order,))
    corpus.replace(spark, [p for p in corpus.parts(spark) if p.first in touched], new)
    return sorted(touched)


def by_source(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the shard a layout by source gives them, in ``stored_in``."""
    return docs.withColumn("stored_in", F.pmod(F.crc32(F.coalesce(F.col("source"), F.lit("")).cast("binary")), F.lit(shards)).cast("int"))


def reshard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Turn a corpus stored by source, with very uneven shards, into stored shards of nearly equal bytes, and list what these hold."""
    docs = by_source(read(spark, folder, "documents").select("doc_id", "text", "source"))
    corpus = stored_shards(new_work_dir(spark, "shards"), docs)
    rewrite_shards(reshard(docs, "stored_in"), "stored_in", "doc_id", corpus)
    found = corpus.read(spark).select(
        "doc_id",
        _size("text").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("batch_id").cast("int").alias("shard"),
        F.col("stored_in").alias("old_shard"),
    )
    numbered = ordered_positions(found, ["doc_id", "text_crc32"], ["shard"], out="slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
