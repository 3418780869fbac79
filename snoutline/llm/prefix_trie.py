"""The prefix tree of a set of conversations: where they share their first turns, and how much that saves.

Conversations are sequences of turn ids. They begin in one container under the root. A container that holds too many
different sequences bursts: its head becomes an inner node, and the next turn id splits its sequences over new
containers, passing over turns that all of them share. The other containers are small; tasks sort their sequences
and sweep over them, so that each new turn after the part shared with the sequence before is a node. Equal
conversations are counted once before, so popular ones weigh no more than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snoutline.llm.common import settle
from snoutline.session import ship_package, shuffle_partitions

#: Different sequences that a container holds without bursting.
CONTAINER_SEQUENCES = 4096
#: The limit rises with the corpus, so that no more containers than this can burst at once; their list is broadcast.
MAX_BURSTS = 10_000
_PIECE_IDS = 1 << 14
_OUT_ROWS = 1 << 16
_NOBODY = hashlib.sha256(b"").hexdigest()


def conversations_of(turns: DataFrame) -> DataFrame:
    """Gather ``conv_id, turn, role, text`` rows into ``conv_id`` and ``turns``, an array of ``role`` and ``text``.

    Turns are ordered by ``turn``, null first, then by role and text. A null role or text is empty. Rows without
    ``conv_id`` belong to no conversation.
    """
    parts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    grouped = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", *parts))).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each sequence as pieces of text, so that few rows remain of a popular one."""
    for batch in batches:
        whole, ids = batch["whole"].to_pylist(), batch["conv_id"]
        starts = [i for i in range(len(whole)) if i % _PIECE_IDS == 0 or whole[i] != whole[i - 1]]
        ends = [*starts[1:], len(whole)]
        texts = [",".join(map(str, ids.slice(a, b - a).to_pylist())) for a, b in zip(starts, ends, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([whole[a] for a in starts], pa.string()), ids.take(pa.array(starts, pa.int64())), pa.array([b - a for a, b in zip(starts, ends, strict=True)], pa.int64()), pa.array(texts, pa.string())],
            names=["whole", "first", "n", "ids"],
        )


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from its sorted pieces, which are read once and not kept."""
    names, current, sha, rows, kind = ["whole", "first", "n", "ends_sha256"], None, None, [], None
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), kind, pa.int64(), pa.string()), strict=True)], names=names)
    for batch in batches:
        kind = batch["first"].type
        for whole, first, n, ids in zip(*(batch[c].to_pylist() for c in ("whole", "first", "n", "ids")), strict=True):
            if current is not None and current[0] == whole:
                current[2] += n
                sha.update(b"," + ids.encode())
                continue
            if current is not None:
                rows.append((*current, sha.hexdigest()))
            current, sha = [whole, first, n], hashlib.sha256(ids.encode())
            if len(rows) >= _OUT_ROWS:
                yield pack()
                rows.clear()
    if current is not None:
        rows.append((*current, sha.hexdigest()))
        yield pack()


def _distinct_sequences(conversations: DataFrame) -> DataFrame:
    """One row per different sequence: ``seq`` (turn ids), ``lens`` (code points of each text), ``n``, ``first`` and ``ends_sha256``."""
    buckets, id_type = shuffle_partitions(conversations.sparkSession), dict(conversations.dtypes)["conv_id"]
    turn_id = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    rows = settle(
        conversations.where("conv_id IS NOT NULL")
        .select("conv_id", F.transform("turns", turn_id).alias("seq"), F.transform("turns", lambda t: F.length(t["text"]).cast("long")).alias("lens"))
        .withColumn("whole", F.md5(F.array_join("seq", "")))
        .dropDuplicates(["conv_id", "whole"])
    )
    members = rows.select("whole", "conv_id").repartitionByRange(buckets, "whole", "conv_id").sortWithinPartitions("whole", "conv_id")
    pieces = members.mapInArrow(_join_ids, f"whole string, first {id_type}, n long, ids string")
    ends = pieces.repartition(buckets, "whole").sortWithinPartitions("whole", "first").mapInArrow(_digest_ids, f"whole string, first {id_type}, n long, ends_sha256 string")
    one = rows.withColumnRenamed("conv_id", "first")
    return ends.join(one, ["whole", "first"]).select("seq", "lens", "n", "first", "ends_sha256")


class _Container:
    """The nodes under one head, which all its sequences begin with."""

    def __init__(self, depth: int, parent, path: list[str]):
        self.depth, self.parent, self.path = depth, parent, path
        self.seq, self.line = [], []
        self.up, self.at, self.size, self.n, self.first, self.ends = [], [], [], [], [], []

    def add(self, seq: list[str], lens: list[int], n: int, first, ends: str) -> None:
        """Sequences come in order, so what this one shares with any earlier one it shares with the last."""
        shared = self.depth
        if self.line:
            while shared < min(len(seq), len(self.seq)) and seq[shared] == self.seq[shared]:
                shared += 1
            del self.line[shared - self.depth + 1 :]
        else:
            shared -= 1
        for depth in range(shared + 1, len(seq) + 1):
            self.up.append(self.line[-1] if self.line else -1)
            self.line.append(len(self.at))
            self.at.append(depth)
            self.size.append(lens[depth - 1] if depth else 0)
            self.n.append(0)
            self.first.append(first)
            self.ends.append(_NOBODY)
        node = self.line[-1]
        self.seq, self.n[node], self.first[node], self.ends[node] = seq, n, min(first, self.first[node]), ends

    def nodes(self) -> list[tuple]:
        """All nodes; sums run from the youngest node up, as parents are older than their children."""
        count = len(self.at)
        children, leaves, saved = [0] * count, [0] * count, [0] * count
        for i in range(count - 1, -1, -1):
            leaves[i] = leaves[i] or 1
            saved[i] += (self.n[i] - 1) * self.size[i]
            if (p := self.up[i]) >= 0:
                self.n[p] += self.n[i]
                self.first[p] = min(self.first[p], self.first[i])
                children[p] += 1
                leaves[p] += leaves[i]
                saved[p] += saved[i]
        parents = [self.first[p] if p >= 0 else self.parent for p in self.up]
        paths = [self.path, *[None] * (count - 1)]
        return list(zip(self.first, self.at, parents, self.n, children, leaves, saved, self.ends, paths, strict=True))


_NODE = "conv_id {0}, depth long, parent_conv_id {0}, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _NODE.split(", ")] + ["path"]
    head, held, rows, kind = None, None, [], None
    longs = [pa.int64()] * 4

    def pack() -> pa.RecordBatch:
        types = [kind, pa.int64(), kind, *longs, pa.string(), pa.list_(pa.string())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    for batch in batches:
        kind = batch["first"].type
        for key, depth, parent, path, *sequence in zip(*(batch[c].to_pylist() for c in ("head", "depth", "parent", "path", "seq", "lens", "n", "first", "ends_sha256")), strict=True):
            if key != head:
                if held is not None:
                    rows += held.nodes()
                    if len(rows) >= _OUT_ROWS:
                        yield pack()
                        rows = []
                head, held = key, _Container(depth, parent, path)
            held.add(*sequence)
    if held is not None:
        rows += held.nodes()
        yield pack()


def prefix_trie(conversations: DataFrame, container: int = CONTAINER_SEQUENCES) -> DataFrame:
    """One row per node: a different sequence of first turns (role and text) of ``conversations``, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns`` (see ``conversations_of``); ``turns`` may be empty but not null. Other
    columns are not read, repeated rows count once, and rows without ``conv_id`` are left out. A node is named by
    ``depth`` and ``conv_id``, its smallest member, whose first ``depth`` turns are the node's turns. Members begin with these
    turns. ``parent_conv_id`` names the parent in the same way (null at the root), ``n_convs`` and
    ``n_children`` count members and children, ``n_leaves`` the childless nodes below or at the node, and ``saved_tokens`` the
    characters that need not be stored or computed again there. ``ends_sha256`` is a digest of the ids of the members without
    further turns, ascending and joined by commas. No conversations give no node.
    """
    ship_package(conversations.sparkSession)
    id_type = dict(conversations.dtypes)["conv_id"]
    root = [F.lit("").alias("head"), F.lit(0).alias("depth"), F.lit(None).cast(id_type).alias("parent"), F.array().cast("array<string>").alias("path")]
    waiting = settle(_distinct_sequences(conversations).select(*root, "*"))
    limit = max(container, waiting.count() // MAX_BURSTS)
    small, bursts, ended = [], [], []
    while True:
        full = settle(waiting.groupBy("head").count().where(F.col("count") > limit).select("head"))
        if full.isEmpty():
            small.append(waiting)
            break
        small.append(waiting.join(F.broadcast(full), "head", "left_anti"))
        split = waiting.join(F.broadcast(full), "head")
        heads = split.groupBy("head", "depth", "parent", "path").agg(
            F.sum("n").alias("n"), F.min("first").alias("first"), F.min(F.struct("seq", "lens")).alias("low"), F.max("seq").alias("high")
        )
        shared = F.array_position(F.zip_with("low.seq", "high", lambda a, b: a.eqNullSafe(b)), False) - 1
        heads = settle(heads.withColumn("shared", shared.cast("int")).select("head", "depth", "parent", "path", "n", "first", "shared", "low.lens"))
        split = split.select("head", "path", "seq", "lens", "n", "first", "ends_sha256").join(
            F.broadcast(heads.select("head", "shared", F.col("first").alias("parent"))), "head"
        )
        ended.append(split.where(F.size("seq") == F.col("shared")).select("head", "ends_sha256"))
        bursts.append(heads)
        waiting = settle(
            split.where(F.size("seq") > F.col("shared")).select(
                F.md5(F.array_join(F.slice("seq", F.lit(1), F.col("shared") + 1), "")).alias("head"),
                (F.col("shared") + 1).alias("depth"),
                "parent",
                F.concat("path", F.array("head")).alias("path"),
                "seq",
                "lens",
                "n",
                "first",
                "ends_sha256",
            )
        )
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    ordered = union(small).repartition(shuffle_partitions(conversations.sparkSession), "head").sortWithinPartitions("head", "seq")
    swept = ordered.mapInArrow(_sweep, _NODE.format(id_type) + ", path array<string>")
    if not bursts:
        return swept.drop("path")
    swept = settle(swept)
    return swept.drop("path").unionByName(_burst_nodes(swept, settle(union(bursts)), union(ended)))


def _burst_nodes(swept: DataFrame, bursts: DataFrame, ended: DataFrame) -> DataFrame:
    """The inner nodes that burst containers left: their own turns, plus the sums of everything below them."""
    bursts = bursts.withColumn("sizes", F.expr("slice(concat(array(0L), lens), depth + 1, shared - depth + 1)"))
    total = lambda sizes: F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    inner = bursts.select("path", F.lit(1).alias("kids"), F.lit(0).alias("leaves"), ((F.col("n") - 1) * total(F.col("sizes"))).alias("saved"))
    outer = swept.where("size(path) > 0").groupBy("path").agg(F.count("*").alias("kids"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    above = inner.unionByName(outer).select("*", F.posexplode("path").alias("i", "head"))
    sums = above.groupBy("head").agg(
        F.sum(F.when(F.col("i") == F.size("path") - 1, F.col("kids")).otherwise(0)).alias("kids"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    placed = bursts.drop("path").join(sums, "head").join(ended, "head", "left").select("*", F.posexplode("sizes").alias("i", "own"))
    last = F.col("i") == F.size("sizes") - 1
    return placed.select(
        F.col("first").alias("conv_id"),
        (F.col("depth") + F.col("i")).cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("parent")).otherwise(F.col("first")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(last, F.col("kids")).otherwise(1).cast("long").alias("n_children"),
        F.col("leaves").cast("long").alias("n_leaves"),
        (F.col("saved") + (F.col("n") - 1) * total(F.slice("sizes", F.col("i") + 1, F.size("sizes")))).cast("long").alias("saved_tokens"),
        F.when(last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(_NOBODY).alias("ends_sha256"),
    )
