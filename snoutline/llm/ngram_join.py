"""Find near-duplicate documents with a chosen-path join on word n-grams.

Two documents are linked when the Jaccard similarity of their sets of five-word runs is
0.8 or more. Comparing all pairs is out of the question, so the sets are split again and
again: each step samples a few of a set's minimum hashes and sends the set along the path
of each. Similar sets share most of these hashes and keep meeting; others part. Paths with
few sets are compared by brute force, crowded ones are split further. One run finds a pair with
a known probability, so the runs are repeated until the wanted recall is reached.
Equal sets travel as one, and every link is verified on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.llm.common import bloom_bits, in_bloom, read, settle
from snoutline.llm.words import mix, ngram_hashes, slices, word_hashes
from snoutline.operators.components import connected_components
from snoutline.session import ship_package

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
#: Minimum hashes per set.
HASHES = 64
#: Sets compared at a time; paths with more are split up to ``DEPTH`` times.
CROWD = 512
#: Elements of an ordinary set.
SET_SIZE = 2000
DEPTH = 3


def runs_needed(recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair just at the limit has met with probability ``recall``, if all its paths are split ``depth`` times."""
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def shingles(texts: pa.Array, n: int = WORDS) -> list[np.ndarray]:
    """The set of ``n``-word runs of each text, hashed; shorter texts are one run, wordless ones have none."""
    words = word_hashes(texts)
    grams = ngram_hashes(words.hashes, n)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        else:
            out.append(mix(ngram_hashes(words.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return out


_KEYS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _sign(texts: pa.Array) -> pa.Array:
    """Size, a digest and the minimum hashes (32 bits each) of each text's set."""
    sizes, digests, signs = [], [], []
    for part in slices(texts):
        sets = shingles(part)
        size = np.array([len(s) for s in sets])
        flat = np.concatenate([np.zeros(0, np.uint64), *sets])
        sign = np.zeros((len(sets), HASHES), np.uint32)
        some = np.flatnonzero(size)
        if len(some):
            at = np.concatenate([[0], np.cumsum(size[some])])[:-1]
            for k, key in enumerate(_KEYS):
                sign[some, k] = np.minimum.reduceat((flat * key) >> np.uint64(32), at)
            total = np.zeros(len(sets), np.uint64)
            total[some] = np.add.reduceat(mix(flat), at)
            digests.append(total)
        else:
            digests.append(np.zeros(len(sets), np.uint64))
        sizes.append(size)
        signs += [row.tobytes() for row in sign]
    empty = [np.zeros(0, np.int64)]
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(empty + sizes), pa.int32()),
            pa.array(np.concatenate([np.zeros(0, np.uint64), *digests]).view(np.int64)),
            pa.array(signs, pa.binary()),
        ],
        ["size", "digest", "sign"],
    )


def _choose(paths: pa.Array, signs: pa.Array) -> pa.Array:
    """The paths each set takes from its present one: on average one for every ``SIMILARITY``."""
    path = paths.to_numpy(zero_copy_only=False).view(np.uint64)
    sign = np.frombuffer(b"".join(signs.to_pylist()), np.uint32).reshape(-1, HASHES).astype(np.uint64)
    coin = mix(path[:, None] ^ _KEYS)
    row, k = np.nonzero(coin < np.uint64(int(2**64 / (SIMILARITY * HASHES))))
    found = mix(coin[row, k] + sign[row, k])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(path) + 1)), pa.int32()), pa.array(found.view(np.int64)))


def _meetings(signed: DataFrame, runs: int) -> DataFrame:
    """``path`` and ``set_id`` of the sets that meet others; sets that meet the same others on several paths do so once."""

    @F.arrow_udf("array<bigint>")
    def choose(paths: pa.Array, signs: pa.Array) -> pa.Array:
        return _choose(paths, signs)

    start = signed.select("set_id", "sign", F.explode(F.expr(f"sequence(1L, {runs}L)")).alias("path"))
    done = None
    for depth in range(DEPTH):
        steps = settle(start.select("set_id", F.explode(choose("path", "sign")).alias("path")))
        met = steps.groupBy("path").agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("who"), F.min("set_id").alias("low")
        ).where("n > 1")
        last = depth == DEPTH - 1
        ready = met if last else met.where(F.col("n") <= CROWD)
        ready = ready.groupBy("n", "who", "low").agg(F.min("path").alias("path"))
        found = steps.join(ready.select("path", "n"), "path")
        done = found if done is None else done.unionByName(found)
        if not last:
            crowded = steps.join(met.where(F.col("n") > CROWD).select("path"), "path")
            start = crowded.join(signed.select("set_id", "sign"), "set_id").select("set_id", "sign", "path")
    return done


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the sets of each path into blocks, and every two blocks to one task, in the order ``path``, ``left``, ``right``."""
    parts = F.ceil(F.col("n") / CROWD).cast("int")
    block = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    dealt = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return (
        dealt.withColumn("left", F.least("block", "other"))
        .withColumn("right", F.greatest("block", "other"))
        .drop("other", "n")
        .repartition("path", "left", "right")
        .sortWithinPartitions("path", "left", "right")
    )


def _groups(batches):
    """Tables of the rows equal in ``path``, ``left`` and ``right`` from sorted batches."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        keys = np.stack([table[c].to_numpy() for c in ("path", "left", "right")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _likely(batches):
    """Of sets that meet, keep those whose minimum hashes agree well enough with another's for a link to be possible."""
    for group in _groups(batches):
        sign = np.frombuffer(b"".join(group["sign"].to_pylist()), np.uint32).reshape(-1, HASHES)
        keep = np.zeros(len(sign), bool)
        for i in range(len(sign) - 1):
            # Five standard errors below the limit.
            near = (sign[i + 1 :] == sign[i]).sum(1) >= HASHES * SIMILARITY - 5 * math.sqrt(HASHES * SIMILARITY * (1 - SIMILARITY))
            keep[i] |= near.any()
            keep[i + 1 :] |= near
        if keep.any():
            yield from group.select(["path", "set_id"]).filter(pa.array(keep)).to_batches()


def _overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all ``sets``, a bounded number of elements at a time."""
    known, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts[index] > 1
    row, index = row[shared], (np.cumsum(counts > 1) - 1)[index[shared]]
    order = np.argsort(index, kind="stable")
    row, index = row[order], index[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(index[-1]) + 1 if len(index) else 0, width):
        a, b = np.searchsorted(index, [at, at + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], index[a:b] - at] = 1
        out += part @ part.T
    return out


def _link(batches):
    """Per set: other sets linked to it, the documents behind them, and one link towards the smallest set of its group.

    A pair that meets on several paths counts on the first of them only.
    """
    for group in _groups(batches):
        ids, block = group["set_id"].to_numpy(), group["block"].to_numpy()
        left, right, path = (group[c][0].as_py() for c in ("left", "right", "path"))
        sets = [np.frombuffer(x, np.uint64) for x in group["elements"].to_pylist()]
        size = np.array([len(s) for s in sets], np.float32)
        common = _overlaps(sets)
        linked = common >= np.float32(SIMILARITY) * (size[:, None] + size - common) - 1e-3
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block
        if not linked.any():
            continue
        root = np.arange(len(ids))
        while True:
            lower = np.minimum(root, np.where(linked, root, len(root)).min(1))
            if (lower == root).all():
                break
            root = lower
        earlier = [np.array([p for p in x if p < path], np.int64) for x in group["paths"].to_pylist()]
        if any(map(len, earlier)):
            linked &= _overlaps(earlier) == 0
        copies = group["copies"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(ids[root]), pa.array(linked.sum(1), pa.int64()), pa.array(linked @ copies, pa.int64())],
            ["set_id", "towards", "sets", "documents"],
        )


def near_duplicates(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """One row per distinct ``doc_id`` and text: its class of near-duplicates and its number of links.

    Returns ``doc_id``, ``text_key``, ``class_id`` (the smallest ``doc_id`` of the class), ``n_links`` (other documents
    similar to this one, copies included) and ``first`` (whether it is the one of its class to keep). Classes are connected
    through links. Null and wordless texts are similar to nothing and make classes of their own; a null ``doc_id`` sorts last.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.arrow_udf("struct<size: int, digest: bigint, sign: binary>")
    def sign(texts: pa.Array) -> pa.Array:
        return _sign(texts)

    key = F.xxhash64("text").alias("text_key")
    signed = settle(docs.select("doc_id", key, sign("text").alias("s")).select("doc_id", "text_key", "s.*").withColumn("rank", F.coalesce("doc_id", F.lit(2**63 - 1))))
    sets = settle(
        signed.where("size > 0")
        .groupBy("size", "digest")
        .agg(F.min(F.struct("rank", "text_key")).alias("low"), F.count_distinct("rank", "text_key").alias("copies"), F.first("sign").alias("sign"))
        .select(F.xxhash64("size", "digest").alias("set_id"), "size", "digest", "low", "copies", "sign")
    )
    met = _meetings(sets, runs_needed(recall))
    likely = settle(
        _blocks(met.join(sets.select("set_id", "sign"), "set_id")).mapInArrow(_likely, "path bigint, set_id bigint").distinct()
    )
    wanted = likely.groupBy("set_id").agg(F.collect_set("path").alias("paths")).join(sets.select("set_id", "size", "low", "copies"), "set_id")
    wanted = settle(wanted.select("set_id", "paths", "size", "copies", "low.*"))
    # Only documents that may have a link are read again for their full sets.
    bloom = spark.sparkContext.broadcast(bloom_bits(wanted, "text_key"))

    @F.arrow_udf("boolean")
    def passes(keys: pa.Array) -> pa.Array:
        return pa.array(in_bloom(bloom.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    @F.arrow_udf("binary")
    def elements(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for part in slices(texts) for s in shingles(part)], pa.binary())

    again = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("rank"), key, "text").where(passes("text_key"))
    full = again.join(wanted.select("rank", "text_key", "set_id"), ["rank", "text_key"]).dropDuplicates(["set_id"])
    full = settle(full.select("set_id", elements("text").alias("elements")))
    bloom.unpersist()
    # Large sets count for several, so that a task holds about a million elements of a block.
    crowd = likely.join(wanted.select("set_id", "size"), "set_id").groupBy("path")
    crowd = crowd.agg(F.count("*").alias("sets"), F.ceil(F.greatest(F.count("*"), F.sum("size") / SET_SIZE)).alias("n")).where("sets > 1").drop("sets")
    members = likely.join(crowd, "path").join(wanted.select("set_id", "paths", "copies"), "set_id").join(full, "set_id")
    links = settle(_blocks(members).mapInArrow(_link, "set_id bigint, towards bigint, sets bigint, documents bigint"))
    classes = connected_components(links.select(F.col("set_id").alias("a"), F.col("towards").alias("b")))
    counts = links.groupBy(F.col("set_id").alias("node")).agg(F.sum("documents").alias("linked"))
    found = (
        sets.select("set_id", "size", "digest", "low", "copies")
        .join(counts, F.col("set_id") == F.col("node"), "left").drop("node")
        .join(classes, F.col("set_id") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    heads = found.groupBy("component").agg(F.min("low").alias("head"))
    found = found.join(heads, "component").select("size", "digest", "copies", "linked", "head")
    rows = signed.select("doc_id", "rank", "text_key", "size", "digest").distinct()
    own = F.struct("rank", "text_key")
    grouped = rows.where("size > 0").join(found, ["size", "digest"])
    alone = rows.where("size = 0").select("*", F.lit(1).alias("copies"), F.lit(0).alias("linked"), own.alias("head"))
    return grouped.unionByName(alone, allowMissingColumns=True).select(
        "doc_id",
        "text_key",
        F.when(F.col("head.rank") < 2**63 - 1, F.col("head.rank")).alias("class_id"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        (F.col("head") == own).alias("first"),
    )


def one_per_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that have a near-duplicate with a smaller ``doc_id``."""
    later = near_duplicates(docs).where("not first").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return docs.join(later, docs.doc_id.eqNullSafe(later["_id"]) & (F.xxhash64(docs.text) == later["_key"]), "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and how many others it is linked to."""
    return near_duplicates(read(spark, folder, "documents").select("doc_id", "text")).drop("text_key")
