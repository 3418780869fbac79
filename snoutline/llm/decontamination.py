"""Find benchmark passages in training documents by winnowing.

Both sides are reduced to fingerprints: of every ``window`` consecutive words, the
smallest hash of ``gram`` consecutive words is kept. Two texts that share
``window`` words share every hash in that span, so they keep the same smallest
one: no shared passage of that length can be missed. Fingerprints are joined,
and each match is extended word by word to both sides to see how far the shared
passage really reaches. Items shorter than a window are looked up whole.

Only document fingerprints that pass a fixed-size Bloom filter over the benchmark's
fingerprints leave the scan, so the join handles possible hits, not the corpus.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snoutline.llm.common import bloom_bits, in_bloom, read, same, settle
from snoutline.llm.words import Words, mix, ngram_hashes, slices, spans_within, word_hashes
from snoutline.session import ship_package

#: Words compared: ASCII letters (folded), digits and everything beyond ASCII.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
WINDOW = 13
GRAM = 5
#: A document is contaminated when at least one word in so many is part of a benchmark passage.
HIT_SHARE = 20

_PRINT = "struct<key: bigint, at: int, before: int, words: array<bigint>>"
_SCAN = f"struct<n_words: bigint, prints: array<{_PRINT}>>"


def winnow(words: Words, window: int, gram: int) -> np.ndarray:
    """Positions of the smallest ``gram`` hash of every ``window`` words of a text (the last one, if several tie)."""
    hashes = ngram_hashes(words.hashes, gram)
    spans = len(words.hashes) - window + 1
    if spans <= 0:
        return np.zeros(0, np.int64)
    least, at = hashes[:spans].copy(), np.arange(spans)
    for i in range(1, window - gram + 1):
        other = hashes[i : i + spans]
        better = other <= least
        least[better] = other[better]
        at[better] = np.flatnonzero(better) + i
    return np.unique(at[spans_within(words.first, window, spans)])


def _fingerprints(words: Words, window: int, gram: int, short: tuple[int, ...], own: bool, bloom: np.ndarray | None):
    """(key, position, words before it kept for comparison, words kept) of each text's fingerprints.

    ``short`` are the lengths of items below a window. ``own``: texts are items, which are looked up
    whole when short; otherwise every span of such a length is a possible hit.
    """
    hashes, first = words
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = [(winnow(words, window, gram), gram, window - gram, window)]
    for n in short:
        spans = np.flatnonzero(spans_within(first, n, max(0, len(hashes) - n + 1)))
        found.append((spans[sizes[text[spans]] == n] if own else spans, n, 0, n))
    keys, at, lo, hi = [], [], [], []
    for spots, n, before, after in found:
        key = mix(ngram_hashes(hashes, n)[spots] + np.uint64(n))
        if bloom is not None:
            passed = in_bloom(bloom, key)
            key, spots = key[passed], spots[passed]
        keys.append(key)
        at.append(spots)
        lo.append(np.maximum(spots - before, first[text[spots]]))
        hi.append(np.minimum(spots + after, first[text[spots] + 1]))
    keys, at, lo, hi = (np.concatenate(x) for x in (keys, at, lo, hi))
    order = np.argsort(at, kind="stable")
    return keys[order], at[order], lo[order], hi[order]


def _scan(texts: pa.Array, window: int, gram: int, short: tuple[int, ...], own: bool, bloom) -> pa.Array:
    words = word_hashes(texts, SEPARATORS, fold=True)
    keys, at, lo, hi = _fingerprints(words, window, gram, short, own, None if bloom is None else bloom.value)
    bounds = np.concatenate([[0], np.cumsum(hi - lo)])
    every = np.repeat(lo - bounds[:-1], hi - lo) + np.arange(bounds[-1])
    kept = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.hashes[every].view(np.int64)))
    begin = words.first[np.searchsorted(words.first, at, "right") - 1]
    prints = pa.StructArray.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(at - begin, pa.int32()), pa.array(at - lo, pa.int32()), kept],
        ["key", "at", "before", "words"],
    )
    per_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first), pa.int32()), prints)
    return pa.StructArray.from_arrays([pa.array(np.diff(words.first), pa.int64()), per_text], ["n_words", "prints"])


def _scanned(df: DataFrame, **options) -> DataFrame:
    scan = partial(_scan, **options)

    @F.arrow_udf(_SCAN)
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([scan(part) for part in slices(texts)]) if len(texts) else scan(texts)

    return df.withColumn("scan", fingerprints("text"))


@F.arrow_udf(T.StructType().add("start", T.IntegerType()).add("length", T.IntegerType()))
def _extend(at: pa.Array, before: pa.Array, words: pa.Array, item_before: pa.Array, item_words: pa.Array) -> pa.Array:
    """Where in the document the shared passage around a common fingerprint begins, and its length."""
    starts, lengths = [], []
    for spot, i, own, j, item in zip(*(x.to_pylist() for x in (at, before, words, item_before, item_words)), strict=True):
        left = 0
        while left < min(i, j) and own[i - left - 1] == item[j - left - 1]:
            left += 1
        right = 0
        while right < min(len(own) - i, len(item) - j) and own[i + right] == item[j + right]:
            right += 1
        starts.append(spot - left)
        lengths.append(left + right)
    return pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(lengths, pa.int32())], ["start", "length"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per row of ``docs``: its words, how many lie in benchmark passages, and whose.

    A passage is ``window`` consecutive words of an item, or a whole item of fewer. Returns ``doc_id``,
    ``text_key`` (a hash of the text), ``n_words``, ``n_hit``, ``item_ids`` (strings, sorted) and
    ``contaminated`` (hits of at least one word in twenty). Rows equal in ``doc_id`` and text give one row. Null and
    wordless texts have no hits; an empty benchmark hits nothing. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    options = {"window": window, "gram": gram}
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text"))
    lengths = _scanned(items, **options, short=(), own=True, bloom=None).select("scan.n_words").distinct()
    short = tuple(sorted(x.n_words for x in lengths.where(F.col("n_words").between(1, window - 1)).collect()))
    prints = settle(
        _scanned(items, **options, short=short, own=True, bloom=None)
        .select("item_id", F.explode("scan.prints").alias("p"))
        .select("item_id", "p.key", F.col("p.before").alias("item_before"), F.col("p.words").alias("item_words"))
        .groupBy("key", "item_before", "item_words")
        .agg(F.collect_set("item_id").alias("items"))
    )
    bloom = spark.sparkContext.broadcast(bloom_bits(prints, "key"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    scanned = settle(_scanned(texts, **options, short=short, own=False, bloom=bloom).select("doc_id", "text_key", "scan.*"))
    bloom.unpersist()
    hits = (
        scanned.select("doc_id", "text_key", F.explode("prints").alias("p"))
        .select("doc_id", "text_key", "p.*")
        .join(prints, "key")
        .withColumn("hit", _extend("at", "before", "words", "item_before", "item_words"))
        # A short item's print holds just its words, so it is met whole or not at all.
        .where((F.col("hit.length") >= window) | (F.col("hit.length") == F.size("item_words")) & (F.size("item_words") < window))
        .groupBy("doc_id", "text_key")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(hit.start, hit.start + hit.length - 1)"))))).cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
    )
    rows = scanned.select("doc_id", "text_key", "n_words").distinct()
    n_hit = F.coalesce(hits.n_hit, F.lit(0).cast("long"))
    return rows.join(hits, same(rows, hits, "doc_id", "text_key"), "left").select(
        rows.doc_id,
        rows.text_key,
        rows.n_words,
        n_hit.alias("n_hit"),
        F.coalesce(hits.item_ids, F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * HIT_SHARE >= rows.n_words)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark).where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    return docs.join(bad, docs.doc_id.eqNullSafe(bad["_id"]) & (F.xxhash64(docs.text) == bad["_key"]), "left_anti")


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents quote benchmark items, how much, and a digest of the items they quote."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
