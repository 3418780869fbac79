"""Find stretches of a text that repeat one passage over and over, and collapse them.

A run is a stretch of words with a period: words that many places apart are the same, at least
twice through, and no neighbouring word continues it. Its start and the place one period later
begin the same passage, with different words before and different words after it: a maximal pair.
So runs are the maximal pairs that lie no further apart than the passage is long, and need no
extension. The pairs come from the tree of common prefixes of all suffixes, read bottom-up off a
sorted suffix list: where two branches meet, each position is compared with its neighbours from
the other branch only, as any occurrence in between would give the run a shorter period. A pair
whose two positions are in the same class (follow the same word) is inside a longer one and is skipped.
"""

from __future__ import annotations

from bisect import bisect
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snoutline.llm.words import mix, ngram_hashes, slices, spans_within, word_hashes
from snoutline.session import ship_package

#: Words in the shortest run.
MIN_WORDS = 12

_RUN = T.StructType([T.StructField(n, T.IntegerType()) for n in ("start", "length", "period")])
_FOUND = T.StructType([T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and the number of words each shares with the one before it."""
    n = len(words)
    levels = [np.unique(words, return_inverse=True)[1].astype(np.int64) + 1]
    while levels[-1].max() < n:
        half = 1 << (len(levels) - 1)
        then = np.zeros(n, np.int64)
        then[: n - half] = levels[-1][half:]
        levels.append(np.unique(levels[-1] * (n + 1) + then, return_inverse=True)[1].astype(np.int64) + 1)
    order = np.argsort(levels[-1])
    shared = np.zeros(n, np.int64)
    left, right = order[:-1], order[1:]
    for k in range(len(levels) - 2, -1, -1):
        rank = np.append(levels[k], 0)
        a, b = np.minimum(left + shared[1:], n), np.minimum(right + shared[1:], n)
        shared[1:] += np.where((rank[a] == rank[b]) & (a < n) & (b < n), 1 << k, 0)
    return order, shared


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words`` words, by start, then period.

    ``words`` holds one number per word; equal numbers are equal words. The period is the smallest one.
    """
    n, least = len(words), (min_words + 1) // 2
    if n < min_words:
        return []
    order, shared = _sorted_suffixes(words)
    word = [None, *words.tolist(), None]
    found: dict[tuple[int, int], int] = {}

    def join(some: list[int], others: list[int], common: int) -> list[int]:
        """Merge two branches whose positions share ``common`` words, and note the runs between them."""
        if len(some) < len(others):
            some, others = others, some
        for x in others:
            at = bisect(some, x)
            for a, b in ((some[at - 1], x) if at else (x, x), (x, some[at]) if at < len(some) else (x, x)):
                if 0 < b - a <= common and b - a + common >= min_words and word[a] != word[b] and word[a + common + 1] != word[b + common + 1]:
                    run = (a, b - a + common)
                    found[run] = min(found.get(run, n), b - a)
            some.insert(at, x)
        return some

    # Only suffixes that share enough words with a neighbour can be part of a run.
    near = np.flatnonzero(np.maximum(shared, np.append(shared[1:], 0)) >= least)
    places, common = order[near].tolist(), np.append(shared[near[1:]], 0).tolist()
    open_branches: list[tuple[int, list[int]]] = []
    for place, with_next in zip(places, common, strict=False):
        branch = [place]
        while open_branches and open_branches[-1][0] >= with_next:
            depth, earlier = open_branches.pop()
            branch = join(earlier, branch, depth)
        if with_next >= least:
            open_branches.append((with_next, branch))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _repeating(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Texts in which some passage of ``size`` words occurs twice; no other text can have a run."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    grams = ngram_hashes(hashes, size)
    inside = spans_within(first, size, len(grams))
    keys, owner = mix(grams[inside] + text[: len(grams)][inside] * np.uint64(0x9E3779B97F4A7C15)), text[: len(grams)][inside]
    order = np.argsort(keys)
    twice = keys[order][1:] == keys[order][:-1]
    return np.unique(owner[order][1:][twice]).astype(np.int64)


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text``, joined by one space, without those that a run repeats."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _scan(texts: pa.Array, min_words: int) -> pa.Array:
    hashes, first = word_hashes(texts)
    runs = {i: find_runs(hashes[first[i] : first[i + 1]], min_words) for i in _repeating(hashes, first, (min_words + 1) // 2).tolist()}
    flat = np.array([r for i in sorted(runs) for r in runs[i]], np.int32).reshape(-1, 3)
    bounds = np.cumsum([0, *(len(runs.get(i, ())) for i in range(len(texts)))])
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    collapsed = pa.array([_collapse(t, runs.get(i, [])) for i, t in enumerate(raw)], pa.binary()).cast(pa.string())
    per_run = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), per_run), collapsed], ["runs", "collapsed"])


def word_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``runs`` (an array of ``start``, ``length`` and ``period`` in words) and ``collapsed``.

    Words are runs of characters other than ASCII white space, numbered from 0. ``collapsed`` keeps the first period
    of every run and all words outside runs, joined by one space. Null and wordless texts have no runs and collapse
    to an empty text. Every row is judged by itself: repeated rows stay, no row is dropped. Columns of ``docs`` named
    ``runs`` or ``collapsed`` are replaced. Working memory is about 8 bytes a word of the longest text for each
    doubling of its longest repeated passage.
    """
    ship_package(docs.sparkSession)
    scan = partial(_scan, min_words=min_words)

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([scan(part) for part in slices(texts)]) if len(texts) else scan(texts)

    rest = [docs[f"`{c}`"] for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*rest, found(docs[text]).alias("_found")).select("*", "_found.runs", "_found.collapsed").drop("_found")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in the run, in thousandths) are those of the longest
    run, the first of equals, and null without one.
    """
    found = word_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("_longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        (-F.col("_longest.start")).cast("long").alias("start"),
        F.col("_longest.length").cast("long").alias("length"),
        (-F.col("_longest.period")).cast("long").alias("period"),
        F.expr("1000L * _longest.length div -_longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
