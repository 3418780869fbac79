"""Reject junk and toxic documents with a classifier trained on weak labels.

Cheap heuristics, and annotators where they have looked, vote on every document. They
overlap and err, so a two-class model fitted by expectation-maximisation estimates how
often each one fires on bad and on good documents. It needs only the counts of the
distinct vote patterns, which Spark adds up over the whole corpus. The resulting
probabilities are the labels of a linear model over hashed words and word beginnings,
which then scores every document, also those on which no labeller could vote.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.llm.common import read, settle
from snoutline.llm.words import find_words, hash_spans, mix, slices, text_bytes
from snoutline.session import ship_package

#: Most documents the linear model is fitted on; those that annotators have seen come first.
TRAIN_DOCS = 12_000
BITS = 20
#: Bytes of text a task works on at a time.
PIECE = 1 << 19
#: Lengths in bytes of the word beginnings that are features, besides the whole word.
BEGINNINGS = (3, 4, 5, 6)

#: English insults: nouns and adjectives, one labeller each.
INSULTS = ("asshole", "bastard", "bitch", "clown", "fool", "idiot", "jerk", "loser", "moron", "scum", "trash", "vermin")
SLIGHTS = ("crappy", "disgusting", "dumb", "pathetic", "repulsive", "stupid", "ugly", "useless", "vile", "worthless")
#: Words that show that a text is English, so that the lists above apply to it.
ENGLISH = ("and", "for", "is", "of", "that", "the", "this", "to", "with")

#: Labellers of each aspect, as columns of the votes: 1 bad, 0 good, -1 no vote. The last one is the annotators'.
ASPECTS = {
    "junk": ("symbols", "shouting", "stuttering", "quality"),
    "toxic": ("insults", "slights", "toxic"),
}
_HEURISTICS = ("symbols", "shouting", "stuttering", "insults", "slights")


class Tokens(NamedTuple):
    data: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


_VALUES = np.arange(1, 257, dtype=np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_VALUES = mix(_VALUES)
#: ASCII punctuation is cut off words, so that "scum," is "scum".
_LETTER = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>=~^_{}[]\\", np.uint8))


def _tokens(texts: pa.Array) -> Tokens:
    data, bounds = text_bytes(texts)
    starts, ends = find_words(data, bounds, _LETTER)
    values = _VALUES[data]
    return Tokens(data, values, starts, ends, np.searchsorted(starts, bounds), hash_spans(values, starts, ends))


def _known(words: tuple[str, ...]) -> np.ndarray:
    return _tokens(pa.array([" ".join(words)])).hashes


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(total[bounds])


def _counts(texts: pa.Array, t: Tokens) -> np.ndarray:
    """What the heuristics look at, a row per text; the counts of a text's pieces add up to its own."""
    data, bounds = text_bytes(texts)
    # Capitals and letters of ASCII only: other letters have several bytes, which would outweigh them.
    capital, small = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    same = np.zeros(len(t.hashes), bool)
    same[1:] = t.hashes[1:] == t.hashes[:-1]
    words = (same, *(np.isin(t.hashes, _known(x)) for x in (ENGLISH, INSULTS, SLIGHTS)))
    return np.stack(
        [np.diff(bounds), np.diff(t.first), *(_sums(x, bounds) for x in (_SYMBOL[data], capital, capital | small)), *(_sums(x, t.first) for x in words)], 1
    )


def _votes_of(counts: np.ndarray) -> np.ndarray:
    """Votes of the heuristics, a row per text."""
    size, n, symbols, capitals, letters, same, english, insults, slights = counts.T
    some = np.maximum(1, n)
    votes = [
        symbols > 0.02 * np.maximum(1, size),
        capitals > 0.4 * np.maximum(1, letters),
        same > 0.2 * some,
        *(np.where(english * 20 >= some, x > 0, -1) for x in (insults, slights)),
    ]
    votes = np.stack([np.asarray(v, np.int8) for v in votes], 1)
    votes[n == 0] = -1
    return votes


def _pieces(texts: pa.Array) -> list[pa.Array]:
    """``texts``, or a single long one cut into pieces between words, so that working memory has a bound."""
    data, _ = text_bytes(texts)
    if len(texts) != 1 or len(data) <= 2 * PIECE:
        return [texts]
    found, at = [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        if end < len(data):
            # Without a blank nearby, any place between two characters will do.
            gap = np.flatnonzero(~_LETTER[data[end - PIECE // 2 : end]])
            end = end - PIECE // 2 + int(gap[-1]) + 1 if len(gap) else end
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
        found.append(pa.array([data[at:end].tobytes()], pa.binary()).cast(pa.string()))
        at = end
    return found


def _votes(texts: pa.Array) -> np.ndarray:
    pieces = _pieces(texts)
    return _votes_of(sum(_counts(p, _tokens(p)) for p in pieces))


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all texts in a row, where each text's begin, and its number of words. A text has each feature once.

    ``wanted`` has a flag per feature; others are left out before the sort.
    """
    found, counts = [], 0
    for piece in _pieces(texts):
        t = _tokens(piece)
        counts = counts + _counts(piece, t)
        found.append(_word_features(t, wanted))
    where, which = np.nonzero(_votes_of(counts)[:, :3] == 1)
    found.append((where.astype(np.uint64) << np.uint64(BITS)) | (mix(which.astype(np.uint64) + np.uint64(1)) >> np.uint64(64 - BITS)))
    both = np.unique(np.concatenate(found))
    return (both & np.uint64((1 << BITS) - 1)).astype(np.int32), np.searchsorted(both >> np.uint64(BITS), np.arange(len(texts) + 1)), counts[:, 1]


def _word_features(t: Tokens, wanted: np.ndarray | None) -> np.ndarray:
    """Each text's number and feature in one value, for words and their beginnings; once each."""
    row = np.repeat(np.arange(len(t.first) - 1, dtype=np.uint64), np.diff(t.first)) << np.uint64(BITS)
    found = []
    for k in (0, *BEGINNINGS):
        hashes = hash_spans(t.values, t.starts, np.minimum(t.starts + k, t.ends)) + np.uint64(k) if k else t.hashes
        slots = mix(hashes) >> np.uint64(64 - BITS)
        found.append(row | slots if wanted is None else (row | slots)[wanted[slots]])
    return np.unique(np.concatenate(found))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Share of bad documents, and how often each labeller fires on good and on bad ones (``[2, labellers]``).

    Pseudo-counts hold that a labeller fires more often on bad documents, and that annotators, the last column, rarely err. What they
    say about the other labellers outweighs the rest: these seldom fire together, which alone would look like an error.
    """
    votes, weight = (patterns == 1), counts.astype(float)
    seen = patterns >= 0
    total = max(1.0, weight.sum())
    fires = np.tile([[0.02], [0.5]], patterns.shape[1])
    fires[:, -1] = 0.01, 0.99
    trust = np.full(patterns.shape[1], 0.001 * total + 2)
    for k in (0, 1):
        known = (weight * (patterns[:, -1] == k))[:, None]
        fires[k, :-1] = ((known * votes).sum(0) + 2 * fires[k])[:-1] / ((known * seen).sum(0) + 2)[:-1]
    trust[:-1] += 10 * weight[patterns[:, -1] >= 0].sum()
    trust[-1] = 10 * total
    start, share = fires.copy(), 0.1
    for _ in range(rounds):
        bad = posterior(patterns, share, fires)
        share = float((weight * bad).sum() + 1) / (total + 10)
        for k, p in enumerate((1 - bad, bad)):
            w = (weight * p)[:, None]
            fires[k] = ((w * votes).sum(0) + trust * start[k]) / ((w * seen).sum(0) + trust)
    return share, fires


def posterior(patterns: np.ndarray, share: float, fires: np.ndarray) -> np.ndarray:
    """Probability that a document with these votes is bad."""
    odds = np.where(patterns == 1, np.log(fires[1] / fires[0]), np.where(patterns == 0, np.log((1 - fires[1]) / (1 - fires[0])), 0.0))
    return 1 / (1 + np.exp(-np.clip(odds.sum(1) + np.log(share / (1 - share)), -50, 50)))


def fit_linear(docs: list[list[int]], label: np.ndarray, steps: int = 3000, decay: float = 0.01) -> np.ndarray:
    """Weights (the last one is the constant) of a logistic model over features that are there or not.

    ``docs`` has the features of each document, ``label`` the probability that it is bad. Fitting ends early once the weights settle.
    """
    full = np.zeros((1 << BITS) + 1, np.float32)
    full[-1] = -4.0
    if not len(docs):
        return full
    rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    used, index = np.unique(np.array([f for d in docs for f in d], np.int64), return_inverse=True)
    weight, squares = np.append(np.zeros(len(used)), -2.0), np.full(len(used) + 1, 1e-8)
    before = weight.copy()
    for step in range(1, steps + 1):
        if step % 50 == 0:
            if np.abs(weight - before).max() < 0.01:
                break
            before = weight.copy()
        score = np.bincount(rows, weight[index], len(docs)) + weight[-1]
        off = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - label
        slope = np.append(np.bincount(index, off[rows], len(used)) + decay * weight[:-1], off.sum())
        squares += slope**2
        weight -= 0.5 * slope / np.sqrt(squares)
    full[used], full[-1] = weight[:-1], weight[-1]
    return full


def _score(slots: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities per text and row of ``weights``."""
    return np.stack([1 / (1 + np.exp(-np.clip(_sums(w[slots].astype(float), first) + w[-1], -50, 50))) for w in weights], 1)


def fit(docs: DataFrame, labels: DataFrame | None = None, train_docs: int = TRAIN_DOCS) -> np.ndarray:
    """Weights of one linear model per aspect.

    ``labels`` (``doc_id``, ``quality``, ``toxic``: 0 or 1, may be null) are the annotators' votes. The votes of all documents go
    into the label model; the linear models are fitted on at most ``train_docs`` documents.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.arrow_udf("array<tinyint>")
    def vote(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, len(_HEURISTICS)), np.int8), *(_votes(x) for x in slices(texts, PIECE))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    votes = docs.select("doc_id", vote("text").alias("votes"))
    votes = votes.select("doc_id", *[F.col("votes")[i].alias(name) for i, name in enumerate(_HEURISTICS)])
    if labels is None:
        votes = votes.withColumns({"quality": F.lit(-1), "toxic": F.lit(-1)})
    else:
        seen = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        votes = votes.join(seen, "doc_id", "left").withColumns(
            {"quality": F.coalesce(1 - F.col("quality"), F.lit(-1)), "toxic": F.coalesce("toxic", F.lit(-1))}
        )
    votes = settle(votes)
    names = [*_HEURISTICS, "quality", "toxic"]
    # At most three to the number of labellers rows.
    patterns = votes.groupBy(names).count().toPandas()
    models = {a: fit_votes(patterns[list(c)].to_numpy(), patterns["count"].to_numpy()) for a, c in ASPECTS.items()}
    sample = (
        votes.where(F.col("doc_id").isNotNull())
        .orderBy(F.greatest("quality", "toxic") < 0, F.xxhash64("doc_id"))
        .limit(train_docs)
    )

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        found = [_features(x) for x in slices(texts, PIECE)]
        sizes = np.concatenate([[0], *(np.diff(first) for _, first, _ in found)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *(s for s, _, _ in found)])))

    # The sample's size is bounded, so every task can hold its ids.
    rows = settle(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", *names, features("text").alias("slots")))
    weights = []
    for aspect, columns in ASPECTS.items():
        known = patterns[list(columns)].drop_duplicates()
        known = known[(known >= 0).any(axis=1)]
        known = known.assign(bad=posterior(known.to_numpy(), *models[aspect])).values.tolist()
        chances = spark.createDataFrame(known, ", ".join(f"{c} double" for c in (*columns, "bad")))
        weights.append(fit_linear(*_telling_features(rows.join(F.broadcast(chances), list(columns)).select("doc_id", "bad", "slots"))))
    return np.stack(weights)


def _telling_features(rows: DataFrame) -> tuple[list[list[int]], np.ndarray]:
    """Per document, the features that bad ones have clearly more often than good ones (four standard errors), and its label."""
    total = rows.agg(F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"), F.count("*").alias("n")).first()
    bad, good = total.bad + 1, total.n - total.bad + 1
    each = rows.select("doc_id", "bad", F.explode("slots").alias("slot"))
    share = F.col("n") / F.lit(max(1, total.n))
    error = F.sqrt(share * (1 - share) * (1 / bad + 1 / good)) + 1e-9
    counts = each.groupBy("slot").agg(F.sum("bad").alias("with_bad"), F.count("*").alias("n")).where("with_bad >= 2")
    telling = counts.where((F.col("with_bad") / bad - (F.col("n") - F.col("with_bad")) / good) / error > 4).select("slot")
    kept = each.join(telling, "slot").groupBy("doc_id").agg(F.collect_list("slot").alias("found"))
    found = rows.select("doc_id", "bad").join(kept, "doc_id", "left").orderBy("doc_id").collect()
    return [r.found or [] for r in found], np.array([r.bad for r in found])


def classify(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``junk_score``, ``toxic_score`` (0 to 1) and ``accepted``; null and wordless texts are not accepted."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("struct<junk: double, toxic: double, words: boolean>")
    def score(texts: pa.Array) -> pa.Array:
        wanted = (shared.value[:, :-1] != 0).any(0)
        found = [_features(x, wanted) for x in slices(texts, PIECE)]
        scores = np.concatenate([np.zeros((0, 2)), *(_score(slots, first, shared.value) for slots, first, _ in found)])
        words = np.concatenate([np.zeros(0, bool), *(n > 0 for _, _, n in found)])
        return pa.StructArray.from_arrays([pa.array(scores[:, 0]), pa.array(scores[:, 1]), pa.array(words)], ["junk", "toxic", "words"])

    return docs.withColumn("_quality", score("text")).withColumns(
        {
            "junk_score": F.col("_quality.junk"),
            "toxic_score": F.col("_quality.toxic"),
            "accepted": F.col("_quality.words") & (F.col("_quality.junk") < 0.5) & (F.col("_quality.toxic") < 0.5),
        }
    ).drop("_quality")


def accepted(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with their columns."""
    judged = classify(docs.select(F.struct(*docs.columns).alias("row"), "text"), fit(docs, labels))
    return judged.where("accepted").select("row.*")


def classify_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores and verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return classify(docs, fit(docs, read(spark, folder, "labels"))).drop("text")
