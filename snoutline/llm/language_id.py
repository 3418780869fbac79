"""Identify the language of texts word by word, backing off to character n-grams.

A word seen in training counts with its log frequency in each language. A word never
seen is scored by the n-grams it is made of: at each of its characters the longest known
n-gram, from five characters down to one. The model is fitted on a bounded number of
documents per language; every document is then scored whole.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snoutline.llm.common import read
from snoutline.llm.words import find_words, hash_spans, mix
from snoutline.session import ship_package

#: Documents per language the model is fitted on.
TRAIN_DOCS = 3_000
#: A word is known if it makes up at least one in so many words of its language; rarer ones are scored by their n-grams.
RAREST = 300_000
LONGEST = 5
#: The language of texts without a letter.
UNKNOWN = "und"
_PIECE = 1 << 19


class Model(NamedTuple):
    """Sorted hashes of words and of n-grams by length, each with its log frequency per language."""

    languages: list[str]
    words: np.ndarray
    word_scores: np.ndarray
    grams: dict[int, np.ndarray]
    gram_scores: dict[int, np.ndarray]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _padded(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one after the other with a blank before and after each, and where each begins."""
    first = np.concatenate([[0], np.cumsum(ends - starts + 2)])
    flat = np.full(first[-1], ord(" "), np.uint32)
    place = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    inner = (place > 0) & (place < np.repeat(np.diff(first), np.diff(first)) - 1)
    flat[inner] = codes[(np.repeat(starts, np.diff(first)) + place - 1)[inner]]
    return flat, first


def _grams(flat: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-grams inside words, and where they begin in ``flat``."""
    last = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(last - np.arange(len(flat)) >= n)
    return hash_spans(_values(flat), at, at + n), at


def _log_frequency(keys: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    known, index = np.unique(keys, return_inverse=True)
    table = np.bincount(index * languages + language, counts, len(known) * languages).reshape(len(known), languages)
    total = table.sum(0) if len(known) else np.zeros(languages)
    return known, np.log((table + 0.1) / (total + 0.1 * max(1, len(known)))).astype(np.float32)


def build_model(counts: pd.DataFrame) -> Model:
    """A model from the columns ``lang``, ``word`` and ``n``."""
    languages = sorted(counts["lang"].unique())
    language = np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else np.zeros(0, int)
    text = " ".join(counts["word"])
    codes = _codes(text)
    sizes = np.array([len(w) for w in counts["word"]], np.int64)
    starts = np.cumsum(np.concatenate([[0], sizes + 1]))[:-1][: len(sizes)]
    n = counts["n"].to_numpy(float)
    words, scores = _log_frequency(hash_spans(_values(codes), starts, starts + sizes), language, n, len(languages))
    flat, first = _padded(codes, starts, starts + sizes)
    of_word = np.repeat(np.arange(len(sizes)), np.diff(first))
    grams, gram_scores = {}, {}
    for k in range(LONGEST, 0, -1):
        keys, at = _grams(flat, first, k)
        # Words count by the root of their frequency, as an unseen word is a rare one.
        grams[k], gram_scores[k] = _log_frequency(keys, language[of_word[at]], np.sqrt(n[of_word[at]]), len(languages))
    return Model(languages, words, scores, grams, gram_scores)


def _find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of ``keys`` in the sorted ``known``, -1 where missing."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def _score_words(model: Model, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Scores per word and language."""
    at = _find(model.words, hash_spans(_values(codes), starts, ends))
    out = np.zeros((len(starts), len(model.languages)), np.float32)
    out[at >= 0] = model.word_scores[at[at >= 0]]
    new = np.flatnonzero(at < 0)
    flat, first = _padded(codes, starts[new], ends[new])
    found = np.zeros((len(flat), len(model.languages)), np.float32)
    open_ = np.ones(len(flat), bool)
    for k in range(LONGEST, 0, -1):
        keys, spot = _grams(flat, first, k)
        keys, spot = keys[open_[spot]], spot[open_[spot]]
        known = _find(model.grams[k], keys)
        found[spot[known >= 0]] = model.gram_scores[k][known[known >= 0]]
        open_[spot[known >= 0]] = False
    if len(new):
        # The mean over a word's characters, so that an unseen word weighs about as much as a known one.
        out[new] = np.add.reduceat(found, first[:-1]) / np.diff(first)[:, None]
    return out


def _pieces(texts: list[str | None]):
    """(rows, texts) of about ``_PIECE`` characters; longer texts are cut at blanks."""
    rows, parts, size = [], [], 0
    for i, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text):
            end = len(text)
            if end - at > _PIECE:
                blank = text.find(" ", at + _PIECE)
                end = blank if blank > 0 else end
            rows.append(i)
            parts.append(text[at:end].lower())
            size += end - at
            at = end
            if size >= _PIECE:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def predict(model: Model, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability, as for ten typical words of the text."""
    total, n = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for rows, parts in _pieces(texts):
        codes = _codes("".join(parts))
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        starts, ends = find_words(codes, bounds, _letters())
        hashes = hash_spans(_values(codes), starts, ends)
        _, one, index = np.unique(hashes, return_index=True, return_inverse=True)
        scores = _score_words(model, codes, starts[one], ends[one])
        row = np.array(rows)[np.searchsorted(bounds, starts, "right") - 1]
        n += np.bincount(row, minlength=len(texts))
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(row, scores[index, k], len(texts))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    mean = 10 * total / np.maximum(1, n)[:, None]
    odds = np.exp(mean - mean.max(1, keepdims=True))
    best = odds.argmax(1)
    return (
        [model.languages[b] if words else UNKNOWN for b, words in zip(best, n, strict=True)],
        np.where(n > 0, 1 / odds.sum(1), 0.0),
    )


def fit(docs: DataFrame, train_docs: int = TRAIN_DOCS, rarest: int = RAREST) -> Model:
    """A model from ``text`` and ``lang`` of ``docs``; rows with a null in either are left out.

    About ``train_docs`` documents of each language are used, and of their words those that are not rarer than
    one in ``rarest``. So at most that many words per language reach the driver, however large the documents.
    """
    ship_package(docs.sparkSession)
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return build_model(pd.DataFrame({"lang": [], "word": [], "n": []}))
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    sample = usable.where(F.pmod(F.xxhash64("text", F.lit(5)), size[F.col("lang")]) < train_docs)
    counts = (
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word <> ''")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("lang"))
    return build_model(counts.withColumn("total", total).where(F.col("n") * rarest >= F.col("total")).drop("total").toPandas())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` (``und`` for null texts and texts without a letter) and ``score`` (0 to 1)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        found, score = predict(shared.value, texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    found = docs.withColumn("_language", language("text"))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def identify_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, chosen by id, is held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
