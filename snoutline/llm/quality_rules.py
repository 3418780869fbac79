"""Filter documents by quality rules whose limits adapt to language and source.

A fixed limit on, say, symbols is too strict for one source and too lax for another.
Each metric is summed up in a mergeable quantile sketch per language and source.
Limits come from the sketch's quartiles, blended with those of the whole language: the fewer
documents a source has, the more its language counts. Documents are then joined with their limits.
Everything runs in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.llm.common import read, settle

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS = 20
#: Highest share of words, in per cent, that repeated runs of ``RUN`` words may hold.
MAX_REPEATED = 30
RUN = 8

#: Per metric, how far values may lie from the middle half of the documents, in widths of that half, and a
#: distance that is always allowed, for groups where almost all documents have the same value.
METRICS = {
    "symbol_share": (6.0, 0.05),
    "dup_line_share": (6.0, 0.3),
    "repeat_share": (6.0, 0.15),
    "word_length": (6.0, 3.0),
}
#: The language's quartiles count as much as so many documents of the group.
LANGUAGE_WEIGHT = 10


def measure(docs: DataFrame) -> DataFrame:
    """Counts per row: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words inside runs of eight words that
    occur at least twice in the text. Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    steps = docs.select("doc_id", "lang", "source", text.alias("text"))
    steps = steps.withColumn("words", F.filter(F.split("text", SPACE + "+"), lambda w: w != ""))
    steps = steps.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0))
    # Every array below is used more than once by the next step, so Spark computes it once per row, not per element.
    steps = steps.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    steps = steps.withColumn(
        "runs",
        F.when(
            F.size("hashes") >= RUN,
            F.transform(F.sequence(F.lit(1), F.size("hashes") - (RUN - 1)), lambda i: F.xxhash64(F.slice("hashes", i, RUN))),
        ).otherwise(F.array().cast("array<bigint>")),
    ).drop("hashes")
    # Most texts repeat no run: only the others are sorted.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    steps = steps.withColumn(
        "runs",
        F.when(repeats, F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    twice = F.filter(
        "runs", lambda x, k: x["h"].eqNullSafe(F.get("runs", k - 1)["h"]) | x["h"].eqNullSafe(F.get("runs", k + 1)["h"])
    )
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(-RUN).alias("last"), F.lit(0).cast("long").alias("total")),
        lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(RUN), i - a["last"])).alias("total")),
        lambda a: a["total"],
    )
    return steps.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("runs")


def _shares() -> dict[str, Column]:
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest allowed value of each metric per ``lang`` and ``source``, from mergeable quantile sketches."""
    by_source = settle(
        measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in METRICS])
    )
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in METRICS])
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    columns = []
    for name, (widths, least) in METRICS.items():
        of_source, of_lang = ([F.kll_sketch_get_quantile_double(s, F.lit(q)) for q in (0.25, 0.75)] for s in (name, f"lang_{name}"))
        low, high = (own * a + (1 - own) * b for a, b in zip(of_source, of_lang, strict=True))
        room = F.greatest(widths * (high - low), F.lit(least))
        columns += [(low - room).alias(f"min_{name}"), (high + room).alias(f"max_{name}")]
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *columns)


def judge(docs: DataFrame) -> DataFrame:
    """Metrics and verdict of every row of ``docs``.

    ``base_failed``: fewer than 20 words, or more than 30% of the words in repeated runs. ``kept``: not ``base_failed``, and
    every metric within the limits of the document's language and source (null is a language or source of its own).
    """
    measured = settle(measure(docs).withColumns(_shares()))
    bounds = limits(measured)
    joined = measured.join(bounds, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    within = F.lit(True)
    for name in METRICS:
        within = within & F.col(name).between(F.col(f"min_{name}"), F.col(f"max_{name}"))
    return joined.select(
        *["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        failed.alias("base_failed"),
        (~failed & within).alias("kept"),
        *METRICS,
    )


def judge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics of every document, and whether it stays."""
    return judge(read(spark, folder, "documents"))
