"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order. A document's virtual finish
time is the number of words its source has sent by its end, divided by the
source's target. Reading all sources in order of finish time keeps them at their
weights at every moment of training, and the total budget is used up at time 1,
where the mix ends. Sources whose target exceeds their size send their documents
a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.llm.common import read, settle
from snoutline.operators.positions import ordered_positions

WEIGHTS = (5, 2, 1)
#: Words in the mix per word of the corpus.
BUDGET = 1.5
#: How often a document can be in the mix.
REPEATS = 2


def count_words(text: str) -> Column:
    """Words (runs without ASCII white space) of each text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights=WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS) -> dict[str | None, float]:
    """Words to take from each source: the budget by weight, at most ``repeats`` times a source's size.

    Weights repeat over the sources in code-point order, null last. What a full source cannot take is shared
    among the others by weight, until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, found = budget * sum(sizes.values()), {}
    while len(found) < len(sizes):
        rest = [s for s in names if s not in found]
        level = left / sum(weight[s] for s in rest)
        full = [s for s in rest if repeats * sizes[s] <= level * weight[s]]
        if not full:
            return found | {s: level * weight[s] for s in rest}
        found |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
    return found


def fair_queue(docs: DataFrame, weights=WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS, seed: int = 17) -> DataFrame:
    """How often each document is in the mix, and when.

    Returns ``doc_id``, ``text_key``, ``size`` (words of all its rows), ``n_rows``, ``source_size``, ``target``,
    ``copies`` and ``finish`` (of the first copy; a further one finishes ``source_size / target`` later). Rows equal in
    ``doc_id``, text and source are one document. Null texts have no words, and are in the mix if their
    turn comes. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    sized = settle(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), count_words("text").alias("words"))
        .groupBy("doc_id", "source", "text_key")
        .agg(F.sum("words").alias("size"), F.count("*").alias("n_rows"))
    )
    totals = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    goal = targets(totals, weights, budget, repeats)
    plan = spark.createDataFrame(
        [(s, totals[s], float(goal[s])) for s in totals], "of string, source_size long, target double"
    )
    queued = ordered_positions(
        sized.withColumn("turn", F.xxhash64("doc_id", "text_key", F.lit(seed))), ["turn", "doc_id", "text_key"], ["source"], "size", "sent"
    ).join(plan, F.col("source").eqNullSafe(F.col("of")))
    end = F.col("sent") + F.col("size")
    turns = [F.struct(F.coalesce(F.try_divide(end + i * F.col("source_size"), "target"), F.lit(0.0)).alias("time"), "turn", "doc_id", "text_key") for i in range(repeats)]
    queued = settle(queued.withColumn("turns", F.array(*turns)))
    # All sources in one order of time: the mix ends with the turn in which the words sent reach the budget.
    sent = ordered_positions(queued.select("size", F.explode("turns").alias("turn")), ["turn"], (), "size", "sent_by_all")
    last = sent.where(F.col("sent_by_all") + F.col("size") > round(sum(goal.values()))).agg(F.min("turn").alias("turn")).first().turn
    kinds = dict(docs.dtypes)
    end_of_mix = last and F.struct(*(F.lit(last[c]).cast(t).alias(c) for c, t in (("time", "double"), ("turn", "long"), ("doc_id", kinds["doc_id"]), ("text_key", "long"))))
    queued = queued.withColumn("passes", F.lit(repeats) if last is None else F.size(F.filter("turns", lambda t: t < end_of_mix))).drop("turns")
    # The document in transit at the end is left out; the one nearest in size to its source's gap goes in for it.
    gaps = queued.groupBy("of").agg((F.first("target") - F.sum(F.col("passes") * F.col("size"))).alias("gap"))
    unit = F.struct("doc_id", "text_key")
    off = F.abs(F.col("size") - F.col("gap"))
    fill = (
        queued.select("of", "size", "turn", "passes", unit.alias("unit"))
        .join(gaps.withColumnRenamed("of", "gap_of"), F.col("of").eqNullSafe(F.col("gap_of")))
        .where((F.col("passes") < repeats) & (off < F.col("gap")))
        .groupBy(F.col("of").alias("fill_of"))
        .agg(F.min(F.struct(off.alias("off"), "turn", "unit")).getField("unit").alias("fill"))
    )
    filled = unit.eqNullSafe(F.col("fill"))
    return queued.join(fill, F.col("of").eqNullSafe(F.col("fill_of")), "left").select(
        "doc_id",
        "text_key",
        "source",
        "size",
        "n_rows",
        "source_size",
        "target",
        (F.col("passes") + filled.cast("int")).alias("copies"),
        F.when(F.col("target") > 0, end / F.col("target")).otherwise(F.lit(0.0)).alias("finish"),
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in training order, repeats included, with the columns of ``docs``."""
    plan = fair_queue(docs, **options).where("copies > 0")
    plan = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in ("doc_id", "text_key", "source", "source_size", "target", "copies", "finish")])
    taken = docs.join(
        plan,
        docs.doc_id.eqNullSafe(plan["_mix_doc_id"])
        & (F.xxhash64(docs.text) == plan["_mix_text_key"])
        & docs.source.eqNullSafe(plan["_mix_source"]),
    )
    turns = taken.select("*", F.explode(F.expr("sequence(0, _mix_copies - 1)")).alias("_mix_pass"))
    lap = F.when(F.col("_mix_target") > 0, F.col("_mix_source_size") / F.col("_mix_target")).otherwise(F.lit(0.0))
    order = (F.col("_mix_finish") + F.col("_mix_pass") * lap).alias("_mix_time")
    return turns.select(*[docs[c] for c in docs.columns], order).sort("_mix_time").drop("_mix_time")


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    return fair_queue(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "finish"
    )
