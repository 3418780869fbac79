"""Classifier evaluation and training-run summaries, as native column expressions.

Scores arrive as logits, one value per vocabulary index. A score row is usable
when it has exactly one value per vocabulary entry and all are finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snoutline.functions.columns import all_finite, argmax, log_softmax, round_places, scale_to_unit, softmax
from snoutline.operators.knn import exact_top_k
from snoutline.session import small_side

CLIP = 1e-7


def usable_logits(logits: str, n_labels: int):
    return F.col(logits).isNotNull() & (F.size(logits) == F.lit(n_labels)) & all_finite(logits)


def with_label_index(df: DataFrame, vocab: DataFrame, label: str = "label", n_labels: int | None = None) -> DataFrame:
    """Add ``label_index`` from the vocabulary (exact label match; null when absent).

    The vocabulary has one row per class; it is broadcast when its counted size allows.
    """
    v = vocab.select(F.col("label").alias("_vocab_label"), F.col("label_index"))
    return df.join(small_side(v, n_labels), F.col(label) == F.col("_vocab_label"), "left").drop("_vocab_label")


def evaluate_classifier(predictions: DataFrame, vocab: DataFrame, n_labels: int) -> DataFrame:
    """Per model and split: rows, argmax accuracy, clipped cross-entropy and excluded rows."""
    rows = with_label_index(predictions, vocab, n_labels=n_labels)
    ok = usable_logits("logits", n_labels) & F.col("label_index").isNotNull()
    p_true = F.element_at(softmax("logits"), F.col("label_index") + 1)
    scored = rows.select(
        "model",
        "split",
        ok.alias("_ok"),
        F.when(ok, (argmax("logits") == F.col("label_index")).cast("double")).alias("_hit"),
        F.when(ok, -F.log(F.greatest(p_true, F.lit(CLIP)))).alias("_ce"),
    )
    agg = scored.groupBy("model", "split").agg(
        F.count(F.when(F.col("_ok"), 1)).alias("n_rows"),
        F.avg("_hit").alias("accuracy"),
        F.avg("_ce").alias("cross_entropy"),
        F.count(F.when(~F.col("_ok"), 1)).alias("excluded"),
    )
    return agg.where(F.col("n_rows") > 0)


def confusion_matrix(predictions: DataFrame, vocab: DataFrame, n_labels: int) -> DataFrame:
    """Per model, split and true label: how many usable rows are predicted as each label, and their share.

    Counts the same rows as ``evaluate_classifier``; pairs of labels that never occur have no row.
    """
    usable = with_label_index(predictions, vocab, n_labels=n_labels).where(
        usable_logits("logits", n_labels) & F.col("label_index").isNotNull()
    )
    counts = usable.groupBy("model", "split", "label", argmax("logits").alias("_predicted")).agg(F.count("*").alias("n"))
    names = vocab.select(F.col("label_index").alias("_predicted"), F.col("label").alias("predicted_label"))
    # At most one row per predicted label reaches a window.
    all_of_label = F.sum("n").over(Window.partitionBy("model", "split", "label"))
    return counts.join(names, "_predicted", "left").select(
        "model", "split", "label", "predicted_label", "n", (F.col("n") / all_of_label).alias("share")
    )


def top_k_labels(predictions: DataFrame, vocab: DataFrame, n_labels: int, k: int = 3, places: int = 3) -> DataFrame:
    """The ``k`` most probable labels of each usable row, ties by smaller index."""
    usable = predictions.where(usable_logits("logits", n_labels))
    ranked = F.slice(
        F.array_sort(F.transform(softmax("logits"), lambda p, i: F.struct((-p).alias("neg"), i.alias("idx")))),
        1,
        k,
    )
    exploded = usable.select("image_key", "model", F.posexplode(ranked).alias("rank", "_top"))
    out = exploded.select(
        "image_key",
        "model",
        F.col("rank").cast("int").alias("rank"),
        F.col("_top.idx").cast("int").alias("label_index"),
        round_places(-F.col("_top.neg"), places).alias("probability"),
    )
    v = vocab.select(F.col("label_index").alias("_li"), "label")
    return out.join(small_side(v, n_labels), F.col("label_index") == F.col("_li"), "left").select(
        "image_key", "model", "rank", "label_index", "label", "probability"
    )


def distillation_loss(
    predictions: DataFrame,
    vocab: DataFrame,
    n_labels: int,
    weight: float = 0.75,
    temperature: float = 12.0,
    teacher: str = "teacher",
    student: str = "student",
) -> DataFrame:
    """Mean distillation loss per split of the student against labels and the softened teacher.

    ``w * CE(label, softmax(s)) + (1 - w) * CE(softmax(t / T), softmax(s / T))``,
    both sides given as logits, without a ``T^2`` factor.
    """
    one = predictions.dropDuplicates(["image_key", "model"])
    s = one.where(F.col("model") == student).where(usable_logits("logits", n_labels)).select(
        "image_key", "split", "label", F.col("logits").alias("_s")
    )
    t = one.where(F.col("model") == teacher).where(usable_logits("logits", n_labels)).select(
        "image_key", F.col("logits").alias("_t")
    )
    pairs = with_label_index(s.join(t, "image_key"), vocab, n_labels=n_labels).where(F.col("label_index").isNotNull())
    hard = -F.element_at(log_softmax("_s"), F.col("label_index") + 1)
    soft = -F.aggregate(
        F.zip_with(softmax("_t", temperature), log_softmax("_s", temperature), lambda p, lq: p * lq),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )
    loss = F.lit(weight) * hard + F.lit(1.0 - weight) * soft
    return pairs.groupBy("split").agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(loss).alias("loss"))


def best_epoch(history: DataFrame) -> DataFrame:
    """Per run and metric: the earliest epoch with the best non-NaN value (lowest for losses)."""
    clean = history.where(~F.isnan("value"))
    key = F.when(F.col("metric").contains("loss"), F.col("value")).otherwise(-F.col("value"))
    best = clean.groupBy("run", "metric").agg(F.min(F.struct(key.alias("k"), F.col("epoch"), F.col("value"))).alias("b"))
    return best.select("run", "metric", F.col("b.epoch").cast("int").alias("best_epoch"), F.col("b.value").alias("best_value"))


def mean_head_accuracy(history: DataFrame) -> DataFrame:
    """Per run and epoch: mean of training accuracy metrics and of validation accuracy metrics."""
    acc = F.col("metric").contains("accuracy")
    val = F.col("metric").contains("val")
    return history.groupBy("run", "epoch").agg(
        F.avg(F.when(acc & ~val, F.col("value"))).alias("train_accuracy"),
        F.avg(F.when(acc & val, F.col("value"))).alias("val_accuracy"),
    )


def run_summary(runs: DataFrame, places: int = 2) -> DataFrame:
    """Per run group (run name without its ``-phase`` suffix): model, test accuracy and minutes per phase."""
    suffix = F.concat(F.lit("-"), F.col("phase"))
    group = F.when(
        F.col("run").endswith(suffix), F.expr("substring(run, 1, length(run) - length(phase) - 1)")
    ).otherwise(F.col("run"))
    head, fine = F.col("phase") == "head", F.col("phase") == "fine_tune"
    agg = runs.withColumn("run_group", group).groupBy("run_group").agg(
        F.max(F.when(fine, 1)).alias("_has_fine"),
        F.coalesce(F.max(F.when(fine, F.col("model"))), F.max(F.when(head, F.col("model"))), F.max("model")).alias(
            "model"
        ),
        F.max(F.when(fine, F.col("accuracy"))).alias("_fine_acc"),
        F.max(F.when(head, F.col("accuracy"))).alias("_head_acc"),
        F.max(F.when(head, F.col("minutes"))).alias("_head_min"),
        F.max(F.when(fine, F.col("minutes"))).alias("_fine_min"),
    )
    test_acc = F.when(F.col("_has_fine").isNotNull(), F.col("_fine_acc")).otherwise(F.col("_head_acc"))
    return agg.select(
        "run_group",
        "model",
        round_places(test_acc, places).alias("test_accuracy"),
        round_places("_head_min", places).alias("head_minutes"),
        round_places("_fine_min", places).alias("fine_tune_minutes"),
    )


def match_threshold_report(images: DataFrame, dim: int = 32, k: int = 5, step: int = 5) -> DataFrame:
    """How many right and wrong matches a search returns at each threshold, judged by labels.

    ``images``: ``image_key, label, features``; those with a label and ``dim`` finite features take part. Each searches its ``k`` most similar others
    (cosine rounded to 6 places, ties by the smaller key); a match is right if the labels are equal. Returns a row per ``threshold_pct``
    from 0 in steps of ``step``, below 100: ``n_returned`` matches above it, ``n_right`` of them, ``precision``, ``n_findable`` images
    whose label another one has, and ``n_found`` images with a right match.
    """
    usable = images.where(F.col("label").isNotNull() & F.coalesce((F.size("features") == dim) & all_finite("features"), F.lit(False)))
    units = usable.select("image_key", "label", scale_to_unit("features").alias("vector"))
    # An image may find itself, so one more is kept.
    near = exact_top_k(units, units, k=k + 1, query_key="image_key", match_key="image_key", places=6).where("query_key <> match_key")
    place = F.row_number().over(Window.partitionBy("query_key").orderBy("rank"))
    labels = usable.select("image_key", "label")
    pairs = (
        near.withColumn("place", place).where(F.col("place") <= k)
        .join(labels.select(F.col("image_key").alias("query_key"), F.col("label").alias("wanted")), "query_key")
        .join(labels.select(F.col("image_key").alias("match_key"), "label"), "match_key")
    )
    # A match counts at so many thresholds; whole millionths keep the comparison exact.
    steps = -(-100 // step)
    level = F.greatest(F.lit(0), F.least(F.lit(steps), F.ceil(F.round(F.col("score") * 1_000_000) / (step * 10_000)))).cast("int")
    right = F.col("wanted") == F.col("label")
    per_image = pairs.select("query_key", level.alias("level"), right.alias("right")).groupBy("query_key").agg(
        F.collect_list(F.struct("level", "right")).alias("matches"), F.max(F.when(F.col("right"), F.col("level"))).alias("found")
    )
    zero = F.lit(0).cast("long")
    returned = per_image.select(F.explode("matches").alias("m")).groupBy("m.level").agg(
        F.count("*").alias("n_returned"), F.count_if("m.right").alias("n_right"), zero.alias("n_findable"), zero.alias("n_found")
    )
    found = per_image.where("found > 0").groupBy(F.col("found").alias("level")).agg(
        zero.alias("n_returned"), zero.alias("n_right"), zero.alias("n_findable"), F.count("*").alias("n_found")
    )
    alike = labels.groupBy("label").count().agg(
        F.lit(steps).alias("level"), zero.alias("n_returned"), zero.alias("n_right"), F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), zero).alias("n_findable"), zero.alias("n_found")
    )
    counts = ("n_returned", "n_right", "n_findable", "n_found")
    at = returned.unionByName(found).unionByName(alike).where("level > 0").withColumn("i", F.explode(F.expr("sequence(0, level - 1)")))
    sums = at.groupBy((F.col("i") * step).alias("threshold_pct")).agg(*[F.sum(c).alias(c) for c in counts])
    return sums.select("threshold_pct", "n_returned", "n_right", F.try_divide("n_right", "n_returned").alias("precision"), "n_findable", "n_found")
