"""Classifier heads over frozen backbone features, trained with MLlib.

The backbone's pooled features are standardised with the training split's mean
and deviation, and a multinomial logistic regression (a softmax layer) is fit
on them. The regularisation strength is chosen on the validation split; the
test split is only scored.

The distilled student learns from soft targets: each training row's target is a
blend of its true label and the teacher's temperature-softened scores. Spreading
a row over classes with instance weights makes MLlib's weighted log-loss equal
to the cross-entropy against the blended target.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snoutline.functions.columns import softmax
from snoutline.operators.evaluation import usable_logits
from snoutline.session import small_side

REG_GRID = (1e-3, 1e-2)


def _vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("_x", array_to_vector(F.col(features).cast("array<double>")))


def _accuracy(scored: DataFrame, label_col: str) -> float:
    row = scored.agg(F.avg((F.col("prediction") == F.col(label_col)).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)


def fit_classifier_head(train: DataFrame, validation: DataFrame, reg_grid=REG_GRID, max_iter: int = 100) -> PipelineModel:
    """Standardise features and fit a softmax classifier of ``label`` (strings); pick the
    regularisation with the best validation accuracy (the smallest on ties)."""
    train_v = _vectors(train.where(F.col("label").isNotNull() & F.col("features").isNotNull()))
    val_v = _vectors(validation.where(F.col("label").isNotNull() & F.col("features").isNotNull()))
    best, best_acc = None, -1.0
    for reg in reg_grid:
        stages = [
            StringIndexer(inputCol="label", outputCol="_y", stringOrderType="alphabetAsc", handleInvalid="keep"),
            StandardScaler(inputCol="_x", outputCol="_z", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="_z", labelCol="_y", family="multinomial", regParam=reg, maxIter=max_iter, tol=1e-6
            ),
        ]
        model = Pipeline(stages=stages).fit(train_v)
        acc = _accuracy(model.transform(val_v), "_y") if val_v.take(1) else 0.0
        if acc > best_acc:
            best, best_acc = model, acc
    return best


def score_head(model: PipelineModel, rows: DataFrame, key: str = "image_key") -> DataFrame:
    """``key, predicted_label, probability`` for rows with features."""
    labels = model.stages[0].labels
    scored = model.transform(_vectors(rows.where(F.col("features").isNotNull()).withColumn("label", F.lit(None).cast("string"))))
    named = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels).transform(scored)
    return named.select(key, "predicted_label", F.array_max(vector_to_array("probability")).alias("probability"))


def blended_targets(
    train: DataFrame,
    teacher_scores: DataFrame,
    vocab: DataFrame,
    n_labels: int,
    weight: float = 0.75,
    temperature: float = 12.0,
) -> DataFrame:
    """One row per (training row, class) with the target weight of that class.

    A row with a usable teacher score row gets ``weight`` on its label plus
    ``1 - weight`` spread as ``softmax(teacher / temperature)``; otherwise its
    label alone. Returns ``image_key, features, class_index, target``.
    """
    v = vocab.select(F.col("label").alias("_vl"), F.col("label_index").alias("_y"))
    rows = train.where(F.col("label").isNotNull() & F.col("features").isNotNull()).join(
        small_side(v, n_labels), F.col("label") == F.col("_vl"), "inner"
    )
    teacher = (
        teacher_scores.where(usable_logits("logits", n_labels))
        .dropDuplicates(["image_key"])
        .select("image_key", softmax("logits", temperature).alias("_soft"))
    )
    joined = rows.join(teacher, "image_key", "left")
    target = F.when(
        F.col("_soft").isNull(),
        F.transform(F.sequence(F.lit(0), F.lit(n_labels - 1)), lambda i: (i == F.col("_y")).cast("double")),
    ).otherwise(
        F.transform(
            F.col("_soft"),
            lambda p, i: F.lit(1.0 - weight) * p + F.when(i == F.col("_y"), F.lit(weight)).otherwise(F.lit(0.0)),
        )
    )
    exploded = joined.select("image_key", "features", F.posexplode(target).alias("class_index", "target"))
    return exploded.where(F.col("target") > 0)


def fit_student(targets: DataFrame, reg: float = 1e-3, max_iter: int = 100) -> PipelineModel:
    """Softmax student over standardised features, trained on weighted soft-target rows."""
    rows = _vectors(targets).withColumn("_y", F.col("class_index").cast("double"))
    stages = [
        StandardScaler(inputCol="_x", outputCol="_z", withMean=True, withStd=True),
        LogisticRegression(
            featuresCol="_z", labelCol="_y", weightCol="target", family="multinomial", regParam=reg, maxIter=max_iter,
            tol=1e-6,
        ),
    ]
    return Pipeline(stages=stages).fit(rows)


def score_student(
    model: PipelineModel, rows: DataFrame, vocab: DataFrame, key: str = "image_key", n_labels: int | None = None
) -> DataFrame:
    """``key, predicted_label, probability`` with labels from the vocabulary."""
    scored = model.transform(_vectors(rows.where(F.col("features").isNotNull())))
    v = vocab.select(F.col("label_index").cast("double").alias("_pi"), F.col("label").alias("predicted_label"))
    return scored.join(small_side(v, n_labels), F.col("prediction") == F.col("_pi"), "left").select(
        key, "predicted_label", F.array_max(vector_to_array("probability")).alias("probability")
    )
