"""Training jobs: a softmax head over frozen features, and a distilled student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.operators import training as tr
from snoutline.sources.tables import read_table


def train_classifier_head_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the train split, choose regularisation on validation, score the test split."""
    features = read_table(spark, folder, "image_features")
    model = tr.fit_classifier_head(
        features.where(F.col("split") == "train"), features.where(F.col("split") == "validation")
    )
    return tr.score_head(model, features.where(F.col("split") == "test"))


def fit_student_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distil the teacher's softened scores and the true labels into a linear student; score the test split."""
    features = read_table(spark, folder, "image_features")
    vocab = read_table(spark, folder, "breed_labels")
    n_labels = vocab.count()
    teacher = read_table(spark, folder, "predictions").where(F.col("model") == "teacher")
    targets = tr.blended_targets(features.where(F.col("split") == "train"), teacher, vocab, n_labels)
    model = tr.fit_student(targets)
    return tr.score_student(model, features.where(F.col("split") == "test"), vocab, n_labels=n_labels)
