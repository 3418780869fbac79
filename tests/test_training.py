"""Held-out accuracy of the classifier head and the distilled student, and repeatability."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snoutline.plans import training
from snoutline.sources.tables import read_table


def _accuracy(spark, folder, scored):
    features = read_table(spark, folder, "image_features")
    counts = (
        features.where((F.col("split") == "train") & F.col("label").isNotNull() & F.col("features").isNotNull())
        .groupBy("label").count()
    )
    rows = scored.join(features.select("image_key", "label"), "image_key").join(counts, "label", "left")
    judged = rows.where(F.col("count") >= 20)
    return judged.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double"))).first()[0], judged.count()


@pytest.mark.parametrize("job", [training.train_classifier_head_job, training.fit_student_job])
def test_accuracy_and_repeatability(spark, tables, job):
    folder = os.path.join(tables, "sf0.1")
    scored = job(spark, folder)
    rows = scored.collect()
    test_rows = read_table(spark, folder, "image_features").where(
        (F.col("split") == "test") & F.col("features").isNotNull()
    ).count()
    assert len(rows) == test_rows
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    accuracy, judged = _accuracy(spark, folder, scored)
    assert judged > 0 and accuracy >= 0.85
    again = {r["image_key"]: r["predicted_label"] for r in job(spark, folder).collect()}
    assert again == {r["image_key"]: r["predicted_label"] for r in rows}
