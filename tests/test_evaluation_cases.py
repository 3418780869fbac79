"""Hand-derived evaluation cases: ties, all-zero logits, best epochs and run summaries."""

from __future__ import annotations

import math

import pytest

from snoutline.operators.evaluation import best_epoch, distillation_loss, evaluate_classifier, run_summary, top_k_labels


@pytest.fixture
def vocab(spark):
    return spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "label_index int, label string")


def test_ties_go_to_the_smaller_index(spark, vocab):
    logs = [math.log(0.4), math.log(0.4), math.log(0.2)]
    preds = spark.createDataFrame([("k", "m", "test", "a", logs)], "image_key string, model string, split string, label string, logits array<double>")
    top = [(r["rank"], r["label_index"], r["label"], r["probability"]) for r in top_k_labels(preds, vocab, 3).orderBy("rank").collect()]
    assert top == [(0, 0, "a", 0.4), (1, 1, "b", 0.4), (2, 2, "c", 0.2)]
    row = evaluate_classifier(preds, vocab, 3).first()
    assert row["accuracy"] == 1.0 and row["cross_entropy"] == pytest.approx(-math.log(0.4))


def test_all_zero_logits_give_ln_n(spark, vocab):
    rows = [(k, m, "test", "b", [0.0, 0.0, 0.0]) for k in ("x", "y") for m in ("teacher", "student")]
    preds = spark.createDataFrame(rows, "image_key string, model string, split string, label string, logits array<double>")
    row = distillation_loss(preds, vocab, 3).first()
    assert row["n_pairs"] == 2 and row["loss"] == pytest.approx(math.log(3))


def test_unusable_and_unknown_rows_are_excluded(spark, vocab):
    rows = [("a1", "m", "s", "a", [2.0, 1.0, 0.0]), ("a2", "m", "s", "zz", [2.0, 1.0, 0.0]),
            ("a3", "m", "s", "a", [float("nan"), 1.0, 0.0]), ("a4", "m", "s", "a", [1.0, 0.0])]
    preds = spark.createDataFrame(rows, "image_key string, model string, split string, label string, logits array<double>")
    row = evaluate_classifier(preds, vocab, 3).first()
    assert (row["n_rows"], row["excluded"], row["accuracy"]) == (1, 3, 1.0)


def test_best_epoch_and_run_summary(spark):
    history = spark.createDataFrame(
        [("r", e, "val_loss", v) for e, v in enumerate([0.9, float("nan"), 0.5, 0.5])]
        + [("r", e, "accuracy", v) for e, v in enumerate([0.1, 0.7, 0.7])],
        "run string, epoch int, metric string, value double",
    )
    best = {r["metric"]: (r["best_epoch"], r["best_value"]) for r in best_epoch(history).collect()}
    assert best == {"val_loss": (2, 0.5), "accuracy": (1, 0.7)}
    runs = spark.createDataFrame(
        [("run-1-head", "m1", "head", 1e-3, 10, 64, 5.945, 0.815), ("run-1-fine_tune", "m1", "fine_tune", 1e-4, 10, 64, 19.385, 0.825),
         ("run-2-head", "m2", "head", 1e-3, 10, 64, 7.655, 0.675)],
        "run string, model string, phase string, learning_rate double, epochs int, batch_size int, minutes double, accuracy double",
    )
    summary = {r["run_group"]: tuple(r)[1:] for r in run_summary(runs).collect()}
    assert summary["run-1"] == ("m1", round(0.825, 2), round(5.945, 2), round(19.385, 2))
    assert summary["run-2"] == ("m2", round(0.675, 2), round(7.655, 2), None)
