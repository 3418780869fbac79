"""Classifier evaluation and training-run summary jobs.

Inputs: ``predictions`` (logits per image and model), ``breed_labels`` (the
shipped vocabulary), ``training_runs`` and ``training_history``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snoutline.operators import evaluation as ev
from snoutline.sources.tables import read_table


def _vocab(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    vocab = read_table(spark, folder, "breed_labels")
    return vocab, vocab.count()


def evaluate_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and split: accuracy and mean cross-entropy of usable score rows."""
    vocab, n = _vocab(spark, folder)
    return ev.evaluate_classifier(read_table(spark, folder, "predictions"), vocab, n)


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which breeds each model takes for which others, per split."""
    vocab, n = _vocab(spark, folder)
    return ev.confusion_matrix(read_table(spark, folder, "predictions"), vocab, n)


def predict_top_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three most probable breed labels of every usable score row."""
    vocab, n = _vocab(spark, folder)
    return ev.top_k_labels(read_table(spark, folder, "predictions"), vocab, n, k=3)


def distillation_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distillation loss of the student per split (weight 0.75, temperature 12)."""
    vocab, n = _vocab(spark, folder)
    return ev.distillation_loss(read_table(spark, folder, "predictions"), vocab, n, weight=0.75, temperature=12.0)


def best_epoch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and metric, the earliest best epoch, ignoring NaN."""
    return ev.best_epoch(read_table(spark, folder, "training_history"))


def mean_head_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and epoch, mean training and validation accuracy metrics."""
    return ev.mean_head_accuracy(read_table(spark, folder, "training_history"))


def run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run group: model, test accuracy and minutes of each phase, at 2 places."""
    return ev.run_summary(read_table(spark, folder, "training_runs"))


def match_threshold_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Right and wrong matches among labelled images at each similarity threshold."""
    return ev.match_threshold_report(read_table(spark, folder, "image_features"))


USABLE_PREDICTIONS_SQL = """
SELECT p.*, v.label_index,
       len(p.logits) = (SELECT count(*) FROM breed_labels)
       AND list_bool_and(list_transform(p.logits, lambda x: isfinite(x))) AS usable
FROM predictions p LEFT JOIN breed_labels v ON v.label = p.label
"""

CLASSIFIER_METRICS_SQL = f"""
WITH u AS ({USABLE_PREDICTIONS_SQL}),
s AS (
  SELECT model, split, coalesce(usable, false) AND label_index IS NOT NULL AS ok, logits, label_index,
         list_max(logits) AS m
  FROM u
),
scored AS (
  SELECT model, split, ok,
         CASE WHEN ok THEN (list_position(logits, list_max(logits)) - 1 = label_index)::INTEGER::DOUBLE END AS hit,
         CASE WHEN ok THEN -ln(greatest(exp(logits[label_index + 1] - m)
              / list_sum(list_transform(logits, lambda x: exp(x - m))), 1e-7)) END AS ce
  FROM s
)
SELECT model, split, count(*) FILTER (WHERE ok) AS n_rows, avg(hit) AS accuracy, avg(ce) AS cross_entropy,
       count(*) FILTER (WHERE NOT ok) AS excluded
FROM scored GROUP BY model, split HAVING count(*) FILTER (WHERE ok) > 0
"""

CONFUSION_SQL = f"""
WITH c AS (
  SELECT u.model, u.split, u.label, v.label AS predicted_label, count(*) AS n
  FROM ({USABLE_PREDICTIONS_SQL}) u
  LEFT JOIN breed_labels v ON v.label_index = list_position(u.logits, list_max(u.logits)) - 1
  WHERE u.usable AND u.label_index IS NOT NULL
  GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY model, split, label) AS share FROM c
"""

TOP_LABELS_SQL = f"""
WITH u AS (SELECT * FROM ({USABLE_PREDICTIONS_SQL}) WHERE usable),
probs AS (
  SELECT image_key, model, list_transform(logits, lambda x: exp(x - list_max(logits))) AS e FROM u
),
items AS (
  SELECT image_key, model, unnest(range(len(e))) AS idx, unnest(e) / list_sum(e) AS p FROM probs
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY image_key, model ORDER BY p DESC, idx) - 1)::INTEGER AS rank FROM items
)
SELECT r.image_key, r.model, r.rank, r.idx::INTEGER AS label_index, v.label, printf('%.3f', r.p)::DOUBLE AS probability
FROM ranked r LEFT JOIN breed_labels v ON v.label_index = r.idx
WHERE r.rank < 3
"""

DISTILLATION_SQL = """
WITH one AS (SELECT DISTINCT ON (image_key, model) * FROM predictions),
ok AS (
  SELECT * FROM one WHERE len(logits) = (SELECT count(*) FROM breed_labels)
    AND list_bool_and(list_transform(logits, lambda x: isfinite(x)))
),
pairs AS (
  SELECT s.image_key, s.split, v.label_index AS y, s.logits AS s, t.logits AS t
  FROM ok s JOIN ok t ON s.image_key = t.image_key AND s.model = 'student' AND t.model = 'teacher'
  JOIN breed_labels v ON v.label = s.label
),
terms AS (
  SELECT split,
         -(s[y + 1] - list_max(s) - ln(list_sum(list_transform(s, lambda x: exp(x - list_max(s)))))) AS hard,
         list_transform(t, lambda x: exp((x - list_max(t)) / 12.0)) AS te,
         list_transform(s, lambda x: (x - list_max(s)) / 12.0) AS sz
  FROM pairs
),
soft AS (
  SELECT split, hard,
         -list_sum(list_transform(range(len(te)), lambda i:
             te[i + 1] / list_sum(te) * (sz[i + 1] - ln(list_sum(list_transform(sz, lambda z: exp(z))))))) AS soft
  FROM terms
)
SELECT split, count(*) AS n_pairs, avg(0.75 * hard + 0.25 * soft) AS loss FROM soft GROUP BY split
"""

BEST_EPOCH_SQL = """
SELECT run, metric,
       arg_min(epoch, (CASE WHEN contains(metric, 'loss') THEN value ELSE -value END, epoch))::INTEGER AS best_epoch,
       arg_min(value, (CASE WHEN contains(metric, 'loss') THEN value ELSE -value END, epoch)) AS best_value
FROM training_history WHERE NOT isnan(value)
GROUP BY run, metric
"""

HEAD_ACCURACY_SQL = """
SELECT run, epoch,
       avg(value) FILTER (WHERE contains(metric, 'accuracy') AND NOT contains(metric, 'val')) AS train_accuracy,
       avg(value) FILTER (WHERE contains(metric, 'accuracy') AND contains(metric, 'val')) AS val_accuracy
FROM training_history GROUP BY run, epoch
"""

RUN_SUMMARY_SQL = """
WITH g AS (
  SELECT *, CASE WHEN suffix(run, '-' || phase) THEN left(run, length(run) - length(phase) - 1) ELSE run END AS run_group
  FROM training_runs
),
a AS (
  SELECT run_group,
         coalesce(max(model) FILTER (WHERE phase = 'fine_tune'), max(model) FILTER (WHERE phase = 'head'), max(model)) AS model,
         count(*) FILTER (WHERE phase = 'fine_tune') > 0 AS has_fine,
         max(accuracy) FILTER (WHERE phase = 'fine_tune') AS fine_acc,
         max(accuracy) FILTER (WHERE phase = 'head') AS head_acc,
         max(minutes) FILTER (WHERE phase = 'head') AS head_min,
         max(minutes) FILTER (WHERE phase = 'fine_tune') AS fine_min
  FROM g GROUP BY run_group
)
SELECT run_group, model,
       printf('%.2f', CASE WHEN has_fine THEN fine_acc ELSE head_acc END)::DOUBLE AS test_accuracy,
       printf('%.2f', head_min)::DOUBLE AS head_minutes,
       printf('%.2f', fine_min)::DOUBLE AS fine_tune_minutes
FROM a
"""

MATCH_THRESHOLDS_SQL = """
WITH u AS (
  SELECT image_key, label, features::DOUBLE[] AS v, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS norm
  FROM image_features
  WHERE label IS NOT NULL AND len(features) = 32 AND list_bool_and(list_transform(features, lambda x: isfinite(x)))
),
p AS (
  SELECT q.image_key, m.image_key AS match_key, q.label = m.label AS hit,
         round(CASE WHEN q.norm > 0 AND m.norm > 0 THEN list_dot_product(q.v, m.v) / (q.norm * m.norm) ELSE 0 END, 6) AS similarity
  FROM u q JOIN u m ON q.image_key <> m.image_key
),
r AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY image_key ORDER BY similarity DESC, match_key) <= 5),
t AS (SELECT (5 * range)::INTEGER AS threshold_pct FROM range(20))
SELECT threshold_pct, count(similarity) AS n_returned, count(CASE WHEN hit THEN 1 END) AS n_right,
       count(CASE WHEN hit THEN 1 END) / nullif(count(similarity), 0) AS precision,
       (SELECT count(*) FROM u WHERE label IN (SELECT label FROM u GROUP BY label HAVING count(*) > 1)) AS n_findable,
       count(DISTINCT CASE WHEN hit THEN image_key END) AS n_found
FROM t LEFT JOIN r ON similarity > threshold_pct / 100.0
GROUP BY threshold_pct
"""
