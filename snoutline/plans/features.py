"""Jobs over pooled backbone features of labelled images (``image_features``).

Splits, shards, batches, epoch shuffles, samples, previews, manifests, label
encoding and exact L2 neighbours of the feature vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.operators import splits as sp
from snoutline.operators.knn import exact_top_k
from snoutline.operators.labels import encode_labels
from snoutline.session import new_work_dir
from snoutline.sources.manifests import write_split_manifests
from snoutline.sources.tables import read_table

SEED = 215


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_features")


def positional_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous 70/15/15 slices of the feature rows in key order."""
    return sp.positional_split(_features(spark, folder), "image_key", cuts=(70, 85))


def assign_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal record shards within each split, with their file names."""
    return sp.assign_shards(_features(spark, folder), "image_key", group="split", size=224)


def assign_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive batches of 64 rows within each split."""
    return sp.assign_batches(_features(spark, folder), "image_key", group="split", size=64)


def shuffle_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable random order of the rows for each of three epochs."""
    return sp.shuffle_rows(_features(spark, folder), "image_key", seed=SEED, epochs=3)


def sample_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """1,000 seeded draws with replacement over all rows."""
    return sp.sample_rows(_features(spark, folder), "image_key", n=1000, seed=SEED)


def preview_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first and last ten rows in key order."""
    return sp.preview_rows(_features(spark, folder), "image_key", ["image_key", "label", "split"], n=10)


def union_manifests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-split and all-data manifests; return the all-data manifest."""
    manifest = _features(spark, folder).select(F.col("image_key").alias("filename"), "label", "split")
    out = new_work_dir(spark, "manifests")
    return write_split_manifests(manifest, out)


def encode_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label indexes and one-hot vectors; rows with a null or unknown label are quarantined."""
    vocab = read_table(spark, folder, "breed_labels")
    encoded, rejected = encode_labels(_features(spark, folder), vocab, vocab.count())
    rejected.select("image_key", "label", "reason").write.parquet(f"{new_work_dir(spark, 'label-quarantine')}/quarantine")
    return encoded.select("image_key", "label", "label_index", "one_hot")


def knn_l2_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 4 nearest neighbours by squared L2 distance; test images query all images."""
    corpus = _features(spark, folder).where(F.col("features").isNotNull())
    queries = corpus.where(F.col("split") == "test")
    pairs = exact_top_k(
        queries,
        corpus,
        k=4,
        metric="l2sq",
        query_key="image_key",
        match_key="image_key",
        vector="features",
        out=("query_key", "match_key"),
    )
    return pairs.select("query_key", "rank", "match_key", F.col("score").alias("distance"))


POSITIONAL_SPLIT_SQL = """
WITH o AS (SELECT image_key, (row_number() OVER (ORDER BY image_key) - 1)::BIGINT AS position,
                  count(*) OVER () AS n FROM image_features)
SELECT image_key, position,
       CASE WHEN position < round_even(0.70 * n, 0) THEN 'train'
            WHEN position < round_even(0.85 * n, 0) THEN 'validation' ELSE 'test' END AS split
FROM o
"""

SHARDS_SQL = """
WITH o AS (
  SELECT image_key, split, (row_number() OVER (PARTITION BY split ORDER BY image_key) - 1) AS pos,
         count(*) OVER (PARTITION BY split) AS n
  FROM image_features
)
SELECT image_key, split, (pos // (n // greatest(1, n // 5000) + 1))::INTEGER AS shard,
       split || '_' || printf('%03d', (pos // (n // greatest(1, n // 5000) + 1))) || '.tfrecords' AS file_name
FROM o
"""

BATCHES_SQL = """
SELECT image_key, split, ((row_number() OVER (PARTITION BY split ORDER BY image_key) - 1) // 64)::BIGINT AS batch
FROM image_features
"""

PREVIEW_SQL = """
WITH o AS (SELECT image_key, label, split, (row_number() OVER (ORDER BY image_key) - 1)::BIGINT AS position,
                  count(*) OVER () AS n FROM image_features)
SELECT 'head' AS which_end, position, image_key, label, split FROM o WHERE position < 10
UNION ALL
SELECT 'tail', position, image_key, label, split FROM o WHERE position >= n - 10
"""

MANIFEST_SQL = "SELECT image_key AS filename, label, split FROM image_features"

ENCODED_LABELS_SQL = """
SELECT f.image_key, f.label, v.label_index,
       list_transform(range((SELECT count(*) FROM breed_labels)),
                      lambda i: CASE WHEN i = v.label_index THEN 1.0 ELSE 0.0 END::FLOAT) AS one_hot
FROM image_features f JOIN breed_labels v ON v.label = f.label
"""

L2_NEIGHBOURS_SQL = """
WITH c AS (SELECT image_key, split, features FROM image_features WHERE features IS NOT NULL),
d AS (
  SELECT q.image_key AS query_key, m.image_key AS match_key,
         list_sum(list_transform(range(len(q.features)),
                  lambda i: (q.features[i + 1]::DOUBLE - m.features[i + 1]::DOUBLE) ** 2)) AS distance
  FROM c q JOIN c m ON q.split = 'test'
),
r AS (SELECT *, (row_number() OVER (PARTITION BY query_key ORDER BY distance, match_key) - 1)::INTEGER AS rank FROM d)
SELECT query_key, rank, match_key, distance FROM r WHERE rank < 4
"""
