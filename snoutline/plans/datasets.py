"""Jobs over the raw labelled image trees (``dataset_files``): pool, annotate, decode, profile.

The pool is computed from paths alone; content is read only for the rows that
survive, and images are decoded once per job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.operators import annotations as ann
from snoutline.operators import images as img
from snoutline.operators import pooling as pool
from snoutline.operators import profiling as prof
from snoutline.operators.labels import label_vocabulary
from snoutline.operators.splits import positional_split, reuse_split, stratified_split
from snoutline.session import new_work_dir
from snoutline.sources.archives import extract_archives
from snoutline.sources.manifests import write_split_manifests
from snoutline.sources.tables import read_table

#: Files modified before this moment stand in for output that is already committed.
COMMITTED_BEFORE = dt.datetime(2026, 7, 1)
SEED = 215


def files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw file listing of both labelled trees and the archives."""
    return read_table(spark, folder, "dataset_files")


def pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Loose files of both trees under canonical names, without colliding names."""
    kept, _ = pool.pool_sources(files(spark, folder))
    return kept


def pooled_images(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled image files."""
    return pooled(spark, folder).where(F.col("kind") == "image")


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled images decoded to RGB, undecodable ones flagged."""
    return img.decode_images(pooled_images(spark, folder))


def sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Height and width of the pooled images."""
    return img.image_sizes(pooled_images(spark, folder))


def annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled annotations parsed and normalised to the padded square."""
    return ann.parse_annotations(pooled(spark, folder).where(F.col("kind") == "annotation"))


def filter_image_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files whose last extension is jpg or jpeg, before any decoding."""
    return pool.filter_image_files(files(spark, folder).select("path", "length"))


def _quarantine(spark: SparkSession, rejected: DataFrame, name: str) -> None:
    """Store a job's rejected rows, with their reasons, in a fresh folder under the work root."""
    rejected.write.parquet(f"{new_work_dir(spark, name)}/quarantine")


def pool_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled files under canonical names; files whose names collide are quarantined."""
    kept, collisions = pool.pool_sources(files(spark, folder).select("path", "modification_time"))
    _quarantine(spark, collisions.select("path", "canonical_name", "reason"), "pool-collisions")
    return kept.select("path", "source", "kind", "label", "canonical_name")


def dataset_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: pooled images, annotations and distinct labels."""
    return pool.dataset_counts(pooled(spark, folder))


def label_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Images per label, most frequent first, to expose class skew."""
    return pool.label_frequency(pooled(spark, folder))


def label_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labels of the pooled images, sorted and numbered from 0."""
    return label_vocabulary(pooled_images(spark, folder))


def dataset_fingerprint_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level folder: file count, bytes and an order-free content digest."""
    return pool.dataset_fingerprint(files(spark, folder))


def committed_names(images: DataFrame) -> DataFrame:
    """Canonical names whose output counts as committed (modified before the cut-off)."""
    return images.where(F.col("modification_time") < F.lit(COMMITTED_BEFORE)).select("canonical_name")


def skip_existing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled images whose output is not committed yet, chosen before any pixel work."""
    images = pooled_images(spark, folder)
    return pool.skip_existing(images.select("canonical_name", "path"), committed_names(images))


def reuse_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each pooled image with its saved split; images added after the save get none."""
    images = pooled_images(spark, folder)
    saved = positional_split(committed_names(images), "canonical_name", cuts=(70, 85))
    return reuse_split(images.select("canonical_name", "label"), saved, "canonical_name")


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified 70/15/15 split of the pooled images; its manifests are written alongside."""
    images = pooled_images(spark, folder).select("canonical_name", "label")
    split = stratified_split(images, "canonical_name", "label", holdout=0.3, seed=SEED)
    out = new_work_dir(spark, "stratified-split")
    manifest = split.select(F.col("canonical_name").alias("filename"), "label", "split")
    write_split_manifests(manifest, out)
    return spark.read.parquet(_store(split, f"{out}/assignment"))


def _store(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def parse_annotations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Image size and first box of every pooled annotation, normalised at 5 places."""
    return annotations(spark, folder)


def denormalize_boxes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Integer pixel boxes on the padded squares, truncated."""
    return ann.denormalize_boxes(annotations(spark, folder))


def join_annotations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each pooled image paired with its annotation, or flagged for quarantine."""
    return ann.join_annotations(pooled_images(spark, folder), annotations(spark, folder))


def decode_images_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pooled image as RGB pixels, or flagged as undecodable."""
    return decoded(spark, folder)


def pad_images_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable image centred on a black square."""
    return img.pad_images(decoded(spark, folder))


def crop_to_annotation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Padded images cropped to their boxes and padded to squares again."""
    boxes = ann.denormalize_boxes(annotations(spark, folder))
    return img.crop_to_annotation(img.pad_images(decoded(spark, folder)), boxes)


def pool_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per image, the mean of each colour channel scaled to 0..1."""
    return img.pool_features(decoded(spark, folder))


def scale_pixels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded pixels as floats in 0..1."""
    return img.scale_pixels(decoded(spark, folder), mode="unit")


def to_chw_tensors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Channel-first tensors; decoded rows whose byte length disagrees with their shape are quarantined."""
    good, bad = img.to_chw_tensors(decoded(spark, folder))
    _quarantine(spark, bad, "tensor-lengths")
    return good


def resize_images_job(spark: SparkSession, folder: str) -> DataFrame:
    """Padded squares stretched to 224 x 224 with Lanczos resampling."""
    return img.resize_images(img.pad_images(decoded(spark, folder)), size=224, kernel="lanczos")


def letterbox_images_job(spark: SparkSession, folder: str) -> DataFrame:
    """Images fitted into 224 x 224 keeping their aspect ratio, padded with black."""
    return img.letterbox_images(decoded(spark, folder), size=224)


def augment_images_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random flips, rotations and zooms of every decodable image."""
    return img.augment_images(decoded(spark, folder), seed=SEED)


def dimension_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest decoded width and height."""
    return prof.dimension_range(sizes(spark, folder))


def dimension_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Most common decoded width and height; the smallest wins ties."""
    return prof.dimension_mode(sizes(spark, folder))


def dimension_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bins per dimension over its own range, empty bins kept."""
    return prof.dimension_histogram(sizes(spark, folder), bins=20)


def raw_class_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per class directory of the raw tree: breed as written, images, annotations, damaged files and image sizes."""
    return prof.class_report(files(spark, folder))


def extract_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive members; unsafe members and unreadable archives are quarantined with a reason."""
    members, rejected = extract_archives(files(spark, folder))
    _quarantine(spark, rejected, "archive-members")
    return members


def dataset_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw input the dataset jobs reject, with the stage that rejects it and why.

    ``stage, item, reason``: name collisions when pooling, unreadable archives and
    unsafe members when unpacking, annotations without a usable box, images
    without an annotation, and images that cannot be decoded.
    """
    raw = files(spark, folder)
    kept, collisions = pool.pool_sources(raw)
    images = kept.where(F.col("kind") == "image")
    notes = ann.parse_annotations(kept.where(F.col("kind") == "annotation"))
    _, unpack = extract_archives(raw)
    pairs = ann.join_annotations(images, notes)
    undecodable = img.image_sizes(images).where(F.col("error").isNotNull())

    def rows(stage: str, df: DataFrame, item, reason) -> DataFrame:
        return df.select(F.lit(stage).alias("stage"), item.alias("item"), reason.alias("reason"))

    return (
        rows("pool", collisions, F.col("path"), F.col("reason"))
        .unionByName(rows("unpack", unpack, F.concat_ws("!", "archive", "member"), F.col("reason")))
        .unionByName(rows("annotate", notes.where(F.col("error").isNotNull()), F.col("stem"), F.col("error")))
        .unionByName(rows("pair", pairs.where(F.col("error").isNotNull()), F.col("canonical_name"), F.col("error")))
        .unionByName(rows("decode", undecodable, F.col("canonical_name"), F.col("error")))
    )


POOLED_SQL = """
WITH f AS (
  SELECT *, string_split(path, '/')[-1] AS base, string_split(path, '/')[-2] AS parent FROM dataset_files
),
c AS (
  SELECT *,
    contains(base, '.') AND string_split(base, '.')[-1] IN ('jpg', 'jpeg') AS is_image,
    CASE WHEN starts_with(path, 'sd/Images/') THEN 'sd-image'
         WHEN starts_with(path, 'sd/Annotation/') THEN 'sd-annotation'
         WHEN starts_with(path, 'ts/low-resolution/') THEN 'ts-image'
         WHEN starts_with(path, 'ts/Low-Annotations/') THEN 'ts-annotation' END AS place
  FROM f
),
n AS (
  SELECT *, split_part(place, '-', 1) AS source, split_part(place, '-', 2) AS kind,
         lower(string_split(parent, '-')[-1]) AS label
  FROM c WHERE place IS NOT NULL AND (place LIKE '%annotation' OR is_image)
),
named AS (
  SELECT *, label || '-' || source || '-' ||
         CASE WHEN source = 'sd' THEN split_part(string_split(base, '_')[-1], '.', 1) ELSE split_part(base, '.', 1) END
         || CASE WHEN kind = 'image' THEN '.jpg' ELSE '.json' END AS canonical_name
  FROM n
)
SELECT * FROM named QUALIFY count(*) OVER (PARTITION BY canonical_name) = 1
"""

POOL_SOURCES_SQL = f"SELECT path, source, kind, label, canonical_name FROM ({POOLED_SQL})"

IMAGE_FILES_SQL = """
SELECT path, length FROM dataset_files
WHERE contains(string_split(path, '/')[-1], '.') AND string_split(string_split(path, '/')[-1], '.')[-1] IN ('jpg', 'jpeg')
"""

DATASET_COUNTS_SQL = f"""
SELECT source, count(*) FILTER (WHERE kind = 'image') AS n_images,
       count(*) FILTER (WHERE kind = 'annotation') AS n_annotations,
       count(DISTINCT label) FILTER (WHERE kind = 'image') AS n_labels
FROM ({POOLED_SQL}) GROUP BY source
"""

LABEL_FREQUENCY_SQL = f"""
SELECT label, count(*) AS n_images, (row_number() OVER (ORDER BY count(*) DESC, label))::INTEGER AS rank
FROM ({POOLED_SQL}) WHERE kind = 'image' GROUP BY label
"""

LABEL_VOCABULARY_SQL = f"""
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_index
FROM (SELECT DISTINCT label FROM ({POOLED_SQL}) WHERE kind = 'image')
"""

SKIP_EXISTING_SQL = f"""
WITH p AS (SELECT * FROM ({POOLED_SQL}) WHERE kind = 'image')
SELECT canonical_name, path FROM p
WHERE canonical_name NOT IN (SELECT canonical_name FROM p WHERE modification_time < TIMESTAMP '2026-07-01 00:00:00')
"""

REUSED_SPLIT_SQL = f"""
WITH p AS (SELECT * FROM ({POOLED_SQL}) WHERE kind = 'image'),
s AS (SELECT canonical_name, (row_number() OVER (ORDER BY canonical_name) - 1) AS pos, count(*) OVER () AS n
      FROM p WHERE modification_time < TIMESTAMP '2026-07-01 00:00:00'),
saved AS (SELECT canonical_name, CASE WHEN pos < round_even(0.70 * n, 0) THEN 'train'
                                      WHEN pos < round_even(0.85 * n, 0) THEN 'validation' ELSE 'test' END AS split FROM s)
SELECT p.canonical_name, p.label, saved.split FROM p LEFT JOIN saved USING (canonical_name)
"""

PARSED_ANNOTATIONS_SQL = f"""
WITH a AS (
  SELECT split_part(canonical_name, '.', 1) AS stem, source, try(decode(content)) AS x
  FROM ({POOLED_SQL}) WHERE kind = 'annotation'
),
o AS (
  SELECT stem, source,
         TRY_CAST(regexp_extract(regexp_extract(x, '<size>(.*?)</size>', 1), '<width>\\s*(-?\\d+)\\s*</width>', 1) AS INTEGER) AS width,
         TRY_CAST(regexp_extract(regexp_extract(x, '<size>(.*?)</size>', 1), '<height>\\s*(-?\\d+)\\s*</height>', 1) AS INTEGER) AS height,
         CASE WHEN source = 'ts' THEN regexp_extract(regexp_extract(x, '<object>(.*?)</object>', 1), '<bodybndbox>(.*?)</bodybndbox>', 1)
              ELSE regexp_extract(regexp_extract(x, '<object>(.*?)</object>', 1), '<bndbox>(.*?)</bndbox>', 1) END AS b
  FROM a
),
v AS (
  SELECT stem, width, height, greatest(width, height) AS side,
         TRY_CAST(regexp_extract(b, '<xmin>\\s*(-?\\d+)\\s*</xmin>', 1) AS INTEGER) AS bx0,
         TRY_CAST(regexp_extract(b, '<ymin>\\s*(-?\\d+)\\s*</ymin>', 1) AS INTEGER) AS by0,
         TRY_CAST(regexp_extract(b, '<xmax>\\s*(-?\\d+)\\s*</xmax>', 1) AS INTEGER) AS bx1,
         TRY_CAST(regexp_extract(b, '<ymax>\\s*(-?\\d+)\\s*</ymax>', 1) AS INTEGER) AS by1
  FROM o
),
e AS (
  SELECT *, CASE WHEN bx0 IS NULL OR by0 IS NULL OR bx1 IS NULL OR by1 IS NULL THEN 'no_object'
                 WHEN side IS NULL OR side = 0 THEN 'zero_size' END AS error,
         (side - width) // 2 AS px, (side - height) // 2 AS py
  FROM v
)
SELECT stem, width, height,
       CASE WHEN error IS NULL THEN printf('%.5f', (bx0 + px) / side::DOUBLE)::DOUBLE END AS xmin,
       CASE WHEN error IS NULL THEN printf('%.5f', (by0 + py) / side::DOUBLE)::DOUBLE END AS ymin,
       CASE WHEN error IS NULL THEN printf('%.5f', (bx1 + px) / side::DOUBLE)::DOUBLE END AS xmax,
       CASE WHEN error IS NULL THEN printf('%.5f', (by1 + py) / side::DOUBLE)::DOUBLE END AS ymax,
       error
FROM e
"""

PIXEL_BOXES_SQL = f"""
SELECT stem, greatest(width, height)::INTEGER AS side,
       trunc(xmin * greatest(width, height))::INTEGER AS x0, trunc(ymin * greatest(width, height))::INTEGER AS y0,
       trunc(xmax * greatest(width, height))::INTEGER AS x1, trunc(ymax * greatest(width, height))::INTEGER AS y1
FROM ({PARSED_ANNOTATIONS_SQL}) WHERE error IS NULL
"""

ANNOTATION_PAIRS_SQL = f"""
WITH i AS (SELECT canonical_name, split_part(canonical_name, '.', 1) AS stem FROM ({POOLED_SQL}) WHERE kind = 'image'),
a AS (SELECT stem, max((error IS NULL)::INTEGER) AS good FROM ({PARSED_ANNOTATIONS_SQL}) GROUP BY stem)
SELECT i.canonical_name, i.stem, coalesce(a.good = 1, false) AS has_box,
       CASE WHEN a.good IS NULL THEN 'missing_annotation' WHEN a.good = 0 THEN 'bad_annotation' END AS error
FROM i LEFT JOIN a USING (stem)
"""
