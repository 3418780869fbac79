"""Pooling labelled image trees into one namespace, and profiling the pool.

Two source layouts are merged:

* ``sd``: ``sd/Images/<wnid>-<Breed>/<wnid>_<n>.<ext>`` with annotations at
  ``sd/Annotation/<wnid>-<Breed>/<wnid>_<n>``;
* ``ts``: ``ts/low-resolution/<k>-<wnid>-<breed>/<name>.jpg`` with annotations
  at ``ts/Low-Annotations/<k>-<wnid>-<breed>/<name>.jpg.xml``.

Each kept file gets a canonical name ``<label>-<source>-<number>.jpg`` (images)
or ``.json`` (annotations), where the label is the lower-cased last hyphen token
of the class directory. Names are computed from paths alone, before any content
is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snoutline.functions.columns import base_name, last_extension, parent_dir_name
from snoutline.operators.positions import ordered_positions
from snoutline.session import small_side, work_root

IMAGE_EXTENSIONS = ("jpg", "jpeg")

#: Folder prefixes of each source: (source, kind, prefix).
SOURCE_LAYOUT = [
    ("sd", "image", "sd/Images/"),
    ("sd", "annotation", "sd/Annotation/"),
    ("ts", "image", "ts/low-resolution/"),
    ("ts", "annotation", "ts/Low-Annotations/"),
]


def is_image_file(path: str = "path"):
    """Base name has a dot and its last extension is exactly ``jpg`` or ``jpeg`` (case matters)."""
    return last_extension(base_name(path)).isin(*IMAGE_EXTENSIONS)


def filter_image_files(files: DataFrame) -> DataFrame:
    """Listed files whose last extension is jpg or jpeg; contents are not inspected."""
    return files.where(F.coalesce(is_image_file("path"), F.lit(False)))


def label_from_directory(path: str = "path", mode: str = "last"):
    """Breed label of a file from its class directory ``<wnid>-<Breed name>``.

    ``last``: the lower-cased last hyphen token (``n1-Shih-Tzu`` gives ``tzu``).
    ``full``: the name after the id with hyphens joined by underscores, lower-cased
    (``n1-Shih-Tzu`` gives ``shih_tzu``).
    """
    parent = parent_dir_name(path)
    if mode == "last":
        return F.lower(F.substring_index(parent, "-", -1))
    if mode == "full":
        after_id = F.regexp_replace(parent, r"^[^-]*-", "")
        return F.lower(F.regexp_replace(after_id, "-", "_"))
    raise ValueError("mode must be 'last' or 'full'")


def parse_canonical_name(path: str = "path"):
    """``label, source, stem`` of a canonical file name ``<label>-<source>-<number>.<ext>``."""
    base = base_name(path)
    parts = F.split(F.substring_index(base, ".", 1), "-")
    return (
        F.element_at(parts, 1).alias("label"),
        F.element_at(parts, -2).alias("source"),
        F.substring_index(base, ".", 1).alias("stem"),
    )


def _number(source, base):
    sd_number = F.substring_index(F.substring_index(base, "_", -1), ".", 1)
    ts_number = F.substring_index(base, ".", 1)
    return F.when(source == "sd", sd_number).otherwise(ts_number)


def name_pooled_files(files: DataFrame) -> DataFrame:
    """Classify loose files by source and kind and derive label and canonical name.

    Returns every classified file with ``path, source, kind, label,
    canonical_name`` plus the input's other columns; unclassified files drop.
    """
    path = F.col("path")
    source = F.lit(None).cast("string")
    kind = F.lit(None).cast("string")
    for src, knd, prefix in reversed(SOURCE_LAYOUT):
        match = path.startswith(prefix)
        if knd == "image":
            match = match & F.coalesce(is_image_file("path"), F.lit(False))
        source = F.when(match, F.lit(src)).otherwise(source)
        kind = F.when(match, F.lit(knd)).otherwise(kind)
    classified = files.withColumn("source", source).withColumn("kind", kind).where(F.col("kind").isNotNull())
    base = base_name("path")
    label = label_from_directory("path", "last")
    ext = F.when(F.col("kind") == "image", F.lit(".jpg")).otherwise(F.lit(".json"))
    return classified.withColumn("label", label).withColumn(
        "canonical_name",
        F.concat(F.col("label"), F.lit("-"), F.col("source"), F.lit("-"), _number(F.col("source"), base), ext),
    )


def pool_sources(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pool both trees: ``(kept, collisions)``.

    A canonical name reached by more than one path is ambiguous, so every file
    with that name goes to ``collisions`` (with ``reason = 'name_collision'``).
    """
    named = name_pooled_files(files).where("canonical_name IS NOT NULL")
    taken = named.groupBy("canonical_name").count().where("count > 1").select("canonical_name")
    if "content" in files.columns:
        # Names are settled first, so that file contents need not be shuffled to meet the colliding ones.
        work_root(files.sparkSession)
        taken = taken.checkpoint()
        taken = small_side(taken, taken.count())
    kept = named.join(taken, "canonical_name", "left_anti")
    collisions = named.join(taken, "canonical_name", "left_semi").withColumn("reason", F.lit("name_collision"))
    return kept, collisions


def dataset_counts(pooled: DataFrame) -> DataFrame:
    """Per source: pooled images, annotations and distinct image labels."""
    return pooled.groupBy("source").agg(
        F.count(F.when(F.col("kind") == "image", 1)).alias("n_images"),
        F.count(F.when(F.col("kind") == "annotation", 1)).alias("n_annotations"),
        F.count_distinct(F.when(F.col("kind") == "image", F.col("label"))).alias("n_labels"),
    )


def label_frequency(pooled: DataFrame) -> DataFrame:
    """Images per label, most frequent first: ``label, n_images, rank`` (1-based, distinct)."""
    counts = pooled.where(F.col("kind") == "image").groupBy("label").agg(F.count(F.lit(1)).alias("n_images"))
    ranked = ordered_positions(counts, order_by=[F.col("n_images").desc(), F.col("label").asc()], out="_pos")
    return ranked.select("label", "n_images", (F.col("_pos") + 1).cast("int").alias("rank"))


def _unsigned_hex(total):
    """Hex text of a non-negative decimal sum reduced modulo 2^64, 16 digits."""
    reduced = F.pmod(total, F.lit(str(2**64)).cast("decimal(38,0)"))
    return F.lpad(F.lower(F.conv(reduced.cast("string"), 10, 16)), 16, "0")


def dataset_fingerprint(files: DataFrame) -> DataFrame:
    """Per top-level folder: file count, total bytes and an order-independent content digest.

    The digest is two independent 64-bit sums of per-file hashes of
    ``(path, content)``, so it depends only on the set of files and not on their
    order or partitioning; any changed, added or removed file changes it. Each
    task pre-aggregates its rows, so a large version costs no skew.
    """
    version = F.substring_index(F.col("path"), "/", 1)
    h1 = F.xxhash64(F.lit("fingerprint-a"), F.col("path"), F.col("content")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("fingerprint-b"), F.col("path"), F.col("content")).cast("decimal(38,0)")
    offset = F.lit(str(2**63)).cast("decimal(38,0)")
    agg = files.groupBy(version.alias("version")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").cast("long").alias("total_bytes"),
        F.sum(h1 + offset).alias("_s1"),
        F.sum(h2 + offset).alias("_s2"),
    )
    return agg.select(
        "version", "n_files", "total_bytes", F.concat(_unsigned_hex(F.col("_s1")), _unsigned_hex(F.col("_s2"))).alias("digest")
    )


def skip_existing(todo: DataFrame, done: DataFrame, key: str = "canonical_name") -> DataFrame:
    """Rows of ``todo`` whose key has no committed output in ``done``."""
    return todo.join(done.select(key).distinct(), key, "left_anti")
