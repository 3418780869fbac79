"""Profiles of image tables: sizes (range, mode, histogram) and the classes of a raw tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snoutline.functions.columns import base_name, parent_dir_name
from snoutline.operators.images import image_sizes
from snoutline.operators.pooling import filter_image_files

DIMENSIONS = ("width", "height")


def _stacked(decoded: DataFrame) -> DataFrame:
    """One row per image and dimension: ``dimension, value``."""
    ok = decoded.where(F.col("error").isNull())
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])
    return ok.select(F.inline(pairs))


def dimension_range(decoded: DataFrame) -> DataFrame:
    """Smallest and largest width and height, and the number of decoded images."""
    ok = decoded.where(F.col("error").isNull())
    return ok.agg(
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        F.count(F.lit(1)).alias("n_images"),
    )


def dimension_mode(decoded: DataFrame) -> DataFrame:
    """Most common width and most common height, each on its own; the smallest value wins ties."""
    counts = _stacked(decoded).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("dimension").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("b"))

    def pick(d: str, field):
        return F.max(F.when(F.col("dimension") == d, field))

    return best.agg(
        pick("width", F.col("b.value")).alias("mode_width"),
        pick("width", -F.col("b.neg")).alias("width_count"),
        pick("height", F.col("b.value")).alias("mode_height"),
        pick("height", -F.col("b.neg")).alias("height_count"),
    )


def dimension_histogram(decoded: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins over each dimension's own range; the maximum falls in the last bin; empty bins kept."""
    stacked = _stacked(decoded)
    ranges = stacked.groupBy("dimension").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    span = F.col("hi") - F.col("lo")
    bin_of = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor(F.lit(bins) * (F.col("value") - F.col("lo")) / span), F.lit(bins - 1))
    )
    counts = (
        stacked.join(F.broadcast(ranges), "dimension")
        .withColumn("bin", bin_of.cast("int"))
        .groupBy("dimension", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    span = (F.col("hi") - F.col("lo")).cast("double")

    def edge(b):
        # lo + b (hi - lo) / bins, the product formed first so whole edges are exact.
        return F.col("lo").cast("double") + (b.cast("double") * span) / F.lit(float(bins))

    return grid.join(counts, ["dimension", "bin"], "left").select(
        "dimension",
        "bin",
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def class_report(files: DataFrame, images: str = "sd/Images/", annotations: str = "sd/Annotation/") -> DataFrame:
    """One row per class directory below the folders ``images`` and ``annotations`` of a file listing.

    ``label`` is the second part of the directory's name, as written. An annotation belongs to an image of
    the same class whose name without its extension is the annotation's name. Sizes cover decodable images.
    """
    name = parent_dir_name("path").alias("class_name")

    def below(folder: str) -> DataFrame:
        # A file that lies directly in the folder has no class.
        return files.where(F.col("path").startswith(folder) & F.substring("path", len(folder) + 1, 1 << 30).contains("/"))

    pictures = filter_image_files(below(images))
    stem = F.regexp_replace(base_name("path"), r"\.[^.]*$", "").alias("stem")
    notes = below(annotations).select(name, base_name("path").alias("stem"))
    measured = image_sizes(pictures.select(F.col("path").alias("canonical_name"), "content"))
    rows = (
        pictures.select("path", name, stem)
        .join(measured.withColumnRenamed("canonical_name", "path"), "path")
        .join(notes.distinct().withColumn("annotated", F.lit(True)), ["class_name", "stem"], "left")
        .select("class_name", F.lit(True).alias("is_image"), "annotated", "error", "height", "width")
    )
    rows = rows.unionByName(notes.select("class_name", F.lit(False).alias("is_image")), allowMissingColumns=True)
    return rows.groupBy("class_name").agg(
        F.get(F.split(F.first("class_name"), "-"), F.lit(1)).alias("label"),
        F.count_if("is_image").alias("n_images"),
        F.count("error").alias("n_undecodable"),
        F.count_if(~F.col("is_image")).alias("n_annotations"),
        F.count_if(F.col("is_image") & F.col("annotated").isNull()).alias("n_unannotated"),
        *[f(d).alias(f"{label}_{d}") for d in DIMENSIONS for label, f in (("min", F.min), ("max", F.max))],
    )
