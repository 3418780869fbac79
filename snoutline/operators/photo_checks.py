"""Checks of the stored report photos against the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snoutline.functions.columns import is_jpeg_or_png
from snoutline.operators.images import image_sizes
from snoutline.operators.reports import distinct_reports


def check_report_photos(reports: DataFrame, photos: DataFrame) -> DataFrame:
    """``path, report_id, problem, width, height``: one row per report with a faulty photo and per photo without a report.

    ``problem`` is the first that holds of ``missing``, ``orphan``, ``undecodable`` (damaged, empty, or neither
    JPEG nor PNG) and ``wrong_size``. ``width`` and ``height`` are those of the decoded image.
    """
    readable = photos.where(is_jpeg_or_png("content")).select(F.col("path").alias("canonical_name"), "content")
    sizes = image_sizes(readable).select(F.col("canonical_name").alias("path"), "width", "height")
    stored = photos.select("path", F.lit(True).alias("stored")).join(sizes, "path", "left")
    expected = distinct_reports(reports.select("report_id", "image_path", "image_width", "image_height")).withColumnRenamed(
        "image_path", "path"
    )
    problem = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("report_id").isNull(), "orphan")
        .when(F.col("width").isNull(), "undecodable")
        .when((F.col("width") != F.col("image_width")) | (F.col("height") != F.col("image_height")), "wrong_size")
    )
    checked = stored.join(expected, "path", "full").withColumn("problem", problem)
    return checked.where("problem IS NOT NULL").select("path", "report_id", "problem", "width", "height")
