"""Detection jobs: keep dog detections and choose each report's crop box."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snoutline.operators.detections import filter_detections, first_detection
from snoutline.sources.tables import read_table


def filter_detections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dog detections scoring above 0.9, boxes at 2 places."""
    return filter_detections(read_table(spark, folder, "detections"), label="dog", min_score=0.9)


def first_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's crop box: its first surviving dog detection, else the whole image."""
    survivors = filter_detections(read_table(spark, folder, "detections"))
    return first_detection(read_table(spark, folder, "reports"), survivors)


DOG_DETECTIONS_SQL = """
SELECT report_id, pos, score,
       printf('%.2f', box[1]::DOUBLE)::DOUBLE AS xmin, printf('%.2f', box[2]::DOUBLE)::DOUBLE AS ymin,
       printf('%.2f', box[3]::DOUBLE)::DOUBLE AS xmax, printf('%.2f', box[4]::DOUBLE)::DOUBLE AS ymax
FROM detections WHERE label = 'dog' AND score > 0.9::FLOAT
"""

CROP_BOXES_SQL = f"""
WITH d AS ({DOG_DETECTIONS_SQL}),
f AS (SELECT report_id, arg_min(struct_pack(xmin, ymin, xmax, ymax), pos) AS b FROM d GROUP BY report_id),
r AS (SELECT DISTINCT ON (report_id) report_id, image_width, image_height FROM reports)
SELECT r.report_id,
       CASE WHEN f.b IS NULL THEN 0.0 ELSE f.b.xmin END AS xmin,
       CASE WHEN f.b IS NULL THEN 0.0 ELSE f.b.ymin END AS ymin,
       CASE WHEN f.b IS NULL THEN r.image_width::DOUBLE ELSE f.b.xmax END AS xmax,
       CASE WHEN f.b IS NULL THEN r.image_height::DOUBLE ELSE f.b.ymax END AS ymax,
       f.b IS NOT NULL AS from_detection
FROM r LEFT JOIN f ON f.report_id = r.report_id
"""
