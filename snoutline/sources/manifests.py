"""Split manifests: ``filename,label`` CSV files per split, and the all-data manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("filename", T.StringType()), T.StructField("label", T.StringType())]
)

#: Labels may hold outer blanks, quotes and line breaks, and an empty label is not a missing one.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_split_manifests(manifest: DataFrame, root: str) -> DataFrame:
    """Write ``root/split=<name>/`` CSVs with header ``filename,label`` and ``root/all/``.

    Existing manifests under ``root`` are replaced. Returns the all-data
    manifest (``filename, label, split``) as read back from what was written.
    """
    rows = manifest.select("filename", "label", "split")
    rows.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("split").csv(f"{root}/by_split")
    stored = (
        manifest.sparkSession.read.schema(
            T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("split", T.StringType())])
        )
        .options(**CSV_OPTIONS)
        .csv(f"{root}/by_split")
    )
    stored.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{root}/all")
    return stored.select("filename", "label", F.col("split"))


def read_manifest(spark, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).options(**CSV_OPTIONS).csv(path)
