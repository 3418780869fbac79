"""The shelter's CSV exports, read with declared schemas under their source headers."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snoutline.operators.catalog import PHOTO_HEADERS, SUBJECT_HEADERS, conform_columns
from snoutline.session import ship_package

SUBJECT_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("AnimalID", T.StringType()),
        T.StructField("AnimalInternal-ID", T.LongType()),
        T.StructField("AnimalName", T.StringType()),
        T.StructField("AnimalType", T.StringType()),
        T.StructField("AnimalSex", T.StringType()),
        T.StructField("AnimalCurrentWeightPounds", T.DoubleType()),
        T.StructField("AnimalDOB", T.StringType()),
        T.StructField("AnimalBreed", T.StringType()),
        T.StructField("AnimalColor", T.StringType()),
        T.StructField("AnimalPattern", T.StringType()),
    ]
)
PHOTO_EXPORT_SCHEMA = T.StructType(
    [T.StructField("AnimalInternal-ID", T.LongType()), T.StructField("PhotoUrl", T.StringType())]
)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file or folder with a header row, typed by ``schema`` (quoted fields may hold commas)."""
    return spark.read.schema(schema).option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)


def read_subject_export(spark: SparkSession, path: str) -> DataFrame:
    """The subject export with conformed column names (``id, internal_id, name, ...``)."""
    return conform_columns(scan_csv(spark, path, SUBJECT_EXPORT_SCHEMA), SUBJECT_HEADERS)


def read_photo_export(spark: SparkSession, path: str) -> DataFrame:
    """The photo export with conformed column names (``internal_id, url``)."""
    return conform_columns(scan_csv(spark, path, PHOTO_EXPORT_SCHEMA), PHOTO_HEADERS)


#: Where an export listing keeps each kind of file.
SUBJECT_FOLDER, PHOTO_FOLDER = "exports/animals/", "exports/photos/"
_TEXTS = list(dict.fromkeys([*SUBJECT_HEADERS.values(), *PHOTO_HEADERS.values()]))
_RECORDS = pa.schema([("path", pa.string()), ("record", pa.int64()), ("n_fields_differ", pa.bool_()), *[(c, pa.string()) for c in _TEXTS]])
_RECORDS_PER_BATCH = 10_000


def _records(path: str, content: bytes) -> Iterator[dict]:
    """The records of one CSV file with the texts of the known columns; empty fields are null."""
    csv.field_size_limit(sys.maxsize)
    names = SUBJECT_HEADERS | PHOTO_HEADERS
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""))
    header = next(lines, [])
    for number, fields in enumerate((f for f in lines if f), 1):
        row = {names[h]: value or None for h, value in zip(header, fields) if h in names}
        yield {"path": path, "record": number, "n_fields_differ": len(fields) != len(header), **row}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = []
            for row in _records(path, content.as_py() or b""):
                rows.append(row)
                if len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)


def parse_export_files(files: DataFrame) -> DataFrame:
    """Every record of the subject and photo exports in a file listing (``path, content``).

    Each file's header says which column is which. Returns ``path``, ``record`` (its number in the file), ``reason``
    (``field_count`` or ``bad_internal_id`` for records that cannot be used, else null) and the typed columns of
    both exports; texts are as stored, and a weight that is no finite number is null.
    """
    ship_package(files.sparkSession)
    exports = files.where(F.col("path").startswith(SUBJECT_FOLDER) | F.col("path").startswith(PHOTO_FOLDER))
    kinds = {"record": "long", "n_fields_differ": "boolean"}
    records = exports.select("path", "content").mapInArrow(_parse, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in _RECORDS.names))
    number = F.when(F.col("internal_id").rlike(r"\A[0-9]+\z"), F.col("internal_id").try_cast("long"))
    weight = F.when(
        F.col("weight_pounds").rlike(r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"),
        F.col("weight_pounds").try_cast("double"),
    )
    reason = F.when(F.col("n_fields_differ"), "field_count").when(number.isNull(), "bad_internal_id")
    typed = {"internal_id": number, "weight_pounds": F.when(F.abs(weight) < float("inf"), weight)}
    return records.select("path", "record", reason.alias("reason"), *[typed.get(c, F.col(c)).alias(c) for c in _TEXTS])
