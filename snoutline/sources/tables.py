"""Declared schemas of the input tables, and a reader that applies them.

Every job reads its inputs with a declared ``StructType`` so that a changed
export fails loudly instead of being re-inferred, and so the Parquet scan reads
only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _F = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "animals": _schema(
        ("id", _S), ("internal_id", _L), ("name", _S), ("type", _S), ("sex", _S),
        ("weight_pounds", _D), ("dob", _S), ("breed", _S), ("color", _S), ("pattern", _S),
    ),
    "animal_photos": _schema(("internal_id", _L), ("url", _S)),
    "dataset_files": _schema(
        ("path", _S), ("modification_time", _TS), ("length", _L), ("content", T.BinaryType()),
    ),
    "reports": _schema(
        ("report_id", _L), ("seq", _L), ("submitted_at", _TS), ("status", _S), ("name", _S),
        ("email", _S), ("phone", _S), ("image_path", _S), ("image_width", _I), ("image_height", _I),
        ("embedding", T.ArrayType(_F)),
    ),
    "detections": _schema(
        ("report_id", _L), ("pos", _I), ("label", _S), ("score", _F), ("box", T.ArrayType(_F)),
    ),
    "predictions": _schema(
        ("image_key", _S), ("model", _S), ("split", _S), ("label", _S), ("logits", T.ArrayType(_D)),
    ),
    "image_features": _schema(
        ("image_key", _S), ("label", _S), ("split", _S), ("features", T.ArrayType(_F)),
    ),
    "training_runs": _schema(
        ("run", _S), ("model", _S), ("phase", _S), ("learning_rate", _D), ("epochs", _I),
        ("batch_size", _I), ("minutes", _D), ("accuracy", _D),
    ),
    "training_history": _schema(("run", _S), ("epoch", _I), ("metric", _S), ("value", _D)),
    "sync_listings": _schema(
        ("listed_at", _TS), ("side", _S), ("path", _S), ("mtime", _TS), ("size", _L),
    ),
    "erasure_requests": _schema(("request_id", _L), ("email", _S), ("phone", _S)),
    "report_photos": _schema(("path", _S), ("length", _L), ("content", T.BinaryType())),
    "shelter_exports": _schema(
        ("path", _S), ("modification_time", _TS), ("length", _L), ("content", T.BinaryType()),
    ),
    "breed_labels": _schema(("label_index", _I), ("label", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    from snoutline.session import ship_package

    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
