"""The stored registry while its files are merged, cleaned and retried."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snoutline.operators.erasure import erase_reporters, reports_to_erase
from snoutline.operators.registry import  register_report_batch
from snoutline.sources.tables import SCHEMAS
from snoutline.sources.versions import VersionedTable

#: Made-up reporters: (report, status, name, email, phone, direction of the embedding).
REPORTERS = [
    (1, "found", "Ann", "ann@x.example", "01 23", 0),
    (2, "lost", "Bo", " BO@x.example ", None, 0),
    (3, "found", "Cy", None, "+1 (99)", 1),
    (4, "lost", "Di", "di@x.example", "", 1),
    (5, "found", "Ed", "", "--", 1),
    (6, "lost", "Flo", "flo@x.example", "0123", 0),
]


def report_rows(spark, only=range(1, 99)):
    rows = [(i, i, None, s, n, e, p, f"{i}.jpg", 8, 8, [1.0 + i / 99 if d == k else 0.5 for k in range(4)]) for i, s, n, e, p, d in REPORTERS if i in only]
    return spark.createDataFrame(rows, SCHEMAS["reports"])


def contents(df):
    return sorted(map(repr, df.collect()))


def test_only_small_neighbours_are_merged(spark, tmp_path):
    schema = "report_id long, batch_id long"
    table = VersionedTable(str(tmp_path), spark.createDataFrame([], schema).schema)
    assert table.read(spark).count() == 0 and table.compact(spark, 10) == []
    for batch, rows in enumerate((3, 2, 50, 1, 4, 0, 2)):
        table.put(spark, spark.range(rows).select(F.col("id").alias("report_id"), F.lit(batch).cast("long").alias("batch_id")), batch)
    new = table.compact(spark, 10)
    assert [(p.first, p.last, p.rows) for p in table.parts(spark)] == [(0, 1, 5), (2, 2, 50), (3, 6, 7)] and len(new) == 2
    assert table.read(spark).count() == 62 and table.before(spark, 2).count() == 5
