"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.session import work_root
from snoutline.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, so that later reads neither recompute it nor see other rows."""
    work_root(df.sparkSession)
    return df.checkpoint()


def same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Null-safe equality of the named columns, for joins."""
    found = F.lit(True)
    for name in names:
        found = found & left[name].eqNullSafe(right[name])
    return found


def bloom_bits(keys: DataFrame, column: str, bits: int = 1 << 24) -> np.ndarray:
    """A one-hash Bloom filter over a column of longs: ``bits / 8`` bytes, whatever the number of keys.

    It only saves work: keys that pass it by chance are sorted out by the join that follows.
    """
    slot = F.pmod(F.col(column), F.lit(bits))
    words = keys.select(slot.alias("slot")).selectExpr(
        "shiftright(slot, 6) AS word", "shiftleft(1L, cast(slot % 64 AS int)) AS bit"
    )
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bit")).toPandas()
    table = np.zeros(bits // 64, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bit"].to_numpy(np.int64)
    return table.view(np.uint64)


def in_bloom(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` (uint64, the bits of the longs the filter was built on) may be in the filter."""
    slot = keys & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
