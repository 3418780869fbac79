"""Photo downloads, identity rows, batch inference with small models, and approximate matching."""

from __future__ import annotations

import os
import sys
import tempfile

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from snoutline.operators.images import open_images, pixel_store
from snoutline.sources.tables import read_table
from tests.test_images import encode_png, pattern

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def made_up_fetch(url: str) -> bytes:
    """Stands in for HTTP: a PNG whose size comes from the URL; 'gone' URLs fail."""
    if "gone" in url:
        raise OSError("404")
    n = sum(url.encode()) % 5
    return encode_png(pattern(n, 4 + n, 6, 3), 2)


def test_small_images_share_tasks(spark):
    images = [(f"{i}.png", bytearray(encode_png(pattern(i, 5 + i, 6, 3), 2))) for i in range(40)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        opened = open_images(spark.createDataFrame(images, "canonical_name string, content binary"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r["canonical_name"]: r["height"] for r in opened.collect()} == {f"{i}.png": 5 + i for i in range(40)}
    batch = opened.agg(F.max("batch_id")).first()[0]
    stored = pixel_store(spark).read(spark).where(F.col("batch_id") == batch)
    assert stored.select(F.input_file_name()).distinct().count() <= spark.sparkContext.defaultParallelism + 1


def load_mean_model():
    def run(images):
        return np.asarray([im.reshape(-1, 3).mean(axis=0) for im in images])

    return run


def load_box_model():
    def run(images):
        return [[(0.99, "dog", [0, 0, im.shape[1], im.shape[0]]), (0.4, "cat", [1, 1, 2, 2])] for im in images]

    return run


def load_two_class_model():
    def run(images):
        m = np.asarray([im.mean() for im in images])
        return np.stack([m, 1 - m], axis=1)

    return run


def load_batch_size_model():
    return lambda images: np.full((len(images), 2), len(images))
