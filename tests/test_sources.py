"""Export readers, file listings, Spark's image source and name parsing."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from snoutline.operators.images import scan_image_files
from snoutline.operators.pooling import label_from_directory, parse_canonical_name
from snoutline.sources.files import scan_files
from tests.test_images import encode_png, pattern


def test_scan_files_and_image_source(spark):
    root = tempfile.mkdtemp(prefix="images-test-")
    os.makedirs(os.path.join(root, "n1-Beagle"))
    rgb = pattern(3, 4, 6, 3)
    with open(os.path.join(root, "n1-Beagle", "n1_1.png"), "wb") as f:
        f.write(encode_png(rgb, 2))
    # Made-up corrupt image file.
    with open(os.path.join(root, "n1-Beagle", "n1_2.png"), "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\nbroken")
    listed = scan_files(spark, root, glob="*.png")
    assert sorted(os.path.basename(r["path"]) for r in listed.collect()) == ["n1_1.png", "n1_2.png"]
    decoded = {r["canonical_name"]: r for r in scan_image_files(spark, os.path.join(root, "n1-Beagle")).collect()}
    assert bytes(decoded["n1_1.png"]["data"]) == rgb.tobytes()
    assert decoded["n1_2.png"]["error"] == "undecodable"


def test_label_modes_and_canonical_names(spark):
    df = spark.createDataFrame([("sd/Images/n002-Shih-Tzu/n002_7.jpeg",), ("x/beagle-sd-42.jpg",)], "path string")
    row = df.select(label_from_directory("path", "last").alias("last"), label_from_directory("path", "full").alias("full")).first()
    assert (row["last"], row["full"]) == ("tzu", "shih_tzu")
    parsed = df.where(F.col("path").startswith("x/")).select(*parse_canonical_name("path")).first()
    assert (parsed["label"], parsed["source"], parsed["stem"]) == ("beagle", "sd", "beagle-sd-42")
    assert np.array_equal(pattern(0, 1, 1, 3).reshape(-1), [0, 11, 22])


def test_json_sidecars_keep_stems_and_flag_unparsable_files(spark):
    from pyspark.sql import types as T

    from snoutline.sources.files import read_json_files

    folder = tempfile.mkdtemp(prefix="sidecars-")
    with open(os.path.join(folder, "7_1.json"), "w") as f:
        f.write('{\n  "internal_id": 7,\n  "name": "Rex",\n  "weight_pounds": null\n}\n')
    # Made-up broken sidecar: truncated JSON.
    with open(os.path.join(folder, "8_1.json"), "w") as f:
        f.write('{"internal_id": 8, "name": ')
    schema = T.StructType([T.StructField("internal_id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("weight_pounds", T.DoubleType())])
    rows = {r["stem"]: r for r in read_json_files(spark, folder, schema).collect()}
    assert rows["7_1"]["internal_id"] == 7 and rows["7_1"]["weight_pounds"] is None
    assert rows["7_1"]["_corrupt_record"] is None
    assert rows["8_1"]["_corrupt_record"] is not None


def test_many_sidecars_are_spread_over_subfolders_and_listed_by_tasks(spark):
    from snoutline.sources.files import commit_files, read_json_files

    root = tempfile.mkdtemp(prefix="many-sidecars-")
    rows = spark.range(300).select(F.concat("id", F.lit("_1.json")).alias("file"), F.to_json(F.struct("id")).alias("text"))
    assert commit_files(rows, root, "file", "text", spread=True) == {"written": 300, "failed": 0}
    assert max(len(names) for _, _, names in os.walk(root)) < 30
    back = read_json_files(spark, root, spark.range(1).schema)
    assert sorted((r["stem"], r["id"]) for r in back.collect()) == sorted((f"{i}_1", i) for i in range(300))
    assert back.inputFiles() == []


def test_a_task_fills_the_subfolders_of_many_files_one_after_the_other(spark):
    from snoutline.sources.files import SUBFOLDERS, write_files

    # Every name comes twice.
    rows = spark.range(6000).select(F.concat(F.col("id") % 3000, F.lit("_1.json")).alias("file"), F.lit("{}").alias("text"))
    written = write_files(rows, tempfile.mkdtemp(prefix="filled-subfolders-"), "file", "text", spread=True)
    tasks: dict[int, list[int]] = {}
    for r in written.select("name", F.spark_partition_id().alias("task"), (F.crc32("name") % SUBFOLDERS).alias("folder")).collect():
        tasks.setdefault(r["task"], []).append(r["folder"])
    assert sum(map(len, tasks.values())) == 3000
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(folders == sorted(folders) for folders in tasks.values())
    assert sum(len(set(folders)) for folders in tasks.values()) == len({f for folders in tasks.values() for f in folders})


def test_split_manifests_round_trip(spark):
    from snoutline.sources.manifests import read_manifest, write_split_manifests

    # Made-up manifest rows: a label with a comma and quotes, a null label, a repeated row.
    rows = [("a.jpg", 'shih, "tzu"', "train"), ("b.jpg", None, "test"), ("a.jpg", 'shih, "tzu"', "train"), ("c.jpg", "pug dog", "validation")]
    df = spark.createDataFrame(rows, "filename string, label string, split string")
    root = tempfile.mkdtemp(prefix="manifests-")
    back = write_split_manifests(df, root)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    train = read_manifest(spark, os.path.join(root, "by_split", "split=train"))
    assert train.columns == ["filename", "label"] and train.count() == 2
