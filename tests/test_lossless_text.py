"""Values that must survive being written as text, and tables stored as folders."""

from __future__ import annotations
from snoutline.plans.streams import stream_changed_files_job
from snoutline.plans.sync import changed_files_job
from snoutline.sources.manifests import write_split_manifests


def test_manifest_labels_come_back_as_they_were(spark, tmp_path):
    labels = [" Beagle ", "", None, 'a "quoted" one', "two\nlines", "comma, too"]
    rows = [(f"{i}.jpg", label, "train") for i, label in enumerate(labels)]
    stored = write_split_manifests(spark.createDataFrame(rows, "filename string, label string, split string"), str(tmp_path / "m"))
    assert sorted(map(tuple, stored.collect())) == rows


def test_streams_read_tables_stored_as_folders(spark, tables, tmp_path):
    source = spark.read.parquet(f"{tables}/sf0.01/sync_listings.parquet")
    source.repartition(3).write.parquet(str(tmp_path / "sync_listings.parquet"))
    columns = ["listed_at", "path", "remote_mtime"]
    expected = changed_files_job(spark, f"{tables}/sf0.01").select(*columns).collect()
    assert sorted(stream_changed_files_job(spark, str(tmp_path)).select(*columns).collect()) == sorted(expected) != []
