"""Versions of file trees: every content once, every version as it was."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snoutline.sources.file_versions import FileVersions
from snoutline.sources.versions import VersionedTable


def tree(spark, files):
    return spark.createDataFrame([(p, None if c is None else bytearray(c)) for p, c in files], "path string, content binary")


def restored(spark, kept, *versions):
    return {(r.version, r.path): (bytes(r.content), r.first_version) for r in kept.restore(spark, *versions).collect()}


def test_contents_are_stored_once_and_versions_stay(spark, tmp_path):
    kept = FileVersions(str(tmp_path))
    assert kept.restore(spark).count() == 0
    one = [("a", b"x"), ("b", b"x"), ("b", b"x"), ("A", b""), ("n", None)]
    assert kept.commit(spark, "one", tree(spark, one)) == 2
    first = restored(spark, kept)
    assert first == {("one", "a"): (b"x", "one"), ("one", "b"): (b"x", "one"), ("one", "A"): (b"", "one"), ("one", "n"): (b"", "one")}
    assert kept.commit(spark, "one", tree(spark, one)) == 0
    with pytest.raises(ValueError, match="other files"):
        kept.commit(spark, "one", tree(spark, [("a", b"y")]))
    assert kept.commit(spark, "two", tree(spark, one)) == 0
    assert kept.commit(spark, "three", tree(spark, [("a", b"new"), ("c", b"x")])) == 1
    assert restored(spark, kept, "one") == first
    assert restored(spark, kept, "three") == {("three", "a"): (b"new", "three"), ("three", "c"): (b"x", "one")}
    assert kept.contents.read(spark).count() == 3


def test_a_stopped_commit_is_not_seen_and_can_be_repeated(spark, tmp_path, monkeypatch):
    kept = FileVersions(str(tmp_path))
    put = VersionedTable.put

    def stop_at_lists(table, *args):
        if table.root.endswith("files"):
            raise RuntimeError("stopped")
        put(table, *args)

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "put", stop_at_lists)
        with pytest.raises(RuntimeError, match="stopped"):
            kept.commit(spark, "one", tree(spark, [("a", b"x")]))
    assert kept.restore(spark).count() == 0
    assert kept.commit(spark, "one", tree(spark, [("a", b"x")])) == 0
    assert restored(spark, kept) == {("one", "a"): (b"x", "one")}


def test_damaged_contents_are_reported(spark, tmp_path):
    kept = FileVersions(str(tmp_path))
    kept.commit(spark, "one", tree(spark, [("a", b"x")]))
    old = kept.contents.parts(spark)
    worse = kept.contents.read(spark).withColumn("content", F.lit(b"y"))
    kept.contents.replace(spark, old, kept.contents.write_parts(spark, worse, [(0, 0)], final=False))
    with pytest.raises(Exception, match="missing or damaged content of a"):
        kept.restore(spark).collect()
