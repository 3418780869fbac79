"""Changed files per poll on hand-built listings."""

from __future__ import annotations

import datetime as dt

from snoutline.operators.sync import changed_files


def test_missing_and_newer_remote_files_are_changed(spark):
    t0 = dt.datetime(2026, 3, 28, 8, 0)
    t1 = dt.datetime(2026, 3, 28, 8, 1)
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        (t0, "remote", "a.jpg", new, 1), (t0, "local", "a.jpg", old, 1),      # newer remotely: changed
        (t0, "remote", "b.jpg", old, 1), (t0, "local", "b.jpg", old, 1),      # equal: not changed
        (t0, "remote", "c.jpg", old, 1), (t0, "local", "c.jpg", new, 1),      # local clock ahead: not changed
        (t0, "remote", "d.jpg", old, 1),                                      # missing locally: changed
        (t0, "remote", "d.jpg", old, 1),                                      # exact repeat counts once
        (t1, "remote", "a.jpg", new, 1), (t1, "local", "a.jpg", new, 1),      # copied by the next poll
        (t1, "local", "e.jpg", old, 1),                                       # only local: nothing
    ]
    df = spark.createDataFrame(rows, "listed_at timestamp_ntz, side string, path string, mtime timestamp_ntz, size long")
    got = sorted((r["listed_at"], r["path"], r["local_mtime"]) for r in changed_files(df).collect())
    assert got == [(t0, "a.jpg", old), (t0, "d.jpg", None)]
