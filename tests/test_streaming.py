"""Streaming jobs equal their batch forms for any batching, across restarts and replays."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from snoutline.plans import sync
from snoutline.streaming import sync as sync_streaming


def _land(folder: str, name: str, table) -> None:
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(0.05)


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_mirror_stream_equals_changed_files(spark, tables):
    source = os.path.join(tables, "sf0.01")
    listings = pq.read_table(os.path.join(source, "sync_listings.parquet")).sort_by("listed_at")
    polls = sorted(set(listings.column("listed_at").to_pylist()))
    work = tempfile.mkdtemp(prefix="mirror-stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    job = sync_streaming.MirrorJob(os.path.join(work, "state"))
    checkpoint = os.path.join(work, "checkpoint")

    # Each poll lands in two files: its remote rows first, then its local rows.
    half = len(polls) // 2
    for i, poll in enumerate(polls[:half]):
        rows = listings.filter(pc.equal(listings.column("listed_at"), poll))
        _land(landing, f"p{i:03d}-a.parquet", rows.filter(pc.equal(rows.column("side"), "remote")))
        _land(landing, f"p{i:03d}-b.parquet", rows.filter(pc.not_equal(rows.column("side"), "remote")))
    stream = sync_streaming.listing_stream(spark, landing, files_per_batch=1)
    sync_streaming.start_mirror(stream, job, checkpoint).awaitTermination()

    for i, poll in enumerate(polls[half:], start=half):
        rows = listings.filter(pc.equal(listings.column("listed_at"), poll))
        _land(landing, f"p{i:03d}-a.parquet", rows)
    stream = sync_streaming.listing_stream(spark, landing, files_per_batch=2)
    sync_streaming.start_mirror(stream, job, checkpoint).awaitTermination()
    job.flush(spark)

    decided = job.polls(spark, "decided").collect()
    assert len(decided) == len({r.listed_at for r in decided}) == len(polls)
    got = _sorted_rows(job.actions(spark).select("listed_at", "path", "remote_mtime"))
    want = _sorted_rows(sync.changed_files_job(spark, source).select("listed_at", "path", "remote_mtime"))
    assert got == want
    assert len(got) > 0
