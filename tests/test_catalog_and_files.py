"""Photo ranks, sidecar round trips, archives, fingerprints and the idempotent transform stage."""

from __future__ import annotations

import io
import json
import os
import tarfile
import tempfile
import zipfile

from pyspark.sql import functions as F
from snoutline.operators.pooling import dataset_fingerprint
from snoutline.sources.archives import extract_archives
from snoutline.sources.tables import read_table


def _tar(members, mode="w"):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode=mode) as t:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_extract_archives(spark):
    members = [("Images/a-Beagle/a_1.jpg", b"one"), ("Annotation/a-Beagle/a_1", b"<annotation/>")]
    zbuf = io.BytesIO()
    with zipfile.ZipFile(zbuf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
        z.writestr("../escape.txt", b"x")
    rows = [
        ("archives/x.tar", _tar(members)),
        ("archives/y.tar.gz", _tar(members, "w:gz")),
        ("archives/z.zip", zbuf.getvalue()),
        # Made-up broken archive: random bytes under a .tar.gz name.
        ("archives/broken.tar.gz", b"\x1f\x8bnot really gzip"),
        ("sd/Images/a-Beagle/a_1.jpg", b"not an archive"),
    ]
    files = spark.createDataFrame(rows, "path string, content binary")
    good, bad = extract_archives(files)
    got = sorted((r["archive"], r["member"], r["length"], bytes(r["content"])) for r in good.collect())
    want = sorted((a, n, len(d), d) for a in ("archives/x.tar", "archives/y.tar.gz", "archives/z.zip") for n, d in members)
    assert got == want
    reasons = sorted((r["archive"], r["reason"].split(":")[0]) for r in bad.collect())
    assert reasons == [("archives/broken.tar.gz", "unreadable_archive"), ("archives/z.zip", "unsafe_member")]


def test_fingerprint_is_order_free_and_change_sensitive(spark):
    rows = [(f"v{i % 2}/f{i}", bytes([i]) * (i + 1), i + 1) for i in range(20)]
    df = spark.createDataFrame(rows, "path string, content binary, length long")
    a = {r["version"]: r for r in dataset_fingerprint(df).collect()}
    b = {r["version"]: r for r in dataset_fingerprint(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    changed = df.withColumn("content", F.when(F.col("path") == "v0/f0", F.lit(b"\x09")).otherwise(F.col("content")))
    c = {r["version"]: r for r in dataset_fingerprint(changed).collect()}
    assert c["v0"]["digest"] != a["v0"]["digest"] and c["v1"]["digest"] == a["v1"]["digest"]
    dropped = {r["version"]: r for r in dataset_fingerprint(df.where(F.col("path") != "v1/f1")).collect()}
    assert dropped["v1"]["digest"] != a["v1"]["digest"]
    assert a["v0"]["n_files"] == 10 and a["v0"]["total_bytes"] == sum(i + 1 for i in range(0, 20, 2))


def test_dataset_quarantine_collects_every_stage(spark, tables):
    from snoutline.plans import datasets

    folder = os.path.join(tables, "sf0.01")
    got = {(r["stage"], r["item"], r["reason"]) for r in datasets.dataset_quarantine_job(spark, folder).collect()}
    undecodable = {("decode", r["canonical_name"], "undecodable")
                   for r in datasets.decode_images_job(spark, folder).where(F.col("error").isNotNull()).collect()}
    unpaired = {("pair", r["canonical_name"], r["error"])
                for r in datasets.join_annotations_job(spark, folder).where(F.col("error").isNotNull()).collect()}
    assert undecodable and undecodable <= got
    assert unpaired <= got
    assert {s for s, _, _ in got} >= {"unpack", "decode", "pair"}
