"""Pixel jobs checked against NumPy on small PNG files built here (all five row filters, four colour types)."""

from __future__ import annotations

import glob
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snoutline.operators import images as img
from snoutline.operators import profiling as prof

COLOR_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def encode_png(samples: np.ndarray, color: int) -> bytes:
    """PNG bytes of an ``h x w x channels`` uint8 array; row ``y`` uses filter ``y % 5``."""
    h, w, ch = samples.shape
    bpp = ch
    raw = samples.reshape(h, w * ch).astype(int)
    out = bytearray()
    for y in range(h):
        kind = y % 5
        out.append(kind)
        prior = raw[y - 1] if y else np.zeros(w * ch, dtype=int)
        for i in range(w * ch):
            left = raw[y, i - bpp] if i >= bpp else 0
            up = prior[i]
            corner = prior[i - bpp] if i >= bpp else 0
            pred = [0, left, up, (left + up) // 2, _paeth(left, up, corner)][kind]
            out.append((raw[y, i] - pred) % 256)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(out))) + chunk(b"IEND", b"")


def pattern(key: int, h: int, w: int, ch: int) -> np.ndarray:
    y, x, c = np.meshgrid(np.arange(h), np.arange(w), np.arange(ch), indexing="ij")
    return ((key + 7 * y + 3 * x + 11 * c) % 256).astype(np.uint8)


def expected_rgb(samples: np.ndarray, color: int) -> np.ndarray:
    if color in (0, 4):
        return np.repeat(samples[..., :1], 3, axis=2)
    return samples[..., :3]


CASES = [
    ("rgb-a.jpg", 2, 5, 7),
    ("grey-b.jpg", 0, 9, 4),
    ("greyalpha-c.jpg", 4, 3, 3),
    ("rgba-d.jpg", 6, 6, 11),
    ("tiny-e.jpg", 2, 1, 1),
    ("wide-f.jpg", 2, 2, 5),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = []
    for i, (name, color, h, w) in enumerate(CASES):
        rows.append((name, encode_png(pattern(i, h, w, COLOR_CHANNELS[color]), color)))
    good = encode_png(pattern(0, 4, 4, 3), 2)
    # Made-up broken inputs: a truncated file, an empty file and text named like an image.
    rows += [("truncated.jpg", good[: len(good) // 2]), ("empty.jpg", b""), ("text.jpg", b"not an image at all")]
    df = spark.createDataFrame(rows, "canonical_name string, content binary")
    return {r["canonical_name"]: r for r in img.decode_images(df).collect()}


def test_decode_images_rgb_and_errors(decoded):
    for i, (name, color, h, w) in enumerate(CASES):
        row = decoded[name]
        assert row["error"] is None
        assert (row["height"], row["width"]) == (h, w)
        want = expected_rgb(pattern(i, h, w, COLOR_CHANNELS[color]), color)
        assert bytes(row["data"]) == want.tobytes()
    for name in ("truncated.jpg", "empty.jpg", "text.jpg"):
        assert decoded[name]["error"] == "undecodable"
        assert decoded[name]["data"] is None


def _decoded_df(spark, decoded):
    return spark.createDataFrame(
        list(decoded.values()), "canonical_name string, height int, width int, data binary, error string"
    )


def test_pad_images_centres_with_spare_pixel_below(spark, decoded):
    padded = {r["canonical_name"]: r for r in img.pad_images(_decoded_df(spark, decoded)).collect()}
    row = padded["wide-f.jpg"]  # 5 wide, 2 high
    square = np.frombuffer(row["data"], dtype=np.uint8).reshape(5, 5, 3)
    original = pattern(5, 2, 5, 3)
    assert row["side"] == 5
    assert np.array_equal(square[1:3], original)
    assert not square[0].any() and not square[3:].any()
    assert set(padded) == {c[0] for c in CASES}


def test_crop_to_annotation_blacks_out_outside(spark):
    square = pattern(1, 4, 4, 3)
    padded = spark.createDataFrame([("dog-sd-1.jpg", 4, square.tobytes())], "canonical_name string, side int, data binary")
    boxes = spark.createDataFrame([("dog-sd-1", 4, 2, 1, 6, 3)], "stem string, side int, x0 int, y0 int, x1 int, y1 int")
    row = img.crop_to_annotation(padded, boxes).first()
    crop = np.zeros((2, 4, 3), dtype=np.uint8)
    crop[:, :2] = square[1:3, 2:4]
    want = np.zeros((4, 4, 3), dtype=np.uint8)
    want[1:3] = crop
    assert row["side"] == 4
    assert bytes(row["data"]) == want.tobytes()


def test_scale_chw_and_pooling(spark, decoded):
    df = _decoded_df(spark, decoded)
    name, color, h, w = CASES[0]
    rgb = expected_rgb(pattern(0, h, w, 3), color)
    unit = {r["canonical_name"]: r for r in img.scale_pixels(df, "unit").collect()}[name]
    assert np.array_equal(np.asarray(unit["pixels"], dtype=np.float32), (rgb.reshape(-1) / 255.0).astype(np.float32))
    signed = {r["canonical_name"]: r for r in img.scale_pixels(df, "signed").collect()}[name]
    assert np.array_equal(np.asarray(signed["pixels"], dtype=np.float32), (rgb.reshape(-1) / 127.5 - 1.0).astype(np.float32))
    good, bad = img.to_chw_tensors(df)
    chw = {r["canonical_name"]: r for r in good.collect()}[name]
    assert chw["shape"] == [3, h, w]
    assert np.array_equal(np.asarray(chw["tensor"], dtype=np.float32), (rgb.transpose(2, 0, 1).reshape(-1) / 255.0).astype(np.float32))
    assert bad.count() == 0
    pooled = {r["canonical_name"]: r for r in img.pool_features(df).collect()}[name]
    assert np.allclose(pooled["features"], rgb.reshape(-1, 3).mean(axis=0) / 255.0)


def test_dimension_profiles(spark, decoded):
    df = _decoded_df(spark, decoded)
    sizes = [(h, w) for _, _, h, w in CASES]
    rng = prof.dimension_range(df).first()
    assert (rng["min_width"], rng["max_width"]) == (min(w for _, w in sizes), max(w for _, w in sizes))
    assert (rng["min_height"], rng["max_height"], rng["n_images"]) == (
        min(h for h, _ in sizes), max(h for h, _ in sizes), len(sizes))
    mode = prof.dimension_mode(df).first()
    widths = [w for _, w in sizes]
    best = min(set(widths), key=lambda v: (-widths.count(v), v))
    assert (mode["mode_width"], mode["width_count"]) == (best, widths.count(best))
    hist = prof.dimension_histogram(df).where(F.col("dimension") == "width").orderBy("bin").collect()
    assert len(hist) == 20 and sum(r["n"] for r in hist) == len(sizes)
    lo, hi = min(widths), max(widths)
    for v in widths:
        b = min(19, (20 * (v - lo)) // (hi - lo))
        assert hist[b]["n"] >= 1
    assert hist[19]["upper"] == pytest.approx(hi)
    for r in hist:
        assert r["lower"] == lo + r["bin"] * (hi - lo) / 20 and r["upper"] == lo + (r["bin"] + 1) * (hi - lo) / 20


def test_resize_keeps_constant_images_constant(spark):
    flat = np.full((6, 6, 3), 77, dtype=np.uint8)
    df = spark.createDataFrame([("flat.jpg", 6, flat.tobytes())], "canonical_name string, side int, data binary")
    row = img.resize_images(df, size=4).first()
    assert row["side"] == 4
    assert set(bytes(row["data"])) == {77}


def test_pixel_batches_are_worked_on_in_pieces_of_bounded_size():
    batch = pa.RecordBatch.from_pydict({"data": pa.array([bytes(100_000)] * 300, pa.binary())})
    found = list(img.pieces(batch, growth=4))
    assert sum(p.num_rows for p in found) == 300
    assert max(4 * p.nbytes for p in found) <= img.MAX_BYTES_PER_BATCH


def test_padded_images_leave_in_batches_of_bounded_size():
    rows = ({"data": bytes(1 << 20)} for _ in range(40))
    sizes = [b.nbytes for b in img._emit(rows, pa.schema([("data", pa.binary())]))]
    assert sum(sizes) >= 40 << 20 and max(sizes) < 10 << 20


def test_cropping_moves_boxes_to_the_pixels_and_not_pixels_to_the_boxes(spark):
    images = spark.range(4).selectExpr("id AS report_id", "2 AS height", "3 AS width", "cast(repeat('x', 18) AS binary) AS data")
    boxes = spark.range(4).selectExpr("id AS report_id", "0.0D AS xmin", "0.0D AS ymin", "2.0D AS xmax", "1.0D AS ymax")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        crops = img.crop_to_detection(images, boxes)
        assert "SortMergeJoin" not in crops._jdf.queryExecution().executedPlan().toString()
        assert {(r["crop_height"], r["crop_width"], len(r["crop"])) for r in crops.collect()} == {(1, 2, 6)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stored_pixels_are_read_a_few_images_at_a_time(spark):
    rows = [(f"{i}.png", encode_png(pattern(i, 9, 31, 3), 2)) for i in range(40)]
    assert img.decode_images(spark.createDataFrame(rows, "canonical_name string, content binary").coalesce(1)).where("error IS NULL").count() == 40
    root = img.pixel_store(spark).root.removeprefix("file:")
    groups = [f.metadata.row_group(i).num_rows for p in glob.glob(f"{root}/data/**/*.parquet", recursive=True)
              for f in [pq.ParquetFile(p)] for i in range(f.metadata.num_row_groups)]
    assert sum(groups) >= 40 and max(groups) <= 8


def test_a_task_reads_few_stored_pixels(spark):
    noise = np.random.default_rng(3).integers(0, 256, (48, 750_000), dtype=np.uint8)
    rows = [(f"noise-{i}", 500, 500, bytearray(px)) for i, px in enumerate(noise)]
    store = img.pixel_store(spark)
    batch = max((p.last for p in store.parts(spark)), default=-1) + 1
    stored = spark.createDataFrame(rows, "digest string, height int, width int, data binary").withColumn("batch_id", F.lit(batch).cast("long"))
    store.put(spark, stored.coalesce(1), batch)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        found = img.with_pixels(stored.drop("data")).groupBy(F.spark_partition_id()).agg(F.sum(F.length("data")).alias("bytes")).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(r["bytes"] for r in found) == noise.nbytes and max(r["bytes"] for r in found) <= 24 << 20
