"""Image-table jobs: decode, pad, crop, resize, scale and lay out pixels.

Images travel as ``height, width, data`` with ``data`` the row-major RGB bytes.
Geometry (sizes, offsets, boxes) is computed as columns; pixels move through
Python once per stage in Arrow batches (``mapInArrow``), with NumPy doing the
per-image work. Output batches are capped by rows and by bytes so a batch of
large images stays within memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snoutline.functions.columns import is_whole_image
from snoutline.session import new_work_dir, ship_package, small_files_session, small_scans_session, small_side, work_root
from snoutline.sources.files import commit_files, filesystem_for, qualified
from snoutline.sources.versions import VersionedTable

UNDECODABLE = "undecodable"
MAX_ROWS_PER_BATCH = 256
MAX_BYTES_PER_BATCH = 8 << 20
#: A Parquet scan holds up to 4,096 rows at once, but never more than a row group, so files with pixels have small ones.
PIXEL_FILES = {"parquet.block.row.count.limit": "8"}
#: Images whose names (some 200 bytes each) go to every task; beyond that, names and pixels are shuffled.
MAX_BROADCAST_NAMES = 200_000


def pieces(batch: pa.RecordBatch, growth: int = 1, row_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose results stay near ``MAX_BYTES_PER_BATCH``.

    A result takes ``growth`` times the bytes of its row, or ``row_bytes`` if that is more.
    """
    if batch.num_rows:
        each = max(growth * batch.nbytes // batch.num_rows, row_bytes, 1)
        step = min(MAX_ROWS_PER_BATCH, max(1, MAX_BYTES_PER_BATCH // each))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for piece in pieces(batch):
            yield from piece.to_pylist()


def _row_bytes(row: dict) -> int:
    return sum(len(v) for v in row.values() if isinstance(v, (bytes, bytearray)))


def _emit(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``MAX_ROWS_PER_BATCH`` rows or ``MAX_BYTES_PER_BATCH`` of pixels."""
    buffer: list[dict] = []
    size = 0
    for row in rows:
        buffer.append(row)
        size += _row_bytes(row)
        if len(buffer) >= MAX_ROWS_PER_BATCH or size >= MAX_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema=schema)


def _map_rows(df: DataFrame, fn: Callable[[dict], dict | None], arrow_schema: pa.Schema, spark_schema: str) -> DataFrame:
    ship_package(df.sparkSession)
    def run(batches):
        return _emit((out for out in map(fn, _rows(batches)) if out is not None), arrow_schema)

    return df.mapInArrow(run, spark_schema)


def _pixels(row: dict) -> np.ndarray:
    return np.frombuffer(row["data"], dtype=np.uint8).reshape(row["height"], row["width"], 3)


# Decoding -------------------------------------------------------------------------------------------

_DECODED = pa.schema(
    [("canonical_name", pa.string()), ("height", pa.int32()), ("width", pa.int32()), ("data", pa.binary()), ("error", pa.string())]
)
_DECODED_COLUMNS = "canonical_name string, height int, width int, data binary, error string"


def _to_rgb(row: dict) -> dict:
    """RGB pixels of an image as Spark's source gives it: BGR, BGRA or grey; alpha is dropped."""
    if row["raw"] is None or row["width"] < 0:
        return {"canonical_name": row["canonical_name"], "height": None, "width": None, "data": None, "error": UNDECODABLE}
    h, w, c = row["height"], row["width"], row["channels"]
    px = np.frombuffer(row["raw"], dtype=np.uint8).reshape(h, w, c)
    rgb = np.repeat(px, 3, axis=2) if c == 1 else px[..., 2::-1]
    return {"canonical_name": row["canonical_name"], "height": h, "width": w, "data": np.ascontiguousarray(rgb).tobytes(), "error": None}


def _load_images(spark, root: str, glob: str | None = None) -> DataFrame:
    """``file_name, height, width, channels, raw`` of the images in a folder; files that do not decode are left out."""
    reader = spark.read.format("image").option("dropInvalid", "true").option("ignoreCorruptFiles", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.element_at(F.split("image.origin", "/"), -1).alias("file_name"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("raw"),
    )


def _image_store(spark, name: str, *columns: T.StructField) -> VersionedTable:
    """What this application found in the contents of image files, by digest; null for those that do not decode."""
    schema = T.StructType(
        [
            T.StructField("digest", T.StringType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            *columns,
            T.StructField("batch_id", T.LongType()),
        ]
    )
    return VersionedTable(f"{work_root(spark)}/{name}-{spark.sparkContext.applicationId}", schema, options=tuple(PIXEL_FILES.items()) if columns else ())


def pixel_store(spark) -> VersionedTable:
    """The pixels of every file content that this application has decoded, by digest; without pixels if it does not decode."""
    return _image_store(spark, "decoded-images", T.StructField("data", T.BinaryType()))


def size_store(spark) -> VersionedTable:
    """The sizes of every file content that this application has decoded only to measure it."""
    return _image_store(spark, "image-sizes")


def _decode_into_store(contents: DataFrame, missing: DataFrame, store: VersionedTable) -> None:
    """Decode the contents (``digest, content``) named by ``missing`` and add to the store what it keeps of them.

    Spark's ``image`` source reads files, so these contents are written to files, which go once they are decoded.
    """
    spark = contents.sparkSession
    folder = qualified(spark, new_work_dir(spark, "images"))
    fs, path = filesystem_for(folder)
    fs.create_dir(path, recursive=True)
    wanted = contents.join(missing, "digest", "left_semi").where(is_whole_image("content"))
    commit_files(wanted, folder, "digest", "content", named_by_content=True)
    batch = max((p.last for p in store.parts(spark)), default=-1) + 1
    found = _load_images(small_files_session(spark), folder)
    if "data" in store.schema.names:
        found = _map_rows(found.withColumnRenamed("file_name", "canonical_name"), _to_rgb, _DECODED, _DECODED_COLUMNS).withColumnRenamed("canonical_name", "digest")
    else:
        # Pixels need not leave the task that decodes them.
        found = found.where("width >= 0").withColumnRenamed("file_name", "digest")
    kept = [f for f in store.schema.fields if f.name not in ("digest", "batch_id")]
    store.put(spark, found.select("digest", *(f.name for f in kept), F.lit(batch).cast("long").alias("batch_id")), batch)
    unreadable = missing.join(store.read(spark).select("digest"), "digest", "left_anti")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in kept]
    store.put(spark, unreadable.select("digest", *nothing, F.lit(batch + 1).cast("long").alias("batch_id")), batch + 1)
    fs.delete_dir(path)


def _look_up(images: DataFrame, store: VersionedTable) -> DataFrame:
    """``images`` with what the store has of their contents, except pixels; contents that it lacks are decoded first."""
    ship_package(images.sparkSession)
    digest = F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("digest")
    names = images.select(*(c for c in images.columns if c != "content"), digest)

    def measured(rows: DataFrame) -> DataFrame:
        return rows.join(store.read(images.sparkSession).select("digest", "height", "width", "batch_id"), "digest", "left").checkpoint()

    found = measured(names)
    missing = found.where("batch_id IS NULL").select("digest").distinct().checkpoint()
    if missing.isEmpty():
        return found
    _decode_into_store(images.select("content", digest), missing, store)
    return measured(found.drop("height", "width", "batch_id"))


def open_images(images: DataFrame) -> DataFrame:
    """``images`` with ``height`` and ``width`` (null where it does not decode) instead of ``content``.

    Each content is decoded once, whatever its name and however many jobs use it. The result is stored and small: join to it what
    belongs to an image, then add the pixels with ``with_pixels``.
    """
    return _look_up(images, pixel_store(images.sparkSession))


def with_pixels(opened: DataFrame) -> DataFrame:
    """Rows of ``open_images`` with ``data`` (row-major RGB) and ``error``; other columns stay."""
    spark = opened.sparkSession
    store = pixel_store(spark)
    counts = {r.batch_id: r["count"] for r in opened.groupBy("batch_id").count().collect()}
    parts = [p for p in store.parts(spark) if p.first in counts]
    # What is made of an image can be much larger than its stored pixels, so each task reads few of them.
    pixels = store.read(small_scans_session(spark), parts).select("digest", "data")
    # Names are small, pixels are not, whatever the size of their compressed files: move the names if their number allows.
    names = F.broadcast(opened) if sum(counts.values()) <= MAX_BROADCAST_NAMES else opened
    found = names.join(pixels if sum(counts.values()) <= MAX_BROADCAST_NAMES else pixels.hint("merge"), "digest")
    return found.withColumn("error", F.when(F.col("height").isNull(), F.lit(UNDECODABLE))).drop("digest", "batch_id")


def decode_images(images: DataFrame) -> DataFrame:
    """``canonical_name, height, width, data, error`` for each image row (``canonical_name, content``).

    Files that cannot be decoded, empty or truncated ones included, keep their
    name with null pixels and ``error = 'undecodable'``.
    """
    return with_pixels(open_images(images.select("canonical_name", "content"))).select("canonical_name", "height", "width", "data", "error")


def image_sizes(images: DataFrame) -> DataFrame:
    """``canonical_name, height, width, error`` as in ``decode_images``; pixels are decoded, to find damage, but not kept."""
    error = F.when(F.col("height").isNull(), F.lit(UNDECODABLE)).alias("error")
    return _look_up(images.select("canonical_name", "content"), size_store(images.sparkSession)).select("canonical_name", "height", "width", error)


def scan_image_files(spark, root: str, glob: str | None = None) -> DataFrame:
    """Image files of a folder as ``canonical_name, height, width, data, error``; undecodable files have no pixels."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    names = reader.load(root).select(F.element_at(F.split("path", "/"), -1).alias("file_name"))
    found = names.join(_load_images(spark, root, glob).hint("merge"), "file_name", "left")
    return _map_rows(found.withColumnRenamed("file_name", "canonical_name"), _to_rgb, _DECODED, _DECODED_COLUMNS)


# Padding and cropping ----------------------------------------------------------------------------------

_SQUARE = pa.schema([("canonical_name", pa.string()), ("side", pa.int32()), ("data", pa.binary())])


def pad_to_square(img: np.ndarray) -> np.ndarray:
    """Centre on a black square of side ``max(h, w)``; an odd spare pixel goes right or below."""
    h, w, _ = img.shape
    side = max(h, w)
    out = np.zeros((side, side, 3), dtype=np.uint8)
    top, left = (side - h) // 2, (side - w) // 2
    out[top : top + h, left : left + w] = img
    return out


def _pad(row: dict) -> dict:
    square = pad_to_square(_pixels(row))
    return {"canonical_name": row["canonical_name"], "side": square.shape[0], "data": square.tobytes()}


def pad_images(decoded: DataFrame) -> DataFrame:
    """``canonical_name, side, data``: each decodable image centred on a black square."""
    ok = decoded.where(F.col("error").isNull()).select("canonical_name", "height", "width", "data")
    return _map_rows(ok, _pad, _SQUARE, "canonical_name string, side int, data binary")


def crop_box(img: np.ndarray, x0: int, y0: int, x1: int, y1: int) -> np.ndarray:
    """Columns ``x0..x1-1`` and rows ``y0..y1-1``; positions outside the image are black."""
    h, w, _ = img.shape
    out = np.zeros((max(0, y1 - y0), max(0, x1 - x0), 3), dtype=np.uint8)
    sx0, sy0, sx1, sy1 = max(x0, 0), max(y0, 0), min(x1, w), min(y1, h)
    if sx1 > sx0 and sy1 > sy0:
        out[sy0 - y0 : sy1 - y0, sx0 - x0 : sx1 - x0] = img[sy0:sy1, sx0:sx1]
    return out


def _crop(row: dict) -> dict:
    side = row["side"]
    square = np.frombuffer(row["data"], dtype=np.uint8).reshape(side, side, 3)
    padded = pad_to_square(crop_box(square, row["x0"], row["y0"], row["x1"], row["y1"]))
    return {"canonical_name": row["canonical_name"], "side": padded.shape[0], "data": padded.tobytes()}


def crop_to_annotation(padded: DataFrame, boxes: DataFrame) -> DataFrame:
    """Crop each padded image to its pixel box (joined by stem), then pad the crop to a square.

    Images without a box are left out; a box without width and height gives an image without pixels.
    """
    corners = boxes.select("stem", "x0", "y0", "x1", "y1")
    # Boxes go to the pixels, which stay where they are.
    joined = padded.withColumn("stem", F.substring_index("canonical_name", ".", 1)).join(
        small_side(corners, corners.count(), row_bytes=100), "stem", "inner"
    )
    return _map_rows(
        joined.select("canonical_name", "side", "data", "x0", "y0", "x1", "y1"),
        _crop,
        _SQUARE,
        "canonical_name string, side int, data binary",
    )


def crop_images(images: DataFrame, key: str) -> DataFrame:
    """``key, height, width, data`` of each image (with pixels) cut to its own box ``x0, y0, x1, y1``, black outside the image."""
    schema = pa.schema([(key, pa.int64()), ("height", pa.int32()), ("width", pa.int32()), ("data", pa.binary())])

    def run(row: dict) -> dict:
        cut = crop_box(_pixels(row), row["x0"], row["y0"], row["x1"], row["y1"])
        return {key: row[key], "height": cut.shape[0], "width": cut.shape[1], "data": cut.tobytes()}

    boxed = images.select(key, "height", "width", "data", "x0", "y0", "x1", "y1")
    return _map_rows(boxed, run, schema, f"{key} long, height int, width int, data binary")


def crop_to_detection(images: DataFrame, boxes: DataFrame, key: str = "report_id") -> DataFrame:
    """Crop each image to its detection box rounded to whole pixels; the original is kept too.

    ``images``: ``key, height, width, data``; ``boxes``: ``key, xmin, ymin, xmax, ymax``.
    Returns ``key, height, width, data`` (original) and ``crop_height, crop_width, crop``.
    """
    corners = boxes.select(key, "xmin", "ymin", "xmax", "ymax")
    # Boxes go to the pixels, which stay where they are.
    joined = images.join(small_side(corners, corners.count(), row_bytes=64), key, "inner")
    schema = pa.schema(
        [
            (key, pa.int64()),
            ("height", pa.int32()),
            ("width", pa.int32()),
            ("data", pa.binary()),
            ("crop_height", pa.int32()),
            ("crop_width", pa.int32()),
            ("crop", pa.binary()),
        ]
    )

    def run(row: dict) -> dict:
        img = _pixels(row)
        x0, y0 = int(round(row["xmin"])), int(round(row["ymin"]))
        x1, y1 = int(round(row["xmax"])), int(round(row["ymax"]))
        cut = crop_box(img, x0, y0, x1, y1)
        return {
            key: row[key],
            "height": row["height"],
            "width": row["width"],
            "data": row["data"],
            "crop_height": cut.shape[0],
            "crop_width": cut.shape[1],
            "crop": cut.tobytes(),
        }

    return _map_rows(
        joined.select(key, "height", "width", "data", "xmin", "ymin", "xmax", "ymax"),
        run,
        schema,
        f"{key} long, height int, width int, data binary, crop_height int, crop_width int, crop binary",
    )


# Resampling -----------------------------------------------------------------------------------------

@lru_cache(maxsize=256)
def _filter_weights(in_size: int, out_size: int, kernel: str) -> np.ndarray:
    """``out_size x in_size`` resampling matrix with support scaled when shrinking."""
    scale = in_size / out_size
    support_scale = max(scale, 1.0)
    if kernel == "lanczos":
        radius = 3.0

        def k(x):
            x = np.abs(x)
            return np.where(x < radius, np.sinc(x) * np.sinc(x / radius), 0.0)
    else:
        radius = 1.0

        def k(x):
            return np.maximum(0.0, 1.0 - np.abs(x))

    centres = (np.arange(out_size) + 0.5) * scale
    pos = np.arange(in_size) + 0.5
    w = k((pos[None, :] - centres[:, None]) / support_scale)
    total = w.sum(axis=1, keepdims=True)
    total[total == 0] = 1.0
    return w / total


def resample(img: np.ndarray, out_h: int, out_w: int, kernel: str = "lanczos") -> np.ndarray:
    """Separable resize of an ``h x w x 3`` image; values clipped and rounded to uint8."""
    h, w, _ = img.shape
    rows = _filter_weights(h, out_h, kernel)
    cols = _filter_weights(w, out_w, kernel)
    x = np.tensordot(rows, img.astype(np.float64), axes=(1, 0))
    x = np.tensordot(x, cols, axes=(1, 1))
    np.clip(np.rint(x, out=x), 0, 255, out=x)
    return np.ascontiguousarray(x.astype(np.uint8).transpose(0, 2, 1))


def resize_images(squares: DataFrame, size: int = 224, kernel: str = "lanczos") -> DataFrame:
    """Stretch each square image (``canonical_name, side, data``) to ``size x size``."""

    def run(row: dict) -> dict:
        side = row["side"]
        img = np.frombuffer(row["data"], dtype=np.uint8).reshape(side, side, 3)
        out = resample(img, size, size, kernel)
        return {"canonical_name": row["canonical_name"], "side": size, "data": out.tobytes()}

    return _map_rows(squares.select("canonical_name", "side", "data"), run, _SQUARE, "canonical_name string, side int, data binary")


def stretch_images(decoded: DataFrame, size: int = 224, kernel: str = "bilinear") -> DataFrame:
    """Stretch each decodable image (``canonical_name, height, width, data, error``) to ``size x size``, whatever its shape."""

    def run(row: dict) -> dict:
        return {"canonical_name": row["canonical_name"], "side": size, "data": resample(_pixels(row), size, size, kernel).tobytes()}

    ok = decoded.where(F.col("error").isNull()).select("canonical_name", "height", "width", "data")
    return _map_rows(ok, run, _SQUARE, "canonical_name string, side int, data binary")


def square_variants(decoded: DataFrame, size: int | None = None, kernel: str = "lanczos") -> DataFrame:
    """Both variants of each image in one pass: ``images``, the padded square, and ``cropped``, the padded crop to its box.

    ``decoded`` holds ``height, width, data``, the pixel box ``x0, y0, x1, y1`` on the padded square (null: no crop) and any other
    columns, which both rows keep. Adds ``variant, side, data``. With ``size``, squares are stretched to it and empty
    crops are left out. Images that did not decode give no rows.
    """
    ship_package(decoded.sparkSession)
    box, pixels = ("x0", "y0", "x1", "y1"), ("height", "width", "data", "error", "side", "variant")
    kept = [f for f in decoded.schema.fields if f.name not in (*box, *pixels)]

    def squares(row: dict) -> Iterator[dict]:
        own = {f.name: row[f.name] for f in kept}
        padded = pad_to_square(_pixels(row))
        found = [("images", padded)]
        if row["x0"] is not None:
            found.append(("cropped", pad_to_square(crop_box(padded, *(row[c] for c in box)))))
        for variant, square in found:
            if size is not None:
                if not len(square):
                    continue
                square = resample(square, size, size, kernel)
            yield own | {"variant": variant, "side": len(square), "data": square.tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [batch.schema.field(f.name) for f in kept]
            schema = pa.schema([*fields, ("variant", pa.string()), ("side", pa.int32()), ("data", pa.binary())])
            yield from _emit((out for row in _rows([batch]) for out in squares(row)), schema)

    schema = T.StructType([*kept, T.StructField("variant", T.StringType()), T.StructField("side", T.IntegerType()), T.StructField("data", T.BinaryType())])
    return decoded.where("data IS NOT NULL").select(*(f.name for f in kept), "height", "width", "data", *box).mapInArrow(run, schema)


def letterbox_images(decoded: DataFrame, size: int = 224, kernel: str = "bilinear") -> DataFrame:
    """Resize to fit ``size x size`` keeping the aspect ratio, then centre-pad with black."""

    def run(row: dict) -> dict:
        img = _pixels(row)
        h, w, _ = img.shape
        scale = min(size / h, size / w)
        nh, nw = max(1, min(size, int(math.floor(h * scale + 0.5)))), max(1, min(size, int(math.floor(w * scale + 0.5))))
        small = resample(img, nh, nw, kernel)
        out = np.zeros((size, size, 3), dtype=np.uint8)
        top, left = (size - nh) // 2, (size - nw) // 2
        out[top : top + nh, left : left + nw] = small
        return {"canonical_name": row["canonical_name"], "side": size, "data": out.tobytes()}

    ok = decoded.where(F.col("error").isNull()).select("canonical_name", "height", "width", "data")
    return _map_rows(ok, run, _SQUARE, "canonical_name string, side int, data binary")


# Scaling and layout --------------------------------------------------------------------------------------

SCALES = {"unit": (255.0, 0.0), "signed": (127.5, -1.0)}


def _float_lists(flat: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(flat) + 1, dtype=np.int32)
    offsets[1:] = np.cumsum([a.size for a in flat])
    values = np.concatenate(flat).astype(np.float32) if flat else np.zeros(0, dtype=np.float32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.float32()))


def scale_pixels(decoded: DataFrame, mode: str = "unit") -> DataFrame:
    """``canonical_name, height, width, pixels``: each byte as ``x / 255`` (unit) or ``x / 127.5 - 1`` (signed)."""
    if mode not in SCALES:
        raise ValueError(f"mode must be one of {sorted(SCALES)}")
    divisor, offset = SCALES[mode]

    def run(batches):
        for batch in (piece for whole in batches for piece in pieces(whole, growth=4)):
            names = batch.column("canonical_name")
            data = batch.column("data").to_pylist()
            # Computed in double and rounded once to float32.
            flat = [(np.frombuffer(d, dtype=np.uint8) / divisor + offset).astype(np.float32) for d in data]
            yield pa.RecordBatch.from_arrays(
                [names, batch.column("height"), batch.column("width"), _float_lists(flat)],
                names=["canonical_name", "height", "width", "pixels"],
            )

    ship_package(decoded.sparkSession)
    ok = decoded.where(F.col("error").isNull()).select(
        "canonical_name", F.col("height").cast("int"), F.col("width").cast("int"), "data"
    )
    return ok.mapInArrow(run, "canonical_name string, height int, width int, pixels array<float>")


def to_chw_tensors(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Channel-first float tensors ``x / 255`` with ``shape = [3, h, w]``; rows whose byte length is wrong are quarantined."""
    ship_package(decoded.sparkSession)
    ok = decoded.where(F.col("error").isNull())
    good_len = F.length("data") == F.col("height") * F.col("width") * 3
    bad = ok.where(~good_len).select("canonical_name", F.lit("wrong_length").alias("reason"))

    def run(batches):
        for batch in (piece for whole in batches for piece in pieces(whole, growth=4)):
            rows = batch.to_pylist()
            flat = [
                (np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], 3).transpose(2, 0, 1).reshape(-1) / 255.0)
                .astype(np.float32)
                for r in rows
            ]
            shapes = pa.array([[3, r["height"], r["width"]] for r in rows], type=pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("canonical_name"), shapes, _float_lists(flat)], names=["canonical_name", "shape", "tensor"]
            )

    good = ok.where(good_len).select("canonical_name", "height", "width", "data").mapInArrow(
        run, "canonical_name string, shape array<int>, tensor array<float>"
    )
    return good, bad


def pool_features(decoded: DataFrame) -> DataFrame:
    """Global average pooling: ``[mean R, mean G, mean B]`` of ``x / 255`` over all pixels."""
    schema = pa.schema([("canonical_name", pa.string()), ("features", pa.list_(pa.float64()))])

    def run(row: dict) -> dict:
        img = _pixels(row).astype(np.float64) / 255.0
        return {"canonical_name": row["canonical_name"], "features": img.reshape(-1, 3).mean(axis=0).tolist()}

    ok = decoded.where(F.col("error").isNull()).select("canonical_name", "height", "width", "data")
    return _map_rows(ok, run, schema, "canonical_name string, features array<double>")


# Augmentation ------------------------------------------------------------------------------------------

def augment_images(
    decoded: DataFrame, seed: int = 215, rotation: float = 0.1, zoom: float = 0.3, epoch: int = 0
) -> DataFrame:
    """Random horizontal flip, rotation up to ``rotation`` of a turn and zoom up to ``zoom``, per image.

    Parameters come from a hash of the seed, epoch and image name, so a rerun
    gives the same images. Sampling is nearest-neighbour; uncovered pixels are black.
    """

    def unit(salt: str):
        h = F.xxhash64(F.lit(seed), F.lit(epoch), F.lit(salt), F.col("canonical_name"))
        return F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))

    params = decoded.where(F.col("error").isNull()).select(
        "canonical_name",
        "height",
        "width",
        "data",
        (unit("flip") < 0.5).alias("flip"),
        ((unit("rotate") * 2 - 1) * F.lit(rotation * 2 * math.pi)).alias("angle"),
        (F.lit(1.0) + (unit("zoom") * 2 - 1) * F.lit(zoom)).alias("scale"),
    )
    schema = pa.schema(
        [("canonical_name", pa.string()), ("height", pa.int32()), ("width", pa.int32()), ("data", pa.binary()),
         ("flip", pa.bool_()), ("angle", pa.float64()), ("scale", pa.float64())]
    )

    def run(row: dict) -> dict:
        img = _pixels(row)
        if row["flip"]:
            img = img[:, ::-1]
        h, w, _ = img.shape
        cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
        yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
        cos, sin, s = math.cos(row["angle"]), math.sin(row["angle"]), row["scale"]
        src_x = (cos * (xx - cx) + sin * (yy - cy)) / s + cx
        src_y = (-sin * (xx - cx) + cos * (yy - cy)) / s + cy
        ix, iy = np.rint(src_x).astype(int), np.rint(src_y).astype(int)
        inside = (ix >= 0) & (ix < w) & (iy >= 0) & (iy < h)
        out = np.zeros_like(img)
        out[inside] = img[iy[inside], ix[inside]]
        return {**row, "data": out.tobytes()}

    return _map_rows(
        params,
        run,
        schema,
        "canonical_name string, height int, width int, data binary, flip boolean, angle double, scale double",
    )
