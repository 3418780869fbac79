"""Answers to senders, groups of reports, checks of their photos, and the catalog from raw CSV files."""

from __future__ import annotations

import base64
import json
import os
from snoutline.operators.images import decode_images, pixel_store, size_store
from snoutline.operators.photo_checks import check_report_photos
from snoutline.sources.exports import parse_export_files
from snoutline.sources.tables import read_table
from tests.test_images import encode_png, pattern

MATCHES = "query_report_id long, rank int, match_report_id long, similarity double, name string, email string, phone string, image_path string"


def test_photo_checks_name_the_first_problem(spark):
    good = encode_png(pattern(1, 4, 6, 3), 2)
    photos = [("ok", good), ("turned", good), ("cut", good[:-6]), ("empty", b""), ("bitmap", b"BM" + bytes(60)), ("stray", good), ("stray-cut", good[:40])]
    reports = [(1, "ok", 6, 4), (1, "ok", 6, 4), (2, "turned", 4, 6), (3, "cut", 6, 4), (4, "empty", 6, 4), (5, "none", 6, 4), (6, "bitmap", 6, 4)]
    got = check_report_photos(
        spark.createDataFrame(reports, "report_id long, image_path string, image_width int, image_height int"),
        spark.createDataFrame(photos, "path string, content binary"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("turned", 2, "wrong_size", 6, 4),
        ("cut", 3, "undecodable", None, None),
        ("empty", 4, "undecodable", None, None),
        ("none", 5, "missing", None, None),
        ("bitmap", 6, "undecodable", None, None),
        ("stray", None, "orphan", 6, 4),
        ("stray-cut", None, "orphan", None, None),
    }


def test_photo_checks_measure_photos_without_keeping_pixels(spark):
    photo = bytearray(encode_png(pattern(91, 6, 11, 3), 2))
    photos = spark.createDataFrame([("a.png", photo), ("b.png", photo)], "path string, content binary")
    reports = spark.createDataFrame([(1, "a.png", 11, 6), (2, "b.png", 6, 11)], "report_id long, image_path string, image_width int, image_height int")
    kept, measured = pixel_store(spark).parts(spark), len(size_store(spark).parts(spark))
    for _ in range(2):
        found = check_report_photos(reports, photos).collect()
        assert [tuple(r) for r in found] == [("b.png", 2, "wrong_size", 11, 6)]
        assert pixel_store(spark).parts(spark) == kept
    assert sum(p.rows for p in size_store(spark).parts(spark)[measured:]) == 1


def test_jpeg_photos_decode_and_cut_ones_do_not(spark, tables):
    photos = read_table(spark, os.path.join(tables, "sf0.01"), "report_photos").where("hex(content) LIKE 'FFD8FF%FFD9' AND length > 2000")
    path, _, content = photos.orderBy("length").first()
    rows = [(path, bytes(content)), ("cut.jpg", bytes(content[:-500]))]
    got = {r.canonical_name: r for r in decode_images(spark.createDataFrame(rows, "canonical_name string, content binary")).collect()}
    assert got["cut.jpg"].error == "undecodable"
    assert got[path].error is None and len(got[path].data) == got[path].height * got[path].width * 3


def test_csv_files_are_read_by_their_own_headers(spark):
    # Made-up exports: a byte-order mark, columns in another order, quotes, line breaks and bad records.
    subjects = (
        "\ufeffAnimalName,Note,AnimalInternal-ID,AnimalCurrentWeightPounds\r\n"
        '" Bo, ""the dog""\r\nsecond line ",x,7,12.5\r\n,x,8,unknown\r\nCy,x,9\r\nDi,x,1e3,4\r\nEd,x,99999999999999999999,4\r\nFi,x,10,1e999\r\n'
    )
    files = [("exports/animals/a.csv", subjects.encode()), ("exports/photos/p.csv", b"PhotoUrl,AnimalInternal-ID\nu,7\n,8"), ("exports/photos/empty.csv", b""), ("other.csv", b"a\n1")]
    rows = parse_export_files(spark.createDataFrame(files, "path string, content binary")).collect()
    got = {(r.path[8:15], r.record): (r.reason, r.internal_id, r.name, r.weight_pounds, r.url) for r in rows}
    assert got == {
        ("animals", 1): (None, 7, ' Bo, "the dog"\r\nsecond line ', 12.5, None),
        ("animals", 2): (None, 8, None, None, None),
        ("animals", 3): ("field_count", 9, "Cy", None, None),
        ("animals", 4): ("bad_internal_id", None, "Di", 4.0, None),
        ("animals", 5): ("bad_internal_id", None, "Ed", 4.0, None),
        ("animals", 6): (None, 10, "Fi", None, None),
        ("photos/", 1): (None, 7, None, None, "u"),
        ("photos/", 2): (None, 8, None, None, None),
    }
