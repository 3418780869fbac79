"""Hand-derived canonical names of pooled files, and name collisions."""

from __future__ import annotations

from snoutline.operators.pooling import pool_sources


def test_canonical_names_and_collisions(spark):
    paths = [
        "sd/Images/n001-Beagle/n001_42.jpg",
        "sd/Annotation/n001-Beagle/n001_42",
        "sd/Images/n002-Shih-Tzu/n002_7.jpeg",
        "sd/Images/n001-Beagle/n001_43.JPG",
        "ts/low-resolution/9-n003-Pug/n100.jpg",
        "ts/Low-Annotations/9-n003-Pug/n100.jpg.xml",
        "archives/n001-Beagle/n001_44.jpg",
        "sd/Images/n009-Toy-Pug/n009_5.jpg",
        "sd/Images/n010-pug/n010_5.jpg",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    kept, collisions = pool_sources(df)
    names = {r["path"]: (r["source"], r["kind"], r["canonical_name"]) for r in kept.collect()}
    assert names == {
        "sd/Images/n001-Beagle/n001_42.jpg": ("sd", "image", "beagle-sd-42.jpg"),
        "sd/Annotation/n001-Beagle/n001_42": ("sd", "annotation", "beagle-sd-42.json"),
        "sd/Images/n002-Shih-Tzu/n002_7.jpeg": ("sd", "image", "tzu-sd-7.jpg"),
        "ts/low-resolution/9-n003-Pug/n100.jpg": ("ts", "image", "pug-ts-n100.jpg"),
        "ts/Low-Annotations/9-n003-Pug/n100.jpg.xml": ("ts", "annotation", "pug-ts-n100.json"),
    }
    assert sorted(r["path"] for r in collisions.collect()) == ["sd/Images/n009-Toy-Pug/n009_5.jpg", "sd/Images/n010-pug/n010_5.jpg"]


def test_skip_existing_rerun_after_commit_is_empty(spark):
    from snoutline.operators.pooling import skip_existing

    todo = spark.createDataFrame([(f"x-sd-{i}.jpg", f"p{i}") for i in range(10)], "canonical_name string, path string")
    done = spark.createDataFrame([(f"x-sd-{i}.jpg",) for i in range(0, 10, 3)], "canonical_name string")
    first = skip_existing(todo, done)
    assert sorted(r["canonical_name"] for r in first.collect()) == sorted(f"x-sd-{i}.jpg" for i in range(10) if i % 3)
    committed = done.unionByName(first.select("canonical_name"))
    assert skip_existing(todo, committed).count() == 0
