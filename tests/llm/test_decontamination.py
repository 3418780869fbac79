"""Contamination against a brute-force search for every window of every item."""

from __future__ import annotations

import re

import pytest

from snoutline.llm.common import read
from snoutline.llm.decontamination import contamination, contamination_job, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=13):
    windows = {}
    for item, text in items:
        own = words(text)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(str(item))
    sizes = {len(x) for x in windows}
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if ids := windows.get(tuple(own[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= ids
        out[doc] = (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    return out


def found(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(docs, items).collect()}


LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"


def test_made_up_cases(spark):
    items = [(1, LONG), (10, LONG.upper() + "!"), (2, "Été à Paris"), (3, None), (4, " ... "), (5, "a b c d e"), (6, "x " * 14)]
    docs = [
        (1, "start " + LONG + " end"),
        (2, " ".join(LONG.split()[:12])),
        (3, " ".join(LONG.split()[2:15]) + " " + "filler " * 500),
        (4, "un été à paris, été à Paris"),
        (5, None),
        (6, ""),
        (7, "a b c d e f a b c d"),
        (8, "x " * 40),
        (9, "long " * 300_000 + LONG),
    ]
    assert found(spark, docs, items) == brute_force(docs, items)


def test_empty_tables(spark):
    assert found(spark, [], [(1, LONG)]) == {}
    assert found(spark, [(1, LONG)], []) == {1: (16, 0, [], False)}


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_all_documents_of_a_folder(spark, tables, part):
    docs, items = (read(spark, f"{tables}/{part}", n).collect() for n in ("documents", "benchmark"))
    expected = brute_force([(d.doc_id, d.text) for d in docs], [(i.item_id, i.text) for i in items])
    got = contamination_job(spark, f"{tables}/{part}").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got} == {
        k: (n, hit, len(ids), bad) for k, (n, hit, ids, bad) in expected.items()
    }


def test_dropping_keeps_other_columns_and_repeated_rows(spark):
    rows = [(1, "clean words only", "x"), (1, LONG, "y"), (None, LONG, None), (None, None, "z"), (2, "clean", "x"), (2, "clean", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    kept = drop_contaminated(docs, spark.createDataFrame([(1, LONG)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)
