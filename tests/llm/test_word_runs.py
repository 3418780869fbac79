"""Runs of repeated words against a brute-force search."""

from __future__ import annotations

import random

import numpy as np

from snoutline.llm.word_runs import find_runs, run_report, word_runs


def all_runs(words, min_words=12):
    """Every stretch with a period that no neighbour continues, by its smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j - i + q >= min_words:
                found.setdefault((i, j - i + q), q)
            i = max(i + 1, j + 1) if j > i else i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_brute_force_search():
    rng = random.Random(1)
    for trial in range(1500):
        words = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            block = words[: rng.randrange(1, 20)]
            words += block * rng.randrange(5) + block[: rng.randrange(20)]
        least = rng.choice((2, 5, 12))
        assert find_runs(np.array(words, np.uint64), least) == all_runs(words, least), (trial, words)


def test_texts_without_regular_order():
    """Thue-Morse words never repeat a passage three times; Fibonacci words are full of runs."""
    thue, fibonacci = [0], ([0], [0, 1])
    while len(thue) < 1024:
        thue += [1 - x for x in thue]
    while len(fibonacci[1]) < 900:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    for words in (thue, fibonacci[1]):
        runs = find_runs(np.array(words, np.uint64))
        assert runs == all_runs(words) and runs


def test_collapsed_texts_and_odd_rows(spark):
    chant = "start " + "we want more tea " * 9 + "we want end"
    texts = [chant, None, "", " \n\t ", "one", "x y " * 12, "a b " * 6, "a b " * 5 + "a", chant, "é\x00 " * 40000]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)] + [(None, chant, "r")], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in word_runs(docs).collect()}
    assert len(rows) == len(texts) + 1
    assert rows[0].collapsed == "start we want more tea end" and [tuple(r) for r in rows[0].runs] == [(1, 38, 4)]
    assert rows[None].collapsed == rows[8].collapsed == rows[0].collapsed
    assert all(rows[i].runs == [] and rows[i].collapsed == "" for i in (1, 2, 3))
    assert rows[5].collapsed == "x y" and rows[6].collapsed == "a b" and rows[7].runs == []
    assert [tuple(r) for r in rows[9].runs] == [(0, 40000, 1)]
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert (report[0].start, report[0].length, report[0].period, report[0].exponent_milli) == (1, 38, 4, 9500)
    assert report[4].n_runs == 0 and report[4].length is None and report[1].collapsed_sha256 == report[4].runs_sha256
    assert word_runs(docs.limit(0)).count() == run_report(docs.limit(0)).count() == 0
