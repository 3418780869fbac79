"""Quality, language, licence and personal-data operators on made-up texts and held-out documents."""

from __future__ import annotations

import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snoutline.llm import language_id, licenses, pii, quality_classifier, quality_rules
from snoutline.llm.common import read

SPACE = re.compile("[^\x20\x09-\x0d]+")


def counted(text):
    text = text or ""
    words = SPACE.findall(text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_quality_metrics_equal_a_plain_count(spark, tables, part):
    docs = read(spark, f"{tables}/{part}", "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in quality_rules.judge(docs).collect():
        expected = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_quality_limits_adapt_to_the_source(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    code = " ".join(f"$var{i} <b> |" for i in range(60))
    rows = [(i, f"{prose} {i}", "en", "news") for i in range(150)] + [(1000 + i, f"{code} {i}", "en", "code") for i in range(150)]
    rows += [(2000, code, "en", "news"), (2001, None, None, None), (2002, "x " * 9000, "en", "news")]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[r[0]] for r in rows[:300])
    assert not any(kept[i] for i in (2000, 2001, 2002))


def test_limits_move_gradually_from_language_to_source(spark):
    rows = [("en", f"of-{n}", 0.1 + 0.001 * (i % 10)) for n in (1, 99, 101, 5000) for i in range(n)] + [("en", "rest", 0.5)] * 20_000
    values = spark.createDataFrame(rows, "lang string, source string, value double")
    found = quality_rules.limits(values.select("lang", "source", *[F.col("value").alias(m) for m in quality_rules.METRICS])).collect()
    middle = {r.of_source: (r.min_word_length + r.max_word_length) / 2 for r in found}
    assert middle["rest"] == pytest.approx(0.5) and middle["of-1"] > 0.45 and middle["of-5000"] < 0.12
    assert middle["of-99"] == pytest.approx(middle["of-101"], rel=0.02)


def test_classifier_on_held_out_labels(spark, tables):
    docs, labels = (read(spark, f"{tables}/sf0.1", n) for n in ("documents", "labels"))
    weights = quality_classifier.fit(docs, labels.where("doc_id % 4 <> 0"))
    held = labels.where("doc_id % 4 = 0")
    found = quality_classifier.classify(docs.select("doc_id", "text"), weights).join(held, "doc_id").collect()
    good = [r.accepted for r in found if r.quality == 1 and r.toxic == 0]
    assert sum(good) >= 0.98 * len(good)
    assert not any(r.accepted for r in found if r.quality == 0 and r.toxic == 0)
    toxic = [r.accepted for r in found if r.toxic == 1]
    assert sum(toxic) <= 0.2 * len(toxic)


def test_classifier_learns_from_the_last_of_many_labelled_documents(spark):
    # Made-up texts: "grumbleworth" stands for an insult that no word list has. Only documents that come late in the sample hold it.
    place = F.row_number().over(Window.orderBy(F.xxhash64("doc_id")))
    rows = spark.range(12_000).withColumnRenamed("id", "doc_id").withColumn("toxic", ((place > 8_000) & (place % 4 == 0)).cast("int"))
    docs = rows.select("doc_id", F.concat(F.lit("notes of day "), "doc_id", F.when(F.col("toxic") == 1, " grumbleworth").otherwise(" so far")).alias("text"))
    weights = quality_classifier.fit(docs, rows.select("doc_id", F.lit(1).alias("quality"), "toxic"))
    new = spark.createDataFrame([("notes of today grumbleworth",), ("notes of today so far",)], "text string")
    assert [r.accepted for r in quality_classifier.classify(new, weights).collect()] == [False, True]


def test_long_tables_that_mention_a_licence():
    """Made-up rows without sentence ends; the time for each row must not grow with the table."""
    notice = "Released under the MIT License"
    table = "\n".join(f"this row {i} | this licence column | {i * 7}" for i in range(120_000))
    began = time.monotonic()
    assert [x["licence"] for x in licenses.recognise(f"{table}\n{notice}")] == ["MIT"]
    assert time.monotonic() - began < 30


def test_pieces_of_a_long_text_add_up():
    parts = ["WORTE und Wörter zählen, ", "#+ ", "日本語", "the clown is is here "]
    for part in parts:
        text = part * (3_000_000 // len(part.encode()))
        pieces = quality_classifier._pieces(pa.array([text]))
        assert len(pieces) > 4 and "".join(p[0].as_py() for p in pieces) == text
        few = part * 50
        assert (quality_classifier._votes(pa.array([text])) == quality_classifier._votes(pa.array([few]))).all()
        slots = [set(quality_classifier._features(pa.array([t]))[0].tolist()) for t in (text, few)]
        assert slots[0] == slots[1] or part == "日本語"


def test_classifier_without_labels_and_on_odd_rows(spark):
    clean = [(i, f"this is the {i}th report of a quiet day and that was all of it", None) for i in range(200)]
    rude = [(300 + i, f"this is the {i}th time that stupid loser of a neighbour wrote", None) for i in range(30)]
    odd = [(400, None, "x"), (401, "", "x"), (None, "the end of the story is that all was well", "x")]
    docs = spark.createDataFrame(clean + rude + odd, "doc_id long, text string, toxic string")
    kept = quality_classifier.accepted(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in clean} | {None}
    assert quality_classifier.accepted(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, tables):
    truth = {r.doc_id: r.lang for r in read(spark, f"{tables}/sf0.1", "documents").select("doc_id", "lang").collect()}
    found = [r for r in language_id.identify_job(spark, f"{tables}/sf0.1").collect() if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.99 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_unseen_words_and_texts_without_letters(spark):
    rows = [("the cat was thinking about the thing", "en"), ("der hund und die katze schlafen nicht", "de")] * 5
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = [("thinker",), ("katzenhund",), ("123 !",), (None,), ("",), ("the cat " * 200_000,)]
    found = language_id.identify(spark.createDataFrame(texts, "text string"), model).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und", "en"]
    empty = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert language_id.predict(empty, ["text", None])[0] == ["und", "und"]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal
in the Software without restriction, including the rights to use it. The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, express or implied, at all."""


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"Intro.\n\n{MIT} Other text.", ["MIT"]),
        ("A tale.\nLicensed under the Apache License, Version 2.0. More. All rights reserved.", ["Apache-2.0", "all-rights-reserved"]),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("You may not use this file except in compliance with the License.", ["unknown"]),
        ("He had a licence to fish.", []),
        ("// SPDX-License-Identifier: Apache-2.0\n#include <a.h>", ["Apache-2.0"]),
        ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", ["GPL-3"]),
        ("It is made available under the Eclipse Public License, version 2.0.", ["EPL-2.0"]),
        ("This project is MIT licensed.", ["MIT"]),
        ("BSD 3-Clause License\n\nCopyright 2020", ["BSD-3-Clause"]),
        ("", []),
        (None, []),
    ],
)
def test_licences(text, expected):
    assert [x["licence"] for x in licenses.recognise(text)] == expected


def gnu_notice(kind, what, version, stop):
    return f"""This {what} is free software{stop[0]} you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation{stop[1]} either version {version} of the License, or
(at your option) any later version.

This {what} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {kind}General Public License for more details."""


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""

NOTICES = {
    "GPL-2": gnu_notice("", "program", "2", ";;"),
    "GPL-3": gnu_notice("", "program", "3", ":,"),
    "LGPL-2": gnu_notice("Library ", "library", "2", ";;"),
    "LGPL-2.1": gnu_notice("Lesser ", "library", "2.1", ";;"),
    "AGPL-3": gnu_notice("Affero ", "program", "3", ":,"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS.""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": f"""{BSD}

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
}


@pytest.mark.parametrize("sign", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("licence", NOTICES)
def test_standard_notices_as_text_and_as_comments(licence, sign):
    text = "\n".join((sign + line).rstrip() for line in NOTICES[licence].split("\n"))
    found = licenses.recognise(f"{sign}Copyright 2020 Some Body\n{sign.rstrip()}\n{text}\n\nimport os\n")
    assert [x["licence"] for x in found] == [licence]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and pii.luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                out.append((kind, *m.span()))
    return pii.in_order(out)


def test_rules_equal_the_plain_patterns(spark, tables):
    # Made-up addresses and numbers, and random strings of the characters that matter.
    import random

    rng = random.Random(5)
    texts = ["".join(rng.choice("+11234567890..--  ()@@ab_%\n") for _ in range(rng.randrange(60))) for _ in range(20_000)]
    texts += [r.text or "" for r in read(spark, f"{tables}/odd", "documents").collect()]
    assert all(pii.rule_spans(t) == plain_spans(t) for t in texts)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_model_adds_other_spellings_and_keeps_rule_spans(spark, tables):
    weights = pii.fit(read(spark, f"{tables}/sf0.1", "documents"))
    for text, spans in [
        ("call (017) 555-7713 now", [("phone", 5, 19)]),
        ("mail joe.doe [at] example [dot] com please", [("email", 5, 35)]),
        ("me@example.org or +1 (017) 555-7713", [("email", 0, 14), ("phone", 18, 35)]),
        ("in 1999-2004, on 2024-05-17 for 1,250,300.00 or 3.14159265", []),
        ("number 4111111111111112 is no card", []),
        (None, []),
    ]:
        assert pii.find_spans(text, weights)[1] == spans, text


def test_personal_data_of_odd_rows(spark, tables):
    found = pii.find_personal_data_job(spark, f"{tables}/odd")
    assert found.count() == read(spark, f"{tables}/odd", "documents").count()
    assert found.where(F.col("spans").isNull()).count() == 0
