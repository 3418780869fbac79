"""Near-duplicate classes and repeated passages against brute force."""

from __future__ import annotations

import random

from snoutline.llm.common import read
from snoutline.llm.line_dedup import drop_repeated_lines, repeated_lines
from snoutline.llm.ngram_join import near_duplicates, one_per_class, runs_needed
from snoutline.operators.components import connected_components


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def exact_classes(docs):
    sets = {d: shingle_set(t) for d, t in docs}
    root, links, ids = {d: d for d in sets}, dict.fromkeys(sets, 0), sorted(sets)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(ids):
        for b in ids[:i]:
            common = len(sets[a] & sets[b])
            if common and 5 * common >= 4 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (find(d), links[d]) for d in ids}


def made_up_corpus():
    """Invented words: groups of copies and near copies, one of them large, among unrelated texts."""
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = []
    for size in (2, 3, 60):
        base = fresh(300)
        for _ in range(size):
            changed = list(base)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(300)] = "changed"
            texts.append(" ".join(changed))
    texts += [" ".join(fresh(rng.randrange(1, 80))) for _ in range(60)] + ["same short text"] * 5 + [None, "", " \n "]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicates_equal_an_all_pairs_search(spark):
    docs = made_up_corpus()
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    expected = exact_classes(docs)
    assert {r.doc_id: r.class_id for r in found} == {d: c for d, (c, _) in expected.items()}
    missed = sum(n for _, n in expected.values()) - sum(r.n_links for r in found)
    assert 0 <= missed <= 0.01 * sum(n for _, n in expected.values())


def test_one_document_of_each_class_stays_with_its_columns(spark):
    rows = [(5, "a b c d e f", "x"), (2, "a b c d e f", "y"), (None, "a b c d e f", None), (7, None, "z"), (8, None, "z"), (9, "g", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    assert sorted(map(tuple, one_per_class(docs).collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)
    assert one_per_class(docs.limit(0)).count() == 0


def test_more_recall_needs_more_runs():
    assert runs_needed(0.5) < runs_needed(0.9) < runs_needed(0.999)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 90)] + [(3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 90)}


def test_repeated_passages_go_and_everything_else_stays(spark):
    long = " ".join(f"p{i}" for i in range(55))
    verse = [f"line {i} of a verse that people quote often" for i in range(8)]
    rows = [
        (1, f"{long}\nfirst ending", "a"),
        (2, f"other start\n  {long}\nsecond ending", "b"),
        (3, "\n".join(["intro", *verse, "outro"]), "c"),
        (4, "\n".join(["another intro", *verse[:4], "", *verse[4:], "more"]), "d"),
        (5, "short line\nshort line\nfirst ending", "e"),
        (6, f"{long}\n{long}", "f"),
        (7, None, "g"),
        (8, "", "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed string")
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(docs).collect()}
    assert found == {
        1: (rows[0][1], 0),
        2: ("other start\nsecond ending", 1),
        3: (rows[2][1], 0),
        4: ("another intro\n\nmore", 8),
        5: (rows[4][1], 0),
        6: ("", 2),
        7: (None, 0),
        8: ("", 0),
    }
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_passage_goes_where_an_earlier_text_holds_only_its_header(spark):
    header, notice = " ".join(f"h{i}" for i in range(30)), " ".join(f"n{i}" for i in range(20))
    rows = [(1, f"{header}\nfirst"), (2, f"{header}\n{notice}\nsecond"), (3, f"third\n{header}\n{notice}\nend")]
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: (f"{notice}\nsecond", 1), 3: ("third\nend", 2)}


def runs_seen_before(texts, least):
    """Text and line of all lines in runs of ``least`` words or more that start further up in the corpus as well."""
    seen, found = set(), set()
    for t, lines in enumerate(texts):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if sum(len(x.split()) for x in run) >= least:
                    if run in seen:
                        found |= {(t, k) for k in range(i, j)}
                    seen.add(run)
    return found


def test_repeated_runs_equal_a_plain_search(spark):
    rng = random.Random(5)
    stock = [" ".join(f"s{i}x{j}" for j in range(rng.randrange(1, 30))) for i in range(40)]
    texts = []
    for t in range(150):
        lines = [f"only {t} {i}" for i in range(rng.randrange(4))]
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(stock))
            lines[rng.randrange(len(lines) + 1) : 0] = stock[at : at + rng.randrange(1, 9)]
        texts.append(lines)
    found = repeated_lines(spark.createDataFrame([(t, "\n".join(x)) for t, x in enumerate(texts)], "doc_id long, text string"))
    gone = {(r["rank"], line) for r in found.collect() for line in r.gone}
    assert runs_seen_before(texts, 50) <= gone <= runs_seen_before(texts, 25)


def test_no_long_line_is_left_twice(spark, tables):
    for part in ("sf0.01", "odd"):
        kept = drop_repeated_lines(read(spark, f"{tables}/{part}", "documents")).select("text").collect()
        lines = [x.strip() for r in kept if r.text for x in r.text.split("\n") if len(x.split()) >= 50]
        assert len(lines) == len(set(lines))
