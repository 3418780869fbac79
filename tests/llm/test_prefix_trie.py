"""The prefix tree of conversations against one built from all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from snoutline.llm.prefix_trie import conversations_of, prefix_trie


def all_prefixes(conversations):
    """Every node with its members, found by listing all prefixes of all conversations."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    parents = {p[:-1] for p in members if p}
    rows = []
    for p, own in members.items():
        parent = min(members[p[:-1]]) if p else None
        children, leaves = sum(len(q) == len(p) + 1 for q in below[p]), sum(q not in parents for q in below[p])
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()
        rows.append((min(own), len(p), parent, len(own), children, leaves, saved, digest))
    return sorted(rows, key=repr)


def made_up_chats(seed, n, spread):
    """Invented chats that branch off earlier ones at any turn; some are equal and some are empty."""
    rng = random.Random(seed)
    chats = [()]
    for _ in range(n - 1):
        base = rng.choice(chats)
        base = base[: rng.randrange(len(base) + 1)]
        chats.append(base + tuple((rng.choice(["user", "bot", ""]), "é😀x"[: rng.randrange(4)] * rng.randrange(spread)) for _ in range(rng.randrange(5))))
    ids = rng.sample(range(10**6), n)
    return dict(zip(ids, chats, strict=True))


@pytest.mark.parametrize("container", [1, 2, 7, 1000])
def test_trie_equals_all_prefixes(spark, container):
    chats = made_up_chats(container, 300, 3)
    # A long opening that many conversations share is passed over at once.
    opening = tuple(("user", f"turn {i}") for i in range(60))
    chats |= {-i: opening + (("bot", str(i % 9)),) * (i % 3) for i in range(1, 40)}
    df = spark.createDataFrame([(c, list(t)) for c, t in chats.items()] * 2, "conv_id long, turns array<struct<role string, text string>>")
    assert sorted((tuple(r) for r in prefix_trie(df, container).collect()), key=repr) == all_prefixes(chats)


def test_gathering_odd_turns(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "y"), (1, 2, "a", None), (1, 2, "b", "x"), (None, 1, "a", "z"), (2, 0, "", "y")]
    chats = conversations_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: tuple(tuple(t) for t in r.turns) for r in chats.collect()}
    assert found == {1: (("", "y"), ("a", ""), ("b", "x"), ("b", "x")), 2: (("", "y"),)}
    assert sorted((tuple(r) for r in prefix_trie(chats).collect()), key=repr) == all_prefixes(found)
    assert prefix_trie(chats.limit(0)).count() == 0


def test_popular_conversation_in_many_pieces(spark):
    df = spark.range(100_000).selectExpr("id AS conv_id", "array(named_struct('role', 'user', 'text', 'hello')) AS turns")
    found = {r.depth: r for r in prefix_trie(df).collect()}
    assert found[1].n_convs == 100_000 and found[0].saved_tokens == 99_999 * 5
    assert found[1].ends_sha256 == hashlib.sha256(",".join(map(str, range(100_000))).encode()).hexdigest()
