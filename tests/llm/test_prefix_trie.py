"""The prefix trie against a dictionary of all prefixes, on chat turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from strainmap.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, owner int"


def plain_trie(rows, silent=()):
    turns = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        turns[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(turns):
        for depth in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(turns[c]) == len(node))
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                   len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def nodes(spark, rows, silent=None):
    extra = None if silent is None else spark.createDataFrame([(c,) for c in silent], "conv_id long")
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), extra).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


def talk(conv, *texts, start=0):
    return [(conv, start + i, "user" if i % 2 == 0 else None, text, "clash", 3) for i, text in enumerate(texts)]


def test_shared_openings_copies_and_nulls(spark):
    rows = (talk(5, "hi there", "hello", "a b c") + talk(3, "hi there", "hello", "x") + talk(9, "hi there", "hello", "a b c")
            + talk(12, "hi there") + talk(-4, "hi there", "hello") + talk(20, None, "") + talk(21, "", None)
            + [(30, None, "user", "hi there", "", 0), (30, 4, "", "hello", "", 0)] + talk(31, "of its own", "and more", "z"))
    assert nodes(spark, rows) == plain_trie(rows)
    assert nodes(spark, rows, [1, 5, 40, 1, None]) == plain_trie(rows, [1, 40])


def test_random_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 7)
    monkeypatch.setattr(trie, "LISTED", 5)
    chance = random.Random(4)
    rows = []
    for conv in range(60):
        rows += talk(conv, *(chance.choice(["a", "b c"]) for _ in range(chance.choice([1, 2, 3, 5, 40]))))
    for conv in range(60, 80):
        rows += talk(conv, *["same"] * 30)
    chance.shuffle(rows)
    assert nodes(spark, rows) == plain_trie(rows)


def test_empty_tables(spark):
    assert nodes(spark, []) == set()
    assert nodes(spark, [], [7, 2]) == plain_trie([], [7, 2])
    assert nodes(spark, [(None, 1, "user", "x", "", 0)]) == set()


def test_repeated_turns_have_a_fixed_order(spark):
    rows = [(1, 0, "user", t, "", 0) for t in ("b", "a", "a")] + [(2, 0, "user", t, "", 0) for t in ("a", "b", "a")]
    assert {(r[0], r[1], r[3]) for r in nodes(spark, rows)} == {(1, depth, 2) for depth in range(4)}


@pytest.mark.parametrize("cells", [1 << 16, 1 << 20])
def test_sketch_never_misses_a_shared_prefix(spark, cells):
    rows = spark.range(0, 40_000).selectExpr("xxhash64(id % 39900) AS key_x")
    sketch = trie.shared_cells(rows, cells)
    judged = rows.withColumn("shared", trie.may_be_shared(rows, "key_x", sketch)).groupBy("key_x").agg({"*": "count", "shared": "max"})
    assert judged.where("`count(1)` > 1 AND NOT `max(shared)`").count() == 0
    if cells > 1 << 16:
        assert judged.where("`count(1)` = 1 AND `max(shared)`").count() < 100
