"""Periodic runs against a search of every period."""

import random

import numpy as np

from strainmap.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(12, 2 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_those_of_every_period():
    chance = random.Random(2)
    for _ in range(1500):
        words = [chance.randrange(chance.choice([1, 2, 4])) for _ in range(chance.randrange(60))]
        again = words[-chance.randint(1, 20):]
        words += again * chance.randrange(5) + again[:chance.randrange(8)] + words[:9]
        assert find_runs(np.array(words, np.int32)) == plain_runs(words)


def test_table_of_texts(spark):
    texts = [None, "", " \t\n", "one two", "go " * 12, "go " * 11, "a b\x1cc d " * 9 + "end", "x y z " * 4000 + "tail é",
             "p q r s t u v w p q r s t u v w z"]
    df = spark.createDataFrame([(i, t, 5, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs int, periodic string")
    rows = periodic_runs(df).collect()
    assert len(rows) == len(texts)
    for row in rows:
        # only ASCII white space separates words
        words = (row["text"] or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 12_000, 3)]
        assert row["runs"] == 5 and row["periodic"]["n_words"] == len(words)
        assert [tuple(r) for r in row["periodic"]["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["periodic"]["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "text string")).collect() == []
