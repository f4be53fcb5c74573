"""Fingerprints: equal texts agree, and edits and moved passages lower the likeness."""

import random

from pyspark.sql import functions as F

from strainmap.llm.order_minhash import COMPONENTS, fingerprint, likeness

CHANCE = random.Random(8)
WORDS = ["".join(CHANCE.choices("abcdefghijklmnop", k=CHANCE.randint(2, 9))) for _ in range(900)]


def passage(count):
    return " ".join(CHANCE.choices(WORDS, k=count))


def compared(spark, pairs):
    df = spark.createDataFrame([(i, a, b, "clash") for i, (a, b) in enumerate(pairs)], "i int, a string, b string, text string")
    rows = df.repartition(3).select("i", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y")).select(
        "*", likeness(F.col("x"), F.col("y")).alias("alike")).orderBy("i").collect()
    assert all(len(r["x"]) == len(r["y"]) == COMPONENTS for r in rows)
    return [r["alike"] for r in rows]


def test_equal_texts_have_equal_fingerprints(spark):
    texts = [None, "", "a", "ab", "日本語 👩‍👧", "z" * 3000, passage(3), passage(40), passage(120_000)]
    assert compared(spark, [(t, t) for t in texts] + [(None, "")]) == [1.0] * (len(texts) + 1)
    assert max(compared(spark, [("a", "b"), ("ab", "ba"), ("", " "), ("z" * 40, "z" * 41), (passage(50), passage(50))])) < 1


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    text, other = passage(2000), passage(2000)
    words = text.split()
    edited = [" ".join(CHANCE.choice(WORDS) if CHANCE.random() < share else w for w in words) for share in (0.002, 0.02, 0.2)]
    swapped = " ".join(words[1000:] + words[:1000])
    light, middling, heavy, moved, apart = compared(spark, [(text, t) for t in (*edited, swapped, other)])
    assert light > 0.9 > middling > heavy > apart
    # nearly the same k-mers, so only their order can tell the two apart
    assert 0.3 < moved < 0.7
    assert apart < 0.05


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint(F.col("text"))).collect() == []
