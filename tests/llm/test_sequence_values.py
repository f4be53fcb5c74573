"""Values of rare word sequences, and what scoring a corpus leaves on disk."""

import os

import numpy as np

from strainmap.llm import lm_scoring


def test_sequences_of_a_text_are_summed(spark):
    rng = np.random.default_rng(3)
    keys = rng.integers(-2**63, 2**63, 400)
    value = dict(zip(keys[:300].tolist(), rng.normal(size=300).tolist(), strict=True))  # the others have none
    texts = [(row, [int(k) for k in rng.choice(keys, row % 7)]) for row in range(60)]
    got = lm_scoring.sequence_values(spark.createDataFrame(texts, "_row long, sequences array<long>").repartition(3),
                                     spark.createDataFrame(list(value.items()), "key long, value double"), 5)
    sums = {r["_row"]: r["s"] for r in got.groupBy("_row").agg({"value": "sum"}).withColumnRenamed("sum(value)", "s").collect()}
    assert set(sums) == {row for row, found in texts if found}
    for row, found in texts:
        assert np.isclose(sums.get(row, 0.0), sum(value.get(k, 0.0) for k in found))


def test_portions_score_like_a_whole_and_keep_no_sequences(spark, monkeypatch):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words, 200) if i % 3 else words[i % 50:][:200])) for i in range(200)]
                                 + [(200, None), (None, "w1 w2"), (None, "w1 w2")], "doc_id long, text string")

    def scores():
        rows = lm_scoring.score_texts(docs, docs, share=0.01).collect()
        return sorted(((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows))

    whole = scores()
    monkeypatch.setattr(lm_scoring, "HELD", 10_000)
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = {f for f in os.listdir(folder)}
    assert scores() == whole
    assert len(whole) == 203
    stored = [os.path.join(at, f) for new in set(os.listdir(folder)) - before for at, _, files in os.walk(os.path.join(folder, new))
              for f in files]
    # keys and counts of the 40,000 rare words alone would take more
    assert sum(map(os.path.getsize, stored)) < 200_000
    assert not spark.sparkContext._jsc.getPersistentRDDs()
