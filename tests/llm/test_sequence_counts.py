"""Counts of word sequences as a task passes them on, and what storing them leaves behind."""

import time
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strainmap.llm.lm_scoring import dealt, stored


def sequences(groups: int, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(5)
    words = rng.integers(0, 2**64, 300, np.uint64)
    return [(words[rng.integers(0, 300, size)], words[rng.integers(0, 300, size)]) for _ in range(groups)]


def test_sequences_are_counted_by_parts():
    found = sequences(3, 5000)
    expected = Counter(pair for group in found for pair in zip(*(c.tolist() for c in group), strict=True))
    counted = {}
    for batch in dealt(found, 7):
        (row,) = batch.to_pylist()
        context, suffix, n = (np.frombuffer(row[name], kind) for name, kind in (("context", "u8"), ("suffix", "u8"), ("n", "u4")))
        assert set((suffix >> np.uint64(40)) % np.uint64(7)) == {row["part"]}
        counted |= dict(zip(zip(context.tolist(), suffix.tolist(), strict=True), n.tolist(), strict=True))
    assert counted == expected


def test_counting_takes_little_more_memory_than_the_sequences():
    found = sequences(10, 100_000)
    tracemalloc.start()
    for _ in dealt(found, 40):
        pass
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 40 * 1_000_000


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    stop = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < stop:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert rows.count() == 7
