"""Add columns computed in Python, one Arrow batch at a time.

The other columns of a row never leave the JVM, and a task holds one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Characters of text handled together where a whole batch would need too much memory.
GROUP_CHARS = 2_000_000


def batch_column(source: Column, make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Column:
    """Column of type ``returns``: ``make()`` runs once per task and gives a function from batches to results.

    The column counts as non-deterministic, so that the optimizer never computes it
    a second time inside a filter.
    """
    @F.arrow_udf(returnType=returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            yield apply(batch)

    return run.asNondeterministic()(source)


def in_groups(texts: pa.Array, chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``chars`` characters; a null text becomes an empty one."""
    group: list[str] = []
    held = 0
    for text in texts:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


def shipped(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a value of bounded size; the function returned gives it inside a task.

    The value's classes travel with it, so that the workers need no installed package.
    """
    held = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(held.value)


def slices(texts: pa.Array, size: int = 8 << 20) -> Iterator[pa.Array]:
    """Consecutive runs of texts of about ``size`` bytes, a longer text alone; a null text becomes an empty one."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        held = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, held + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop
