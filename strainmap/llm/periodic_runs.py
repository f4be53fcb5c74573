"""Periodic runs: stretches of text in which the same words come round again and again.

A run has period ``q`` if every word equals the one ``q`` words before it.  It counts
if it holds at least two periods and :data:`LEAST_WORDS` words, if no shorter period
explains it, and if neither neighbour extends it.

Runs are found online, along sparse diagonals: a diagonal is a lag ``q`` between equal
words, and its match length says for how many words in a row they agree.  Each word
looks up its earlier occurrences.  Those on an active diagonal only continue it; the
others start one, whose match length decides at once whether it is a run.  Two things
keep the diagonals few, also in texts of a single repeated word.  A run agrees for
:data:`SEED_WORDS` words in a row at least, so that many words must be equal to start
a diagonal.  And it agrees for a whole period, so a diagonal of lag ``q`` is certain to
be met by looking from every ``2**k``-th word, for the largest ``2**k`` that fits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainmap.llm.text_columns import batch_column, slices

#: Words that a run holds at least.
LEAST_WORDS = 12
#: Words in a row that agree with those one period before, in the shortest run.
SEED_WORDS = LEAST_WORDS // 2

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def seeds(words: np.ndarray) -> np.ndarray:
    """A hash of the :data:`SEED_WORDS` words from each word on."""
    found = np.zeros(max(0, len(words) - SEED_WORDS + 1), np.uint64)
    for ahead in range(SEED_WORDS):
        found = found * np.uint64(0x9E3779B97F4A7C15) + words[ahead:ahead + len(found)].astype(np.uint64) + np.uint64(1)
    return found ^ found >> np.uint64(29)


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common start of two sequences."""
    done, size = 0, 64
    while done < min(len(a), len(b)):
        x, y = a[done:done + size], b[done:done + size]
        shared = min(len(x), len(y))
        differs = x[:shared] != y[:shared]
        first = int(differs.argmax())
        if differs[first]:
            return done + first
        done, size = done + shared, 2 * size
    return done


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a text, given a number for each word; by start, then period."""
    keys = seeds(words)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    opens = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(keys) else np.zeros(0, np.int64)
    group = np.repeat(opens, np.diff(np.r_[opens, len(keys)]))
    reach = 2 * (order & -order) + SEED_WORDS - 2
    met = np.flatnonzero((np.arange(len(keys)) > group) & (order - np.r_[0, order[:-1]] <= reach))
    ends: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}
    active: list[tuple[int, int, int]] = []
    for rank in met[np.argsort(order[met])].tolist():
        at = int(order[rank])
        earlier = order[group[rank]:rank]
        lags = at - earlier[np.searchsorted(earlier, at - reach[rank]):][::-1]
        active = [run for run in active if run[1] > at]
        for start, _, period in active:
            # inside a run, its own period and the multiples of it lead to that run again
            lags = lags[(lags % period != 0) | (at - lags < start)]
        for lag in lags.tolist():
            if at < ends.get(lag, 0):
                continue
            end = ends[lag] = at + agreeing(words[at:], words[at - lag:])
            start = at - lag - agreeing(words[lag:at][::-1], words[:at - lag][::-1])
            if end - start >= max(LEAST_WORDS, 2 * lag) and (start, end) not in found:
                found[start, end] = lag
                active.append((start, end, lag))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def examine(texts: pa.Array) -> pa.Array:
    """Number of words, runs and collapsed text of each text."""
    split = pc.ascii_split_whitespace(texts)
    full = pc.not_equal(pc.binary_length(split.flatten()), 0).to_numpy(zero_copy_only=False)
    kept = np.r_[0, np.cumsum(full)]
    bounds = kept[split.offsets.to_numpy() - split.offsets[0].as_py()]
    words = split.flatten().filter(pa.array(full))
    numbers = words.dictionary_encode().indices.to_numpy()
    of_text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    keys = seeds(numbers)
    # texts in which no seed comes twice have no run
    keys = keys + of_text[:len(keys)] * np.uint64(0xD1342543DE82EF95)
    order = np.argsort(keys, kind="stable")
    twice = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    stays = np.ones(len(words), bool)
    for text in np.unique(of_text[order[twice]]).astype(np.int64).tolist():
        runs[text] = find_runs(numbers[bounds[text]:bounds[text + 1]])
        for start, length, period in runs[text]:
            stays[bounds[text] + start + period:bounds[text] + start + length] = False
    left = np.r_[0, np.cumsum(stays)][bounds]
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(left, words.filter(pa.array(stays))), " ")
    columns = [pa.array(np.diff(bounds)),
               pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs],
                        pa.list_(RUN)), collapsed.cast(pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def periodic_runs(df: DataFrame, text: str = "text", into: str = "periodic") -> DataFrame:
    """Add column ``into``: the number of words, the runs and the collapsed text of each whole text.

    Words are what ASCII white space separates, numbered from 0.  ``runs`` lists start,
    length and period, by start, then period.  ``collapsed`` joins the words by one
    space and keeps only the first period of each run.  A null text has no words.  A
    column that is already called ``into`` is replaced.
    """
    def make():
        return lambda texts: pa.chunked_array([examine(part) for part in slices(texts)],
                                              pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)),
                                                         ("collapsed", pa.string())])).combine_chunks()
    return df.withColumn(into, batch_column(F.col(text), make, RESULT))
