"""Document fingerprints that notice edits, by Order MinHash.

A text is cut into overlapping k-mers of characters, numbered by how often each came
before, so that repetitions count.  Every numbered k-mer is hashed once, and the hash
deals it to one of the fingerprint's components.  Each component selects its smallest
hashes, puts their k-mers back into text order and hashes that tuple.  So two texts
agree in a component only if they share the selected k-mers *and* their order: unlike
a plain MinHash, moved passages lower the likeness as edit distance does.

A component that received too few k-mers takes over the next one that has enough, so
short texts have whole fingerprints too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from strainmap.llm.text_columns import batch_column, slices

#: Characters of a k-mer; a power of two.
KMER = 8
#: K-mers whose order makes up a component.
TUPLE = 2
#: Components of a fingerprint; a power of two.
COMPONENTS = 64
#: Bytes of text handled together.
SLICE = 1 << 19

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def kmers(points: np.ndarray) -> np.ndarray:
    """A hash of the :data:`KMER` code points from each one on."""
    found, width = points.astype(np.uint64) + np.uint64(1), 1
    while width < KMER:
        found = found[:-width] * np.uint64(pow(int(ODD), width, 1 << 64)) + found[width:]
        width *= 2
    return mixed(found)


def occurrences(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each k-mer came before in its text."""
    # sort the highest bits of each k-mer with its place in the lowest ones; a longer slice is one text alone
    bits = np.uint64(max(SLICE.bit_length(), len(grams).bit_length()))
    ranked = np.sort(grams >> bits << bits | np.arange(len(grams), dtype=np.uint64))
    place = (ranked & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    again = np.flatnonzero((ranked[1:] >> bits == ranked[:-1] >> bits) & (text[place[1:]] == text[place[:-1]])) + 1
    before = np.zeros(len(grams), np.uint64)
    if len(again):
        opens = np.flatnonzero(np.r_[True, again[1:] != again[:-1] + 1])
        before[place[again]] = np.arange(len(again)) - np.repeat(opens, np.diff(np.r_[opens, len(again)])) + 1
    return before


def smallest(hashes: np.ndarray, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components, numbered through all texts, that have enough k-mers, and the places of their smallest hashes."""
    shift = np.uint64(65 - COMPONENTS.bit_length())
    # few k-mers are small enough to be selected; all of a text are looked at if those don't fill its components
    limits = np.minimum(1.0, 16 * COMPONENTS / np.maximum(lengths, 1))
    while True:
        bound = (limits * float(1 << int(shift) - 1)).astype(np.uint64) * np.uint64(2)
        near = np.flatnonzero((hashes & (np.uint64(1) << shift) - np.uint64(1)) <= bound[text])
        component = text[near].astype(np.int64) * COMPONENTS + (hashes[near] >> shift).astype(np.int64)
        sizes = np.bincount(component, minlength=len(lengths) * COMPONENTS)
        lacking = (sizes.reshape(-1, COMPONENTS) < TUPLE).any(1) & (limits < 1)
        if not lacking.any():
            break
        limits[lacking] = 1
    # 39 bits of a hash tell the k-mers of a component apart; equal ones stay in text order
    ranked = component.astype(np.uint64) << np.uint64(39) | hashes[near] << np.uint64(64) - shift >> np.uint64(25)
    order = near[np.argsort(ranked, kind="stable")]
    filled = np.flatnonzero(sizes >= TUPLE)
    return filled, order[(np.cumsum(sizes) - sizes)[filled][:, None] + np.arange(TUPLE)]


def fingerprint_rows(texts: pa.Array) -> np.ndarray:
    """One row of :data:`COMPONENTS` 32-bit values for each text."""
    count = len(texts)
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    # the end of a text is padded, so that every character begins a k-mer
    joined = ("\0" * (KMER - 1)).join([*texts.to_pylist(), "\0"])
    text = np.repeat(np.arange(count, dtype=np.int32), lengths)
    place = np.arange(len(text)) + text * np.int64(KMER - 1)
    grams = kmers(np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32))[place]
    filled, chosen = smallest(mixed(grams + occurrences(grams, text) * ODD), text, lengths)
    values = np.zeros(count * COMPONENTS, np.uint64)
    for selected in np.sort(chosen, axis=1).T:
        values[filled] = mixed(values[filled] * ODD + grams[selected])
    values = values.reshape(count, COMPONENTS)
    # what a component that lacks k-mers takes over: the next filled one, and how far it is
    at = np.zeros(count * COMPONENTS, bool)
    at[filled] = True
    at = np.tile(at.reshape(count, COMPONENTS), 2)
    ahead = np.where(at, np.arange(2 * COMPONENTS), 2 * COMPONENTS)
    source = np.minimum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1][:, :COMPONENTS]
    borrowed = np.take_along_axis(values, source % COMPONENTS, 1) + ODD * (source - np.arange(COMPONENTS)).astype(np.uint64)
    # without any filled component, all k-mers in their order are the fingerprint
    edges = np.cumsum(lengths) - lengths
    for row in np.flatnonzero(~at.any(1)).tolist():
        own = grams[edges[row]:edges[row] + lengths[row]]
        borrowed[row] = (mixed(own + np.arange(len(own), dtype=np.uint64) * ODD).sum(dtype=np.uint64)
                         + ODD * np.arange(COMPONENTS, dtype=np.uint64))
    return (mixed(borrowed) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: Column) -> Column:
    """Column with the fingerprint of each whole text: an array of :data:`COMPONENTS` integers.

    Equal texts have equal fingerprints.  A null text counts as empty, and all empty
    texts share one fingerprint.
    """
    def make():
        def apply(texts: pa.Array) -> pa.Array:
            rows = [fingerprint_rows(part) for part in slices(texts, SLICE)]
            values = np.concatenate(rows).view(np.int32).ravel() if rows else np.zeros(0, np.int32)
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * COMPONENTS, values)
        return apply
    return batch_column(text, make, "array<int>")


def likeness(a: Column, b: Column) -> Column:
    """Share of components in which two fingerprints agree, from 0 to 1; null if either is null."""
    equal = F.zip_with(a, b, lambda x, y: x == y)
    return F.size(F.filter(equal, lambda same: same)) / F.size(equal)
