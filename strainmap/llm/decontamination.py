"""Find benchmark passages in training documents with an FM-index of each shard.

A shard is a group of documents in one task.  Its words become symbols of the
benchmark's vocabulary.  Only runs of known words at least as long as the shortest
passage can hold one; they are indexed, and all passages are searched backwards
together.  Matches are located, traced back to their documents and merged into
removal spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainmap.llm.fm_index import FmIndex
from strainmap.llm.text_columns import batch_column, in_groups, shipped

#: Words in a passage; shorter items are one passage each.
WINDOW = 13
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: UTF-8 bytes to lower case, and to a space where they don't belong to a word.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of digits, letters and all characters outside ASCII."""
    return text.encode("utf-8", "replace").translate(FOLD).split(b" ")


@dataclass
class Passages:
    """Distinct passages as right-aligned rows of word numbers, and the items each one belongs to."""

    vocabulary: dict[bytes, int]
    patterns: np.ndarray
    items: list[list[str]]
    shortest: int


def passages_of(items: list[tuple[str, str | None]], window: int = WINDOW) -> Passages:
    """All passages of ``window`` consecutive words of the given (id, text) items."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text or "") if w]
        for start in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(tuple(words[start:start + window]), set()).add(item)
    patterns = np.array([[0] * (window - len(p)) + list(p) for p in found], np.int64).reshape(-1, window)
    return Passages(vocabulary, patterns, [sorted(x) for x in found.values()], min(map(len, found), default=window))


def matches(texts: list[str], passages: Passages) -> tuple[list[int], list[list[tuple[int, int]]], list[set[str]]]:
    """For each text: its words, the merged word spans (end exclusive) inside passages, and the items they are from."""
    symbols, sizes = [], []
    for text in texts:
        words = words_of(text)
        found = np.fromiter(map(passages.vocabulary.get, words, [0] * len(words)), np.int64, len(words))
        if b"" in words:
            found = found[np.fromiter(map(len, words), np.int64, len(words)) > 0]
        symbols += [found, [0]]
        sizes.append(len(found))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    shard = np.concatenate([*symbols, [0]]).astype(np.int64)
    stops = np.flatnonzero(shard == 0)
    lengths = np.diff(np.concatenate([[-1], stops])) - 1
    long = lengths >= passages.shortest
    if not len(passages.patterns) or not long.any():
        return sizes, spans, items
    ends, lengths = stops[long] + 1, lengths[long] + 1  # each run with the 0 behind it
    places = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
    index = FmIndex(shard[places])
    low, high = index.ranges(passages.patterns)
    hit = np.flatnonzero(low < high)
    count = (high - low)[hit]
    rows = np.repeat(low[hit] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    which = np.repeat(hit, count)
    at = places[index.locate(rows)]
    first = np.cumsum([0, *(n + 1 for n in sizes)])
    doc = np.searchsorted(first, at, "right") - 1
    size = (passages.patterns > 0).sum(1)[which]
    order = np.lexsort((at, doc))
    for d, p, start, n in zip(doc[order].tolist(), which[order].tolist(), (at - first[doc])[order].tolist(),
                              size[order].tolist(), strict=True):
        items[d].update(passages.items[p])
        if spans[d] and start <= spans[d][-1][1]:
            spans[d][-1] = (spans[d][-1][0], max(spans[d][-1][1], start + n))
        else:
            spans[d].append((start, start + n))
    return sizes, spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


MATCH = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def match_column(text, earlier, passages):
    """Column of type :data:`MATCH`; ``earlier`` holds what passes over other items have found."""
    def make():
        known = passages()

        def apply(rows):
            n, hit, all_spans, all_items = [], [], [], []
            before = rows.field("earlier").to_pylist()
            for group in in_groups(rows.field("text")):
                for size, spans, items in zip(*matches(group, known), strict=True):
                    if old := before[len(n)]:
                        spans = merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                        items = items | set(old["items"])
                    n.append(size)
                    hit.append(sum(b - a for a, b in spans))
                    all_spans.append([{"start": a, "end": b} for a, b in spans])
                    all_items.append(sorted(items))
            return pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(hit, pa.int64()), pa.array(all_spans, pa.list_(SPAN)),
                 pa.array(all_items, pa.list_(pa.string()))], ["n_words", "n_hit", "spans", "items"])
        return apply

    return batch_column(F.struct(text.alias("text"), earlier.alias("earlier")), make, MATCH)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "matches",
                  pass_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with a struct ``into``: words, words inside benchmark passages, their merged spans, and item ids.

    ``benchmark`` has ``item_id`` and ``text``.  Spans count words, end exclusive.  Null
    and empty texts have no words and match nothing.  At most about ``pass_bytes`` of
    benchmark text go to the tasks at once; a larger benchmark is searched for in
    several passes, whose results are merged.  A column called ``into`` is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // pass_bytes + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = F.lit(None).cast(MATCH)
    for k in range(passes):
        rows = benchmark.where(part == k).select(F.col("item_id").cast("string"), "text").collect()
        passages = shipped(docs.sparkSession, passages_of([tuple(r) for r in rows if r[0] is not None]))
        docs = docs.withColumn(into, match_column(F.col(text), found, passages))
        found = F.col(into)
    return docs


def is_contaminated(matches: str = "matches"):
    """Whether passages cover at least a twentieth of a document's words."""
    return (F.col(f"{matches}.n_hit") > 0) & (20 * F.col(f"{matches}.n_hit") >= F.col(f"{matches}.n_words"))


def cut_spans(docs: DataFrame, matches: str = "matches", text: str = "text") -> DataFrame:
    """``docs`` with the matched words, and what stands between them, taken out of the text."""
    def make():
        def apply(rows):
            out = []
            for row in rows:
                value, spans = row["text"].as_py(), row["spans"].as_py()
                if spans:
                    words = [(m.start(), m.end()) for m in WORD.finditer(value)]
                    for s in reversed(spans):
                        value = value[:words[s["start"]][0]] + value[words[s["end"] - 1][1]:]
                out.append(value)
            return pa.array(out, pa.string())
        return apply

    return docs.withColumn(text, batch_column(
        F.struct(F.col(text).alias("text"), F.col(f"{matches}.spans").alias("spans")), make, "string"))
