"""Language identification with bit-sliced Bloom filters over character n-grams.

Every language has a Bloom filter of its most frequent n-grams.  The filters lie
beside each other: a slot holds one bit for each language, so that the AND of an
n-gram's slots names all languages that contain it.  A text is given to the
language with the largest share of its n-grams, corrected for the rate at which
the filter says yes by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainmap.llm.text_columns import batch_column, in_groups, shipped

#: Characters in an n-gram.
N = 4
#: What a text without any letter gets.
UNKNOWN = "und"
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@dataclass
class LanguageFilters:
    """``slots[g, s]``: bits of languages 8g to 8g + 7 at slot s; ``chance``: each filter's rate of false hits."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def letters_only() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of letters and single spaces, and where each text's hashes begin and end.

    A text stands between spaces, so that one letter already makes an n-gram.
    """
    padded = [f" {t.lower()}{' ' * (N - 1)}" for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([0, *map(len, padded)])
    letter = letters[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # of a run of other characters the first stays, as a space
    kept[ends[:-1]] = True
    for k in range(1, N):
        kept[ends[1:] - k] = True
    codes = np.where(letter, codes, np.uint32(32))[kept].astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum(kept)])[ends]
    size = len(codes) - N + 1
    hashes = codes[:size] * MULTIPLIERS[0]
    for k in range(1, N):
        hashes ^= (codes[k:k + size] * MULTIPLIERS[k]) >> np.uint64(k)
    hashes ^= hashes >> np.uint64(29)
    inside = np.ones(size, bool)
    for k in range(1, N):
        inside[bounds[1:-1] - k] = False  # these would reach into the next text
    return hashes[inside], bounds - np.arange(len(bounds)) * (N - 1)


def slots_of(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter slots of each hash."""
    return ((hashes * MULTIPLIERS[1]) >> np.uint64(64 - bits)).astype(np.int64), (
        (hashes * MULTIPLIERS[3]) >> np.uint64(64 - bits)).astype(np.int64)


def learn_languages(labelled: DataFrame, docs_per_language: int = 1_000, ngrams_per_language: int = 30_000,
                    slot_bits: int = 20) -> LanguageFilters:
    """Fit filters on columns ``doc_id, text, lang``; rows with a null in any of them teach nothing.

    Of each language ``docs_per_language`` documents with the smallest hashes of their
    id are read; that bounds the work whatever the corpus holds.  Only ids whose hash is
    low enough for their language's size are ranked, so that no task ranks a language.
    """
    usable = labelled.select("doc_id", "text", "lang").dropna()
    hashed = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
    sizes = hashed.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    # ten standard deviations more than are wanted, so that there are always enough
    reserve = docs_per_language + 10 * docs_per_language ** 0.5 + 100
    low = hashed.join(F.broadcast(sizes), "lang").where((F.col("h") / 2.0**64 + 0.5) * F.col("size") <= reserve)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "doc_id"))
    chosen = low.withColumn("r", rank).where(F.col("r") <= docs_per_language).select("doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letters_only()
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                for group in in_groups(batch["text"].filter(pa.array(langs == lang))):
                    found, n = np.unique(ngrams(group, letters)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    counts = (usable.join(F.broadcast(chosen), "doc_id").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("r", top).where(F.col("r") <= ngrams_per_language).toPandas()
    # of equal shares the language with more text wins
    languages = list(rows.groupby("lang")["n"].sum().sort_values(ascending=False, kind="stable").index)
    slots = np.zeros((len(languages) // 8 + 1, 1 << slot_bits), np.uint8)
    for i, lang in enumerate(languages):
        grams = rows.loc[rows["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)
        for at in slots_of(grams, slot_bits):
            slots[i // 8, at] |= np.uint8(1 << i % 8)
    filled = np.array([np.mean(slots[i // 8] >> (i % 8) & 1) for i in range(len(languages))])
    return LanguageFilters(languages, slots, filled ** 2)


def identify(texts: list[str], model: LanguageFilters, letters: np.ndarray) -> tuple[list[str], list[float]]:
    """Language and score of each text."""
    if not model.languages:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    hashes, starts = ngrams(texts, letters)
    first, second = slots_of(hashes, model.slots.shape[1].bit_length() - 1)
    n = np.maximum(np.diff(starts), 1)
    shares = np.zeros((len(model.languages), len(texts)))
    for g, slots in enumerate(model.slots):
        both = slots[first] & slots[second]
        for i in range(8 * g, min(8 * g + 8, len(model.languages))):
            hits = np.concatenate([[0], np.cumsum(both >> (i % 8) & 1, dtype=np.int64)])
            shares[i] = (np.diff(hits[starts]) / n - model.chance[i]) / (1 - model.chance[i])
    best = shares.argmax(0)
    has_letter = [regex.search(r"\p{L}", t) is not None for t in texts]
    return ([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)],
            [float(min(1, max(0, s))) if ok else 0.0 for s, ok in zip(shares.max(0), has_letter, strict=True)])


def predict_languages(docs: DataFrame, model: LanguageFilters, text: str = "text",
                      into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into`` of ``lang`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or hold no letter get :data:`UNKNOWN` and 0.  A column that is
    already called ``into`` is replaced.
    """
    shared = shipped(docs.sparkSession, model)

    def make():
        letters, known = letters_only(), shared()

        def apply(texts):
            found = [identify(group, known, letters) for group in in_groups(texts)]
            return pa.StructArray.from_arrays([pa.array([x for langs, _ in found for x in langs], pa.string()),
                                               pa.array([x for _, scores in found for x in scores], pa.float64())],
                                              ["lang", "score"])
        return apply

    return docs.withColumn(into, batch_column(F.col(text), make, "struct<lang:string,score:double>"))
