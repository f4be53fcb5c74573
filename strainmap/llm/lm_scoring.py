"""Language-model scores of texts from a probabilistic suffix tree over words.

The tree predicts a text word by word.  A context of up to :data:`DEPTH` words stays in
it if the words after it can be coded enough better with its own distribution than with
that of its next shorter context, so the tree grows with the corpus.  Of every word that
follows a context, one occurrence counts for words that are new there; their share goes
to the shorter context's distribution.  What followed only once therefore adds to that
share and needs no entry of its own.

The log-probability of a text is then a sum over its word sequences: each has one value,
which lies in a table, and most have none.  The same word counts give a unigram baseline.

Words and sequences are known by 64-bit keys.  Among a thousand million different words
two share a key with a chance of 3 %.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache, reduce
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strainmap.llm.text_columns import batch_column, shipped, slices
from strainmap.session import checkpoint_root, ensure_checkpoint_dir, join_path, shuffles_removed

#: Words in the longest context.
DEPTH = 3
#: The key of the token that ends a text, and stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: What each distinct word gives up for words that were never seen.
DISCOUNT = 0.5
#: Word sequences that a task counts before it passes them on.
HELD = 4_000_000
#: Portions of a large corpus that are scored one after the other, so that only one's rare sequences are on disk.
PORTIONS = 3
#: High bits of a key that choose one of the 64-bit fields of a filter, at most (64 MB).
FIELD_BITS = 23
#: Bytes of text handled together.
GROUP_BYTES = 2 << 20
#: Bytes whose words get their keys together.
KEYED_BYTES = 1 << 18


@cache
def byte_values() -> np.ndarray:
    """A random number for each byte, equal for a letter's two cases."""
    values = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)
    values[65:91] = values[97:123]
    return values


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """So many powers of an odd number and of its inverse, modulo 2**64."""
    odd = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, v, np.uint64))) for v in (odd, pow(odd, -1, 2**64)))


def word_keys(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of the words that begin and end at these places of ``data``: polynomials of their bytes, then mixed."""
    keys, done = np.zeros(len(first), np.uint64), 0
    while done < len(first):
        start = first[done]
        stop = max(done + 1, int(np.searchsorted(last, start + KEYED_BYTES, "right")))
        size = last[stop - 1] - start
        up, down = powers(KEYED_BYTES) if size <= KEYED_BYTES else powers.__wrapped__(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(byte_values()[data[start:start + size]] * up[:size], out=sums[1:])
        opens = first[done:stop] - start
        keys[done:stop] = (sums[last[done:stop] - start] - sums[opens]) * down[opens]
        done = stop
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ keys >> np.uint64(32)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all tokens, with an end before each text, and each one's place in its text.

    Tokens are the words between ASCII white space, with A-Z in lower case, then the end.
    """
    texts = texts.cast(pa.large_binary())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    parted = np.ones(len(data) + 1, bool)  # whether a word can't go on at this byte
    parted[1:-1] = ~(inside[1:] & inside[:-1])
    parted[ends] = True
    first, last = np.flatnonzero(inside & parted[:-1]), np.flatnonzero(inside & parted[1:]) + 1
    sizes = np.diff(np.searchsorted(first, ends)) + 2
    stops = np.cumsum(sizes)
    place = np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - sizes, sizes)
    keys = np.full(len(place), END)
    is_word = place > 0
    is_word[stops - 1] = False
    keys[is_word] = word_keys(data, first, last)
    return keys, place


def sequence_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Keys of sequences, from those without the last word and those without the first."""
    mixed = context * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) + suffix


def longer(keys: np.ndarray) -> np.ndarray:
    """Keys of the sequences with one more word in front; the first has none and gets 0."""
    return np.concatenate([np.zeros(1, np.uint64), sequence_key(keys[:-1], keys[1:])])


def key_filter(rows: DataFrame) -> np.ndarray:
    """A bit set that has every ``key`` of the rows, and few others: it has 16 bits or more for each, up to its limit."""
    field_bits = min(max(rows.count().bit_length() - 2, 1), FIELD_BITS)
    fields = rows.groupBy(F.shiftrightunsigned("key", 64 - field_bits).alias("field")).agg(
        F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits"))
    with shuffles_removed(rows.sparkSession):
        fields = fields.toArrow()
    held = np.zeros(1 << field_bits, np.uint64)
    held[fields["field"].to_numpy()] = fields["bits"].to_numpy().view(np.uint64)
    return held


def may_hold(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (held[keys >> np.uint64(65 - len(held).bit_length())] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def stored(rows: DataFrame) -> DataFrame:
    """The rows as written to the shared folder, where they take far less room than in a checkpoint."""
    path = join_path(checkpoint_root(rows.sparkSession), f"language-model-{uuid.uuid4().hex}")
    with shuffles_removed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def word_counts(texts: DataFrame) -> DataFrame:
    """``key, n`` over all tokens of column ``text``, pre-aggregated in each batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for group in slices(batch["text"], GROUP_BYTES):
                keys, place = token_keys(group)
                found.append(keys[place > 0])
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def summed(context: np.ndarray, suffix: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each sequence once: its key, context, suffix and count."""
    key = sequence_key(context, suffix)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
    return key[first], context[order[first]], suffix[order[first]], np.add.reduceat(n[order], first) if len(key) else n


def dealt(found: list[tuple[np.ndarray, np.ndarray]], parts: int) -> Iterator[pa.RecordBatch]:
    """Counts of the sequences ``found``, a list of contexts and suffixes that is emptied, by parts of their suffixes.

    Parts are summed and passed on one by one, so that little is held beside the sequences themselves.
    """
    context, suffix = (np.concatenate(c) for c in zip(*found, strict=True))
    found.clear()
    part = ((suffix >> np.uint64(40)) % np.uint64(parts)).astype(np.uint32)
    order = np.argsort(part, kind="stable").astype(np.uint32)
    ends = np.cumsum(np.bincount(part, minlength=parts))
    del part
    for number, (start, end) in enumerate(pairwise([0, *ends.tolist()])):
        if start == end:
            continue
        own = order[start:end]
        _, contexts, suffixes, n = summed(context[own], suffix[own], np.ones(end - start, np.int64))
        by_context = np.argsort(contexts)  # equal contexts side by side take less room
        yield pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), *(pa.array([c[by_context].tobytes()], pa.binary())
                                           for c in (contexts, suffixes, n.astype(np.uint32)))],
            ["part", "context", "suffix", "n"])


def repeated_sequences(texts: DataFrame, words: int, contexts: np.ndarray, shorter: DataFrame, tokens: int) -> DataFrame:
    """``key, context, n, expected`` of the sequences of so many words that occur at least twice.

    Only those are sure to be there whose context is in the filter ``contexts``, and only
    those are there whose words after the first are a ``key`` of ``shorter``; its ``p`` is
    what is ``expected``.  Counts travel as sorted arrays, which take far less room than rows.
    """
    held, parts = shipped(texts.sparkSession, (contexts, key_filter(shorter))), 4 * (tokens // HELD) + 32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (likely, repeated), found, size = held(), [], 0
        for batch in batches:
            for group in slices(batch["text"], GROUP_BYTES):
                now, place = token_keys(group)
                for _ in range(words - 2):
                    now = longer(now)
                at = np.flatnonzero(place >= words - 1)
                at = at[may_hold(likely, now[at - 1])]
                at = at[may_hold(repeated, now[at])]
                found.append((now[at - 1], now[at]))
                size += len(at)
                if size >= HELD:
                    yield from dealt(found, parts)
                    size = 0
        if found:
            yield from dealt(found, parts)

    def add(pieces: pa.Table, known: pa.Table) -> pa.Table:
        context, suffix, n = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(v.as_py(), kind) for v in pieces[name])])
                              for name, kind in (("context", "u8"), ("suffix", "u8"), ("n", "u4")))
        key, context, suffix, n = summed(context, suffix, n.astype(np.int64))
        keys, p = known["key"].to_numpy().view(np.uint64), known["p"].to_numpy()
        order = np.argsort(keys)
        keys, p = np.append(keys[order], np.uint64(2**64 - 1)), np.append(p[order], np.nan)
        at = np.searchsorted(keys, suffix)
        good = (n > 1) & (keys[at] == suffix) & (at < len(order))
        return pa.table({"key": key[good].view(np.int64), "context": context[good].view(np.int64), "n": n[good],
                         "expected": p[at[good]]})

    part = (F.shiftrightunsigned("key", 40) % parts).alias("part")
    return (texts.mapInArrow(count, "part long, context binary, suffix binary, n binary").groupBy("part")
            .cogroup(shorter.select(part, "key", "p").groupBy("part"))
            .applyInArrow(add, "key long, context long, n long, expected double"))


def suffix_tree(texts: DataFrame, words: DataFrame, tokens: int, gain: float = 60.0) -> DataFrame:
    """``key, n, value``: what each occurrence of a word sequence adds to the log10 probability of a text.

    ``words`` has ``key, n, p``, a word's count and its probability without a context.
    A context stays if coding the words after it with its own distribution saves more
    than ``gain`` nats over its parent's.
    """
    values, shorter = [], words
    around = Window.partitionBy("context")
    for length in range(2, DEPTH + 2):
        # no word that was seen twice is less probable than one in all tokens, so rarer contexts can't save enough
        is_context = F.col("n") * log(max(tokens, 2)) > gain
        contexts = shorter.where(is_context).select(F.col("key").alias("context"), F.col("n").alias("total"))
        rows = repeated_sequences(texts, length, key_filter(contexts.select(F.col("context").alias("key"))),
                                  shorter.where("n > 1").select("key", "p"), tokens)
        rows = (rows.join(contexts, "context")
                .withColumn("new", (F.col("total") - F.sum(F.col("n") - 1).over(around)) / F.col("total"))
                .withColumn("own", (F.col("n") - 1) / F.col("total") + F.col("new") * F.col("expected"))
                .withColumn("rest", F.log10("new"))  # what the shorter context's distribution is scaled by
                .withColumn("saved", F.sum(F.col("n") * F.log(F.col("own") / F.col("expected"))).over(around)
                            + (F.col("total") - F.sum("n").over(around)) * F.col("rest") * log(10))
                .withColumn("kept", F.col("saved") > gain)
                .withColumn("p", F.when(F.col("kept"), F.col("own")).otherwise(F.col("expected"))))
        # a longer context can't save more than all that its words cost here; else a sequence only matters as a context
        rows = rows.withColumn("open", F.sum(-F.col("n") * F.log("p")).over(around) > gain * (1 - 1e-9))
        used = F.col("kept") if length > DEPTH else F.col("kept") | F.col("open") | is_context
        level = stored(rows.where(used).select(
            "key", "n", "p", F.when(F.col("kept"), F.log10(F.col("own") / F.col("expected")) - F.col("rest")).alias("value"),
            F.when(F.col("kept"), F.struct(F.col("context").alias("key"), F.col("total").alias("n"),
                                           F.col("rest").alias("value"))).alias("context")))
        found = level.where(F.col("context").isNotNull())
        values += [found.select("key", "n", "value"),
                   found.select("context.*").groupBy("key").agg(F.first("n").alias("n"), F.first("value").alias("value"))]
        shorter = level
    return reduce(DataFrame.unionByName, values).groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"))


def by_key(rows: DataFrame, *columns: str) -> tuple[np.ndarray, ...]:
    """The keys in ascending order and the values beside them, with a last row for those that are missing."""
    table = rows.select("key", *columns).toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return (np.append(keys[order], np.uint64(2**64 - 1)), *(np.append(table[c].to_numpy()[order], 0.0) for c in columns))


def parted(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The parts that any of the keys belong to, each with the places of its keys in ascending order."""
    part = ((keys >> np.uint64(40)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    return ((number, order[start:end]) for number, (start, end) in enumerate(pairwise([0, *ends.tolist()])) if start < end)


def packed(number: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row that holds all values of a part; arrays take far less room than rows, and less time to shuffle."""
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.array([c.tobytes()], pa.binary()) for c in columns.values())],
                                      ["part", *columns])


def sequence_values(texts: DataFrame, values: DataFrame, parts: int) -> DataFrame:
    """``_row, value``: what the ``sequences`` of a text add to its score, as a sum for each of so many parts of the keys.

    ``values`` has a ``value`` for each ``key``.
    """
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch["sequences"].flatten().to_numpy().view(np.uint64), batch["_row"].to_numpy()
            text = np.repeat(np.arange(len(rows)), pc.list_value_length(batch["sequences"]).to_numpy())
            for number, own in parted(keys, parts):
                sizes = np.bincount(text[own], minlength=len(rows))
                yield packed(number, rows=rows[sizes > 0], sizes=sizes[sizes > 0].astype(np.uint32), keys=keys[own])

    def given(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, value = batch["key"].to_numpy().view(np.uint64), batch["value"].to_numpy()
            for number, own in parted(keys, parts):
                yield packed(number, keys=keys[own], value=value[own])

    def add(pieces: pa.Table, known: pa.Table) -> pa.Table:
        keys, value = (np.frombuffer(b"".join(known[c].to_pylist()), kind) for c, kind in (("keys", "u8"), ("value", "f8")))
        order = np.argsort(keys)
        keys, value = np.append(keys[order], np.uint64(2**64 - 1)), np.append(value[order], 0.0)
        rows, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for piece in zip(*(pieces[c] for c in ("rows", "sizes", "keys")), strict=True):
            row, size, key = (np.frombuffer(v.as_py(), kind) for v, kind in zip(piece, ("i8", "u4", "u8"), strict=True))
            at = np.searchsorted(keys, key)
            rows.append(row)
            sums.append(np.add.reduceat(np.where(keys[at] == key, value[at], 0.0), np.cumsum(size, dtype=np.int64) - size))
        return pa.table({"_row": np.concatenate(rows), "value": np.concatenate(sums)})

    return (texts.select("_row", "sequences").mapInArrow(asked, "part long, rows binary, sizes binary, keys binary").groupBy("part")
            .cogroup(values.select("key", "value").mapInArrow(given, "part long, keys binary, value binary").groupBy("part"))
            .applyInArrow(add, "_row long, value double"))


def score_texts(docs: DataFrame, learn: DataFrame, text: str = "text", share: float = 1e-6) -> DataFrame:
    """``docs`` without the text, plus ``n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words of a text and one end.  ``score`` is the suffix tree's log10
    probability of the text, ``base_score`` that of a unigram model with half a count
    added to every word and to one unknown word.  In both, all words that ``learn``
    doesn't hold are one.  Both models learn from every text of ``learn``.  A null or
    empty text is one end.  Result names replace columns of the same name.

    Words and word sequences that make up at least ``share`` of all tokens, of which there
    can be no more than ``1 / share`` of each length, are looked up inside the tasks; all
    others through a join.  A large corpus is scored in :data:`PORTIONS`, each of which reads
    ``docs`` again.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    learn = learn.select(F.col(text).alias("text"))
    counts = stored(word_counts(learn))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale, size = log10(total + 0.5 * (distinct + 1)), log10(max(total, 1))
    unseen = log10(DISCOUNT * max(distinct, 1)) - size
    often = F.col("n") >= max(1.0, share * total)
    base_value, own_value = F.log10(F.col("n") + 0.5) - scale, F.log10(F.col("n") - DISCOUNT) - size
    tree = stored(suffix_tree(learn, counts.select("key", "n", ((F.col("n") - DISCOUNT) / max(total, 1)).alias("p")), total))
    shared = shipped(spark, (by_key(counts.where(often).select("key", base_value.alias("base"), own_value.alias("own")), "base", "own"),
                             by_key(tree.where(often), "value"), key_filter(tree)))

    def make():
        (word_keys, word_base, word_own), (common_keys, common_values), likely = shared()

        def score(texts):
            """Counts and sums of each text, then the owners and keys of rare words and of rare sequences."""
            now, place = token_keys(texts)
            owner = np.cumsum(place == 0) - 1
            token = np.flatnonzero(place > 0)
            found = np.searchsorted(word_keys, now[token])
            hit = word_keys[found] == now[token]
            known, found = owner[token[hit]], found[hit]
            sums = [np.bincount(owner[token], minlength=len(texts)), np.bincount(known, minlength=len(texts)),
                    np.bincount(known, word_base[found], len(texts)), np.bincount(known, word_own[found], len(texts))]
            rare = owner[token[~hit]], now[token[~hit]]
            last = np.append(place[1:] == 0, True)
            owners, others = [], []
            for length in range(1, DEPTH + 2):
                # the end counts once as a sequence of its own, before the text
                at = np.flatnonzero((place >= length - 1) & ~(last if length == 1 else False))
                at = at[may_hold(likely, now[at])]
                found = np.searchsorted(common_keys, now[at])
                hit = common_keys[found] == now[at]
                sums[3] = sums[3] + np.bincount(owner[at[hit]], common_values[found[hit]], len(texts))
                owners.append(owner[at[~hit]])
                others.append(now[at[~hit]])
                now = longer(now)
            return sums, rare, (np.concatenate(owners), np.concatenate(others))

        def listed(groups, rows):
            """A list of keys for each text."""
            owner, key = (np.concatenate(c) for c in zip(*groups, strict=True))
            order = np.argsort(owner, kind="stable")
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(rows + 1)), pa.int32()),
                                            pa.array(key[order].view(np.int64)))

        def counted(groups, rows):
            """For each text a list of its different keys and how often it has them."""
            owner, key = (np.concatenate(c) for c in zip(*groups, strict=True))
            order = np.lexsort((key, owner))
            owner, key = owner[order], key[order]
            first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))[:len(key)])
            times = np.diff(np.append(first, len(key)))
            ends = np.searchsorted(owner[first], np.arange(rows + 1))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(key[first].view(np.int64)), pa.array(times, pa.int64())], ["key", "times"]))

        def apply(batch):
            nothing = np.zeros(0, np.int64), np.zeros(0, np.uint64)
            every, rare, sequences, done = [[np.zeros(0)] * 4], [nothing], [nothing], 0
            for texts in slices(batch, GROUP_BYTES):
                sums, *found = score(texts)
                every.append(sums)
                for held, (owner, key) in zip((rare, sequences), found, strict=True):
                    held.append((owner + done, key))
                done += len(texts)
            columns = [pa.array(np.concatenate(c).astype(kind)) for c, kind in zip(zip(*every, strict=True), ("i8", "i8", "f8", "f8"),
                                                                                   strict=True)]
            return pa.StructArray.from_arrays([*columns, counted(rare, done), listed(sequences, done)],
                                              ["n_tokens", "common", "base", "score", "rare", "sequences"])
        return apply

    kind = ("struct<n_tokens:bigint,common:bigint,base:double,score:double,rare:array<struct<key:bigint,times:bigint>>,"
            "sequences:array<bigint>>")
    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in docs.columns if c.lower() not in (text.lower(), *results)]
    portions = min(PORTIONS, 1 + total // HELD)
    portion = F.pmod(F.xxhash64(*(f.name for f in docs.schema if isinstance(f.dataType, (T.StringType, T.NumericType)))), F.lit(portions))

    def scores(docs: DataFrame) -> DataFrame:
        # other columns stay together in one, so that their names can't meet others
        scored = docs.select(F.struct(*others).alias("_doc"), batch_column(F.col(text), make, kind).alias("_s"),
                             F.monotonically_increasing_id().alias("_row")).select("_doc", "_row", "_s.*").persist(StorageLevel.DISK_ONLY)
        held = scored.agg(F.coalesce(F.sum(F.size("sequences")), F.lit(0))).first()[0]
        rare = (scored.select("_row", F.explode("rare").alias("r")).select("_row", "r.key", "r.times")
                .join(counts, "key", "left").groupBy("_row").agg(
                    F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
                    F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - scale)).alias("unigrams"),
                    F.sum(F.col("times") * F.coalesce(F.log10(F.col("n") - DISCOUNT) - size, F.lit(unseen))).alias("rest")))
        context = sequence_values(scored, tree.where(~often), held // HELD + 8).groupBy("_row").agg(F.sum("value").alias("context"))
        result = scored.drop("rare", "sequences").join(rare, "_row", "left").join(context, "_row", "left").select(
            "_doc.*", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("unigrams", F.lit(0.0))).alias("base_score"),
            (F.col("score") + F.coalesce("rest", F.lit(0.0)) + F.coalesce("context", F.lit(0.0))).alias("score")).checkpoint()
        scored.unpersist()
        return result

    with shuffles_removed(spark):
        return reduce(DataFrame.union, [scores(docs.where(portion == number)) for number in range(portions)])
