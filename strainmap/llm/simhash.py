"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, each the majority vote of all word shingles' hashes.
Fingerprints that differ in few bits are linked, and linked documents form groups.

The fingerprint is cut into a ring of segments.  If two fingerprints differ in at
most ``d`` bits, some chain of segments, taken round the ring, keeps the sum of its
differences within its share of ``d`` at every length.  Such a chain starts with an
equal segment, so fingerprints only meet in groups that share one; of those, only
pairs with a full chain get the bit-by-bit check.  A group above ``largest_group``
distinct fingerprints is not compared pair by pair: its members list the
fingerprints half the distance away, and two that are close share one of these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainmap.llm.text_columns import batch_column
from strainmap.operators.components import connect
from strainmap.session import ensure_checkpoint_dir

SEED = 42


def fingerprint_of(text: str, shingle: int) -> int:
    """SimHash of the ASCII-lower-cased words of a text; 0 without words.

    Fewer words than a shingle are one shingle.  A bit is set if it is set in more
    than half of the hashes.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - shingle + 1)]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * votes > len(hashes)).tolist())


def fingerprints(text: Column, shingle: int) -> Column:
    """Column with the fingerprint of each whole text as a signed 64-bit integer; null counts as empty."""
    def make():
        return lambda texts: pa.array(np.array([fingerprint_of(t.as_py() or "", shingle) for t in texts],
                                               np.uint64).view(np.int64))
    return batch_column(text, make, "bigint")


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the ring: one more than the bits that may differ."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def close_pairs(prints: np.ndarray, distance: int, ring: list[tuple[int, int]], start: int) -> np.ndarray:
    """Index pairs within ``distance`` bits whose chain of segments begins at segment ``start``."""
    a, b = np.triu_indices(len(prints), 1)
    spent = np.zeros(len(a), np.int64)
    for length in range(1, len(ring) + 1):
        first, width = ring[(start + length - 1) % len(ring)]
        other = (prints[a] ^ prints[b]) >> np.uint64(first) & np.uint64((1 << width) - 1)
        spent += np.bitwise_count(other)
        within = spent * len(ring) <= length * distance
        a, b, spent = a[within], b[within], spent[within]
    return np.stack([a, b], 1)


def forest(size: int, pairs: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs as connect the same members."""
    parent = list(range(size))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in pairs.tolist():
        if (ra := root(a)) != (rb := root(b)):
            parent[rb] = ra
            kept.append((a, b))
    return kept


def links(prints: DataFrame, distance: int, largest_group: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` within ``distance`` bits, without listing every pair."""
    if distance % 2:
        raise ValueError("distance must be even: crowded groups meet halfway")
    ring = segments(distance)
    keyed = prints.select("fp", F.posexplode(F.array(*[
        F.shiftrightunsigned("fp", first).bitwiseAND((1 << width) - 1) for first, width in ring]))
        .alias("segment", "value"))
    sizes = keyed.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    keyed = keyed.join(sizes, ["segment", "value"])
    groups = keyed.where(F.col("n") <= largest_group).groupBy("segment", "value").agg(
        F.collect_list("fp").alias("fps"))

    def make():
        def apply(rows):
            out = []
            for row in rows:
                fps = row["fps"].values.to_numpy()
                pairs = close_pairs(fps.view(np.uint64), distance, ring, row["segment"].as_py())
                out.append([{"a": int(fps[a]), "b": int(fps[b])} for a, b in forest(len(fps), pairs)])
            return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
        return apply

    found = groups.select(F.explode(batch_column(F.struct("segment", "fps"), make, "array<struct<a:bigint,b:bigint>>"))
                          .alias("link")).select("link.a", "link.b")
    crowded = keyed.where(F.col("n") > largest_group).select("fp").distinct()
    near = F.array(F.col("fp"))
    for _ in range(distance // 2):
        near = F.array_distinct(F.flatten(F.transform(near, lambda x: F.concat(
            F.array(x), F.transform(F.sequence(F.lit(0), F.lit(63)),
                                    lambda i: x.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))))))
    meeting = crowded.select("fp", F.explode(near).alias("between")).groupBy("between").agg(
        F.min("fp").alias("a"), F.collect_set("fp").alias("fps"))
    reached = meeting.where(F.size("fps") > 1).select("a", F.explode("fps").alias("b")).where("a <> b")
    return found.unionByName(reached)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, largest_group: int = 512,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fp, component_id, component`` and the columns ``carry`` of every row of ``docs``.

    ``fp`` is the fingerprint, ``component_id`` the smallest id in the row's group and
    ``component`` the group's smallest fingerprint.  Documents are in one group if a chain
    of fingerprints leads from one to the other, each at most ``distance`` bits from the
    next; equal texts always are.  Null and empty texts have fingerprint 0.  Rows with a
    null ``doc_id`` take part, and a group of such rows alone has a null ``component_id``.
    Repeated rows come back as often as they are given.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", *carry, fingerprints(F.col("text"), shingle).alias("fp")).checkpoint()
    prints = printed.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    joined = connect(links(prints, distance, largest_group).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    grouped = (prints.join(joined.withColumnRenamed("node", "fp"), "fp", "left")
               .select("fp", "first", F.coalesce("component", "fp").alias("component")).checkpoint())
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return (printed.join(grouped.join(smallest, "component").select("fp", "component_id", "component"), "fp")
            .select("doc_id", "fp", "component_id", "component", *carry))


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest ``doc_id`` stays.

    Rows that share this id are told apart by their text's digest, and of rows that share
    both, any one stays.  A null id comes after all others.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_digest")
    # the columns of docs stay together in one, so that their names can't meet others
    keyed = docs.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("_digest"), "text",
                        F.struct("*").alias("_doc"))
    rows = near_duplicates(keyed, shingle, distance, carry=("_digest",)).groupBy("component", row.alias("row")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    first = rows.groupBy("component").agg(F.min("row").alias("first"))
    others = rows.join(first, "component").where((F.col("row") != F.col("first")) | (F.col("n") > 1)).select(
        F.col("row.doc_id").alias("_id"), F.col("row._digest").alias("_text"), (F.col("row") == F.col("first")).alias("_stays"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_text"))
    single = keyed.join(others, same, "left_anti")
    repeated = keyed.join(others.where("_stays"), same, "left_semi").dropDuplicates(["doc_id", "_digest"])
    return single.unionByName(repeated).select("_doc.*")
