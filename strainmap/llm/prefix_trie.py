"""The prefix trie of all conversations: which of them begin with the same turns, and what sharing them saves.

A node is a distinct sequence of first turns.  Conversations are compared by digests: a
turn's digest covers its place, role and text, and a prefix's digest is the exclusive or
of its turns' digests, so it is a running total that Spark can also take piece by piece.

Most prefixes are said once.  A count-min sketch of all prefix digests finds these
without grouping them: it counts in several rows of cells, so an estimate of one proves
that no other conversation has the prefix.  Everything that follows it is then unique as
well, and those nodes are written where their turns lie.  Only prefixes that may be shared are
shuffled and grouped exactly; a wrong guess of the sketch costs a row, never a result.

Each node is named by the smallest conversation in it and its depth.  A conversation
then owns the nodes from some depth on, so totals over a node's subtree are sums over
its members of what each of them owns, without walking the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainmap.llm.text_columns import batch_column, shipped
from strainmap.session import ensure_checkpoint_dir

#: Turns of a long conversation that are numbered together.
BLOCK = 4_096
#: Rows of the sketch, and the most cells of a row. A cell is a bit where it is sent, so a sketch has 96 MB at most.
SKETCH_ROWS = 3
MOST_CELLS = 1 << 28
#: Cells of a sketch that are merged together.
SECTION = 1 << 16
#: Digests that a task counts before it hands on the cells.
COUNTED = 1_000_000
#: Consecutive conversation ids that are listed together.
LISTED = 4_096
WORD = "[^\\x20\\x09-\\x0D]+"


def running(turns: DataFrame, order: list[Column], totals: dict[str, Column], sign: str = "+") -> DataFrame:
    """Replace or add columns that total each conversation up to and with each turn, and ``length``.

    ``totals`` are aggregates of which ``sign`` joins two parts.  A block of turns is totalled by
    itself, and joined with what the blocks before it hold.
    """
    block = ["conv_id", "block"]
    sums = turns.groupBy(*block).agg(F.count(F.lit(1)).alias("held"), *[total.alias(f"sum_{n}") for n, total in totals.items()])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    over = F.bit_xor if sign == "^" else F.sum
    before = sums.select(*block, F.sum("held").over(Window.partitionBy("conv_id")).alias("length"),
                         *[F.coalesce(over(f"sum_{n}").over(earlier), F.lit(0)).alias(f"before_{n}") for n in totals])
    inside = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = turns.drop("length").withColumns({f"own_{name}": total.over(inside) for name, total in totals.items()})
    return own.join(before, block).withColumns(
        {n: F.expr(f"own_{n} {sign} before_{n}") for n in totals}).drop(
        *[f"{part}_{n}" for part in ("own", "before") for n in totals])


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: its depth, the digests of the prefix it ends and of the one before, and word counts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(F.lit(1), text).alias("text_a"), F.xxhash64(F.lit(2), text).alias("text_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 63))).alias("block"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_a"), F.col("text_b")]
    placed = running(rows, order, {"depth": F.count(F.lit(1)), "said": F.sum("words")}).select(
        "conv_id", "block", "depth", "length", "words", "said",
        *[F.xxhash64(F.lit(seed), "depth", "role", "text_a", "text_b").alias(name) for seed, name in ((3, "turn_a"), (4, "turn_b"))])
    return running(placed, [F.col("depth")],
                   {"key_x": F.bit_xor("turn_a"), "key_y": F.bit_xor("turn_b")}, "^").select(
        "conv_id", "depth", "length", "words", "said", "key_x", "key_y", F.col("key_x").bitwiseXOR(F.col("turn_a")).alias("parent_x"))


def cells_of(digests: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each digest in each row of a sketch, counted through all rows."""
    digests = digests.view(np.uint64)
    found = []
    for row in range(SKETCH_ROWS):
        mixed = (digests ^ digests >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15 + 2 * row * 0x5851F42D4C957F2D & (1 << 64) - 1)
        found.append((mixed >> np.uint64(65 - cells.bit_length())).astype(np.int64) + row * cells)
    return np.stack(found)


def shared_cells(rows: DataFrame, cells: int) -> np.ndarray:
    """Bits of the cells that two or more prefixes fall into."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sections(held: list[np.ndarray]) -> pa.RecordBatch:
            hit, times = np.unique(cells_of(np.concatenate(held), cells), return_counts=True)
            hit = np.repeat(hit, np.minimum(times, 2))
            opens = np.flatnonzero(np.r_[True, hit[1:] // SECTION != hit[:-1] // SECTION])
            inside = np.split((hit % SECTION).astype(np.uint16), opens[1:])
            return pa.RecordBatch.from_arrays([pa.array((hit[opens] // SECTION).astype(np.int32)),
                                               pa.array([part.tobytes() for part in inside], pa.binary())], ["section", "hits"])
        held: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy())
            if sum(map(len, held)) >= COUNTED:
                yield sections(held)
                held = []
        if held:
            yield sections(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits(section: int, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"section": pa.array([section], pa.int32()),
                                               "bits": [np.packbits(times > 1, bitorder="little").tobytes()]})
        current, times = -1, np.zeros(SECTION, np.int64)
        for batch in batches:
            for section, hits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if section != current:
                    if current >= 0:
                        yield bits(current, times)
                    current, times = section, np.zeros(SECTION, np.int64)
                times += np.bincount(np.frombuffer(hits, np.uint16), minlength=SECTION)
        if current >= 0:
            yield bits(current, times)

    merged = (rows.select("key_x").mapInArrow(count, "section int, hits binary").repartition("section")
              .sortWithinPartitions("section").mapInArrow(merge, "section int, bits binary"))
    sketch = np.zeros(SKETCH_ROWS * cells // 8, np.uint8)
    for row in merged.toLocalIterator():
        sketch[row["section"] * SECTION // 8:][:SECTION // 8] = np.frombuffer(row["bits"], np.uint8)
    return sketch


def may_be_shared(rows: DataFrame, digest: str, sketch: np.ndarray) -> Column:
    """Whether the sketch's estimate of a prefix is above one; if it isn't, no other conversation has the prefix."""
    read = shipped(rows.sparkSession, sketch)

    def make():
        bits = read()

        def apply(digests: pa.Array) -> pa.Array:
            at = cells_of(digests.to_numpy(zero_copy_only=False), len(bits) * 8 // SKETCH_ROWS)
            return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(0))
        return apply
    return batch_column(F.col(digest), make, "boolean")


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each node's conversations that end there, numerically ascending.

    Ids are joined in short lists, which one task then hashes one after the other.
    """
    lists = ends.groupBy("owner", "depth", F.floor(F.col("conv_id") / LISTED).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for owner, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if (owner, depth) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (owner, depth), hashlib.sha256()
                state.update(ids.encode())
            yield table(done)
        if node:
            yield table([(*node, state.hexdigest())])

    def table(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          ["owner", "depth", "ends_sha256"])

    return (lists.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "part").select("owner", "depth", "ids")
            .mapInArrow(hash_lists, "owner long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: each distinct sequence of first turns (role and text) of a conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken in ascending order, null first; equal ones by role, then by a digest of
    the text.  A null role or text counts as empty.  ``conversations`` may name by ``conv_id``
    further ones, without turns.  Rows without ``conv_id`` are left out, and without any
    conversation there is no node.

    A node is named by ``conv_id``, the smallest of its conversations, and ``depth``; the
    root has depth 0 and no ``parent_conv_id``.  ``n_convs`` counts the conversations that
    begin with it, ``n_children`` its children and ``n_leaves`` the childless nodes of its
    subtree, itself included.  ``saved_tokens`` are the words not repeated if each node of the
    subtree is kept once.  ``ends_sha256`` is a digest of the ids that end at the node.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    rows = prefixes(turns.where(F.col("conv_id").isNotNull()).withColumn("conv_id", F.col("conv_id").cast("long"))).checkpoint()
    openings = rows.where("depth = 1").select("conv_id")
    silent = spark.createDataFrame([], "conv_id long")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct().join(
            openings, "conv_id", "left_anti")
    speaking, said, first = rows.agg(F.count_if(F.col("depth") == 1), F.count(F.lit(1)), F.min("conv_id")).first()
    mute, first_mute = silent.agg(F.count(F.lit(1)), F.min("conv_id")).first()
    root = min((i for i in (first, first_mute) if i is not None), default=None)
    cells = min(MOST_CELLS, max(SECTION, 1 << (4 * said).bit_length()))
    sketch = shared_cells(rows, cells)
    judged = rows.withColumns({"shared": may_be_shared(rows, "key_x", sketch),
                               "parent_shared": may_be_shared(rows, "parent_x", sketch) | (F.col("depth") == 1)})

    shared = judged.where("shared AND parent_shared")
    node = ["depth", "key_x", "key_y"]
    heads = shared.groupBy(*node).agg(F.min("conv_id").alias("owner"), F.max("length").alias("reach"))
    members = shared.drop("shared", "parent_shared", "parent_x").join(heads, node).checkpoint()
    # the deepest node of each conversation that belongs to another one; below it the conversation owns its nodes
    above = F.max(F.when(F.col("owner") < F.col("conv_id"), F.struct("depth", "owner", "said")))
    last = F.max(F.when(F.col("depth") == F.col("length"), (F.col("owner") == F.col("conv_id")) & (F.col("reach") == F.col("length"))))
    owners = members.groupBy("conv_id").agg(above.alias("above"), last.alias("last"), F.first("length").alias("turns")).select(
        "conv_id", (F.coalesce("above.depth", F.lit(0)) + 1).alias("top"), F.coalesce("above.owner", F.lit(root)).alias("up"),
        F.coalesce("above.said", F.lit(0)).alias("repeated"), F.coalesce("last", F.lit(True)).cast("long").alias("leaf"), "turns")

    own = F.col("owner") == F.col("conv_id")
    child = F.when(own, F.col("length") > F.col("depth")).otherwise(
        (F.col("top") == F.col("depth") + 1) & (F.col("top") <= F.col("length")))
    grouped = members.join(owners, "conv_id").groupBy("owner", "depth").agg(
        F.max(F.when(own, F.when(F.col("top") < F.col("depth"), F.col("conv_id")).otherwise(F.col("up")))).alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.count_if(child).alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum(F.when(own, 0).otherwise(F.col("repeated") - F.col("said") + F.col("words"))).alias("saved_tokens"))
    top = owners.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("leaves"),
                     F.count_if((F.col("top") == 1) & (F.col("turns") > 0)).alias("children"), F.coalesce(F.sum("repeated"), F.lit(0)).alias("saved"))
    alone = speaking - F.col("n")
    base = top.where(F.lit(root is not None)).select(
        F.lit(root).cast("long").alias("owner"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(speaking + mute).cast("long").alias("n_convs"), (F.col("children") + alone).alias("n_children"),
        F.greatest(F.lit(1), F.col("leaves") + alone).cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    ends = members.where("depth = length").select("owner", "depth", "conv_id").unionByName(
        silent.select(F.lit(root).cast("long").alias("owner"), F.lit(0).cast("long").alias("depth"), "conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    joint = grouped.unionByName(base).join(member_digests(ends), ["owner", "depth"], "left").select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))

    def unique(part: DataFrame, parent: Column) -> DataFrame:
        return part.select("conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
                           (F.col("depth") < F.col("length")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                           F.lit(0).cast("long").alias("saved_tokens"),
                           F.when(F.col("depth") == F.col("length"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256))
                           .otherwise(nothing).alias("ends_sha256"))

    branching = judged.where("NOT shared AND parent_shared").join(owners.drop("turns"), "conv_id", "left")
    parent = F.when(F.coalesce("top", F.lit(1)) < F.col("depth"), F.col("conv_id")).otherwise(F.coalesce("up", F.lit(root)))
    return (joint.unionByName(unique(branching, parent))
            .unionByName(unique(judged.where("NOT parent_shared"), F.col("conv_id"))))
