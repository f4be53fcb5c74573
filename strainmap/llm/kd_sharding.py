"""Shards of near-equal bytes by a k-d tree over metadata.

All rows start in one node.  A node that still holds several shards is cut along
its widest dimension, at the weighted quantile that gives each side its share of
the bytes, until every leaf is one shard.  All nodes of a level are cut together,
and the quantiles come from histograms that Spark sums up and refines: the driver
sees a bounded number of bins, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strainmap.operators.ranking import hash_bucket, ranks_within
from strainmap.session import ensure_checkpoint_dir

#: Bins of a node's histogram, and the share of a node's bytes that a cut may be off by.
BINS, TOLERANCE = 2048, 0.0005


def coordinates(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """``rows`` with a long ``_k0, _k1, ...`` for each dimension, in the dimension's order.

    The upper half places the value between the column's smallest and largest one; a
    string counts by its first six bytes, null and non-finite values come first.  The
    lower half is the row's own hash, so that rows with equal values can be cut apart.
    """
    def number(name: str) -> Column:
        if isinstance(rows.schema[name].dataType, NumericType):
            value = F.col(name).cast("double")
        else:
            first = F.rpad(F.hex(F.substring(F.encode(F.col(name).cast("string"), "utf-8"), 1, 6)), 12, "0")
            value = F.conv(first, 16, 10).cast("double")
        return F.when(F.abs(value) < float("inf"), value)

    spread = rows.agg(*[f(number(d)).alias(f"{n}{i}") for i, d in enumerate(dimensions)
                        for n, f in (("low", F.min), ("high", F.max))]).first()

    def placed(i: int, name: str) -> Column:
        low, high = spread[f"low{i}"], spread[f"high{i}"]
        if low is None or low == high:
            return F.lit(0).cast("long")
        share = number(name) / (high - low) - low / (high - low)
        return F.coalesce(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (2**30 - 2) + 1, F.lit(0)).cast("long")

    own = F.col("_tie").bitwiseAND(2**32 - 1)
    return rows.withColumns({f"_k{i}": F.shiftleft(placed(i, d), 32).bitwiseOR(own) for i, d in enumerate(dimensions)})


#: A node is its first shard and its number of shards; its cut is a dimension and the last key of the left side.
Node = tuple[int, int]
Cuts = dict[Node, tuple[int, int]]


def halves(node: Node) -> tuple[Node, Node]:
    first, shards = node
    return (first, shards // 2), (first + shards // 2, shards - shards // 2)


def leaves(tree: Cuts, node: Node) -> list[Node]:
    return [x for half in halves(node) for x in leaves(tree, half)] if node in tree else [node]


def by_leaf(tree: Cuts, node: Node, value: Callable[[Node], object]) -> str:
    """SQL expression that gives each row the value of the leaf it falls into."""
    if node not in tree:
        return str(value(node))
    dimension, last = tree[node]
    left, right = halves(node)
    return f"if(_k{dimension} > {last}L, {by_leaf(tree, right, value)}, {by_leaf(tree, left, value)})"


def level_cuts(rows: DataFrame, tree: Cuts, root: Node, dimensions: int) -> Cuts:
    """Cuts for all leaves that still hold several shards."""
    keys = [f"_k{i}" for i in range(dimensions)]
    open_leaves = {node[0]: node for node in leaves(tree, root) if node[1] > 1}
    inner = rows.withColumn("node", F.expr(by_leaf(tree, root, lambda x: x[0]))).where(F.col("node").isin([*open_leaves]))
    found: Cuts = {node: (0, 0) for node in open_leaves.values()}  # of nodes without rows
    ranges: dict[Node, tuple[int, int, int]] = {}
    wanted: dict[Node, float] = {}
    slack: dict[Node, float] = {}
    for r in inner.groupBy("node").agg(F.sum("size").alias("bytes"), *[
            f(k).alias(f"{name}{k}") for k in keys for name, f in (("low", F.min), ("high", F.max))]).collect():
        node = open_leaves[r["node"]]
        widest = max(range(dimensions), key=lambda i: r[f"high_k{i}"] - r[f"low_k{i}"])
        ranges[node] = (widest, r[f"low_k{widest}"], r[f"high_k{widest}"])
        wanted[node], slack[node] = r["bytes"] * (node[1] // 2) / node[1], r["bytes"] * TOLERANCE
    while ranges:
        step = {node: (high - low) // BINS + 1 for node, (_, low, high) in ranges.items()}

        def of(value: Callable[[Node], str]) -> Column:
            return F.expr(by_leaf(tree, root, lambda node: value(node) if node in ranges else "null"))

        def place(node: Node) -> str:
            dimension, low, high = ranges[node]
            return f"if(_k{dimension} <= {high}L, _k{dimension} - {low}L, null)"

        bins = (rows.select("size", of(lambda x: str(x[0])).alias("node"), of(place).alias("at"),
                            of(lambda x: f"{step[x]}L").alias("width")).where("at >= 0")
                .groupBy("node", F.expr("at div width").alias("bin"))
                .agg(F.sum("size").alias("bytes"), F.min("at").alias("low"), F.max("at").alias("high")))
        before = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")) - F.col("bytes")
        share = F.expr("case node " + " ".join(f"when {x[0]} then {wanted[x]!r}D" for x in ranges) + " end")
        # the one bin of each node in which the left side reaches its share
        for r in bins.withColumn("before", before).withColumn("share", share).where(
                "before < share and before + bytes >= share").collect():
            node = open_leaves[r["node"]]
            dimension, start, _ = ranges.pop(node)
            first, last = start + r["low"], start + r["high"]
            wanted[node] -= r["before"]
            if first < last and r["bytes"] > slack[node]:
                ranges[node] = (dimension, first, last)
            else:  # the bin goes to the side that it leaves closer to its share
                found[node] = (dimension, first - 1 if 2 * wanted[node] < r["bytes"] else last)
    return found


def numbered_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with a long ``_tie`` that tells equal rows apart and doesn't depend on where a row lies."""
    names, run = rows.columns, 10_000
    return (rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_run", F.explode(F.expr(f"sequence(0L, (_copies - 1) div {run})")))
            .withColumn("_copy", F.explode(F.expr(f"sequence(_run * {run}, least(_copies, (_run + 1) * {run}) - 1)")))
            .select(*names, F.xxhash64(*names, "_copy").alias("_tie")))


def shard_by_bytes(rows: DataFrame, dimensions: list[str], shards: int | None = None,
                   target_bytes: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: shards of near-equal ``size``, slots numbered from 0 in each.

    Give the number of shards, or the bytes that one should hold.  ``rows`` is a narrow
    table of metadata with a non-null ``size``; it is written once, to
    ``spark.checkpoint.dir``.  An empty table gives an empty result.  Columns that are
    already called ``shard`` or ``slot`` are replaced.  The same rows get the same shards
    however they are partitioned.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.drop(*{"shard", "slot"}.difference(dimensions))
    names = rows.columns
    rows = coordinates(numbered_copies(rows), dimensions).checkpoint()
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    root: Node = (0, shards)
    tree: Cuts = {}
    while any(n > 1 for _, n in leaves(tree, root)):
        tree |= level_cuts(rows, tree, root, len(dimensions))
    rows = rows.withColumn("shard", F.expr(by_leaf(tree, root, lambda x: x[0])))
    return ranks_within(rows.select(*names, "_tie", "shard"), ["shard"], ["_tie"], hash_bucket("_tie")).select(
        *names, "shard", F.col("_rank").alias("slot"))


def document_metadata(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32`` and the metadata columns of documents; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), "source", "lang", "n_chars")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents to one folder for each shard, in the order of their slots; ``doc_id`` joins the two."""
    (docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id").repartition("shard", F.floor(F.col("slot") / 100_000))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
