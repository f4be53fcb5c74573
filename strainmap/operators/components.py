"""Connected components of an undirected graph by alternating large-star and small-star.

Each round rewires edges towards the smallest node id seen in a neighbourhood
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).  It
converges in a logarithmic number of rounds to one star per component centred
on the component's smallest id.  Every step is a groupBy and a join, so hubs
are handled by partial aggregation and adaptive skew joins; edges are
checkpointed every round to keep the lineage short and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainmap.operators.ranking import prefix_bucket, ranks_within
from strainmap.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, no self loops, no repeats."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    m = sym.groupBy("u").agg(F.min("v").alias("mn")).select("u", F.least("u", "mn").alias("m"))
    out = sym.join(m, "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    lower = sym.where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    out = lower.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _canonical(out)


def _dense_ids(nodes: DataFrame) -> DataFrame:
    """Distinct node names with long ids assigned in name order (0, 1, 2, ...)."""
    ranked = ranks_within(nodes.withColumn("_all", F.lit(0)), ["_all"], ["node"], prefix_bucket("node"))
    return ranked.select("node", F.col("_rank").alias("nid"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and a hash over all of them; two rounds that share both made the same set."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connect(edges: DataFrame) -> DataFrame:
    """Component of every node on an edge: ``node``, ``component`` (its smallest node).

    ``edges`` has long columns ``src`` and ``dst``.  Rounds go on until the edges no
    longer change.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _canonical(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint(eager=True)
    before, now = None, _fingerprint(current)
    while before != now and now[0]:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        before, now = now, _fingerprint(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: ``node``, ``component`` (its smallest node id).

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` columns
    holding node ids.  Nodes without edges form their own component.  Names are
    mapped once to long ids in name order, so rounds shuffle 8-byte keys and the
    smallest id of a component is its smallest name.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    names = (nodes.select("node")
             .unionByName(edges.select(F.col("src").alias("node")))
             .unionByName(edges.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    ids = _dense_ids(names).checkpoint(eager=True)
    src = ids.select(F.col("node").alias("src"), F.col("nid").alias("a"))
    dst = ids.select(F.col("node").alias("dst"), F.col("nid").alias("b"))
    numbered = edges.join(src, "src").join(dst, "dst").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    centre = connect(numbered).select(F.col("node").alias("nid"), F.col("component").alias("cid"))
    labelled = ids.join(centre, "nid", "left").select("node", F.coalesce("cid", "nid").alias("cid"))
    names_of = ids.select(F.col("nid").alias("cid"), F.col("node").alias("component"))
    return (nodes.select("node").distinct().join(labelled, "node", "left").join(names_of, "cid", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
