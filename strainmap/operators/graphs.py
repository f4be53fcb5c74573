"""Node-link graphs: saved graph documents as node and link tables, and graph analyses.

A graph document is JSON ``{"nodes": [{"id", "name", "labels", "match",
"features"}], "links": [{"source", "target"}]}``; the node at position 0 is
the query sample of a star graph.  Documents are parsed once into a node table
and a link table keyed by ``(graph_id, pos)``; every analysis is a join or an
aggregation over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strainmap.functions.json_checks import is_json_object_with_list

#: Relationship-graph node limit when a request names none.
DEFAULT_NODE_LIMIT = 500

_NODE_SCHEMA = ("struct<nodes:array<struct<id:string,name:string,labels:string,match:double,"
                "features:string>>>")
_FEATURE_LIST_SCHEMA = "struct<nodes:array<struct<features:array<string>>>>"
_LINK_SCHEMA = "struct<links:array<struct<source:string,target:string>>>"


def graph_documents(exports: DataFrame) -> DataFrame:
    """Export rows with flags for a parseable body holding a nodes list and a links list."""
    return exports.select("graph_id", "exported_at", "body",
                          is_json_object_with_list(F.col("body"), "nodes").alias("has_nodes"),
                          is_json_object_with_list(F.col("body"), "links").alias("has_links"))


def malformed_documents(docs: DataFrame) -> DataFrame:
    """Documents set aside: bodies that do not parse or hold no nodes list."""
    return docs.where(~F.col("has_nodes")).select("graph_id", "exported_at", "body")


def graph_nodes(docs: DataFrame) -> DataFrame:
    """One row per node entry, in order; features normalised to a list of text."""
    ok = docs.where(F.col("has_nodes"))
    parsed = ok.select("graph_id", F.from_json("body", _NODE_SCHEMA).alias("g"),
                       F.from_json("body", _FEATURE_LIST_SCHEMA).alias("f"))
    zipped = parsed.select("graph_id", F.arrays_zip(F.col("g.nodes").alias("n"),
                                                    F.col("f.nodes").alias("fl")).alias("z"))
    entries = zipped.select("graph_id", F.posexplode("z").alias("pos", "e"))
    raw = F.col("e.n.features")
    as_list = F.col("e.fl.features")
    features = F.when(as_list.isNotNull(), as_list).when(raw.isNotNull(), F.array(raw))
    return entries.select("graph_id", F.col("pos").cast("int"), F.col("e.n.id").alias("id"),
                          F.col("e.n.name").alias("name"), F.col("e.n.labels").alias("labels"),
                          F.col("e.n.match").alias("match"), features.alias("features"))


def graph_links(docs: DataFrame) -> DataFrame:
    """One row per link entry, in order; endpoints are kept even when they name no node."""
    ok = docs.where(F.col("has_links"))
    parsed = ok.select("graph_id", F.from_json("body", _LINK_SCHEMA).alias("g"))
    entries = parsed.select("graph_id", F.posexplode("g.links").alias("pos", "l"))
    return entries.select("graph_id", F.col("pos").cast("int"), F.col("l.source").alias("source"),
                          F.col("l.target").alias("target"))


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """One row per (graph_id, id); the first entry's attributes count."""
    first = nodes.groupBy("graph_id", "id").agg(
        F.min_by(F.struct("pos", "name", "labels", "match", "features"), F.col("pos")).alias("n"))
    return first.select("graph_id", "id", F.col("n.pos").alias("pos"), F.col("n.name").alias("name"),
                        F.col("n.labels").alias("labels"), F.col("n.match").alias("match"),
                        F.col("n.features").alias("features"))


def search_nodes(nodes: DataFrame, pattern: str) -> DataFrame:
    """Flag nodes whose lower-cased name contains a match of the lower-cased pattern."""
    if pattern:
        hit = F.coalesce(F.lower(F.col("name")).rlike(pattern.lower()), F.lit(False))
    else:
        hit = F.lit(False)
    return distinct_nodes(nodes).select("graph_id", "id", "name", hit.alias("searched"))


def resolve_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links whose endpoints both name nodes of their graph, with endpoint attributes."""
    n = distinct_nodes(nodes)
    src = n.select("graph_id", F.col("id").alias("source"), F.col("labels").alias("source_labels"))
    dst = n.select("graph_id", F.col("id").alias("target"), F.col("labels").alias("target_labels"),
                   F.col("match").alias("target_match"))
    return (links.join(src, ["graph_id", "source"]).join(dst, ["graph_id", "target"])
            .select("graph_id", "pos", "source", "target", "source_labels", "target_labels",
                    "target_match"))


def induced_links(links: DataFrame, nodes: DataFrame, max_match: float) -> DataFrame:
    """Links whose endpoints both survive the node filter ``match <= max_match``."""
    kept = distinct_nodes(nodes).where(F.col("match").isNotNull() & (F.col("match") <= max_match)) \
        .select("graph_id", "id")
    return (links.join(kept.withColumnRenamed("id", "source"), ["graph_id", "source"], "left_semi")
            .join(kept.withColumnRenamed("id", "target"), ["graph_id", "target"], "left_semi")
            .select("graph_id", "pos", "source", "target"))


def query_nodes(nodes: DataFrame) -> DataFrame:
    """The query node of each graph: the id of the entry at position 0."""
    return nodes.where(F.col("pos") == 0).select("graph_id", F.col("id").alias("query_id"))


def adjacent_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct node ids linked to the graph's query node, in either direction."""
    q = query_nodes(nodes)
    with_q = links.join(q, "graph_id")
    out = with_q.where(F.col("source") == F.col("query_id")).select("graph_id", F.col("target").alias("id"))
    inc = with_q.where(F.col("target") == F.col("query_id")).select("graph_id", F.col("source").alias("id"))
    ids = distinct_nodes(nodes).select("graph_id", "id")
    return out.unionByName(inc).distinct().join(ids, ["graph_id", "id"], "left_semi")


def node_degree(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links in plus links out per node; repeats count each time, isolated nodes get 0."""
    ends = links.select("graph_id", F.explode(F.array("source", "target")).alias("id"))
    counts = ends.groupBy("graph_id", "id").agg(F.count(F.lit(1)).alias("degree"))
    n = distinct_nodes(nodes).select("graph_id", "id")
    return n.join(counts, ["graph_id", "id"], "left").select(
        "graph_id", "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def node_counts(nodes: DataFrame) -> DataFrame:
    """Nodes per labels string within each graph; null labels form their own group."""
    return distinct_nodes(nodes).groupBy("graph_id", "labels").agg(F.count(F.lit(1)).alias("nodes"))


def rank_attribute_values(nodes: DataFrame) -> DataFrame:
    """Values of every node attribute in each graph as text, ranked by how many nodes have them.

    Ties go to the smaller text, null last.  A match distance is written without
    trailing zeros, and features are joined by ','.
    """
    match = F.when(F.col("match").isNotNull(), F.regexp_replace(F.format_string("%.18f", "match"), r"\.?0+$", ""))
    values = {"name": F.col("name"), "labels": F.col("labels"), "match": match,
              "features": F.array_join("features", ",", "")}
    rows = distinct_nodes(nodes).select("graph_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), v.alias("value")) for a, v in values.items()])).alias("v"))
    counts = rows.groupBy("graph_id", "v.attribute", "v.value").agg(F.count(F.lit(1)).alias("nodes"))
    w = Window.partitionBy("graph_id", "attribute").orderBy(F.desc("nodes"), F.asc_nulls_last("value"))
    return counts.select("graph_id", "attribute", F.row_number().over(w).alias("rank"), "value", "nodes")


def rank_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes of each graph ranked by descending degree, ties by ascending id."""
    deg = node_degree(links, nodes)
    w = Window.partitionBy("graph_id").orderBy(F.col("degree").desc(), F.col("id").asc_nulls_last())
    return deg.select("graph_id", F.row_number().over(w).cast("int").alias("rank"), "id", "degree")


def exports_summary(docs: DataFrame) -> DataFrame:
    """Per document: parse status, entry and node counts, link counts, dangling links, query id."""
    g = F.from_json("body", "struct<nodes:array<struct<id:string>>,links:array<struct<source:string,target:string>>>")
    parsed = docs.select("graph_id", "has_nodes", "has_links", g.alias("g"))
    ids = F.transform(F.col("g.nodes"), lambda n: n["id"])
    links = F.when(F.col("has_links"), F.col("g.links")).otherwise(F.array())

    # few endpoints name no node, so links are compared with those instead of with every node
    ends = F.concat(F.transform(links, lambda l: l["source"]), F.transform(links, lambda l: l["target"]))
    missing = F.array_except(ends, ids)

    def unknown(v):
        return v.isNull() | F.coalesce(F.array_contains(missing, v), F.lit(False))

    dangling = F.size(F.filter(links, lambda l: unknown(l["source"]) | unknown(l["target"])))
    ok = F.col("has_nodes")
    return parsed.select(
        "graph_id", ok.alias("parse_ok"),
        F.when(ok, F.size(F.col("g.nodes"))).otherwise(0).cast("int").alias("node_entries"),
        F.when(ok, F.size(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())))).otherwise(0)
        .cast("int").alias("nodes"),
        F.when(ok, F.size(links)).otherwise(0).cast("int").alias("links"),
        F.when(ok, dangling).otherwise(0).cast("int").alias("dangling_links"),
        F.when(ok, F.try_element_at(ids, F.lit(1))).alias("query_id"))


def relationship_graph_nodes(rels: DataFrame, requests: DataFrame) -> DataFrame:
    """Star-graph nodes per request: the query node, then up to the node limit of others."""
    limits = requests.select("request_id", F.coalesce(F.col("node_limit"), F.lit(DEFAULT_NODE_LIMIT))
                             .alias("node_limit"), F.col("sha256").alias("q_sha256"))
    r = rels.join(limits, "request_id").where(F.length("q_sha256") == 64)
    is_query = F.col("sha256") == F.col("q_sha256")
    w = Window.partitionBy("request_id").orderBy(is_query.desc(), F.col("distance"), F.col("sha256"))
    ranked = r.withColumn("_n", F.row_number().over(w))
    kept = ranked.where(F.col("_n") <= F.col("node_limit") + 1)
    return kept.select("request_id", F.col("sha256").alias("id"), F.col("sha256").alias("name"),
                       F.array_join("labels", ",").alias("labels"), F.col("distance").alias("match"),
                       "features", is_query.alias("is_query"))


def graph_documents_from_nodes(nodes: DataFrame) -> DataFrame:
    """One node-link JSON document per request, links from the query node to the others."""
    node = F.struct("id", "name", "labels", "match", "features")
    grouped = nodes.groupBy("request_id").agg(
        F.max_by(F.col("id"), F.col("is_query").cast("int")).alias("query_id"),
        F.sort_array(F.collect_list(F.struct(
            (~F.col("is_query")).alias("k0"), F.col("match").alias("k1"), F.col("id").alias("k2"),
            node.alias("node")))).alias("ordered"))
    nodes_json = F.transform(F.col("ordered"), lambda e: e["node"])
    links = F.transform(F.filter(F.col("ordered"), lambda e: e["k0"]),
                        lambda e: F.struct(F.col("query_id").alias("source"), e["node"]["id"].alias("target")))
    return grouped.select("request_id", F.to_json(F.struct(nodes_json.alias("nodes"), links.alias("links")))
                          .alias("body"))
