"""Jobs over saved node-link graphs and the star graphs built from relationship lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainmap.operators import graphs as G
from strainmap.operators import similarity
from strainmap.plans.common import (load_taxonomy, next_version, output_path, run_clock, version_path,
                                    write_table)
from strainmap.sources import tables

#: Default search pattern for node names.
DEFAULT_PATTERN = "^00"
#: Default match-distance cut for induced subgraphs.
DEFAULT_MAX_MATCH = 5.0


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_documents(tables.read_table(spark, root, tables.GRAPH_EXPORTS))


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_nodes(_docs(spark, root))


def _links(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_links(_docs(spark, root))


def load_graph_exports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Node table of saved graphs; documents that fail to parse go to a quarantine table."""
    docs = _docs(spark, root)
    write_table(G.malformed_documents(docs), output_path(spark, "quarantine/graph_exports", warehouse))
    return G.graph_nodes(docs)


def load_graph_links(spark: SparkSession, root: str) -> DataFrame:
    """Link table of saved graphs."""
    return _links(spark, root)


def search_graph_nodes(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Flag nodes whose name matches a pattern, ignoring case."""
    return G.search_nodes(_nodes(spark, root), pattern)


def resolve_graph_links(spark: SparkSession, root: str) -> DataFrame:
    """Links with their endpoint node records; links to missing nodes are dropped."""
    docs = _docs(spark, root)
    return G.resolve_links(G.graph_links(docs), G.graph_nodes(docs))


def induced_graph_links(spark: SparkSession, root: str, max_match: float = DEFAULT_MAX_MATCH) -> DataFrame:
    """Links whose endpoints both pass a match-distance filter."""
    docs = _docs(spark, root)
    return G.induced_links(G.graph_links(docs), G.graph_nodes(docs), max_match)


def adjacent_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """One-hop neighbours of each graph's query node."""
    docs = _docs(spark, root)
    return G.adjacent_nodes(G.graph_links(docs), G.graph_nodes(docs))


def graph_node_degree(spark: SparkSession, root: str) -> DataFrame:
    """Degree of every node, isolated nodes included."""
    docs = _docs(spark, root)
    return G.node_degree(G.graph_links(docs), G.graph_nodes(docs))


def graph_node_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nodes per labels string in each graph."""
    return G.node_counts(_nodes(spark, root))


def rank_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Nodes of each graph ranked by degree, most connected first."""
    docs = _docs(spark, root)
    return G.rank_nodes(G.graph_links(docs), G.graph_nodes(docs))


def rank_graph_attribute_values(spark: SparkSession, root: str) -> DataFrame:
    """Values of every node attribute, match distances included, ranked by frequency in each graph."""
    return G.rank_attribute_values(_nodes(spark, root))


def graph_exports_summary(spark: SparkSession, root: str) -> DataFrame:
    """Parse status, size and dangling links of each saved graph."""
    return G.exports_summary(_docs(spark, root))


def relationship_graph(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Star graph per lookup request; one node-link JSON document per request is written."""
    requests = tables.read_table(spark, root, tables.LOOKUP_REQUESTS)
    rels = similarity.query_relationships(
        requests, tables.read_table(spark, root, tables.EMBEDDING_INDEX),
        tables.read_table(spark, root, tables.OBJECTS), load_taxonomy(spark, root))
    nodes = write_table(G.relationship_graph_nodes(rels, requests),
                        output_path(spark, "relationship_graph/nodes", warehouse))
    docs_path = output_path(spark, "relationship_graph/documents", warehouse)
    G.graph_documents_from_nodes(nodes).write.mode("errorifexists").json(
        version_path(docs_path, next_version(spark, docs_path, run_clock())))
    return nodes
