import pytest

from strainmap.plans import graphs as G
from strainmap.plans import query_sql

from conftest import sf_dir
from oracle import assert_matches

SQL_QUERIES = ["load_graph_exports", "load_graph_links", "search_graph_nodes", "resolve_graph_links",
               "induced_graph_links", "adjacent_graph_nodes", "graph_node_degree", "graph_node_counts",
               "rank_graph_nodes", "graph_exports_summary"]


def test_odd_graphs_documents_parse_or_quarantine(spark):
    odd = sf_dir("sf0.01").replace("sf0.01", "odd")
    assert_matches(G.graph_exports_summary(spark, odd), query_sql("graph_exports_summary"), odd)


def test_malformed_documents_are_set_aside(spark):
    from strainmap.operators import graphs as ops
    # made-up graph documents: valid, truncated, trailing text, nodes not a list, feature forms
    docs = [(1, '{"nodes": [{"id": "q", "features": "one"}, {"id": "a", "features": ["x", 2]}], '
                '"links": [{"source": "q", "target": "a"}, {"source": "q", "target": "zz"}]}'),
            (2, '{"nodes": [{"id": "q"}], "links": [{"source": "q"'),
            (3, '{"nodes": [{"id": "q"}]} trailing'),
            (4, '{"nodes": {"id": "q"}}')]
    df = spark.createDataFrame(docs, "graph_id long, body string").selectExpr(
        "graph_id", "current_timestamp() as exported_at", "body")
    d = ops.graph_documents(df)
    nodes = ops.graph_nodes(d).orderBy("graph_id", "pos").collect()
    assert [(r.graph_id, r.id, r.features) for r in nodes] == [(1, "q", ["one"]), (1, "a", ["x", "2"])]
    assert sorted(r.graph_id for r in ops.malformed_documents(d).collect()) == [2, 3, 4]
    summary = {r.graph_id: r for r in ops.exports_summary(d).collect()}
    assert summary[1].dangling_links == 1 and summary[1].query_id == "q" and summary[1].links == 2
    assert not summary[3].parse_ok and summary[3].nodes == 0 and summary[3].query_id is None
