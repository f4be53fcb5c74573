"""Relationship queries over the similarity index.

The index holds one row per sample: ``sha256``, ``embedding`` (the model's 29
logits) and ``labels`` (true label ids).  A relationship query finds the k
nearest samples to a requested one and keeps those with exactly its label set;
the label test follows the k cut, so k bounds the work per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainmap.functions.labels import label_set
from strainmap.functions.metadata import indicator_values, metadata_columns, metadata_map
from strainmap.operators.knn import Cells, knn_join
from strainmap.sources.taxonomy import NUM_LABELS, Taxonomy, label_names

#: Neighbours fetched per relationship request, before the label filter.
RELATIONSHIP_K = 500
#: Embedding width of the index.
EMBEDDING_DIM = NUM_LABELS


def request_queries(requests: DataFrame, index: DataFrame | Cells) -> DataFrame:
    """Requests matched exactly (no trimming or case folding) to their index row."""
    rows = index.rows if isinstance(index, Cells) else index
    idx = rows.select(F.col("sha256").alias("q_sha256"), F.col("embedding").alias("q_embedding"),
                       F.col("labels").alias("q_labels"))
    return requests.join(idx, requests["sha256"] == idx["q_sha256"], "inner").drop("sha256")


def nearest_neighbours(requests: DataFrame, index: DataFrame | Cells, k: int = RELATIONSHIP_K,
                       dim: int = EMBEDDING_DIM) -> DataFrame:
    """The k nearest index rows per request, query row first at rank 1."""
    q = request_queries(requests.select("request_id", "sha256"), index)
    nn = knn_join(q.select("request_id", "q_sha256", "q_embedding"),
                  index.select("sha256", "embedding"), k, query_keys=["request_id"], dim=dim)
    return nn.select("request_id", F.col("rank").cast("int"), "sha256", "distance")


def attach_metadata(rows: DataFrame, objects: DataFrame, indicators: str = "indicators") -> DataFrame:
    """Add ``features``: the requested metadata values of each row's sample ([] if unknown)."""
    valid = metadata_columns(objects)
    meta = objects.select(F.col("sha256").alias("_m_sha256"), metadata_map(objects).alias("_meta"))
    joined = rows.join(meta, rows["sha256"] == meta["_m_sha256"], "left")
    return joined.withColumn("features", indicator_values(F.col(indicators), F.col("_meta"), valid)) \
        .drop("_m_sha256", "_meta")


def lookup_metadata(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Requested metadata for every request whose id is an ``objects`` row."""
    valid = metadata_columns(objects)
    meta = objects.select("sha256", metadata_map(objects).alias("_meta"))
    joined = requests.select("request_id", "sha256", "indicators").join(meta, "sha256", "inner")
    return joined.select("request_id", "sha256",
                         indicator_values(F.col("indicators"), F.col("_meta"), valid).alias("features"))


def query_relationships(requests: DataFrame, index: DataFrame | Cells, objects: DataFrame,
                        taxonomy: Taxonomy, k: int = RELATIONSHIP_K,
                        dim: int = EMBEDDING_DIM) -> DataFrame:
    """Per request: the query row at distance 0, then same-label-set rows of its k nearest."""
    q = request_queries(requests.select("request_id", "sha256", "indicators"), index)
    nn = knn_join(q.select("request_id", "q_sha256", "q_embedding", "q_labels", "indicators"),
                  index.select("sha256", "embedding", "labels"), k,
                  query_keys=["request_id"], dim=dim, query_extra=["q_labels", "indicators"])
    is_query = F.col("sha256") == F.col("q_sha256")
    kept = nn.where(is_query | (label_set(F.col("labels")) == label_set(F.col("q_labels"))))
    kept = kept.select("request_id", "sha256", "indicators",
                       label_names(F.col("labels"), taxonomy).alias("labels"),
                       F.when(is_query, F.lit(0.0)).otherwise(F.col("distance")).alias("distance"))
    return attach_metadata(kept, objects).select("request_id", "sha256", "labels", "distance",
                                                 "features")
