"""Jobs answering relationship lookups from analysts against the similarity index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainmap.operators import similarity
from strainmap.operators.knn import Cells
from strainmap.plans.common import load_taxonomy
from strainmap.plans.model import build_similarity_index, stored_cells
from strainmap.sources import tables


def query_relationships(spark: SparkSession, root: str, k: int = similarity.RELATIONSHIP_K,
                        index: DataFrame | Cells | None = None) -> DataFrame:
    """Each lookup request's query sample plus same-label-set samples among its k nearest.

    ``index`` is a saved similarity index; by default the table ``embedding_index`` is read.
    """
    return similarity.query_relationships(
        tables.read_table(spark, root, tables.LOOKUP_REQUESTS),
        tables.read_table(spark, root, tables.EMBEDDING_INDEX) if index is None else index,
        tables.read_table(spark, root, tables.OBJECTS),
        load_taxonomy(spark, root), k=k)


def answer_lookups_from_built_index(spark: SparkSession, root: str, index_path: str | None = None,
                                    warehouse: str | None = None) -> DataFrame:
    """Answer all lookup requests from an index that this library built.

    ``index_path`` names the table of one index version.  By default the newest index of
    the warehouse answers, by its stored search cells; if there is none, one is built first.
    """
    if index_path:
        return query_relationships(spark, root, index=spark.read.parquet(index_path))
    cells = stored_cells(spark, warehouse)
    if cells is None:
        build_similarity_index(spark, root, warehouse)
        cells = stored_cells(spark, warehouse)
    return query_relationships(spark, root, index=cells)


def nearest_neighbours(spark: SparkSession, root: str, k: int = similarity.RELATIONSHIP_K) -> DataFrame:
    """The k nearest indexed samples to each requested sample, before any label filter."""
    return similarity.nearest_neighbours(
        tables.read_table(spark, root, tables.LOOKUP_REQUESTS),
        tables.read_table(spark, root, tables.EMBEDDING_INDEX), k=k)


def lookup_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Caller-chosen metadata of the requested samples; invalid column names are skipped."""
    return similarity.lookup_metadata(
        tables.read_table(spark, root, tables.LOOKUP_REQUESTS),
        tables.read_table(spark, root, tables.OBJECTS))
