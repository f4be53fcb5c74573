"""Readers for the input tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainmap.session import join_path

#: Input tables of the workload.
OBJECTS = "objects"
SERVICE_INDEX = "service_index"
SERVICE_RESULTS = "service_results"
SERVICE_FEATURES = "service_features"
EMBEDDING_INDEX = "embedding_index"
LOOKUP_REQUESTS = "lookup_requests"
GRAPH_EXPORTS = "graph_exports"
VOCAB_LINES = "vocab_lines"
LABEL_TAXONOMY = "label_taxonomy"


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of appended files, with its batch schema.

    A table stored as a folder streams its files; a table stored as one file
    streams the files of its folder that carry the table's name.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
