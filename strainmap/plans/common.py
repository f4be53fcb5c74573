"""Shared plumbing for jobs: loading inputs, versioned outputs and the run clock."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from strainmap.session import join_path, warehouse_root
from strainmap.sources import tables
from strainmap.sources.taxonomy import Taxonomy


def load_taxonomy(spark: SparkSession, root: str) -> Taxonomy:
    return Taxonomy.from_frame(tables.read_table(spark, root, tables.LABEL_TAXONOMY))


def output_path(spark: SparkSession, name: str, warehouse: str | None = None) -> str:
    """Location of a job's output table under the warehouse folder."""
    return join_path(warehouse or warehouse_root(spark), name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a Parquet table under ``path`` and return it read back.

    Earlier versions are never replaced or removed; readers take the newest one.
    """
    v = next_version(df.sparkSession, path, run_clock())
    return write_version(df, path, v)


def run_clock() -> int:
    """The run's as-of time in epoch seconds, fixed once per job."""
    return int(time.time())


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _filesystem(spark, path)
    return bool(fs.exists(jpath))


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers ``n`` of the folders ``<name>=<n>`` under ``path``, ascending."""
    if not path_exists(spark, path):
        return []
    fs, jpath = _filesystem(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return sorted(int(n[len(name) + 1:]) for n in names if n.startswith(f"{name}="))


def versions(spark: SparkSession, path: str, complete_only: bool = True) -> list[int]:
    """Versions stored under ``path`` as ``version=<n>`` folders, ascending.

    A version is complete once its write finished (its ``_SUCCESS`` marker exists).
    """
    return [v for v in numbered_folders(spark, path, "version")
            if not complete_only or path_exists(spark, join_path(version_path(path, v), "_SUCCESS"))]


def version_path(path: str, version: int) -> str:
    return join_path(path, f"version={version}")


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write a new version folder; earlier versions are left as they are."""
    target = version_path(path, version)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def read_latest(spark: SparkSession, path: str) -> tuple[int, DataFrame] | None:
    """The newest complete version under ``path`` and its rows, or None."""
    found = versions(spark, path)
    if not found:
        return None
    return found[-1], spark.read.parquet(version_path(path, found[-1]))


def next_version(spark: SparkSession, path: str, proposed: int) -> int:
    """A version number above every stored one, ``proposed`` when that is already so."""
    found = versions(spark, path, complete_only=False)
    return max([proposed] + [v + 1 for v in found])
