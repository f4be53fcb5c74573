"""Session helpers and the shared folders jobs write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Session setting naming the folder for staged, feature, model and index tables.
WAREHOUSE_CONF = "strainmap.warehouse"


def build_session(app_name: str = "strainmap", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark jobs that end inside leave no shuffle files, which otherwise stay until the Spark driver collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs keep their tables unless a path is passed explicitly."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/strainmap-warehouse"


def join_path(root: str, *parts: str) -> str:
    """Join path segments with '/', which works for local paths and URIs alike."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
