"""Tables kept in hash buckets, so that an upsert rewrites only the buckets it touches.

A table lies under ``generation=<g>/buckets=<n>/version=<v>/bucket=<b>``.  An upsert adds
a version with the buckets it changed, and a rebuild starts a new generation, whose
number of buckets fits its rows; nothing stored is replaced.  The current rows of a bucket are those of its newest complete
version within the newest generation that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainmap.plans.common import numbered_folders, versions, version_path
from strainmap.session import join_path

#: Rows for which a new generation has one bucket, and the fewest and most buckets.
#: A bucket may fill many files, so these bound folders, not file sizes.
ROWS_PER_BUCKET = 50_000
FEWEST, MOST = 8, 4_096


def bucket_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def current_generation(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """Folder and number of buckets of the newest generation that holds a complete version."""
    for g in reversed(numbered_folders(spark, path, "generation")):
        for n in numbered_folders(spark, join_path(path, f"generation={g}"), "buckets"):
            base = join_path(path, f"generation={g}", f"buckets={n}")
            if versions(spark, base):
                return base, n
    return None


def current_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder with the current rows of every bucket that has any."""
    generation = current_generation(spark, path)
    found: dict[int, str] = {}
    if generation is not None:
        base, _ = generation
        for v in versions(spark, base):
            folder = version_path(base, v)
            found |= {b: join_path(folder, f"bucket={b}") for b in numbered_folders(spark, folder, "bucket")}
    return found


def read_buckets(spark: SparkSession, path: str, only: set[int] | None = None) -> DataFrame | None:
    """Current rows of the table, or of some buckets of it; None if there are none."""
    folders = [p for b, p in sorted(current_buckets(spark, path).items()) if only is None or b in only]
    return spark.read.parquet(*folders) if folders else None


def write_buckets(rows: DataFrame, path: str, key: str, rebuild: bool = False, like: str | None = None) -> None:
    """Store ``rows`` as the whole content of the buckets they fall into, or of the table if it is rebuilt.

    Rows are dealt out by ranges of bucket and key: a large bucket is shared by several
    tasks, and a task writes few files.  A new table has as many buckets as the one at ``like``.
    """
    spark = rows.sparkSession
    generation = None if rebuild else current_generation(spark, path)
    if generation is None:
        number = max([-1, *numbered_folders(spark, path, "generation")]) + 1
        model = current_generation(spark, like) if like else None
        count = model[1] if model else min(MOST, max(FEWEST, -(-rows.count() // ROWS_PER_BUCKET)))
        generation = join_path(path, f"generation={number}", f"buckets={count}"), count
    base, count = generation
    v = max([-1, *versions(spark, base, complete_only=False)]) + 1
    (rows.withColumn("bucket", bucket_of(key, count)).repartitionByRange("bucket", key)
     .write.partitionBy("bucket").parquet(version_path(base, v)))
