"""Exactly-once outputs of ``foreachBatch`` without overwriting anything.

A micro-batch may run more than once (a restart replays the last uncommitted
batch).  Each run appends its rows tagged with the batch id and a fresh
attempt id, then appends a commit record.  Readers keep, per batch, the rows
of one committed attempt (the smallest id), so a replay neither loses nor
repeats rows, and no earlier output is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainmap.plans.common import path_exists
from strainmap.session import join_path


class BatchLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.data = join_path(path, "data")
        self.commits = join_path(path, "commits")

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        attempt = uuid.uuid4().hex
        tagged = df.withColumn("_batch", F.lit(int(batch_id)).cast("long")).withColumn("_attempt", F.lit(attempt))
        writer = tagged.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.data)
        self.spark.createDataFrame([(int(batch_id), attempt)], "_batch long, _attempt string") \
            .coalesce(1).write.mode("append").parquet(self.commits)

    def committed(self) -> DataFrame | None:
        if not path_exists(self.spark, self.commits):
            return None
        return self.spark.read.parquet(self.commits).groupBy("_batch").agg(F.min("_attempt").alias("_attempt"))

    def read(self, keep_batch: bool = False) -> DataFrame | None:
        """Rows of the committed attempt of every batch, or None when nothing is committed."""
        commits = self.committed()
        if commits is None or not path_exists(self.spark, self.data):
            return None
        rows = self.spark.read.parquet(self.data).join(commits, ["_batch", "_attempt"], "left_semi")
        return rows.drop("_attempt") if keep_batch else rows.drop("_batch", "_attempt")
