"""Exact 0-based ranks inside groups that may hold a large share of all rows.

A plain ``row_number()`` over ``partitionBy(group)`` puts a whole group in one
task.  Here rows are first split into buckets by a key that is monotone in the
sort order (a prefix of the sort column, or the high bits of a hash).  A
running sum over the small per-bucket count table gives each bucket's offset,
and a row number inside (group, bucket) completes the rank.  Every window then
spans one bucket, whatever the size of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_bucket(col: str, length: int = 3) -> Column:
    """Bucket key monotone in string order: the first ``length`` characters."""
    return F.substring(F.col(col), 1, length)


def hash_bucket(hash_col: str, bits: int = 12) -> Column:
    """Bucket key monotone in a signed 64-bit hash: its top ``bits`` bits."""
    return F.shiftright(F.col(hash_col), 64 - bits)


def ranks_within(df: DataFrame, group_cols: list[str], order_cols: list[str], bucket: Column) -> DataFrame:
    """Add ``_rank`` (0-based position by ``order_cols`` within the group) and ``_group_size``.

    ``bucket`` must be non-decreasing along ``order_cols`` within every group.
    """
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(whole).alias("_group_size"))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    ranked = keyed.withColumn("_local", F.row_number().over(local) - 1)
    return (ranked.join(offsets, group_cols + ["_bucket"])
            .withColumn("_rank", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def fold_of_rank(rank: Column, size: Column, n_folds: int) -> Column:
    """Fold of a 0-based rank when ``size`` rows are cut into ``n_folds`` consecutive runs,
    sizes differing by at most one, larger runs first."""
    q = F.floor(size / n_folds)
    rem = size - q * n_folds
    big = q + 1
    return F.when(rank < rem * big, F.floor(rank / big)).otherwise(
        rem + F.floor((rank - rem * big) / F.greatest(q, F.lit(1)))).cast("int")
