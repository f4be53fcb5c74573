"""The stored wide table: upserts write touched buckets only and equal a full rebuild."""

import os

from strainmap.operators import wide
from strainmap.plans import buckets, features
from strainmap.sources.tables import read_table

from conftest import sf_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_an_upsert_writes_touched_buckets_and_equals_a_rebuild(spark, scratch):
    log = read_table(spark, sf_dir("sf0.001"), "service_features")
    few = [r.sha256 for r in log.select("sha256").distinct().orderBy("sha256").limit(3).collect()]
    first, second = log.where("timestamp % 2 = 0"), log.where("timestamp % 2 = 1").where(log.sha256.isin(few))
    state, table = os.path.join(scratch, "state"), os.path.join(scratch, "wide")
    features.upsert_wide(spark, first, state, table)
    before = buckets.current_buckets(spark, table)
    features.upsert_wide(spark, second, state, table)
    after = buckets.current_buckets(spark, table)
    touched = {r[0] for r in second.select(buckets.bucket_of("sha256", buckets.current_generation(spark, table)[1])).distinct().collect()}
    assert touched and {b for b in after if after[b] != before.get(b)} == touched
    want = rows(wide.merge_wide_features(first.unionByName(second)))
    assert rows(buckets.read_buckets(spark, table)) == want
    features.upsert_wide(spark, second, state, table)  # a replay
    features.upsert_wide(spark, second.where("false"), state, table)
    assert rows(buckets.read_buckets(spark, table)) == want


def test_a_rebuild_hides_earlier_buckets_and_an_unfinished_version_is_not_read(spark, scratch):
    old = spark.range(1000).withColumnRenamed("id", "key")
    buckets.write_buckets(old, scratch + "/t", "key")
    buckets.write_buckets(old.where("key = 7"), scratch + "/t", "key", rebuild=True)
    os.makedirs(scratch + "/t/generation=1/buckets=8/version=1/bucket=0")
    os.makedirs(scratch + "/t/generation=2/buckets=8/version=0/bucket=0")
    assert [r.key for r in buckets.read_buckets(spark, scratch + "/t").collect()] == [7]
    assert buckets.read_buckets(spark, scratch + "/none") is None
