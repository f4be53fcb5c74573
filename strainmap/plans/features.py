"""Jobs that extract feature rows and maintain the long and wide feature tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainmap.functions import reports as R
from strainmap.operators import features as X
from strainmap.operators import staging as S
from strainmap.operators import wide as Wd
from strainmap.plans import buckets, staging
from strainmap.plans.common import next_version, output_path, path_exists, run_clock, write_table, write_version
from strainmap.session import ensure_checkpoint_dir, join_path
from strainmap.sources import tables, vocab

LONG_TABLE = "features/long"
WIDE_STATE = "features/wide_state"
WIDE_TABLE = "features/wide"
SNAPSHOTS = "features/snapshots"
DELIVERIES = "features/deliveries"
CHECKPOINTS = "features/delivery_checkpoints"

_VOCAB_OF = {R.CUCKOO: vocab.API_CALLS, R.OBJDUMP: vocab.OPCODES}


def upsert_wide(spark: SparkSession, new_rows: DataFrame, state_path: str, wide_path: str | None = None) -> None:
    """Merge new long rows into the stored wide state, and publish the same buckets of the wide table.

    Only buckets that hold a sample of ``new_rows`` are read and written.  Merging the
    same rows again changes nothing.
    """
    ensure_checkpoint_dir(spark)
    state = Wd.wide_state(new_rows).checkpoint()
    if state.isEmpty():
        return
    current, touched = buckets.current_generation(spark, state_path), None
    if current:
        touched = {r[0] for r in state.select(buckets.bucket_of("sha256", current[1])).distinct().collect()}
        stored = buckets.read_buckets(spark, state_path, touched)
        state = state if stored is None else Wd.merge_states(stored, state)
    buckets.write_buckets(state, state_path, "sha256")
    if wide_path:
        merged = buckets.read_buckets(spark, state_path, touched)
        buckets.write_buckets(Wd.wide_from_state(merged), wide_path, "sha256", like=state_path)


def append_long(spark: SparkSession, rows: DataFrame, run: str, warehouse: str | None = None) -> None:
    """Append the feature rows of one run to the long table; a run that is already there adds nothing."""
    path = join_path(output_path(spark, LONG_TABLE, warehouse), f"run={run}")
    if not path_exists(spark, join_path(path, "_SUCCESS")):
        rows.write.mode("append").partitionBy("service_name").parquet(path)


def extract_service(spark: SparkSession, root: str, service: str, as_of: int | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Stage, extract, append to the long table and upsert the wide table for one service."""
    as_of = run_clock() if as_of is None else as_of
    staged = staging.stage_reports(spark, root, service, warehouse)
    ids = None
    if service in _VOCAB_OF:
        ids = vocab.shared_vocabulary(tables.read_table(spark, root, tables.VOCAB_LINES), _VOCAB_OF[service])
    rows = X.extract_features(staged, service, as_of, ids)
    run_path = output_path(spark, f"features/runs/{service}/as_of={as_of}", warehouse)
    written = write_table(rows, run_path)
    append_long(spark, written.drop("parse_ok"), f"{service}-{as_of}", warehouse)
    upsert_wide(spark, written.drop("parse_ok"), output_path(spark, WIDE_STATE, warehouse),
                output_path(spark, WIDE_TABLE, warehouse))
    return written.select(*X.FEATURE_COLUMNS)


def extract_cuckoo_features(spark: SparkSession, root: str, as_of: int | None = None,
                            warehouse: str | None = None) -> DataFrame:
    """Staged CUCKOO reports to labelled rows of 150 API-call ids."""
    return extract_service(spark, root, R.CUCKOO, as_of, warehouse)


def extract_objdump_features(spark: SparkSession, root: str, as_of: int | None = None,
                             warehouse: str | None = None) -> DataFrame:
    """Staged objdump reports to labelled rows of 100 opcode ids."""
    return extract_service(spark, root, R.OBJDUMP, as_of, warehouse)


def extract_peinfo_features(spark: SparkSession, root: str, as_of: int | None = None,
                            warehouse: str | None = None) -> DataFrame:
    """Staged peinfo reports to labelled rows of 16 section values plus the build stamp."""
    return extract_service(spark, root, R.PEINFO, as_of, warehouse)


def extract_richheader_features(spark: SparkSession, root: str, as_of: int | None = None,
                                warehouse: str | None = None) -> DataFrame:
    """Staged Rich-header reports to labelled rows of 80 compiler-id values."""
    return extract_service(spark, root, R.RICHHEADER, as_of, warehouse)


def rebuild_feature_store(spark: SparkSession, root: str, as_of: int | None = None,
                          warehouse: str | None = None) -> DataFrame:
    """Stage and extract the reports of all feature services at once, and start the wide table anew from them.

    Results that cannot be decompressed go to a quarantine table.
    """
    as_of = run_clock() if as_of is None else as_of
    results = tables.read_table(spark, root, tables.SERVICE_RESULTS)
    write_table(S.undecodable_reports(results, *R.FEATURE_SERVICES), output_path(spark, "quarantine/undecodable", warehouse))
    staged = write_table(staging.staged_reports(spark, root, *R.FEATURE_SERVICES),
                         output_path(spark, "staged/feature_services", warehouse))
    lines = tables.read_table(spark, root, tables.VOCAB_LINES)
    parts = [X.extract_features(staged.where(F.col("service_name") == s), s, as_of,
                                vocab.shared_vocabulary(lines, _VOCAB_OF[s]) if s in _VOCAB_OF else None)
             for s in R.FEATURE_SERVICES]
    rows = write_table(reduce(DataFrame.unionByName, parts),
                       output_path(spark, f"features/runs/all/as_of={as_of}", warehouse)).drop("parse_ok")
    append_long(spark, rows, f"all-{as_of}", warehouse)
    state_path, wide_path = output_path(spark, WIDE_STATE, warehouse), output_path(spark, WIDE_TABLE, warehouse)
    buckets.write_buckets(Wd.wide_state(rows), state_path, "sha256", rebuild=True)
    state = buckets.read_buckets(spark, state_path)
    if state is None:
        return Wd.merge_wide_features(rows)
    buckets.write_buckets(Wd.wide_from_state(state), wide_path, "sha256", rebuild=True, like=state_path)
    return buckets.read_buckets(spark, wide_path)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.SERVICE_FEATURES)


def wide_features(spark: SparkSession, root: str) -> DataFrame:
    """The wide table derived from the feature log (nothing written)."""
    return Wd.merge_wide_features(_log(spark, root))


def merge_wide_features(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fold the long feature log into one row per sample and write the wide table."""
    return write_table(wide_features(spark, root), output_path(spark, "features/merged_wide", warehouse))


def feature_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per sample and service: writes, distinct versions, first and last time, and change."""
    return Wd.version_history(_log(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose latest rows per service disagree on labels."""
    return Wd.label_conflicts(_log(spark, root))


def feature_block_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per service: missing, empty, short, long and all-zero latest blocks."""
    return Wd.block_completeness(_log(spark, root))


def approx_samples_per_family(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct samples per label and UTC day of the feature log."""
    return Wd.samples_per_label_day(_log(spark, root))


def snapshot_training_data(spark: SparkSession, root: str, version: int | None = None,
                           warehouse: str | None = None) -> DataFrame:
    """Freeze the complete wide table as a new snapshot version; older versions stay."""
    path = output_path(spark, SNAPSHOTS, warehouse)
    v = next_version(spark, path, version or run_clock())
    snap = wide_features(spark, root).withColumn("version", F.lit(v).cast("long"))
    return write_version(snap, path, v).withColumn("version", F.lit(v).cast("long"))


def read_checkpoint(spark: SparkSession, path: str) -> int | None:
    """The stored delivery checkpoint (epoch seconds), or None when none is stored."""
    if not path_exists(spark, path):
        return None
    row = spark.read.parquet(path).agg(F.max_by("checkpoint", "sequence").alias("c")).first()
    return None if row is None or row.c is None else int(row.c)


def store_checkpoint(spark: SparkSession, path: str, checkpoint: int) -> None:
    """Append a checkpoint; the highest sequence number is the current one."""
    last = spark.read.parquet(path).agg(F.max("sequence")).first()[0] if path_exists(spark, path) else None
    spark.createDataFrame([(int(checkpoint), run_clock(), (last or 0) + 1)],
                          "checkpoint long, stored_at long, sequence long").coalesce(1).write.mode("append").parquet(path)


def deliver(spark: SparkSession, root: str, consumer: str, checkpoint: int | None = None,
            warehouse: str | None = None) -> tuple[DataFrame, Callable[[], None]]:
    """Write the wide rows that ``consumer`` hasn't had yet, and return them with a function that confirms them.

    Each consumer has a checkpoint of its own.  It moves to the newest delivered row only
    when the consumer confirms, so that rows of a failed run are delivered again.
    """
    path = join_path(output_path(spark, CHECKPOINTS, warehouse), consumer)
    stored = read_checkpoint(spark, path) if checkpoint is None else checkpoint
    wide = wide_features(spark, root)
    delta = wide if stored is None else wide.where(F.col("timestamp") > F.lit(stored))
    written = write_table(delta, output_path(spark, DELIVERIES, warehouse))

    def confirm() -> None:
        newest = written.agg(F.max("timestamp")).first()[0]
        if newest is not None or checkpoint is not None:
            store_checkpoint(spark, path, checkpoint if newest is None else newest)

    return written, confirm


def fetch_training_delta(spark: SparkSession, root: str, checkpoint: int | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Wide rows newer than the stored checkpoint; the checkpoint advances after the write."""
    written, confirm = deliver(spark, root, "export", checkpoint, warehouse)
    confirm()
    return written
