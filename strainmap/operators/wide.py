"""The wide feature table: one row per sample, one feature column per service.

The long feature log is append-only; the wide table is derived from it.  For
each service the latest version is the maximum of ``struct(timestamp,
features, labels)`` - Spark orders structs field by field and arrays element
by element with a shorter prefix first and null lowest, which is exactly the
tie-break rule.  Labels and timestamp come from the latest of the four services'
versions, ties to the greatest service name.

Because a maximum is associative, the same per-sample state supports exact
incremental upserts: merging a new batch into the stored state gives what a
full rebuild over the whole log would give, late rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainmap.functions.metadata import utc_day
from strainmap.functions.reports import CUCKOO, FEATURE_SERVICES, FEATURE_WIDTHS

WIDE_COLUMNS = ["sha256", "features_cuckoo", "features_objdump", "features_peinfo",
                "features_richheader", "labels", "timestamp"]


def service_column(service: str) -> str:
    return f"features_{service.lower()}"


def _state_column(service: str) -> str:
    return f"_latest_{service.lower()}"


def _version():
    return F.struct("timestamp", "features", "labels")


def _latest():
    """The latest version over all services, ties to the greatest service name."""
    return F.greatest(*[F.when(F.col(_state_column(s)).isNotNull(), F.struct(
        F.col(_state_column(s))["timestamp"].alias("timestamp"), F.lit(s).alias("service_name"),
        F.col(_state_column(s))["labels"].alias("labels"))) for s in FEATURE_SERVICES])


def wide_state(long_rows: DataFrame) -> DataFrame:
    """Per sample: the latest version per service, as an orderable struct."""
    rows = long_rows.where(F.col("service_name").isin(*FEATURE_SERVICES))
    aggs = [F.max(F.when(F.col("service_name") == s, _version())).alias(_state_column(s))
            for s in FEATURE_SERVICES]
    return rows.groupBy("sha256").agg(*aggs)


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two states; equal to the state of both inputs' rows together."""
    cols = [_state_column(s) for s in FEATURE_SERVICES]
    return a.select("sha256", *cols).unionByName(b.select("sha256", *cols)).groupBy("sha256").agg(*[F.max(c).alias(c) for c in cols])


def wide_from_state(state: DataFrame) -> DataFrame:
    """The public wide table from its state."""
    cols = [F.col("sha256")]
    for s in FEATURE_SERVICES:
        feats = F.col(_state_column(s))["features"]
        if s == CUCKOO:
            feats = feats.cast("array<int>")
        cols.append(feats.alias(service_column(s)))
    cols += [_latest()["labels"].alias("labels"), _latest()["timestamp"].alias("timestamp")]
    return state.select(*cols)


def merge_wide_features(long_rows: DataFrame) -> DataFrame:
    """One row per sample with each service's latest features, labels and timestamp."""
    return wide_from_state(wide_state(long_rows))


def latest_rows(long_rows: DataFrame) -> DataFrame:
    """Each sample's latest row per feature service: sha256, service_name, features, labels, timestamp."""
    latest = (long_rows.where(F.col("service_name").isin(*FEATURE_SERVICES))
              .groupBy("sha256", "service_name").agg(F.max(_version()).alias("v")))
    return latest.select("sha256", "service_name", "v.features", "v.labels", "v.timestamp")


def label_conflicts(long_rows: DataFrame) -> DataFrame:
    """Samples whose latest rows across services disagree on labels."""
    state = wide_state(long_rows)
    latest = F.filter(F.array(*[F.col(_state_column(s)) for s in FEATURE_SERVICES]), lambda x: x.isNotNull())
    variants = F.array_distinct(F.transform(latest, lambda x: x["labels"]))
    return state.select("sha256", F.size(latest).cast("int").alias("services"),
                        F.size(variants).cast("int").alias("label_variants"),
                        _latest()["labels"].alias("merged_labels")) \
        .where(F.col("label_variants") >= 2)


def block_completeness(long_rows: DataFrame) -> DataFrame:
    """Per service: samples whose latest block is null, empty, short, long or all zeros."""
    rows = latest_rows(long_rows)
    width = F.coalesce(F.try_element_at(F.create_map(*[x for s, w in FEATURE_WIDTHS.items()
                                                       for x in (F.lit(s), F.lit(w))]),
                                        F.col("service_name")), F.lit(0))
    n = F.size("features")
    f = F.col("features")

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return rows.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("samples"),
        count_if(f.isNull()).alias("null_blocks"),
        count_if(f.isNotNull() & (n == 0)).alias("empty_blocks"),
        count_if(f.isNotNull() & (n > 0) & (n < width)).alias("short_blocks"),
        count_if(f.isNotNull() & (n > width)).alias("long_blocks"),
        count_if(f.isNotNull() & (n > 0) & F.coalesce(F.forall(f, lambda x: x == 0), F.lit(False)))
        .alias("all_zero_blocks"))


def version_history(long_rows: DataFrame) -> DataFrame:
    """Per (sample, service): rows, distinct timestamps, first and last, and whether features changed."""
    f = F.col("features")
    changed = ((F.max(f) != F.min(f))
               | (F.max(f.isNull().cast("int")) + F.max(f.isNotNull().cast("int")) == 2))
    return long_rows.groupBy("sha256", "service_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("timestamp").alias("versions"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.coalesce(changed, F.lit(False)).alias("changed"))


def samples_per_label_day(long_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct samples per (label, UTC day) of the feature log."""
    rows = long_rows.where(F.col("labels").isNotNull()).select(
        "sha256", utc_day(F.col("timestamp")).alias("day"), F.explode(F.array_distinct("labels")).alias("label"))
    return rows.groupBy("label", "day").agg(
        F.approx_count_distinct("sha256", rsd).cast("double").alias("approx_samples"))
