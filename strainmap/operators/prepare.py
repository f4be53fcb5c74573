"""Model inputs from the wide feature table: label filter, imputation, widths, scaling, encoding.

Training samples are those whose every label is a known family.  Feature
blocks are imputed with zeros, fixed to their widths, and the 197 dense values
are min-max scaled with statistics computed over the training rows in one
aggregation; those statistics are saved with the model so scoring scales the
same way.  Stratification, folds, oversampling and minibatches are ranks and
seeded hashes, so they do not depend on partitioning or input order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainmap.functions.reports import CUCKOO, FEATURE_WIDTHS, OBJDUMP, PEINFO, RICHHEADER
from strainmap.functions.vectors import fixed_width, multi_hot
from strainmap.operators.ranking import fold_of_rank, hash_bucket, prefix_bucket, ranks_within
from strainmap.sources.taxonomy import NUM_LABELS, Taxonomy, all_known_families, encode_labels

CNN_WIDTH = FEATURE_WIDTHS[CUCKOO]
DENSE_BLOCKS = (("features_objdump", FEATURE_WIDTHS[OBJDUMP]), ("features_peinfo", FEATURE_WIDTHS[PEINFO]),
                ("features_richheader", FEATURE_WIDTHS[RICHHEADER]))
DENSE_WIDTH = sum(w for _, w in DENSE_BLOCKS)
#: Folds for cross-validation, and the seeds of resampling and shuffling.
N_FOLDS = 3
OVERSAMPLE_SEED = 42
SHUFFLE_SEED = 0
BATCH_SIZE = 100
#: Draws generated per task when oversampling.
DRAWS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Scaler:
    """Per-position minimum and maximum of the dense block."""
    mins: tuple[float, ...]
    maxs: tuple[float, ...]

    def scale(self, dense: Column) -> Column:
        lo = F.array(*[F.lit(float(v)) for v in self.mins])
        span = F.array(*[F.lit(float(b - a)) for a, b in zip(self.mins, self.maxs)])
        return F.transform(dense, lambda x, i: F.when(F.try_element_at(span, i + 1) > 0,
                                                      (x - F.try_element_at(lo, i + 1))
                                                      / F.try_element_at(span, i + 1))
                           .otherwise(F.lit(0.0))).cast("array<float>")

    def to_rows(self) -> list[tuple[int, float, float]]:
        return [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(self.mins, self.maxs))]

    @classmethod
    def from_rows(cls, rows) -> Scaler:
        ordered = sorted(rows, key=lambda r: r[0])
        return cls(tuple(float(r[1]) for r in ordered), tuple(float(r[2]) for r in ordered))


def dense_block(df: DataFrame) -> Column:
    """objdump, peinfo and richheader blocks imputed, fixed to width and concatenated (197)."""
    return F.concat(*[fixed_width(F.col(c), w, "double") for c, w in DENSE_BLOCKS])


def cnn_block(df: DataFrame) -> Column:
    return fixed_width(F.col("features_cuckoo"), CNN_WIDTH, "int")


def training_rows(wide: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Samples whose labels are non-empty and all known families, with unscaled inputs."""
    kept = wide.where(all_known_families(F.col("labels"), taxonomy))
    ids = encode_labels(F.col("labels"), taxonomy)
    return kept.select("sha256", cnn_block(kept).alias("cnn_features"), dense_block(kept).alias("dense"),
                       ids.alias("label_ids"), "labels", "timestamp")


def scoring_rows(wide: DataFrame) -> DataFrame:
    """Every sample's unscaled inputs, with no label filter."""
    return wide.select("sha256", cnn_block(wide).alias("cnn_features"), dense_block(wide).alias("dense"))


def fit_scaler(rows: DataFrame) -> Scaler:
    """Per-position min and max over all rows (imputed zeros included).

    Positions are exploded and aggregated by position; partial aggregation
    leaves at most 197 rows per task before the shuffle.
    """
    stats = (rows.select(F.posexplode("dense").alias("pos", "x"))
             .groupBy("pos").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).collect())
    if not stats:
        return Scaler(tuple([0.0] * DENSE_WIDTH), tuple([0.0] * DENSE_WIDTH))
    by_pos = {int(r.pos): (float(r.lo), float(r.hi)) for r in stats}
    return Scaler(tuple(by_pos[i][0] for i in range(DENSE_WIDTH)), tuple(by_pos[i][1] for i in range(DENSE_WIDTH)))


def class_key(label_ids: Column) -> Column:
    """Stratification class: 100 * first id + second id."""
    return (F.try_element_at(label_ids, F.lit(1)) * 100 + F.try_element_at(label_ids, F.lit(2))).cast("int")


def model_inputs(rows: DataFrame, scaler: Scaler) -> DataFrame:
    """Scaled model inputs and multi-label targets."""
    return rows.select("sha256", "cnn_features", scaler.scale(F.col("dense")).alias("mlp_features"),
                       "label_ids", class_key(F.col("label_ids")).alias("class_key"),
                       multi_hot(F.col("label_ids"), NUM_LABELS).alias("target"))


def scaler_frame(spark, scaler: Scaler) -> DataFrame:
    return spark.createDataFrame(scaler.to_rows(), "pos int, min_value double, max_value double")


def class_counts(inputs: DataFrame) -> DataFrame:
    return inputs.groupBy("class_key").agg(F.count(F.lit(1)).alias("rows")).select(
        "class_key", F.floor(F.col("class_key") / 100).cast("int").alias("first_id"),
        F.pmod(F.col("class_key"), F.lit(100)).cast("int").alias("second_id"), "rows")


def stratified_folds(inputs: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Fold per sample: consecutive runs of each class in sha256 order, larger runs first."""
    ranked = ranks_within(inputs.select("sha256", "class_key"), ["class_key"], ["sha256"],
                          prefix_bucket("sha256"))
    return ranked.select("sha256", "class_key",
                         fold_of_rank(F.col("_rank"), F.col("_group_size"), n_folds).alias("fold"))


def _draws(train: DataFrame, seed: int) -> DataFrame:
    """Extra draws bringing every class up to the largest: (class_key, _rank, draw)."""
    sizes = train.groupBy("class_key").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    need = sizes.where(F.col("n") < largest).withColumn("draws", F.lit(largest) - F.col("n"))
    chunks = need.select("class_key", "n", "draws", F.explode(F.sequence(
        F.lit(0), ((F.col("draws") - 1) / DRAWS_PER_CHUNK).cast("long"))).alias("chunk"))
    draws = (chunks.repartition("class_key", "chunk")
             .select("class_key", "n", F.explode(F.sequence(
                 F.col("chunk") * DRAWS_PER_CHUNK,
                 F.least((F.col("chunk") + 1) * DRAWS_PER_CHUNK, F.col("draws")) - 1)).alias("draw")))
    return draws.select("class_key", F.pmod(F.xxhash64(F.lit(seed), "class_key", "draw"), F.col("n"))
                        .alias("_rank"), F.col("draw").cast("long"))


def oversample(folds: DataFrame, test_fold: int = 0, seed: int = OVERSAMPLE_SEED) -> DataFrame:
    """Copies per training sample after drawing each smaller class up to the largest class."""
    train = folds.where(F.col("fold") != test_fold).select("sha256", "class_key")
    ranked = ranks_within(train, ["class_key"], ["sha256"], prefix_bucket("sha256"))
    extra = _draws(train, seed).groupBy("class_key", "_rank").agg(F.count(F.lit(1)).alias("extra"))
    return (ranked.join(extra, ["class_key", "_rank"], "left")
            .select("sha256", "class_key", (F.coalesce("extra", F.lit(0)) + 1).cast("int").alias("copies")))


def balanced_rows(train: DataFrame, most: int, seed: int = OVERSAMPLE_SEED) -> tuple[DataFrame, int]:
    """A training set in which all classes weigh the same, and its size before it was bounded by ``most`` rows.

    Balanced, every class has as many rows as the largest.  If that is more than ``most``,
    each gives an equal part of ``most``: those with the smallest hashes, chosen before any
    row is copied.  Smaller classes are filled up by draws with replacement (``draw`` from 0;
    -1 for the rows themselves).
    """
    sizes = train.groupBy("class_key").agg(F.count(F.lit(1)).alias("n"))
    classes, largest = sizes.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    share = min(largest, max(1, most // max(1, classes)))
    by_hash = Window.partitionBy("class_key").orderBy(F.xxhash64(F.lit(seed), "sha256"), "sha256")
    chosen = train.withColumn("_place", F.row_number().over(by_hash)).where(F.col("_place") <= share)
    draws = sizes.where(F.col("n") < share).select(
        "class_key", "n", F.explode(F.sequence(F.lit(0), F.lit(share) - F.col("n") - 1)).alias("draw")).select(
        "class_key", F.col("draw").cast("long"),
        (F.pmod(F.xxhash64(F.lit(seed), "class_key", "draw"), F.col("n")) + 1).cast("int").alias("_place"))
    return (chosen.withColumn("draw", F.lit(-1).cast("long"))
            .unionByName(chosen.join(draws, ["class_key", "_place"])).drop("_place"), int(classes * largest))


def minibatches(inputs: DataFrame, batch_size: int = BATCH_SIZE, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Seeded shuffle cut into consecutive batches; the short last batch is dropped."""
    keyed = inputs.select("sha256", F.xxhash64(F.lit(seed), "sha256").alias("_h"))
    ranked = ranks_within(keyed.withColumn("_all", F.lit(0)), ["_all"], ["_h", "sha256"], hash_bucket("_h"))
    full = F.floor(F.col("_group_size") / batch_size) * batch_size
    return ranked.where(F.col("_rank") < full).select(
        "sha256", F.floor(F.col("_rank") / batch_size).cast("int").alias("batch"))
