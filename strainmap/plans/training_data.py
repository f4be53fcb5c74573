"""Jobs that turn the wide feature table into model inputs and training splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainmap.network import store
from strainmap.operators import prepare as P
from strainmap.plans.common import load_taxonomy, output_path, run_clock, version_path
from strainmap.plans.features import wide_features
from strainmap.session import join_path
from strainmap.sources import tables, vocab
from strainmap.sources.taxonomy import Taxonomy

MODELS = "models"


def training_rows(spark: SparkSession, root: str, taxonomy: Taxonomy | None = None) -> DataFrame:
    return P.training_rows(wide_features(spark, root), taxonomy or load_taxonomy(spark, root))


def training_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, P.Scaler]:
    """Scaled model inputs of every training sample, and the scaler fitted on them."""
    rows = training_rows(spark, root)
    scaler = P.fit_scaler(rows)
    return P.model_inputs(rows, scaler), scaler


def build_training_set(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Model inputs and multi-label targets; the scaling statistics are saved for the model trained on them."""
    inputs, scaler = training_inputs(spark, root)
    store.save_scaler(spark, scaler, output_path(spark, MODELS, warehouse), run_clock())
    return inputs


def scaler_statistics(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per-position minimum and maximum of the 197 dense training values, saved for scoring."""
    scaler = P.fit_scaler(training_rows(spark, root))
    models = output_path(spark, MODELS, warehouse)
    v = store.save_scaler(spark, scaler, models, run_clock())
    return spark.read.parquet(version_path(join_path(models, "scalers"), v))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Training samples per stratification class."""
    rows = training_rows(spark, root)
    return P.class_counts(rows.select(P.class_key(F.col("label_ids")).alias("class_key")))


def _keys(spark: SparkSession, root: str) -> DataFrame:
    rows = training_rows(spark, root)
    return rows.select("sha256", P.class_key(F.col("label_ids")).alias("class_key"))


def stratified_folds(spark: SparkSession, root: str, n_folds: int = P.N_FOLDS) -> DataFrame:
    """Deterministic stratified fold of every training sample."""
    return P.stratified_folds(_keys(spark, root), n_folds)


def oversample_classes(spark: SparkSession, root: str, test_fold: int = 0,
                       seed: int = P.OVERSAMPLE_SEED) -> DataFrame:
    """Copies per training sample of one fold after balancing classes to the largest."""
    return P.oversample(P.stratified_folds(_keys(spark, root)), test_fold, seed)


def training_minibatches(spark: SparkSession, root: str, batch_size: int = P.BATCH_SIZE,
                         seed: int = P.SHUFFLE_SEED) -> DataFrame:
    """Seeded shuffle of training samples cut into full minibatches."""
    return P.minibatches(_keys(spark, root), batch_size, seed)


def api_call_profile_by_family(spark: SparkSession, root: str) -> DataFrame:
    """API-call ids per family in the model's API-call inputs: occurrences, samples and token."""
    taxonomy = load_taxonomy(spark, root)
    rows = training_rows(spark, root, taxonomy)
    fam = taxonomy.family_id_map()
    per = rows.select("sha256", F.explode(F.array_distinct(F.filter("labels", lambda l: F.map_contains_key(fam, l))))
                      .alias("family"), "cnn_features")
    hits = per.select("family", "sha256", F.explode("cnn_features").alias("api_id")).where(F.col("api_id") != 0)
    per_sample = hits.groupBy("family", "api_id", "sha256").agg(F.count(F.lit(1)).alias("n"))
    prof = per_sample.groupBy("family", "api_id").agg(F.sum("n").alias("occurrences"),
                                                      F.count(F.lit(1)).alias("samples"))
    tokens = vocab.vocabulary_table(tables.read_table(spark, root, tables.VOCAB_LINES)) \
        .where(F.col("vocab") == vocab.API_CALLS).select(F.col("token_id").alias("api_id"),
                                                          F.col("token").alias("api_token"))
    return prof.join(tokens, "api_id", "left").select(
        "family", F.col("api_id").cast("int"), "api_token", F.col("occurrences").cast("long"),
        F.col("samples").cast("long"))


def unindexed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Training-eligible samples missing from the similarity index, to embed at the next refresh."""
    rows = training_rows(spark, root)
    index = tables.read_table(spark, root, tables.EMBEDDING_INDEX).select("sha256")
    return rows.join(index, "sha256", "left_anti").select("sha256", "timestamp")
