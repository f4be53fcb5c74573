"""Quality measures of a similarity index computed from its stored logits and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainmap.functions.labels import label_set
from strainmap.functions.vectors import (multi_hot, positive_positions,
                                         sigmoid_cross_entropy_sum, thresholded)
from strainmap.sources.taxonomy import NUM_LABELS, Taxonomy, label_names


def predicted_ids(embedding, n: int = NUM_LABELS):
    """Ascending positions whose logit is strictly positive."""
    return positive_positions(embedding, n)


def confusion_matrix(index: DataFrame, n: int = NUM_LABELS) -> DataFrame:
    """Full n x n grid: rows with ``predicted`` among its predictions and ``actual`` among its labels."""
    spark = index.sparkSession
    pairs = index.select(
        predicted_ids(F.col("embedding"), n).alias("p"),
        F.filter(F.array_distinct(F.col("labels")), lambda t: (t >= 0) & (t < n)).alias("t"))
    cells = (pairs.select(F.explode("p").alias("predicted"), "t")
             .select("predicted", F.explode("t").alias("actual"))
             .groupBy("predicted", "actual").agg(F.count(F.lit(1)).alias("samples")))
    grid = spark.range(n * n).select((F.col("id") / n).cast("int").alias("predicted"),
                                     F.pmod(F.col("id"), F.lit(n)).cast("int").alias("actual"))
    return (grid.join(cells, ["predicted", "actual"], "left")
            .select("predicted", "actual", F.coalesce("samples", F.lit(0)).cast("long").alias("samples")))


def sigmoid_loss(index: DataFrame, n: int = NUM_LABELS) -> DataFrame:
    """Mean sigmoid cross-entropy over rows and all n positions."""
    per_row = sigmoid_cross_entropy_sum(F.col("embedding"), multi_hot(F.col("labels"), n), n) / n
    return index.agg(F.count(F.lit(1)).alias("rows"), F.avg(per_row).alias("loss"))


def subset_accuracy(index: DataFrame, n: int = NUM_LABELS) -> DataFrame:
    """Share of rows whose thresholded logits equal their label vector at every position."""
    exact = (thresholded(F.col("embedding"), n) == multi_hot(F.col("labels"), n)).cast("long")
    agg = index.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(exact), F.lit(0)).alias("exact_matches"))
    return agg.select("rows", "exact_matches",
                      F.when(F.col("rows") > 0, F.col("exact_matches") / F.col("rows")).alias("accuracy"))


def index_predicted_labels(index: DataFrame, taxonomy: Taxonomy, n: int = NUM_LABELS) -> DataFrame:
    """Predicted ids and names per row, and whether the predicted set equals the true set."""
    pred = predicted_ids(F.col("embedding"), n)
    return index.select("sha256", "labels", pred.alias("predicted_ids")).select(
        "sha256", "predicted_ids",
        label_names(F.col("predicted_ids"), taxonomy).alias("predicted_names"),
        (label_set(F.col("predicted_ids")) == label_set(F.col("labels"))).alias("agrees"))


def label_set_centroids(index: DataFrame, dim: int = NUM_LABELS) -> DataFrame:
    """Per label set: size, mean embedding and mean distance to that mean."""
    rows = index.select(label_set(F.col("labels")).alias("label_set"), "embedding")
    means = rows.groupBy("label_set").agg(
        F.count(F.lit(1)).alias("samples"),
        F.array(*[F.avg(F.col("embedding")[i]) for i in range(dim)]).alias("centroid"))
    dist = F.sqrt(sum(((F.col("embedding")[i] - F.col("centroid")[i])
                       * (F.col("embedding")[i] - F.col("centroid")[i]) for i in range(dim)),
                      F.lit(0.0)))
    spread = rows.join(means.select("label_set", "centroid"), "label_set").groupBy("label_set").agg(
        F.avg(dist).alias("spread"))
    return means.join(spread, "label_set").select("label_set", "samples", "centroid", "spread")


def label_set_cooccurrence(index: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Pairs of label ids that occur together on one row, with their counts and names."""
    ids = label_set(F.col("labels"))
    pairs = index.select(ids.alias("ids")).select(F.explode(F.flatten(F.transform(
        F.col("ids"), lambda a: F.transform(F.filter(F.col("ids"), lambda b: b > a),
                                            lambda b: F.struct(a.alias("first_id"), b.alias("second_id"))))
    )).alias("p"))
    counts = pairs.groupBy(F.col("p.first_id").alias("first_id"), F.col("p.second_id").alias("second_id")) \
        .agg(F.count(F.lit(1)).alias("samples"))
    names = taxonomy.name_map()
    return counts.select("first_id", "second_id",
                         F.try_element_at(names, F.col("first_id")).alias("first_name"),
                         F.try_element_at(names, F.col("second_id")).alias("second_name"),
                         "samples")
