"""Staging: join the service index with sample tags and compressed reports, then gunzip and dedupe.

Identical compressed reports are removed before anything else (a partial
aggregation that absorbs a hot sample's repeated rows), the narrow index and
tag tables are joined before the report blobs, and only surviving blobs are
decompressed.  A final distinct over the text removes different encodings of
the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainmap.functions.reports import EMPTY_YARA_REPORT, gunzip_text


def _spread(text: DataFrame) -> DataFrame:
    """Hash-partition report texts by (sample, text) over the configured shuffle partitions.

    The distinct that follows reuses this partitioning (its keys include both),
    the parsing after it gets one task per partition instead of a few coalesced
    ones, and a sample with many distinct reports is spread over many tasks.
    """
    n = int(text.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return text.repartition(n, "sha256", "results")


def service_index(index: DataFrame, *services: str) -> DataFrame:
    """Distinct samples that services analysed; their names match exactly."""
    return index.where(F.col("service_name").isin(*services)).select("sha256", "service_name").distinct()


def service_reports(results: DataFrame, *services: str) -> DataFrame:
    """Distinct non-null compressed reports of some services."""
    return (results.where(F.col("service_name").isin(*services) & F.col("results").isNotNull())
            .select("sha256", "service_name", "results").distinct())


def tagged_text(index: DataFrame, objects: DataFrame, reports: DataFrame, *services: str) -> DataFrame:
    """Decompressed text and tags of those compressed reports, batch or stream, that can be staged."""
    tagged = service_index(index, *services).join(objects.select("sha256", "source_tags"), "sha256")
    text = reports.join(tagged, ["sha256", "service_name"]).select(
        "sha256", "service_name", gunzip_text(F.col("results")).alias("results"), "source_tags")
    return text.where(F.col("results").isNotNull())


def stage_services(index: DataFrame, objects: DataFrame, results: DataFrame, *services: str) -> DataFrame:
    """Tagged, decompressed, distinct reports of some services, in one pass over the reports."""
    return _spread(tagged_text(index, objects, service_reports(results, *services), *services)).distinct()


def stage_yara(index: DataFrame, results: DataFrame, service: str = "yara") -> DataFrame:
    """Distinct decompressed YARA reports other than the exact empty report; no tags."""
    blobs = service_reports(results, service).join(service_index(index, service), ["sha256", "service_name"])
    text = blobs.select("sha256", "service_name", gunzip_text(F.col("results")).alias("results"))
    return _spread(text.where(F.col("results").isNotNull() & (F.col("results") != EMPTY_YARA_REPORT))).distinct()


def undecodable_reports(results: DataFrame, *services: str) -> DataFrame:
    """Distinct non-null results of some services that are not gzip-compressed text, as they came."""
    reports = service_reports(results, *services)
    return reports.withColumn("_text", gunzip_text(F.col("results"))).where(F.col("_text").isNull()).drop("_text")


def duplicate_content(results: DataFrame) -> DataFrame:
    """Report texts shared by two or more samples within a service; only digests of the texts are shuffled."""
    digests = results.where(F.col("results").isNotNull()).select(
        "service_name", "sha256", F.sha2(gunzip_text(F.col("results")).cast("binary"), 256).alias("content_sha256"))
    per_sample = (digests.where(F.col("content_sha256").isNotNull())
                  .groupBy("service_name", "content_sha256", "sha256").agg(F.count(F.lit(1)).alias("copies")))
    return per_sample.groupBy("service_name", "content_sha256").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("copies").cast("long").alias("rows"),
        F.min("sha256").alias("first_sha256")).where(F.col("samples") >= 2)


def service_coverage(index: DataFrame, results: DataFrame, objects: DataFrame) -> DataFrame:
    """Per service name: announced, reported, known and stageable samples, and orphan reports."""
    idx = index.select("service_name", "sha256").distinct()
    rep = results.where(F.col("results").isNotNull()).select("service_name", "sha256").distinct()
    obj = objects.select("sha256").distinct()
    flags = (idx.join(rep.withColumn("has_report", F.lit(1)), ["service_name", "sha256"], "left")
             .join(obj.withColumn("has_object", F.lit(1)), "sha256", "left"))
    announced = flags.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("indexed"),
        F.count("has_report").alias("with_report"),
        F.count("has_object").alias("with_object"),
        F.count(F.when(F.col("has_report").isNotNull() & F.col("has_object").isNotNull(), 1)).alias("staged"))
    orphans = rep.join(idx, ["service_name", "sha256"], "left_anti").groupBy("service_name").agg(
        F.count(F.lit(1)).alias("orphan_reports"))
    return (announced.join(orphans, "service_name", "full")
            .select("service_name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("indexed", "with_report", "with_object", "staged", "orphan_reports")]))
