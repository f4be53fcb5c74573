"""Feature extraction from staged reports, and analyses of what the reports contain.

Extraction keeps rows whose tags are present and not benign, parses tags into
labels, and turns each report into its service's fixed-width block: 150
API-call ids (CUCKOO), 100 opcode ids (objdump), 16 section values plus the
build stamp (peinfo), or 80 compiler-id values (richheader).
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainmap.functions import reports as R
from strainmap.functions.labels import keeps_for_extraction, parse_labels
from strainmap.operators.ranking import prefix_bucket, ranks_within
from strainmap.sources.taxonomy import Taxonomy

FEATURE_COLUMNS = ["sha256", "service_name", "features", "labels", "timestamp", "parse_ok"]


def extract_features(staged: DataFrame, service: str, as_of: int,
                     vocabulary: Broadcast[dict[str, int]] | None = None) -> DataFrame:
    """Labelled feature rows of one service's staged reports, stamped with ``as_of``."""
    kept = staged.where(keeps_for_extraction(F.col("source_tags")))
    report, block = R.report_features(service, F.col("results"), vocabulary)
    parsed = kept.select("sha256", "service_name", "source_tags", report.alias("p"))
    features, ok = block(F.col("p"))
    return parsed.select("sha256", "service_name", features.alias("features"),
                         parse_labels(F.col("source_tags")).alias("labels"),
                         F.lit(as_of).cast("long").alias("timestamp"), ok.alias("parse_ok"))


def parse_failures(staged: DataFrame) -> DataFrame:
    """Staged reports of the feature services (no tag filter) that cannot be read as their service's format."""
    return staged.where(F.col("service_name").isin(*R.FEATURE_SERVICES)).where(
        ~R.is_readable(F.col("service_name"), F.col("results"))).select(
        "service_name", "sha256", F.length("results").cast("int").alias("chars"), "results")


def unknown_tokens(tokens: DataFrame, known: DataFrame) -> DataFrame:
    """Tokens (one row per occurrence: report_id, sha256, token) that the table ``known`` lacks."""
    missing = tokens.where(F.col("token").isNotNull()).join(known.select("token"), "token", "left_anti")
    return missing.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"),
                                        F.countDistinct("report_id").alias("reports"),
                                        F.countDistinct("sha256").alias("samples"))


def api_call_occurrences(staged: DataFrame) -> DataFrame:
    """Every api_call Result in every readable CUCKOO report, one row per occurrence."""
    p = staged.select("sha256", F.xxhash64("sha256", "results").alias("report_id"),
                      R.parse_cuckoo(F.col("results")).alias("p"))
    return p.where(F.col("p.ok")).select("report_id", "sha256", F.explode("p.calls").alias("token"))


def opcode_occurrences(staged: DataFrame) -> DataFrame:
    """Every opcode in every readable objdump report, one row per occurrence."""
    p = staged.select("sha256", F.xxhash64("sha256", "results").alias("report_id"),
                      R.parse_objdump(F.col("results")).alias("p"))
    return p.where(F.col("p.ok")).select("report_id", "sha256", F.explode(F.flatten("p.blocks")).alias("token"))


def _families(labels: Column, taxonomy: Taxonomy) -> Column:
    fam = taxonomy.family_id_map()
    return F.array_distinct(F.filter(labels, lambda l: F.map_contains_key(fam, l)))


def family_rows(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Staged rows kept by extraction, once per family among their labels."""
    kept = df.where(keeps_for_extraction(F.col("source_tags")))
    return kept.withColumn("family", F.explode(_families(parse_labels(F.col("source_tags")), taxonomy)))


def pe_compile_times(staged: DataFrame, objects: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Build-stamp range per family, with zeroed and future stamps counted.

    A stamp too large for 64 bits counts as a report, but not in the range or as a future stamp.
    """
    p = staged.select("sha256", "source_tags", R.parse_peinfo(F.col("results")).alias("p"))
    stamp = R.hex_stamp(F.col("p.stamp"))
    readable = p.where(F.col("p.json_ok") & stamp.isNotNull()).withColumn("stamp", stamp.try_cast("long"))
    rows = family_rows(readable, taxonomy).join(
        objects.select("sha256", F.unix_seconds("first_seen").alias("first_seen_s")), "sha256", "left")
    return rows.groupBy("family").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("sha256").alias("samples"),
        F.min("stamp").alias("min_stamp"), F.max("stamp").alias("max_stamp"),
        F.count(F.when(F.col("stamp") == 0, 1)).alias("zero_stamps"),
        F.count(F.when(F.col("stamp") > F.col("first_seen_s"), 1)).alias("future_stamps"))


def section_entropy(staged: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Average and maximum entropy of each tracked PE section per family."""
    p = staged.select("sha256", "source_tags", R.parse_peinfo(F.col("results")).alias("p")) \
        .where(F.col("p.json_ok") & F.col("p.has_sections"))
    per_section = F.array(*[
        F.struct(F.lit(short).alias("section"), R.last_section(F.col("p.sections"), full).alias("s"))
        for full, short in zip(R.PE_SECTIONS, R.PE_SECTION_NAMES)])
    rows = family_rows(p, taxonomy).select("family", F.explode(per_section).alias("x")) \
        .where(F.col("x.s").isNotNull())
    return rows.groupBy("family", F.col("x.section").alias("section")).agg(
        F.count(F.lit(1)).alias("reports"), F.avg("x.s.entropy").alias("avg_entropy"),
        F.max("x.s.entropy").alias("max_entropy"))


def rich_header_toolchains(staged: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Compiler product ids per family: entries, total count and samples, with no width cut."""
    p = staged.select("sha256", "source_tags", R.parse_richheader(F.col("results")).alias("p")) \
        .where(F.col("p.ok") & F.col("p.has_cmpids"))
    rows = family_rows(p, taxonomy).select("family", "sha256", F.explode("p.entries").alias("e"))
    return rows.groupBy("family", F.col("e.pid").cast("long").alias("pid")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(F.col("e.cnt").cast("long")).alias("total_count"),
        F.countDistinct("sha256").alias("samples"))


def vocabulary_lines(tokens: DataFrame, vocab: str) -> DataFrame:
    """A vocabulary of all tokens (one row per occurrence), with a line number for each in the order of tokens.

    Tokens that are empty or hold a line break cannot be lines and are left out.
    """
    counts = (tokens.where((F.col("token") != "") & ~F.col("token").rlike(r"[\n\r]"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("sha256").alias("samples"))
              .withColumn("vocab", F.lit(vocab)))
    return ranks_within(counts, ["vocab"], ["token"], prefix_bucket("token")).select(
        "vocab", F.col("_rank").cast("int").alias("line_no"), "token", "occurrences", "samples")


def shared_indicators(staged: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Sandbox events other than api calls that reports of two or more samples hold, with the samples' families."""
    events = staged.select("sha256", "source_tags", F.explode(R.sandbox_indicators(F.col("results"))).alias("e"))
    families = F.when(keeps_for_extraction(F.col("source_tags")), _families(parse_labels(F.col("source_tags")), taxonomy))
    per_sample = events.groupBy("e.subtype", "e.result", "sha256").agg(
        F.count(F.lit(1)).alias("n"), F.first("source_tags").alias("source_tags"))
    return per_sample.groupBy("subtype", "result").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("n").alias("occurrences"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort(families))))).alias("families")) \
        .where(F.col("samples") >= 2)


def yara_rule_families(staged_yara: DataFrame, objects: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per rule and family: samples of the family that the rule hit, and their share of all samples it hit."""
    hits = (staged_yara.select("sha256", F.explode(R.yara_rules(F.col("results"))).alias("rule"))
            .where(F.col("rule").isNotNull()).distinct())
    totals = hits.groupBy("rule").agg(F.count(F.lit(1)).alias("rule_samples"))
    families = family_rows(objects.select("sha256", "source_tags"), taxonomy).select("sha256", "family")
    return (hits.join(families, "sha256").groupBy("rule", "family").agg(F.count(F.lit(1)).alias("samples"))
            .join(totals, "rule")
            .select("rule", "family", "samples", "rule_samples", (F.col("samples") / F.col("rule_samples")).alias("share")))


def yara_rule_hits(staged_yara: DataFrame) -> DataFrame:
    """Per rule name: staged non-empty YARA reports and samples that list it."""
    rules = staged_yara.select("sha256", F.xxhash64("sha256", "results").alias("report_id"),
                               F.explode(F.array_distinct(R.yara_rules(F.col("results")))).alias("rule")).where(F.col("rule").isNotNull())
    return rules.groupBy("rule").agg(F.countDistinct("report_id").alias("reports"),
                                     F.countDistinct("sha256").alias("samples"))
