"""Jobs that stage analyser reports and analyse what the reports and tags contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainmap.functions import reports as R
from strainmap.functions.labels import BENIGN_MARK, MALICIOUS_TAG, parse_labels, tag_elements
from strainmap.operators import features as X
from strainmap.operators import staging as S
from strainmap.plans.common import load_taxonomy, next_version, output_path, run_clock, version_path, write_table
from strainmap.session import join_path
from strainmap.sources import tables, vocab
from strainmap.sources.taxonomy import Taxonomy


def staged_reports(spark: SparkSession, root: str, *services: str) -> DataFrame:
    """The staged rows of YARA alone, or of other services, computed from the input tables (nothing written)."""
    idx = tables.read_table(spark, root, tables.SERVICE_INDEX)
    res = tables.read_table(spark, root, tables.SERVICE_RESULTS)
    if services == (R.YARA,):
        return S.stage_yara(idx, res)
    return S.stage_services(idx, tables.read_table(spark, root, tables.OBJECTS), res, *services)


def stage_reports(spark: SparkSession, root: str, service: str, warehouse: str | None = None) -> DataFrame:
    """Stage one service's reports and write them as a Parquet table."""
    return write_table(staged_reports(spark, root, service),
                       output_path(spark, f"staged/{service}", warehouse))


def stage_cuckoo_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Tagged, decompressed, distinct CUCKOO sandbox reports."""
    return stage_reports(spark, root, R.CUCKOO, warehouse)


def stage_objdump_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Tagged, decompressed, distinct objdump disassembly reports."""
    return stage_reports(spark, root, R.OBJDUMP, warehouse)


def stage_peinfo_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Tagged, decompressed, distinct PE header reports."""
    return stage_reports(spark, root, R.PEINFO, warehouse)


def stage_richheader_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Tagged, decompressed, distinct Rich-header reports."""
    return stage_reports(spark, root, R.RICHHEADER, warehouse)


def stage_yara_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Distinct non-empty YARA reports, without tags."""
    return stage_reports(spark, root, R.YARA, warehouse)


def service_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per service name: announced, reported, known and stageable samples, and orphan reports."""
    return S.service_coverage(tables.read_table(spark, root, tables.SERVICE_INDEX),
                              tables.read_table(spark, root, tables.SERVICE_RESULTS),
                              tables.read_table(spark, root, tables.OBJECTS))


def duplicate_report_content(spark: SparkSession, root: str) -> DataFrame:
    """Report texts shared by two or more samples within one service."""
    return S.duplicate_content(tables.read_table(spark, root, tables.SERVICE_RESULTS))


def report_parse_failures(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Staged reports that cannot be read as their service's format, written to quarantine."""
    staged = staged_reports(spark, root, *R.FEATURE_SERVICES)
    bad = write_table(X.parse_failures(staged), output_path(spark, "quarantine/reports", warehouse))
    return bad.select("service_name", "sha256", "chars")


def load_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Token-to-id tables of the vocabularies, with first line and repeat counts."""
    return vocab.vocabulary_table(tables.read_table(spark, root, tables.VOCAB_LINES))


def _vocab_lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.VOCAB_LINES)


def unknown_api_calls(spark: SparkSession, root: str) -> DataFrame:
    """API names in sandbox reports that the API vocabulary lacks: occurrences, reports, samples."""
    occ = X.api_call_occurrences(staged_reports(spark, root, R.CUCKOO))
    return X.unknown_tokens(occ, vocab.known_tokens(_vocab_lines(spark, root), vocab.API_CALLS))


def unknown_opcodes(spark: SparkSession, root: str) -> DataFrame:
    """Opcodes in disassembly reports that the opcode vocabulary lacks: occurrences, reports, samples."""
    occ = X.opcode_occurrences(staged_reports(spark, root, R.OBJDUMP))
    return X.unknown_tokens(occ, vocab.known_tokens(_vocab_lines(spark, root), vocab.OPCODES))


def build_vocabularies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The API-call and opcode vocabularies of all staged reports, also written as text, one token per line."""
    found = (X.vocabulary_lines(X.api_call_occurrences(staged_reports(spark, root, R.CUCKOO)), vocab.API_CALLS)
             .unionByName(X.vocabulary_lines(X.opcode_occurrences(staged_reports(spark, root, R.OBJDUMP)), vocab.OPCODES)))
    path = output_path(spark, "vocabularies", warehouse)
    lines = write_table(found, join_path(path, "table"))
    version = next_version(spark, join_path(path, "text"), run_clock())
    for name in (vocab.API_CALLS, vocab.OPCODES):
        (lines.where(F.col("vocab") == name).orderBy("line_no").select("token")
         .write.text(join_path(version_path(join_path(path, "text"), version), f"{name}.txt")))
    return lines


def shared_sandbox_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Files, registry keys and endpoints that the sandbox runs of two or more samples share, with their families."""
    return X.shared_indicators(staged_reports(spark, root, R.CUCKOO), load_taxonomy(spark, root))


def yara_rule_families(spark: SparkSession, root: str) -> DataFrame:
    """Malware families that each YARA rule matches, and their share of the rule's samples."""
    return X.yara_rule_families(staged_reports(spark, root, R.YARA), tables.read_table(spark, root, tables.OBJECTS),
                                load_taxonomy(spark, root))


def yara_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many non-empty YARA reports and samples each rule matched."""
    return X.yara_rule_hits(staged_reports(spark, root, R.YARA))


def pe_compile_time_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Range of PE build stamps per family, counting zeroed and future stamps."""
    return X.pe_compile_times(staged_reports(spark, root, R.PEINFO),
                              tables.read_table(spark, root, tables.OBJECTS), load_taxonomy(spark, root))


def section_entropy_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Average and maximum entropy of the tracked PE sections per family."""
    return X.section_entropy(staged_reports(spark, root, R.PEINFO), load_taxonomy(spark, root))


def rich_header_toolchains(spark: SparkSession, root: str) -> DataFrame:
    """Compiler product ids in Rich headers per family."""
    return X.rich_header_toolchains(staged_reports(spark, root, R.RICHHEADER), load_taxonomy(spark, root))


def tag_issues(objects: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Samples whose tag strings would be dropped, misparsed or give unknown labels."""
    tags = F.col("source_tags")
    elements = tag_elements(tags)
    labels = parse_labels(tags)
    fam = taxonomy.family_id_map()
    n_malicious = F.size(F.filter(elements, lambda e: e == MALICIOUS_TAG))
    checks = [
        ("benign", tags.contains(BENIGN_MARK)),
        ("not_braced", ~(tags.startswith("{") & tags.endswith("}"))),
        ("no_malicious", n_malicious == 0),
        ("repeated_malicious", n_malicious >= 2),
        ("empty_labels", F.forall(labels, lambda l: l == "")),
        ("padded_label", F.exists(labels, lambda l: l.rlike(r"^\s|\s$"))),
        ("unknown_label", F.exists(labels, lambda l: ~F.map_contains_key(fam, l))),
    ]
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    issues = F.when(tags.isNull(), F.array(F.lit("null"))).otherwise(
        F.array_sort(F.array_distinct(F.filter(found, lambda x: x.isNotNull()))))
    return objects.select("sha256", "source_tags", issues.alias("issues")).where(F.size("issues") > 0)


def tag_format_issues(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validate tag strings; flagged samples are written to a validation report table."""
    flagged = tag_issues(tables.read_table(spark, root, tables.OBJECTS), load_taxonomy(spark, root))
    return write_table(flagged, output_path(spark, "validation/tag_format_issues", warehouse))


def family_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Samples per label parsed from tags, flagging names the taxonomy does not know."""
    objects = tables.read_table(spark, root, tables.OBJECTS)
    fam = load_taxonomy(spark, root).family_id_map()
    kept = objects.where(F.col("source_tags").isNotNull() & ~F.col("source_tags").contains(BENIGN_MARK))
    rows = kept.select(F.explode(F.array_distinct(parse_labels(F.col("source_tags")))).alias("label"))
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("samples")).select(
        "label", "samples", F.map_contains_key(fam, F.col("label")).alias("known"))
