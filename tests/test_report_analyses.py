"""Analyses of reports, graphs and features against results worked out by hand; all rows are made up for the tests."""

import gzip
import json

import pytest
from pyspark.sql import functions as F

from strainmap.operators import graphs, staging, wide
from strainmap.operators import features as X
from strainmap.plans.features import LONG_TABLE, append_long
from strainmap.sources.taxonomy import Taxonomy

TAXONOMY = Taxonomy(names={0: "fam", 1: "other"}, family_ids={"fam": 0, "other": 1}, category_of={0: None, 1: None})
TAGS = {"a": "{malicious,fam}", "b": "{malicious,other,fam}", "c": None, "d": "{not_benign,fam}"}


def staged(spark, service, reports):
    return spark.createDataFrame([(s, service, r, TAGS[s]) for s, r in reports],
                                 "sha256 string, service_name string, results string, source_tags string")


def test_shared_indicators_ignore_syntax_and_single_samples(spark):
    event = {"Subtype": "file", "Result": "C:\\x"}
    got = X.shared_indicators(staged(spark, "CUCKOO", [
        ("a", json.dumps([event, event, {"Subtype": "api_call", "Result": "Open"}])), ("b", str([event])), ("c", "broken["),
        ("d", json.dumps([{"Subtype": "file", "Result": "alone"}, {"Subtype": None, "Result": "x"}, event]))]), TAXONOMY)
    assert [tuple(r) for r in got.collect()] == [("file", "C:\\x", 3, 4, ["fam", "other"])]


def test_vocabulary_lines_have_no_gaps(spark):
    tokens = spark.createDataFrame([("a", "mov"), ("a", "mov"), ("b", "mov"), ("a", "Mov"), ("a", ""), ("a", "x\ny"), ("a", None)],
                                   "sha256 string, token string")
    got = X.vocabulary_lines(tokens, "opcodes").orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [("opcodes", 0, "Mov", 1, 1), ("opcodes", 1, "mov", 3, 2)]


def test_rule_families_share_all_samples_of_the_rule(spark):
    reports = staged(spark, "yara", [(s, '{"yara": [{"rule": "R"}, {"rule": "R"}, {"rule": null}]}') for s in "abc"])
    objects = spark.createDataFrame(list(TAGS.items()), "sha256 string, source_tags string")
    got = {r.family: (r.samples, r.rule_samples, r.share) for r in X.yara_rule_families(reports, objects, TAXONOMY).collect()}
    assert got == {"fam": (2, 3, pytest.approx(2 / 3)), "other": (1, 3, pytest.approx(1 / 3))}


def test_parse_failures_of_all_services_in_one_pass(spark):
    rows = staged(spark, "CUCKOO", [("a", "[]"), ("b", "{}")]).union(staged(spark, "objdump", [("a", "[]"), ("b", '{"sections": {}}')])) \
        .union(staged(spark, "richheader", [("a", "{}"), ("c", "oops")]))
    assert {(r.service_name, r.sha256, r.chars) for r in X.parse_failures(rows).collect()} == {
        ("CUCKOO", "b", 2), ("objdump", "a", 2), ("richheader", "c", 4)}


def test_unknown_tokens_leave_out_nulls(spark):
    tokens = spark.createDataFrame([(1, "a", "new"), (1, "a", "new"), (2, "b", "old"), (2, "b", None)],
                                   "report_id long, sha256 string, token string")
    known = spark.createDataFrame([("old", 1)], "token string, token_id int")
    assert [tuple(r) for r in X.unknown_tokens(tokens, known).collect()] == [("new", 2, 1, 1)]


def test_duplicate_texts_and_undecodable_results(spark):
    rows = [("a", gzip.compress(b"x", 1)), ("a", gzip.compress(b"x", 1)), ("b", gzip.compress(b"x", 9)), ("b", b"no gzip"),
            ("c", gzip.compress(b"\xff")), ("c", None), ("c", gzip.compress(b"own"))]
    results = spark.createDataFrame([(s, "peinfo", b) for s, b in rows], "sha256 string, service_name string, results binary")
    assert [(r.samples, r.rows, r.first_sha256) for r in staging.duplicate_content(results).collect()] == [(2, 3, "a")]
    assert sorted(r.sha256 for r in staging.undecodable_reports(results, "peinfo").collect()) == ["b", "c"]


def test_attribute_values_rank_by_frequency(spark):
    rows = [(1, 0, "q", "Q", "fam", 0.0, None), (1, 1, "x", "X", "fam", 5.5, ["a", None]), (1, 2, "y", "X", None, 5.5, ["a", None]),
            (1, 3, "y", "ignored", "z", 1.0, None), (1, 4, "z", None, None, 100.0, [])]
    nodes = spark.createDataFrame(rows, "graph_id long, pos int, id string, name string, labels string, match double, features array<string>")
    got = {}
    for r in graphs.rank_attribute_values(nodes).orderBy("attribute", "rank").collect():
        got.setdefault(r.attribute, []).append((r.value, r.nodes))
    assert got == {"name": [("X", 2), ("Q", 1), (None, 1)], "labels": [("fam", 2), (None, 2)],
                   "match": [("5.5", 2), ("0", 1), ("100", 1)], "features": [("a,", 2), ("", 1), (None, 1)]}


def test_latest_labels_come_from_the_newest_row_of_any_service(spark):
    log = spark.createDataFrame([("a", "CUCKOO", [1.0], ["old"], 1), ("a", "peinfo", [2.0], ["new"], 5), ("a", "objdump", [3.0], ["tie"], 5),
                                 ("a", "peinfo", None, ["late"], 3)],
                                "sha256 string, service_name string, features array<double>, labels array<string>, timestamp long")
    row = wide.merge_wide_features(log).first()
    assert (row.labels, row.timestamp, row.features_peinfo, row.features_cuckoo) == (["new"], 5, [2.0], [1])
    halves = wide.merge_states(wide.wide_state(log.where("timestamp < 5")), wide.wide_state(log.where("timestamp = 5")))
    assert wide.wide_from_state(halves).first() == row


def test_a_run_enters_the_long_table_once(spark, scratch):
    rows = spark.createDataFrame([("a", "peinfo", [1.0])], "sha256 string, service_name string, features array<double>")
    for run in ("x", "x", "y"):
        append_long(spark, rows, run, scratch)
    assert spark.read.parquet(scratch + "/" + LONG_TABLE).groupBy("run").count().orderBy("run").collect() == [("x", 1), ("y", 1)]


def pe_report(stamp, *entropies):
    """A PE report with one .text section for each entropy."""
    return json.dumps({"HEADERS": {"FILE_HEADER": {"TimeDateStamp": {"Value": stamp}}},
                       "Sections": [{"Name": {"Value": ".text\\x00\\x00\\x00"}, "entrophy": e} for e in entropies]})


def test_build_stamps_and_entropy_per_family(spark):
    reports = staged(spark, "peinfo", [("a", pe_report("0x0 [none]", 9.0, 2.0)), ("b", pe_report("0x64 [1970]", 4.0)),
                                       ("c", pe_report("0x64 [1970]", 8.0)), ("d", pe_report("bad")), ("d", "broken")])
    objects = spark.createDataFrame([("a", 50), ("b", 50)], "sha256 string, s long").select(
        "sha256", F.timestamp_seconds("s").alias("first_seen"))
    stamps = sorted(tuple(r) for r in X.pe_compile_times(reports, objects, TAXONOMY).collect())
    assert stamps == [("fam", 2, 2, 0, 100, 1, 1), ("other", 1, 1, 100, 100, 0, 1)]
    entropy = sorted(tuple(r) for r in X.section_entropy(reports, TAXONOMY).collect())
    assert entropy == [("fam", ".text", 2, 3.0, 4.0), ("other", ".text", 1, 4.0, 4.0)]


def test_toolchains_count_entries_per_family(spark):
    ids = [{"mcv": 1, "pid": 7, "cnt": 5}, {"mcv": 2, "pid": 7, "cnt": 1}, {"mcv": 1, "pid": 8, "cnt": 2}]
    got = X.rich_header_toolchains(staged(spark, "richheader", [
        ("a", json.dumps({"cmpids": ids})), ("b", json.dumps({"cmpids": ids[:1]})), ("d", "{}"), ("d", "broken")]), TAXONOMY)
    assert sorted(tuple(r) for r in got.collect()) == [("fam", 7, 3, 11, 2), ("fam", 8, 1, 2, 1), ("other", 7, 1, 5, 1)]


def test_daily_samples_count_each_sample_once(spark):
    rows = spark.createDataFrame([("a", 10, ["fam", "fam"]), ("a", 20, ["fam"]), ("b", 10, ["fam"]), ("a", 86_400, ["fam"]), ("c", 10, None)],
                                 "sha256 string, timestamp long, labels array<string>")
    got = wide.samples_per_label_day(rows).orderBy("day").collect()
    assert [(r.label, str(r.day)[:10], r.approx_samples) for r in got] == [("fam", "1970-01-01", 2.0), ("fam", "1970-01-02", 1.0)]
