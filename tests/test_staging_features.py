import pytest
from pyspark.sql import functions as F

import brute
from oracle import normalize
from strainmap.plans import features as Fe
from strainmap.plans import staging as S

from conftest import sf_dir

SERVICES = ["CUCKOO", "objdump", "peinfo", "richheader"]
ROOTS = ["sf0.01", "odd"]


def _root(name):
    return sf_dir("sf0.01").replace("sf0.01", name)


@pytest.mark.parametrize("where", ROOTS)
@pytest.mark.parametrize("service", SERVICES)
def test_staged_reports_match_plain_python(spark, service, where):
    got = {tuple(r) for r in S.staged_reports(spark, _root(where), service).collect()}
    assert got == brute.staged(_root(where), service)


def test_staged_yara_keeps_only_nonempty_spellings(spark):
    got = {tuple(r) for r in S.stage_yara_reports(spark, _root("sf0.01")).collect()}
    assert got == brute.staged(_root("sf0.01"), "yara", with_tags=False)
    assert any(r[2] == '{"yara":[]}' for r in got)


@pytest.mark.parametrize("where", ROOTS)
@pytest.mark.parametrize("service", SERVICES)
def test_extracted_features_match_plain_python(spark, service, where):
    df = Fe.extract_service(spark, _root(where), service, as_of=1_800_000_000)
    got = sorted((r.sha256, r.service_name, tuple(round(x, 6) for x in r.features), tuple(r.labels),
                  r.parse_ok) for r in df.collect())
    assert all(r.timestamp == 1_800_000_000 for r in df.select("timestamp").collect())
    assert got == sorted(brute.extracted(_root(where), service))


@pytest.mark.parametrize("where", ROOTS)
def test_merge_wide_matches_plain_python(spark, where):
    got = {r.sha256: (None if r.features_cuckoo is None else tuple(r.features_cuckoo),
                      None if r.features_objdump is None else tuple(r.features_objdump),
                      None if r.features_peinfo is None else tuple(r.features_peinfo),
                      None if r.features_richheader is None else tuple(r.features_richheader),
                      None if r.labels is None else tuple(r.labels), r.timestamp)
           for r in Fe.wide_features(spark, _root(where)).collect()}
    assert got == brute.merged_wide(_root(where))


def test_incremental_upsert_equals_full_merge(spark):
    from strainmap.operators import wide as W
    log = spark.read.parquet(_root("sf0.01") + "/service_features.parquet")
    cut = log.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    # late rows: the second batch holds both newer rows and rows older than the first batch
    first = log.where((F.col("timestamp") <= cut) & (F.xxhash64("sha256") % 3 != 0))
    second = log.subtract(first)
    state = W.merge_states(W.wide_state(first), W.wide_state(log.subtract(first)))
    inc = {normalize(tuple(r)) for r in W.wide_from_state(state).collect()}
    full = {normalize(tuple(r)) for r in W.merge_wide_features(log).collect()}
    assert second.count() > 0 and inc == full


SQL_QUERIES = ["service_coverage", "load_vocabularies", "tag_format_issues", "family_label_distribution",
               "feature_version_history", "feature_block_completeness"]
