from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from strainmap.operators import prepare as P
from strainmap.plans import training_data as T

from conftest import sf_dir

ROOTS = ["sf0.01", "odd"]


def _root(name):
    return sf_dir("sf0.01").replace("sf0.01", name)


@pytest.mark.parametrize("where", ROOTS)
def test_training_set_matches_plain_python(spark, where):
    want = brute.training_set(_root(where))
    got = {r.sha256: r for r in T.build_training_set(spark, _root(where)).collect()}
    assert set(got) == set(want)
    for sha, r in got.items():
        w = want[sha]
        assert list(r.cnn_features) == w["cnn"]
        assert np.allclose(r.mlp_features, w["mlp"], atol=1e-6)
        assert list(r.label_ids) == w["ids"] and r.class_key == w["key"] and list(r.target) == w["target"]
        assert all(0.0 <= x <= 1.0 for x in r.mlp_features)


def test_scaler_statistics_match_plain_python(spark):
    want = brute.training_set(_root("sf0.01"))
    cols = list(zip(*[v["dense"] for v in want.values()]))
    got = sorted(T.scaler_statistics(spark, _root("sf0.01")).collect())
    assert [r.pos for r in got] == list(range(197))
    assert np.allclose([r.min_value for r in got], [min(c) for c in cols])
    assert np.allclose([r.max_value for r in got], [max(c) for c in cols])


def test_class_counts_and_folds(spark):
    want = brute.training_set(_root("sf0.01"))
    counts = {r.class_key: (r.first_id, r.second_id, r.rows) for r in T.class_counts(spark, _root("sf0.01")).collect()}
    by_key = Counter(v["key"] for v in want.values())
    assert counts == {k: (k // 100, k % 100, n) for k, n in by_key.items()}
    folds = {r.sha256: r.fold for r in T.stratified_folds(spark, _root("sf0.01")).collect()}
    members = defaultdict(list)
    for sha, v in want.items():
        members[v["key"]].append(sha)
    for key, shas in members.items():
        shas.sort()
        n, q, rem = len(shas), len(shas) // 3, len(shas) % 3
        sizes = [q + 1 if f < rem else q for f in range(3)]
        expect = [f for f in range(3) for _ in range(sizes[f])]
        assert [folds[s] for s in shas] == expect


def test_fold_sizes_for_small_classes(spark):
    for n, sizes in ((7, [3, 2, 2]), (2, [1, 1, 0]), (1, [1, 0, 0]), (9, [3, 3, 3])):
        # made-up 64-character ids, one class
        df = spark.createDataFrame([(f"{i:064x}", 5) for i in range(n)], "sha256 string, class_key int")
        got = Counter(r.fold for r in P.stratified_folds(df).collect())
        assert [got.get(f, 0) for f in range(3)] == sizes


def test_oversampling_laws(spark):
    # made-up ids in classes of sizes 5, 2 and 1: every class ends with 5 rows, originals kept once
    rows = [(f"{i:064x}", k) for i, k in enumerate([101] * 5 + [202] * 2 + [303])]
    folds = spark.createDataFrame([(s, k, 1) for s, k in rows], "sha256 string, class_key int, fold int")
    got = P.oversample(folds, test_fold=0).collect()
    per = defaultdict(int)
    for r in got:
        assert r.copies >= 1
        per[r.class_key] += r.copies
    assert dict(per) == {101: 5, 202: 5, 303: 5}
    assert all(r.copies == 1 for r in got if r.class_key == 101)
    again = {r.sha256: r.copies for r in P.oversample(folds.repartition(7), test_fold=0).collect()}
    assert again == {r.sha256: r.copies for r in got}


def test_oversample_classes_excludes_test_fold(spark):
    folds = {r.sha256: r.fold for r in T.stratified_folds(spark, _root("sf0.01")).collect()}
    got = T.oversample_classes(spark, _root("sf0.01")).collect()
    assert all(folds[r.sha256] != 0 for r in got)
    per = defaultdict(int)
    for r in got:
        per[r.class_key] += r.copies
    assert len(set(per.values())) == 1


def test_minibatches_are_full_and_disjoint(spark):
    got = T.training_minibatches(spark, _root("sf0.1")).collect()
    n = len(brute.training_set(_root("sf0.1")))
    assert len(got) == (n // 100) * 100
    sizes = Counter(r.batch for r in got)
    assert set(sizes.values()) == {100} and len({r.sha256 for r in got}) == len(got)


def test_api_call_profile_matches_plain_python(spark):
    want_rows = brute.training_set(_root("sf0.01"))
    fam, _, _ = brute.taxonomy(_root("sf0.01"))
    occ, smp = Counter(), Counter()
    for v in want_rows.values():
        for f in set(v["labels"]) & set(fam):
            ids = [i for i in v["cnn"] if i != 0]
            for i in ids:
                occ[(f, i)] += 1
            for i in set(ids):
                smp[(f, i)] += 1
    tokens = {i: t for t, i in brute.vocabulary(_root("sf0.01"), "api_calls").items()}
    got = {(r.family, r.api_id): (r.occurrences, r.samples, r.api_token)
           for r in T.api_call_profile_by_family(spark, _root("sf0.01")).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: (occ[k], smp[k]) for k in occ}
    assert all(v[2] == tokens.get(k[1]) or (v[2] == "" and k[1] not in tokens) for k, v in got.items())
