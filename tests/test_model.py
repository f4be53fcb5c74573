import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from strainmap.network import net
from strainmap.operators import prepare as P


def test_gradients_match_finite_differences():
    p = net.init_params()
    rng = np.random.default_rng(3)
    cnn = rng.integers(0, 322, size=(5, 150))
    mlp = rng.random((5, 197))
    y = (rng.random((5, 29)) < 0.2).astype(float)
    logits, cache = net.forward(p, cnn, mlp)
    grads = net.backward(p, cache, logits, y)
    for name in net.PARAM_NAMES:
        for _ in range(3):
            idx = tuple(int(rng.integers(0, s)) for s in p[name].shape)
            if name == "E":
                idx = (int(cnn[rng.integers(0, 5), rng.integers(0, 150)]), int(rng.integers(0, 10)))
            old = p[name][idx]
            p[name][idx] = old + 1e-6
            up = net.loss_value(net.forward(p, cnn, mlp)[0], y)
            p[name][idx] = old - 1e-6
            down = net.loss_value(net.forward(p, cnn, mlp)[0], y)
            p[name][idx] = old
            num = (up - down) / 2e-6
            assert abs(num - grads[name][idx]) <= 1e-6 + 1e-4 * abs(num), name


def test_parameter_count():
    assert net.parameter_count(net.init_params()) == 89_353


def test_cross_validation_balances_without_copying_up_to_the_largest_class(spark):
    rows = spark.createDataFrame([(f"{c}-{i}", c, "clash") for c, n in ((1, 500), (2, 40), (3, 3)) for i in range(n)],
                                 "sha256 string, class_key int, n string")
    for most, share in ((90, 30), (100_000, 500)):
        balanced, size = P.balanced_rows(rows, most)
        got = balanced.groupBy("class_key").agg(F.count("*").alias("rows"), F.countDistinct("sha256").alias("kinds")).orderBy("class_key")
        assert size == 1500
        assert [tuple(r) for r in got.collect()] == [(1, share, share), (2, share, min(share, 40)), (3, share, 3)]
    assert P.balanced_rows(rows.where("false"), 10)[1] == 0
