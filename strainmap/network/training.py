"""Training and scoring the network on a cluster.

A fit reads a bounded number of rows, chosen by hash, and runs Adam over them in
one task.  Rows can also be hashed into several shards that train side by side
from the broadcast weights; the Spark driver then averages weights and optimiser
moments after each epoch, weighted by rows (McMahan et al., 2017).  Averaged fits
learn less from each epoch, so they need more epochs for the same accuracy.  Only
weights (about 89k values) and their moments cross the Spark driver.

Scoring is an Arrow-batched ``mapInPandas`` over the rows with the weights
broadcast; rows are scored in chunks so memory per task stays bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strainmap.functions.vectors import sigmoid_cross_entropy_sum, thresholded
from strainmap.network import net
from strainmap.session import ensure_checkpoint_dir

EPOCHS = 10
BATCH_SIZE = 100
LEARNING_RATE = 0.01
#: Most rows a fit reads, those with the smallest hashes; a shard's rows are held in memory by one task.
FIT_ROWS = 50_000
#: Rows per forward pass when scoring; each takes about a quarter of a megabyte.
SCORE_CHUNK = 100

_ROUND_SCHEMA = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("rows", T.LongType()),
                              T.StructField("loss", T.ArrayType(T.DoubleType())),
                              T.StructField("blob", T.BinaryType())])


def _matrix(series: pd.Series, dtype) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=dtype) for v in series.values])


def _state_blob(params, m, v, t) -> bytes:
    arrays = dict(params)
    arrays.update({f"m:{k}": a for k, a in m.items()})
    arrays.update({f"v:{k}": a for k, a in v.items()})
    arrays["t"] = np.array(t)
    return net.pack(arrays)


def _split_state(arrays):
    params = {k: arrays[k] for k in net.PARAM_NAMES}
    m = {k: arrays[f"m:{k}"] for k in net.PARAM_NAMES}
    v = {k: arrays[f"v:{k}"] for k in net.PARAM_NAMES}
    return params, m, v, int(arrays["t"])


def _round_runner(state, epochs: list[int], seed: int, lr: float, batch_size: int):
    """One round over a partition's shards: Adam over each shard's rows for the given epochs,
    starting from the broadcast state, returning the new state and the last epoch's loss."""
    def run(batches):
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        for shard, pdf in rows.groupby("shard", sort=True):
            pdf = pdf.sort_values(["sha256", "draw"], kind="stable")
            p, mm, vv, tt = _split_state(net.unpack(state.value))
            opt = net.Adam(p, lr=lr, state=(mm, vv, tt))
            cnn = _matrix(pdf["cnn_features"], np.int64)
            mlp = _matrix(pdf["mlp_features"], np.float64)
            target = _matrix(pdf["target"], np.float64)
            losses = [net.train_epoch(p, opt, cnn, mlp, target, batch_size,
                                      np.random.default_rng([seed, epoch, int(shard)])) for epoch in epochs]
            blob = _state_blob(p, opt.m, opt.v, opt.t)
            yield pd.DataFrame({"shard": [int(shard)], "rows": [len(pdf)], "loss": [losses],
                                "blob": [blob]})
    return run


def train(inputs: DataFrame, epochs: int = EPOCHS, batch_size: int = BATCH_SIZE, lr: float = LEARNING_RATE,
          params: dict | None = None, opt_state: tuple | None = None, seed: int = net.INIT_SEED,
          shards: int = 1, fit_rows: int = FIT_ROWS):
    """Fit the network on ``inputs`` (sha256, cnn_features, mlp_features, target[, draw]).

    Returns (params, optimiser state, history) where history lists
    (epoch, rows, mean training loss).  ``params``/``opt_state`` continue a model.
    Whatever the size of ``inputs``, the same number of shards is trained, on at most
    about ``fit_rows`` rows.
    """
    spark = inputs.sparkSession
    ensure_checkpoint_dir(spark)
    draw = F.col("draw") if "draw" in inputs.columns else F.lit(-1).cast("long")
    n = inputs.count()
    if params is None:
        largest = inputs.agg(F.max(F.array_max("cnn_features"))).first()[0] or 0
        params = net.init_params(seed, max(net.VOCAB, int(largest) + 1))
    start = {k: a.copy() for k, a in params.items()}
    if n == 0:
        zeros = {k: np.zeros_like(a) for k, a in start.items()}
        return start, opt_state or (zeros, {k: z.copy() for k, z in zeros.items()}, 0), []
    own = F.xxhash64(F.lit(~seed), "sha256", draw)
    if n > fit_rows:
        inputs = inputs.where(F.pmod(own, F.lit(n)) < fit_rows)
    data = inputs.select(F.pmod(F.xxhash64(F.lit(seed), F.col("sha256"), draw), F.lit(shards)).cast("int")
                         .alias("shard"), "sha256", draw.alias("draw"), "cnn_features", "mlp_features",
                         "target").repartition(shards, "shard").checkpoint(eager=True)
    params = start
    if opt_state is None:
        m = {k: np.zeros_like(a) for k, a in params.items()}
        v = {k: np.zeros_like(a) for k, a in params.items()}
        t = 0
    else:
        m, v, t = opt_state
    history = []
    sc = spark.sparkContext
    # With several shards, weights are averaged after every epoch; a single shard needs no
    # averaging, so all its epochs run in one task (the same sequence of Adam steps).
    rounds = [[e] for e in range(epochs)] if shards > 1 else [list(range(epochs))]
    for epochs_in_round in rounds:
        if not epochs_in_round:
            continue
        state = sc.broadcast(_state_blob(params, m, v, t))
        run = _round_runner(state, epochs_in_round, seed, lr, batch_size)
        results = data.mapInPandas(run, _ROUND_SCHEMA).collect()
        state.destroy()
        total = sum(r.rows for r in results)
        states = [(r.rows / total, _split_state(net.unpack(r.blob))) for r in results]
        params = {k: sum(w * s[0][k] for w, s in states) for k in net.PARAM_NAMES}
        m = {k: sum(w * s[1][k] for w, s in states) for k in net.PARAM_NAMES}
        v = {k: sum(w * s[2][k] for w, s in states) for k in net.PARAM_NAMES}
        t = max(s[3] for _, s in states)
        for i, epoch in enumerate(epochs_in_round):
            history.append((epoch, int(total), float(sum(r.loss[i] * r.rows for r in results) / total)))
    return params, (m, v, t), history


def embed(rows: DataFrame, params: dict, chunk: int = SCORE_CHUNK) -> DataFrame:
    """The 29 logits (dropout off) of every row: ``sha256, embedding`` plus carried columns."""
    spark = rows.sparkSession
    weights = spark.sparkContext.broadcast(net.pack(params))
    carry = [c for c in rows.columns if c not in ("cnn_features", "mlp_features")]
    schema = T.StructType([rows.schema[c] for c in carry]
                          + [T.StructField("embedding", T.ArrayType(T.DoubleType()))])

    def score(batches):
        p = net.unpack(weights.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            cnn = _matrix(pdf["cnn_features"], np.int64)
            mlp = _matrix(pdf["mlp_features"], np.float64)
            logits = np.concatenate([net.forward(p, cnn[i:i + chunk], mlp[i:i + chunk])[0]
                                     for i in range(0, len(pdf), chunk)])
            out = pdf[carry].copy()
            out["embedding"] = list(logits)
            yield out

    return rows.mapInPandas(score, schema)


def evaluate(scored: DataFrame) -> DataFrame:
    """Held-out loss and exact-match accuracy of rows with ``embedding`` and ``target``."""
    per_row = sigmoid_cross_entropy_sum(F.col("embedding"), F.col("target"), net.OUT) / net.OUT
    exact = (thresholded(F.col("embedding"), net.OUT) == F.col("target")).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(per_row).alias("loss"),
                      F.avg(exact).alias("accuracy"))
