"""The two-branch multi-label network, forward and backward, in NumPy.

Dense branch: 197 scaled values -> 197 -> 197, ReLU after each layer.
Token branch: 150 API-call ids -> embedding 322 x 10 (a 150 x 10 x 1 image)
-> convolution 3 x 10, 3 channels, SAME padding, ReLU -> average pool by 2
over time -> convolution 3 x 10, 6 channels, ReLU -> average over all 75
steps -> 60 values.  Head: the 257 concatenated values, dropout (keep 0.9 in
training) and a linear layer to 29 logits, which are the sample's embedding.
Loss is sigmoid cross-entropy averaged over rows and labels; Adam updates.
"""

from __future__ import annotations

import io

import numpy as np

DENSE = 197
TOKENS = 150
VOCAB = 322
EMBED = 10
OUT = 29
KERNEL = (3, 10)
CONV1, CONV2 = 3, 6
HEAD_IN = DENSE + EMBED * CONV2
KEEP_PROB = 0.9
INIT_SEED = 1337
PARAM_NAMES = ("W1", "b1", "W2", "b2", "E", "K1", "c1", "K2", "c2", "Wo", "bo")


def _truncated_normal(rng, shape, std=0.1):
    out = rng.normal(0.0, std, size=shape)
    bad = np.abs(out) > 2 * std
    while bad.any():
        out[bad] = rng.normal(0.0, std, size=int(bad.sum()))
        bad = np.abs(out) > 2 * std
    return out


def init_params(seed: int = INIT_SEED, tokens: int = VOCAB) -> dict[str, np.ndarray]:
    """Fresh weights: truncated normal (sigma 0.1), biases 0.1, embedding uniform in [-1, 1]."""
    rng = np.random.default_rng(seed)
    p = {
        "W1": _truncated_normal(rng, (DENSE, DENSE)), "b1": np.full(DENSE, 0.1),
        "W2": _truncated_normal(rng, (DENSE, DENSE)), "b2": np.full(DENSE, 0.1),
        "E": rng.uniform(-1.0, 1.0, size=(tokens, EMBED)),
        "K1": _truncated_normal(rng, KERNEL + (1, CONV1)), "c1": np.full(CONV1, 0.1),
        "K2": _truncated_normal(rng, KERNEL + (CONV1, CONV2)), "c2": np.full(CONV2, 0.1),
        "Wo": _truncated_normal(rng, (HEAD_IN, OUT)), "bo": np.full(OUT, 0.1),
    }
    return {k: v.astype(np.float64) for k, v in p.items()}


# Selector S[x, w, j] = 1 when input column x feeds output column w through kernel column j
# under SAME padding (4 columns left, 5 right): x = w + j - 4.
_SEL = np.zeros((EMBED, EMBED, KERNEL[1]))
for _w in range(EMBED):
    for _j in range(KERNEL[1]):
        if 0 <= _w + _j - 4 < EMBED:
            _SEL[_w + _j - 4, _w, _j] = 1.0


def _banded(k):
    """Per time offset i, the (10 * Cin, 10 * Cout) matrix of the kernel across columns."""
    cin, cout = k.shape[2], k.shape[3]
    t = np.einsum("xwj,ijco->ixcwo", _SEL, k, optimize=True)
    return t.reshape(KERNEL[0], EMBED * cin, EMBED * cout)


def _conv(x, k, c):
    """SAME convolution of (B, H, 10 * Cin) activations: one matmul per time offset."""
    b, h, _ = x.shape
    xp = np.pad(x, ((0, 0), (1, 1), (0, 0)))
    t = _banded(k)
    z = np.tile(c, EMBED)[None, None, :] + sum(xp[:, i:i + h, :] @ t[i] for i in range(KERNEL[0]))
    return z, xp


def _conv_backward(dz, xp, k):
    b, h, _ = dz.shape
    cin, cout = k.shape[2], k.shape[3]
    t = _banded(k)
    dxp = np.zeros_like(xp)
    dk = np.zeros_like(k)
    flat = dz.reshape(-1, dz.shape[-1])
    for i in range(KERNEL[0]):
        dt = xp[:, i:i + h, :].reshape(-1, xp.shape[-1]).T @ flat
        dk[i] = np.einsum("xwj,xcwo->jco", _SEL, dt.reshape(EMBED, cin, EMBED, cout), optimize=True)
        dxp[:, i:i + h, :] += dz @ t[i].T
    dc = dz.reshape(b, h, EMBED, cout).sum(axis=(0, 1, 2))
    return dxp[:, 1:1 + h, :], dk, dc


def forward(p, cnn, mlp, keep_mask=None):
    """Logits for a batch; ``keep_mask`` (0/1 over the 257 head inputs) applies dropout."""
    tokens = np.asarray(cnn, dtype=np.int64)
    tokens = np.where((tokens >= 0) & (tokens < len(p["E"])), tokens, 0)  # tokens newer than the model count as padding
    x = np.asarray(mlp, dtype=np.float64)
    b = len(x)
    a1 = np.maximum(x @ p["W1"] + p["b1"], 0.0)
    a2 = np.maximum(a1 @ p["W2"] + p["b2"], 0.0)
    img = p["E"][tokens]                                             # B, 150, 10 (one channel)
    z1, xp1 = _conv(img, p["K1"], p["c1"])
    r1 = np.maximum(z1, 0.0)                                         # B, 150, 10 * 3
    pool1 = 0.5 * (r1[:, 0::2] + r1[:, 1::2])                        # B, 75, 10 * 3
    z2, xp2 = _conv(pool1, p["K2"], p["c2"])
    r2 = np.maximum(z2, 0.0)                                         # B, 75, 10 * 6
    pooled = r2.mean(axis=1)                                         # B, 60 as (column, channel)
    head = np.concatenate([a2, pooled], axis=1)
    if keep_mask is not None:
        head = head * keep_mask / KEEP_PROB
    logits = head @ p["Wo"] + p["bo"]
    cache = (tokens, x, a1, a2, z1, xp1, z2, xp2, head, keep_mask)
    return logits, cache


def loss_value(logits, target):
    z = logits
    y = np.asarray(target, dtype=np.float64)
    return float(np.mean(np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z)))))


def backward(p, cache, logits, target):
    """Gradients of the mean sigmoid cross-entropy with respect to every parameter."""
    tokens, x, a1, a2, z1, xp1, z2, xp2, head, keep_mask = cache
    y = np.asarray(target, dtype=np.float64)
    b = len(x)
    dz = (1.0 / (1.0 + np.exp(-logits)) - y) / (b * OUT)
    g = {"Wo": head.T @ dz, "bo": dz.sum(axis=0)}
    dhead = dz @ p["Wo"].T
    if keep_mask is not None:
        dhead = dhead * keep_mask / KEEP_PROB
    da2 = dhead[:, :DENSE] * (a2 > 0)
    g["W2"] = a1.T @ da2
    g["b2"] = da2.sum(axis=0)
    da1 = (da2 @ p["W2"].T) * (a1 > 0)
    g["W1"] = x.T @ da1
    g["b1"] = da1.sum(axis=0)
    steps = z2.shape[1]
    dz2 = np.broadcast_to(dhead[:, None, DENSE:] / steps, z2.shape) * (z2 > 0)
    dpool1, g["K2"], g["c2"] = _conv_backward(dz2, xp2, p["K2"])
    dz1 = np.repeat(dpool1 * 0.5, 2, axis=1) * (z1 > 0)
    dimg, g["K1"], g["c1"] = _conv_backward(dz1, xp1, p["K1"])
    de = np.zeros_like(p["E"])
    np.add.at(de, tokens, dimg)
    g["E"] = de
    return g


class Adam:
    """Adam with TensorFlow's defaults (beta1 0.9, beta2 0.999, epsilon 1e-8)."""

    def __init__(self, params, lr=0.01, beta1=0.9, beta2=0.999, eps=1e-8, state=None):
        self.lr, self.b1, self.b2, self.eps = lr, beta1, beta2, eps
        if state is None:
            self.m = {k: np.zeros_like(v) for k, v in params.items()}
            self.v = {k: np.zeros_like(v) for k, v in params.items()}
            self.t = 0
        else:
            self.m, self.v, self.t = state

    def step(self, params, grads):
        self.t += 1
        lr_t = self.lr * np.sqrt(1 - self.b2 ** self.t) / (1 - self.b1 ** self.t)
        for k in params:
            self.m[k] = self.b1 * self.m[k] + (1 - self.b1) * grads[k]
            self.v[k] = self.b2 * self.v[k] + (1 - self.b2) * grads[k] ** 2
            params[k] = params[k] - lr_t * self.m[k] / (np.sqrt(self.v[k]) + self.eps)


def train_epoch(params, opt, cnn, mlp, target, batch_size, rng):
    """One pass over the rows in a seeded order, every row used (the last batch may be short)."""
    n = len(cnn)
    order = rng.permutation(n)
    losses = []
    for start in range(0, n, batch_size):
        idx = order[start:start + batch_size]
        mask = (rng.random((len(idx), HEAD_IN)) < KEEP_PROB).astype(np.float64)
        logits, cache = forward(params, cnn[idx], mlp[idx], mask)
        losses.append(loss_value(logits, target[idx]) * len(idx))
        opt.step(params, backward(params, cache, logits, target[idx]))
    return sum(losses) / max(n, 1)


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def unpack(blob: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}


def parameter_count(params) -> int:
    return int(sum(v.size for v in params.values()))
