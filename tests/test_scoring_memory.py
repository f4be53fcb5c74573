"""What the network holds while it scores rows."""

import tracemalloc

import numpy as np

from strainmap.network import net, training


def test_a_forward_pass_of_scoring_is_small():
    params, rows = net.init_params(), training.SCORE_CHUNK
    tracemalloc.start()
    net.forward(params, np.ones((rows, net.TOKENS), np.int64), np.ones((rows, net.DENSE)))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 50_000_000
