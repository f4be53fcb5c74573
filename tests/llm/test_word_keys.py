"""Keys that the language model gives to words, many texts at a time."""

import numpy as np
import pyarrow as pa

from strainmap.llm import lm_scoring


def test_keys_tell_words_apart_as_splitting_does():
    rng = np.random.default_rng(1)
    texts = ["", " ", "A\tB\x0bc", "É x ", "z" * 600_000 + " q", *("".join(rng.choice([*"abAB \n\x1cé"], 20)) for _ in range(2000)), ""]
    keys, place = lm_scoring.token_keys(pa.array(["before", *texts, "after"]).slice(1, len(texts)))
    words = [[b"\n", *text.encode().lower().split(), b"\n"] for text in texts]
    assert place.tolist() == [i for w in words for i in range(len(w))]
    pairs = set(zip([word for w in words for word in w], keys.tolist(), strict=True))
    assert len(pairs) == len({word for word, _ in pairs}) == len({key for _, key in pairs})
