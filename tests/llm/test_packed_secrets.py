"""Secrets far inside compressed blobs, written in base64 and in percent escapes; all credentials are made up."""

import base64
import bz2
import gzip
import lzma
import random
import zlib
from urllib.parse import quote

import pytest

from strainmap.llm.secret_scan import all_spans, base_spans

CHANCE = random.Random(6)
NOISE = CHANCE.randbytes(1_000_000)


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, lzma.compress, zlib.compress])
@pytest.mark.parametrize("write", [lambda blob: base64.b64encode(blob).decode(), quote])
@pytest.mark.parametrize("noise", [b"", NOISE])
def test_a_secret_is_found_behind_any_amount_of_noise(pack, write, noise):
    blob = write(pack(noise + b"\n password = hunter2hunter2 \n"))
    text = f"see {blob} here"
    assert (4, 4 + len(blob), "assign") in all_spans(text, base_spans(text))


def test_other_escapes_are_no_blobs():
    text = "x%9C%1F%8B%08 BZh91AY plain %41 token=%61bcdefghijklmnop"
    assert {kind for *_, kind in all_spans(text, base_spans(text))} <= {"assign"}
