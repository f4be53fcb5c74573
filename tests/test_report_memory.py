"""Reports are decompressed and parsed a few at a time, whatever a task holds."""

import gzip

import pyarrow as pa

from strainmap.functions import reports as R


def test_texts_come_in_pieces():
    texts = [str(i) * 1_000_000 for i in range(10)] + [None, "", "last"]
    blobs = pa.array([None if t is None else gzip.compress(t.encode()) for t in texts] + [b"made up: not gzip"])
    found = list(R.unzipped(blobs))
    assert [t for piece in found for t in piece.to_pylist()] == [*texts, None]
    assert len(found) > 1 and max(piece.nbytes for piece in found) < R.PIECE_BYTES + 1_100_000


def test_a_long_report_is_parsed_alone():
    texts = pa.array(["a", None, "b" * (R.PIECE_BYTES + 1), "c", None])
    assert list(R.pieces(texts)) == [(0, 2), (2, 1), (3, 2)]
    assert list(R.pieces(texts.slice(3))) == [(0, 2)]
