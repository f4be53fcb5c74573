"""Secret scanning through nested encodings.

A text and everything that can be decoded from it form a worklist of layers.
Each layer is scanned; then its percent escapes, Unicode escapes, base64 runs and
compressed blobs are decoded into new layers, until none is left.  A layer keeps,
for each of its characters, the span of the original text it came from, so that
a secret found three layers deep is reported where it stands in the document.
Layers that were seen before in the same text are skipped, which ends cycles such
as archives that unpack to themselves.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainmap.llm.text_columns import batch_column

#: Kinds of secrets, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "oversize")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
LEAST_VALUE = 12

PERCENT = re.compile(r"%[0-9A-Fa-f]{2}")
PERCENT_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 that may go on over several lines, of which the first may be short.
BLOCK = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]++[ \t]*+\r?\n[ \t]*+)?[A-Za-z0-9+/_-]{16,}+"
                   r"(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)*+={0,2}")
#: How gzip, bzip2, xz and zlib blobs start in base64, and how many characters tell whether one can be read.
PACKED, PROBE = re.compile("H4sI|Qlpo|/Td6WFoA|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r]"), 4096
#: How a bzip2 stream starts; it gives nothing before a whole block of up to 900,000 bytes is read.
BZIP2 = re.compile(rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)")
#: How the same formats start in percent escapes, and what such a blob consists of.
ESCAPED_PACKED = re.compile(r"%1F%8B%08|(?:B|%42)(?:Z|%5A)(?:h|%68)(?:[1-9]|%3[1-9])(?:1|%31)(?:A|%41)|%FD(?:7|%37)(?:z|%7A)"
                            r"|(?:x|%78)%(?:01|5E|9C|DA)", re.IGNORECASE)
ESCAPED_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~/*-])+")
#: Bytes of decompressed content that are read at once, scanned at once, and scanned twice where two pieces meet.
CHUNK, PIECE, OVERLAP = 1 << 20, 8 << 20, 1 << 16
#: Bytes that encoded layers consist of, and the longest run of them that is kept in one piece; a longer one is
#: scanned in pieces too, and also reported as ``oversize``, as a compressed blob in it can't be read to its end.
ENCODED, LONGEST_RUN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\\r\n\t", 64 << 20

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Secrets that stand openly in the text: start, end (exclusive) and kind, in code points."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= LEAST_VALUE]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


class Layer:
    """A decoded text; character i came from ``starts[i]`` to ``ends[i]`` of the original.

    A ``loose`` one may be only a part of what was encoded, with other characters around it.
    """

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray, loose: bool = False):
        self.text, self.starts, self.ends, self.loose = text, starts, ends, loose

    def source(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def unescaped(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match of ``pattern`` decoded, or None if there is none."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        new = decode(m.group())
        if new is None:
            continue
        a, b = layer.source(m.start(), m.end())
        parts += [layer.text[at:m.start()], new]
        starts += [layer.starts[at:m.start()], np.full(len(new), a)]
        ends += [layer.ends[at:m.start()], np.full(len(new), b)]
        at = m.end()
    if not parts:
        return None
    return Layer("".join(parts) + layer.text[at:], np.concatenate([*starts, layer.starts[at:]]),
                 np.concatenate([*ends, layer.ends[at:]]), layer.loose)


def percent_decoded(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def unicode_decoded(escape: str) -> str | None:
    code = int(escape[2:], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def unpacker(head: bytes):
    """A decompressor for what starts with these bytes, or None if that isn't gzip, zlib, bzip2 or xz."""
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and int.from_bytes(head[:2]) % 31 == 0:
        return zlib.decompressobj(47)
    if head[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if head[:6] == b"\xfd7zXZ\0" else None


def inflated(chunks: Iterable[bytes], unread: list[int] | None = None) -> Iterator[bytes]:
    """Content of all members of a compressed stream, as far as it can be read, in chunks of bounded size.

    ``unread`` receives the number of bytes that follow the last member.
    """
    rest, machine = b"", None
    try:
        for chunk in chunks:
            rest += chunk
            while rest:
                if machine is None:
                    member = rest.lstrip(b"\0")  # members may be padded
                    if (machine := unpacker(member)) is None:
                        if len(member) < 6:  # its first bytes may come with the next chunk
                            break
                        return
                    rest = member
                while True:
                    out = machine.decompress(rest, CHUNK)
                    rest = machine.unused_data if machine.eof else getattr(machine, "unconsumed_tail", b"")
                    if out:
                        yield out
                    if machine.eof or len(out) < CHUNK and not rest:
                        break
                if machine.eof:
                    machine = None
    except (zlib.error, OSError, EOFError, lzma.LZMAError):
        rest = b""
    finally:
        if unread is not None:
            unread.append(len(rest) if machine is None else 0)


def packed(head: bytes) -> bool:
    """Whether bytes are the start of a compressed stream that can be read."""
    return bool(BZIP2.match(head)) or next(inflated([head]), None) is not None


def innermost(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a stream that may be compressed several times; one that holds itself is left as it is."""
    seen = set()
    while (head := next(chunks, None)) is not None:
        chunks, mark = chain([head], chunks), sha256(head).digest()
        if mark in seen or not packed(head):
            return chunks
        seen.add(mark)
        chunks = inflated(chunks)
    return iter(())


def pieces(chunks: Iterator[bytes]) -> Iterator[tuple[str, bool]]:
    """Overlapping texts of bounded size that cover a stream, and whether an encoded run was cut at the end of one.

    A run that may be an encoded layer moves to the next piece whole, unless it is longer than :data:`LONGEST_RUN`.
    """
    held = b""
    for chunk in chunks:
        held += chunk
        if len(held) < PIECE:
            continue
        run = len(held.rstrip(ENCODED))
        cut = len(held) - run > LONGEST_RUN
        if cut or run > OVERLAP:
            yield held[:len(held) if cut else run].decode("utf-8", "replace"), cut
            held = held[(len(held) if cut else run) - OVERLAP:]
    yield held.decode("utf-8", "replace"), False


def packed_kinds(blob: bytes, outer: frozenset[bytes]) -> tuple[set[str], int] | None:
    """Kinds of secrets in a compressed blob and the length of its members; None for other bytes."""
    unread: list[int] = []
    content = inflated([blob], unread)
    if (head := next(content, None)) is None:
        return None
    kinds = set()
    for text, cut in pieces(innermost(chain([head], content))):
        if (mark := sha256(text.encode("utf-8", "replace")).digest()) not in outer:
            kinds |= {kind for _, _, kind in all_spans(text, base_spans(text), outer | {mark})}
        if cut:
            kinds.add("oversize")
    return kinds, len(blob) - (unread[0] if unread else 0)


def decoded(run: str) -> bytes:
    """The bytes of a base64 run without padding; a last character that completes no byte is left out."""
    core = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(core + "=" * (-len(core) % 4))


def joined(layer: Layer, start: int, end: int) -> tuple[str, np.ndarray, np.ndarray]:
    """The base64 characters of a block without line ends and padding, and where each came from."""
    block = layer.text[start:end].rstrip("=")
    at = np.arange(start, start + len(block))
    if "\n" in block:
        at = at[np.isin(np.frombuffer(block.encode("ascii"), np.uint8), np.frombuffer(b"\r\n\t ", np.uint8), invert=True)]
        block = "".join(block.split())
    return block.translate({ord("-"): "+", ord("_"): "/"}), layer.starts[at], layer.ends[at]


def aligned_layer(run: str, offset: int, starts: np.ndarray, ends: np.ndarray) -> Layer | None:
    """What a base64 run holds if a group of four starts at ``offset``; None if there is nothing to find in it.

    Each character keeps the place of those that encode it.
    """
    text = decoded(run[offset:]).decode("utf-8", "surrogateescape")
    if not (base_spans(text) or encoded(text)):
        return None
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    single = (codes < 0x80) | (codes >= 0xDC80) & (codes <= 0xDCFF)  # the latter stand for bytes that aren't UTF-8
    after = np.cumsum(np.where(single, 1, 2 + (codes >= 0x800) + (codes >= 0x10000)))
    first = np.concatenate([[0], after[:-1]])
    return Layer(text, starts[offset + first * 8 // 6], ends[offset + (after * 8 - 1) // 6], loose=True)


def encoded(text: str) -> bool:
    """Whether a text may hold further layers."""
    return bool("%" in text and PERCENT.search(text) or "\\" in text and UNICODE.search(text) or BASE64.search(text))


def escaped_blobs(layer: Layer, spans: set[Span], outer: frozenset[bytes]) -> None:
    """Add the secrets in compressed blobs whose bytes are written as percent escapes."""
    at = 0
    while opening := ESCAPED_PACKED.search(layer.text, at):
        start = opening.start()
        run = ESCAPED_BYTES.match(layer.text, start).group()
        at = opening.end()
        blob = unquote_to_bytes(run)
        if packed(blob[:PROBE]) and (result := packed_kinds(blob, outer)):
            kinds, size = result
            # an escape takes three characters for its byte
            places = np.flatnonzero(np.frombuffer(run.encode("ascii"), np.uint8) == ord("%"))
            byte_at = np.ones(len(run), bool)
            byte_at[places + 1] = byte_at[places + 2] = False
            begins = np.append(np.flatnonzero(byte_at), len(run))
            at = start + int(begins[size])
            spans.update((*layer.source(start, at), kind) for kind in kinds)


def inner_layers(layer: Layer, spans: set[Span], outer: frozenset[bytes]) -> list[Layer]:
    """What one more decoding step finds in a layer; secrets in compressed blobs go to ``spans``."""
    found = []
    if "%" in layer.text and (new := unescaped(layer, PERCENT_RUN, percent_decoded)):
        found.append(new)
        escaped_blobs(layer, spans, outer)
    if "\\" in layer.text and (new := unescaped(layer, UNICODE, unicode_decoded)):
        found.append(new)
    for m in BASE64.finditer(layer.text):  # a run that is a text as a whole
        core = m.group().rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
        if len(core) % 4 != 1:
            try:
                text = decoded(core).decode()
            except UnicodeDecodeError:
                continue
            a, b = layer.source(m.start(), m.end())
            found.append(Layer(text, np.full(len(text), a), np.full(len(text), b), layer.loose))
    for m in BLOCK.finditer(layer.text):  # one that is wrapped, or starts or ends inside the block
        run, starts, ends = joined(layer, m.start(), m.end())
        found += filter(None, (aligned_layer(run, offset, starts, ends) for offset in range(4)))
        at = 0
        while opening := PACKED.search(run, at):
            at = opening.start() + 1
            if not packed(decoded(run[at - 1:at + PROBE - 1])):
                continue
            if result := packed_kinds(decoded(run[at - 1:]), outer):
                kinds, size = result
                last = min(at - 1 + -(-size * 4 // 3), len(run))
                b = layer.source(m.start(), m.end())[1] if last == len(run) else int(ends[last - 1])
                spans.update((int(starts[at - 1]), b, kind) for kind in kinds)
                at = last
    return found


def all_spans(text: str, base: list[Span], outer: frozenset[bytes] = frozenset()) -> list[Span]:
    """The base spans and those found in decoded layers, each once.

    ``outer`` has the digests of the contents that hold this text, which aren't read again inside it.
    """
    if not encoded(text):
        return base
    spans, seen = set(base), {sha256(text.encode("utf-8", "replace")).digest()}
    loose: set[Span] = set()
    work = inner_layers(Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1)), spans, outer)
    while work:
        layer = work.pop()
        mark = sha256(layer.text.encode("utf-8", "replace")).digest() + layer.starts[:1].tobytes()
        if not layer.text or mark + bytes([layer.loose]) in seen:
            continue
        seen.add(mark + bytes([layer.loose]))
        (loose if layer.loose else spans).update((*layer.source(a, b), kind) for a, b, kind in base_spans(layer.text))
        work += inner_layers(layer, spans, outer)
    # a run that is a text as a whole was also read in part
    return [*spans, *(s for s in loose - spans if not any(a <= s[0] and s[1] <= b and k == s[2] for a, b, k in spans))]


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a struct ``into`` of two lists of ``start, end, kind``, in code points of the whole text.

    ``open`` has the secrets that can be read in the text itself, ``spans`` these and
    the ones inside decoded layers.  A null or empty text has none.  A column that is
    already called ``into`` is replaced.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def make():
        def apply(texts):
            opened, everything = [], []
            for item in texts:
                base = base_spans(value := item.as_py() or "")
                opened.append([dict(zip(("start", "end", "kind"), s, strict=True)) for s in in_order(base)])
                everything.append([dict(zip(("start", "end", "kind"), s, strict=True))
                                   for s in in_order(all_spans(value, base))])
            return pa.StructArray.from_arrays([pa.array(opened, pa.list_(span)), pa.array(everything, pa.list_(span))],
                                              ["open", "spans"])
        return apply

    spans = "array<struct<start:int,end:int,kind:string>>"
    return docs.withColumn(into, batch_column(F.col(text), make, f"struct<open:{spans},spans:{spans}>"))


def masked(text: str, spans: list[dict], mask: str) -> str:
    """The text with each run of overlapping spans, given by ascending start, replaced by one ``mask``."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], mask]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def redact(docs: DataFrame, secrets: str = "secrets", text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``secrets.spans`` in the text replaced by ``mask``; other texts stay as they are."""
    def make():
        return lambda rows: pa.array([masked(t.as_py(), s.as_py(), mask) for t, s in zip(
            rows.field("text"), rows.field("spans"), strict=True)], pa.string())

    spans = F.col(f"{secrets}.spans")
    # texts without secrets stay in the JVM
    found = F.when(F.size(spans) > 0, F.struct(F.col(text).alias("text"), spans.alias("spans"))).otherwise(
        F.struct(F.lit("").alias("text"), F.slice(spans, 1, 0).alias("spans")))
    return docs.withColumn(text, F.when(F.size(spans) > 0, batch_column(found, make, "string")).otherwise(F.col(text)))
