"""Analyser reports: gunzip, strict parsing, and feature expressions per service.

Parsing runs in small Arrow-batched helpers because the reports need a strict
JSON parser and, for sandbox reports, a Python-literal parser; Spark's JSON
reader is lenient (trailing text, partial structs).  Each helper returns only
the raw fields a service needs, or the ids of its tokens: a vocabulary is a hashed
dictionary on the workers, so texts stop at the tokens a feature block can hold.
A helper works on a few reports at a time, so its memory depends on their size and
not on how many a task has.
Everything after that - slot selection, hex stamps, truncation and padding - is
plain column expressions.

Reports of malware often hold broken text.  Escaped surrogate pairs become the
character they mean and single surrogates the replacement character.
"""

from __future__ import annotations

import ast
import gzip
import json
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from strainmap.functions.vectors import pad_to_width

#: Services whose reports become model features, with their feature widths.
CUCKOO, OBJDUMP, PEINFO, RICHHEADER, YARA = "CUCKOO", "objdump", "peinfo", "richheader", "yara"
FEATURE_WIDTHS = {CUCKOO: 150, OBJDUMP: 100, PEINFO: 17, RICHHEADER: 80}
FEATURE_SERVICES = (CUCKOO, OBJDUMP, PEINFO, RICHHEADER)

#: PE sections tracked by the peinfo features, by exact name as the analyser writes it
#: (a literal backslash-x-zero-zero padding, not NUL bytes), in slot order.
PE_SECTIONS = (".text\\x00\\x00\\x00", ".data\\x00\\x00\\x00", ".rsrc\\x00\\x00\\x00", ".rdata\\x00\\x00")
#: Short names of the tracked PE sections, in the same order.
PE_SECTION_NAMES = (".text", ".data", ".rsrc", ".rdata")

#: A YARA report with no matches, exactly as the analyser writes it.
EMPTY_YARA_REPORT = '{"yara": []}'


#: Bytes of reports that are decompressed or parsed before their results are passed on.
PIECE_BYTES = 4 << 20


# -- gunzip -------------------------------------------------------------------

def unzipped(blobs: pa.Array) -> Iterator[pa.Array]:
    """Texts of compressed reports, in pieces of about :data:`PIECE_BYTES`."""
    out, held = [], 0
    for blob in blobs:
        try:
            text = gzip.decompress(blob.as_py()) if blob.is_valid else None
            out.append(None if text is None else text.decode("utf-8"))
            held += len(text or b"")
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            out.append(None)
        if held >= PIECE_BYTES:
            yield pa.array(out, pa.string())
            out, held = [], 0
    yield pa.array(out, pa.string())


@F.arrow_udf(returnType=T.StringType())
def _gunzip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for blobs in batches:
        yield from unzipped(blobs)


# The helpers below are costly: marking them non-deterministic keeps the optimizer from
# moving them below joins and deduplication, or from evaluating them twice for a filter.
_gunzip = _gunzip.asNondeterministic()


def pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive runs of about :data:`PIECE_BYTES`; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PIECE_BYTES, "right")))
        yield start, stop - start
        start = stop


def _parser(returns: T.DataType) -> Callable:
    """Make a UDF of a function that reads a few reports, the last of its arguments, at a time."""
    def to_arrow(values: pd.Series, kind: pa.DataType) -> pa.Array:
        return pa.Array.from_pandas(values, mask=values.isnull(), type=kind)

    def make(read: Callable):
        kind = to_arrow_type(returns)

        @F.arrow_udf(returnType=returns)
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for start, size in pieces(columns[-1]):
                    found = read(*(c.slice(start, size).to_pandas() for c in columns))
                    yield to_arrow(found, kind) if isinstance(found, pd.Series) else pa.StructArray.from_arrays(
                        [to_arrow(found[f.name], f.type) for f in kind], fields=list(kind))

        return run.asNondeterministic()
    return make


def gunzip_text(blob: Column) -> Column:
    """gzip-compressed bytes to UTF-8 text; null or undecodable input gives null."""
    return _gunzip(blob)


# -- strict parsers -----------------------------------------------------------

_SURROGATE = re.compile("[\ud800-\udfff]")


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    try:
        return float(v)
    except OverflowError:
        return None


def _text(v):
    """A string that UTF-8 can hold, or None for other values."""
    if not isinstance(v, str):
        return None
    if not v.isascii() and _SURROGATE.search(v):
        return v.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return v


def _load_json(text):
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except (ValueError, RecursionError):
        return False, None


def _load_literal_or_json(text):
    ok, doc = _load_json(text)
    if ok:
        return ok, doc
    try:
        return True, ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return False, None


# A fast, exact path for the common shape of sandbox reports in Python-literal
# syntax: a list of flat dicts whose values are strings, integers, None, True
# or False.  Escapes are checked structurally and a string is decoded by the
# literal parser only when its value is needed and holds a backslash.  Texts
# outside this subset go to the full literal parser, so results do not change.
_WS = r"[ \t\n\r]*"
_ESC = r"""\\(?:[^xuUN\n\r]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4})"""
_STR = rf"""(?:[uU]?'[^'\\\n\r]*(?:{_ESC}[^'\\\n\r]*)*'|[uU]?"[^"\\\n\r]*(?:{_ESC}[^"\\\n\r]*)*")"""
_VAL = rf"(?:{_STR}|None|True|False|-?(?:0|[1-9][0-9]*))"
_PAIR = rf"{_WS}({_STR}){_WS}:{_WS}({_VAL}){_WS}"
_PAIR_NC = rf"{_WS}{_STR}{_WS}:{_WS}{_VAL}{_WS}"
_DICT = rf"\{{(?:{_PAIR_NC}(?:,{_PAIR_NC})*,?)?{_WS}\}}"
_LITERAL_LIST = re.compile(rf"[ \t]*\[{_WS}(?:{_DICT}{_WS}(?:,{_WS}{_DICT}{_WS})*,?)?{_WS}\]{_WS}")
_DICT_ITEM = re.compile(_DICT)
_PAIR_ITEM = re.compile(_PAIR)


def _literal_token(token: str):
    if token[0] in "uU'\"":
        if "\\" in token:
            return ast.literal_eval(token)
        return token[token.index(token[-1]) + 1:-1]
    if token in ("None", "True", "False"):
        return {"None": None, "True": True, "False": False}[token]
    return int(token)


def _literal_events(text: str):
    """Events of a Python-literal report in the simple subset, or None when outside it."""
    if not _LITERAL_LIST.fullmatch(text):
        return None
    events = []
    for d in _DICT_ITEM.finditer(text):
        events.append({_literal_token(m.group(1)): _literal_token(m.group(2))
                       for m in _PAIR_ITEM.finditer(d.group(0)[1:-1])})
    return events


def cuckoo_events(text):
    """(readable, events) of a sandbox report in JSON or Python-literal syntax."""
    ok, doc = _load_json(text)
    if ok or text is None:
        return ok, doc
    try:
        events = _literal_events(text)
    except (ValueError, SyntaxError):
        events = None
    if events is not None:
        return True, events
    try:
        return True, ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return False, None


_CUCKOO_TYPE = T.StructType([T.StructField("ok", T.BooleanType()),
                             T.StructField("calls", T.ArrayType(T.StringType()))])


@_parser(_CUCKOO_TYPE)
def _parse_cuckoo(texts: pd.Series) -> pd.DataFrame:
    oks, calls = [], []
    for t in texts:
        ok, doc = cuckoo_events(t)
        ok = ok and isinstance(doc, list)
        oks.append(ok)
        if not ok:
            calls.append([])
            continue
        calls.append([_text(e.get("Result")) for e in doc
                      if isinstance(e, dict) and e.get("Subtype") == "api_call"])
    return pd.DataFrame({"ok": oks, "calls": calls})


_INDICATOR_TYPE = T.ArrayType(T.StructType([T.StructField("subtype", T.StringType()),
                                            T.StructField("result", T.StringType())]))


@_parser(_INDICATOR_TYPE)
def _sandbox_indicators(texts: pd.Series) -> pd.Series:
    out = []
    for t in texts:
        ok, doc = cuckoo_events(t)
        events = [e for e in doc if isinstance(e, dict)] if ok and isinstance(doc, list) else []
        out.append([{"subtype": _text(e["Subtype"]), "result": _text(e["Result"])} for e in events
                    if isinstance(e.get("Subtype"), str) and e["Subtype"] != "api_call" and isinstance(e.get("Result"), str)])
    return pd.Series(out, dtype=object)


_OBJDUMP_TYPE = T.StructType([T.StructField("ok", T.BooleanType()),
                              T.StructField("blocks", T.ArrayType(T.ArrayType(T.StringType())))])


def opcode_blocks(text):
    """(readable, opcode lists of all blocks) of a disassembly report, sections in document order."""
    ok, doc = _load_json(text)
    sections = doc.get("sections") if ok and isinstance(doc, dict) else None
    if not isinstance(sections, dict):
        return False, []
    blocks = [b for section in sections.values() if isinstance(section, dict) and isinstance(section.get("blocks"), list)
              for b in section["blocks"]]
    return True, [b["opcodes"] for b in blocks if isinstance(b, dict) and isinstance(b.get("opcodes"), list)]


@_parser(_OBJDUMP_TYPE)
def _parse_objdump(texts: pd.Series) -> pd.DataFrame:
    read = [opcode_blocks(t) for t in texts]
    return pd.DataFrame({"ok": [ok for ok, _ in read],
                         "blocks": [[[_text(o) for o in ops] for ops in blocks] for _, blocks in read]})


_IDS_TYPE = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("ids", T.ArrayType(T.DoubleType()))])


def _known_ids(tokens, known: dict[str, int], width: int) -> list[float]:
    """Ids of the tokens before the first unknown one, ``width`` at most."""
    ids: list[float] = []
    for token in tokens:
        found = known.get(_text(token)) if len(ids) < width else None
        if found is None:
            break
        ids.append(float(found))
    return ids


def token_ids(service: str, text: Column, vocabulary: Broadcast[dict[str, int]], width: int | None = None) -> Column:
    """struct<ok, ids>: vocabulary ids of a CUCKOO report's api calls or an objdump report's opcodes.

    An unknown api call ends the ids, and an unknown opcode those of its block.
    """
    width = width or FEATURE_WIDTHS[service]

    def api_calls(text, known):
        ok, doc = cuckoo_events(text)
        if not ok or not isinstance(doc, list):
            return False, []
        return True, _known_ids((e.get("Result") for e in doc if isinstance(e, dict) and e.get("Subtype") == "api_call"),
                                known, width)

    def opcodes(text, known):
        ok, blocks = opcode_blocks(text)
        ids = []
        for ops in blocks:
            if len(ids) >= width:
                break
            ids += _known_ids(ops, known, width)
        return ok, ids

    read = {CUCKOO: api_calls, OBJDUMP: opcodes}[service]

    @_parser(_IDS_TYPE)
    def look_up(texts: pd.Series) -> pd.DataFrame:
        found = [read(t, vocabulary.value) for t in texts]
        return pd.DataFrame({"ok": [ok for ok, _ in found], "ids": [ids for _, ids in found]})

    return look_up(text)


_SECTION_TYPE = T.StructType([T.StructField("name", T.StringType()),
                              T.StructField("entropy", T.DoubleType()),
                              T.StructField("address", T.DoubleType()),
                              T.StructField("virtual_size", T.DoubleType()),
                              T.StructField("raw_size", T.DoubleType())])
_PEINFO_TYPE = T.StructType([T.StructField("json_ok", T.BooleanType()),
                             T.StructField("has_sections", T.BooleanType()),
                             T.StructField("has_headers", T.BooleanType()),
                             T.StructField("sections", T.ArrayType(_SECTION_TYPE)),
                             T.StructField("stamp", T.StringType())])


def _value(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


@_parser(_PEINFO_TYPE)
def _parse_peinfo(texts: pd.Series) -> pd.DataFrame:
    json_ok, has_sections, has_headers, sections, stamps = [], [], [], [], []
    for t in texts:
        ok, doc = _load_json(t)
        obj = doc if ok and isinstance(doc, dict) else {}
        secs = obj.get("Sections")
        headers = obj.get("HEADERS")
        json_ok.append(ok and isinstance(doc, dict))
        has_sections.append(isinstance(secs, list))
        has_headers.append(isinstance(headers, dict))
        rows = []
        if isinstance(secs, list):
            for s in secs:
                if not isinstance(s, dict):
                    rows.append({"name": None, "entropy": None, "address": None,
                                 "virtual_size": None, "raw_size": None})
                    continue
                rows.append({"name": _text(_value(s, "Name", "Value")),
                             "entropy": _number(s.get("entrophy")),
                             "address": _number(_value(s, "VirtualAddress", "Value")),
                             "virtual_size": _number(_value(s, "Misc_VirtualSize", "Value")),
                             "raw_size": _number(_value(s, "SizeOfRawData", "Value"))})
        sections.append(rows)
        stamps.append(_text(_value(headers, "FILE_HEADER", "TimeDateStamp", "Value")))
    return pd.DataFrame({"json_ok": json_ok, "has_sections": has_sections, "has_headers": has_headers,
                         "sections": sections, "stamp": stamps})


_CMPID_TYPE = T.StructType([T.StructField("mcv", T.DoubleType()),
                            T.StructField("pid", T.DoubleType()),
                            T.StructField("cnt", T.DoubleType())])
_RICH_TYPE = T.StructType([T.StructField("ok", T.BooleanType()),
                           T.StructField("has_cmpids", T.BooleanType()),
                           T.StructField("entries", T.ArrayType(_CMPID_TYPE))])


@_parser(_RICH_TYPE)
def _parse_richheader(texts: pd.Series) -> pd.DataFrame:
    oks, has, entries = [], [], []
    for t in texts:
        ok, doc = _load_json(t)
        ok = ok and isinstance(doc, dict)
        oks.append(ok)
        present = ok and "cmpids" in doc
        has.append(present)
        rows = []
        if present and isinstance(doc["cmpids"], list):
            for e in doc["cmpids"]:
                e = e if isinstance(e, dict) else {}
                rows.append({"mcv": _number(e.get("mcv")), "pid": _number(e.get("pid")),
                             "cnt": _number(e.get("cnt"))})
        entries.append(rows)
    return pd.DataFrame({"ok": oks, "has_cmpids": has, "entries": entries})


@_parser(T.ArrayType(T.StringType()))
def _yara_rules(texts: pd.Series) -> pd.Series:
    out = []
    for t in texts:
        ok, doc = _load_json(t)
        hits = doc.get("yara") if ok and isinstance(doc, dict) else None
        if not isinstance(hits, list):
            out.append(None)
            continue
        out.append([_text(h.get("rule")) if isinstance(h, dict) else None for h in hits])
    return pd.Series(out, dtype=object)


def parse_cuckoo(text: Column) -> Column:
    """struct<ok, calls>: api_call Results in order, from Python-literal or JSON text."""
    return _parse_cuckoo(text)


def sandbox_indicators(text: Column) -> Column:
    """array<struct<subtype, result>>: events of a sandbox report other than api calls; none if it is unreadable."""
    return _sandbox_indicators(text)


def parse_objdump(text: Column) -> Column:
    """struct<ok, blocks>: opcode lists per block, sections in document order."""
    return _parse_objdump(text)


def parse_peinfo(text: Column) -> Column:
    """struct<json_ok, has_sections, has_headers, sections, stamp>."""
    return _parse_peinfo(text)


def parse_richheader(text: Column) -> Column:
    """struct<ok, has_cmpids, entries>: compiler-id entries in order."""
    return _parse_richheader(text)


def yara_rules(text: Column) -> Column:
    """Rule names listed in a YARA report; null when the text is not such a report."""
    return _yara_rules(text)


# -- feature expressions ------------------------------------------------------

def zeros(width: int) -> Column:
    return F.array_repeat(F.lit(0.0), width)


def id_features(parsed: Column, width: int) -> Column:
    """Fixed-width block of looked-up token ids; zeros for an unreadable report."""
    return F.when(parsed["ok"], pad_to_width(parsed["ids"], width, 0.0)).otherwise(zeros(width))


def last_section(sections: Column, name: str) -> Column:
    """The last section entry with exactly this name, or null."""
    return F.try_element_at(F.filter(sections, lambda s: s["name"] == F.lit(name)), F.lit(-1))


def hex_stamp(stamp: Column) -> Column:
    """First space-separated token of the stamp read as hexadecimal (optional 0x); null if unreadable."""
    token = F.split(stamp, " ", -1).getItem(0)
    digits = F.regexp_extract(token, r"^(?:0[xX])?([0-9a-fA-F]+)$", 1)
    value = F.aggregate(F.split(F.lower(digits), ""), F.lit(0.0),
                        lambda acc, ch: acc * 16.0 + F.conv(ch, 16, 10).cast("double"))
    return F.when(stamp.isNotNull() & (F.length(digits) > 0), value)


def peinfo_parse_ok(parsed: Column) -> Column:
    return (parsed["json_ok"] & parsed["has_sections"] & parsed["has_headers"]
            & hex_stamp(parsed["stamp"]).isNotNull())


def peinfo_features(parsed: Column) -> Column:
    values = []
    for name in PE_SECTIONS:
        s = last_section(F.coalesce(parsed["sections"], F.array().cast(T.ArrayType(_SECTION_TYPE))), name)
        for field in ("entropy", "address", "virtual_size", "raw_size"):
            values.append(F.coalesce(s[field], F.lit(0.0)))
    values.append(F.coalesce(hex_stamp(parsed["stamp"]), F.lit(0.0)))
    return F.array(*values)


def richheader_features(parsed: Column, width: int = FEATURE_WIDTHS[RICHHEADER]) -> Column:
    flat = F.flatten(F.transform(parsed["entries"], lambda e: F.array(
        F.coalesce(e["mcv"], F.lit(0.0)), F.coalesce(e["pid"], F.lit(0.0)),
        F.coalesce(e["cnt"], F.lit(0.0)))))
    return F.when(parsed["ok"] & parsed["has_cmpids"], pad_to_width(flat, width, 0.0)).otherwise(zeros(width))


@_parser(T.StringType())
def _readable_stamp(services: pd.Series, texts: pd.Series) -> pd.Series:
    out = []
    for service, text in zip(services, texts, strict=True):
        stamp = "0"
        if service == CUCKOO:
            ok, doc = cuckoo_events(text)
            ok = ok and isinstance(doc, list)
        else:
            ok, doc = _load_json(text)
            ok = ok and isinstance(doc, dict)
            if ok and service == OBJDUMP:
                ok = isinstance(doc.get("sections"), dict)
            elif ok and service == PEINFO:
                ok = isinstance(doc.get("Sections"), list) and isinstance(doc.get("HEADERS"), dict)
                stamp = _text(_value(doc.get("HEADERS"), "FILE_HEADER", "TimeDateStamp", "Value"))
        out.append(stamp if ok else None)
    return pd.Series(out, dtype=object)


def is_readable(service: Column, text: Column) -> Column:
    """Whether a report of a feature service can be read as that service's format, build stamp included."""
    return hex_stamp(_readable_stamp(service, text)).isNotNull()


def report_features(service: str, text: Column,
                    vocabulary: Broadcast[dict[str, int]] | None = None) -> tuple[Column, Callable[[Column], tuple[Column, Column]]]:
    """A report parsed by its service, and what gives ``features array<double>`` and ``parse_ok`` from that."""
    if service in (CUCKOO, OBJDUMP):
        return token_ids(service, text, vocabulary), lambda p: (id_features(p, FEATURE_WIDTHS[service]), p["ok"])
    if service == PEINFO:
        return parse_peinfo(text), lambda p: (peinfo_features(p), peinfo_parse_ok(p))
    if service == RICHHEADER:
        return parse_richheader(text), lambda p: (richheader_features(p), p["ok"])
    raise ValueError(f"no features for service {service!r}")
