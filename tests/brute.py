"""Plain-Python statements of the staging and feature rules, for checking the Spark jobs."""

from __future__ import annotations

import ast
import gzip
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq


def rows(table_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(table_dir, f"{name}.parquet")).to_pylist()


def staged(table_dir: str, service: str, with_tags: bool = True) -> set[tuple]:
    idx = {r["sha256"] for r in rows(table_dir, "service_index") if r["service_name"] == service}
    tags = {r["sha256"]: r["source_tags"] for r in rows(table_dir, "objects")}
    out = set()
    for r in rows(table_dir, "service_results"):
        if r["service_name"] != service or r["results"] is None or r["sha256"] not in idx:
            continue
        if with_tags and r["sha256"] not in tags:
            continue
        text = gzip.decompress(r["results"]).decode("utf-8", errors="replace")
        if with_tags:
            out.add((r["sha256"], service, text, tags[r["sha256"]]))
        elif text != '{"yara": []}':
            out.add((r["sha256"], service, text))
    return out


def labels_of(tags: str) -> list[str]:
    parts = tags[1:len(tags) - 1].split(",")
    if "malicious" in parts:
        parts.remove("malicious")
    return parts


def vocabulary(table_dir: str, name: str) -> dict[str, int]:
    first = {}
    for r in sorted(rows(table_dir, "vocab_lines"), key=lambda r: r["line_no"]):
        if r["vocab"] == name and r["token"] not in first:
            first[r["token"]] = r["line_no"]
    first.pop("", None)
    off = 1 if name == "api_calls" else 0
    return {t: i + off for t, i in first.items()}


def pad(values, width):
    values = list(values)[:width]
    return [float(v) for v in values] + [0.0] * (width - len(values))


def cuckoo(text, vocab):
    try:
        doc = json.loads(text)
    except ValueError:
        try:
            doc = ast.literal_eval(text)
        except Exception:
            return pad([], 150), False
    if not isinstance(doc, list):
        return pad([], 150), False
    ids = []
    for e in doc:
        if isinstance(e, dict) and e.get("Subtype") == "api_call":
            r = e.get("Result")
            if not isinstance(r, str) or r not in vocab:
                break
            ids.append(vocab[r])
    return pad(ids, 150), True


def objdump(text, vocab):
    try:
        doc = json.loads(text)
    except ValueError:
        return pad([], 100), False
    if not isinstance(doc, dict) or not isinstance(doc.get("sections"), dict):
        return pad([], 100), False
    ids = []
    for sec in doc["sections"].values():
        blocks = sec.get("blocks") if isinstance(sec, dict) else None
        for b in blocks if isinstance(blocks, list) else []:
            ops = b.get("opcodes") if isinstance(b, dict) else None
            for o in ops if isinstance(ops, list) else []:
                if not isinstance(o, str) or o not in vocab:
                    break
                ids.append(vocab[o])
    return pad(ids, 100), True


SECTIONS = [".text\\x00\\x00\\x00", ".data\\x00\\x00\\x00", ".rsrc\\x00\\x00\\x00", ".rdata\\x00\\x00"]


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else 0.0


def peinfo(text):
    import re
    vals = [0.0] * 17
    try:
        doc = json.loads(text)
    except ValueError:
        return vals, False
    if not isinstance(doc, dict):
        return vals, False
    secs = doc.get("Sections")
    ok = isinstance(secs, list) and isinstance(doc.get("HEADERS"), dict)
    for s in secs if isinstance(secs, list) else []:
        if not isinstance(s, dict):
            continue
        name = (s.get("Name") or {}).get("Value") if isinstance(s.get("Name"), dict) else None
        if name in SECTIONS:
            i = SECTIONS.index(name)
            vals[4 * i] = _num(s.get("entrophy"))
            for j, key in enumerate(["VirtualAddress", "Misc_VirtualSize", "SizeOfRawData"], start=1):
                vals[4 * i + j] = _num(s.get(key, {}).get("Value") if isinstance(s.get(key), dict) else None)
    h = doc.get("HEADERS")
    stamp = None
    try:
        stamp = h["FILE_HEADER"]["TimeDateStamp"]["Value"]
    except (KeyError, TypeError):
        stamp = None
    m = re.fullmatch(r"(?:0[xX])?([0-9a-fA-F]+)", stamp.split(" ")[0]) if isinstance(stamp, str) else None
    if m:
        vals[16] = float(int(m.group(1), 16))
    else:
        ok = False
    return vals, ok


def richheader(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return pad([], 80), False
    if not isinstance(doc, dict):
        return pad([], 80), False
    if "cmpids" not in doc:
        return pad([], 80), True
    flat = []
    for e in doc["cmpids"] if isinstance(doc["cmpids"], list) else []:
        e = e if isinstance(e, dict) else {}
        flat += [_num(e.get("mcv")), _num(e.get("pid")), _num(e.get("cnt"))]
    return pad(flat, 80), True


def extracted(table_dir: str, service: str) -> list[tuple]:
    vocab = None
    if service == "CUCKOO":
        vocab = vocabulary(table_dir, "api_calls")
    elif service == "objdump":
        vocab = vocabulary(table_dir, "opcodes")
    out = []
    for sha, svc, text, tags in staged(table_dir, service):
        if tags is None or "benign" in tags:
            continue
        if service == "CUCKOO":
            f, ok = cuckoo(text, vocab)
        elif service == "objdump":
            f, ok = objdump(text, vocab)
        elif service == "peinfo":
            f, ok = peinfo(text)
        else:
            f, ok = richheader(text)
        out.append((sha, svc, tuple(round(x, 6) for x in f), tuple(labels_of(tags)), ok))
    return out


def _key(v):
    """Sort key with null lowest, arrays element by element, shorter prefix first."""
    if v is None:
        return (0,)
    if isinstance(v, (list, tuple)):
        return (1, tuple(_key(x) for x in v))
    return (1, v)


def merged_wide(table_dir: str) -> dict[str, tuple]:
    services = ["CUCKOO", "objdump", "peinfo", "richheader"]
    best = defaultdict(dict)
    overall = {}
    for r in rows(table_dir, "service_features"):
        s = r["service_name"]
        if s not in services:
            continue
        k = (_key(r["timestamp"]), _key(r["features"]), _key(r["labels"]))
        cur = best[r["sha256"]].get(s)
        if cur is None or k > cur[0]:
            best[r["sha256"]][s] = (k, r)
        k2 = (_key(r["timestamp"]), _key(s), _key(r["features"]), _key(r["labels"]))
        cur = overall.get(r["sha256"])
        if cur is None or k2 > cur[0]:
            overall[r["sha256"]] = (k2, r)
    out = {}
    for sha, per in best.items():
        feats = []
        for s in services:
            f = per.get(s, (None, {"features": None}))[1]["features"]
            if f is not None and s == "CUCKOO":
                f = [int(x) for x in f]
            feats.append(None if f is None else tuple(f))
        lat = overall[sha][1]
        out[sha] = tuple(feats) + (None if lat["labels"] is None else tuple(lat["labels"]), lat["timestamp"])
    return out


def taxonomy(table_dir: str):
    t = rows(table_dir, "label_taxonomy")
    fam = {r["label_name"]: r["label_id"] for r in t if r["kind"] == "family"}
    cat = {r["label_id"]: r["category_id"] for r in t if r["kind"] == "family"}
    names = {r["label_id"]: r["label_name"] for r in t}
    return fam, cat, names


def _fit(block, width):
    if not block:
        return [0.0] * width
    vals = [float(x) for x in block][:width]
    return vals + [0.0] * (width - len(vals))


def training_set(table_dir: str) -> dict[str, dict]:
    fam, cat, _ = taxonomy(table_dir)
    wide = merged_wide(table_dir)
    kept = {}
    for sha, (c, o, p, r, labels, ts) in wide.items():
        if not labels or not all(l in fam for l in labels):
            continue
        ids = [fam[l] for l in labels]
        if len(ids) == 1:
            ids.append(cat[ids[0]] if cat[ids[0]] is not None else 29)
        kept[sha] = {"cnn": [int(x) for x in _fit(c, 150)], "dense": _fit(o, 100) + _fit(p, 17) + _fit(r, 80),
                     "ids": ids, "labels": labels, "key": 100 * ids[0] + ids[1]}
    if kept:
        cols = list(zip(*[v["dense"] for v in kept.values()]))
        mins = [min(c) for c in cols]
        maxs = [max(c) for c in cols]
        for v in kept.values():
            v["mlp"] = [(x - a) / (b - a) if b > a else 0.0 for x, a, b in zip(v["dense"], mins, maxs)]
            v["target"] = [1 if i in v["ids"] else 0 for i in range(29)]
    return kept
