import ast
import gzip
import json
import os
import random
import warnings

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strainmap.functions import reports as R
from strainmap.operators.features import pe_compile_times
from strainmap.sources import vocab
from strainmap.sources.taxonomy import Taxonomy

from conftest import sf_dir


def _plain(text):
    try:
        return True, json.loads(text)
    except ValueError:
        pass
    try:
        return True, ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return False, None


def _cuckoo_texts():
    rows = pq.read_table(os.path.join(sf_dir("sf0.01"), "service_results.parquet")).to_pylist()
    return [gzip.decompress(r["results"]).decode() for r in rows
            if r["service_name"] == "CUCKOO" and r["results"] is not None]


def test_fast_literal_path_equals_full_parsers_on_reports():
    texts = _cuckoo_texts()
    assert sum(R._literal_events(t) is not None for t in texts) > len(texts) // 2
    assert [R.cuckoo_events(t) for t in texts] == [_plain(t) for t in texts]


def test_fast_literal_path_equals_full_parsers_on_mutations():
    # made-up corruptions of real reports: stray quotes, bad escapes, truncation, odd numbers
    warnings.simplefilter("ignore")
    texts = _cuckoo_texts()
    rng = random.Random(11)
    pieces = ["\\", "'", '"', "\\x4", "\\x41", "\\N{DASH}", "\\u00e9", "\n", "01", "1_0", "None", "true",
              ",", "]", "}", "u'", "\\\n", "#", " ", "\t", "\xa0", "1.5", "-0", "\\777", "{'a': 1}"]
    for _ in range(2000):
        x = rng.choice(texts)[:2000]
        pos = rng.randrange(len(x))
        m = x[:pos] + rng.choice(pieces) + x[pos + rng.randrange(3):]
        if rng.random() < 0.3:
            m = m[:rng.randrange(len(m))]
        assert R.cuckoo_events(m) == _plain(m), repr(m[max(0, pos - 30):pos + 30])


def test_literal_forms():
    assert R.cuckoo_events("[{'Subtype': 'api_call', 'Result': u'open'}]") == (
        True, [{"Subtype": "api_call", "Result": "open"}])
    assert R.cuckoo_events("[{'Subtype': 'api_call', 'Result': None}, ]")[0]
    assert R.cuckoo_events("[{'a': 01}]") == (False, None)
    assert R.cuckoo_events("[{'a': 'x\\'y'}]") == (True, [{"a": "x'y"}])
    assert R.cuckoo_events('[{"a": null}]') == (True, [{"a": None}])


# reports with deliberately broken text, made up for the tests: half a surrogate pair, whole pairs, oversized numbers
BROKEN = [r"x\ud83d", r"\ud83d" + r"\ude00", r"\ude00y", "plain é"]
REPAIRED = ["x�", "\U0001f600", "�y", "plain é"]


def _column(spark, texts, make):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.x for r in df.select("i", make(F.col("t")).alias("x")).orderBy("i").collect()]


def test_broken_text_is_repaired_in_every_parser(spark):
    events = [f'{{"Subtype": "%s", "Result": "{b}"}}' for b in BROKEN]
    as_json = ["[" + e % "api_call" + "]" for e in events]
    literal = ["[" + (e % "api_call").replace('"', "'").replace("'Result': '", "'Result': u'") + "]" for e in events]
    for texts in (as_json, literal):
        assert [x.calls for x in _column(spark, texts, R.parse_cuckoo)] == [[r] for r in REPAIRED]
    files = ["[" + e % "file" + "]" for e in events]
    assert [x[0].result for x in _column(spark, files, R.sandbox_indicators)] == REPAIRED
    code = [f'{{"sections": {{"s": {{"blocks": [{{"opcodes": ["{b}"]}}]}}}}}}' for b in BROKEN]
    assert [x.blocks for x in _column(spark, code, R.parse_objdump)] == [[[r]] for r in REPAIRED]
    rules = [f'{{"yara": [{{"rule": "{b}"}}]}}' for b in BROKEN]
    assert _column(spark, rules, R.yara_rules) == [[r] for r in REPAIRED]
    names = [f'{{"Sections": [{{"Name": {{"Value": "{b}"}}, "entrophy": 1{"0" * 400}}}]}}' for b in BROKEN]
    found = [x.sections[0] for x in _column(spark, names, R.parse_peinfo)]
    assert [(s.name, s.entropy) for s in found] == [(r, None) for r in REPAIRED]


def test_repaired_tokens_are_looked_up(spark):
    lines = spark.createDataFrame([("api_calls", i, t) for i, t in enumerate(REPAIRED)], "vocab string, line_no int, token string")
    known = vocab.shared_vocabulary(lines, vocab.API_CALLS)
    text = "[" + ", ".join(f'{{"Subtype": "api_call", "Result": "{b}"}}' for b in BROKEN[1:]) + "]"
    assert _column(spark, [text, None, "[]", "{"], lambda t: R.token_ids(R.CUCKOO, t, known)) == [
        (True, [2.0, 3.0, 4.0]), (False, []), (True, []), (False, [])]


def test_oversized_build_stamps_leave_the_range_alone(spark):
    family = "shylock"
    taxonomy = Taxonomy({0: family}, {family: 0}, {0: None})
    stamps = ["0x4FE2E1A5 [x]", "F" * 40]
    rows = [(f"s{i}", "{malicious," + family + "}", json.dumps(
        {"Sections": [], "HEADERS": {"FILE_HEADER": {"TimeDateStamp": {"Value": s}}}})) for i, s in enumerate(stamps)]
    staged = spark.createDataFrame(rows, "sha256 string, source_tags string, results string")
    objects = spark.createDataFrame([], "sha256 string, first_seen timestamp")
    got = pe_compile_times(staged, objects, taxonomy).collect()
    assert [(r.reports, r.min_stamp, r.max_stamp) for r in got] == [(2, 1340268965, 1340268965)]


def test_vocabulary_lines_are_numbered_through_part_files(spark, scratch):
    for name, tokens in (("api_calls", ["a", "b", "c", "d", "e"]), ("opcodes", ["mov"])):
        spark.createDataFrame([(t,) for t in tokens], "t string").coalesce(1).write.option("maxRecordsPerFile", 2).text(
            os.path.join(scratch, f"{name}.txt"))
    got = vocab.read_vocabulary_files(spark, scratch).where("token != ''").orderBy("vocab", "line_no").collect()
    assert [tuple(r) for r in got] == [*(("api_calls", i, t) for i, t in enumerate("abcde")), ("opcodes", 0, "mov")]
