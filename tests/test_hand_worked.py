"""Small hand-worked cases on rows the tests build (all values made up for the tests)."""

import gzip
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from strainmap.functions import reports as R
from strainmap.functions.labels import keeps_for_extraction, parse_labels
from strainmap.functions.vectors import thresholded
from strainmap.operators import graphs as G
from strainmap.operators import index_metrics as IM
from strainmap.operators import prepare as P
from strainmap.operators import similarity
from strainmap.plans import features as Fe
from strainmap.sources import vocab
from strainmap.sources.taxonomy import Taxonomy, encode_labels

VOCAB_API = ["open", "read", "close"]
VOCAB_OPS = ["mov", "push", "call"]


def _vocabulary(spark, name, tokens):
    lines = spark.createDataFrame([(name, i, t) for i, t in enumerate(tokens)], "vocab string, line_no int, token string")
    return vocab.shared_vocabulary(lines, name)


def _one(spark, value, schema, expr):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


def test_tag_filter_and_labels(spark):
    df = spark.createDataFrame([("{benign}",), ("{malicious,not_benign}",), ("{malicious,zeus}",), (None,)], "t string")
    assert [r.t for r in df.where(keeps_for_extraction(F.col("t"))).collect()] == ["{malicious,zeus}"]
    cases = {"{malicious,simda}": ["simda"], "{malicious,a,malicious}": ["a", "malicious"],
             "{malicious, simda}": [" simda"], "{}": [""], "{malicious}": []}
    for tags, want in cases.items():
        assert _one(spark, tags, "t string", parse_labels(F.col("t"))) == want


def test_api_call_ids(spark):
    vm = _vocabulary(spark, "api_calls", VOCAB_API)
    def feats(events):
        text = json.dumps(events) if events is not None else "not a report"
        return _one(spark, text, "t string", R.id_features(R.token_ids(R.CUCKOO, F.col("t"), vm, width=5), 5))
    def call(r):
        return {"Subtype": "api_call", "Result": r}
    assert feats([call("read"), {"Subtype": "file", "Result": "x"}, call("open")]) == [2, 1, 0, 0, 0]
    assert feats([call("open"), call("nope"), call("close")]) == [1, 0, 0, 0, 0]
    assert feats(None) == [0, 0, 0, 0, 0]
    assert feats([call("read")] * 6) == [2, 2, 2, 2, 2]


def test_opcode_ids_end_only_their_block(spark):
    vm = _vocabulary(spark, "opcodes", VOCAB_OPS)
    text = json.dumps({"sections": {".text": {"blocks": [{"opcodes": ["push", "nope", "call"]},
                                                          {"opcodes": ["call", "mov"]}]}}})
    assert _one(spark, text, "t string", R.id_features(R.token_ids(R.OBJDUMP, F.col("t"), vm, width=5), 5)) == [1, 2, 0, 0, 0]


def test_pe_sections_and_stamp(spark):
    doc = {"Sections": [{"Name": {"Value": ".data\\x00\\x00\\x00"}, "entrophy": 1.5, "VirtualAddress": {"Value": 4096},
                         "Misc_VirtualSize": {"Value": 10}, "SizeOfRawData": {"Value": 512}}],
           "HEADERS": {"FILE_HEADER": {"TimeDateStamp": {"Value": "0x4FE2E1A5 [Thu Jun 21 08:16:05 2012 UTC]"}}}}
    p = R.parse_peinfo(F.col("t"))
    feats = _one(spark, json.dumps(doc), "t string", R.peinfo_features(p))
    assert feats[4:8] == [1.5, 4096.0, 10.0, 512.0] and sum(feats[:4] + feats[8:16]) == 0
    assert feats[16] == 1340268965.0
    ok = _one(spark, json.dumps(doc), "t string", R.peinfo_parse_ok(p))
    assert ok
    doc["HEADERS"]["FILE_HEADER"]["TimeDateStamp"]["Value"] = "4FZZ [bad]"
    assert not _one(spark, json.dumps(doc), "t string", R.peinfo_parse_ok(p))


def test_rich_header_triples(spark):
    p = R.parse_richheader(F.col("t"))
    one = json.dumps({"cmpids": [{"mcv": 7, "pid": 8, "cnt": 9}]})
    assert _one(spark, one, "t string", R.richheader_features(p, width=5)) == [7, 8, 9, 0, 0]
    assert _one(spark, "{}", "t string", R.richheader_features(p, width=5)) == [0, 0, 0, 0, 0]


def _taxonomy():
    return Taxonomy(names={5: "citadel_krebs", 7: "darkddoser", 0: "CryptoRansom", 12: "locker", 23: "Zeus offshoot"},
                    family_ids={"citadel_krebs": 5, "darkddoser": 7, "CryptoRansom": 0, "locker": 12},
                    category_of={5: 23, 7: None, 0: None, 12: None})


def test_label_encoding_and_class_key(spark):
    tax = _taxonomy()
    df = spark.createDataFrame([(["citadel_krebs"],), (["darkddoser"],), (["CryptoRansom", "locker"],)], "l array<string>")
    train = df.select(encode_labels(F.col("l"), tax).alias("ids")).select("ids", P.class_key(F.col("ids")).alias("k"))
    assert [(list(r.ids), r.k) for r in train.collect()] == [([5, 23], 523), ([7, 29], 729), ([0, 12], 12)]
    index = df.select(encode_labels(F.col("l"), tax, sentinel=None).alias("ids")).collect()
    assert [list(r.ids) for r in index] == [[5, 23], [7], [0, 12]]


def test_min_max_scaling(spark):
    rows = spark.createDataFrame([([1.0, 5.0] + [0.0] * 195,), ([2.0, 5.0] + [0.0] * 195,),
                                  ([3.0, 5.0] + [0.0] * 195,)], "dense array<double>")
    scaler = P.fit_scaler(rows)
    got = [list(r.x[:2]) for r in rows.select(scaler.scale(F.col("dense")).alias("x")).collect()]
    assert got == [[0.0, 0.0], [0.5, 0.0], [1.0, 0.0]]


def test_threshold_loss_and_confusion(spark):
    assert _one(spark, [-1.0, 0.0, 2.0], "z array<double>", thresholded(F.col("z"), 3)) == [0, 0, 1]
    zeros = spark.createDataFrame([("a", [0.0] * 29, [3])], "sha256 string, embedding array<double>, labels array<int>")
    assert math.isclose(IM.sigmoid_loss(zeros).first().loss, math.log(2), rel_tol=1e-12)
    emb = [-1.0] * 29
    emb[5] = emb[23] = 1.0
    row = spark.createDataFrame([("a", emb, [5])], "sha256 string, embedding array<double>, labels array<int>")
    cells = {(r.predicted, r.actual): r.samples for r in IM.confusion_matrix(row).collect()}
    assert len(cells) == 841 and cells[(5, 5)] == 1 and cells[(23, 5)] == 1 and sum(cells.values()) == 2


def test_relationships_cut_before_label_filter(spark):
    # points on a line: q=0, a=1, b=2, c=3; only a has other labels; k=3
    idx = spark.createDataFrame([(n, [float(x)] + [0.0] * 28, lab) for n, x, lab in
                                 [("q", 0, [1]), ("a", 1, [2]), ("b", 2, [1]), ("c", 3, [1])]],
                                "sha256 string, embedding array<double>, labels array<int>")
    req = spark.createDataFrame([(1, "q", None, None)], "request_id long, sha256 string, indicators array<string>, "
                                                      "node_limit int")
    objects = spark.createDataFrame([("q", "exe")], "sha256 string, type string")
    tax = Taxonomy(names={1: "one", 2: "two"}, family_ids={"one": 1, "two": 2}, category_of={1: None, 2: None})
    got = {(r.sha256, r.distance, tuple(r.features)) for r in
           similarity.query_relationships(req, idx, objects, tax, k=3).collect()}
    assert got == {("q", 0.0, ("exe",)), ("b", 2.0, ())}


def test_delta_after_checkpoint(spark, scratch):
    # feature rows at times 9, 10 and 11; with checkpoint 10 only the row at 11 is delivered
    rows = [(f"s{t}", "CUCKOO", [1.0], ["x"], t) for t in (9, 10, 11)]
    spark.createDataFrame(rows, "sha256 string, service_name string, features array<double>, labels array<string>, "
                                "timestamp long").write.parquet(os.path.join(scratch, "service_features.parquet"))
    wh = os.path.join(scratch, "wh")
    got = Fe.fetch_training_delta(spark, scratch, checkpoint=10, warehouse=wh).collect()
    assert [r.timestamp for r in got] == [11]
    assert Fe.read_checkpoint(spark, os.path.join(wh, Fe.CHECKPOINTS, "export")) == 11
    assert Fe.fetch_training_delta(spark, scratch, warehouse=wh).count() == 0
    assert Fe.read_checkpoint(spark, os.path.join(wh, Fe.CHECKPOINTS, "export")) == 11


def test_vocabulary_files_round_trip(spark, scratch):
    with open(os.path.join(scratch, "api_calls.txt"), "w") as f:
        f.write("open\nread\nopen\n\nclose \n")
    with open(os.path.join(scratch, "opcodes.txt"), "w") as f:
        f.write("mov\npush\n")
    table = {(r.vocab, r.token): (r.first_line, r.token_id, r.repeats)
             for r in vocab.vocabulary_table(vocab.read_vocabulary_files(spark, scratch)).collect()}
    assert table == {("api_calls", "open"): (0, 1, 2), ("api_calls", "read"): (1, 2, 1),
                     ("api_calls", ""): (3, 4, 1), ("api_calls", "close "): (4, 5, 1),
                     ("opcodes", "mov"): (0, 0, 1), ("opcodes", "push"): (1, 1, 1)}


def test_graph_documents_round_trip(spark):
    nodes = spark.createDataFrame(
        [(1, "q", "q", "fam", 0.0, ["exe"], True), (1, "b", "b", "fam", 2.5, [], False),
         (1, "a", "a", "fam,cat", 1.5, ["dll", "x"], False)],
        "request_id long, id string, name string, labels string, match double, features array<string>, "
        "is_query boolean")
    docs = G.graph_documents_from_nodes(nodes).select(F.col("request_id").alias("graph_id"),
                                                      F.current_timestamp().alias("exported_at"), "body")
    parsed = G.graph_documents(docs)
    back = [(r.pos, r.id, r.labels, r.match, list(r.features)) for r in G.graph_nodes(parsed).orderBy("pos").collect()]
    assert back == [(0, "q", "fam", 0.0, ["exe"]), (1, "a", "fam,cat", 1.5, ["dll", "x"]), (2, "b", "fam", 2.5, [])]
    links = [(r.source, r.target) for r in G.graph_links(parsed).orderBy("pos").collect()]
    assert links == [("q", "a"), ("q", "b")]
