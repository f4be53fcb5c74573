"""Tokenised corpora as Parquet files of token-id lists.

Documents are put in the order of their ids, encoded with a byte-level BPE
tokenizer and closed with an end id.  The files hold ids as dictionary-coded
Parquet lists in small row groups with page indexes, beside ``doc_id``,
``n_tokens`` and the file's place in the order: a reader can fetch counts without
touching the ids, or the ids of a few documents without the rest of a file.
"""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from strainmap.llm.text_columns import batch_column, slices
from strainmap.llm.word_bpe import read_definition

#: Parquet settings of the token files: row-group bytes, page rows, and the page format with delta encodings.
LAYOUT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}
#: Encoded pieces of text that a worker remembers, about; beyond that it keeps those it has just met.
REMEMBERED = 1_000_000
#: Pieces given to the tokenizer as one text.
TOGETHER = 5_000
#: A space before other white space.
WIDE_SPACE = " [" + "".join(filter(str.isspace, map(chr, range(0x3001)))) + "]"


def gathered(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` with these ``sizes``, put in another order, and where each then ends."""
    n = sizes[order]
    ends = np.cumsum(n)
    moved = (np.cumsum(sizes) - sizes)[order] - (ends - n)
    return ids[np.repeat(moved, n) + np.arange(n.sum())], ends


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    A byte-level tokenizer never joins what stands before a space that a word
    follows with what comes after it, so the ids of a text are those of its pieces.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # each piece comes once, so the model's own cache would only cost time
        self.tokenizer.model = BPE(model["vocab"], merges, cache_capacity=0)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.opens = np.array([t.startswith("Ġ") for t in tokens])
        self.end = np.array([end_id], np.int32)
        self.cut = re.compile(r" (?=\S)").split
        self.pieces, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of each text's ids and the end id."""
        wide = pc.match_substring_regex(texts, WIDE_SPACE)
        cut = pc.split_pattern(texts.filter(pc.invert(wide)), " ")
        if len(cut) == len(texts):
            return self.encode_cut(cut)
        rest = pa.array([self.cut(t) for t in texts.filter(wide).to_pylist()], cut.type)
        order = np.argsort(wide.to_numpy(zero_copy_only=False), kind="stable")
        return self.encode_cut(pa.concat_arrays([cut, rest])).take(pa.array(np.argsort(order)))

    def encode_cut(self, texts: pa.ListArray) -> pa.Array:
        """The same for texts that are lists of pieces, all but the first with a space before them."""
        pieces, ends = texts.flatten(), np.cumsum(texts.value_lengths().to_numpy(), dtype=np.int64)
        starts = np.append(0, ends[:-1])
        distinct = pieces.dictionary_encode()
        order = self.learn(distinct.dictionary)[distinct.indices.to_numpy()]
        first = self.plain(pieces.take(pa.array(starts)).to_pylist())
        order[starts] = len(self.sizes) + np.arange(len(first))
        order = np.insert(order, ends, len(self.sizes) + len(first))
        ids, stops = gathered(np.concatenate([self.ids, *first, self.end]),
                              np.concatenate([self.sizes, [len(x) for x in first], [1]]), order)
        return pa.ListArray.from_arrays(np.append(0, stops[ends + np.arange(len(ends))]).astype(np.int32), pa.array(ids))

    def learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode the pieces that aren't known yet, each with the space before it; gives each one's place."""
        at = pc.index_in(pieces, value_set=self.pieces)
        missing = at.is_null().to_numpy(zero_copy_only=False)
        places = at.fill_null(0).to_numpy().astype(np.int64)
        if len(self.pieces) > REMEMBERED:
            kept = places[~missing]
            self.ids, _ = gathered(self.ids, self.sizes, kept)
            self.sizes, self.pieces = self.sizes[kept], self.pieces.take(pa.array(kept))
            places[~missing] = np.arange(len(kept))
        new = pieces.filter(pa.array(missing))
        places[missing] = len(self.pieces) + np.arange(len(new))
        self.pieces = pa.concat_arrays([self.pieces, new])
        ids, sizes = [self.ids], [self.sizes]
        for start in range(0, len(new), TOGETHER):
            some = new.slice(start, TOGETHER).to_pylist()
            if any(not p or " " in p for p in some):
                ids += self.plain([" " + p for p in some])
                sizes.append(np.array([len(x) for x in ids[-len(some):]]))
            else:
                ids += self.plain([" " + " ".join(some)])
                sizes.append(np.diff(np.flatnonzero(self.opens[ids[-1]]), append=len(ids[-1])))
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        return places


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write ``doc_id, n_tokens, part, ids`` of whole texts to ``path`` in ascending ``doc_id`` order.

    Null or empty texts hold the end id alone; a null ``doc_id`` comes first.  Rows
    that share a ``doc_id`` stand next to each other.  ``part`` numbers the files in
    order.  Other columns of ``docs`` are not written.
    """
    # a worker keeps its copy of this between tasks, and with it the encoder that the first task puts there
    held = docs.sparkSession.sparkContext.broadcast({"definition": read_definition(tokenizer)})

    def make():
        own = held.value
        if "encoder" not in own:
            own["encoder"] = PieceEncoder(own["definition"], end_id)
        return lambda texts: pa.concat_arrays(
            [pa.array([], pa.list_(pa.int32())), *map(own["encoder"].encode, slices(texts))])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", batch_column(F.col("text"), make, "array<int>").alias("ids"))
     .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.spark_partition_id().alias("part"), "ids")
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files with ``start``, the number of ids before the document in the whole order.

    Only counts are read for it: files are summed first, then a running sum stays
    within a file.
    """
    files = spark.read.parquet(path)
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    before = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("doc_id", "crc").rowsBetween(Window.unboundedPreceding, -1)
    return (files.select("doc_id", "n_tokens", "part", ids_crc32(F.col("ids")).alias("crc"))
            .join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"),
                    "n_tokens", F.col("crc").alias("ids_crc32")))


def ids_crc32(ids):
    """Unsigned CRC-32 of an id list as little-endian unsigned 32-bit integers."""
    def make():
        def apply(lists):
            offsets = (lists.offsets.to_numpy() * 4).tolist()
            raw = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            return pa.array([zlib.crc32(raw[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64())
        return apply
    return batch_column(ids, make, "bigint")
