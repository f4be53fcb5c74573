"""Token vocabularies: API-call names and opcodes, one token per line of a vocabulary file.

A token's id is derived from the first line holding it: API-call ids are the
line number plus one (id 0 is padding), opcode ids are the line number itself.
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainmap.session import join_path

API_CALLS = "api_calls"
OPCODES = "opcodes"
#: Id offset per vocabulary: API-call id 0 is reserved for padding.
ID_OFFSET = {API_CALLS: 1, OPCODES: 0}


def read_vocabulary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary text files ``<vocab>.txt`` under a folder as (vocab, line_no, token) rows.

    A vocabulary may be a folder of part files; lines are numbered through them in the order of their names.
    """
    files = [(API_CALLS, join_path(folder, f"{API_CALLS}.txt")), (OPCODES, join_path(folder, f"{OPCODES}.txt"))]
    out = None
    for name, path in files:
        parts = spark.read.text(path, wholetext=True).select(
            F.input_file_name().alias("part"), F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1).alias("lines"))
        # one row for each file of a vocabulary, which a model's fixed inputs keep small
        before = F.coalesce(F.sum(F.size("lines")).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        lines = parts.withColumn("before", before).select("before", F.posexplode("lines").alias("at", "token")).select(
            (F.col("before") + F.col("at")).alias("line_no"), "token")
        df = lines.select(F.lit(name).alias("vocab"), F.col("line_no").cast("int"), "token")
        out = df if out is None else out.unionByName(df)
    return out


def vocabulary_table(lines: DataFrame) -> DataFrame:
    """One row per distinct (vocab, token): first line, id and how many lines hold it."""
    offset = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in ID_OFFSET.items()
                                                        for x in (F.lit(k), F.lit(v))]),
                                         F.col("vocab")), F.lit(0))
    return (lines.groupBy("vocab", "token")
            .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("repeats"))
            .select("vocab", "token", F.col("first_line").cast("int"),
                    (F.col("first_line") + offset).cast("int").alias("token_id"),
                    F.col("repeats").cast("int")))


def known_tokens(lines: DataFrame, vocab: str) -> DataFrame:
    """``token, token_id`` of one vocabulary; empty tokens never match."""
    return vocabulary_table(lines.where(F.col("vocab") == vocab)).where(F.col("token") != "").select("token", "token_id")


def shared_vocabulary(lines: DataFrame, vocab: str) -> Broadcast[dict[str, int]]:
    """Token to id for one vocabulary, sent once to every worker; a model's fixed inputs keep it small."""
    rows = known_tokens(lines, vocab).collect()
    return lines.sparkSession.sparkContext.broadcast({r.token: r.token_id for r in rows})
