"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with
their columns; the last one returns token ids.  A stage reads what the one before it
has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainmap.llm import decontamination, language_id, secret_scan, simhash, word_bpe
from strainmap.llm.jobs import new_folder, tokenizer_file
from strainmap.sources.tables import read_table

#: Share of a text's n-grams that its language must know; prose is far above it, random characters far below.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that resemble no language of the corpus."""
    model = language_id.learn_languages(docs)
    return (language_id.predict_languages(docs, model, into="_language")
            .where((F.col("_language.lang") != language_id.UNKNOWN) & (F.col("_language.score") >= LEAST_LANGUAGE_SCORE))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), into="_matches")
    return found.where(~decontamination.is_contaminated("_matches")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts, encoded ones included, by a mask."""
    return secret_scan.redact(secret_scan.scan_secrets(docs, into="_secrets"), "_secrets").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return word_bpe.encode_texts(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each returns is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
