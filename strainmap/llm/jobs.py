"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds Parquet datasets ``documents``, ``embeddings``, ``pages`` and ``benchmark``.
Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainmap.llm import (decontamination, kd_sharding, language_id, lm_scoring, secret_scan, simhash, token_files,
                           vector_search, warc, word_bpe)
from strainmap.session import checkpoint_root, join_path
from strainmap.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return join_path(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def fold(remainder: int) -> Column:
    """Whether a document belongs to the fifth of the corpus that a model doesn't learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == remainder


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = vector_search.integer_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors, F.col("id") % 100 == 0)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in documents, open or encoded: counts of the open ones and where all of them stand."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets.open", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        digest(listed("secrets.open")).alias("base_sha256"), listed("secrets.spans").alias("spans"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return word_bpe.token_digests(docs, tokenizer_file("word_bpe_49k.json")).select("doc_id", "digests.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that four fifths of them taught."""
    docs = read_table(spark, root, "documents")
    model = language_id.learn_languages(docs.where(~fold(0)))
    return language_id.predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", fold(0).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return decontamination.find_passages(docs, read_table(spark, root, "benchmark")).select(
        "doc_id", "matches.n_words", "matches.n_hit", F.size("matches.items").cast("long").alias("n_items"),
        digest(F.array_join("matches.items", ",")).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a suffix tree and a unigram model of the others."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = lm_scoring.score_texts(docs, docs.where(~fold(1)))
    return scored.select("doc_id", fold(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokenised corpus to files, and return each document's place and checksum as read from them."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), 2)
    return token_files.read_token_files(spark, path)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to 24 shards of near-equal bytes."""
    rows = kd_sharding.document_metadata(read_table(spark, root, "documents"))
    return kd_sharding.shard_by_bytes(rows, ["source", "lang", "n_chars", "doc_id"], shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files, give each record its own gzip member, and read the records back."""
    path = new_folder(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), join_path(path, "streams"), "2026-01-01T00:00:00Z")
    index = warc.normalise_archives(spark, join_path(path, "streams"), path)
    response = F.col("record_type") == "response"
    return warc.read_records(index).select(
        F.regexp_extract("record_id", "(-?[0-9]+)>", 1).try_cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type",
        F.regexp_extract("refers_to", "(-?[0-9]+)>", 1).try_cast("long").alias("refers_to"))
