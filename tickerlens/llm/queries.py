"""The text operators over the stored tables, with production parameters.

Each query takes the session and the folder that holds the tables, and returns
one row per document (or page) with digests that are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import bpe, decontaminate, languages, licenses, minhash, pages, quality, simhash, token_files, toxicity
from tickerlens.llm.columns import documents, fold
from tickerlens.session import scratch_folder


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text of each document."""
    encoded = docs.select("doc_id", bpe.encode_column(docs.sparkSession, "text", vocabulary_path).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode_column(docs.sparkSession, "ids", vocabulary_path))
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    return encoded_digests(documents(spark, sf_dir), vocabulary("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the least doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(documents(spark, sf_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of documents that share at least 85% of their three-word shingles."""
    return minhash.near_duplicates(documents(spark, sf_dir), shingle_words=3, percent=85)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the token-id files, written and read back, with a checksum of its ids."""
    path = scratch_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, sf_dir), vocabulary("word_bpe_49k.json"), end_id=1, path=path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return quality.judge(documents(spark, sf_dir)).select("doc_id", *quality.COUNTS, "base_failed", "kept", "distance")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return decontaminate.contaminated(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def language_models(docs: DataFrame) -> languages.LanguageModels:
    """Models learned from two thirds of the documents; the rest is held out."""
    return languages.fit(docs.where(fold("doc_id", 3) != 1))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    docs = documents(spark, sf_dir)
    found = docs.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), languages.predicted(docs, "text", language_models(docs)).alias("language")
    )
    return found.select("doc_id", "held_out", "language.*")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; one fifth of the documents is held out from learning."""
    docs = documents(spark, sf_dir)
    model = toxicity.fit(docs.where(fold("doc_id", 5) != 0), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity(docs, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.scan(documents(spark, sf_dir))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
