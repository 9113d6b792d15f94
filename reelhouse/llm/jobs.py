"""The corpus operators applied to a folder of exported tables.

Every function takes the session and the folder, reads whole tables and returns
one row per document or page (decontamination: per match).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, exact_dedup, html_extraction, language_id, line_dedup, piece_coding, sharding, simhash, substring_dedup, token_counts

MODEL_FILE = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def encode_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them restores its text."""
    documents = _table(spark, root, "documents").select(F.col("doc_id").cast("long"), "text")
    encoded = piece_coding.encode_checked(documents, read_model(model_path))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "restored")


def deduplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents and the one that stays."""
    return exact_dedup.exact_dedup(_table(spark, root, "documents"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with place and edit distance."""
    return decontamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    return substring_dedup.drop_repeats(_table(spark, root, "documents")).drop("kept_text")


def remove_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that three documents or more share."""
    left = line_dedup.drop_common_lines(_table(spark, root, "documents").select(F.col("doc_id").cast("long"), "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document and every web page."""
    documents, pages = _table(spark, root, "documents"), _table(spark, root, "pages")
    records = language_id.document_records(documents).unionByName(language_id.page_records(pages))
    return language_id.identify(records, language_id.fit_text_model(documents))


def count_document_tokens(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, root, "documents"), read_model(model_path))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_text(_table(spark, root, "pages"))


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.shard_documents(_table(spark, root, "documents"))
