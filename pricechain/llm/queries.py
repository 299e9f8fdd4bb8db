"""One function for each corpus job. Each takes a session and the folder of the tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricechain.llm import (
    byte_bpe, contamination, embedding_duplicates, fill_in_middle, language, near_duplicates, personal_data, repeated_passages, sharding, token_files, warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark questions, with the questions."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to binary files in order and read back."""
    return token_files.round_trip(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, equal ones as revisits, and read back."""
    return warc.round_trip(_table(spark, folder, "pages"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of all documents, and what they decode to."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold email and IP addresses, card and phone numbers."""
    return personal_data.summary(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine similarity is 0.9 or more."""
    return embedding_duplicates.near_duplicates(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    return language.predict_languages(_table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents are cut for fill-in-the-middle training, and whether they can be put together again."""
    return fill_in_middle.round_trip(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of nearly equal bytes."""
    return sharding.shard_documents(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
