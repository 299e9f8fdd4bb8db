"""From raw documents to token ids: five stages, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricechain.llm.byte_bpe import encode_texts
from pricechain.llm.contamination import without_questions
from pricechain.llm.language import learn, with_language, with_letters
from pricechain.llm.near_duplicates import keep_one_of_each
from pricechain.llm.personal_data import redact
from pricechain.llm.store import written


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sets each document's language; those without text or letters go. Where no label tells any language, `lang` stays as it is."""
    model = learn(docs)
    return with_language(docs, model) if model.languages else with_letters(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each(docs).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain benchmark questions."""
    return without_questions(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts. Their ranks are in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
