"""From raw documents to packed training sequences.

Stages, each over all that the one before kept:

1. language: drop texts in none of the languages that the corpus labels.
2. near_duplicates: keep one document of each group of copies and edited copies.
3. secrets: replace keys, tokens and passwords in the texts.
4. mix: take each source up to its share, some documents twice.
5. pack: tokenize and fill training sequences.

Each stage's result is written as Parquet into the session's shared checkpoint
folder and read again, so a lost executor costs at most the tasks of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from grossnet.llm import language_id, mixing, near_dedup, packing, secret_scan
from grossnet.plans.storage import fresh_folder


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the models know. Texts without a letter go, and so do null ones."""
    return language_id.identify(docs, language_id.train(docs)).filter("NOT lang_rejected").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest doc_id."""
    return near_dedup.deduplicated(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return secret_scan.redacted(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 1024."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
