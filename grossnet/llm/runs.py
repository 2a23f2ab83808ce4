"""Each operator over a folder of tables with its production settings.

Every function takes a session and the folder that holds documents.parquet,
labels.parquet, pages.parquet, embeddings.parquet and benchmark.parquet. Tokenizer files are taken
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm import (
    exact_search,
    fill_in_middle,
    html_extraction,
    language_id,
    lexical_search,
    license_scan,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    vector_dedup,
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _held_out() -> Column:
    """The quarter of the documents that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents in training sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, base, "documents"), os.environ["TOKENIZER_DIR"])


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_scan.scan_licenses(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from models that never saw the held-out ones."""
    docs = _table(spark, base, "documents")
    models = language_id.train(docs.filter(~_held_out()))
    found = language_id.identify(docs.select("doc_id", "text"), models)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document go into a mix with the target weights."""
    return mixing.mix(_table(spark, base, "documents"))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_rules(_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return exact_search.top_k(_table(spark, base, "embeddings"))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the held-out ones."""
    docs = _table(spark, base, "documents")
    model = quality_classifier.train(docs, _table(spark, base, "labels").filter(~_held_out()))
    return quality_classifier.score(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract(_table(spark, base, "pages"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every secret in the documents."""
    return secret_scan.scan_secrets(_table(spark, base, "documents"))


def cut_texts(spark: SparkSession, base: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of its new form and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, base, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The links and the component of every embedding among near-duplicates."""
    return vector_dedup.near_duplicate_vectors(_table(spark, base, "embeddings"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return lexical_search.ranked_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
