"""The operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from peerlens.llm import exact_search, html_text, language_model, mixing, near_dedup, neighbours, packing, personal_data, url_rules
from peerlens.llm import quality as quality_module


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the count rules and the trained quality classifier."""
    return quality_module.quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the documents so that sources, languages and topics reach their target shares."""
    return mixing.mix_to_targets(_table(spark, folder, "documents"), share=mixing.SAMPLE_SHARE)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokenised documents into training sequences of 4,096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), vocabulary_path())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.main_text(_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), url_rules.hashed_rules(spark))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by the subword lattice, learning from six folds of seven."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return language_model.score_documents(_table(spark, folder, "documents"), pieces)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five embeddings with the greatest inner product for every fiftieth one, exactly."""
    vectors = _table(spark, folder, "embeddings")
    return exact_search.highest_products(vectors, vectors.where("vec_id % 50 = 0"))
