"""The corpus operators applied to whole stored tables.

Every function takes the session and the folder that holds the tables, and returns the full
result. Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forumlens.llm import (
    bpe, code_search, divergence, html_text, manifest, mixing, ngram_join, pivot_search, secrets, sharding, suffix_dedup,
    toxicity, url_filter,
)
from forumlens.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_ranks() -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose word 5-grams overlap by 80 % or more."""
    return ngram_join.near_copies(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by hashing."""
    return code_search.nearest_embeddings(read_table(spark, root, "embeddings"))


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.words_taken(read_table(spark, root, "documents"))


def placed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The output shard of every document."""
    return sharding.placed_documents(read_table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which page URLs the rules and the character models let pass."""
    return url_filter.judge_urls(read_table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without passages of 200 bytes that occur elsewhere."""
    return suffix_dedup.removal_digests(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document by its worst sentences."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding, exactly."""
    return pivot_search.top_integer_products(read_table(spark, root, "embeddings"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return bpe.token_digests(read_table(spark, root, "documents"), tokenizer_ranks())


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.page_texts(read_table(spark, root, "pages"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and by which terms."""
    return divergence.audit_sources(read_table(spark, root, "documents"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """The digest tree over all documents, and which changed texts its proofs notice."""
    return manifest.tamper_check(read_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, and which of them a single source has."""
    return secrets.find_secrets(read_table(spark, root, "documents"))
