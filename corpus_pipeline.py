"""From stored documents to training tokens, in five stages.

Toxic documents go, one document of each group of near copies stays, passages repeated
across documents are cut out, the sources are mixed to their target weights, and the mix is
encoded. Each stage takes what the one before it kept; :func:`run` writes every result as
Parquet under the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import bpe, mixing, ngram_join, suffix_dedup, toxicity
from forumlens.llm.frames import restored, set_aside, written
from forumlens.llm.queries import tokenizer_ranks
from forumlens.sources.tables import read_table

REJECTED_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``REJECTED_FROM``; the model learns from ``labels``."""
    used = ("doc_id", "text")
    texts = set_aside(docs, used)
    scored = toxicity.score(texts, toxicity.fit_on_labels(texts, read_table(spark, sf_dir, "labels")))
    return restored(scored.where(F.col("score") < REJECTED_FROM), docs.columns, used)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word 5-grams overlap by 80 % or more."""
    return ngram_join.first_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 200 bytes that also occur elsewhere."""
    return suffix_dedup.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: each document as often as its source's target weight takes it, or not at all."""
    return mixing.mix_of(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, source, n_tokens, token_ids, restored)``; ``restored`` tells whether decoding gives the text back."""
    ranks = tokenizer_ranks()
    both = bpe.decode(bpe.encode(docs.select("doc_id", "source", "text"), ranks), ranks)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return both.select(
        "doc_id", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == text).alias("restored"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole of ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
