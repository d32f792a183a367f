"""Topics of each site's questions, and every question's mix of them.

Every site has its own topics, each a distribution over the site's words, and a question
mixes them. Both are fitted for all sites at once by expectation maximisation: tasks work out
which topics the words of their questions come from, Spark adds these counts up by word, and
the sums give the topics of the next step. Between steps only the topics pass through the
driver, one number for each word and topic, which is why a site counts its most frequent
words only; the questions stay in the cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.shipping import ship_by_value
from forumlens.functions.text import title_tokens
from forumlens.schemas import QUESTION
from forumlens.sources.reports import materialize

ship_by_value(__name__)

TOPICS = 8
# Words a site counts at most, the questions a word must be in, and the greatest share of them.
SITE_WORDS = 5_000
LEAST_QUESTIONS = 5
MOST_SHARE = 0.3
# Steps of the fit, and how often each refines the mix of a question.
STEPS, REFINEMENTS = 25, 15
# Words that every topic has in a question, and uses that every word has in a topic, beforehand.
MIX_PRIOR, WORD_PRIOR = 0.1, 0.01


def question_terms(posts: DataFrame) -> DataFrame:
    """``(sites, id, terms)``: the cleaned words of title and body, without code blocks and markup."""
    body = F.regexp_replace(F.coalesce("body", F.lit("")), r"(?s)<pre>.*?</pre>|<[^>]*>|&#?\w+;|\s", " ")
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), body)
    words = F.filter(title_tokens(text), lambda w: w.rlike("[a-z]"))
    return posts.where(F.col("posttypeid") == QUESTION).select(
        "sites", "id", words.alias("terms")
    )


def site_vocabulary(questions: DataFrame) -> DataFrame:
    """``(sites, term)``: each site's most frequent telling words, ties by word."""
    sizes = questions.groupBy("sites").agg(F.count("*").alias("questions"))
    found = questions.select("sites", F.explode(F.array_distinct("terms")).alias("term")).groupBy("sites", "term").agg(
        F.count("*").alias("n")
    )
    place = F.row_number().over(Window.partitionBy("sites").orderBy(F.desc("n"), "term"))
    return (
        found.join(sizes, "sites").where((F.col("n") >= LEAST_QUESTIONS) & (F.col("n") <= MOST_SHARE * F.col("questions")))
        .withColumn("place", place).where(F.col("place") <= SITE_WORDS).select("sites", "term")
    )


class SiteTopics:
    """The words that count, in order, and the share of each in each topic of its site."""

    def __init__(self, words: list[tuple[str, str]], topics: int, seed: int):
        self.words = words
        sites = {site: i for i, site in enumerate(dict.fromkeys(site for site, _ in words))}
        self.site_of = np.array([sites[site] for site, _ in words], dtype=np.int64)
        self.update(np.random.default_rng(seed).gamma(1.0, size=(len(words), topics)))

    def update(self, uses: np.ndarray) -> None:
        """Set the shares from how often each topic uses each word."""
        uses = uses + WORD_PRIOR
        totals = np.stack([np.bincount(self.site_of, own) for own in uses.T], axis=1)
        self.shares = uses / totals[self.site_of]


def mix_topics(batch: pa.RecordBatch, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The topic mix of each question, and for each of its words the place and the uses by topic."""
    sizes = batch.column("found").value_lengths().to_numpy(zero_copy_only=False)
    found, times = (batch.column(c).flatten().to_numpy() for c in ("found", "times"))
    question = np.repeat(np.arange(len(sizes)), sizes)
    mix = np.full((len(sizes), shares.shape[1]), 1 / shares.shape[1])
    uses = np.zeros((0, shares.shape[1]))
    for _ in range(REFINEMENTS if len(found) else 0):
        uses = shares[found] * mix[question]
        uses *= (times / uses.sum(1))[:, None]
        mix = MIX_PRIOR + np.stack([np.bincount(question, own, len(sizes)) for own in uses.T], axis=1)
        mix /= mix.sum(1, keepdims=True)
    return mix, found, uses


def count_words(questions: DataFrame, words: list[tuple[str, str]]) -> DataFrame:
    """``(sites, id, found, times)``: the places in ``words`` of a question's words, with their counts."""
    places = questions.sparkSession.sparkContext.broadcast({word: i for i, word in enumerate(words)})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [Counter(places.value[site, t] for t in terms if (site, t) in places.value)
                    for site, terms in zip(batch.column("sites").to_pylist(), batch.column("terms").to_pylist())]
            lists = [pa.array([list(r) for r in rows], pa.list_(pa.int32())), pa.array([list(r.values()) for r in rows], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("sites"), batch.column("id"), *lists], ["sites", "id", "found", "times"])

    return questions.mapInArrow(counted, "sites string, id long, found array<int>, times array<int>")


def fit_topics(counts: DataFrame, model: SiteTopics) -> None:
    """Improve ``model`` by ``STEPS`` passes over :func:`count_words`."""
    size, topics = model.shares.shape
    for _ in range(STEPS):
        shared = counts.sparkSession.sparkContext.broadcast(model.shares)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shared.value.shape)
            for batch in batches:
                _, found, uses = mix_topics(batch, shared.value)
                np.add.at(total, found, uses)
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["word", *[f"t{i}" for i in range(topics)]])

        columns = [f"t{i}" for i in range(topics)]
        sums = counts.select("found", "times").mapInArrow(summed, ", ".join(["word long", *[f"{c} double" for c in columns]]))
        rows = sums.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        uses = np.zeros((size, topics))
        uses[rows["word"]] = rows[columns]
        model.update(uses)
        shared.unpersist()


def with_mix(counts: DataFrame, model: SiteTopics) -> DataFrame:
    """``(sites, id, mix)``: the share of each topic; null for questions without a known word."""
    shared = counts.sparkSession.sparkContext.broadcast(model.shares)

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mix, _, _ = mix_topics(batch, shared.value)
            known = batch.column("found").value_lengths().to_pylist()
            column = pa.array([own if n else None for own, n in zip(mix.tolist(), known)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("sites"), batch.column("id"), column], ["sites", "id", "mix"])

    return counts.mapInArrow(mixed, "sites string, id long, mix array<double>")


def topic_words(spark: SparkSession, model: SiteTopics, most: int = 5) -> DataFrame:
    """``(sites, topic, words)``: the most used words of each topic of a site."""
    rows = [(*word, own) for word, own in zip(model.words, model.shares.tolist())]
    weights = spark.createDataFrame(rows, "sites string, word string, weights array<double>")
    place = F.row_number().over(Window.partitionBy("sites", "topic").orderBy(F.desc("weight"), "word"))
    return (
        weights.select("sites", "word", F.posexplode("weights").alias("at", "weight")).withColumn("topic", F.col("at") + 1)
        .withColumn("place", place).where(F.col("place") <= most)
        .groupBy("sites", "topic").agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words"))
    )


def question_topics(posts: DataFrame, folder: str, topics: int = TOPICS, seed: int = 42) -> DataFrame:
    """``(sites, id, mix, topic, words)`` of every question.

    ``mix`` lists the shares of the site's topics, ``topic`` is the number of the largest (from
    1) and ``words`` what it is about. All three are null for a question without a word that
    the site uses often enough.
    """
    questions = materialize(question_terms(posts), f"{folder}/questions")
    model = SiteTopics([tuple(r) for r in site_vocabulary(questions).orderBy("sites", "term").toLocalIterator()], topics, seed)
    counts = materialize(count_words(questions, model.words), f"{folder}/counts")
    if model.words:
        fit_topics(counts, model)
    mixed = with_mix(counts, model).withColumn("topic", F.array_position("mix", F.array_max("mix")).cast("int"))
    return mixed.join(topic_words(posts.sparkSession, model), ["sites", "topic"], "left").select("sites", "id", "mix", "topic", "words")
