"""Toxicity of documents by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic. Each
sentence gets a probability from a logistic model over its words, and a document is toxic
if any sentence is: its score is the noisy-or ``1 - prod(1 - p)`` of its sentences. A word
counts as itself and by its first letters, so that one inflected form teaches others. The
model learns from document labels alone, and afterwards its sentence scores tell which
sentences offend.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import written

# Documents that a model is fitted on, at most.
FIT_DOCUMENTS = 10_000

SENTENCE_END = re.compile(r"[.!?\n\r]+")
WORD = re.compile(r"\w+")
# Lengths of the word beginnings that count as features of their own.
STEMS = (4, 5)
CACHE_ENTRIES = 1 << 19
# Documents that a weight has to explain at least.
PENALTY = 1.0
FIT_PARTS = 32


def features(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


class WordWeights(dict):
    """Summed feature weights of words, worked out once for each word."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in features(word))
        return total


class SentenceModel:
    """Feature weights and the score of a sentence without known words, as log-odds."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.of_word = WordWeights(weights)

    def log_odds(self, text: str | None) -> list[float]:
        """Log-odds of every sentence; an empty text counts as one sentence without words."""
        weight = self.of_word.__getitem__
        sentences = SENTENCE_END.split((text or "").lower())
        found = [sum(map(weight, set(WORD.findall(s)))) for s in sentences if s.strip()]
        return [self.bias + x for x in found or [0.0]]

    def score(self, text: str | None) -> float:
        """Noisy-or over the sentences, between 0 and 1."""
        odds = np.array(self.log_odds(text))
        return float(-math.expm1(-np.logaddexp(0, odds).sum()))


def sentence_features(text: str | None) -> Iterator[set[str]]:
    """The features of every sentence that isn't blank."""
    for sentence in SENTENCE_END.split((text or "").lower()):
        if sentence.strip():
            yield {f for word in set(WORD.findall(sentence)) for f in features(word)}


def count_documents(texts: Iterable[str | None], toxic: Iterable[int]) -> tuple[Counter, Counter]:
    """The documents, and the toxic ones, that each feature is in."""
    found, found_toxic = Counter(), Counter()
    for text, label in zip(texts, toxic):
        own = set().union(*sentence_features(text))
        found.update(own)
        if label:
            found_toxic.update(own)
    return found, found_toxic


def evidence(found: int, found_toxic: int, documents: int, toxic: int) -> float:
    """Log-likelihood ratio (G squared) of a feature's being more frequent in toxic documents; 0 if it isn't."""
    if found_toxic * documents <= found * toxic:
        return 0.0
    cells = [(found_toxic, toxic, found), (found - found_toxic, documents - toxic, found),
             (toxic - found_toxic, toxic, documents - found),
             (documents - toxic - found + found_toxic, documents - toxic, documents - found)]
    return 2 * sum(n * math.log(n * documents / (row * column)) for n, row, column in cells if n)


def least_evidence(features: int) -> float:
    """What the best of so many features that mean nothing is likely to reach."""
    return 2 * math.log(max(features, 2))


def sentence_patterns(text: str | None, places: dict[str, int]) -> Counter:
    """How many sentences of a text hold which of the features in ``places``."""
    known = places.keys()
    return Counter(tuple(sorted(places[f] for f in own & known)) for own in sentence_features(text)) or Counter([()])


def fit_patterns(patterns: list[Counter], toxic: list[int], names: list[str], rounds: int = 300) -> SentenceModel:
    """Fit feature weights so that the noisy-or of sentences predicts document labels.

    Uses Adam on the whole sample, with a penalty that takes away weights which explain less
    than ``PENALTY`` documents.
    """
    if len(set(toxic)) < 2:
        rate = (sum(toxic) + 0.5) / (len(toxic) + 1)
        return SentenceModel({}, math.log(rate / (1 - rate)))
    sorts = [(document, found, times) for document, own in enumerate(patterns) for found, times in own.items()]
    documents = np.array([document for document, _, _ in sorts])
    times = np.array([times for _, _, times in sorts], dtype=float)
    sizes = [len(found) for _, found, _ in sorts]
    sentences = np.repeat(np.arange(len(sorts)), sizes)
    tokens = np.fromiter((i for _, found, _ in sorts for i in found), np.int64, sum(sizes))

    label = np.array(toxic, dtype=float)
    values = np.zeros(len(names) + 1)
    values[-1] = -5.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        odds = values[-1] + np.bincount(sentences, values[:-1][tokens], minlength=len(sorts))
        chance = 1 / (1 + np.exp(-odds))
        clean = np.exp(-np.bincount(documents, times * np.logaddexp(0, odds), minlength=len(toxic)))
        # a clean document pushes every sentence down; a toxic one pushes up those that explain it
        pull = np.where(label > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)[documents] * chance * times
        slope = np.append(np.bincount(tokens, pull[sentences], minlength=len(names)), pull.sum()) / len(toxic)
        slope[:-1] += PENALTY / len(toxic) * np.tanh(20 * values[:-1])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return SentenceModel({f: v for f, v in zip(names, values.tolist()) if abs(v) > 0.05}, float(values[-1]))


def fit_sentences(texts: list[str | None], toxic: list[int]) -> SentenceModel:
    """Fit on texts in memory; the same model as :func:`fit` gives for a table of them."""
    found, found_toxic = count_documents(texts, toxic)
    least = least_evidence(len(found))
    names = sorted(f for f, n in found_toxic.items() if evidence(found[f], n, len(texts), sum(toxic)) >= least)
    places = {f: i for i, f in enumerate(names)}
    return fit_patterns([sentence_patterns(text, places) for text in texts], toxic, names)


def fit(labelled: DataFrame, limit: int = FIT_DOCUMENTS) -> SentenceModel:
    """Fit on ``(doc_id, text, toxic)``, on at most ``limit`` documents.

    Beyond the limit, the documents with the lowest hash of ``doc_id`` are taken, whole.
    Rows without a label are left out. Texts stay in the cluster: it counts the documents of
    each feature, and the driver gets the few features that mark toxic ones, and which of
    them share a sentence.
    """
    sample = written(
        labelled.where(F.col("toxic").isin(0, 1))
        .select(F.xxhash64("doc_id").alias("place"), "doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
        .orderBy("place", "doc_id").limit(limit).repartition(FIT_PARTS, "place"), "labelled-texts",
    )
    documents, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, found_toxic = count_documents(*(column.to_pylist() for column in batch.columns))
            counts = [list(found), list(found.values()), [found_toxic[f] for f in found]]
            yield pa.record_batch(counts, pa.schema([("feature", pa.string()), ("found", pa.int64()), ("found_toxic", pa.int64())]))

    counts = written(
        sample.select("text", "toxic").mapInArrow(counted, "feature string, found long, found_toxic long")
        .groupBy("feature").agg(F.sum("found").alias("found"), F.sum("found_toxic").alias("found_toxic")), "feature-documents",
    )
    least = least_evidence(counts.count())
    # evidence never exceeds what as many documents would give if all of them were toxic
    most = 2 * F.col("found_toxic") * math.log((documents + 1) / (toxic + 1)) + 2
    likely = counts.where((most >= least) & (F.col("found_toxic") * documents > F.col("found") * toxic)).toLocalIterator()
    names = sorted(r.feature for r in likely if evidence(r.found, r.found_toxic, documents, toxic) >= least)
    places = sample.sparkSession.sparkContext.broadcast({f: i for i, f in enumerate(names)})

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sentence_patterns(text, places.value) for text in batch.column("text").to_pylist()]
            columns = [batch.column("toxic"), pa.array([list(r) for r in rows], pa.list_(pa.list_(pa.int32()))),
                       pa.array([list(r.values()) for r in rows], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "found", "times"])

    rows = sample.select("text", "toxic").mapInArrow(located, "toxic int, found array<array<int>>, times array<int>").toArrow().to_pylist()
    return fit_patterns([Counter(dict(zip(map(tuple, r["found"]), r["times"]))) for r in rows], [r["toxic"] for r in rows], names)


def score(docs: DataFrame, model: SentenceModel, into: str = "score") -> DataFrame:
    """Add the toxicity score of each whole ``text``; null and empty texts score as one
    sentence without words. An existing column ``into`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sentences = SentenceModel(*shared.value)
        for texts in batches:
            yield pa.array([sentences.score(x.as_py()) for x in texts], pa.float64())

    return docs.withColumn(into, scored("text"))


def offending_sentences(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """``(doc_id, sentence, score)`` of the sentences that score ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = SentenceModel(*shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                sentences = [s for s in SENTENCE_END.split(text or "") if s.strip()]
                chances = 1 / (1 + np.exp(-np.array(model.log_odds(text))))
                rows += [(doc_id, s.strip(), p) for s, p in zip(sentences, chances) if p >= least]
            yield pd.DataFrame(rows, columns=["doc_id", "sentence", "score"])

    return docs.select("doc_id", "text").mapInPandas(located, "doc_id long, sentence string, score double")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all, by CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> SentenceModel:
    """Fit on the documents whose labels are not held out.

    The sample's ids are chosen from ``labels`` first, so that only its texts are read
    into the join. A document with several labels is toxic if one of them says so.
    """
    chosen = (
        labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), limit)


def toxicity_scores(docs: DataFrame, labels: DataFrame, reject: float = 0.7) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document."""
    return score(docs.select("doc_id", "text"), fit_on_labels(docs, labels)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= reject).cast("int").alias("predicted"),
    )
