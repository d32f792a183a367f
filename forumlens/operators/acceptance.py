"""Which questions end with an accepted answer: a logistic model fitted in the cluster.

Newton's method needs only sums over all questions: the loss, its slope and its curvature.
Each step is one aggregation over the stored features, which returns a single row of sums,
so a fit over any number of questions costs a handful of scans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.split import is_validation
from forumlens.schemas import QUESTION
from forumlens.sources.reports import materialize

POST_COLUMNS = ("posttypeid", "acceptedanswerid", "score", "viewcount", "body", "title", "answercount")
PENALTY = 0.005
# Slope of the mean loss at which a fit has converged.
FLAT = 1e-10


def question_features(posts: DataFrame) -> DataFrame:
    """``(sites, id, accepted, validation, x)`` of all questions; ``x`` holds the logarithms of five measures."""
    measures = [F.col("score"), F.col("viewcount"), F.col("answercount"), F.length("title"), F.length("body")]
    return posts.where(F.col("posttypeid") == QUESTION).select(
        "sites", "id", F.col("acceptedanswerid").isNotNull().alias("accepted"),
        is_validation(F.col("sites"), F.col("id")).alias("validation"),
        F.array(*[F.log1p(F.greatest(F.coalesce(m, F.lit(0)), F.lit(0)).cast("double")) for m in measures]).alias("x"),
    )


def _log_odds(x: Sequence[Column], weights: np.ndarray) -> Column:
    return sum((F.lit(float(w)) * v for w, v in zip(weights[1:], x)), F.lit(float(weights[0])))


def fit_logistic(table: DataFrame, label: Column, x: Sequence[Column], penalty: float = PENALTY) -> np.ndarray:
    """Intercept and weights that minimise the mean log loss plus ``penalty`` times the squared weights.

    Needs both labels in ``table``. A step that would raise the loss is halved.
    """
    size = len(x) + 1
    ones = [F.lit(1.0), *x]
    ridge = np.append(0.0, np.full(size - 1, 2 * penalty))
    upper = np.triu_indices(size)

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = _log_odds(x, weights)
        signed = F.when(label, -z).otherwise(z)
        loss = F.greatest(signed, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
        p = 1 / (1 + F.exp(-z))
        off = p - label.cast("double")
        sums = [F.avg(loss), *[F.avg(off * v) for v in ones], *[F.avg(p * (1 - p) * ones[i] * ones[j]) for i, j in zip(*upper)]]
        found = np.array(table.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first(), dtype=float)
        curve = np.zeros((size, size))
        curve[upper] = found[1 + size :]
        curve = curve + np.triu(curve, 1).T + np.diag(ridge)
        return found[0] + ridge @ weights**2 / 2, found[1 : 1 + size] + ridge * weights, curve

    weights = np.zeros(size)
    loss, slope, curve = at(weights)
    while np.abs(slope).max() > FLAT:
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        tried = at(weights - step)
        while tried[0] > loss + 1e-15 and np.abs(step).max() > 1e-12:
            step = step / 2
            tried = at(weights - step)
        if np.abs(step).max() <= 1e-12:
            break
        weights, (loss, slope, curve) = weights - step, tried
    return weights


def acceptance_model(posts: DataFrame, folder: str) -> DataFrame:
    """``(sites, id, accepted, probability)`` of validation questions, from a model of all training questions.

    Features are centred and scaled by the training questions; a constant one counts as 0. If all
    training questions end alike, so do the others with certainty; without any, the probability
    is null.
    """
    questions = materialize(question_features(posts), f"{folder}/questions")
    training = questions.where(~F.col("validation"))
    measures = [F.col("x")[i] for i in range(5)]
    first = training.agg(
        F.avg(F.col("accepted").cast("double")).alias("rate"), *[F.avg(m).alias(f"m{i}") for i, m in enumerate(measures)],
        *[F.stddev_pop(m).alias(f"s{i}") for i, m in enumerate(measures)],
    ).first()
    if first.rate is None or first.rate in (0.0, 1.0):
        probability = F.lit(first.rate).cast("double")
    else:
        scaled = [(m - first[f"m{i}"]) / first[f"s{i}"] if first[f"s{i}"] > 1e-12 * (1 + math.fabs(first[f"m{i}"])) else F.lit(0.0)
                  for i, m in enumerate(measures)]
        probability = 1 / (1 + F.exp(-_log_odds(scaled, fit_logistic(training, F.col("accepted"), scaled))))
    return questions.where("validation").select("sites", "id", "accepted", probability.alias("probability"))
