"""Lexicon sentiment as a column expression.

Polarity of a text: lower-case it and take maximal runs of letters (any script) and
apostrophes as tokens. A token that is a polarity word is a hit with the word's
value. An intensifier right before a hit multiplies it (clamped to [-1, 1]); a
negator right before the hit, or right before that intensifier, multiplies it by
the negator's value. Polarity is the mean of the hits rounded half away from zero to
6 places, 0 with no hits and null for null text.

The column expressions here hold these rules; looking words up in the lexicon is a join
(see :mod:`forumlens.operators.comments`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}']+"

VERY_POSITIVE = "Very Positive"
POSITIVE = "Positive"
NEGATIVE = "Negative"
VERY_NEGATIVE = "Very Negative"
CLASSES = (POSITIVE, NEGATIVE, VERY_POSITIVE, VERY_NEGATIVE)


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def with_previous(toks: Column) -> Column:
    """Each token with the one and the two before it: ``array<struct<token, previous, second>>``."""
    return F.transform(toks, lambda token, i: F.struct(
        token.alias("token"),
        F.when(i >= 1, F.try_element_at(toks, i)).alias("previous"),
        F.when(i >= 2, F.try_element_at(toks, i - 1)).alias("second"),
    ))


def hit_score(value: Column, factor: Column, negator: Column, earlier_negator: Column) -> Column:
    """Score of a hit with ``value``; null ``factor`` or negators mean there is none.

    ``earlier_negator`` stands before the intensifier and counts only with one.
    """
    boosted = F.when(
        factor.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value * factor))
    ).otherwise(value)
    return boosted * F.coalesce(negator, F.when(factor.isNotNull(), earlier_negator), F.lit(1.0))


def sentiment_class(p: Column) -> Column:
    """Very Positive at 0.5 or more, Positive from 0, Negative from -0.5, else Very Negative."""
    return (
        F.when(p >= 0.5, F.lit(VERY_POSITIVE))
        .when(p >= 0.0, F.lit(POSITIVE))
        .when(p >= -0.5, F.lit(NEGATIVE))
        .when(p.isNotNull(), F.lit(VERY_NEGATIVE))
    )
