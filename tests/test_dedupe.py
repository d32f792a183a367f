"""Reducing repeated posts to their greatest row."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forumlens.operators import dedupe
from forumlens.plans import text
from forumlens.sources.tables import read_table

SCHEMA = "id long, score int, body string, title string, tags string, sites string"


def _greatest_by_window(df, wanted):
    others = [c for c in df.columns if c not in dedupe.SITE_KEY]
    order = Window.partitionBy("sites", "id").orderBy(*[F.col(c).desc_nulls_last() for c in others])
    return df.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").select("sites", "id", *wanted)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("words", [1, dedupe.FILTER_WORDS])
def test_body_decides_between_states_that_tie_before_it(spark, monkeypatch, words):
    # One word makes nearly every key pass the filter by chance; results must not change.
    monkeypatch.setattr(dedupe, "FILTER_WORDS", words)
    rows = [
        (1, 5, "b", "old", None, "a"), (1, 5, "c", "new", "<x>", "a"),
        (2, 1, "z", "low", None, "a"), (2, 2, "a", None, "<y>", "a"),
        (3, 0, None, "t", None, "a"), (3, 0, "", "s", None, "a"),
        (1, 5, "b", "other site", None, "b"), (4, 1, "x", "same", None, "a"), (4, 1, "x", "same", None, "a"),
        *[(i, 0, "body", f"t{i}", None, "c") for i in range(300)],
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = dedupe.greatest_per_key(df, needed=["title", "tags"]).select("sites", "id", "title", "tags")
    assert _rows(got) == _rows(_greatest_by_window(df, ["title", "tags"]))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_posts_match_full_comparison(spark, data_root, which):
    posts = read_table(spark, f"{data_root}/{which}", "posts").where("id IS NOT NULL AND sites IS NOT NULL")
    wanted = ["owneruserid", "title", "tags"]
    got = dedupe.greatest_per_key(posts, needed=wanted).select("sites", "id", *wanted)
    assert _rows(got) == _rows(_greatest_by_window(posts, wanted))


def test_bodies_of_single_posts_are_not_shuffled(spark, sf001):
    """Every exchange that carries bodies lies above the filter for repeated keys."""
    plan = text.tag_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    carrying = [line for line in plan.splitlines() if re.search(r"Aggregate .*body#", line)]
    assert len(carrying) == 1 and "max(struct(" in carrying[0]
    below = plan[plan.index(carrying[0]):]
    assert re.search(r"Join Inner, .*rightHint=\(strategy=broadcast\)", below.split("Aggregate", 2)[1])
