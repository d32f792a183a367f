import pytest

from forumlens.operators import comments as C
from forumlens.plans import comments as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.comment_sentiment, C.COMMENT_SENTIMENT_ROWS_SQL),
    (jobs.sentiment_per_site, C.SENTIMENT_PER_SITE_SQL),
    (jobs.sentiment_distribution, C.SENTIMENT_DISTRIBUTION_SQL),
    (jobs.comment_score_per_site, C.COMMENT_SCORE_PER_SITE_SQL),
    (jobs.comments_reports, C.SENTIMENT_PER_SITE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_comment_reports_match_sql(spark, data_root, query, sql, which):
    root = f"{data_root}/{which}"
    assert_same(query(spark, root), duck(root), sql)


def _lexicon(spark):
    rows = [("good", "polarity", 0.6), ("very", "intensifier", 1.5), ("not", "negator", -0.5),
            ("bad", "polarity", -0.7)]
    return spark.createDataFrame(rows, "word string, kind string, value double")


def test_polarity_cases(spark):
    texts = ["good", "very good", "not very good", "table", None, "  GOOD ", "very very good",
             "not bad", "good bad", "Très good — d'accord", ""]
    comments = spark.createDataFrame([("a", i, t) for i, t in enumerate(texts)],
                                     "sites string, id long, text string")
    got = {r.id: r.polarity for r in C.comment_polarity(comments, _lexicon(spark)).collect()}
    want = [0.6, 0.9, -0.45, 0.0, None, 0.6, 0.9, 0.35, -0.05, 0.6, 0.0]
    assert [got[i] for i in range(len(texts))] == pytest.approx(want)


def test_class_boundaries(spark):
    from pyspark.sql import functions as F

    from forumlens.functions.sentiment import sentiment_class

    df = spark.createDataFrame([(0.5,), (0.49,), (0.0,), (-0.5,), (-0.51,), (None,)], "p double")
    got = [r[0] for r in df.select(sentiment_class(F.col("p"))).collect()]
    assert got == ["Very Positive", "Positive", "Positive", "Negative", "Very Negative", None]


def test_counts_sum_to_non_null_comments(spark, sf001):
    from pyspark.sql import functions as F

    scored = jobs.comment_sentiment(spark, sf001)
    per_site = C.sentiment_per_site(scored)
    total = per_site.select(F.sum(F.col("positive_count") + F.col("negative_count")
                                  + F.col("very_positive_count") + F.col("very_negative_count"))).first()[0]
    assert total == scored.where(F.col("polarity").isNotNull()).count()


def _with_invented_words(spark, root, n):
    """The lexicon with ``n`` more words, made up for the test, that no comment uses."""
    from pyspark.sql import functions as F

    from forumlens.sources.tables import read_table

    more = spark.range(n).select(
        F.concat(F.lit("zzq'"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("word"),
        F.lit("polarity").alias("kind"), F.lit(0.5).alias("value"),
    )
    return read_table(spark, root, "lexicon").select("word", "kind", "value").unionByName(more)


def test_large_lexicon_scores_batch_and_stream_alike(spark, sf001, tmp_folder):
    from forumlens.sources.tables import read_table
    from forumlens.streaming.comments import run_sentiment_per_site

    lexicon = _with_invented_words(spark, sf001, 12_000)
    want = sorted(map(tuple, jobs.sentiment_per_site(spark, sf001).collect()))
    batch = C.sentiment_per_site(C.comment_polarity(read_table(spark, sf001, "comments"), lexicon))
    stream = run_sentiment_per_site(spark, sf001, "comments.parquet", lexicon, f"{tmp_folder}/o", f"{tmp_folder}/c")
    assert sorted(map(tuple, batch.collect())) == want
    assert sorted(map(tuple, stream.select(*batch.columns).collect())) == want


def test_lexicon_too_large_to_broadcast_gives_the_same_scores(spark, odd, monkeypatch):
    want = sorted(map(tuple, jobs.comment_sentiment(spark, odd).collect()), key=str)
    monkeypatch.setattr(C, "BROADCAST_MAX_ROWS", 5)
    assert sorted(map(tuple, jobs.comment_sentiment(spark, odd).collect()), key=str) == want
