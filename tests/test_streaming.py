import os

from forumlens.operators import comments as C
from forumlens.operators.dedupe import greatest_per_key
from forumlens.plans import streams as jobs
from forumlens.sources import dumps
from forumlens.sources.tables import read_table
from forumlens.streaming import comments as stream_comments
from forumlens.streaming import dumps as stream_dumps
from forumlens.streaming import unanswered as stream_unanswered
from forumlens.streaming import votes as stream_votes
from tests.oracle import assert_same, duck


def test_daily_votes_match_sql(spark, data_root):
    for which in ("sf0.01", "odd"):
        root = f"{data_root}/{which}"
        assert_same(jobs.stream_daily_votes(spark, root), duck(root), stream_votes.STREAM_DAILY_VOTES_SQL)


def test_sentiment_stream_matches_sql(spark, data_root):
    for which in ("sf0.01", "odd"):
        root = f"{data_root}/{which}"
        assert_same(jobs.stream_sentiment_per_site(spark, root), duck(root), C.SENTIMENT_PER_SITE_SQL)


def _write_parts(spark, df, folder, parts):
    pdf = df.toPandas()
    n = len(pdf)
    for i in range(parts):
        part = pdf.iloc[n * i // parts: n * (i + 1) // parts]
        spark.createDataFrame(part, df.schema).coalesce(1).write.parquet(f"{folder}/tmp{i}")
        src = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/tmp{i}/{src}", f"{folder}/part{i:03d}.parquet")


def test_daily_votes_restart_gives_one_shot_result(spark, odd, tmp_folder):
    votes = read_table(spark, odd, "votes")
    incoming = f"{tmp_folder}/incoming"
    os.makedirs(incoming)
    _write_parts(spark, votes, f"{tmp_folder}/staging", 4)
    staged = sorted(os.listdir(f"{tmp_folder}/staging"))
    staged = [f for f in staged if f.endswith(".parquet")]
    for f in staged[:2]:
        os.replace(f"{tmp_folder}/staging/{f}", f"{incoming}/{f}")
    out, ckpt = f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    stream_votes.run_daily_votes(spark, incoming, "part*.parquet", out, ckpt)
    for f in staged[2:]:
        os.replace(f"{tmp_folder}/staging/{f}", f"{incoming}/{f}")
    final = stream_votes.run_daily_votes(spark, incoming, "part*.parquet", out, ckpt)
    assert_same(final, duck(odd), stream_votes.STREAM_DAILY_VOTES_SQL)


def test_sentiment_counts_add_up_over_several_runs(spark, odd, tmp_folder):
    """Files arrive between runs; comments repeated across files count once."""
    _write_parts(spark, read_table(spark, odd, "comments").select("sites", "id", "text"), f"{tmp_folder}/staging", 3)
    staged = sorted(f for f in os.listdir(f"{tmp_folder}/staging") if f.endswith(".parquet"))
    incoming = f"{tmp_folder}/incoming"
    os.makedirs(incoming)
    for f in staged:
        os.replace(f"{tmp_folder}/staging/{f}", f"{incoming}/{f}")
        final = stream_comments.run_sentiment_per_site(
            spark, incoming, "part*.parquet", read_table(spark, odd, "lexicon"), f"{tmp_folder}/o", f"{tmp_folder}/c")
    assert_same(final, duck(odd), C.SENTIMENT_PER_SITE_SQL)


def test_unanswered_questions_match_sql(spark, data_root):
    for which in ("sf0.01", "odd"):
        root = f"{data_root}/{which}"
        assert_same(jobs.stream_unanswered_questions(spark, root), duck(root), stream_unanswered.STREAM_UNANSWERED_QUESTIONS_SQL)


def test_answers_take_questions_off_the_list_between_runs(spark, odd, tmp_folder):
    """Versions of made-up posts arrive in waves: late answers, changed questions, an answer that moves."""
    schema = read_table(spark, odd, "posts").schema

    def post(i, kind, parent, score, title=None):
        row = dict.fromkeys(schema.names)
        row.update(id=i, posttypeid=kind, parentid=parent, score=score, title=title, sites="a")
        return tuple(row.values())

    waves = [
        [post(1, 1, None, 0, "one"), post(2, 1, None, 0, "two"), post(13, 2, 3, 0)],
        [post(11, 2, 1, 0), post(2, 1, None, 5, "two, edited"), post(3, 1, None, 0, "answered before it came")],
        [post(2, 1, None, 1, "two, older"), post(11, 2, 2, 0), post(11, 2, 1, 9)],
    ]
    expected = [{(1, "one"), (2, "two")}, {(2, "two, edited")}, {(1, "one")}]
    incoming = f"{tmp_folder}/incoming"
    for i, (rows, want) in enumerate(zip(waves, expected)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{incoming}/wave{i}")
        for _ in range(2):  # a second run finds nothing new
            got = stream_unanswered.run_unanswered_questions(spark, incoming, "wave*", f"{tmp_folder}/o", f"{tmp_folder}/c")
            assert {(r.id, r.title) for r in got.collect()} == want


def test_file_ingest_parses_each_batch_once(spark, tmp_folder, monkeypatch):
    calls, classify = [], dumps.classify_lines
    monkeypatch.setattr(dumps, "classify_lines", lambda lines: calls.append(1) or classify(lines))
    # Made-up records: one vote and one tag, and a broken line.
    lines = [("Votes_a.xml", 1, '<row Id="1" PostId="2" />'), ("Tags_a.xml", 1, '<row Id="3" TagName="x" />'),
             ("Tags_a.xml", 2, '<row Id="4" TagNa')]
    spark.createDataFrame(lines, "file string, line_no long, line string").coalesce(1).write.parquet(f"{tmp_folder}/in")
    log = stream_dumps.run_file_ingest(spark, f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/checkpoint")
    assert sorted(map(tuple, log.collect())) == [("Tags_a.xml", "Tags", "a", 1, 1), ("Votes_a.xml", "Votes", "a", 1, 0)]
    assert [r.TagName for r in stream_dumps.read_ingested_raw(spark, f"{tmp_folder}/out", "Tags").collect()] == ["x"]
    assert len(calls) == 1
