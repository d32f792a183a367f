"""Topics of made-up questions, whose words come from one of a few groups."""

import collections
import random

from forumlens.operators import topics

POSTS = "sites string, id long, posttypeid int, title string, body string"


def test_questions_of_one_theme_share_a_topic(spark, tmp_folder):
    rng = random.Random(3)
    themes = {(site, t): [f"{site}{'xyz'[t]}{a}{b}" for a in "bcdfg" for b in "klmnp"] for site in ("a", "b") for t in range(3)}
    rows, theme = [], {}
    for i in range(900):
        site, t = key = rng.choice(list(themes))
        words = rng.choices(themes[key], k=25)
        rows.append((site, i, 1, " ".join(words[:5]), f"<p>{' '.join(words[5:])}</p>\n<pre><code>{site}code</code></pre>"))
        theme[i] = key
    rows += [("a", 1000, 1, None, None), ("a", 1001, 1, "rare", ""), ("a", 1002, 2, None, rows[0][4])]
    found = {r.id: r for r in topics.question_topics(spark.createDataFrame(rows, POSTS), f"{tmp_folder}/run", 6).collect()}
    assert set(found) == {*theme, 1000, 1001}
    assert found[1000].mix is found[1001].topic is found[1001].words is None
    numbers = collections.defaultdict(collections.Counter)
    for i, (site, t) in theme.items():
        assert len(found[i].mix) == 6 and abs(sum(found[i].mix) - 1) < 1e-6
        numbers[site, found[i].topic][t] += 1
    main = {key: n.most_common(1)[0][0] for key, n in numbers.items()}
    assert sum(n[main[key]] for key, n in numbers.items()) >= 0.95 * len(theme)
    assert {(site, t) for (site, _), t in main.items()} == set(themes)
    for i, (site, t) in theme.items():
        if main[site, found[i].topic] == t:
            assert len(set(found[i].words) & set(themes[site, t])) >= 4


def test_few_questions_have_no_topics(spark, tmp_folder):
    rows = [("a", 1, 1, "some title", "<p>text</p>")]
    found = topics.question_topics(spark.createDataFrame(rows, POSTS), f"{tmp_folder}/run").collect()
    assert [(r.id, r.mix, r.topic) for r in found] == [(1, None, None)]
