"""Jobs that relate questions and users. All titles and links are made up for the tests."""

import collections
import random

import numpy as np
import pytest
from forumlens.operators import experts, graph

POSTS = "sites string, id long, posttypeid int, parentid long, owneruserid long, title string"
LINKS = "sites string, id long, postid long, relatedpostid long, linktypeid int"


def test_groups_of_chains_hubs_and_loops(spark, tmp_folder):
    chain = list(range(1000, 1200))
    random.Random(1).shuffle(chain)
    links = [("a", 0, x, y, 3) for x, y in zip(chain, chain[1:])]
    links += [("a", 0, 5, x, 3) for x in range(10, 300)] + [("b", 0, 5, 1000, 3), ("b", 0, 5, 1000, 3)]
    links += [("a", 0, 7, 7, 3), ("a", 0, 5, 1000, 1), ("a", 0, 900, 901, 3), ("a", 0, 901, 900, 3)]
    found = graph.duplicate_question_groups(spark.createDataFrame(links, LINKS), tmp_folder + "/run").collect()
    groups = collections.Counter((r.sites, r.group_id, r.group_size) for r in found)
    assert groups == {("a", 1000, 200): 200, ("a", 5, 291): 291, ("a", 900, 2): 2, ("b", 5, 2): 2}
    assert len({(r.sites, r.postid) for r in found}) == len(found)


def solved(edges):
    """Exact scores of one site from the full system of equations."""
    users = sorted({u for e in edges for u in e})
    place = {u: i for i, u in enumerate(users)}
    passed = np.zeros((len(users), len(users)))
    for asker, answerer in edges:
        passed[place[answerer], place[asker]] += 1
    leaving = passed.sum(0)
    passed = np.where(leaving > 0, passed / np.maximum(leaving, 1), 1 / len(users))
    score = np.linalg.solve(np.eye(len(users)) - 0.85 * passed, np.full(len(users), 0.15 / len(users)))
    return dict(zip(users, score))


def test_rank_without_answers_is_empty(spark, tmp_folder):
    rows = [("a", 1, 1, None, 3, "t"), ("a", 2, 2, 1, 3, None), ("a", 3, 2, 1, None, None)]
    assert graph.answerer_rank(spark.createDataFrame(rows, POSTS), tmp_folder + "/run").count() == 0


def test_best_users_equal_full_scoring(spark):
    rng = random.Random(8)
    counts = {(f"t{t}", u): int(rng.paretovariate(1.1)) for t in range(12) for u in range(40) if rng.random() < 0.4 + 0.6 * (t % 3 == 0)}
    counts |= {("lone", 3): 2}
    tags = [f"t{t}" for t in range(12)] + ["lone", "unused"]
    sets = sorted({tuple(sorted(rng.sample(tags, rng.randint(1, 5)))) for _ in range(80)} | {("lone",), ("unused",)})
    experience = spark.createDataFrame([("a", t, u, n) for (t, u), n in counts.items()], "sites string, tag string, userid long, n long")
    table = spark.createDataFrame([("a", list(s)) for s in sets], "sites string, tags array<string>")
    found = {tuple(r.tags): [(b.score, b.userid) for b in r.best] for r in experts.best_users(table, experience, 6).collect()}
    for own in sets:
        scores = collections.Counter()
        for (tag, user), n in counts.items():
            scores[user] += n * (tag in own)
        best = sorted(((n, u) for u, n in scores.items() if n), key=lambda s: (-s[0], s[1]))[:6]
        assert found.get(own, []) == best


def test_only_the_best_users_of_each_group_are_passed_on(spark):
    """Many users who know a tag equally well are not multiplied by the sets that have it."""
    experience = spark.range(3000).selectExpr("'a' sites", "explode(array('x', 'y')) tag", "id userid", "1L n")
    sets = spark.createDataFrame([("a", ["x", "y", f"z{i}"]) for i in range(50)] + [("b", ["x"])], "sites string, tags array<string>")
    passed = experts.best_of_groups(sets, experience, 6).selectExpr("sum(size(userids))").first()[0]
    assert passed == 50 * 6 * experts.USER_GROUPS
    best = experts.best_users(sets, experience, 6).collect()
    assert len(best) == 50 and all([(u.score, u.userid) for u in r.best] == [(2, i) for i in range(6)] for r in best)
