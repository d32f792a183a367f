"""Corpus operators against brute force on small rows. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumlens.llm import (
    bpe, code_search, html_text, mixing, ngram_join, pivot_search, sharding, suffix_dedup, toxicity, url_filter,
)
from forumlens.llm.queries import RANKS

DOCS = "doc_id long, text string, source string, n_shingles int"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base, other = prose(1, 300), prose(2, 300)
    near = base.split()
    near[100] = "changed"
    rows = [
        (1, base), (2, " ".join(near)), (3, base.upper().replace("É", "é").replace("SS", "ß")), (4, other), (5, other),
        (6, prose(3, 50) + base[:700] + prose(4, 50)), (7, ""), (8, None), (9, "a b"), (10, "A  b"), (11, "x" * 900),
        (12, prose(5, 40_000)), (None, other), (4, other), (13, "  \n\t "), (14, prose(6, 60) + "é" * 150 + prose(7, 9) + "é" * 150),
    ]
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 9 else None, 5) for i, t in rows], DOCS)


def test_near_copies_equal_brute_force(docs):
    got = collections.defaultdict(set)
    for r in ngram_join.near_copies(docs).collect():
        got[r.doc_id].add((r.n_shingles, r.component_id))
    sets = {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in docs.where("doc_id IS NOT NULL").collect():
        words = (r.text or "").translate(lower).split()
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: {(len(s), component[i])} for i, s in sets.items()} == {i: g for i, g in got.items() if i is not None}
    assert {c for _, c in got[None]} == {None}


def test_long_chain_of_versions_is_one_group(spark):
    words = prose(20, 1_004).split()
    places = list(range(2, 1_002))
    random.Random(21).shuffle(places)
    versions = []
    for version, place in enumerate(places):
        versions.append((version, " ".join(words)))
        words[place] = f"edit{version}"
    found = ngram_join.near_copies(spark.createDataFrame(versions, "doc_id long, text string")).collect()
    assert len(found) == 1_000 and {r.component_id for r in found} == {0}


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for size in [*range(2, 60)] * 20 + [400] * 50:
        union = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        odd = rng.permutation(size)[: size // 5]
        left = rng.integers(0, len(odd) + 1)
        one, other = np.delete(union, odd[:left]), np.delete(union, odd[left:])
        assert np.intersect1d(ngram_join.candidate_keys(one), ngram_join.candidate_keys(other)).size


def test_one_document_of_each_group_stays(docs):
    kept = [r.doc_id for r in ngram_join.first_of_each(docs).collect()]
    assert None not in kept and sorted(kept) == [1, 4, 6, 7, 8, 9, 11, 12, 13, 14]


def test_texts_that_share_an_id_are_judged_each(spark):
    one, other, third = prose(30, 60), prose(31, 60), prose(32, 60)
    rows = [(1, one), (2, other), (2, one + " more"), (2, third), (2, third), (None, prose(33, 60)), (None, one), (None, None)]
    kept = ngram_join.first_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, one), (2, other), (2, third), (None, prose(33, 60)), (None, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_prefix_tree_finds_every_link():
    rng = np.random.default_rng(0)
    base = np.arange(40)
    sets = [np.sort(rng.choice(base, rng.integers(25, 41), replace=False)) for _ in range(60)]
    tree = ngram_join.PrefixTree(sets)
    for own in sets:
        expected = {i for i, s in enumerate(sets) if 5 * len(np.intersect1d(own, s)) >= 4 * len(np.union1d(own, s))}
        assert set(tree.linked(own, 40)) == expected


@pytest.mark.parametrize("group", [10_000, 2])
def test_removed_passages_equal_brute_force(docs, monkeypatch, group):
    monkeypatch.setattr(suffix_dedup, "GROUP", group)
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    windows = collections.Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = collections.Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - 199):
            if windows[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = bytes(gone).replace(b"\0", b" ").split()
        expected[doc_id, len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()] += 1
    assert collections.Counter(map(tuple, suffix_dedup.removal_digests(docs).collect())) == expected
    assert suffix_dedup.without_repeats(docs).columns == docs.columns


def test_tokens_equal_plain_merging(spark, docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["=" * 3000 + "a" * 2000, "don't  stop\n\n 123中文😀", "<|endoftext|>"]
    rows = docs.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    for r in bpe.decode(bpe.encode(rows, ranks), ranks).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_mix_comes_near_its_targets(spark, docs):
    taken = mixing.words_taken(docs).where("target > 0")
    for r in taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert r.taken <= 3 * r.source_size
    assert taken.where("taken > 3 * size").count() == 0
    assert sorted(map(str, mixing.words_taken(docs).collect())) == sorted(map(str, mixing.words_taken(docs.repartition(7)).collect()))
    words = np.full(500, 20)
    assert abs((mixing.draw_blocks(words, 12_345, 0) * words).sum() - 12_345) <= 20
    shares = mixing.split_draws(np.array([100, 7, 0]), 8, 0)
    assert shares.sum(1).tolist() == [100, 7, 0] and np.ptp(shares.sum(0)) <= 3


def test_every_shard_gets_its_share_of_each_source(spark):
    rows = [(i, "word " * (10 + i % 30), f"s{i % 5 % 3}") for i in range(4_000)]
    taken = mixing.words_taken(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    words, targets, held, sources = collections.Counter(), {}, collections.Counter(), collections.defaultdict(set)
    for r in taken:
        source = rows[r.doc_id][2]
        words[source] += r.taken
        targets[source] = r.target
        assert r.taken == r.size * len(r.shards)
        held.update(r.shards)
        for shard in r.shards:
            sources[shard].add(source)
    assert all(abs(words[s] - t) <= 0.01 * t for s, t in targets.items())
    mean = sum(held.values()) / 64
    assert set(held) == set(range(64)) and all(0.5 * mean < n < 1.5 * mean for n in held.values())
    assert all(len(found) == 3 for found in sources.values())


def test_shared_targets_respect_limits():
    assert mixing.share_out([60, 60, 60], [5, 2, 1]) == pytest.approx([112.5, 45, 22.5])
    targets = mixing.share_out([10, 100, 100], [5, 2, 1])
    assert targets == pytest.approx([30, 120, 60])


def test_shards_are_even_and_stable(docs):
    names = [f"n{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert set(collections.Counter(before).values()) <= {100, 101}
    assert sum(a != b for a, b in zip(before, after) if a != "n9") < 250
    assert sharding.placed_documents(docs).where("shard IS NULL").count() == 0
    assert sharding.placed_documents(docs).count() == docs.count()


def test_url_rules_and_models(spark):
    rows = [(i, f"http://a{i % 9}.example.{t}/{p}/{i}") for i, (t, p) in enumerate([("net", "de"), ("org", "fr"), ("net", "en")] * 60)]
    odd = [(900, None), (901, "no host"), (902, "HTTP://X.Example.NET/en/1?q#f"), (903, "http://shop.org/fr/"), (904, ""), (905, "ftp://notnet/x")]
    judged = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows + odd, "page_id long, url string")).collect()}
    assert len(judged) == len(rows + odd)
    assert (judged[902].host, judged[902].path, judged[902].rule, judged[902].verdict) == ("x.example.net", "/en/1", "example.net/en/", "allow")
    assert (judged[0].rule, judged[0].verdict, judged[903].rule) == ("net/", "block", "org/fr/")
    assert all(judged[i].rule is None and judged[i].verdict in ("allow", "block") for i in (900, 901, 904, 905))
    assert (judged[900].host, judged[901].path) == ("", "")


def test_models_judge_urls_that_no_rule_fits(spark):
    """Rules teach that shop pages under .net are blocked and wiki pages under .org are allowed."""
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    rows = [(i, f"http://{word('abcde')}.net/buy-now/{word('xyz')}" if i % 2 else f"http://{word('abcde')}.org/fr/wiki/{word('mno')}")
            for i in range(400)]
    new = [(1_000 + i, f"http://{word('abcde')}.info/buy-now/{word('xyz')}" if i % 2 else f"http://{word('abcde')}.info/wiki/{word('mno')}")
           for i in range(60)]
    judged = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows + new, "page_id long, url string")).collect()}
    assert all(judged[i].rule is None and judged[i].verdict == ("block" if i % 2 else "allow") for i, _ in new)


def test_very_long_urls(spark):
    text = "http://a.example.info/" + "päth/" * 200_000
    table = spark.createDataFrame([(1, text), (2, "http://b.net/"), (3, "http://b.org/fr/")], "page_id long, url string")
    start = time.monotonic()
    judged = {r.page_id: r for r in url_filter.judge_urls(table).collect()}
    assert len(judged[1].path) == 1_000_001 and judged[1].score is not None
    assert time.monotonic() - start < 60


def test_character_sequences_of_urls(spark):
    urls = ["", "aß/", "http://x.org"]
    found = collections.defaultdict(list)
    for r in url_filter.grams(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")).collect():
        found[r.i].append(r.gram)
    for i, url in enumerate(urls):
        padded = url_filter.START * url_filter.ORDER + url + url_filter.END
        assert found[i] == [padded[k : k + url_filter.ORDER + 1] for k in range(len(url) + 1)]


def test_toxic_sentences_are_learnt_from_documents(spark):
    # "grobble" stands for an insult; the word is made up for the test
    texts = [". ".join(prose(100 * i + s, 8) for s in range(6)) + (". you grobbled thing" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.fit_sentences(texts[:300], [int(i % 4 == 0) for i in range(300)])
    right = [(model.score(t) >= 0.7) == (i % 4 == 0) for i, t in enumerate(texts)][300:]
    assert sum(right) >= 98 and 0 <= model.score(None) == model.score("") < 0.5
    found = toxicity.offending_sentences(spark.createDataFrame([(1, texts[0]), (2, None)], "doc_id long, text string"), model).collect()
    assert [r.sentence for r in found] == ["you grobbled thing"]


def test_toxicity_learns_from_ten_thousand_documents(spark):
    # "grobble" stands for an insult; it is in the last of the documents in the order they are taken
    place = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = spark.range(10_000).withColumnRenamed("id", "doc_id").withColumn("toxic", (place > 9_000).cast("int"))
    text = F.when(F.col("toxic") == 1, "a fine day. you grobble").otherwise("a fine day. see you")
    model = toxicity.fit(rows.withColumn("text", text))
    assert model.score("you grobble") >= 0.7 > model.score("see you")


def test_vector_searches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 16)).astype("f4")
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1100, [float("nan")] * 16, 0), (1200, [None] * 16, 0), (1300, [], 0), (None, vectors[1].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    whole, exact = np.floor(1024 * vectors.astype(float)), vectors.astype(float)
    top, near = collections.defaultdict(list), collections.defaultdict(list)
    for r in pivot_search.top_integer_products(table).orderBy("query_id", "rank").collect():
        top[r.query_id].append((r.vec_id, r.score))
    for r in code_search.nearest_embeddings(table).orderBy("query_id", "rank").collect():
        near[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 700, 100):
        scores, away = whole @ whole[q], ((exact - exact[q]) ** 2).sum(1)
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        assert top[q] == [(i, int(scores[i])) for i in best]
        hits += len(set(near[q]) & {i for i in np.lexsort((np.arange(700), away)) if i != q} & set(np.lexsort((np.arange(700), away))[:11]))
        assert len(near[q]) == 10
    assert set(top) == set(near) == set(range(0, 700, 100)) and hits >= 63


def test_vectors_of_each_length_are_searched(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=16 if i < 200 else 8).tolist()) for i in range(400)] + [(500, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for search in (pivot_search.top_integer_products, code_search.nearest_embeddings):
        found = collections.defaultdict(list)
        for r in search(table).collect():
            found[r.query_id].append(r.vec_id < 200)
        assert found == {q: [q < 200] * 10 for q in (0, 100, 200, 300)}


def test_page_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>We use cookies, many, many.</p></div>
    <article><h1>Head &amp; line</h1><p>First,  <b>bold</b> part.<p>Second<br>line &lt;x&gt;</p><div class="comments"><p>Nice, very nice, so nice</p></div>
    </article><aside>More</aside><form><p>Sign up</p></form><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "Head & line\nFirst, bold part.\nSecond line <x>"
    assert [html_text.main_text(x) for x in ("", "<p></p>", "<<>", "plain text")] == ["", "", "<<>", "plain text"]


def test_short_parts_of_an_article_stay():
    long = "<p>" + "Some words, and some more, follow here. " * 8 + "</p>"
    page = f"""<body><article><header class="entry-header"><h1>Headline</h1></header><p>Lead</p><div>{long * 4}</div><section><p>Short part</p></section>
    <section>{long}</section><div class="share"><p>Share this</p></div></article><div><p>Beside</p></div></body>"""
    lines = html_text.main_text(page).split("\n")
    assert lines[:2] == ["Headline", "Lead"] and lines[6] == "Short part" and len(lines) == 8
    assert html_text.main_text(page.replace("article>", "main>")).split("\n") == lines


@pytest.mark.parametrize("wrapper", [
    "form", 'div class="with-sidebar"', 'div class="page has-nav"', 'div id="no-comments"', 'div class="sidebar-right"',
    'form class="header-fixed"',
])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_wrappers_of_the_whole_page_keep_its_article(wrapper, holder):
    text = "<p>Some words, and some more, follow here.</p>" * 3
    page = f"""<body><{wrapper}><select><option>Pick</select><button>Go</button><{holder}>{text}</{holder}>
    <div class="comments"><article><p>{"Nice, very nice. " * 90}</p></article></div></{wrapper.split()[0]}><p>Bye</p></body>"""
    assert html_text.main_text(page) == "\n".join(["Some words, and some more, follow here."] * 3)


def test_named_wrappers_of_an_article_element_keep_it():
    for name in ("comments-open", "widget page"):
        page = f'<body><p>Top</p><div class="{name}"><article><h1>Head</h1><p>Some words, and more.</p></article></div></body>'
        assert html_text.main_text(page) == "Head\nSome words, and more."
        assert html_text.main_text(page.replace("<p>Top</p>", "").replace("h1>", "h2>")) == "Head\nSome words, and more."


def test_long_text_beside_a_short_article_stays_out():
    beside = f"<p>{'Other, longer text, again. ' * 40}</p>" * 3
    for name in ('div class="cookie-notice"', 'div class="comments"', 'div class="sidebar"', "form"):
        page = f"<body><article><p>Short.</p></article><{name}>{beside}</{name.split()[0]}></body>"
        assert html_text.main_text(page) == "Short."


@pytest.mark.parametrize("piece", [
    "<form>x, y", "<menu>x", "<div class=sidebar>x", "<article>x", "</q></zz><div>x", "<div class=comments><article><h1>x</h1>",
])
def test_deeply_nested_pages_take_no_longer(piece):
    start = time.monotonic()
    html_text.main_text(piece * 10_000)
    assert time.monotonic() - start < 10


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    for result in (ngram_join.near_copies(none), suffix_dedup.removal_digests(none), mixing.words_taken(none), sharding.placed_documents(none)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert pivot_search.top_integer_products(vectors).count() == code_search.nearest_embeddings(vectors).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
