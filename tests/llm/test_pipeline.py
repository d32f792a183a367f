"""The corpus pipeline over planted cases. All texts are made up for the tests; "grobble" stands for an insult."""

import random

import pytest

import corpus_pipeline
from forumlens.llm import toxicity


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    passage = prose(900, 60)
    texts = {i: prose(i, 80) for i in range(120)}
    for i in range(0, 60, 3):
        texts[i] += " you grobbled thing. " + prose(500 + i, 20)
    texts[200] = texts[1].replace(".", " end.")
    texts[201], texts[202] = prose(201, 50) + passage + prose(202, 50), prose(203, 50) + passage + prose(204, 50)
    texts[203], texts[204] = None, ""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i < 60 and i % 3 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_stages_take_out_what_is_planted(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    toxic = set(range(0, 60, 3))
    assert set(kept[0]) == set(texts) - toxic
    assert set(kept[1]) == set(kept[0]) - {200}
    assert set(kept[2]) == set(kept[1])
    assert all(kept[2][i] == texts[i] for i in kept[2] if i not in (201, 202))
    assert passage not in kept[2][201] and len(kept[2][201]) < len(texts[201]) - 200
    assert all(kept[3][i] == kept[2][i] for i in kept[3])


def test_stages_keep_columns_that_they_could_use_themselves(spark, corpus):
    folder, texts, _ = corpus
    names = ["spans", "place_of_row", "shard", "size", "source_size", "target", "mix_shards", "score", "toxic", "kept", "key", "cut"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"concat('{n}', doc_id) AS {n}" for n in names])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        for r in docs.collect():
            assert [r[n] for n in names] == [f"{n}{r.doc_id}" for n in names]
    assert corpus_pipeline.STAGES[4][1](spark, docs, folder).count() == docs.count()


def test_whole_pipeline_ends_in_tokens_that_decode(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus[0]).collect()
    assert tokens and all(r.restored for r in tokens)


def test_model_of_a_table_equals_that_of_its_texts(spark, corpus):
    _, texts, _ = corpus
    rows = [(i, texts[i], int(i < 60 and i % 3 == 0)) for i in range(120)]
    table = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    memory = toxicity.fit_sentences([r[1] for r in rows], [r[2] for r in rows])
    assert table.weights == pytest.approx(memory.weights) and table.bias == pytest.approx(memory.bias)
    assert "grobbled" in table.weights


def test_few_toxic_documents_are_enough_for_clear_marks():
    texts = [". ".join(prose(100 * i + s, 8) for s in range(6)) + (" you grobble" if i % 10 == 0 else "") for i in range(150)]
    model = toxicity.fit_sentences(texts, [int(i % 10 == 0) for i in range(150)])
    assert model.score("never seen words. you grobble") >= 0.7 > model.score("never seen words")


def test_labels_of_one_kind_or_none(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert toxicity.fit(none).score("a") == toxicity.fit_sentences([], []).score(None) == pytest.approx(0.5)
    clean = spark.createDataFrame([(1, "a b", 0), (2, None, 0), (3, "c", None)], "doc_id long, text string, toxic int")
    assert toxicity.fit(clean).score("a b") < 0.2
