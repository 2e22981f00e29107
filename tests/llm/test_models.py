"""Language identification and quality scores, judged on documents they have not learned from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.conftest import tables_dir
from tests.llm.helpers import by_id, documents, with_clashing_columns
from wardline.llm import language, linear, quality, queries


def test_held_out_languages(spark):
    root = tables_dir("sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = [r for r in queries.document_languages(spark, root).collect() if r["held_out"]]
    assert len(found) > 200
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in found]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark):
    # Made-up words of two alphabets.
    labelled = spark.createDataFrame([("abc abd bca " * 3 + "ab" * i, "one") for i in range(20)]
                                     + [("жзи жзк изж " * 3 + "жз" * i, "two") for i in range(20)]
                                     + [("x", None), (None, "one")], "text string, lang string")
    model = language.train_language_model(labelled)
    docs = with_clashing_columns(documents(spark, [(1, "bca abc"), (2, "ИЗЖ"), (3, None), (4, ""), (5, "12 !"), (6, "abd " * 400_000)]))
    found = by_id(docs.select("doc_id", language.predicted_language(docs, model, docs["text"]).alias("found_lang")))
    assert {i: r["found_lang"]["lang"] for i, r in found.items()} == {1: "one", 2: "two", 3: "und", 4: "und", 5: "und", 6: "one"}
    left = language.drop_undetermined(docs, model)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {1, 2, 6}


def test_nothing_to_learn_from(spark):
    model = language.train_language_model(spark.createDataFrame([("a", None)], "text string, lang string"))
    assert model.predict("some text") == ("und", 0.0)


def test_documents_stay_where_no_language_is_known(spark):
    docs = documents(spark, [(1, "some text", None), (2, "ещё", None), (3, None, None), (4, "12 !", None), (5, "", None)],
                     "doc_id long, text string, lang string")
    left = corpus_pipeline.identify_language(spark, docs, "")
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {1, 2}


def test_copies_do_not_crowd_out_their_language(spark):
    # Made-up words of two alphabets; a third language has nothing but copies.
    rows = ([("abc abd bca " * 3 + "ab" * i, "one") for i in range(20)] + [("cab " * 9, "one")] * 5000
            + [("жзи жзк изж " * 3 + "жз" * i, "two") for i in range(20)] + [("αβγ βγα", "three")] * 5000)
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_documents=60)
    assert [model.predict(t)[0] for t in ("abd bca", "изж", "αβγ")] == ["one", "two", "three"]
    copies = spark.createDataFrame(rows[-5000:], "text string, lang string")
    assert language.train_language_model(copies, sample_documents=10).predict("αβγ")[0] == "three"


def test_sampled_counts_come_back_from_arrow():
    texts = ["one two two", "", "abc", "three", "x"]
    counts = [linear.ngram_counts(language.letter_codes(t)) for t in texts]
    column = language.sparse_column(counts)
    read = language.sparse_examples(pa.chunked_array([column[1:3], column[:0], column[3:], column[:1]]))
    for (slots, n), i in zip(read, [1, 2, 3, 4, 0], strict=True):
        assert slots.tolist() == counts[i][0].tolist() and n.tolist() == counts[i][1].tolist()


def test_quality_agrees_with_labels(spark):
    root = tables_dir("sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    found = by_id(queries.document_quality(spark, root))
    assert np.mean([found[i]["good"] == (quality_label == 1) for i, quality_label in labels.items() if i in found]) > 0.95


def test_quality_of_odd_rows(spark):
    good = "The boat left the harbour before dawn and came back at noon. It had caught little, as always in March. "
    rows = [(i, good * (1 + i % 3) + str(i)) for i in range(30)] + [(i, "BUY!! NOW!! " * 20) for i in range(30, 40)]
    found = by_id(quality.quality_scores(documents(spark, rows + [(50, None), (51, ""), (52, " ")])))
    assert found[1]["good"] and not any(found[i]["good"] for i in (35, 50, 51, 52))
    assert quality.quality_scores(documents(spark, [])).count() == 0


# Made up for the test.
UNSPACED_TEXTS = [
    ("今天早上，图书馆的门刚刚打开，几位老人已经在阅览室里坐下。他们每天都来看报纸，也喜欢和管理员聊天。下午学校放学以后，孩子们会来借书，做作业。", True),
    ("私の町には小さな図書館があります。毎朝、近所の人たちが新聞を読みに来ます。午後になると、学校から帰った子どもたちが宿題をしたり、本を借りたりします。", True),
    ("哈" * 200, False),
    ("★☆※→★☆" * 30 + "好", False),
]


def test_quality_of_scripts_without_spaces(spark):
    model = quality.train_quality_model(spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet"))
    assert [model.score(text) > 0.5 for text, _ in UNSPACED_TEXTS] == [good for _, good in UNSPACED_TEXTS]


def test_expectation_maximisation_finds_accuracies():
    random = np.random.default_rng(0)
    truth = random.random(20_000) < 0.6
    right = np.array([0.95, 0.8, 0.7, 0.9])
    ballots = np.where(random.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    ballots[random.random((20_000, 4)) < 0.3] = quality.NO_OPINION
    model = quality.fit_votes(ballots, np.ones(20_000))
    assert model.good == pytest.approx(0.6, abs=0.03)
    assert model.chances[:, 1, 2] / model.chances[:, 1, 1:].sum(axis=1) == pytest.approx(right, abs=0.03)


def test_ngram_counts_do_not_depend_on_the_step(monkeypatch):
    codes = np.random.default_rng(2).integers(97, 123, 5000)
    whole = linear.ngram_counts(codes)
    monkeypatch.setattr(linear, "CODES_PER_STEP", 700)
    for one, other in zip(linear.ngram_counts(codes), whole):
        assert (one == other).all()
    assert whole[1].sum() == 3 * 5000 - 3 and len(set(whole[0])) == len(whole[0])
    assert [len(x) for x in linear.ngram_counts(codes[:0])] == [0, 0]
