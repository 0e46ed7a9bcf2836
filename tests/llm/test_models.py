"""Learnt operators by their accuracy on documents they have not seen."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm import language, toxicity
from pricelens.llm.splits import balanced_sample
from pricelens.llm.tables import read_documents, read_labels


def test_language_of_held_out_documents(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out").join(read_documents(spark, sf001).select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("der und die nicht", "de"), ("the and of with", "en")] * 20)]
    languages, model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), ("the and der und the of",)], "text string")
    got = language.with_language(odd, languages, model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en"]
    assert language.with_language(odd, [], np.zeros((language.BINS, 0))).where("lang_pred = 'und'").count() == 4


def test_rare_languages_are_learnt(spark):
    # Made-up languages: one with most documents, and 250 others with one each.
    rare = [(f"r{i:03}", " ".join(chr(0x4E00 + 20 * i + j) * 3 for j in range(20))) for i in range(250)]
    rows = [(i, "the and of with", "en") for i in range(3000)] + [(5000 + i, t, lang) for i, (lang, t) in enumerate(rare)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages, model = language.train(docs, most=600)
    assert languages == ["en", *(lang for lang, _ in rare)]
    found = language.with_language(docs.where("lang <> 'en'"), languages, model)
    assert found.where("lang_pred = lang").count() == len(rare)
    assert 500 < balanced_sample(docs, 600, "lang").count() < 700


def test_language_stage_keeps_texts_when_none_is_labelled(spark):
    rows = [(i, t, None, "s", 1) for i, t in enumerate(["the and of with", "日本語", "123 !?", "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()} == {0, 1}


def test_toxicity_of_held_out_documents(spark, data_root):
    scored = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(read_labels(spark, f"{data_root}/sf0.1"), "doc_id")
    r = scored.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic"), F.sum("predicted")).first()
    assert r[0] / r[1] > 0.8 and r[0] / r[2] > 0.8


def test_segments_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = np.where(rng.random(12) < 0.4, rng.integers(1, 5, 12).astype(float), 0.0)
        found = toxicity.maximal_segments(scores, -1.5)
        full = np.where(scores == 0, -1.5, scores)
        want = max((full[a:b].sum() for a in range(12) for b in range(a + 1, 13)), default=0)
        assert max((s for s, _, _ in found), default=0) == (want if want > 0 else 0)
        assert all(np.isclose(full[a:b].sum(), s) for s, a, b in found)
        assert all(x[2] <= y[1] for x, y in zip(found, found[1:]))


def test_untrained_model_scores_all_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    got = toxicity.with_toxicity(spark.createDataFrame([(None,), ("",), ("hello",)], "text string"), toxicity.train(none)).collect()
    assert all(0 <= r.toxicity < 0.5 for r in got)
