"""The languages of words against all ways to label them."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from learnlog.llm.language import fit, identify, path
from learnlog.llm.samples import fold
from tests.llm.conftest import table


def value(scores, chosen, penalty):
    return scores[np.arange(len(chosen)), chosen].sum() - penalty * np.count_nonzero(np.diff(chosen))


def test_two_halves_in_other_languages():
    # Made-up scores: each half gains 8 over the first language, and one change costs 12.
    scores = np.array([[0, 2, -9]] * 4 + [[0, -9, 2]] * 4, float)
    assert path(scores, 12.0).tolist() == [1] * 4 + [2] * 4


def test_no_labelling_is_better():
    rng = np.random.default_rng(3)
    for _ in range(60):
        scores = np.repeat(rng.normal(scale=3, size=(3, 3)), 2, axis=0)
        best = max(value(scores, np.array(c), 6.0) for c in itertools.product(range(3), repeat=6))
        assert np.isclose(value(scores, path(scores, 6.0), 6.0), best)


def test_held_out_accuracy_and_a_rare_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # A made-up language in few rows.
    rare = spark.createDataFrame([(10**6 + i, "zqo vuk xem qoz " * 5, "rare") for i in range(5)], "doc_id long, text string, lang string")
    both = docs.union(rare)
    found = identify(both.where((fold("doc_id", 5) == 0) | (F.col("lang") == "rare")), fit(both.where((fold("doc_id", 5) != 0) | (F.col("lang") == "rare"))))
    rows = found.where("lang is not null and text is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert all(r.lang_pred == "rare" for r in rows if r.lang == "rare")


def test_odd_texts_and_no_labels(spark):
    texts = ["the red fox runs", "der rote Fuchs rennt", None, "", "12 !", "the red fox " * 20_000, "the red fox runs"]
    docs = table(spark, texts, lang=["en", "de", "en", None, None, None, "en"], lang_score=["clash"] * 7)
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in identify(docs, fit(docs)).collect()}
    assert [found[i][0] for i in range(7)] == ["en", "de", "und", "und", "und", "en", "en"] and found[2][1] == 0
    for unlabelled in (docs.withColumn("lang", F.lit(None).cast("string")), docs.limit(0)):
        model = fit(unlabelled)
        assert model.languages == [] and {(r.lang_pred, r.lang_score) for r in identify(docs, model).collect()} == {("und", 0.0)}
    assert identify(docs.limit(0), fit(docs)).count() == 0
