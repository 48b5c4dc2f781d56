"""Language prediction by held-out accuracy and on odd texts."""

import tracemalloc

import numpy as np

from snapwright.llm.language import BINS, ORDERS, document_languages, fit_languages, in_known_language, predict_languages
from snapwright.llm.tables import read_table


def test_held_out_accuracy(spark, medium_dir):
    truth = read_table(spark, medium_dir, "documents").select("doc_id", "lang", "text")
    rows = document_languages(spark, medium_dir).join(truth, "doc_id").where("held_out and lang is not null and text is not null").toPandas()
    assert len(rows) > 200 and (rows.lang == rows.lang_pred).mean() > 0.95
    assert rows.score.between(0, 1).all()


def test_odd_texts_and_no_labels(spark):
    texts = [None, "", "123 !?", "the cat and the dog " * 20_000, "le chat et la souris"]
    frame = spark.createDataFrame([(i, t, ["en", "fr"][i % 2], "x") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, score string")
    found = {r.doc_id: r.lang_pred for r in predict_languages(frame, fit_languages(frame)).collect()}
    assert [found[i] for i in range(3)] == ["und"] * 3 and len(found) == 5
    untaught = predict_languages(frame, fit_languages(frame.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}
    assert predict_languages(frame.limit(0), fit_languages(frame)).count() == 0


def test_short_texts_are_judged_by_others_as_short(spark):
    words = {"en": "the house and a garden with many old trees near our river".split(), "fr": "la maison et le jardin avec beaucoup des vieux arbres".split()}
    rows = [(i, " ".join(words[lang][(i // 2 * 7 + k * (1 + i % 5)) % len(words[lang])] for k in range(6 if i % 4 < 2 else 80)), lang) for i in range(800) for lang in [["en", "fr"][i % 2]]]
    odd = [(1000, "zzxq qwzk vvkx xqzj kkzq", "en"), (1001, "zzxq qwzk vvkx xqzj kkzq", None), (1002, " ".join(words["fr"]) + " la maison et le jardin " * 20, "en"), (1003, "12 34", "en")]
    frame = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.lang for r in in_known_language(frame, ["doc_id", "lang"]).collect()}
    assert not {1000, 1001, 1003} & set(found) and found[1002] == "fr"
    assert sum(found.get(i) == lang for i, _, lang in rows) >= 0.99 * len(rows)


def test_learning_never_holds_the_features_of_all_texts(spark):
    rows = [(i, f"{'abcd'[i % 4] * 3} text {i}", f"l{i % 4}") for i in range(2000)]  # made up: no real languages
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    tracemalloc.start()
    try:
        model = fit_languages(labelled)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["l0", "l1", "l2", "l3"]
    assert peak < len(rows) * len(ORDERS) * BINS * np.dtype(np.float32).itemsize
