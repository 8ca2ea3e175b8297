"""Learned models: accuracy on held-out rows, and odd rows."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import language, quality, queries, toxicity
from tests.llm.conftest import ROWS


def _accuracy(found, truth, column, predicted):
    rows = found.filter("held_out").join(truth, "doc_id").filter(F.col(column).isNotNull())
    return rows.agg(F.avg((F.col(column) == F.col(predicted)).cast("double"))).first()[0]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    assert _accuracy(queries.identify_languages(spark, sf001), docs, "lang", "lang_pred") > 0.98


@pytest.mark.parametrize("job, label", [("score_quality", "quality"), ("score_toxicity", "toxic")])
def test_labels_of_held_out_documents(spark, sf001, job, label):
    found = getattr(queries, job)(spark, sf001)
    assert found.filter("score < 0 or score > 1 or score is null").count() == 0
    assert _accuracy(found, spark.read.parquet(f"{sf001}/labels.parquet"), label, "predicted") > 0.93


def test_the_fewest_phrases_win():
    model = language.learn_languages({"a": "abab abba baba " * 9, "b": "cdcd dccd cdcd " * 9})
    assert model.classify(["abba", "dccd!", "12 ,", ""])[0] == ["a", "b", "und", "und"]
    reference, text = "abracadabra", "abrcadzbra"
    single = language.learn_languages({"x": reference})
    counts, _ = single.phrases([text])
    phrases, k = 0, 0  # the same greedy parse, by searching the reference
    while k < len(text):
        size = max([n for n in range(1, len(text) - k + 1) if text[k:k + n] in reference], default=1)
        phrases, k = phrases + 1, k + size
    assert round(counts[0, 0] / single.scale[0]) == phrases


def test_a_language_is_learned_from_long_texts_alone(spark):
    # Made-up languages: one occurs only in long texts that begin without a letter.
    long = "1234 \n" * 50 + "xyzzy yxx zyzzx yzx " * 5_000
    docs = spark.createDataFrame([(1, "abab abba baba " * 20, "a"), (2, long, "x"), (3, "123", "digits")],
                                 "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs)
    assert model.languages == ["a", "x"] and model.classify(["zyzzx yxx", "abba", long])[0] == ["x", "a", "x"]


def test_hundreds_of_languages_fit_a_bounded_model():
    rng = random.Random(5)
    words = {f"l{k:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)] for k in range(300)}
    model = language.learn_languages({name: " ".join(rng.choices(found, k=5_000)) for name, found in words.items()})
    assert len(model.moves) <= 2 * language.ALL_SYMBOLS * (language.ALPHABET + 3)
    names = list(words)[::30]
    assert model.classify([" ".join(words[name]) for name in names])[0] == names


def test_texts_are_parsed_in_bounded_lists(monkeypatch):
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 10)
    monkeypatch.setattr(language, "_TEXTS_AT_ONCE", 3)
    texts = pa.array(["x" * 30, None, "a", "b", "", "c" * 9, "dd", "e"])
    assert [len(part) for part in language._at_once(texts)] == [1, 3, 3, 1]


def test_offending_sentences_are_located():
    model = toxicity.ToxicityModel({"badword": 6.0}, -1.0)  # a made-up slur
    text = "All is fine. What a Badword you are! Bye."
    score, (found,) = model.judge(text)
    assert score > 0.9 and text[found["start"]:found["end"]] == " What a Badword you are"


def test_calibration_never_falls():
    import numpy as np
    x, y = quality.isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert (np.diff(y) > 0).all() and (np.diff(x) > 0).all() and y[0] == 0 and y[-1] == 1


def test_models_take_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (5, None, None), (99, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    for docs in (odd_docs, odd_docs.limit(0)):
        size = docs.count()
        languages = language.fit_languages(docs)
        found = {r.doc_id: r.lang_pred for r in language.classify_languages(docs, languages).collect()}
        assert not size or found[2] == found[3] == found[4] == "und" and found[1] in ("en", "de")
        scores = docs.select(quality.fit_quality(docs, labels).score(F.col("text"))).collect()
        assert len(scores) == size and all(0 <= r[0] <= 1 for r in scores)
        judged = toxicity.judge_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
        assert len(judged) == size and all(0 <= r.score <= 1 for r in judged)
    assert len(ROWS) == odd_docs.count()
