"""The activity model, compared with naive Bayes in plain Python."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from padron.plans.activity_model import PRIOR_ONLY, activity_model_quality, count_activities, fit_and_predict, predict, predict_activity_codes
from padron.plans.common import Tables

COLUMNS = "rut string, words array<string>, label string"
#: Companies made up for the test.
TRAIN = [("1-9", ["pan", "dulce"], "bakery"), ("2-7", ["pan", "sur"], "bakery"), ("3-5", ["pan"], "bakery"),
         ("4-3", ["auto", "sur"], "garage"), ("5-1", ["auto", "auto", "norte"], "garage"), ("6-K", [], "office")]
NAMES = [("7-8", ["pan", "norte"]), ("8-6", ["auto"]), ("9-4", ["unknown", "words"]), ("10-8", []), ("11-6", ["sur", "sur", "dulce"])]


def plain_bayes(words, smoothing):
    labels = sorted({t[2] for t in TRAIN})
    counts = {x: Counter(w for _, ws, label in TRAIN if label == x for w in ws) for x in labels}
    vocabulary = len({w for _, ws, _ in TRAIN for w in ws})
    score = {}
    for x in labels:
        total = sum(counts[x].values()) + smoothing * vocabulary
        score[x] = math.log(sum(t[2] == x for t in TRAIN) / len(TRAIN)) + sum(
            math.log((counts[x][w] + smoothing) / total) for w in words)
    best = max(labels, key=lambda x: score[x])
    return best, math.exp(score[best]) / sum(map(math.exp, score.values()))


def frame(spark, rows, columns):
    return spark.createDataFrame(rows, columns).withColumn("n_words", F.size("words"))


@pytest.mark.parametrize("smoothing", [0.5, 1.0, 10.0])
def test_equals_plain_bayes(spark, smoothing):
    model = count_activities(frame(spark, TRAIN, COLUMNS))
    got = {r.rut: r for r in predict(model, frame(spark, NAMES, "rut string, words array<string>"), smoothing).collect()}
    for rut, words in NAMES:
        # A word that no company has tells nothing here: every label lacks it alike.
        label, probability = plain_bayes(words, smoothing)
        assert got[rut].predicted_codigo == label and math.isclose(got[rut].probability, probability, rel_tol=1e-9)


def test_names_that_tell_nothing_get_the_most_frequent_activity(spark):
    model = count_activities(frame(spark, TRAIN, COLUMNS))
    rows = predict(model, frame(spark, NAMES, "rut string, words array<string>"), PRIOR_ONLY).collect()
    assert {(r.predicted_codigo, r.probability) for r in rows} == {("bakery", 0.5)}


def test_learns_from_names(spark):
    kinds = {"pan": "bakery", "auto": "garage", "libro": "shop"}
    rows = [(f"{k}-1", [word, f"x{k}"], label) for k in range(60) for word, label in kinds.items()]
    rows = [(f"{n}{r[0]}", *r[1:]) for n, r in enumerate(rows)]
    found = fit_and_predict(frame(spark, rows, COLUMNS), frame(spark, [(w, [w]) for w in kinds], "rut string, words array<string>"))
    assert {r.rut: r.predicted_codigo for r in found.collect()} == kinds
    assert fit_and_predict(frame(spark, [], COLUMNS), frame(spark, NAMES, "rut string, words array<string>")).count() == 0


def test_tables(spark, sf01):
    t = Tables(spark, sf01)
    accuracy, majority = activity_model_quality(t.companies, t.activity_rows)
    assert accuracy >= majority > 0
    rows = predict_activity_codes(spark, sf01).collect()
    assert len(rows) == len({r.rut for r in rows}) > 0 and all(0 < r.probability <= 1 for r in rows)
