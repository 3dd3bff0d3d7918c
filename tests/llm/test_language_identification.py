"""Language identification: accuracy on held-out texts, and how unseen words are scored."""

import math
import os
import random

from padron.llm.language_identification import Scorer, document_languages, identify_languages, learn_languages


def invented(rng, syllables, words):
    """Text of a language made up for the test from its syllables."""
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, folder).join(truth, "doc_id").collect()
    unseen = [r.lang_pred == r.lang for r in rows if r.held_out and r.lang and r.text]
    assert len(rows) == truth.count() and len(unseen) > 200 and sum(unseen) / len(unseen) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_words_then_ngrams(spark):
    rows = [(1, "Kato kato mira", "x"), (2, "telu bimo telu", "y"), (3, None, "x"), (4, "lost", None)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.languages == ["x", "y"] and set(model.words) == {"kato", "mira", "telu", "bimo"}
    scores = Scorer(model).score("kato")
    assert math.isclose(scores[0], math.log(2.1 / 3.4), abs_tol=1e-5) and math.isclose(scores[1], math.log(0.1 / 3.4), abs_tol=1e-5)
    scorer = Scorer(model)
    # An unseen word takes its known n-grams of the greatest length, here " kato" of " katos ".
    known = [model.scores[model.grams[g]] for g in (" kato",)]
    assert (scorer.score("katos") == sum(known) / len(known)).all()
    assert (scorer.score("zzu") == model.scores[model.grams["u "]]).all()
    assert scorer.score("qqq") is not None


def test_odd_texts(spark):
    rng = random.Random(5)
    one, two = ["ka", "to", "mi", "ra"], ["el", "ust", "orn", "ig"]
    train = [(k, invented(rng, s, 50), name) for k in range(40) for s, name in ((one, "one"), (two, "two"))]
    model = learn_languages(spark.createDataFrame(train * 2, "doc_id bigint, text string, lang string"))
    odd = [(1, None), (2, ""), (3, "12 ½ ² _ ?!"), (4, invented(rng, one, 300_000)), (5, "".join(rng.choices(two, k=100_000))),
           (None, "KATOMI ratora"), (None, "KATOMI ratora"), (6, "日本")]
    data = spark.createDataFrame([(*r, 7) for r in odd], "doc_id bigint, text string, score int")
    got = identify_languages(data, model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    found = [(r.doc_id, r.lang_pred) for r in got.collect()]
    assert found[:7] == [(1, "und"), (2, "und"), (3, "und"), (4, "one"), (5, "two"), (None, "one"), (None, "one")]
    assert found[7][1] in ("one", "two")


def test_nothing_to_learn(spark):
    rows = spark.createDataFrame([(1, "a text", None)], "doc_id bigint, text string, lang string")
    model = learn_languages(rows)
    assert [tuple(r)[3:] for r in identify_languages(rows, model).collect()] == [("und", 0.0)]
    assert identify_languages(rows.where("false"), model).count() == 0
