"""Main activity of a company, learned from the words of its names.

Naive Bayes on counted (word, activity) pairs. The counts stay a distributed
table: a name is scored by joining its words with them and adding up. Activities
that share no word with a name differ only by how frequent and how wordy they
are, so they need no rows: their best one and their sum depend on nothing but the
number of words, and there are few such numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from padron.plans.common import Tables
from padron.plans.loads import activity_lists

SMOOTHING = [1.0, 10.0, 100.0]
PRIOR_ONLY = float("inf")      # names are ignored
ACCENTS = ("áàâäãéèêëíìîïóòôöõúùûüñç", "aaaaaeeeeiiiiooooouuuunc")


def name_words(*cols) -> F.Column:
    """Lower-cased, accent-free words of the given name columns."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return F.filter(F.split(F.translate(F.lower(text), *ACCENTS), r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) >= 2)


def labelled_companies(companies: DataFrame, activity_rows: DataFrame) -> DataFrame:
    """(rut, words, n_words, label): directory companies with their main activity code, null if there is none."""
    labels = activity_lists(activity_rows).select("rut", F.col("activities")[0]["codigo"].alias("label")) \
        .where(F.col("label").isNotNull())
    named = companies.select("rut", name_words("razon_social", "nombre_fantasia").alias("words"))
    return named.withColumn("n_words", F.size("words")).join(labels, "rut", "left")


@dataclass
class ActivityModel:
    pairs: DataFrame            # word, label, n
    labels: list[str]           # the official activity codes that occur, some hundreds
    prior: np.ndarray           # logarithm of each label's share of the companies
    total_words: np.ndarray     # of each label
    vocabulary: int
    longest: int                # words of the longest name

    def word_rate(self, smoothing: float) -> np.ndarray:
        """What each word takes from a label that lacks it, against the label with the fewest words."""
        if smoothing == PRIOR_ONLY:
            return np.zeros(len(self.labels))
        size = self.total_words + smoothing * self.vocabulary
        return np.log(size.min() / size)


def count_activities(train: DataFrame) -> ActivityModel:
    """Counts of (word, label) and what is needed of each label. `train` has at least one label."""
    pairs = train.select("label", F.explode("words").alias("word")).groupBy("word", "label").agg(F.count("*").alias("n"))
    labels = train.groupBy("label").agg(F.count("*").alias("companies"), F.sum("n_words").alias("words"),
                                        F.max("n_words").alias("longest")).orderBy("label").collect()
    companies = np.array([r.companies for r in labels], float)
    return ActivityModel(pairs, [r.label for r in labels], np.log(companies / companies.sum()),
                         np.array([r.words for r in labels], float), pairs.select("word").distinct().count(),
                         max(r.longest for r in labels))


def predict(model: ActivityModel, names: DataFrame, smoothing: float) -> DataFrame:
    """(rut, predicted_codigo, probability) of (rut, words, n_words); ties go to the smaller code."""
    spark, rate = names.sparkSession, model.word_rate(smoothing)
    lengths = np.arange(max(model.longest, names.agg(F.coalesce(F.max("n_words"), F.lit(0))).first()[0]) + 1)
    base = model.prior + lengths[:, None] * rate        # of names without any known word
    best = base.argmax(1)
    unknown = spark.createDataFrame(
        [(int(n), model.labels[b], float(base[n, b]), float(np.exp(base[n]).sum())) for n, b in zip(lengths, best)],
        "n_words int, base_label string, base_score double, base_total double")
    rows = names.select("rut", "n_words").join(unknown, "n_words")
    if smoothing == PRIOR_ONLY:
        return rows.select("rut", F.col("base_label").alias("predicted_codigo"),
                           (F.exp("base_score") / F.col("base_total")).alias("probability"))
    known = spark.createDataFrame([(x, float(p), float(r)) for x, p, r in zip(model.labels, model.prior, rate)],
                                  "label string, prior double, rate double")
    shared = (names.select("rut", "n_words", F.explode("words").alias("word")).join(model.pairs, "word")
              .groupBy("rut", "n_words", "label").agg(F.sum(F.log(F.col("n") / smoothing + 1)).alias("gain"))
              .join(known, "label").withColumn("base", F.col("prior") + F.col("n_words") * F.col("rate"))
              .withColumn("score", F.col("base") + F.col("gain"))
              .groupBy("rut").agg(F.min(F.struct((-F.col("score")).alias("loss"), "label")).alias("best"),
                                  F.sum(F.exp("score") - F.exp("base")).alias("more")))
    plain = F.struct((-F.col("base_score")).alias("loss"), F.col("base_label").alias("label"))
    top = F.least(plain, F.coalesce("best", plain))
    return rows.join(shared, "rut", "left").select(
        "rut", top["label"].alias("predicted_codigo"),
        F.least(F.exp(-top["loss"]) / (F.col("base_total") + F.coalesce("more", F.lit(0.0))), F.lit(1.0)).alias("probability"))


def choose_smoothing(train: DataFrame) -> float:
    """The smoothing that predicts a quarter of the companies best from the others. Names count only if
    they beat the most frequent activity by more than two standard errors, not by chance."""
    part = F.pmod(F.xxhash64("rut"), F.lit(4))
    fitted, test = train.where(part != 0), train.where(part == 0)
    if fitted.isEmpty() or test.isEmpty():
        return PRIOR_ONLY
    model = count_activities(fitted)
    choices = [PRIOR_ONLY, *SMOOTHING]
    found = [predict(model, test, s).select("rut", "predicted_codigo", F.lit(k).alias("choice")) for k, s in enumerate(choices)]
    counted = reduce(DataFrame.unionByName, found).join(test.select("rut", "label"), "rut") \
        .groupBy("choice").agg(F.count_if(F.col("predicted_codigo") == F.col("label")).alias("right")).collect()
    right = {choices[r.choice]: r.right for r in counted}
    best, plain = max(SMOOTHING, key=right.get), right[PRIOR_ONLY]
    return best if right[best] - plain > 2 * (right[best] + plain) ** 0.5 else PRIOR_ONLY


def fit_and_predict(train: DataFrame, names: DataFrame) -> DataFrame:
    """Learn from `train` and predict `names`. Without any label there is nothing to predict, so no rows."""
    train = train.checkpoint()      # read several times
    if train.isEmpty():
        return names.sparkSession.createDataFrame([], "rut string, predicted_codigo string, probability double")
    return predict(count_activities(train), names, choose_smoothing(train))


def activity_model_quality(companies: DataFrame, activity_rows: DataFrame) -> tuple[float, float]:
    """Share of right predictions for companies whose last digit before the hyphen is 0, learned from the
    others, and what the most frequent activity would reach."""
    labelled = labelled_companies(companies, activity_rows).where(F.col("label").isNotNull())
    digit = F.substring(F.substring_index("rut", "-", 1), -1, 1)
    train, test = labelled.where(digit != "0"), labelled.where(digit == "0")
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    share = fit_and_predict(train, test).join(test.select("rut", "label"), "rut").select(
        F.avg((F.col("predicted_codigo") == F.col("label")).cast("double")),
        F.avg((F.col("label") == majority).cast("double"))).first()
    return share[0], share[1]


def predict_activity_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted main activity for directory companies without activity rows."""
    t = Tables(spark, folder)
    named = labelled_companies(t.companies, t.activity_rows)
    return fit_and_predict(named.where(F.col("label").isNotNull()), named.where(F.col("label").isNull()))
