"""The change from Levenshtein to indel similarity, on names made up for the test."""

import random

import pytest
from helpers import  responses
from test_operators import longest_common_subsequence, words

from padron.operators import similarity_join


@pytest.mark.parametrize("threshold", [0.6, 0.8, 0.85, 0.9, 1.0])
def test_indel_join_equals_brute_force(spark, threshold):
    rng = random.Random(7)
    left, right = list(enumerate(words(rng, 120, lo=1, hi=18))), list(enumerate(words(rng, 100, lo=1, hi=18)))
    right += [(1000 + i, w[:3] + w[4:]) for i, w in left[::3]] + [(2000 + i, w + "ab") for i, w in left[::4]]
    got = {(r.lid, r.rid) for r in similarity_join(
        spark.createDataFrame(left, "lid long, lkey string"), spark.createDataFrame(right, "rid long, rkey string"),
        threshold, metric="indel").collect()}

    def passes(a, b):   # rounded half-up to thousandths
        return (4000 * longest_common_subsequence(a, b) + len(a) + len(b)) // (2 * (len(a) + len(b))) >= round(1000 * threshold)
    assert got == {(i, j) for i, a in left for j, b in right if a and b and passes(a, b)}


def test_indel_join_refuses_thresholds_without_a_bound_on_edits(spark):
    keys = spark.createDataFrame([(1, "a")], "lid long, lkey string")
    with pytest.raises(ValueError):
        similarity_join(keys, keys.toDF("rid", "rkey"), 0.5, metric="indel")
