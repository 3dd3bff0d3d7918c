"""Similarity join of name keys without a cross join.

Pairs of keys whose Levenshtein similarity 1 - d / max(m, n) reaches a
threshold t are found by segment partitioning (Pass-Join, Li, Deng, Wang
and Feng, PVLDB 2011):

* A pair with longer length n passes only if d <= tau(n) = floor((1 - t) n).
  The longer key is cut into tau + 1 segments; whatever tau edits do, one
  segment i survives intact with at most i - 1 edits before it and at most
  tau + 1 - i after it (take the first i whose prefix of segments holds
  fewer than i edits). So it appears in the shorter key at an offset
  within [p_i - (i - 1), p_i + (i - 1)] and within
  [p_i + (m - n) - (tau + 1 - i), p_i + (m - n) + (tau + 1 - i)].
* Every key is indexed by (n, i, segment); every key probes, for each
  partner length n >= m with n - tau(n) <= m, the substrings at those
  offsets. The equi-join of probes and index on (n, i, text) yields every
  passing pair, nothing is lost.
* Most of these pairs differ too much all the same. Each key carries a
  signature of its letter counts, and an edit changes at most one count
  down and one up, so a comparison of bits rejects most pairs before
  Spark's native levenshtein verifies the rest.

Indel similarity 2 c / (m + n), with c the longest common subsequence, is joined
the same way: t needs at most (1 - t) (m + n) insertions and deletions, which is no
more than 2 (1 - t) n edits, so the segments are those of the Levenshtein threshold
2 t - 1. Letter counts and Spark's levenshtein then leave few pairs to align.

Distinct keys are matched, and ids are joined back afterwards, so repeated
names cost nothing extra. Keys are grouped by length and segment number as
well as text, so a common word only pairs keys of the same length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from padron.functions.similarity import letter_signature, name_similarity, within_edits, within_indels

_EPS = 1e-9
#: Indel similarity is rounded half-up to 3 places before it is compared.
_ROUNDING = 0.0005


def _tau(n: Column, threshold: float) -> Column:
    return F.floor(n * F.lit(1.0 - threshold) + F.lit(_EPS)).cast("int")


def _segment(n: Column, tau: Column, i: Column) -> tuple[Column, Column]:
    """(0-based start, length) of segment i (1-based) of a length-n key cut
    into tau + 1 nearly equal parts, the longer parts last."""
    k = tau + 1
    base = (n / k).cast("int")
    extra = n - base * k
    length = base + F.when(i > k - extra, 1).otherwise(0)
    start = (i - 1) * base + F.greatest(F.lit(0), i - 1 - (k - extra))
    return start, length


def _cut(rows: DataFrame, threshold: float) -> DataFrame:
    """`rows` with every segment i of a key of n characters, its start and its size; tau is the edits allowed."""
    rows = rows.withColumn("tau", _tau(F.col("n"), threshold))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("tau") + 1)).alias("i"))
    start, size = _segment(F.col("n"), F.col("tau"), F.col("i"))
    return rows.withColumns({"start": start, "size": size})


def _index(keys: DataFrame, threshold: float) -> DataFrame:
    """(key, signature, n, i, text): the segments of every key."""
    return _cut(keys.withColumn("n", F.length("key")), threshold) \
        .select("key", "signature", "n", "i", F.col("key").substr(F.col("start") + 1, F.col("size")).alias("text"))


def _probes(keys: DataFrame, threshold: float) -> DataFrame:
    """(key, signature, n, i, text): substrings a key must share with a segment of any
    passing partner of length n >= its own length."""
    m, n, i, start = F.length("key"), F.col("n"), F.col("i"), F.col("start")
    top = F.floor(m / F.lit(threshold) + F.lit(1.0)).cast("int")
    lengths = keys.select("key", "signature", F.explode(F.sequence(m, F.greatest(m, top))).alias("n"))
    segments = _cut(lengths.where(n - _tau(n, threshold) <= m), threshold)
    right = F.col("tau") + 1 - i
    lo = F.greatest(start - (i - 1), start + m - n - right, F.lit(0))
    hi = F.least(start + (i - 1), start + m - n + right, m - F.col("size"))
    offsets = segments.withColumns({"lo": lo, "hi": hi}).select(
        "key", "signature", "n", "i", "size", F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))).alias("p"))
    return offsets.select("key", "signature", "n", "i", F.col("key").substr(F.col("p") + 1, F.col("size")).alias("text"))


def _candidates(probe_keys: DataFrame, index_keys: DataFrame, threshold: float, metric: str = "levenshtein") -> DataFrame:
    """(skey, rkey, distance): probe key s and indexed key r with len(s) <= len(r) and few enough edits between them.

    Probes and segments outnumber the keys many times, which Spark's estimates of size leave out, so
    the join is told to shuffle both. The distance stands behind the test of letters in one expression:
    whatever is asked of it later and moved into the join, only pairs that pass the test are aligned."""
    if metric == "indel":
        share = 1.0 - (threshold - _ROUNDING)
        threshold = 1.0 - 2.0 * share
    probes = _probes(probe_keys, threshold).withColumnsRenamed({"key": "skey", "signature": "ssign"})
    index = _index(index_keys, threshold).withColumnsRenamed({"key": "rkey", "signature": "rsign"})
    if metric == "indel":
        total = F.length("skey") + F.col("n")
        edits = F.floor(total * F.lit(share) + F.lit(_EPS)).cast("int")
        near = within_indels(F.col("ssign"), F.col("rsign"), F.length("skey"), F.col("n"), edits)
    else:
        edits = _tau(F.col("n"), threshold)
        near = within_edits(F.col("ssign"), F.col("rsign"), edits)
    # It is -1 for pairs with more edits.
    distance = F.when(near, F.call_function("levenshtein", F.col("skey"), F.col("rkey"), edits))
    return probes.join(index.hint("merge"), ["n", "i", "text"]).select("skey", "rkey", distance.alias("distance")) \
        .where("distance >= 0")


def _verified(pairs: DataFrame, threshold: float, metric: str = "levenshtein") -> DataFrame:
    """Pairs that reach the threshold. Levenshtein scores are computed in the stage of the join, before repeated
    candidates are removed, so only the few pairs that pass are ever shuffled. Aligning two keys for the
    indel score costs more than a shuffle of the pair, so there repeated candidates go first."""
    if metric == "indel":
        score = name_similarity(F.col("lkey"), F.col("rkey"), metric)
        pairs = pairs.select("lkey", "rkey").distinct()
    else:
        score = F.lit(1.0) - F.col("distance") / F.greatest(F.length("lkey"), F.length("rkey"))
    return pairs.select("lkey", "rkey", score.alias("score")).where(F.col("score") >= F.lit(threshold))


def _signed(keys: DataFrame) -> DataFrame:
    """Distinct keys that are not empty, with their signature."""
    return keys.where(F.length("key") > 0).distinct().withColumn("signature", letter_signature("key"))


def _check(threshold: float, metric: str = "levenshtein") -> None:
    least = 0.5 + _ROUNDING if metric == "indel" else 0.0
    if not (least < threshold <= 1.0):
        raise ValueError(f"similarity_join needs a threshold in ({least}, 1] for {metric} similarity")


def key_pairs(left_keys: DataFrame, right_keys: DataFrame, threshold: float, metric: str = "levenshtein") -> DataFrame:
    """(lkey, rkey, score) for distinct non-empty keys of two sides."""
    _check(threshold, metric)
    lk, rk = _signed(left_keys), _signed(right_keys)
    forward = _candidates(lk, rk, threshold, metric).withColumnRenamed("skey", "lkey")
    backward = _candidates(rk, lk, threshold, metric).withColumnsRenamed({"rkey": "lkey", "skey": "rkey"})
    if metric == "indel":
        return _verified(forward.unionByName(backward), threshold, metric)
    return _verified(forward, threshold).unionByName(_verified(backward, threshold)).distinct()


def similar_key_pairs(keys: DataFrame, threshold: float, key_col: str = "key") -> DataFrame:
    """(lkey, rkey, score) for distinct non-empty keys lkey < rkey whose
    similarity reaches the threshold."""
    _check(threshold)
    k = _signed(keys.select(F.col(key_col).alias("key")))
    c = _candidates(k, k, threshold).where(F.col("skey") != F.col("rkey"))
    pairs = c.select(F.least("skey", "rkey").alias("lkey"), F.greatest("skey", "rkey").alias("rkey"), "distance")
    return _verified(pairs, threshold).distinct()


def similarity_join(left: DataFrame, right: DataFrame, threshold: float,
                    left_id: str = "lid", left_key: str = "lkey",
                    right_id: str = "rid", right_key: str = "rkey", metric: str = "levenshtein") -> DataFrame:
    """All (left_id, right_id, lkey, rkey, score) whose non-empty keys have
    similarity >= threshold in the metric, `levenshtein` or `indel`. Empty or null keys never match."""
    pairs = key_pairs(left.select(F.col(left_key).alias("key")), right.select(F.col(right_key).alias("key")),
                      threshold, metric)
    out = (pairs
           .join(left.select(F.col(left_id).alias("_lid"), F.col(left_key).alias("lkey")).hint("merge"), "lkey")
           .join(right.select(F.col(right_id).alias("_rid"), F.col(right_key).alias("rkey")).hint("merge"), "rkey"))
    return out.select(F.col("_lid").alias(left_id), F.col("_rid").alias(right_id), "lkey", "rkey", "score")


def self_similarity_join(df: DataFrame, threshold: float, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """All (id_a, id_b, score) with id_a < id_b whose non-empty keys have
    similarity >= threshold; identical keys score 1."""
    rows = df.where(F.length(key_col) > 0).select(F.col(id_col).alias("id"), F.col(key_col).alias("key")) \
        .hint("merge")
    distinct_pairs = similar_key_pairs(rows, threshold)
    same_key = rows.alias("a").join(rows.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))) \
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(1.0).alias("score"))
    a = rows.select(F.col("id").alias("ia"), F.col("key").alias("lkey"))
    b = rows.select(F.col("id").alias("ib"), F.col("key").alias("rkey"))
    cross_key = distinct_pairs.join(a, "lkey").join(b, "rkey").select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "score")
    return same_key.unionByName(cross_key)


def max_edits(n: int, threshold: float) -> int:
    """tau(n): the most edits a passing pair with longer length n may have."""
    return math.floor((1.0 - threshold) * n + _EPS)
