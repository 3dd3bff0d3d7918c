"""Operators against brute force on small generated inputs with odd rows."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from padron.functions.similarity import letter_signature, name_similarity, within_edits
from padron.operators import connected_components, similarity_join
from padron.operators.ranking import best_per_group
from padron.operators.similarity_join import self_similarity_join
from padron.plans.domains import domains_for_names_frame
from padron.session import materialized
from padron.sources.tables import read_table


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def similarity(a, b):
    if not a and not b:
        return 1.0
    if not a or not b:
        return 0.0
    return 1.0 - levenshtein(a, b) / max(len(a), len(b))


def words(rng, n, alphabet="abcdeñ ", lo=0, hi=12):
    out = []
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(lo, hi))).strip())
    near = ["".join(c if rng.random() > 0.1 else rng.choice(alphabet) for c in w) for w in out[: n // 2]]
    return out + near + ["aaaa", "aaaa", ""]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.72, 0.75, 0.8, 0.85, 0.9, 1.0])
def test_similarity_join_equals_brute_force(spark, threshold):
    rng = random.Random(11)
    left = list(enumerate(words(rng, 150)))
    right = list(enumerate(words(rng, 120)))
    ldf = spark.createDataFrame(left, "lid long, lkey string")
    rdf = spark.createDataFrame(right, "rid long, rkey string")
    got = {(r.lid, r.rid) for r in similarity_join(ldf, rdf, threshold).collect()}
    expected = {(i, j) for i, a in left for j, b in right if a and b and similarity(a, b) >= threshold}
    assert got == expected


def test_self_similarity_join_equals_brute_force(spark):
    rng = random.Random(5)
    rows = list(enumerate(words(rng, 150)))
    df = spark.createDataFrame(rows, "id long, key string")
    got = {(r.id_a, r.id_b) for r in self_similarity_join(df, 0.85).collect()}
    expected = {(i, j) for i, a in rows for j, b in rows if i < j and a and b and similarity(a, b) >= 0.85}
    assert got == expected


def test_similarity_join_rejects_bad_thresholds(spark):
    df = spark.createDataFrame([(1, "a")], "lid long, lkey string")
    with pytest.raises(ValueError):
        similarity_join(df, df.withColumnRenamed("lid", "rid").withColumnRenamed("lkey", "rkey"), 0.0)


def test_connected_components(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "h"), ("h", "g"), ("c", "i")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.id, r.component, r.size) for r in connected_components(df).collect()}
    assert got == {("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("i", "a", 4), ("d", "d", 2), ("e", "d", 2),
                   ("g", "g", 2), ("h", "g", 2)}


def test_connected_components_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(chain, "src string, dst string")
    got = {(r.component, r.size) for r in connected_components(df).collect()}
    assert got == {("n000", 41)}


def longest_common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_indel_similarity_equals_plain_python(spark):
    rng = random.Random(3)
    names = ["", "panaderia"] + ["".join(rng.choices("abcñ ", k=rng.randrange(1, 12))) for _ in range(60)]
    pairs = [("panaderia", "panaderiacl"), ("", "")] + [(a, rng.choice(names)) for a in names]

    def plain(a, b):
        if not a or not b:
            return float(a == b)
        share = Decimal(2 * longest_common_subsequence(a, b)) / (len(a) + len(b))
        return float(share.quantize(Decimal("0.001"), ROUND_HALF_UP))

    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", name_similarity("a", "b", "indel").alias("score")).collect()
    assert [r.score for r in rows] == [plain(r.a, r.b) for r in rows] and rows[0].score == 0.9


def test_tables_and_stored_rows_are_never_broadcast(spark, tmp_path, capsys):
    ids = spark.range(3).toDF("rut")
    ids.write.parquet(f"{tmp_path}/companies.parquet")
    table = read_table(spark, str(tmp_path), "companies")
    best = best_per_group(ids.withColumn("score", F.lit(1)), ["rut"], [F.col("score")])
    for rows in (table, table.groupBy("rut").count(), materialized(ids), best):
        ids.join(rows, "rut", "left").explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_signatures_tell_how_often_a_letter_repeats(spark):
    pair = spark.createDataFrame([("aaaabb", "aabbbb")], "a string, b string")
    near = [within_edits(F.col("sa"), F.col("sb"), F.lit(edits)) for edits in (1, 2)]
    signed = pair.select(letter_signature("a").alias("sa"), letter_signature("b").alias("sb"))
    assert tuple(signed.select(*near).first()) == (False, True)


def test_dissimilar_candidates_are_not_shuffled(spark):
    names = spark.createDataFrame([("Panadería Lircay",), ("Panadería Sur",)], "name string")
    feed = spark.createDataFrame([("panaderialircay.cl",), ("panadería-de-otro-lugar.cl",)], "nombre_dominio string")
    plan = domains_for_names_frame(names, feed)._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join Inner" in line and "levenshtein" in line for line in plan.splitlines())
