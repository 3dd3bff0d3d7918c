"""Connected components of an undirected edge list.

Min-label propagation with pointer jumping: every round each vertex takes
the smallest label among itself and its neighbours, then the label of its
label. Each round is a join and an aggregate; the label table is
checkpointed into the session's checkpoint folder so lineage stays short
and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from padron.session import materialized


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(id, component, size) for every vertex that has an edge; component is
    the smallest id of its component. Rounds run until no label changes:
    labels only decrease, so this ends after at most diameter + 1 rounds."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialized(both)
    labels = materialized(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label"))
                    .select(F.col("a").alias("id"), "label"))
    while True:
        spread = both.join(labels.select(F.col("id").alias("b"), F.col("label").alias("nl")), "b") \
            .groupBy("a").agg(F.min("nl").alias("nl")).select(F.col("a").alias("id"), "nl")
        step = labels.join(spread, "id", "left").select(
            "id", F.least("label", F.coalesce("nl", F.col("label"))).alias("label"))
        jump = step.alias("s").join(step.select(F.col("id").alias("lid"), F.col("label").alias("ll")).hint("merge"),
                                    F.col("s.label") == F.col("lid"), "left") \
            .select("id", F.least("label", F.coalesce("ll", F.col("label"))).alias("label"))
        jump = materialized(jump)
        changed = jump.join(labels.select("id", F.col("label").alias("old")), "id") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jump
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")
