"""Best row and top-k rows per group.

best_per_group is an aggregation (min_by over a sort struct), so Spark
combines partial results before the shuffle and a hot group never gathers
all its rows in one task. top_k_per_group uses a ranking window, which
Spark plans with a per-partition group limit before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def best_per_group(df: DataFrame, keys: list[str], order: list[Column], cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first by `order` (ascending
    Columns; negate a numeric column for descending). The order must end in
    a unique tie-breaker for a deterministic result. There may be as many
    groups as rows, so joins are told to shuffle the result."""
    cols = cols or [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col("_best")[c].alias(c) for c in cols]) \
        .hint("merge")


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per key by `order` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
