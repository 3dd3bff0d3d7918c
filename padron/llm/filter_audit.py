"""Which filter of a cleaning chain does what, in every order of the filters.

The subsets of filters already applied form a lattice; an edge applies one
filter more, and what it removes depends only on the subset before it. So each
edge is computed once per part of the corpus. Counting the orders that reach an
edge's lower end and those that leave its upper end tells how many of all orders
pass the edge: weighted with that, removals add up to each filter's Shapley
value. The steps of any single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from padron.sources.tables import read_table

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


class Lattice:
    """Edges of the subset lattice of `size` filters. A subset is a number with one bit for each filter."""

    def __init__(self, size: int):
        subsets = range(1 << size)
        edges = [(s, f) for s in subsets for f in range(size) if not s >> f & 1]
        self.before, self.filter = np.array(edges, np.int64).reshape(-1, 2).T
        self.after = self.before | 1 << self.filter
        reaching, leaving = np.zeros(1 << size, np.int64), np.zeros(1 << size, np.int64)
        reaching[0] = leaving[-1] = 1
        for s, f in edges:
            reaching[s | 1 << f] += reaching[s]
        for s, f in reversed(edges):
            leaving[s] += leaving[s | 1 << f]
        self.orders = reaching[self.before] * leaving[self.after]   # that pass each edge
        failing = np.arange(1 << size)[:, None]
        self.passes = (failing & np.arange(1 << size) == 0).astype(np.int64)
        self.falls = self.passes[:, self.before] * (failing >> self.filter & 1)
        number = {edge: k for k, edge in enumerate(edges)}
        self.paths = np.array([[number[sum(1 << g for g in order[:k]), f] for k, f in enumerate(order)]
                               for order in permutations(range(size))])

    def steps(self, rows: np.ndarray) -> np.ndarray:
        """Counts of every order and step. rows: for each set of failing filters the number of rows,
        of good and of toxic ones."""
        survivors, removed = rows[:, 0] @ self.passes, rows.T @ self.falls
        size = self.paths.shape[1]
        shapley = np.zeros(size, np.int64)
        np.add.at(shapley, self.filter, self.orders * removed[0])
        failing = np.array([removed[0][(self.before == 0) & (self.filter == f)].sum() for f in range(size)])
        edge = self.paths.ravel()
        kind = self.filter[edge]
        return np.stack([survivors[self.after[edge]], removed[0][edge], failing[kind] - removed[0][edge],
                         rows[1 << kind, 0], removed[1][edge], removed[2][edge], shapley[kind]])


def audit_orders(rows: DataFrame, filters: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """Per part, order of the filters and step: how many rows are kept and removed, and which are lost.

    `filters` names each filter by one letter and gives the condition under which a row fails it; a null
    condition is no failure. All orders are listed, so this is meant for a handful of filters. Rows are
    counted by the set of filters they fail before anything is shuffled, so a part may have any size.
    A table without rows gives none.
    """
    names, lattice = "".join(filters), Lattice(len(filters))
    failing = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(filters.values())), F.lit(0))
    one = lambda c: F.sum(F.when(c, 1).otherwise(0))
    counted = (rows.select(part.cast("string").alias("part"), failing.alias("failing"), good.alias("good"), toxic.alias("toxic"))
               .groupBy("part", "failing").agg(F.count("*").alias("n"), one(F.col("good")).alias("good"), one(F.col("toxic")).alias("toxic"))
               .groupBy("part").agg(F.collect_list(F.struct("failing", "n", "good", "toxic")).alias("sets")))   # 2^filters at most
    orders = np.repeat(["".join(order) for order in permutations(names)], len(names))
    step = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders) // len(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = np.zeros((1 << len(names), 3), np.int64)
                for s in row["sets"]:
                    table[s["failing"]] = s["n"], s["good"], s["toxic"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(orders), pa.string()), pa.array(orders, pa.string()), pa.array(step),
                     *map(pa.array, lattice.steps(table))], ["part", "filter_order", "step", *COUNTS])

    return counted.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS))


def text_measures(documents: DataFrame) -> DataFrame:
    """doc_id, source and, of the whole text, what the filters look at. Null is an empty text."""
    text = F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", "source", text.alias("text"), F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("words"))
            .select("doc_id", "source", F.sha2("text", 256).alias("digest"), F.length("text").alias("n_chars"),
                    F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
                    F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"),
                    F.col("text").rlike(r"[#$%&*|]").alias("has_symbol")))


def document_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of five filters on documents: A short texts, B repetitive ones, C many capitals, D symbols,
    and E copies of a document with a smaller id.

    Texts are compared in the whole table by their SHA-256. A document without id is never a copy and has
    no copies; rows that share the smallest id of a text are no copies of each other. A document counts as
    good or toxic if any of its labels says so.
    """
    measured = text_measures(documents)
    first = (documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
             .groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where(F.col("doc_id").isNotNull())
             .withColumn("first", F.lit(True)))
    labelled = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    # The id is part of the key, so copies of one text are dealt out evenly.
    rows = measured.join(first, ["doc_id", "digest"], "left").join(labelled, "doc_id", "left")
    filters = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"),
        "D": F.col("has_symbol"),
        "E": F.col("doc_id").isNotNull() & F.col("first").isNull(),
    }
    return audit_orders(rows, filters, F.coalesce(F.col("source").cast("string"), F.lit("")), F.col("good"), F.col("bad"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five cleaning filters removes from each source, in every order."""
    return document_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
