"""A stored index of the words in legal names, for full-text searches.

The index is partitioned by a hash of the word and sorted by word within, and each
entry carries how many names have the word. A search therefore reads only the
partitions of its own words and needs no other look at the directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from padron.plans.common import Tables
from padron.plans.directory import ranked, words
from padron.session import scratch_path

PARTS = 64


def _part(word: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")


def build_word_index(companies: DataFrame, path: str, parts: int = PARTS) -> None:
    """Write the index to a new folder: word, rut, razon_social, how often the name has the word, how many
    names have it, and how many companies there are."""
    named = companies.select("rut", "razon_social", F.explode(words(F.col("razon_social"))).alias("word"))
    counted = named.groupBy("word", "rut", "razon_social").agg(F.count(F.lit(1)).alias("times"))
    frequent = counted.groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    total = companies.select(F.count(F.lit(1))).scalar()
    (counted.join(frequent, "word").withColumn("companies", total).withColumn("part", _part(F.col("word"), parts))
     .repartition("part").sortWithinPartitions("part", "word").write.partitionBy("part").parquet(path))


def indexed_scores(spark: SparkSession, path: str, term: str, parts: int = PARTS) -> DataFrame:
    """(rut, razon_social, score): TF-IDF of the term's distinct words, for names that hold any of them."""
    wanted = spark.range(1).select(F.explode(F.array_distinct(words(F.lit(term)))).alias("word")) \
        .select("word", _part(F.col("word"), parts).alias("part")).collect()
    entries = spark.read.parquet(path).where(F.col("part").isin([r.part for r in wanted]) & F.col("word").isin([r.word for r in wanted]))
    weight = F.col("times") * F.log(F.col("companies") / F.col("names"))
    return entries.groupBy("rut", "razon_social").agg(F.sum(weight).alias("score"))


def search_word_index(spark: SparkSession, path: str, term: str, k: int = 500, parts: int = PARTS) -> DataFrame:
    """The `k` companies whose legal names match a term's words best."""
    scores = indexed_scores(spark, path, term, parts)
    return ranked(scores, [F.col("score").desc(), F.col("rut").asc()], k).select("rank", "rut", "razon_social", "score")


def search_directory(spark: SparkSession, folder: str, term: str = "constructora servicios") -> DataFrame:
    """Index the legal names of the directory and answer one search from the index."""
    path = scratch_path(spark, f"word-index-{uuid.uuid4().hex}")
    build_word_index(Tables(spark, folder).companies, path)
    return search_word_index(spark, path, term)
