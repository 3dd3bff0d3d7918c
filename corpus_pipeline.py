"""From raw documents to training sequences, in five stages.

Each stage takes all documents that the stage before kept, and its result is
written as Parquet and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from padron.llm.decontamination import remove_contamination
from padron.llm.files import new_folder
from padron.llm.line_cleaning import keep_clean_documents
from padron.llm.near_duplicates import keep_one_of_each_group
from padron.llm.pseudonyms import pseudonymize, session_key
from padron.llm.subword_encoding import MODEL, encode_documents
from padron.sources.tables import read_table


def with_length(documents: DataFrame) -> DataFrame:
    """n_chars again tells the length of the text."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail the rules or lose too much text."""
    return with_length(keep_clean_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark from the texts."""
    return with_length(remove_contamination(docs, read_table(spark, sf_dir, "benchmark")))


def protect(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return with_length(pseudonymize(docs, session_key(spark)).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids that a model trains on. The model file lies in the folder TOKENIZER_DIR."""
    return encode_documents(docs, Path(os.environ["TOKENIZER_DIR"], MODEL).read_bytes())


STAGES = [("clean", clean), ("deduplicate", deduplicate), ("decontaminate", decontaminate),
          ("protect", protect), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs, target = read_table(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
