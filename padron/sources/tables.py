"""Parquet tables of a data folder, one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan.

    Spark takes the size of a table from its compressed files, a fraction of what its rows need in memory, and would
    send tables of millions of rows through the driver to every worker. The hint has joins shuffle them."""
    return spark.read.parquet(table_path(folder, name)).hint("merge")
