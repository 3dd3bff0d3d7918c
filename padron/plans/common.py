"""Inputs shared by several jobs: table access, the run date, unserved
companies and the newly registered domain list."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from padron.functions.text import strip
from padron.sources.tables import read_table

# "Now" of a run when none is given: the day after the latest input.
DEFAULT_AS_OF = dt.datetime(2025, 1, 15, 0, 0, 0)


class Tables:
    """Lazy access to the tables of one data folder. `replaced` stand for tables of the same names."""

    def __init__(self, spark: SparkSession, folder: str, **replaced: DataFrame):
        self.spark, self.folder = spark, folder
        self.__dict__.update(replaced)

    def replace(self, **replaced: DataFrame) -> Tables:
        """The same tables but for some."""
        other = Tables(self.spark, self.folder)
        other.__dict__.update(self.__dict__ | replaced)
        return other

    def stored(self, name: str) -> DataFrame | None:
        """A table that an earlier load may have written, or None."""
        try:
            return getattr(self, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def ts(value: dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def unserved(companies: DataFrame) -> DataFrame:
    """ACTIVE companies whose domain is null or empty ignoring trailing spaces."""
    d = F.col("dominio_web")
    return companies.where((F.col("status") == "ACTIVE") & (d.isNull() | (F.rtrim(d) == "")))


def feed_domains(domain_feed: DataFrame) -> DataFrame:
    """Distinct newly registered domains (stripped, lower-cased) and their
    base without a final '.cl'."""
    d = F.lower(strip(F.col("nombre_dominio")))
    return (domain_feed.select(d.alias("domain")).where(F.col("domain").isNotNull() & (F.col("domain") != ""))
            .distinct()
            .withColumn("base", F.regexp_replace("domain", r"\.cl$", "")))


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest `order` per key, as an aggregate."""
    cols = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_r")).select(*keys, *[F.col("_r")[c].alias(c) for c in cols])
