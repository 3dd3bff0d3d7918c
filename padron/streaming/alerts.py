"""Alerts about services that stop answering or fail too often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from padron.sources.responses import is_json_array, is_json_object
from padron.streaming.store import VersionedTable, file_stream, run_available

BLOCK = 100_000     # request ids that one window task looks at


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Which responses failed: those without success, or whose body is no JSON object or list."""
    answered = F.col("success") & (is_json_object("body") | is_json_array("body"))
    return responses.select("request_id", "service", "fetched_at", (~F.coalesce(answered, F.lit(False))).alias("failed"))


def silent_runs(outcomes: DataFrame, run: int) -> DataFrame:
    """Unbroken runs of at least `run` failures of a service, in the order of request ids.

    Failures belong to one run if the same success came last before them. A service may have most of the
    responses, so this success is looked up in blocks of ids, with one row per block for what came earlier.
    """
    rows = outcomes.withColumn("block", F.floor(F.col("request_id") / BLOCK))
    success = F.when(~F.col("failed"), F.col("request_id"))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("service", "block").agg(F.max(success).alias("latest")) \
        .select("service", "block", F.max("latest").over(before(["service"], "block")).alias("earlier"))
    rows = rows.withColumn("within", F.max(success).over(before(["service", "block"], "request_id"))) \
        .join(blocks, ["service", "block"])
    failure = F.when(F.col("failed"), F.col("request_id"))
    # The success that ends a run follows the same success as the run's failures.
    runs = rows.groupBy("service", F.coalesce("within", "earlier").alias("since")).agg(
        F.min(failure).alias("first_request"), F.min_by("fetched_at", failure).alias("started"),
        F.max(F.when(~F.col("failed"), F.col("fetched_at"))).alias("ended"), F.count(failure).alias("failures"))
    return runs.where(F.col("failures") >= run).select(
        F.lit("silent").alias("kind"), "first_request", "service", "started", "ended", F.col("failures").alias("requests"), "failures")


def failing_days(outcomes: DataFrame, threshold: float) -> DataFrame:
    """Days on which more than a share of `threshold` of a service's responses failed."""
    days = outcomes.groupBy("service", F.to_date("fetched_at").alias("day")).agg(
        F.min("request_id").alias("first_request"), F.count("*").alias("requests"), F.count_if("failed").alias("failures"))
    return days.where(F.col("failures") / F.col("requests") > threshold).select(
        F.lit("errors").alias("kind"), "first_request", "service", F.col("day").cast("timestamp_ntz").alias("started"),
        F.date_add("day", 1).cast("timestamp_ntz").alias("ended"), "requests", "failures")


def run_source_alert_stream(spark: SparkSession, source: str, state: str, checkpoint: str, responses_schema: str,
                            run: int = 3, threshold: float = 0.2, files_per_batch: int = 1) -> DataFrame:
    """Alerts of kind 'silent' (`run` failures in a row) and 'errors' (days above `threshold`).

    Each batch stores the outcomes of its responses under its own number, so a batch that is repeated after
    a stop counts once, and a late response still counts for its own day and run.
    """
    outcomes = VersionedTable(spark, f"{state}/outcomes", "request_id long, service string, fetched_at timestamp_ntz, failed boolean")
    run_available(file_stream(spark, source, responses_schema, files_per_batch),
                  lambda batch, batch_id: outcomes.write(response_outcomes(batch), batch_id), checkpoint)
    found = outcomes.read_all()
    if found is None:
        found = spark.createDataFrame([], outcomes.schema)
    return silent_runs(found, run).unionByName(failing_days(found, threshold))
