"""Fetched API response bodies, parsed with fixed JSON schemas.

A body counts as parsable when it is a JSON object (or, for search hits, a
JSON array); failed fetches and HTML error pages are kept apart rather than
guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def is_json_object(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.json_object_keys(col).isNotNull()


def is_json_array(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.json_array_length(col).isNotNull()


def parsed_responses(responses: DataFrame, service: str, schema: str, only_success: bool = True) -> DataFrame:
    """Responses of one service whose body is a JSON object, with `doc`."""
    r = responses.where(F.col("service") == service)
    if only_success:
        r = r.where(F.col("success"))
    return r.where(is_json_object("body")).withColumn("doc", F.from_json("body", schema))


def listing_items(parsed: DataFrame, item_fields: list[str]) -> DataFrame:
    """One row per Listado item with its position, in fetch order columns."""
    items = parsed.select("request_id", "request_key", "fetched_at",
                          F.posexplode("doc.Listado").alias("pos", "item"))
    return items.select("request_id", "request_key", "fetched_at", "pos",
                        *[F.col("item")[f].alias(f) for f in item_fields])
