"""A log of searches gives the same answers as one search after the other."""

import json

import pytest

from padron.plans import search_log
from padron.plans.common import Tables
from padron.plans.directory import search_composite

DDL = "search_id string, filters string, field string, condition string, q string, provider_only boolean"
NAME, EMAIL = "razon_social", "email_contacto"
# Made-up searches: filters, and whether only providers count.
SEARCHES = {
    "word": ([(NAME, "contains", "servicios")], False),
    "two words and a value": ([(NAME, "contains", "constructora Servicios"), (EMAIL, "has_value", None)], True),
    "short term": ([(NAME, "contains", "sp")], False),
    "beginning": ([(NAME, "starts_with", "CONSTRUCTORA"), ("region", "contains", "metro")], False),
    "equal": ([("region", "exact", "metropolitana de santiago"), (NAME, "contains", "ltda")], False),
    "values only": ([(EMAIL, "has_value", None), ("dominio_web", "has_value", None)], False),
    "providers only": ([(EMAIL, "has_value", None)], True),
    "unknown field": ([("no such field", "no such condition", "servicios")], False),
    "blank": ([(NAME, "contains", "  ")], False),
    "nothing": ([(NAME, "contains", "zzzzqqqq")], False),
}


def test_answers_equal_single_searches(spark, sf001):
    companies = Tables(spark, sf001).companies
    log = [(name, json.dumps([dict(zip(("field", "condition", "q"), f)) for f in filters] + ["no object"]), NAME, "contains", "x", only)
           for name, (filters, only) in SEARCHES.items()]
    found = {}
    searches = spark.createDataFrame(log, DDL)
    for r in search_log.answers(companies, searches, limit=40).collect():
        found.setdefault(r.search_id, {})[r["rank"]] = r.rut
    for name, (filters, only) in SEARCHES.items():
        parts = [dict(zip(("field", "condition", "term"), f)) for f in filters]
        expected = {r["rank"]: r.rut for r in search_composite(spark, sf001, parts, only, limit=40).collect()}
        assert found.get(name, {}) == expected, name
    assert len(found) > 5


@pytest.mark.parametrize("filters", [None, "", "{", "[1]", '{"field": "rut"}', '[{"field": "razon_social", "q": "an"}'])
def test_own_filter_counts_without_listed_ones(spark, filters):
    searches = spark.createDataFrame([("s", filters, "comuna", "exact", " Ñuñoa ", None)], DDL)
    assert [tuple(r) for r in search_log.search_filters(searches).collect()] == [("s", False, "comuna", "exact", "Ñuñoa")]


def test_log_of_first_words(spark):
    names = spark.createDataFrame([(" Viña Sur",), ("Viña Norte",), (" ",), (None,)], "razon_social string")
    log = {r.search_id: r for r in search_log.searches_by_first_word(names).collect()}
    assert set(log) == {"AViña", "BViña"} and log["AViña"].filters == log["BViña"].filters + "]"
