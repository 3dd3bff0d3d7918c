"""Reports and loads with results worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from padron.plans.common import Tables
from padron.plans.directory import search_fulltext
from padron.plans.word_index import build_word_index, indexed_scores, search_word_index
from padron.sources.archives import COLUMNS
from tests.helpers import responses

AT = dt.datetime(2025, 1, 15)
FILINGS = "workbook string, row_no long, applicants string, brand_name string, title string, niza_classes string, ipc string, " \
          "status string, filing_date string, registration_date string, expiration_date string"


def order_lines(spark, *rows):
    filled = [(r["archive"], r.get("member", "m.csv"), r["line_no"], *(r.get(c) for c in COLUMNS)) for r in rows]
    return spark.createDataFrame(filled, "archive string, member string, line_no long, " + ", ".join(f"{c} string" for c in COLUMNS))


def rates(spark):
    return spark.createDataFrame([(AT, '{"uf": {"valor": 38000.5, "fecha": "x"}, "dolar": {"valor": 950.0, "fecha": "x"}}')],
                                 "fetched_at timestamp_ntz, body string")


def test_word_index_ranks_like_the_search(spark, sf001, tmp_path):
    companies = Tables(spark, sf001).companies
    term = "constructora servicios"
    build_word_index(companies, str(tmp_path / "index"))
    plain = [(r["rank"], r.rut, round(r.score, 9)) for r in search_fulltext(spark, sf001, term).collect()]
    indexed = [(r["rank"], r.rut, round(r.score, 9)) for r in search_word_index(spark, str(tmp_path / "index"), term).collect()]
    assert indexed == plain and plain
    plan = indexed_scores(spark, str(tmp_path / "index"), term)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in plan or "PartitionFilters: [isnotnull(part" in plan
    assert search_word_index(spark, str(tmp_path / "index"), "zz").count() == 0
