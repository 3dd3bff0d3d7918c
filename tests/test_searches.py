"""Searches and candidate lists against expectations computed in plain Python."""

import re

import pytest

from padron.plans import directory, domains
from padron.sources.tables import read_table
from tests.helpers import directory as companies_of


@pytest.fixture(scope="module")
def companies(spark, sf001):
    return read_table(spark, sf001, "companies").collect()


@pytest.fixture
def folder(spark, tmp_path):
    """Writes small made-up tables and returns their folder."""
    def write(**tables):
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_short_spaced_terms_match_by_containment(spark, folder):
    rows = companies_of(spark, [{"rut": "1-9", "razon_social": "Casas Andes"}, {"rut": "2-7", "razon_social": "CASAS ALTAS"},
                                {"rut": "3-5", "razon_social": "Casa"}])
    found = directory.search_composite(spark, folder(companies=rows), [{"field": "razon_social", "condition": "contains", "term": "s a"}])
    assert [(r["rank"], r.rut) for r in found.collect()] == [(1, "1-9"), (2, "2-7")]


def test_queries_resolve_at_their_first_tier(spark, folder):
    rows = companies_of(spark, [{"rut": "11111111-k", "razon_social": "Panadería Sol"}, {"rut": "2-7", "razon_social": "Gran Panaderia Sol Ltda"},
                                {"rut": "3-5", "razon_social": "Otra", "nombre_fantasia": "La Luna Azul"}])
    lines = spark.createDataFrame([("PANADERIA SOL", "11.111.111-K"), ("panaderia", "x"), ("luna azul", None), ("nada", "")],
                                  "nombre_proveedor string, rut_sucursal string")
    found = {(r["query"], r.tier, r.rut) for r in directory.resolve_queries(spark, folder(companies=rows, order_lines=lines)).collect()}
    assert {f for f in found if f[0] != "x"} == {
        ("11.111.111-K", 1, "11111111-k"), ("PANADERIA SOL", 2, "11111111-k"), ("panaderia", 3, "11111111-k"),
        ("panaderia", 3, "2-7"), ("luna azul", 4, "3-5")}


def test_lookup_accepts_any_spelling(spark, sf001, companies):
    company = next(c for c in companies if re.fullmatch(r"\d{8}-\d", c.rut))
    body, digit = company.rut.split("-")
    spelled = f" {body[:2]}.{body[2:5]}.{body[5:]}-{digit}"
    assert [r.rut for r in directory.lookup_company(spark, sf001, spelled).collect()] == [company.rut]


def test_candidate_scores_are_rounded_before_ranking(spark, sf001):
    for job, limit in ((domains.top_domain_candidates, 5), (domains.top_domain_candidates_wide, 10)):
        by_company = {}
        for r in job(spark, sf001).collect():
            assert r.score == round(r.score, 3)
            by_company.setdefault(r.rut, []).append((r["rank"], -r.score, r.domain))
        for rows in by_company.values():
            rows.sort()
            assert len(rows) <= limit and [r[1:] for r in rows] == sorted(r[1:] for r in rows)
