"""Stored loads, registry changes and domain reports, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from padron.plans.domains import domain_evidence_frame, domains_for_names_frame
from tests.helpers import directory, feed, responses

AS_OF = dt.datetime(2025, 1, 15)
HEADER = "RUT;Razon Social;Region Tributaria;Comuna Tributaria"


def registry(spark, *lines):
    return spark.createDataFrame([("a.csv", n, line) for n, line in enumerate([HEADER, *lines], 1)],
                                 "file_name string, line_no long, line string")


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "registry_lines": registry(spark, "1-9;UNO SPA;BIOBIO;LOTA", "2-7;DOS;X;Y;TOO MANY"),
        "companies": directory(spark, [{"rut": "3-5", "razon_social": "TRES", "email_contacto": "a@tres.cl"}]),
        "source_files": spark.createDataFrame([("RES_REGISTRY", 10, "abc"), ("INAPI_MARCAS", 5, "def")],
                                              "source_id string, size_bytes long, md5 string"),
        "sync_ledger": spark.createDataFrame(
            [("INAPI_MARCAS", "v", 4, "old", None, "FAILED")],
            "source_id string, last_metadata_value string, last_file_size long, last_file_hash string, "
            "last_sync_at timestamp_ntz, status string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/in/{name}.parquet")
    return tmp_path


def test_domains_for_typed_names(spark):
    names = spark.createDataFrame([("Panaderia Lircay",), ("PANADERIA LIRCAY",), ("PANADERIA LIRCAY",), ("ab",), ("...",), (None,)],
                                  "name string")
    new = feed(spark, ["panaderialircay.cl", "panaderialircai.cl", "otracosa.cl"])
    rows = domains_for_names_frame(names, new).orderBy("name", "rank").collect()
    by_name = {name: [(r["rank"], r.domain, r.score) for r in rows if r.name == name] for name in {r.name for r in rows}}
    assert set(by_name) == {"Panaderia Lircay", "PANADERIA LIRCAY"}
    assert by_name["Panaderia Lircay"] == by_name["PANADERIA LIRCAY"]
    assert by_name["Panaderia Lircay"][0][:2] == (1, "panaderialircay.cl")
    assert {r.domain for r in domains_for_names_frame(names, new, limit=1).collect()} == {"panaderialircay.cl"}
    with pytest.raises(ValueError):
        domains_for_names_frame(names, new, limit=21)


def test_domain_evidence_counts_agreeing_sources(spark):
    companies = directory(spark, [
        {"rut": "1-9", "nombre_fantasia": "lircaypan", "dominio_web": "WWW.lircaypan.cl", "email_contacto": "a@lircaypan.cl",
         "dominio_web_confidence": Decimal("0.500")},
        {"rut": "2-7", "dominio_web": "-"}, {"rut": "3-5", "dominio_web": "tres.cl", "status": "INACTIVE"}])
    none = responses(spark, [(1, "whois", "otro.cl", "2024-01-01 00:00:00", False, None)])
    rows = domain_evidence_frame(companies, feed(spark, ["lircaypan.cl"]), none).collect()
    assert {(r.rut, r.domain, r.source, r.confidence, r.support) for r in rows} == {
        ("1-9", "lircaypan.cl", "EXISTING", Decimal("0.500"), 2), ("1-9", "lircaypan.cl", "EMAIL", None, 2),
        ("1-9", "lircaypan.cl", "NIC_CHILE", Decimal("1.000"), 2)}
