"""Streams: restart from the checkpoint, replay safety, watermark and
batch-size independence, against the batch jobs."""

import datetime as dt
import json
import tempfile
from padron.schemas import DIRECTORY_SCHEMA
from padron.sources.buckets import BucketedTable
from padron.streaming import jobs
from tests.helpers import directory


def land(df, unit, order, root, start=0):
    keys = [r[0] for r in df.select(unit.alias("u"), *[o.alias(f"o{i}") for i, o in enumerate(order)])
            .distinct().orderBy(*[f"o{i}" for i in range(len(order))], "u").collect()]
    for i, k in enumerate(keys):
        df.where(unit == k).coalesce(1).write.parquet(f"{root}/{start + i:05d}")
    return keys


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_counts_drop_late_lines(spark):
    root = tempfile.mkdtemp(prefix="stream-counts-")
    ddl = "archive string, codigo string, fecha_creacion string"
    batches = [
        [("2024-1.zip", "A", "2024-03-01 10:00:00.0"), ("2024-1.zip", "B", "2024-03-01 11:00:00"),
         ("2024-1.zip", "A", "2024-03-01 12:00:00"), ("2024-1.zip", None, "2024-03-01 12:00:00"),
         ("2024-1.zip", "Z", "not a time")],
        [("2024-2.zip", "C", "2024-01-01 00:00:00"), ("2024-2.zip", "D", "2024-02-15 00:00:00"),
         ("2024-2.zip", "E", "2024-03-01 09:00:00")],
    ]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, ddl).coalesce(1).write.parquet(f"{root}/landing/{i:05d}")
    out = jobs.run_daily_order_count_stream(spark, f"{root}/landing/*", f"{root}/state", f"{root}/ckpt", ddl)
    got = {str(r.day): r.orders for r in out.collect()}
    assert got == {"2024-03-01": 3, "2024-02-15": 1}


def test_feed_domains_are_matched_once_within_the_window(spark, sf001):
    """Companies and lists made up for the test; the expected matches are worked out by hand."""
    names = ["Panaderia Aurora", "Ferreteria Bosquehermoso", "Libreria Cometa", "Cerrajeria Duende"]
    companies = directory(spark, [{"rut": f"{k}-0", "nombre_fantasia": n, "razon_social": n, "score_completitud": 90}
                                  for k, n in enumerate(names)])
    lists = [   # day of arrival, file, domains
        (0, "a.csv", ["panaderiaaurora.cl", "unrelated.cl"]),
        (1, "b.csv", [" PANADERIAAURORA.cl", "ferreteriabosquehermos.cl"]),        # named before; one letter is missing
        (20, "c.csv", ["ferreteriabosquehermoso.cl", "libreriacometa.cl"]),        # better, but the company has one
        (60, "d.csv", ["libreriacometa.cl", "unrelated.cl"]),
    ]
    ddl = "feed_file string, period string, arrived_at timestamp_ntz, line_no long, nombre_dominio string, fecha_inscripcion string"
    root = tempfile.mkdtemp(prefix="stream-feed-window-")
    for day, name, found in lists:
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        spark.createDataFrame([(name, "dia", at, k, d, None) for k, d in enumerate(found)], ddl).coalesce(1) \
            .write.parquet(f"{root}/landing/{name}")
    out = jobs.run_domain_feed_stream(spark, f"{root}/landing/*", companies, f"{root}/state", f"{root}/ckpt", ddl, files_per_batch=1)
    assert {(r.rut, r.domain, r.feed_file) for r in out.collect()} == {
        ("0-0", "panaderiaaurora.cl", "a.csv"), ("1-0", "ferreteriabosquehermos.cl", "b.csv"), ("2-0", "libreriacometa.cl", "c.csv")}
    kept = BucketedTable(spark, f"{root}/state/directory", ", ".join(f"{c} {t}" for c, t in DIRECTORY_SCHEMA), "rut").read()
    assert {(r.rut, r.dominio_web, r.score_completitud) for r in kept.collect()} == {
        ("0-0", "panaderiaaurora.cl", 100), ("1-0", "ferreteriabosquehermos.cl", 100), ("2-0", "libreriacometa.cl", 100), ("3-0", None, 90)}
    domains = BucketedTable(spark, f"{root}/state/seen", "domain string, arrived_at timestamp_ntz, feed_file string", "domain").read()
    assert ("unrelated.cl", "d.csv") in {(r.domain, r.feed_file) for r in domains.collect()}
