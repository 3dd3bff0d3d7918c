"""Builders of small directory and response tables for tests."""

import json

from padron.schemas import DIRECTORY_SCHEMA, conform


def directory(spark, rows):
    """Companies from dicts; missing columns are null, status defaults to ACTIVE."""
    cols = [c for c, _ in DIRECTORY_SCHEMA]
    filled = []
    for r in rows:
        r = dict(r)
        r.setdefault("status", "ACTIVE")
        filled.append(tuple(r.get(c) for c in cols))
    ddl = ", ".join(f"{c} {t}" for c, t in DIRECTORY_SCHEMA)
    return conform(spark.createDataFrame(filled, ddl), DIRECTORY_SCHEMA)


def feed(spark, domains, arrived="2024-01-02 06:00:00", feed_file="nic_dia_2024-01-02_000.csv"):
    rows = [(feed_file, "dia", arrived, i + 2, d, None) for i, d in enumerate(domains)]
    df = spark.createDataFrame(rows, "feed_file string, period string, arrived_at string, line_no long, "
                                     "nombre_dominio string, fecha_inscripcion string")
    return df.withColumn("arrived_at", df["arrived_at"].cast("timestamp_ntz"))


def responses(spark, rows):
    """Responses from (request_id, service, key, fetched_at, success, body-object-or-text)."""
    out = []
    for rid, service, key, fetched, ok, body in rows:
        text = body if (body is None or isinstance(body, str)) else json.dumps(body)
        out.append((rid, service, key, fetched, ok, text))
    df = spark.createDataFrame(out, "request_id long, service string, request_key string, fetched_at string, "
                                    "success boolean, body string")
    return df.withColumn("fetched_at", df["fetched_at"].cast("timestamp_ntz"))
