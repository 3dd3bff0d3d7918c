"""The streaming jobs. Each `run_*` function takes the landing folder of a
stream (one Parquet file per arriving unit: an archive, a response chunk, a
feed file), the stored tables it starts from, a state folder and a
checkpoint folder, processes everything available, and returns the final
table. Re-running with the same checkpoint continues where it stopped.
Units that land as several files each, so that many tasks share them, are
still taken one by one if `files_per_batch` says how many these are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from padron.functions.dates import parse_iso_timestamp, parse_order_timestamp
from padron.functions.domains import email_domain
from padron.functions.taxid import rut_lookup
from padron.functions.text import fill, strip
from padron.operators.merge import update_directory
from padron.plans.common import DEFAULT_AS_OF
from padron.plans.domains import assign_domains, feed_matches, search_audit_rows
from padron.plans.history import order_listing_items
from padron.plans.orders import archive_orders, archive_period
from padron.schemas import (DIRECTORY_SCHEMA, ORDER_DETAIL_JSON, ORDER_LISTING_JSON, ORDER_SCHEMA, TENDER_LISTING_JSON,
                            conform)
from padron.sources.buckets import BucketedTable
from padron.sources.responses import listing_items, parsed_responses
from padron.streaming.store import VersionedTable, file_stream, run_available, schema_ddl

FEED_WINDOW_DAYS = 35
ORDER_WATERMARK_DAYS = 30


def _ddl(schema: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in schema)


# ------------------------------------------------------------ order archives

_VERSION = [("_y", "int"), ("_s", "int"), ("_m", "string")]


def run_order_archive_stream(spark: SparkSession, source: str, stored_orders: DataFrame, state: str,
                             checkpoint: str, lines_schema: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             files_per_batch: int = 1) -> DataFrame:
    """Upsert each arriving archive into the stored orders. Every order
    keeps the version of the latest archive (year, semester, member) it
    came from, so the final table does not depend on arrival order."""
    orders = VersionedTable(spark, f"{state}/orders", _ddl(ORDER_SCHEMA + _VERSION), keep_latest=True)
    ledger = VersionedTable(spark, f"{state}/ledger", "source_id string, lines_read long, orders_loaded long, "
                                                      "last_sync_at timestamp_ntz, status string")
    base = conform(stored_orders, ORDER_SCHEMA).withColumn("_y", F.lit(-1)).withColumn("_s", F.lit(-1)) \
        .withColumn("_m", F.lit(""))
    cols = [c for c, _ in ORDER_SCHEMA if c != "codigo"] + ["_y", "_s", "_m"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = orders.read(before=batch_id)
        prev = base if prev is None else prev
        year, sem = archive_period("archive")
        inc = archive_orders(batch).withColumn("_y", year).withColumn("_s", sem).withColumn("_m", F.col("member"))
        both = prev.unionByName(conform(inc, ORDER_SCHEMA + _VERSION))
        merged = both.groupBy("codigo").agg(F.max_by(F.struct(*cols), F.struct("_y", "_s", "_m")).alias("v")) \
            .select("codigo", *[F.col("v")[c].alias(c) for c in cols])
        orders.write(merged, batch_id)
        per = archive_orders(batch).groupBy("archive").agg(F.count(F.lit(1)).alias("orders_loaded"))
        lines = batch.groupBy("archive").agg(F.count(F.lit(1)).alias("lines_read"))
        rows = lines.join(per, "archive", "left").select(
            F.concat(F.lit("CHILECOMPRA_"), F.regexp_replace("archive", r"\.zip$", "")).alias("source_id"),
            "lines_read", F.coalesce("orders_loaded", F.lit(0)).alias("orders_loaded"),
            F.lit(as_of).cast("timestamp_ntz").alias("last_sync_at"), F.lit("SUCCESS").alias("status"))
        ledger.write(rows, batch_id)

    run_available(file_stream(spark, source, lines_schema, files_per_batch), apply, checkpoint)
    final = orders.read()
    return conform(base if final is None else final, ORDER_SCHEMA)


# -------------------------------------------------------- history responses

_SUMMARY = [("key", "string"), ("first_id", "long"), ("first_rut", "string"), ("last_id", "long"),
            ("last_pos", "int")]


def _summarize(items: DataFrame, key: str, last_cols: list[str]) -> DataFrame:
    """Per key: supplier of the smallest request id, values of the greatest
    (request id, position) item."""
    return items.groupBy(F.col(key).alias("key")).agg(
        F.min_by(F.struct(F.col("request_id").alias("first_id"), F.col("rut").alias("first_rut")),
                 F.col("request_id")).alias("f"),
        F.max_by(F.struct(F.col("request_id").alias("last_id"), F.col("pos").alias("last_pos"),
                          *[F.col(c) for c in last_cols]), F.struct("request_id", "pos")).alias("l")) \
        .select("key", "f.first_id", "f.first_rut", "l.last_id", "l.last_pos", *[F.col("l")[c].alias(c) for c in last_cols])


def _merge_summaries(prev: DataFrame | None, new: DataFrame, last_cols: list[str]) -> DataFrame:
    both = new if prev is None else prev.unionByName(new)
    return both.groupBy("key").agg(
        F.min_by(F.struct("first_id", "first_rut"), F.col("first_id")).alias("f"),
        F.max_by(F.struct("last_id", "last_pos", *last_cols), F.struct("last_id", "last_pos")).alias("l")) \
        .select("key", "f.first_id", "f.first_rut", "l.last_id", "l.last_pos", *[F.col("l")[c].alias(c) for c in last_cols])


def run_history_stream(spark: SparkSession, source: str, stored_orders: DataFrame, state: str, checkpoint: str,
                       responses_schema: str, files_per_batch: int = 1) -> dict[str, DataFrame]:
    """Apply arriving order and tender listings and history attempts.
    Returns {'orders', 'tenders', 'stamps'}. A code's name and status come
    from the item with the greatest request id, its supplier from the
    smallest, unless the order was already stored."""
    order_cols = ["nombre", "codigo_estado"]
    tender_cols = ["nombre", "codigo_estado", "fecha_cierre"]
    osum = VersionedTable(spark, f"{state}/order_listings",
                          _ddl(_SUMMARY + [("nombre", "string"), ("codigo_estado", "int")]), keep_latest=True)
    tsum = VersionedTable(spark, f"{state}/tender_listings",
                          _ddl(_SUMMARY + [("nombre", "string"), ("codigo_estado", "int"),
                                           ("fecha_cierre", "timestamp_ntz")]), keep_latest=True)
    stamps = VersionedTable(spark, f"{state}/stamps", "rut string, historial_last_sync timestamp_ntz", keep_latest=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply_cached(batch, batch_id)
        finally:
            batch.unpersist()

    def apply_cached(batch: DataFrame, batch_id: int) -> None:
        oi = order_listing_items(batch).select("codigo", "rut", "request_id", "pos",
                                               F.col("u_nombre").alias("nombre"),
                                               F.col("u_codigo_estado").alias("codigo_estado"))
        osum.write(_merge_summaries(osum.read(before=batch_id), _summarize(oi, "codigo", order_cols), order_cols),
                   batch_id)
        parsed = parsed_responses(batch, "tender_listing", TENDER_LISTING_JSON)
        ti = listing_items(parsed, ["CodigoExterno", "Nombre", "CodigoEstado", "FechaCierre"]) \
            .where(F.col("CodigoExterno").isNotNull())
        ti = ti.select(F.col("CodigoExterno").alias("codigo_externo"), rut_lookup("request_key").alias("rut"),
                       "request_id", "pos", F.substring(F.coalesce("Nombre", F.lit("")), 1, 255).alias("nombre"),
                       F.col("CodigoEstado").alias("codigo_estado"),
                       F.col("FechaCierre").alias("_fc"))
        ti = ti.withColumn("fecha_cierre", parse_iso_timestamp("_fc")).drop("_fc")
        tsum.write(_merge_summaries(tsum.read(before=batch_id), _summarize(ti, "codigo_externo", tender_cols),
                                    tender_cols), batch_id)
        att = batch.where(F.col("service").isin("oc_listing", "tender_listing")).select(
            rut_lookup("request_key").alias("rut"), F.col("fetched_at").alias("historial_last_sync")) \
            .where(F.col("rut").isNotNull())
        prev = stamps.read(before=batch_id)
        allst = att if prev is None else prev.unionByName(att)
        stamps.write(allst.groupBy("rut").agg(F.max("historial_last_sync").alias("historial_last_sync")), batch_id)

    run_available(file_stream(spark, source, responses_schema, files_per_batch), apply, checkpoint)
    summary = osum.read()
    stored = conform(stored_orders, ORDER_SCHEMA).withColumn("_stored", F.lit(True))
    if summary is None:
        orders = conform(stored_orders, ORDER_SCHEMA)
    else:
        j = stored.join(summary.withColumnRenamed("key", "codigo").withColumnRenamed("nombre", "u_nombre")
                        .withColumnRenamed("codigo_estado", "u_estado").withColumn("_listed", F.lit(True)),
                        "codigo", "full_outer")
        listed = F.coalesce("_listed", F.lit(False))
        orders = conform(j.select(
            "codigo",
            F.when(F.col("_stored").isNull(), F.col("first_rut")).otherwise(F.col("rut_proveedor")).alias("rut_proveedor"),
            F.when(listed, F.col("u_nombre")).otherwise(F.col("nombre")).alias("nombre"), "estado",
            F.when(listed, F.col("u_estado")).otherwise(F.col("codigo_estado")).alias("codigo_estado"),
            "fecha_creacion", "monto_total", "moneda"), ORDER_SCHEMA)
    tenders = tsum.read()
    if tenders is not None:
        tenders = tenders.select(F.col("key").alias("codigo_externo"), F.col("first_rut").alias("rut_proveedor"),
                                 "nombre", F.lit(None).cast("string").alias("estado"), "codigo_estado",
                                 "fecha_cierre", F.lit(None).cast("decimal(15,2)").alias("monto_estimado"),
                                 F.lit(None).cast("string").alias("moneda"))
    return {"orders": orders, "tenders": tenders, "stamps": stamps.read()}


# -------------------------------------------------------- contact enrichment

def run_contact_stream(spark: SparkSession, source: str, companies: DataFrame, state: str, checkpoint: str,
                       responses_schema: str, files_per_batch: int = 1) -> DataFrame:
    """Fill blank contacts as pairs of an order listing and the order's detail
    complete; each field takes the first value in completion order, never
    overwriting.

    The pairs come from a join of two streams, whose state store keeps each
    side by order code and gives every pair once. A batch reads and writes only
    those parts of the directory that hold its suppliers."""
    nz = lambda c: F.when(c != "", c)
    arriving = lambda: file_stream(spark, source, responses_schema, files_per_batch)
    listings = parsed_responses(arriving(), "oc_listing", ORDER_LISTING_JSON) \
        .where(F.coalesce(F.col("doc.Cantidad"), F.lit(0)) != 0) \
        .select(rut_lookup("request_key").alias("rut"), F.try_element_at("doc.Listado", F.lit(1))["Codigo"].alias("code"),
                F.col("request_id").alias("lid")).where(F.col("rut").isNotNull() & F.col("code").isNotNull())
    details = parsed_responses(arriving(), "oc_detail", ORDER_DETAIL_JSON).select(
        F.col("request_key").alias("code"), F.col("request_id").alias("did"),
        F.try_element_at("doc.Listado", F.lit(1))["Proveedor"].alias("p")).select(
        "code", "did", nz(F.col("p.MailContacto")).alias("mail"), nz(F.col("p.FonoContacto")).alias("phone"),
        nz(F.col("p.NombreContacto")).alias("contact"), nz(F.col("p.NombreProveedor")).alias("trade")) \
        .where(F.col("mail").isNotNull() | F.col("trade").isNotNull())
    directory = BucketedTable(spark, f"{state}/directory", _ddl(DIRECTORY_SCHEMA), "rut")
    directory.start(conform(companies, DIRECTORY_SCHEMA))

    def apply(pairs: DataFrame, batch_id: int) -> None:
        # The domain is its own field: the first non-null email domain, so a
        # webmail address in an early pair does not block a later company one.
        pairs = pairs.withColumn("dom", email_domain("mail")) \
            .withColumn("done", F.struct(F.greatest("lid", "did").alias("c"), "lid", "did"))
        first = lambda c: F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("done"))).alias("u_" + c)
        found = pairs.groupBy("rut").agg(*map(first, ("mail", "phone", "contact", "trade", "dom"))).checkpoint()
        directory.merge(found, lambda rows: update_directory(rows, found, {
            "email_contacto": fill("email_contacto", "u_mail"),
            "nombre_fantasia": fill("nombre_fantasia", "u_trade"),
            "telefono": fill("telefono", "u_phone"),
            "representante_legal": fill("representante_legal", "u_contact"),
            "dominio_web": fill("dominio_web", "u_dom"),
            "enriquecido_por": F.lit("MERCADOPUBLICO_API")}), batch_id)

    run_available(listings.join(details, "code"), apply, checkpoint)
    return directory.read()


# ------------------------------------------------------------ domain feed

def run_domain_feed_stream(spark: SparkSession, source: str, companies: DataFrame, state: str, checkpoint: str,
                           feed_schema: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           window_days: int = FEED_WINDOW_DAYS, files_per_batch: int = 64) -> DataFrame:
    """Match arriving feed files' new domains to companies still unserved.

    A domain is new unless an earlier file (by arrival, then name) within
    `window_days` named it. A company's match in a file depends only on the
    company and that file's new domains, and an assignment only removes the
    company from the unserved set, so processing files one by one equals
    giving each company its match from the earliest file that has one; a
    micro-batch may therefore carry many files. Returns (rut, domain,
    confidence, feed_file); a company keeps the first domain it gets."""
    seen = BucketedTable(spark, f"{state}/seen", "domain string, arrived_at timestamp_ntz, feed_file string", "domain")
    assigned = VersionedTable(spark, f"{state}/assigned", "rut string, domain string, confidence decimal(4,3), feed_file string")
    directory = BucketedTable(spark, f"{state}/directory", _ddl(DIRECTORY_SCHEMA), "rut")
    directory.start(conform(companies, DIRECTORY_SCHEMA))
    window = F.expr(f"INTERVAL {window_days} DAYS")

    def apply(batch: DataFrame, batch_id: int) -> None:
        doms = batch.select(F.lower(strip("nombre_dominio")).alias("domain"),
                            "arrived_at", "feed_file").where(F.col("domain").isNotNull() & (F.col("domain") != "")) \
            .distinct().checkpoint()
        history = seen.read(before=batch_id).unionByName(doms)
        h = history.select("domain", F.col("arrived_at").alias("a2"), F.col("feed_file").alias("f2"))
        earlier = doms.join(h, "domain").where(
            (F.struct("a2", "f2") < F.struct("arrived_at", "feed_file")) & (F.col("a2") >= F.col("arrived_at") - window))
        new = doms.join(earlier.select("domain", "arrived_at", "feed_file").distinct(),
                        ["domain", "arrived_at", "feed_file"], "left_anti") \
            .withColumn("base", F.regexp_replace("domain", r"\.cl$", ""))
        per_file = feed_matches(directory.read(before=batch_id), new, group=["arrived_at", "feed_file"])
        first = per_file.groupBy("rut").agg(F.min_by(F.struct("domain", "score", "feed_file"),
                                                     F.struct("arrived_at", "feed_file")).alias("m")) \
            .select("rut", F.col("m.domain").alias("domain"),
                    F.round("m.score", 3).cast("decimal(4,3)").alias("confidence"), F.col("m.feed_file").alias("feed_file"))
        first = first.checkpoint()
        directory.merge(first, lambda rows: assign_domains(rows, first, "NIC_CHILE", as_of, tag_source=True), batch_id)
        assigned.write(first, batch_id)
        horizon = doms.agg(F.max("arrived_at")).first()[0]

        def remember(earlier: DataFrame) -> DataFrame:
            latest = earlier.unionByName(doms).groupBy("domain").agg(F.max(F.struct("arrived_at", "feed_file")).alias("x"))
            return latest.select("domain", "x.*").where(F.col("arrived_at") >= F.lit(horizon).cast("timestamp_ntz") - window)

        seen.merge(doms, remember, batch_id)

    run_available(file_stream(spark, source, feed_schema, files_per_batch), apply, checkpoint)
    final = assigned.read_all()
    return final if final is not None else spark.createDataFrame(
        [], "rut string, domain string, confidence decimal(4,3), feed_file string")


# ------------------------------------------------------------- search audit

def run_search_audit_stream(spark: SparkSession, source: str, companies: DataFrame, state: str, checkpoint: str,
                            responses_schema: str, files_per_batch: int = 1) -> DataFrame:
    """Append one audit row per arriving search response of a company."""
    audit = VersionedTable(spark, f"{state}/audit",
                           "id long, rut string, query string, hits array<struct<href:string,title:string>>, "
                           "dominio_encontrado string, confianza_score decimal(3,2), status string, "
                           "fecha_busqueda timestamp_ntz")

    def apply(batch: DataFrame, batch_id: int) -> None:
        audit.write(search_audit_rows(companies, batch), batch_id)

    run_available(file_stream(spark, source, responses_schema, files_per_batch), apply, checkpoint)
    return audit.read_all()


# -------------------------------------------------------- daily order counts

def run_daily_order_count_stream(spark: SparkSession, source: str, state: str, checkpoint: str,
                                 lines_schema: str, watermark_days: int = ORDER_WATERMARK_DAYS,
                                 files_per_batch: int = 1) -> DataFrame:
    """Distinct orders per creation day. Each batch's watermark is the
    latest creation time of all earlier batches minus the delay; lines
    older than it are dropped as late. The running maximum is the only
    state besides the kept (day, order) pairs, and both are versioned by
    batch id, so a replayed batch sees the same watermark."""
    kept = VersionedTable(spark, f"{state}/kept", "day date, codigo string")
    clock = VersionedTable(spark, f"{state}/clock", "max_event timestamp_ntz", keep_latest=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("codigo", parse_order_timestamp("fecha_creacion").alias("ts")) \
            .where(F.col("codigo").isNotNull() & F.col("ts").isNotNull())
        prev = clock.read(before=batch_id)
        prev_max = None if prev is None else prev.first()["max_event"]
        if prev_max is not None:
            horizon = F.lit(prev_max).cast("timestamp_ntz") - F.expr(f"INTERVAL {watermark_days} DAYS")
            lines = lines.where(F.col("ts") >= horizon)
        kept.write(lines.select(F.to_date("ts").alias("day"), "codigo").distinct(), batch_id)
        batch_max = lines.agg(F.max("ts")).first()[0]
        latest = max([v for v in (prev_max, batch_max) if v is not None], default=None)
        clock.write(spark.createDataFrame([(latest,)], "max_event timestamp_ntz"), batch_id)

    run_available(file_stream(spark, source, lines_schema, files_per_batch), apply, checkpoint)
    rows = kept.read_all()
    if rows is None:
        return spark.createDataFrame([], "day date, orders long")
    return rows.groupBy("day").agg(F.count_distinct("codigo").alias("orders"))


def stream_schema(df: DataFrame) -> str:
    return schema_ddl(df)
