"""Directory reads: lookups by id, field filters, full-text search,
composite search, listings, paging and work queues. Reads never write."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from padron.functions.fold import collated, fold
from padron.functions.taxid import rut_file, rut_lookup
from padron.functions.text import has_value, strip
from padron.operators.containment import keyword_containment
from padron.operators.ranking import top_k_per_group
from padron.plans.common import DEFAULT_AS_OF, Tables, ts
from padron.schemas import PROVIDER_TAGS
from padron.session import materialized

# Fields a filter may name; anything else means razon_social.
FILTER_FIELDS = ["rut", "razon_social", "giro", "comuna", "region", "representante_legal", "email_contacto",
                 "dominio_web", "nombre_fantasia"]
CONDITIONS = ["has_value", "exact", "starts_with", "contains"]

PROFILE_COLUMNS = ["rut", "razon_social", "giro", "region", "comuna", "representante_legal", "nombre_fantasia",
                   "email_contacto", "telefono", "dominio_web", "actividades_economicas", "enriquecido_por"]


def _field(field: str) -> str:
    return field if field in FILTER_FIELDS else "razon_social"


def _empty(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def is_provider() -> Column:
    return F.coalesce(F.col("enriquecido_por").isin(*PROVIDER_TAGS), F.lit(False))


# ----------------------------------------------------------------- lookups

def clean_lookup_term(spark: SparkSession, term: str) -> str:
    """A user-typed id in lookup mode; under two characters is an error."""
    value = spark.range(1).select(rut_lookup(F.lit(term)).alias("v")).first()["v"]
    if value is None:
        raise ValueError(f"invalid company id: {term!r}")
    return value


def lookup_company_frame(companies: DataFrame, clean: str) -> DataFrame:
    # Both letter cases of the id, so the predicate reaches the Parquet scan.
    return companies.where(F.col("rut").isin(clean, clean.lower())).select(*PROFILE_COLUMNS)


def lookup_company(spark: SparkSession, folder: str, term: str = "76.123.456-0") -> DataFrame:
    """Profile of one company by tax id in any spelling."""
    return lookup_company_frame(Tables(spark, folder).companies, clean_lookup_term(spark, term))


def lookup_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Directory rows of every supplier id of the archives, any spelling."""
    t = Tables(spark, folder)
    ids = t.order_lines.select(rut_lookup("rut_sucursal").alias("key")).where(F.col("key").isNotNull()).distinct()
    comp = t.companies
    return comp.join(ids, F.upper(comp["rut"]) == ids["key"], "left_semi")


# ----------------------------------------------------------------- filters

def field_condition(field: str, condition: str, term: str | None) -> Column | None:
    """Predicate of one filter, or None when a blank term drops it."""
    c = F.col(_field(field))
    if condition == "has_value":
        return has_value(c)
    t = (term or "").strip()
    if not t:
        return None
    if condition == "exact":
        return collated(c) == F.lit(t)
    if condition == "starts_with":
        return collated(c).startswith(F.lit(t))
    return collated(c).contains(F.lit(t))


def _filtered(companies: DataFrame, field: str, cond: Column | None) -> DataFrame:
    if cond is None:
        return _empty(companies.select("rut", F.col(_field(field)).alias("value")))
    return companies.where(cond).select("rut", F.col(_field(field)).alias("value"))


def filter_has_value(spark: SparkSession, folder: str, field: str = "email_contacto") -> DataFrame:
    """Companies with a real value in a field."""
    return _filtered(Tables(spark, folder).companies, field, field_condition(field, "has_value", None))


def filter_exact(spark: SparkSession, folder: str, field: str = "region",
                 term: str = "Metropolitana de Santiago") -> DataFrame:
    """Companies whose field equals a term, ignoring case, accents and trailing spaces."""
    return _filtered(Tables(spark, folder).companies, field, field_condition(field, "exact", term))


def filter_starts_with(spark: SparkSession, folder: str, field: str = "razon_social",
                       term: str = "Constructora") -> DataFrame:
    """Companies whose field starts with a term (literal '%' and '_')."""
    return _filtered(Tables(spark, folder).companies, field, field_condition(field, "starts_with", term))


def fulltext_term_is_long(term: str) -> bool:
    """Whether a single filter's term has three characters besides punctuation."""
    return len(re.sub(r"[^\w\s]|_", "", term).strip()) >= 3


def has_three_letters(term: str) -> bool:
    """Whether a term of a combined search has three letters or digits; spaces don't count."""
    return sum(map(str.isalnum, term)) >= 3


def filter_contains(spark: SparkSession, folder: str, field: str = "email_contacto", term: str = "ventas") -> DataFrame:
    """Companies whose field contains a term; long legal-name terms are
    answered by the full-text search instead."""
    companies = Tables(spark, folder).companies
    if _field(field) == "razon_social" and fulltext_term_is_long(term or ""):
        hits = fulltext_scores(companies, term.strip())
        return hits.select("rut", F.col("razon_social").alias("value"))
    return _filtered(companies, field, field_condition(field, "contains", term))


# --------------------------------------------------------------- full text

def words(c) -> Column:
    """Lower-cased, accent-free words of 3+ letters or digits."""
    folded = F.translate(F.lower(c), "áàâäãåéèêëíìîïóòôöõúùûüñçýÿ", "aaaaaaeeeeiiiiooooouuuuncyy")
    return F.filter(F.split(folded, r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) >= 3)


def fulltext_scores(companies: DataFrame, term: str) -> DataFrame:
    """(rut, razon_social, score): TF-IDF of the term's distinct words in
    each legal name, for names that hold any of them."""
    spark = companies.sparkSession
    qwords = spark.range(1).select(F.explode(F.array_distinct(words(F.lit(term)))).alias("w"))
    n = companies.select(F.count(F.lit(1))).scalar()
    occ = companies.select("rut", "razon_social", F.explode(words(F.col("razon_social"))).alias("w")) \
        .join(F.broadcast(qwords), "w")
    tf = occ.groupBy("rut", "razon_social", "w").agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("w").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df_, "w").withColumn("s", F.col("tf") * F.log(n / F.col("df")))
    return scored.groupBy("rut", "razon_social").agg(F.sum("s").alias("score"))


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows by a total order, with rank 1..k; the sort is a
    top-k, and numbering runs on the k kept rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def search_fulltext(spark: SparkSession, folder: str, term: str = "constructora servicios", k: int = 500) -> DataFrame:
    """Companies ranked by how well their legal name matches the term's words."""
    scores = fulltext_scores(Tables(spark, folder).companies, term)
    return ranked(scores, [F.col("score").desc(), F.col("rut").asc()], k).select(
        "rank", "rut", "razon_social", "score")


DEFAULT_COMPOSITE = [{"field": "razon_social", "condition": "contains", "term": "servicios"},
                     {"field": "email_contacto", "condition": "has_value"}]


def search_composite(spark: SparkSession, folder: str, filters: list | None = None,
                     provider_only: bool = False, limit: int = 500) -> DataFrame:
    """AND of field filters, optionally providers only, at most 500 rows."""
    companies = Tables(spark, folder).companies
    filters = DEFAULT_COMPOSITE if filters is None else filters
    preds, texts = [], []
    for f in filters if isinstance(filters, list) else []:
        if not isinstance(f, dict):
            continue
        field = _field(f.get("field"))
        cond = f.get("condition") if f.get("condition") in CONDITIONS else "contains"
        term = f.get("term")
        if cond == "contains" and field == "razon_social" and has_three_letters(term or ""):
            texts.append(term.strip())
            continue
        p = field_condition(field, cond, term)
        if p is not None:
            preds.append(p)
    base = companies.select("rut", "razon_social", *[c for c in FILTER_FIELDS if c not in ("rut", "razon_social")],
                            "enriquecido_por")
    if not preds and not texts:
        return _empty(base.select(F.lit(0).alias("rank"), "rut", "razon_social"))
    for p in preds:
        base = base.where(p)
    if provider_only:
        base = base.where(is_provider())
    order = [F.col("rut").asc()]
    if texts:
        score = None
        for term in texts:
            s = fulltext_scores(companies, term).select("rut", F.col("score").alias("_s"))
            base = base.join(s, "rut")
            base = base.withColumn("_score", F.col("_s") + (F.col("_score") if score is not None else F.lit(0.0))) \
                .drop("_s")
            score = True
        order = [F.col("_score").desc(), F.col("rut").asc()]
    return ranked(base, order, limit).select("rank", "rut", "razon_social")


def list_companies(spark: SparkSession, folder: str, limit: int = 500, provider_only: bool = False) -> DataFrame:
    """Directory rows in id order, up to a limit of at most 2000."""
    if limit > 2000 or limit < 0:
        raise ValueError("limit must be between 0 and 2000")
    c = Tables(spark, folder).companies
    if provider_only:
        c = c.where(is_provider())
    return c.orderBy("rut").limit(limit)


def browse_directory(spark: SparkSession, folder: str, has_domain: bool = False, has_email: bool = False,
                     has_trademark: bool = False, has_patent: bool = False, provider: bool = False,
                     sort_by: str = "razon_social", descending: bool = False, page: int = 1,
                     page_size: int = 50) -> DataFrame:
    """One page of the directory under quick filters and a sort column."""
    c = Tables(spark, folder).companies
    if sort_by not in c.columns:
        raise ValueError(f"unknown sort column {sort_by!r}")
    if has_domain:
        c = c.where(F.coalesce(strip("dominio_web") != "", F.lit(False)))
    if has_email:
        c = c.where(F.coalesce(strip("email_contacto") != "", F.lit(False)))
    if has_trademark:
        c = c.where(F.coalesce(F.col("tiene_marca"), F.lit(False)))
    if has_patent:
        c = c.where(F.coalesce(F.col("tiene_patente"), F.lit(False)))
    if provider:
        c = c.where(is_provider())
    key = F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_last()
    order = [key, F.col("rut").asc()]
    skip = (max(page, 1) - 1) * page_size
    top = c.orderBy(*order).offset(skip).limit(page_size)
    return top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("long")) \
        .select("position", "rut", "razon_social", "dominio_web", "email_contacto", "enriquecido_por")


# ------------------------------------------------------------- work lists

def companies_missing_contact(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Companies whose email or legal representative is missing."""
    c = Tables(spark, folder).companies
    if not force:
        missing = lambda x: F.col(x).isNull() | (F.col(x) == "")
        c = c.where(missing("email_contacto") | missing("representante_legal"))
    return c.select("rut", "email_contacto", "representante_legal")


def stale_histories(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Companies whose history was never synced or not in the last `days`."""
    c = Tables(spark, folder).companies
    limit = ts(as_of) - F.expr(f"INTERVAL {days} DAYS")
    s = F.col("historial_last_sync")
    return c.where(s.isNull() | (s <= limit)).select("rut", "historial_last_sync")


def contact_queue(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Next active companies without email for the contact worker."""
    c = Tables(spark, folder).companies
    e = F.col("email_contacto")
    c = c.where((F.col("status") == "ACTIVE") & (e.isNull() | (e == "")))
    return ranked(c, [F.col("last_seen_at").desc_nulls_last(), F.col("rut").asc()], k) \
        .select("rank", "rut", "last_seen_at")


def companies_missing_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Active companies without a web domain, with the name to search for."""
    c = Tables(spark, folder).companies
    d = F.col("dominio_web")
    c = c.where((F.col("status") == "ACTIVE") & (d.isNull() | (d == "")))
    trade = F.col("nombre_fantasia")
    name = F.when(trade.isNotNull() & (trade != ""), trade).otherwise(F.col("razon_social"))
    return c.select("rut", "razon_social", "nombre_fantasia", name.alias("search_name"))


def domain_queue(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Active companies without a domain, least recently updated first."""
    c = Tables(spark, folder).companies
    d = F.col("dominio_web")
    c = c.where((F.col("status") == "ACTIVE") & (d.isNull() | (d == "")))
    return ranked(c, [F.col("last_updated").asc_nulls_first(), F.col("rut").asc()], k) \
        .select("rank", "rut", "last_updated")


# ------------------------------------------------------------ completeness

COMPLETENESS_FIELDS = ["razon_social", "giro", "region", "comuna", "representante_legal", "nombre_fantasia",
                       "email_contacto", "telefono", "dominio_web", "actividades_economicas"]


def populated(companies: DataFrame, field: str) -> Column:
    if field not in companies.columns:
        raise ValueError(f"unknown field {field!r}")
    dtype = companies.schema[field].dataType.typeName()
    if dtype == "array":
        return F.coalesce(F.size(F.col(field)) > 0, F.lit(False))
    return has_value(F.col(field).cast("string"))


def completeness_frame(companies: DataFrame, fields: list[str] | None = None) -> DataFrame:
    fields = fields or COMPLETENESS_FIELDS
    count = sum((populated(companies, f).cast("int") for f in fields), F.lit(0))
    pct = F.round(count.cast("decimal(10,0)") * 100 / F.lit(len(fields)), 0).cast("int")
    return companies.select("rut", count.cast("int").alias("populated"), pct.alias("completeness"))


def completeness_score(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    """Share of wanted profile fields that hold a value, per company."""
    return completeness_frame(Tables(spark, folder).companies, fields)


def coverage_report(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    """Per profile field, how many companies hold a value (one pass)."""
    c = Tables(spark, folder).companies
    fields = fields or COMPLETENESS_FIELDS
    agg = c.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(populated(c, f)).alias(f) for f in fields])
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("populated")) for f in fields])
    return agg.select("_n", F.explode(pairs).alias("p")).select(
        "p.field", "p.populated", F.col("_n").alias("companies"),
        (F.col("p.populated") / F.col("_n")).alias("share"))


# ------------------------------------------------------- query resolution

def resolve_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve free-text supplier queries to companies through tiers: id,
    exact legal name (5), legal name contains (10), trade name contains (10)."""
    t = Tables(spark, folder)
    ol = t.order_lines
    q = ol.select(strip("nombre_proveedor").alias("query")).unionByName(
        ol.select(strip("rut_sucursal").alias("query")))
    queries = q.where(F.col("query").isNotNull() & (F.col("query") != "")).distinct() \
        .withColumn("fq", fold("query")).hint("merge")
    comp = t.companies.select("rut", fold("razon_social").alias("fl"), fold("nombre_fantasia").alias("ft"))
    rid = rut_file("query")
    hits = queries.where(rid.rlike(r"^[0-9]+-[0-9K]$")).withColumn("id", rid) \
        .join(comp.select("rut", F.upper("rut").alias("id")), "id").select("query", F.lit(1).alias("tier"), "rut")
    open_ = queries.join(hits.select("query"), "query", "left_anti")
    exact = open_.join(comp, open_["fq"] == comp["fl"]).select("query", F.lit(2).alias("tier"), "rut")
    hits = hits.unionByName(top_k_per_group(exact, ["query"], [F.col("rut")], 5).drop("rank"))

    def contains_tier(rest: DataFrame, name_col: str, tier: int) -> DataFrame:
        found = keyword_containment(rest.select(F.col("fq").alias("keyword")),
                                    comp.select(F.col(name_col).alias("text")))
        j = found.join(rest.hint("merge"), found["keyword"] == rest["fq"]).join(comp, F.col("text") == comp[name_col])
        return top_k_per_group(j.select("query", F.lit(tier).alias("tier"), "rut"), ["query"],
                               [F.col("rut")], 10).drop("rank")

    # Each tier sees only what the tiers before it left open.
    for tier, name_col in ((3, "fl"), (4, "ft")):
        hits = materialized(hits)
        hits = hits.unionByName(contains_tier(queries.join(hits.select("query"), "query", "left_anti"), name_col, tier))
    ranked = top_k_per_group(hits, ["query"], [F.col("rut")], 10)
    return ranked.select("query", F.col("tier").cast("int"), F.col("rank").cast("int"), "rut")


# DuckDB statements of the same results over tables registered by name;
# tests compare the jobs with them.

MISSING_CONTACT_SQL = r"""
SELECT rut, email_contacto, representante_legal FROM companies
WHERE email_contacto IS NULL OR email_contacto = '' OR representante_legal IS NULL OR representante_legal = ''
"""

STALE_HISTORY_SQL = r"""
SELECT rut, historial_last_sync FROM companies
WHERE historial_last_sync IS NULL OR historial_last_sync <= TIMESTAMP '2025-01-15 00:00:00' - INTERVAL 7 DAYS
"""

CONTACT_QUEUE_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY last_seen_at DESC NULLS LAST, rut) AS INTEGER) AS rank, rut, last_seen_at
FROM companies WHERE status = 'ACTIVE' AND (email_contacto IS NULL OR email_contacto = '')
ORDER BY rank LIMIT 20
"""

DOMAIN_QUEUE_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY last_updated ASC NULLS FIRST, rut) AS INTEGER) AS rank, rut, last_updated
FROM companies WHERE status = 'ACTIVE' AND (dominio_web IS NULL OR dominio_web = '')
ORDER BY rank LIMIT 100
"""

MISSING_DOMAIN_SQL = r"""
SELECT rut, razon_social, nombre_fantasia,
       CASE WHEN nombre_fantasia IS NOT NULL AND nombre_fantasia <> '' THEN nombre_fantasia ELSE razon_social END
         AS search_name
FROM companies WHERE status = 'ACTIVE' AND (dominio_web IS NULL OR dominio_web = '')
"""

_POPULATED_SQL = r"""
WITH p AS (SELECT rut,
  {checks}
  FROM companies)
"""

_TEXT_FIELDS = [f for f in COMPLETENESS_FIELDS if f != "actividades_economicas"]
_CHECKS = ",\n  ".join(
    [f"coalesce(regexp_replace({f}, '^\\s+|\\s+$', '', 'g') NOT IN ('', '-'), false)::INT AS {f}" for f in _TEXT_FIELDS]
    + ["coalesce(len(actividades_economicas) > 0, false)::INT AS actividades_economicas"])

COMPLETENESS_SQL = _POPULATED_SQL.format(checks=_CHECKS) + """
SELECT rut, CAST({total} AS INTEGER) AS populated,
       CAST(round(CAST({total} AS DECIMAL(10,0)) * 100 / {n}, 0) AS INTEGER) AS completeness
FROM p
""".format(total=" + ".join(COMPLETENESS_FIELDS), n=len(COMPLETENESS_FIELDS))

COVERAGE_SQL = _POPULATED_SQL.format(checks=_CHECKS) + "\n UNION ALL ".join(
    f"SELECT '{f}' AS field, sum({f}) AS populated, count(*) AS companies, sum({f}) / count(*) AS share FROM p"
    for f in COMPLETENESS_FIELDS)

FIRST_COMPANIES_SQL = r"""
SELECT * FROM companies ORDER BY rut LIMIT 500
"""

# The three filters at their default parameters. The directory collation
# (case, accents, trailing spaces ignored) is lower + strip_accents + rtrim.
HAS_EMAIL_SQL = r"""
SELECT rut, email_contacto AS value FROM companies
WHERE coalesce(regexp_replace(email_contacto, '^\s+|\s+$', '', 'g') NOT IN ('', '-'), false)
"""

IN_REGION_SQL = r"""
SELECT rut, region AS value FROM companies
WHERE rtrim(strip_accents(lower(region))) = rtrim(strip_accents(lower('Metropolitana de Santiago')))
"""

NAME_PREFIX_SQL = r"""
SELECT rut, razon_social AS value FROM companies
WHERE starts_with(rtrim(strip_accents(lower(razon_social))), strip_accents(lower('Constructora')))
"""

EMAIL_CONTAINS_SQL = r"""
SELECT rut, email_contacto AS value FROM companies
WHERE contains(strip_accents(lower(email_contacto)), strip_accents(lower('ventas')))
"""
