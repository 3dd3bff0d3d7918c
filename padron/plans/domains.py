"""Domain discovery: give unserved companies a web domain from the newly
registered domain feed, WHOIS registrants, web-search hits and their own
contact emails, each by an explicit rule, and report on the results.

Matching never forms a cross join: feed candidates come from the keyword
containment join (rarest n-gram equi-join), and registrant matching from
the blocked similarity join. Best matches are picked with aggregates.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from padron.functions.dates import parse_order_timestamp
from padron.functions.domains import email_domain, url_domain
from padron.functions.names import name_key, name_keywords
from padron.functions.similarity import name_similarity, similarity_exact
from padron.functions.text import strip
from padron.operators.containment import containing_texts, keyword_containment
from padron.operators.merge import update_directory
from padron.operators.ranking import best_per_group, top_k_per_group
from padron.operators.similarity_join import similarity_join
from padron.plans.common import DEFAULT_AS_OF, Tables, feed_domains, latest_by, ts, unserved
from padron.schemas import SEARCH_JSON, WHOIS_JSON
from padron.session import materialized
from padron.sources.responses import is_json_array, is_json_object

FEED_THRESHOLD = 0.90
WHOIS_THRESHOLD = 0.85
SHORT_KEY = 7
SEARCH_FOUND = 60
SEARCH_HITS = 10


def _score3(score) -> Column:
    return F.round(score, 3).cast("decimal(4,3)")


def _bumped(score_col: str = "score_completitud", step: int = 15) -> Column:
    return F.least(F.coalesce(F.col(score_col), F.lit(0)) + step, F.lit(100))


# ------------------------------------------------------ keyword candidates

def name_candidates(names: DataFrame, domains: DataFrame, name_col: str, group: list[str] | None = None) -> DataFrame:
    """(rut, domain, base, *group, keyword) for every domain whose raw base
    contains a keyword of the name; keyword is the smallest such keyword.
    `group` columns of the domain rows (e.g. the feed file) are kept."""
    group = group or []
    kws = names.select("rut", F.explode(name_keywords(F.col(name_col))).alias("keyword"))
    hits = keyword_containment(kws.select("keyword"), domains.select(F.col("base").alias("text")))
    pairs = kws.join(hits, "keyword").join(domains, F.col("text") == F.col("base")).drop("text")
    return pairs.groupBy("rut", "domain", "base", *group).agg(F.min("keyword").alias("keyword"))


def keyword_candidates_frame(companies: DataFrame, domain_feed: DataFrame) -> DataFrame:
    names = unserved(companies).where(F.col("nombre_fantasia").isNotNull()).select("rut", "nombre_fantasia")
    return name_candidates(names, feed_domains(domain_feed), "nombre_fantasia")


def keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Trade-name keyword candidates of unserved companies among new domains."""
    t = Tables(spark, folder)
    return keyword_candidates_frame(t.companies, t.domain_feed)


# ------------------------------------------------------------- feed match

def feed_matches(companies: DataFrame, domains: DataFrame, threshold: float = FEED_THRESHOLD,
                 group: list[str] | None = None, metric: str = "levenshtein") -> DataFrame:
    """(rut, nombre_fantasia, score_completitud, *group, domain, score) per
    matched unserved company (and domain group): exact key = base first,
    then keyword candidates of names whose key has 7+ non-space characters
    at similarity >= threshold; best score, then smallest domain."""
    group = group or []
    keys = ["rut", *group]
    names = unserved(companies).select("rut", "nombre_fantasia", "score_completitud") \
        .where(F.col("nombre_fantasia").isNotNull() & (strip("nombre_fantasia") != "")) \
        .withColumn("key", name_key("nombre_fantasia")).where(F.col("key") != "")
    exact = names.join(domains, names["key"] == domains["base"]).select(*keys, "domain", F.lit(1.0).alias("score"))
    exact = best_per_group(exact, keys, [F.col("domain")], ["domain", "score"])
    long_names = names.where(F.length(F.replace(F.col("key"), F.lit(" "), F.lit(""))) >= SHORT_KEY)
    # Few domains are this similar, so similarity comes first and the keyword test after it.
    open_names = long_names.select("rut", "key", "nombre_fantasia")
    bases = domains.select("base").distinct().withColumn("bkey", name_key("base"))
    near = similarity_join(open_names.select("rut", "key"), bases, threshold, left_id="rut", left_key="key",
                           right_id="base", right_key="bkey", metric=metric).select("rut", "base", "score")
    near = near.join(open_names, "rut").where(
        F.exists(name_keywords(F.col("nombre_fantasia")), lambda word: F.contains(F.col("base"), word)))
    scored = near.join(domains, "base").select(*keys, "domain", "score").join(exact.select(*keys), keys, "left_anti")
    fuzzy = best_per_group(scored, keys, [-F.col("score"), F.col("domain")], ["domain", "score"])
    found = exact.unionByName(fuzzy)
    return found.join(names.select("rut", "nombre_fantasia", "score_completitud"), "rut")


def match_feed_domains_frame(companies: DataFrame, domain_feed: DataFrame) -> DataFrame:
    m = feed_matches(companies, feed_domains(domain_feed))
    return m.select("rut", "nombre_fantasia", "domain", _score3(F.col("score")).alias("confidence"),
                    _bumped().alias("score_completitud"))


def match_feed_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The new domain that belongs to each unserved company by trade name."""
    t = Tables(spark, folder)
    return match_feed_domains_frame(t.companies, t.domain_feed)


def assign_domains(companies: DataFrame, proposals: DataFrame, source: str, as_of: dt.datetime,
                   tag_source: bool = False) -> DataFrame:
    """Write proposals (rut, domain, confidence) where the domain is still
    null or '': domain, source and confidence set, counter +15 capped at
    100, and the enriching source when tag_source."""
    empty = F.col("dominio_web").isNull() | (F.col("dominio_web") == "")
    p = proposals.select("rut", F.col("domain").alias("u_domain"), F.col("confidence").alias("u_conf"))
    target = companies.where(empty).select("rut")
    p = p.join(target, "rut", "left_semi")
    assign = {"dominio_web": F.col("u_domain"), "dominio_web_fuente": F.lit(source),
              "dominio_web_confidence": F.col("u_conf"), "score_completitud": _bumped()}
    if tag_source:
        assign["enriquecido_por"] = F.lit(source)
    return update_directory(companies, p, assign, as_of, touch="matched")


# ------------------------------------------------------------------ WHOIS

def whois_records(responses: DataFrame) -> DataFrame:
    """Latest WHOIS response per domain with registrant and success."""
    w = responses.where(F.col("service") == "whois").withColumn("dominio", F.lower(strip("request_key")))
    latest = latest_by(w.select("dominio", "fetched_at", "request_id", "success", "body"), ["dominio"],
                       ["fetched_at", "request_id"])
    doc = F.from_json("body", WHOIS_JSON)
    ok = F.col("success") & is_json_object("body")
    first_non_empty = F.coalesce(*[F.when(doc[f] != "", doc[f]) for f in ("registrant_name", "org", "name")])
    return latest.select("dominio", ok.alias("success"),
                         F.when(ok, strip(first_non_empty)).alias("registrant"),
                         F.when(ok, doc["registrar"]).alias("registrar"),
                         F.when(ok, doc["creation_date"]).alias("creation_date"))


def whois_matches(records: DataFrame, companies: DataFrame, threshold: float = WHOIS_THRESHOLD,
                  metric: str = "levenshtein") -> DataFrame:
    """(dominio, rut, matched_name, score) per successful domain."""
    trade = F.col("nombre_fantasia")
    comp = unserved(companies).select("rut", F.when(trade.isNotNull(), trade).otherwise(F.col("razon_social"))
                                      .alias("search_name"), "razon_social")
    comp = comp.withColumn("skey", name_key("search_name")).withColumn("lkey", name_key("razon_social"))
    regs = records.where(F.col("success") & (F.length("registrant") >= 3)) \
        .withColumn("rkey", name_key("registrant")).where(F.col("rkey") != "")
    comp_keys = comp.select("rut", F.col("skey").alias("k")).unionByName(comp.select("rut", F.col("lkey").alias("k"))) \
        .where(F.col("k") != "").distinct().hint("merge")
    exact = regs.join(comp_keys, regs["rkey"] == comp_keys["k"]).select("dominio", "rut", F.lit(1.0).alias("score"))
    exact = best_per_group(exact, ["dominio"], [F.col("rut")], ["rut", "score"])
    rest = regs.join(exact.select("dominio"), "dominio", "left_anti") \
        .where(F.length(F.replace(F.col("rkey"), F.lit(" "), F.lit(""))) >= SHORT_KEY)
    pairs = similarity_join(rest.select("dominio", "rkey"), comp.select("rut", "skey"), threshold,
                            left_id="dominio", left_key="rkey", right_id="rut", right_key="skey", metric=metric)
    fuzzy = best_per_group(pairs.select("dominio", "rut", "score"), ["dominio"], [-F.col("score"), F.col("rut")],
                           ["rut", "score"])
    found = exact.unionByName(fuzzy)
    return found.join(comp.select("rut", F.col("search_name").alias("matched_name")), "rut")


def match_whois_domains_frame(responses: DataFrame, companies: DataFrame,
                              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    rec = whois_records(responses)
    m = whois_matches(rec, companies)
    out = rec.join(m, "dominio", "left")
    return out.select("dominio", "registrant", "registrar", "creation_date", "success",
                      F.col("rut").alias("matched_rut"), "matched_name", _score3(F.col("score")).alias("match_score"),
                      ts(as_of).alias("processed_at"))


def match_whois_domains(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """WHOIS results table: each looked-up domain and its matched company."""
    t = Tables(spark, folder)
    return match_whois_domains_frame(t.responses, t.companies, as_of)


def whois_proposals(responses: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company, its best-scoring WHOIS domain (then smallest). Ranks the
    unrounded score; the confidence is rounded."""
    m = whois_matches(whois_records(responses), companies).select("rut", F.col("dominio").alias("domain"), "score")
    best = best_per_group(m, ["rut"], [-F.col("score"), F.col("domain")], ["domain", "score"])
    return best.select("rut", "domain", _score3(F.col("score")).alias("confidence"))


# ------------------------------------------------------------- web search

def search_query(name) -> Column:
    """'"<name>" Chile' from word characters, spaces, '.' and '-'; null when
    nothing is left."""
    cleaned = strip(F.regexp_replace(name, r"(?U)[^\w\s.\-]", ""))
    return F.when(cleaned != "", F.concat(F.lit('"'), cleaned, F.lit('" Chile')))


def search_outcomes(companies: DataFrame, responses: DataFrame, latest_only: bool = True) -> DataFrame:
    """Per search response of a company: query, hits, best domain, score and
    status ('found', 'not_found', 'skipped', 'error')."""
    trade = F.col("nombre_fantasia")
    comp = companies.select("rut", F.when(trade.isNotNull() & (trade != ""), trade)
                            .otherwise(F.col("razon_social")).alias("name"))
    s = responses.where(F.col("service") == "search").select(
        F.col("request_key").alias("rut"), "request_id", "fetched_at", "success", "body")
    if latest_only:
        s = latest_by(s, ["rut"], ["fetched_at", "request_id"])
    j = s.join(comp, "rut")
    ok = F.coalesce(F.col("success") & is_json_array("body"), F.lit(False))
    hits = F.slice(F.from_json("body", SEARCH_JSON), 1, SEARCH_HITS)
    j = j.select("rut", "request_id", "fetched_at", "name", search_query(F.col("name")).alias("query"),
                 ok.alias("ok"), F.when(ok, hits).alias("hits"))
    ex = j.where(F.col("ok") & F.col("query").isNotNull()).select(
        "request_id", "name", F.posexplode("hits").alias("pos", "h"))
    ex = ex.select("request_id", "pos", url_domain(F.col("h.href")).alias("domain"),
                   F.coalesce(F.lower(F.col("h.title")).contains(F.lower(F.col("name"))), F.lit(False)).alias("th")) \
        .where(F.col("domain").isNotNull())
    per = ex.groupBy("request_id", "domain").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("th").alias("t"), F.min("pos").alias("first"))
    suffix = F.when(F.col("domain").endswith(".cl"), 10).when(F.col("domain").endswith(".com"), 5).otherwise(0)
    per = per.withColumn("score", F.least(F.col("n") * 15, F.lit(45)) + F.least(F.col("t") * 25, F.lit(40)) + suffix)
    best = best_per_group(per, ["request_id"], [-F.col("score"), F.col("first")], ["domain", "score"])
    out = j.join(best, "request_id", "left")
    status = (F.when(F.col("query").isNull(), F.lit("skipped"))
              .when(~F.col("ok"), F.lit("error"))
              .when(F.coalesce(F.col("score"), F.lit(0)) >= SEARCH_FOUND, F.lit("found"))
              .otherwise(F.lit("not_found")))
    searched = F.col("query").isNotNull() & F.col("ok")
    return out.select("rut", "request_id", "fetched_at", F.substring("query", 1, 255).alias("query"), "hits",
                      F.when(searched, F.col("domain")).alias("dominio_encontrado"),
                      F.when(searched, (F.coalesce(F.col("score"), F.lit(0)) / 100).cast("decimal(3,2)"))
                      .alias("confianza_score"),
                      status.alias("status"))


def find_domains_by_search_frame(companies: DataFrame, responses: DataFrame) -> DataFrame:
    o = search_outcomes(unserved(companies), responses)
    return o.select("rut", "query", "dominio_encontrado", "confianza_score", "status")


def search_proposals(companies: DataFrame, responses: DataFrame) -> DataFrame:
    """(rut, domain, confidence) of the unserved companies whose search found a domain."""
    return find_domains_by_search_frame(companies, responses).where(F.col("status") == "found").select(
        "rut", F.col("dominio_encontrado").alias("domain"), F.col("confianza_score").cast("decimal(4,3)").alias("confidence"))


def find_domains_by_search(spark: SparkSession, folder: str) -> DataFrame:
    """Web-search outcome per unserved company with its chosen domain."""
    t = Tables(spark, folder)
    return find_domains_by_search_frame(t.companies, t.responses)


def search_audit_rows(companies: DataFrame, responses: DataFrame) -> DataFrame:
    """One audit row per search response of a directory company."""
    o = search_outcomes(companies, responses, latest_only=False)
    return o.select(F.col("request_id").alias("id"), "rut", "query", "hits", "dominio_encontrado",
                    "confianza_score", "status", F.col("fetched_at").alias("fecha_busqueda"))


# ------------------------------------------------------------------ email

def backfill_email_domains(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Missing directory domains filled from stored contact emails."""
    c = Tables(spark, folder).companies
    d = email_domain("email_contacto")
    missing = F.coalesce(strip("dominio_web") == "", F.lit(True))
    return c.where(missing & d.isNotNull()).select(
        "rut", "email_contacto", d.alias("dominio_web"), F.lit("EMAIL").alias("dominio_web_fuente"),
        ts(as_of).alias("last_updated"))


def stored_domain(c="dominio_web") -> Column:
    d = F.regexp_replace(F.lower(strip(c)), r"^www\.", "")
    return F.when(d != "", d)


def email_domain_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose stored domain differs from their email's domain."""
    c = Tables(spark, folder).companies
    s, e = stored_domain(), email_domain("email_contacto")
    return c.where(s.isNotNull() & e.isNotNull() & (s != e)).select(
        "rut", s.alias("dominio_web"), e.alias("email_domain"), "dominio_web_fuente")


# -------------------------------------------------------------- waterfall

def domain_waterfall_frame(companies: DataFrame, domain_feed: DataFrame, responses: DataFrame) -> DataFrame:
    """One domain per company by tiers of trust: existing, email, WHOIS,
    feed, web search; each tier sees only what earlier tiers left. The set
    of companies left is checkpointed after each tier, since every tier
    reads it several times and its lineage grows with each anti-join."""
    existing = companies.where(F.coalesce(strip("dominio_web") != "", F.lit(False))).select(
        "rut", strip("dominio_web").alias("dominio_web"), F.lit("EXISTING").alias("source"),
        F.col("dominio_web_confidence").alias("confidence"))
    email = companies.join(existing.select("rut"), "rut", "left_anti").where(F.col("status") == "ACTIVE").select(
        "rut", email_domain("email_contacto").alias("dominio_web")).where(F.col("dominio_web").isNotNull()) \
        .select("rut", "dominio_web", F.lit("EMAIL").alias("source"), F.lit(None).cast("decimal(4,3)").alias("confidence"))
    served = materialized(existing.unionByName(email))
    # Remaining companies are unserved here: their stored domain is blank.
    left = materialized(companies.join(served.select("rut"), "rut", "left_anti")
                  .withColumn("dominio_web", F.lit(None).cast("string")))
    whois = materialized(whois_proposals(responses, left).select(
        "rut", F.col("domain").alias("dominio_web"), F.lit("NIC_WHOIS").alias("source"), "confidence"))
    left = materialized(left.join(whois.select("rut"), "rut", "left_anti"))
    feed = materialized(match_feed_domains_frame(left, domain_feed).select(
        "rut", F.col("domain").alias("dominio_web"), F.lit("NIC_CHILE").alias("source"), "confidence"))
    left = materialized(left.join(feed.select("rut"), "rut", "left_anti"))
    web = search_proposals(left, responses).select(
        "rut", F.col("domain").alias("dominio_web"), F.lit("DDGS").alias("source"), "confidence")
    tiers = served.unionByName(whois).unionByName(feed).unionByName(web)
    return companies.select("rut").join(tiers, "rut", "left")


def domain_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """At most one domain per company with its provenance."""
    t = Tables(spark, folder)
    return domain_waterfall_frame(t.companies, t.domain_feed, t.responses)


def domain_evidence_frame(companies: DataFrame, domain_feed: DataFrame, responses: DataFrame) -> DataFrame:
    """(rut, domain, source, confidence, support): every domain that a source
    names for an ACTIVE company. Each source is asked about all of them, as if
    none had a domain; support counts the sources that agree, besides the
    stored domain itself."""
    active = companies.where(F.col("status") == "ACTIVE")
    open_ = active.withColumn("dominio_web", F.lit(None).cast("string"))
    named = {
        "EXISTING": active.select("rut", F.col("dominio_web").alias("domain"), F.col("dominio_web_confidence").alias("c")),
        "EMAIL": active.select("rut", email_domain("email_contacto").alias("domain"), F.lit(None).alias("c")),
        "NIC_WHOIS": whois_matches(whois_records(responses), open_).select(
            "rut", F.col("dominio").alias("domain"), _score3(F.col("score")).alias("c")),
        "NIC_CHILE": match_feed_domains_frame(open_, domain_feed).select("rut", "domain", F.col("confidence").alias("c")),
        "DDGS": search_proposals(open_, responses).withColumnRenamed("confidence", "c"),
    }
    rows = [df.select("rut", stored_domain("domain").alias("domain"), F.lit(source).alias("source"),
                      F.col("c").cast("decimal(4,3)").alias("confidence")) for source, df in named.items()]
    found = reduce(DataFrame.unionByName, rows).where(F.col("domain") != "-")
    found = found.groupBy("rut", "domain", "source").agg(F.max("confidence").alias("confidence"))
    # At most one row per source is left for each company and domain.
    return found.withColumn("support", F.count_if(F.col("source") != "EXISTING").over(
        Window.partitionBy("rut", "domain")))


def domain_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources name which domain for each active company."""
    t = Tables(spark, folder)
    return domain_evidence_frame(t.companies, t.domain_feed, t.responses)


# ----------------------------------------------------------- candidate lists

def _candidate_names(companies: DataFrame) -> DataFrame:
    trade = strip("nombre_fantasia")
    name = F.when(trade != "", trade).otherwise(F.col("razon_social"))
    return unserved(companies).select("rut", name.alias("name")).where(F.col("name").isNotNull()) \
        .withColumn("key", name_key("name"))


def ranked_candidates(names: DataFrame, domain_feed: DataFrame, threshold: float, k: int) -> DataFrame:
    """(rut, rank, domain, score): up to k new domains that hold a keyword of
    the name, for each of `names` (rut, name, key), most similar first."""
    names = names.where((F.length("name") >= 3) & F.col("rut").isNotNull())
    domains = feed_domains(domain_feed)
    keywords = names.select("name", "key", F.explode(name_keywords(F.col("name"))).alias("keyword")).distinct()
    bases = domains.select("base").distinct().withColumn("bkey", name_key("base"))
    similar = name_similarity(F.col("key"), F.col("bkey")) >= threshold
    near = containing_texts(keywords, bases, similar, text_col="base").select("name", "key", "base", "bkey").distinct()
    scored = near.join(names.select("rut", "name"), "name").join(domains, "base") \
        .select("rut", "domain", similarity_exact("key", "bkey").alias("score"))
    ranked = top_k_per_group(scored, ["rut"], [F.col("score").desc(), F.col("domain").asc()], k)
    return ranked.select("rut", F.col("rank").cast("int"), "domain", "score")


def top_domain_candidates(spark: SparkSession, folder: str, threshold: float = 0.75, k: int = 5) -> DataFrame:
    """Up to k likely new domains per unserved company, by similarity."""
    t = Tables(spark, folder)
    return ranked_candidates(_candidate_names(t.companies), t.domain_feed, threshold, k)


def domains_for_names_frame(names: DataFrame, domain_feed: DataFrame, threshold: float = 0.75,
                            limit: int = 5) -> DataFrame:
    """(name, rank, domain, score): up to `limit` likely new domains for each
    distinct `name` as a user types it, known to the directory or not. Names
    without letters or digits, and those under 3 characters, get none."""
    if not 1 <= limit <= 20:
        raise ValueError("limit must be from 1 to 20")
    typed = names.select(F.col("name").alias("rut"), "name", name_key("name").alias("key")) \
        .where(F.col("key") != "").distinct()
    return ranked_candidates(typed, domain_feed, threshold, limit).withColumnRenamed("rut", "name")


def domains_for_names(spark: SparkSession, folder: str) -> DataFrame:
    """Likely new domains for every supplier name of the procurement archives."""
    t = Tables(spark, folder)
    return domains_for_names_frame(t.order_lines.select(strip("nombre_proveedor").alias("name")), t.domain_feed)


def top_domain_candidates_wide(spark: SparkSession, folder: str, threshold: float = 0.72, k: int = 10,
                               min_candidates: int = 10) -> DataFrame:
    """Up to k likely domains per unserved company; names with few keyword
    candidates are scored against every feed domain through the similarity
    join, which finds every pair above the threshold without a cross join."""
    t = Tables(spark, folder)
    domains = feed_domains(t.domain_feed).withColumn("bkey", name_key("base"))
    names = _candidate_names(t.companies)
    cands = name_candidates(names, domains.select("domain", "base"), "name")
    counts = cands.groupBy("rut").agg(F.count(F.lit(1)).alias("n"))
    rich = names.join(counts.where(F.col("n") >= min_candidates).select("rut"), "rut", "left_semi").hint("merge")
    sparse = names.join(rich.select("rut"), "rut", "left_anti")
    rich_scored = cands.join(rich.select("rut", "key"), "rut") \
        .where(name_similarity(F.col("key"), name_key("base")) >= threshold) \
        .select("rut", "domain", similarity_exact(F.col("key"), name_key("base")).alias("score"))
    sparse_scored = similarity_join(sparse.select("rut", "key"), domains.select("domain", "bkey"), threshold,
                                    left_id="rut", left_key="key", right_id="domain", right_key="bkey") \
        .select("rut", "domain", similarity_exact("lkey", "rkey").alias("score"))
    # Two empty keys score 1; the similarity join skips empty keys, so
    # those pairs come from an equi-join on the empty key.
    empty = sparse.where(F.col("key") == "").join(domains, sparse["key"] == domains["bkey"]) \
        .select("rut", "domain", F.lit(1.0).alias("score"))
    scored = rich_scored.unionByName(sparse_scored).unionByName(empty)
    ranked = top_k_per_group(scored, ["rut"], [F.col("score").desc(), F.col("domain").asc()], k)
    return ranked.select("rut", F.col("rank").cast("int"), "domain", "score")


def unmatched_new_domains(spark: SparkSession, folder: str) -> DataFrame:
    """New domains that no company holds or would be matched to."""
    t = Tables(spark, folder)
    domains = feed_domains(t.domain_feed)
    held = t.companies.select(stored_domain().alias("domain")).where(F.col("domain").isNotNull())
    assigned = feed_matches(t.companies, domains).select("domain")
    rest = domains.join(held, "domain", "left_anti").join(assigned, "domain", "left_anti")
    f = t.domain_feed.select(F.lower(strip("nombre_dominio")).alias("domain"), "feed_file", "fecha_inscripcion")
    stats = f.groupBy("domain").agg(F.min(parse_order_timestamp("fecha_inscripcion")).alias("first_registered"),
                                    F.count_distinct("feed_file").alias("lists"))
    return rest.join(stats, "domain").select("domain", "base", "first_registered", "lists")


def approx_name_matches(spark: SparkSession, folder: str, threshold: float = 0.90) -> DataFrame:
    """Legal-name keys against new domain base keys at similarity >= 0.90.
    The blocked similarity join is lossless, so this returns the exact set."""
    t = Tables(spark, folder)
    domains = feed_domains(t.domain_feed).withColumn("bkey", name_key("base"))
    comp = t.companies.select("rut", name_key("razon_social").alias("key"))
    pairs = similarity_join(comp, domains.select("domain", "bkey"), threshold,
                            left_id="rut", left_key="key", right_id="domain", right_key="bkey")
    return pairs.select("rut", "domain", F.round("score", 3).alias("score"))


# DuckDB statements of the same results over tables registered by name;
# tests compare the jobs with them.

_EMAIL_DOMAIN_SQL = r"""CASE WHEN contains(email_contacto, '@')
       AND lower(regexp_replace(regexp_extract(email_contacto, '([^@]*)$', 1), '^\s+|\s+$', '', 'g'))
           NOT IN ('gmail.com', 'hotmail.com', 'yahoo.com', 'outlook.com', 'live.com', 'icloud.com')
  THEN lower(regexp_replace(regexp_extract(email_contacto, '([^@]*)$', 1), '^\s+|\s+$', '', 'g')) END"""

EMAIL_BACKFILL_SQL = r"""
SELECT rut, email_contacto, {d} AS dominio_web, 'EMAIL' AS dominio_web_fuente,
       TIMESTAMP '2025-01-15 00:00:00' AS last_updated
FROM companies
WHERE coalesce(regexp_replace(dominio_web, '^\s+|\s+$', '', 'g') = '', true) AND {d} IS NOT NULL
""".format(d=_EMAIL_DOMAIN_SQL)

DOMAIN_CONFLICTS_SQL = r"""
WITH c AS (SELECT rut, dominio_web_fuente, {d} AS email_domain,
                  nullif(regexp_replace(lower(regexp_replace(dominio_web, '^\s+|\s+$', '', 'g')), '^www\.', ''), '') AS s
           FROM companies)
SELECT rut, s AS dominio_web, email_domain, dominio_web_fuente FROM c
WHERE s IS NOT NULL AND email_domain IS NOT NULL AND s <> email_domain
""".format(d=_EMAIL_DOMAIN_SQL)
