"""Answers to a whole log of directory searches in one run.

Each distinct filter is resolved once for all searches that use it, by joins on
words, values or letter sequences. A search's companies are those that all its
filters have found. Whether a field has a value is checked on these companies
only; searches that ask for nothing else share the first companies of each kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from padron.functions.fold import collated
from padron.functions.text import has_value, strip
from padron.operators.containment import keyword_containment
from padron.operators.ranking import top_k_per_group
from padron.plans.common import Tables
from padron.plans.directory import CONDITIONS, FILTER_FIELDS, is_provider, words

MOST_ROWS = 500


def searches_by_first_word(companies: DataFrame) -> DataFrame:
    """For each first word of a legal name two searches: A for names with the word and a web domain, as JSON,
    and B with this JSON cut off, so that its own filter counts."""
    word = companies.select(F.regexp_extract("razon_social", r"^\s*(\S+)", 1).alias("w")).where("w != ''").distinct()
    contains = F.struct(F.lit("razon_social").alias("field"), F.lit("contains").alias("condition"), F.col("w").alias("q"))
    domain = F.struct(F.lit("dominio_web").alias("field"), F.lit("has_value").alias("condition"), F.lit(None).cast("string").alias("q"))
    text = F.to_json(F.array(contains, domain))
    kinds = F.array(F.struct(F.concat(F.lit("A"), "w").alias("search_id"), text.alias("filters")),
                    F.struct(F.concat(F.lit("B"), "w").alias("search_id"), F.substring(text, F.lit(1), F.length(text) - 1).alias("filters")))
    return word.select("w", F.inline(kinds)).select("search_id", "filters", F.lit("razon_social").alias("field"), F.lit("contains").alias("condition"),
                                                    F.col("w").alias("q"), F.lit(False).alias("provider_only"))


def search_filters(searches: DataFrame) -> DataFrame:
    """(search_id, provider_only, field, condition, term), one row per filter that has a term or needs none."""
    parts = F.filter(F.expr("try_variant_get(try_parse_json(filters), '$', 'array<variant>')"),
                     lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    part = lambda v, name: F.try_variant_get(v, f"$.{name}", "string").alias(name)
    listed = F.transform(parts, lambda v: F.struct(part(v, "field"), part(v, "condition"), part(v, "q")))
    own = F.array(F.struct("field", "condition", "q"))
    rows = searches.select("search_id", F.coalesce("provider_only", F.lit(False)).alias("provider_only"),
                           F.explode(F.when(F.size(listed) > 0, listed).otherwise(own)).alias("f"))
    known = lambda c, values, usual: F.when(c.isin(*values), c).otherwise(usual)
    rows = rows.select("search_id", "provider_only", known(F.col("f.field"), FILTER_FIELDS, "razon_social").alias("field"),
                       known(F.col("f.condition"), CONDITIONS, "contains").alias("condition"),
                       F.coalesce(strip("f.q"), F.lit("")).alias("term"))
    long = F.length(F.regexp_replace("term", r"[^\p{L}\p{N}]", "")) >= 3
    by_words = (F.col("field") == "razon_social") & (F.col("condition") == "contains") & long
    return rows.where((F.col("condition") == "has_value") | (F.col("term") != "")) \
        .withColumn("condition", F.when(by_words, "words").otherwise(F.col("condition")))


def total(scores: Column) -> Column:
    """Sum in a fixed order, so that equal scores stay equal."""
    return F.aggregate(F.array_sort(scores), F.lit(0.0), lambda a, b: a + b)


def hits_by_words(companies: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, rut, score): names that hold any word of a term, by word frequency and rarity."""
    names = companies.select("rut", F.explode(words(F.col("razon_social"))).alias("w")).groupBy("rut", "w").agg(F.count("*").alias("tf"))
    weights = names.groupBy("w").agg(F.count("*").alias("names")).crossJoin(companies.agg(F.count("*").alias("n"))) \
        .select("w", F.log(F.col("n") / F.col("names")).alias("weight"))     # the right side is one row
    asked = terms.select("term", F.explode(F.array_distinct(words(F.col("term")))).alias("w")).join(weights, "w")
    return asked.join(names, "w").groupBy("term", "rut").agg(total(F.collect_list(F.col("tf") * F.col("weight"))).alias("score"))


def hits_by_value(companies: DataFrame, filters: DataFrame) -> DataFrame:
    """(field, condition, term, rut) for equal values, beginnings and contained texts, whatever the case and accents."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FILTER_FIELDS])
    values = companies.select("rut", F.inline(fields)).where(F.col("value").isNotNull())
    asked = filters.select("field", "condition", "term").distinct()
    values = values.join(F.broadcast(asked.select("field").distinct()), "field").withColumn("value", collated("value"))     # one row per field
    same = asked.where("condition = 'exact'").join(values.withColumnRenamed("field", "of"), (F.col("field") == F.col("of"))
                                                   & (collated("term") == F.col("value")))
    parts = asked.where("condition IN ('starts_with', 'contains')")
    pairs = keyword_containment(parts.select(collated("term").alias("keyword")), values.select(F.col("value").alias("text")))
    inside = parts.join(pairs, collated("term") == F.col("keyword")) \
        .where((F.col("condition") == "contains") | F.col("text").startswith(F.col("keyword"))) \
        .join(values.withColumnRenamed("field", "of"), (F.col("field") == F.col("of")) & (F.col("text") == F.col("value")))
    columns = ["field", "condition", "term", "rut"]
    return same.select(*columns).unionByName(inside.select(*columns)).distinct()


def answers(companies: DataFrame, searches: DataFrame, limit: int = MOST_ROWS) -> DataFrame:
    """(search_id, rank, rut): what each search finds, best first, at most `limit` rows.

    `searches`: search_id, filters (a JSON list of objects with field, condition and q), and field, condition
    and q of a single filter that counts if `filters` holds none; provider_only.
    """
    filters = search_filters(searches)
    bit = sum((F.when(F.col("field") == f, 1 << k).otherwise(0) for k, f in enumerate(FILTER_FIELDS)), F.lit(0))
    searching = F.col("condition") != "has_value"
    needs = filters.groupBy("search_id", "provider_only").agg(
        F.count_if(searching).alias("parts"), F.bit_or(F.when(searching, 0).otherwise(bit)).alias("needed"))
    filled = sum((F.when(has_value(F.col(f)), 1 << k).otherwise(0) for k, f in enumerate(FILTER_FIELDS)), F.lit(0))
    kinds = companies.select("rut", filled.alias("filled"), is_provider().alias("provider"))
    fits = (F.col("filled").bitwiseAND(F.col("needed")) == F.col("needed")) & (F.col("provider") | ~F.col("provider_only"))

    texts = filters.where("condition = 'words'")
    scored = texts.join(hits_by_words(companies, texts.select("term").distinct()), "term").select("search_id", "rut", "score")
    others = filters.where("condition NOT IN ('words', 'has_value')")
    plain = others.join(hits_by_value(companies, others), ["field", "condition", "term"]).select("search_id", "rut", F.lit(0.0).alias("score"))
    found = scored.unionByName(plain).groupBy("search_id", "rut").agg(F.count("*").alias("matched"), total(F.collect_list("score")).alias("score"))
    found = found.join(needs, "search_id").where("matched = parts").join(kinds, "rut").where(fits).select("search_id", "rut", "score")

    # There are at most 1,024 kinds of companies and as many kinds of searches that only ask for values.
    first = top_k_per_group(kinds, ["filled", "provider"], [F.col("rut")], limit)
    only = needs.where("parts = 0")
    asked = only.select("needed", "provider_only").distinct()
    shown = asked.join(F.broadcast(first.select("filled", "provider").distinct()), fits).join(first.drop("rank"), ["filled", "provider"])
    shown = top_k_per_group(shown, ["needed", "provider_only"], [F.col("rut")], limit).drop("rank")
    listed = only.join(shown, ["needed", "provider_only"]).select("search_id", "rut", F.lit(0.0).alias("score"))

    ranked = top_k_per_group(found.unionByName(listed), ["search_id"], [F.desc("score"), F.col("rut")], limit)
    return ranked.select("search_id", F.col("rank").cast("int").alias("rank"), "rut")


def fruitless_searches(searches: DataFrame, answered: DataFrame) -> DataFrame:
    """The searches that found nothing."""
    return searches.join(answered.select("search_id").distinct(), "search_id", "left_anti")


def answer_searches(spark: SparkSession, folder: str, searches: DataFrame | None = None) -> DataFrame:
    """What users find with each search of a log, by default one made of the first words of legal names."""
    companies = Tables(spark, folder).companies
    return answers(companies, searches_by_first_word(companies) if searches is None else searches)
