"""padron: a Spark-native company directory built from open data.

The package loads registry, tax-activity, procurement, trademark and domain
files, links records that share no key through blocked fuzzy name matching,
merges every source into one row per company with explicit survivorship
rules, and answers lookups, searches and reports, as DataFrame and
Structured Streaming jobs.

Layout:
    functions  column expressions (tax ids, name keys, amounts, dates, domains)
    sources    table readers and parsers of raw lines and fetched JSON bodies
    operators  reusable DataFrame operators (similarity join, merges, graphs)
    plans      the jobs: one function per query, taking (spark, folder)
    streaming  Structured Streaming versions of the recurring loads
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
