"""Name keys for fuzzy matching and the keywords used to block candidates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from padron.functions.text import _col

# Accented letters folded by the name key (other accents stay).
KEY_ACCENTS_FROM = "áéíóúñü"
KEY_ACCENTS_TO = "aeiounu"

# Legal-form substrings deleted from the key, in this order, even inside words.
KEY_LEGAL_SUBSTRINGS = ["spa", "limitada", "ltda", "sociedad", "por acciones"]

# Stop words dropped from trade-name keywords: legal forms, then function words.
KEYWORD_STOP_WORDS = [
    "corporacion", "corporación", "e.i", "eirl", "group", "grupo", "holding", "limitada",
    "ltada", "ltda", "s.a", "sa", "spa", "srl",
    "con", "de", "del", "el", "en", "la", "las", "los", "para", "por", "un", "una", "y",
]


def name_key(c) -> Column:
    """Matching key: null gives ''; lower-case; fold the listed accents;
    delete the legal-form substrings; keep only Unicode letters, digits and
    white space; collapse white space and strip."""
    s = F.translate(F.lower(F.coalesce(_col(c), F.lit(""))), KEY_ACCENTS_FROM, KEY_ACCENTS_TO)
    for word in KEY_LEGAL_SUBSTRINGS:
        s = F.replace(s, F.lit(word), F.lit(""))
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{Nd}\s]", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.regexp_replace(s, r"^ | $", "")


def name_keywords(c, stop_words: list[str] | None = None) -> Column:
    """Distinct blocking keywords of a raw name: lower-case without accent
    folding, split on white space, keep tokens longer than two characters,
    strip '.,-_' at both ends, drop empty tokens and stop words."""
    stops = F.array(*[F.lit(w) for w in (stop_words if stop_words is not None else KEYWORD_STOP_WORDS)])
    tokens = F.split(F.lower(_col(c)), r"(?U)\s+")
    tokens = F.filter(tokens, lambda t: F.length(t) > 2)
    tokens = F.transform(tokens, lambda t: F.regexp_replace(t, r"^[.,\-_]+|[.,\-_]+$", ""))
    tokens = F.filter(tokens, lambda t: (t != "") & ~F.array_contains(stops, t))
    return F.array_distinct(tokens)
