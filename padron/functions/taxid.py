"""Chilean tax id (RUT) cleaning into the shared 'body-DV' join key.

Three spellings arrive: raw ids in files, ids typed by users (lookup) and
separate body / check-digit columns. None of the cleaners verifies the check
digit; rut_check_digit computes it for audits.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from padron.functions.text import strip, _col


def _hyphenate(s: Column) -> Column:
    n = F.length(s)
    return F.concat(s.substr(F.lit(1), n - 1), F.lit("-"), s.substr(n, F.lit(1)))


def rut_file(c) -> Column:
    """File mode: upper-case, delete dots and spaces, strip; empty gives null.
    Without a hyphen and longer than one character, a hyphen goes before the
    last character; an existing hyphen stays where it is."""
    s = strip(F.translate(F.upper(_col(c)), ". ", ""))
    return (F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(~s.contains("-") & (F.length(s) > 1), _hyphenate(s))
            .otherwise(s))


def rut_lookup(c) -> Column:
    """Lookup mode: upper-case, delete dots, spaces and hyphens, strip; under
    two characters gives null; otherwise always hyphenated before the last."""
    s = strip(F.translate(F.upper(_col(c)), ". -", ""))
    return F.when(F.length(s) >= 2, _hyphenate(s))


def rut_from_parts(body, dv) -> Column:
    """Split columns: stripped body, '-', stripped upper-case check digit."""
    return F.concat(strip(body), F.lit("-"), F.upper(strip(dv)))


def rut_check_digit(body) -> Column:
    """Expected modulo-11 check digit of a body of digits: weights 2..7 from
    the right, r = 11 - sum mod 11; 11 gives '0' and 10 gives 'K'."""
    digits = F.reverse(F.split(_col(body), ""))
    total = F.aggregate(
        F.transform(digits, lambda d, i: d.cast("int") * ((i % 6) + 2)),
        F.lit(0), lambda acc, x: acc + x)
    r = F.lit(11) - (total % 11)
    return (F.when(r == 11, F.lit("0"))
            .when(r == 10, F.lit("K"))
            .otherwise(r.cast("string")))
