"""Text helpers: white-space stripping as Python does it, blank tests and the
fill rule that merges never-overwriting updates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space at either end (Spark's trim only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip(c)
    return F.when(s != "", s)


def is_blank(c) -> Column:
    """True when the value is null or only white space."""
    return F.coalesce(strip(c) == "", F.lit(True))


def has_value(c) -> Column:
    """A real value: not null and, stripped, neither '' nor '-'."""
    s = strip(c)
    return F.coalesce(~s.isin("", "-"), F.lit(False))


def fill(old, new) -> Column:
    """Never overwrite: keep the stripped old value unless it is null or '',
    else take the new one. '-' counts as a value."""
    o = strip(old)
    return F.when(o.isNotNull() & (o != ""), o).otherwise(_col(new))


def cut(c, n: int) -> Column:
    """First n characters."""
    return F.substring(_col(c), 1, n)
