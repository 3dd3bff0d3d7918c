"""Date and time texts of the sources, parsed into time-zone free values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from padron.functions.text import strip, _col

# Activity date spellings, tried in this order: day-month-year, year-month-day,
# day/month/year, each with one or two digit day and month and a 4-digit year.
_ACTIVITY_PATTERNS = [
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", (3, 2, 1)),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 2, 1)),
]


def _make_date(s: Column, pattern: str, order: tuple[int, int, int]) -> Column:
    y, m, d = (F.regexp_extract(s, pattern, g).cast("int") for g in order)
    return F.when(s.rlike(pattern) & (y >= 1), F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def parse_activity_date(c) -> Column:
    """First of the activity date patterns that gives a valid calendar date."""
    s = strip(c)
    return F.coalesce(*[_make_date(s, p, o) for p, o in _ACTIVITY_PATTERNS])


def _timestamp(s: Column, between: str) -> Column:
    """Time 'yyyy-MM-dd', `between`, 'HH:mm:ss'. One pattern tests the spelling and Spark's cast reads the numbers:
    a pattern for each part would be searched many times per row."""
    spelled = s.rlike(rf"^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{between}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$")
    return F.when(spelled, F.substring(s, 1, 19).try_cast("timestamp_ntz"))


def parse_order_timestamp(c) -> Column:
    """Order creation time: cut at the first '.', strip, 'yyyy-MM-dd HH:mm:ss'."""
    s = F.substring_index(_col(c), ".", 1)
    # Few texts have white space around them, and only those are stripped.
    return F.coalesce(_timestamp(s, " "), _timestamp(strip(s), " "))


def parse_iso_timestamp(c) -> Column:
    """ISO time 'yyyy-MM-ddTHH:mm:ss'; any other text gives null."""
    return _timestamp(_col(c), "T")
