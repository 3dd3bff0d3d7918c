"""Similarity of two name keys: Levenshtein (1 - distance / longer length) or
indel (twice the longest common subsequence / sum of the lengths)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from padron.functions.text import _col


def common_subsequence(a, b) -> Column:
    """Length of the longest common subsequence of two texts that are not empty."""
    a, b = _col(a), _col(b)

    def next_row(row: Column, i: Column) -> Column:
        letter = a.substr(i, F.lit(1))
        return F.aggregate(F.sequence(F.lit(1), F.length(b)), F.array(F.lit(0)), lambda new, j: F.concat(new, F.array(
            F.when(b.substr(j, F.lit(1)) == letter, F.get(row, j - 1) + 1)
            .otherwise(F.greatest(F.get(row, j), F.element_at(new, -1))))))
    start = F.array_repeat(F.lit(0), F.length(b) + 1)
    return F.element_at(F.aggregate(F.sequence(F.lit(1), F.length(a)), start, next_row), -1)


def name_similarity(a, b, metric: str = "levenshtein") -> Column:
    """Similarity of two keys in [0, 1]: both empty gives 1, one empty 0. `levenshtein` is
    1 - distance / max(length), unrounded; `indel` is rounded half-up to 3 places."""
    if metric not in ("levenshtein", "indel"):
        raise ValueError(f"unknown metric {metric}")
    a, b = _col(a), _col(b)
    m, n = F.length(a), F.length(b)
    if metric == "indel":
        score = F.round((2 * common_subsequence(a, b)).cast("decimal(10,0)") / (m + n).cast("decimal(10,0)"), 3).cast("double")
    else:
        score = F.lit(1.0) - F.levenshtein(a, b) / F.greatest(m, n)
    return F.when((m == 0) & (n == 0), F.lit(1.0)).when((m == 0) | (n == 0), F.lit(0.0)).otherwise(score)


def letter_signature(c) -> Column:
    """How often a key has each character, up to four times, as the bits of two numbers: `few` for the first and
    second time, `more` for the third and fourth. Characters whose codes are equal modulo 31 share their bits;
    small Latin letters don't share with each other.

    An edit changes the count of at most one character down and of one up, so it clears at most one
    bit and sets at most one."""
    none = F.lit(0).cast("bigint")

    def add(bits: Column, letter: Column) -> Column:
        few, more = bits["few"], bits["more"]
        once = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.ascii(letter), F.lit(31)))
        again = F.shiftleft(once, 31)
        twice = few.bitwiseAND(again) != 0
        return F.struct(
            few.bitwiseOR(F.when(few.bitwiseAND(once) != 0, again).otherwise(once)).alias("few"),
            more.bitwiseOR(F.when(~twice, none).when(more.bitwiseAND(once) != 0, again).otherwise(once)).alias("more"))
    return F.aggregate(F.split(_col(c), ""), F.struct(none.alias("few"), none.alias("more")), add)


def _lost(a: Column, b: Column) -> Column:
    """How many bits of signature a are not in b."""
    return F.bit_count(a["few"].bitwiseAND(F.bitwise_not(b["few"]))) + F.bit_count(a["more"].bitwiseAND(F.bitwise_not(b["more"])))


def within_edits(a: Column, b: Column, edits: Column) -> Column:
    """False if two signatures show that more than `edits` edits lie between their keys."""
    return (_lost(a, b) <= edits) & (_lost(b, a) <= edits)


def within_indels(a: Column, b: Column, m: Column, n: Column, edits: Column) -> Column:
    """As within_edits, for keys of m and n characters and edits that only insert or delete. Of D edits,
    (D + m - n) / 2 delete and may clear a bit, and (D + n - m) / 2 insert and may set one."""
    return (2 * _lost(a, b) <= edits + m - n) & (2 * _lost(b, a) <= edits + n - m)


def round_half_up(x, places: int = 3) -> Column:
    """Round a double half-up on its decimal spelling (2.6745 -> 2.675)."""
    return F.round(_col(x), places)


def similarity_exact(a, b, places: int = 3) -> Column:
    """Similarity rounded half-up on exact decimals: (max - d) / max."""
    a, b = _col(a), _col(b)
    m, n = F.length(a), F.length(b)
    mx = F.greatest(m, n).cast("decimal(10,0)")
    d = F.levenshtein(a, b).cast("decimal(10,0)")
    return (F.when((m == 0) & (n == 0), F.lit(1.0))
            .when((m == 0) | (n == 0), F.lit(0.0))
            .otherwise(F.round((mx - d) / mx, places).cast("double")))
