"""Replace personal data by pseudonyms of the same format.

Card numbers, phone numbers, social security and bank account numbers, IP
addresses, dates and email names are found by pattern and checked (check
digits, ranges, calendar). A keyed Feistel network then permutes each value
among all valid values of its format. Equal values get equal pseudonyms in all
documents, different values different ones, and nobody without the key can
link them to the originals.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from padron.sources.tables import read_table

KEY_SETTING = "spark.padron.pseudonymKey"
ROUNDS = 8
EMAIL = re.compile(r"(?<![\w.%+-])(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*)@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", re.A)
NUMBER = re.compile(r"""(?=[\d(+]|[A-Z]{2}\d)(?<![\w%@+-])(?<!\d\.)(?:
      (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?!\w)
    | (?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?![\w-]|\.\d)
    | (?P<date>\d{4}(?P<a>[-/.])\d{1,2}(?P=a)\d{1,2}|\d{1,2}(?P<b>[-/.])\d{1,2}(?P=b)\d{4})(?![\w-])
    | (?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])
    | (?P<card>\d{13,19}|\d{4}(?P<c>[ -])\d{4}(?P=c)\d{4}(?P=c)\d{1,7}|\d{4}(?P<d>[ -])\d{6}(?P=d)\d{5})(?![\w-])
    | (?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ ]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4})(?![\w-])
    )""", re.X | re.A)
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, format_: str) -> int:
    """A keyed permutation of 0 .. size-1, another one for each format: a balanced Feistel network
    over enough bits, applied again while the result is too large."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            digest = hashlib.blake2b(b"%d|%d|%d|%s" % (turn, size, right, format_.encode()), key=key, digest_size=32)
            left, right = right, left ^ (int.from_bytes(digest.digest(), "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_valid(value: int, size: int, key: bytes, format_: str, valid: Callable[[int], bool]) -> int:
    """The permutation restricted to valid values, of which `value` is one."""
    while True:
        value = permute(value, size, key, format_)
        if valid(value):
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows `digits` on a payment card."""
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def refill(text: str, digits: str) -> str:
    """`text` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    n = len(digits) - 2   # the first digit tells the network and stays
    body = digits[0] + str(permute(int(digits[1:-1]), 10 ** n, key, "card" + digits[0])).zfill(n)
    return refill(text, body + luhn_digit(body))


def phone(text: str, key: bytes) -> str | None:
    country, national = re.match(r"(\+\d{1,3}(?=[ .(-]))?(.*)", text, re.S).groups()
    digits = re.sub(r"\D", "", national)
    if not 8 <= len(digits) <= 12:
        return None
    size = 10 ** len(digits)
    valid = lambda n: str(n).zfill(len(digits))[0] == "0" if digits[0] == "0" else n >= size // 10
    new = permute_valid(int(digits), size, key, f"phone{country}", valid)
    return (country or "") + refill(national, str(new).zfill(len(digits)))


def ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def ssn(text: str, key: bytes) -> str | None:
    def valid(n: int) -> bool:
        area, group, serial = n // 10 ** 6, n // 10 ** 4 % 100, n % 10 ** 4
        return area not in (0, 666) and area < 900 and group > 0 and serial > 0
    number = int(text.replace("-", ""))
    return refill(text, f"{permute_valid(number, 10 ** 9, key, 'ssn', valid):09d}") if valid(number) else None


def iban(text: str, key: bytes) -> str | None:
    number = text.replace(" ", "")
    rest = lambda s: int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97
    if not 15 <= len(number) <= 34 or rest(number) != 1:
        return None
    digits = re.sub(r"\D", "", number[4:])
    letters = re.sub(r"\d", "#", number[4:])
    new = permute(int(digits or 0), 10 ** len(digits), key, "iban" + number[:2] + letters)
    body = refill(number[4:], str(new).zfill(len(digits)))
    check = f"{98 - rest(number[:2] + '00' + body):02d}"
    filled = iter(number[:2] + check + body)
    return "".join(c if c == " " else next(filled) for c in text)


def date(text: str, key: bytes) -> str | None:
    sign = re.search(r"\D", text)[0]
    parts = [int(p) for p in text.split(sign)]
    widths = [len(p) for p in text.split(sign)]
    for order in ("ymd",) if widths[0] == 4 else ("dmy", "mdy"):
        try:
            day = dt.date(*(parts[order.index(c)] for c in "ymd")).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        # Month first is read only where day first is impossible; its pseudonyms stay such dates.
        fits = lambda n: order != "mdy" or dt.date.fromordinal(FIRST_DAY + n).day > 12
        new = dt.date.fromordinal(FIRST_DAY + permute_valid(
            day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date" + order, fits))
        values = {"y": new.year, "m": new.month, "d": new.day}
        padded = all(w > 1 for w in widths)
        return sign.join(f"{values[c]:0{4 if c == 'y' else 2 if padded else 1}d}" for c in order)
    return None


def email(name: str, key: bytes) -> str:
    """Letters become letters of the same case and digits digits; other signs stay."""
    kinds = [("0", 10) if c.isdigit() else ("a", 26) if c.islower() else ("A", 26) if c.isupper() else (c, 1)
             for c in name]
    value, size = 0, 1
    for c, (zero, count) in zip(name, kinds):
        value, size = value * count + ord(c) - ord(zero), size * count
    value = permute(value, size, key, "email" + "".join(zero for zero, _ in kinds))
    new = []
    for zero, count in reversed(kinds):
        value, digit = divmod(value, count)
        new.append(chr(ord(zero) + digit))
    return "".join(reversed(new))


KINDS = {"email": email, "iban": iban, "ip": ip, "date": date, "ssn": ssn, "card": card, "phone": phone}


def pseudonymize_text(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts: dict[str, int] = {}

    def replace(match: re.Match) -> str:
        kind = next(k for k, v in match.groupdict().items() if v is not None)
        new = KINDS[kind](match[kind], key)
        if new is None:
            return match[0]
        counts[kind] = counts.get(kind, 0) + 1
        low, high = match.span(kind)
        return match[0][:low - match.start()] + new + match[0][high - match.start():]

    if "@" in text:
        text = EMAIL.sub(replace, text)
    return NUMBER.sub(replace, text), counts


def session_key(spark: SparkSession) -> bytes:
    """The secret of the session's settings; without one, a new secret that is kept for the session,
    so that pseudonyms agree within it and can't be reproduced after it."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return hashlib.blake2b(key.encode(), digest_size=32).digest()


def pseudonymize(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """`documents` with pseudonyms in the text and a map `replaced` of values replaced by kind.

    Numbers and dates that fail their check stay as they are, and so does all other text. Null text
    stays null with an empty map. All rows and other columns stay; an earlier column named
    `replaced` is replaced.
    """
    @F.pandas_udf("text string, replaced map<string,int>")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [pseudonymize_text(t, key) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in found], "replaced": [c for _, c in found]})

    # Without a digit or an @ there is nothing to replace, and the text need not go to Python.
    personal = F.col(text).rlike(r"[0-9@]")
    rows = documents.withColumn("_new", F.when(personal, run(F.when(personal, F.col(text)).otherwise(""))))
    return rows.select(*[F.coalesce("_new.text", F.col(text)).alias(c) if c == text else F.col(c)
                         for c in documents.columns if c != "replaced"],
                       F.coalesce("_new.replaced", F.expr("cast(map() as map<string,int>)")).alias("replaced"))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(documents, session_key(spark))
