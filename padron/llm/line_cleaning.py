"""Line-first cleaning of web text with DataFrame functions only.

Every line is judged by itself. Lines that fail go, and a document goes as a
whole when its base statistics fail or when too little of it is left.
Everything is a projection over one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from padron.sources.tables import read_table

WHITE_SPACE = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"
#: Words that only separate entries of menus and breadcrumbs.
NAVIGATION = r"^(\||>|>>|»|›|·|•|/|::)$"
#: Two or more marks in a row, as in shouting and symbol junk.
MARKS = r"[!?#*$%&|<>=~^]{2,}"
#: All characters that the symbol count, menus and repeated marks are made of.
MARKS_AND_SEPARATORS = "!?#*$%&|<>=~^»›·•/:"
#: Phrases of licence notices, cookie banners and page furniture, in small letters.
BOILERPLATE = ("licensed under", "all rights reserved", "terms of use", "terms of service", "privacy policy",
               "cookie policy", "use cookies", "uses cookies", "enable javascript", "lorem ipsum", "click here",
               "subscribe to our")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_REMOVED_PERCENT = 50


def without(text: Column, characters: str) -> Column:
    """Text without any of some characters; plain replacement is several times faster than a pattern."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def text_pieces(text: Column) -> Column:
    """What stands between single white space characters: the words in order, and an empty text
    for every further space."""
    for c in WHITE_SPACE[:-1]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.split(text, " ")


def text_words(text: Column) -> Column:
    return F.array_remove(text_pieces(text), "")


def has_boilerplate(small: Column) -> Column:
    """Whether text in small letters holds a phrase of page furniture."""
    found = F.lit(False)
    for phrase in BOILERPLATE:
        found = found | small.contains(phrase)
    return found


def bad_line(line: Column) -> Column:
    """Whether a line is menu, junk or page furniture: a fifth of its words are menu separators, or
    a fifth carry repeated marks, or it has under 30 words and a phrase of page furniture."""
    words = F.size(text_words(line))
    menu = F.size(F.filter(text_words(line), lambda w: w.rlike(NAVIGATION)))
    return (words > 0) & ((5 * menu >= words) | (5 * F.regexp_count(line, F.lit(MARKS)) >= words)
                          | (has_boilerplate(F.lower(line)) & (words < 30)))


def neighbours(values: Column | str, size: Column, count: int, join) -> Column:
    """`join` of each `count` successive elements. Slices side by side are much faster than indexing."""
    length = F.greatest(size - (count - 1), F.lit(0))
    result = F.slice(values, 1, length)
    for k in range(1, count):
        result = F.zip_with(result, F.slice(values, k + 1, length), join)
    return result


def with_repeated_words(rows: DataFrame, words: str) -> DataFrame:
    """Adds n_repeat_words: how many words stand in 3-word windows that occur twice or more.

    A window's hash and its start share one long: sorting the longs brings equal windows together
    and keeps where they stand."""
    rows = rows.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    rows = rows.withColumn("_low", F.expr(f"shiftleft(1L, cast(ceil(log2(size({words}) + 1)) as int)) - 1")).withColumn("_high", F.bitwise_not("_low"))
    rows = rows.withColumn("_high", F.bitwise_not("_low"))
    windows = neighbours("_hashes", F.size("_hashes"), 3, lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn("_windows", F.sort_array(F.transform(
        windows, lambda w, i: w.bitwiseAND(F.col("_high")).bitwiseOR(i))))
    # Both starts of two equal neighbours in one long, -1 where they differ.
    both = neighbours("_windows", F.size("_windows"), 2, lambda a, b: F.when(
        a.bitwiseXOR(b).bitwiseAND(F.col("_high")) == 0,
        F.shiftleft(a.bitwiseAND(F.col("_low")), 32).bitwiseOR(b.bitwiseAND(F.col("_low")))).otherwise(-1))
    rows = rows.withColumn("_same", F.filter(both, lambda pair: pair >= 0))
    starts = F.sort_array(F.array_distinct(F.concat(F.transform("_same", lambda pair: F.shiftright(pair, 32)), F.transform(
        "_same", lambda pair: pair.bitwiseAND(F.lit(0xFFFFFFFF))))))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        starts, F.struct((zero - 3).alias("last"), zero.alias("total")),
        lambda a, s: F.struct(s.alias("last"), (a["total"] + F.least(zero + 3, s - a["last"])).alias("total")),
        lambda a: a["total"])
    return rows.withColumn("n_repeat_words", covered).drop("_hashes", "_low", "_high", "_windows", "_same")


def clean_lines(documents: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                max_repeated_percent: int = MAX_REPEATED_PERCENT,
                max_removed_percent: int = MAX_REMOVED_PERCENT) -> DataFrame:
    """`documents` with a struct `cleaning` of statistics and verdict.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words describe the input text;
    base_failed tells that it has too few words or repeats itself too much; clean_text holds the
    lines that passed; kept is false if base_failed or if more than `max_removed_percent` of the
    word characters stood in lines that failed. Null text counts as empty and is not kept. All
    other columns stay as they are, repeated rows included; a column that was already named
    `cleaning` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.struct("*").alias("_row"), whole.alias("_text"))
    rows = rows.select("*", text_pieces(F.col("_text")).alias("_pieces"), F.lower("_text").alias("_small"),
                       F.col("_text").rlike(f"[{MARKS_AND_SEPARATORS}]").alias("_marked"))
    rows = rows.select(
        "_row", "_text", "_marked", (F.col("_marked") | has_boilerplate(F.col("_small"))).alias("_suspect"),
        F.array_remove("_pieces", "").alias("_words"),
        (F.length("_text") - F.size("_pieces") + 1).cast("long").alias("word_chars"),
        F.filter(F.split("_text", "\n", -1), lambda l: F.trim(l, F.lit(WHITE_SPACE)) != "").alias("_filled"))
    rows = with_repeated_words(rows, "_words")
    clean = F.array_join(F.filter(F.split("_text", "\n", -1), lambda l: ~bad_line(l)), "\n")
    rows = rows.withColumn("_clean", F.when(F.col("_suspect"), clean).otherwise(F.col("_text")))
    letters = F.when(F.col("_suspect"), F.length(without(F.col("_clean"), WHITE_SPACE))).otherwise(F.col("word_chars"))
    symbols = F.when(F.col("_marked"), F.length("_text") - F.length(without(F.col("_text"), SYMBOLS))).otherwise(0)
    rows = rows.select(
        "_row", "_clean", F.size("_words").cast("long").alias("n_words"), "word_chars",
        symbols.cast("long").alias("n_symbols"),
        (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", letters.cast("long").alias("_left"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    lost = 100 * (F.col("word_chars") - F.col("_left")) > max_removed_percent * F.col("word_chars")
    verdict = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & ~lost).alias("kept"), F.col("_clean").alias("clean_text"))
    return rows.select(*[F.col("_row")[c].alias(c) for c in documents.columns if c != "cleaning"],
                       verdict.alias("cleaning"))


def keep_clean_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, each with only the lines that pass; columns as in `documents`."""
    # An array of none or one text selects the rows. A filter would be pushed below the steps that
    # compute the verdict and repeat them all inside one huge condition.
    judged = clean_lines(documents.withColumn("_input", F.struct(*documents.columns)).select("_input", text), text)
    kept = judged.select("_input", F.explode(F.when(F.col("cleaning.kept"), F.array("cleaning.clean_text"))).alias("_kept"))
    return kept.select(*[F.col("_kept").alias(c) if c == text else F.col("_input")[c].alias(c) for c in documents.columns])


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of line-first cleaning for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    result = clean_lines(documents)
    return result.select("doc_id", *[f"cleaning.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
