"""Language of each text: known words first, shorter and shorter letter sequences for the others.

A word that the training texts have scores with its logarithmic frequency in each
language. An unseen word takes the mean over its known character n-grams of the
greatest length of which any is known. The language with the largest sum wins.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from padron.llm.textblocks import text_blocks
from padron.sources.tables import read_table

UNKNOWN = "und"
LONGEST = 5                     # characters of the longest n-gram; a space marks each end of a word
SAMPLE_CHARACTERS = 8_000_000   # of training text, shared equally by the languages
MOST_LANGUAGES = 64             # the most frequent ones are learned
SMOOTHING = 0.1
REMEMBERED_WORDS = 200_000
RESOLUTION = 1 << 30
WORDS = re.compile(r"[^\W\d_]+")
_scorers: dict[str, "Scorer"] = {}      # one for each model, for the life of a Python process


@dataclass
class LanguageModel:
    """Logarithmic frequencies: a row for each known word and n-gram, a column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


def ngrams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[k:k + size] for k in range(len(marked) - size + 1)]


def count_words(documents: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, size, gram, count) of all words, as size 0, and of their n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for block in text_blocks(batches, text):
            for row, language in enumerate(block.rows.column(0).to_pylist()):
                words.setdefault(language, Counter()).update(WORDS.findall(block.text(row).decode(errors="replace").lower()))
        for language, counts in words.items():
            tables = [counts, *(Counter() for _ in range(LONGEST))]
            for word, count in counts.items():
                for size in range(1, LONGEST + 1):
                    for gram in ngrams(word, size):
                        tables[size][gram] += count
            for size, table in enumerate(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(table), pa.string()), pa.array([size] * len(table), pa.int32()),
                     pa.array(table.keys(), pa.string()), pa.array(table.values(), pa.int64())], ["lang", "size", "gram", "count"])

    counted = documents.select(F.col(lang).alias("lang"), F.col(text).alias(text)).mapInArrow(
        run, "lang string, size int, gram string, count bigint")
    return counted.groupBy("lang", "size", "gram").agg(F.sum("count").alias("count"))


def learn_languages(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    characters: int = SAMPLE_CHARACTERS, languages: int = MOST_LANGUAGES) -> LanguageModel:
    """Learn from the rows that have a text and a language.

    The classifier is fitted on a sample: every language gets the same share of `characters`, drawn by a hash
    of `key` from all its texts of up to that length, so the model has the same size for any table. Languages
    beyond the `languages` most frequent ones aren't learned. Without labelled rows nothing is.
    """
    labelled = documents.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).withColumn(lang, F.col(lang).cast("string"))
    usable = labelled.where(F.length(text) <= characters // languages)
    totals = (usable.groupBy(F.col(lang).alias("lang")).agg(F.sum(F.length(text)).alias("n"), F.count("*").alias("rows"))
              .orderBy(F.desc("rows"), "lang").limit(languages).collect())
    names = sorted(r.lang for r in totals)
    if not names:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    limits = [F.lit(x) for r in totals for x in (r.lang, int(RESOLUTION * min(1.0, characters / len(totals) / max(1, r.n))))]
    drawn = usable.where(F.pmod(F.xxhash64(key), F.lit(RESOLUTION)) < F.create_map(*limits)[F.col(lang)])
    counts = count_words(drawn, text, lang).toArrow()
    sizes, languages_of = counts["size"].to_numpy(), np.searchsorted(names, counts["lang"].to_pylist())
    entries: tuple[dict, dict] = {}, {}
    rows = np.array([entries[size > 0].setdefault(gram, len(entries[size > 0])) for size, gram in
                     zip(sizes.tolist(), counts["gram"].to_pylist())], np.int64)
    rows[sizes > 0] += len(entries[0])
    table = np.zeros((len(entries[0]) + len(entries[1]), len(names)))
    np.add.at(table, (rows, languages_of), counts["count"].to_numpy())
    size_of = np.zeros(len(table), np.int64)
    size_of[rows] = sizes
    for size in range(LONGEST + 1):
        same = size_of == size
        smooth = table[same] + SMOOTHING
        table[same] = np.log(smooth / smooth.sum(0))
    return LanguageModel(names, entries[0], {g: k + len(entries[0]) for g, k in entries[1].items()}, table.astype(np.float32))


class Scorer(dict):
    """Remembers for each word the row of `table` that holds its scores. Row 0 is for words without letters."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1 << 12, len(model.languages)), np.float32)
        self.used = 1

    def __missing__(self, word: str) -> int:
        if not any(map(str.isalpha, word)):
            self[word] = 0
            return 0
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        row = self[word] = self.used
        self.used += 1
        self.table[row] = self.score(word)
        return row

    def score(self, word: str) -> np.ndarray | float:
        model = self.model
        if word in model.words:
            return model.scores[model.words[word]]
        for size in range(min(LONGEST, len(word) + 2), 0, -1):
            known = [model.grams[g] for g in ngrams(word, size) if g in model.grams]
            if known:
                return model.scores[known].mean(0)
        return 0.0

    def predict(self, text: str) -> tuple[str, float]:
        if self.used > REMEMBERED_WORDS:
            self.clear()
            self.used = 1
        words = WORDS.findall(text.lower())
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if not rows.any() or not self.model.languages:
            return UNKNOWN, 0.0
        total = self.table[rows].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`documents` with lang_pred and score, the probability of that language given the words.

    Ties go to the first language by name. A text that is null or has no letter is `und` with score 0, and so
    is every text if no language was learned. All rows and other columns stay; earlier columns with the names
    of the new ones are replaced.
    """
    rows = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value.name not in _scorers:
            _scorers.clear()
            _scorers[shared.value.name] = Scorer(shared.value)
        scorer = _scorers[shared.value.name]
        for block in text_blocks(batches, text):
            found = [scorer.predict(block.text(row).decode(errors="replace")) for row in range(block.rows.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*block.rows.schema.names, "lang_pred", "score"])

    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def held_out(key: str = "doc_id", folds: int = 3) -> Column:
    """True for one in `folds` rows, by the checksum of the key; false without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out())
    model = learn_languages(documents.where(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")
