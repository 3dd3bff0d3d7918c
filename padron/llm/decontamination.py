"""Find and remove benchmark passages in training documents.

Documents are taken in shards of some megabytes. Each shard gets an FM-index
over its words, in which all test phrases are searched backwards at once. The
spans of all occurrences are merged and can then be cut from the text.

The benchmark goes to the tasks in blocks of bounded size. Each block is one
more pass in the same stage, so nothing is shuffled however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from padron.llm.textblocks import LOWER, TextBlock, find_words, text_blocks, word_hashes
from padron.sources.tables import read_table

WINDOW = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20
#: All ASCII bytes but digits and letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SPANS = "array<struct<first_word:bigint,end_word:bigint,first_byte:bigint,end_byte:bigint>>"


class Phrases:
    """The distinct windows of some benchmark items, by length, as word hashes."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        names, owners, windows = [], {}, {}
        column = pa.array([text for _, text in items], pa.string())
        block = next(text_blocks(iter([pa.record_batch([column], ["text"])]), "text", 1 << 40), None)
        if block is not None:
            words = find_words(block, SEPARATORS)
            hashes = word_hashes(block, words, lower=True)
            for row, (name, _) in enumerate(items):
                own = hashes[words.bounds[row]:words.bounds[row + 1]]
                for start in range(max(1, len(own) - window + 1) if len(own) else 0):
                    phrase = own[start:start + window].tobytes()
                    windows.setdefault(len(phrase) // 8, {}).setdefault(phrase, set()).add(row)
        self.names = [name for name, _ in items]
        self.by_length = []
        for length, found in sorted(windows.items()):
            phrases = np.frombuffer(b"".join(found), np.uint64).reshape(-1, length)
            vocabulary, codes = np.unique(phrases, return_inverse=True)
            self.by_length.append((length, vocabulary, codes.reshape(phrases.shape) + 1,
                                   [sorted(rows) for rows in found.values()]))


def occurrences(hashes: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, int, list]]:
    """(first word, phrase, length, owners of each phrase) of all occurrences in a shard's words."""
    from padron.llm.phrase_index import PhraseIndex
    for length, vocabulary, codes, owners in phrases.by_length:
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        # Only runs of known words that are long enough can hold a phrase. Runs end with the document.
        run_start = known & np.concatenate([[True], ~known[:-1]])
        edge = bounds[1:-1][bounds[1:-1] < len(hashes)]
        run_start[edge] = known[edge]
        starts = np.flatnonzero(run_start)
        stops = np.flatnonzero(~known)
        ends = np.minimum(np.append(starts[1:], len(hashes)),
                          np.append(stops, len(hashes))[np.searchsorted(stops, starts)])
        keep = ends - starts >= length
        starts, sizes = starts[keep], (ends - starts)[keep]
        if not len(starts):
            continue
        moved = np.concatenate([[0], np.cumsum(sizes + 1)])
        sequence = np.zeros(moved[-1], np.int64)
        words = np.repeat(starts - moved[:-1], sizes + 1) + np.arange(moved[-1])
        inside = np.ones(moved[-1], bool)
        inside[moved[1:] - 1] = False
        sequence[inside] = at[words[inside]] + 1
        index = PhraseIndex(sequence)
        low, high = index.search(codes)
        count = high - low
        phrase = np.repeat(np.arange(len(codes)), count)
        suffixes = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        yield words[index.locate(suffixes)], phrase, length, owners


def search_shard(block: TextBlock, phrases: Phrases) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
    """Per row of the block: number of words, merged spans and the items found."""
    words = find_words(block, SEPARATORS)
    counts = np.diff(words.bounds)
    spans: list[list[dict]] = [[] for _ in counts]
    items: list[set] = [set() for _ in counts]
    change = np.zeros(len(words.starts) + 1, np.int64)
    for first, phrase, length, owners in occurrences(word_hashes(block, words, lower=True), words.bounds, phrases):
        np.add.at(change, first, 1)
        np.add.at(change, first + length, -1)
        rows = np.searchsorted(words.bounds, first, "right") - 1
        for row, number in np.unique(np.stack([rows, phrase]), axis=1).T:
            items[row].update(owners[number])
    hit = np.flatnonzero(np.cumsum(change)[:-1])
    if len(hit):
        rows = np.searchsorted(words.bounds, hit, "right") - 1
        cut = np.flatnonzero((np.diff(hit) > 1) | (np.diff(rows) > 0)) + 1
        for first, last in zip(np.concatenate([[0], cut]), np.concatenate([cut - 1, [len(hit) - 1]])):
            row, a, b = rows[first], hit[first], hit[last]
            spans[row].append({"first_word": a - words.bounds[row], "end_word": b + 1 - words.bounds[row],
                               "first_byte": words.starts[a] - block.offsets[row],
                               "end_byte": words.ends[b] - block.offsets[row]})
    return counts, spans, [[phrases.names[k] for k in sorted(rows)] for rows in items]


def merge_spans(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first_word"]):
        if merged and span["first_word"] < merged[-1]["end_word"]:
            if span["end_word"] > merged[-1]["end_word"]:
                merged[-1] = merged[-1] | {k: span[k] for k in ("end_word", "end_byte")}
        else:
            merged.append(dict(span))
    return merged


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Items with words, in blocks of at most about `block_bytes`."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(F.length("text") > 0)
    block, size = [], 0
    for name, text in items.toLocalIterator():
        block.append((name, text))
        size += len(text.encode())
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                       block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """`documents` with a struct `contamination` of n_words, spans and items.

    A window is `window` successive words of an item, or all words of a shorter one; words are runs
    of ASCII letters, digits and all other characters beyond ASCII, capitals A-Z as small letters.
    spans are the merged word and byte ranges (end excluded) where any window stands; items are the
    ids of the items found, each once. Null or empty text has no words. Items without words or text
    find nothing, repeated items count once, an item without id marks spans but is not listed. An
    earlier column named `contamination` is replaced.
    """
    spark = documents.sparkSession
    rows = documents.drop("contamination")
    out = rows.withColumn("contamination", F.expr(
        f"named_struct('n_words', 0L, 'spans', cast(array() as {SPANS}), 'items', cast(array() as array<string>))"))
    schema = out.schema
    schema["contamination"].nullable = True

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, text, SHARD_BYTES):
                counts, spans, items = search_shard(block, shared.value)
                at = block.rows.schema.get_field_index("contamination")
                field = block.rows.schema.field(at)
                found = [{"n_words": int(n), "spans": merge_spans(old["spans"] + new) if old["spans"] else new,
                          "items": sorted({*old["items"], *(x for x in names if x is not None)})}
                         for n, new, names, old in zip(counts, spans, items, block.rows.column(at).to_pylist())]
                columns = block.rows.columns
                columns[at] = pa.array(found, field.type)
                yield pa.RecordBatch.from_arrays(columns, schema=block.rows.schema)
        return run

    blocks = benchmark_blocks(benchmark, block_bytes)
    for items in [next(blocks, [])]:
        out = out.mapInArrow(search(spark.sparkContext.broadcast(Phrases(items, window))), schema)
    for items in blocks:
        out = out.mapInArrow(search(spark.sparkContext.broadcast(Phrases(items, window))), schema)
    return out


def cut_spans(text: Column, spans: Column) -> Column:
    """Text without some byte ranges, which are in order and don't overlap."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end_byte"])
    ends = F.concat(spans["first_byte"], F.array(F.octet_length(text).cast("long")))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substr(
        data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")), "")


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         text: str = "text") -> DataFrame:
    """The documents without the words of any benchmark passage; all rows and columns stay."""
    found = find_contamination(documents, benchmark, window, text)
    spans = F.col("contamination.spans")
    clean = F.when(F.size(spans) > 0, cut_spans(F.col(text), spans)).otherwise(F.col(text))
    return found.select(*[clean.alias(c) if c == text else c for c in documents.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    found = find_contamination(read_table(spark, folder, "documents").select("doc_id", "text"),
                               read_table(spark, folder, "benchmark"))
    hits = F.aggregate("contamination.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("doc_id", "contamination.n_words", hits.alias("n_hit"),
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("contamination.items")), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))
