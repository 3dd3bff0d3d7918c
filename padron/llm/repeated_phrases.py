"""Remove long phrases that an earlier document has, by Aho-Corasick automata.

Passages that recur are confirmed by their anchors. Each shard compiles its
recurring phrases of 50 words into an automaton and streams all fragments that
reach it through this automaton, which finds every occurrence of every phrase
in one pass. An occurrence goes if a document of smaller id has the phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from padron.llm.repeat_search import Fragments, Found, Search, branch_depths, find_repeats, merged_ranges, owners
from padron.llm.textblocks import TextBlock, find_words, range_hashes, running_sums, word_hashes
from padron.sources.tables import read_table

LENGTH = 50
ANCHOR = 12
PHRASES_PER_AUTOMATON = 50_000
FIRST_SIGN = 0x10000        # words stand as characters beyond the surrogates


def word_fragments(block: TextBlock) -> Fragments:
    words = find_words(block)
    size = len(words.starts)
    sums = running_sums(word_hashes(block, words))
    starts = np.arange(max(0, size - ANCHOR + 1))
    hashes = range_hashes(sums, starts, starts + ANCHOR)
    row = words.rows()
    valid = np.flatnonzero(np.arange(size) + LENGTH <= words.bounds[1:][row])
    first, last, anchor = owners(hashes, valid, LENGTH, ANCHOR)
    row = row[first]
    base = words.bounds[row]
    return Fragments(row, hashes[anchor], range_hashes(sums, first, last + LENGTH),
                     first - base, anchor - base, last + LENGTH - base)


def word_windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = find_words(block)
    row = words.rows()
    starts = np.flatnonzero(np.arange(len(row)) + LENGTH <= words.bounds[1:][row])
    row = row[starts]
    return row, starts - words.bounds[row], range_hashes(running_sums(word_hashes(block, words)), starts, starts + LENGTH)


def read_words(text: bytes):
    words = text.split()
    return lambda start, end: b" ".join(words[start:end])


def earlier_phrases(fragments: list[Found]) -> Iterator[tuple[int, int, int]]:
    """What to remove: the words of every phrase that a document of smaller id has.

    What two fragments share around an anchor is at most twice as long as a phrase. Its first and its
    last phrase cover it, so only phrases that begin or end where fragments part are compiled."""
    order = sorted(range(len(fragments)), key=lambda k: fragments[k].key)
    low = 0
    while low < len(order):
        signs: dict[bytes, int] = {}
        high, texts = low, []
        # Whole groups of equal anchors, until the automaton is large enough.
        while high < len(order) and (high - low < PHRASES_PER_AUTOMATON // 4
                                     or fragments[order[high]].key == fragments[order[high - 1]].key):
            texts.append([signs.setdefault(w, FIRST_SIGN + len(signs)) for w in fragments[order[high]].text.split()])
            high += 1
        yield from find_phrases([fragments[k] for k in order[low:high]], texts, order[low:high])
        low = high


def find_phrases(fragments: list[Found], texts: list[list[int]], numbers: list[int]) -> Iterator[tuple[int, int, int]]:
    key = [f.key.to_bytes(8, "big", signed=True) for f in fragments]
    packed = lambda signs: np.array(signs, ">u4").tobytes()
    before = branch_depths([k + packed(t[:f.anchor][::-1]) for k, f, t in zip(key, fragments, texts)], 8)
    after = branch_depths([k + packed(t[f.anchor:]) for k, f, t in zip(key, fragments, texts)], 8)
    strings = ["".join(map(chr, t)) for t in texts]
    first_document: dict[str, int] = {}
    for f, string, left, right in zip(fragments, strings, before, after):
        starts = {f.anchor - (d - 8) // 4 for d in left} | {f.anchor + (d - 8) // 4 - LENGTH for d in right}
        for start in starts:
            if 0 <= start <= len(string) - LENGTH:
                phrase = string[start:start + LENGTH]
                first_document[phrase] = min(f.order[0], first_document.get(phrase, f.order[0]))
    if not first_document:
        return
    automaton = ahocorasick.Automaton()
    for phrase, document in first_document.items():
        automaton.add_word(phrase, document)
    automaton.make_automaton()
    for number, f, string in zip(numbers, fragments, strings):
        for last, document in automaton.iter(string):
            if document < f.order[0]:
                yield number, last + 1 - LENGTH, last + 1


def remaining_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, str]:
    words = text.split()
    starts, ends = merged_ranges(starts, ends)
    kept, at = [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        kept += words[at:start]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def remove_repeated_phrases(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_words, n_removed and the SHA-256 of the remaining words joined by spaces.

    A word goes if it lies in a phrase of 50 words that a document of smaller id has; white space
    separates words, and texts are judged as they came. Null is a text without words. Rows with equal
    ids count as one document, so they never remove each other's words.
    """
    search = Search(LENGTH, word_fragments, word_windows, read_words, False, earlier_phrases, remaining_words)
    return find_repeats(documents, search, "n_words bigint, n_removed bigint, kept_sha256 string", key, text)


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without phrases that an earlier one has."""
    return remove_repeated_phrases(read_table(spark, folder, "documents"))
