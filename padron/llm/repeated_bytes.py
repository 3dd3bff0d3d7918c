"""Remove long byte strings that occurred before, by suffix arrays.

Each shard sorts the suffixes of its fragments, takes the common prefixes of
neighbours and scans them with a stack. The scan walks the tree of common-prefix
intervals from the leaves up. An interval whose suffixes are preceded by
different bytes is a maximal repeat; it is reported with all its occurrences.
All of them but the first go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from padron.llm.repeat_search import Fragments, Found, Search, branch_depths, find_repeats, merged_ranges, \
    neighbour_prefixes, owners
from padron.llm.textblocks import TextBlock, range_hashes, running_sums
from padron.sources.tables import read_table

LENGTH = 100
ANCHOR = 32


def byte_fragments(block: TextBlock) -> Fragments:
    size = len(block.data)
    sums = running_sums(block.data)
    starts = np.arange(max(0, size - ANCHOR + 1))
    hashes = range_hashes(sums, starts, starts + ANCHOR)
    row = np.repeat(np.arange(block.rows.num_rows), np.diff(block.offsets))
    valid = np.flatnonzero(np.arange(size) + LENGTH <= block.offsets[1:][row])
    first, last, anchor = owners(hashes, valid, LENGTH, ANCHOR)
    row = row[first]
    base = block.offsets[row]
    return Fragments(row, hashes[anchor], range_hashes(sums, first, last + LENGTH),
                     first - base, anchor - base, last + LENGTH - base)


def byte_windows(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row = np.repeat(np.arange(block.rows.num_rows), np.diff(block.offsets))
    starts = np.flatnonzero(np.arange(len(row)) + LENGTH <= block.offsets[1:][row])
    row = row[starts]
    return row, starts - block.offsets[row], range_hashes(running_sums(block.data), starts, starts + LENGTH)


def maximal_repeats(suffixes: list[bytes], before: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(length, low, high): suffixes low to high - 1 of a suffix array begin with the same string of
    `length` >= `least` bytes, which can be extended neither to the right nor to the left.

    before: the byte in front of each suffix, or a value below 0 of its own where none is known.
    Intervals come after all intervals inside them."""
    common = neighbour_prefixes(suffixes).tolist()
    stack: list[list[int | None]] = []          # [length, low, byte before all suffixes or None if they differ]
    for k in range(1, len(suffixes) + 1):
        length = common[k] if k < len(suffixes) else 0
        low, left = k - 1, before[k - 1]
        while stack and stack[-1][0] > length:
            depth, start, byte = stack.pop()
            byte = byte if byte == left else None
            if byte is None or byte < 0:
                yield depth, start, k
            low, left = start, byte
        if length >= least:
            if stack and stack[-1][0] == length:
                if stack[-1][2] != left:
                    stack[-1][2] = None
            else:
                stack.append([length, low, left])


def later_occurrences(fragments: list[Found]) -> Iterator[tuple[int, int, int]]:
    """What to remove: every occurrence of a maximal repeat but the first.

    Repeats around one anchor start where the texts before it part, so only those suffixes are sorted."""
    before_anchor = [f.key.to_bytes(8, "big", signed=True) + f.text[:f.anchor][::-1] for f in fragments]
    starts = [(number, fragments[number].anchor - depth + 8)
              for number, depths in enumerate(branch_depths(before_anchor, 8)) for depth in depths
              if len(fragments[number].text) - (fragments[number].anchor - depth + 8) >= LENGTH]
    suffixes = [fragments[number].text[start:] for number, start in starts]
    array = sorted(range(len(starts)), key=suffixes.__getitem__)
    places = [(*fragments[starts[k][0]].order[:2], fragments[starts[k][0]].order[2] + starts[k][1]) for k in array]
    before = [fragments[starts[k][0]].text[starts[k][1] - 1] if starts[k][1] else -1 - k for k in array]
    kept: dict[int, list[int]] = {}             # by first suffix: those of an interval that no repeat removed
    for length, low, high in maximal_repeats([suffixes[k] for k in array], before, LENGTH):
        rest, at = [], low
        while at < high:
            inner = kept.pop(at, None)
            rest.extend(inner[1] if inner else [at])
            at = inner[0] if inner else at + 1
        first = min(rest, key=places.__getitem__)
        for k in rest:
            if places[k] != places[first]:
                number, start = starts[array[k]]
                yield number, start, start + length
        kept[low] = (high, [first])


def remaining_bytes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, str]:
    starts, ends = merged_ranges(starts, ends)
    digest, at = hashlib.sha256(), 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        digest.update(text[at:start])
        at = end
    digest.update(text[at:])
    return len(text), int((ends - starts).sum()), len(starts), digest.hexdigest()


def remove_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (removed runs) and the SHA-256 of what is left.

    A byte goes if it lies in a string of 100 bytes that also starts earlier: in a document of smaller
    id or further ahead in the same one. Texts are judged as they came. Null is an empty text.
    """
    search = Search(LENGTH, byte_fragments, byte_windows, lambda value: lambda start, end: value[start:end], True,
                    later_occurrences, remaining_bytes)
    return find_repeats(documents, search, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", key, text)


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occurred before."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"))
