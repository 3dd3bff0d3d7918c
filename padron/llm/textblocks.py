"""Text columns of Arrow batches as NumPy arrays.

Work on words or bytes of a whole column at once is done on blocks of about
a megabyte: large enough to make NumPy's fixed costs small, small enough for
bounded memory. A row is never split, so one very long text makes one block
of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: ASCII capitals to small letters, all other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@dataclass
class TextBlock:
    """Some rows of a batch: their text bytes back to back and where each row starts."""

    rows: pa.RecordBatch
    data: np.ndarray      # uint8
    offsets: np.ndarray   # int64, one more than rows

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The rows of `batches` in blocks of about `block_bytes` of text. Null is empty text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(batch.schema.get_field_index(column))
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        low = 0
        while low < len(values):
            high = int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1
            high = min(max(high, low + 1), len(values))
            yield TextBlock(batch.slice(low, high - low), data[offsets[low]:offsets[high]],
                            offsets[low:high + 1] - offsets[low])
            low = high


@dataclass
class Words:
    """Byte range of every word of a block and, per row, the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray    # row r has words bounds[r] up to bounds[r + 1]

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(block: TextBlock, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Longest runs of bytes that are not separators; a run ends where its row ends."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~separators[block.data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edge = block.offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(block.data))]
    first[edge] = inside[1:-1][edge]
    last[edge - 1] = inside[1:-1][edge - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, block.offsets))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    if len(_powers[0]) < size:
        grown = max(size, 2 * len(_powers[0]))
        for k, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            table = np.full(grown, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def running_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which `range_hashes` takes the hash of any range in constant time."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values))[0][:len(values)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each range; equal content gives equal hashes wherever it stands."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(block: TextBlock, words: Words, lower: bool = False) -> np.ndarray:
    sums = running_sums(LOWER[block.data] if lower else block.data)
    return range_hashes(sums, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` word hashes, one for each start with a full run."""
    count = max(0, len(hashes) - size + 1)
    starts = np.arange(count)
    return range_hashes(running_sums(hashes), starts, starts + size)
