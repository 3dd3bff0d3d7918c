"""Find passages that stand in more than one place, in any number of documents.

A passage is a run of a fixed number of units (bytes or words). Every window of
that length is owned by its anchor, the short run of units in it with the
smallest hash. Equal windows have equal anchors, so comparing what surrounds
equal anchors finds every repeat, while only one anchor per some dozen units
is ever sent. The steps:

1. Documents are dealt into groups of some megabytes. Each group cuts its texts
   into fragments around anchors and sends the hashes of its anchors.
2. Anchors that occur in one place only are dropped. For the others, each group
   sends its fragments, equal ones once.
3. Fragments with equal anchors meet in one shard, which tells what to remove.
4. Each group puts the answers together and returns its documents.

An anchor may have very many surroundings, such as a line that a third of the
documents share. Its windows are compared as wholes then: their hashes are
spread over all shards, and no shard gets all fragments of the anchor.

The three uses of the grouped texts share one shuffle. A hot passage costs at
most one fragment of each kind from each group, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from padron.llm.textblocks import TextBlock, text_blocks

GROUP_BYTES = 8 << 20
SHARD_BYTES = 16 << 20
#: Documents without an id take one from here on, by their text, so they come last.
NO_ID = (1 << 63) - (1 << 41)
#: Anchors with more fragments than this are resolved window by window.
FRAGMENTS_PER_ANCHOR = 1000


@dataclass
class Fragments:
    """Pieces of texts around anchors; places count units from the start of the row."""

    row: np.ndarray
    key: np.ndarray         # hash of the anchor
    content: np.ndarray     # hash of the whole fragment
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray

    def __getitem__(self, which: np.ndarray) -> Fragments:
        return Fragments(*(getattr(self, f)[which] for f in self.__dataclass_fields__))


@dataclass
class Found:
    """A fragment as a shard sees it. `order` compares places in the corpus."""

    key: int
    order: tuple[int, int, int]
    anchor: int             # units before the anchor
    text: bytes


@dataclass
class Search:
    """What distinguishes searches for bytes and for words."""

    length: int                                               # units of a window
    fragments: Callable[[TextBlock], Fragments]
    windows: Callable[[TextBlock], tuple[np.ndarray, np.ndarray, np.ndarray]]  # row, start and hash of each window
    read: Callable[[bytes], Callable[[int, int], bytes]]    # from a text to its units from start to end
    within_row: bool                                          # whether a repeat inside one document counts
    resolve: Callable[[list[Found]], Iterator[tuple[int, int, int]]]   # (fragment, start, end) to remove
    finish: Callable[[bytes, np.ndarray, np.ndarray], tuple]  # a row's text and removed ranges to its result


def owners(hashes: np.ndarray, valid: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start and the anchor of each fragment. hashes: of all runs of `anchor` units;
    valid: starts of whole windows."""
    if not len(valid):
        return valid, valid, valid
    bits = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    least, width = (hashes & ~bits) | np.arange(len(hashes), dtype=np.uint64), 1     # ties go to the first
    span = window - anchor + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    place = (least[valid] & bits).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], len(place)) - 1
    return valid[first], valid[last], place[first]


def cut_group(table: pa.Table, search: Search) -> tuple[pa.Table, Fragments, np.ndarray, np.ndarray]:
    """The rows of a group in order, their fragments, which of these to send, and which to remove whole
    because the group has them in an earlier place."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    parts, base = [], 0
    for block in text_blocks(iter(table.select(["text"]).combine_chunks().to_batches()), "text"):
        part = search.fragments(block)
        part.row = part.row + base
        base += block.rows.num_rows
        parts.append(part)
    all_ = Fragments(*(np.concatenate([getattr(p, f) for p in parts]) for f in Fragments.__dataclass_fields__))
    _, first, same = np.unique(all_.content, return_index=True, return_inverse=True)
    if search.within_row:
        send = np.zeros(len(same), bool)
        send[first] = True
    else:
        ids = table["doc_id"].to_numpy()
        send = ids[all_.row] == ids[all_.row[first]][same]
    return table, all_, send, ~send


def covered(row: np.ndarray, start: np.ndarray, length: int) -> bytes:
    """The ranges (row, start, end) that some windows cover, packed."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > start[:-1] + length)]))
    last = np.append(new[1:], len(row)) - 1
    return zstandard.compress(np.stack([row[new], start[new], start[last] + length]).astype(np.int64).tobytes(), 3)


def later_windows(keys: np.ndarray, doc: np.ndarray, row: np.ndarray, start: np.ndarray, within_row: bool) -> np.ndarray:
    """Which windows have an equal one in an earlier place or, unless `within_row`, in an earlier document."""
    order = np.lexsort((start, row, doc, keys))
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    later = np.zeros(len(keys), bool)
    later[order] = ~new if within_row else doc[order] != doc[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
    return later


def find_repeats(documents: DataFrame, search: Search, columns: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and the `columns` that `search.finish` returns.

    Documents without an id come after all others; those of them with equal texts count as one document."""
    value = F.coalesce(F.col(text), F.lit(""))
    without = F.lit(NO_ID) + F.pmod(F.xxhash64(value), F.lit(1 << 40))
    rows = documents.select(F.coalesce(F.col(key).cast("long"), without).alias("doc_id"), value.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, shards = max(24, total // GROUP_BYTES), max(24, total // SHARD_BYTES)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
    names = [c.split()[0] for c in columns.split(", ")]

    def split(keys: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
        bucket = (keys >> np.uint64(20)) % np.uint64(count)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(count + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(bounds)):
            yield int(k), order[bounds[k]:bounds[k + 1]]

    def send_keys(table: pa.Table) -> pa.Table:
        group = table["group"][0].as_py()
        _, parts, send, _ = cut_group(table, search)
        keys, counts = np.unique(parts.key[send], return_counts=True)
        sent = [(k, keys[which].tobytes(), zstandard.compress(counts[which].astype(np.int32).tobytes(), 3)) for k, which in split(keys, shards)]
        return pa.table({"shard": pa.array([k for k, _, _ in sent], pa.int32()),
                         "group": pa.array([group] * len(sent), pa.int32()),
                         "keys": pa.array([b for _, b, _ in sent], pa.binary()),
                         "counts": pa.array([c for _, _, c in sent], pa.binary())})

    def repeated_keys(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(b, np.uint64) for b in table["keys"].to_pylist()]
        counts = [np.frombuffer(zstandard.decompress(c), np.int32) for c in table["counts"].to_pylist()]
        keys, place = np.unique(np.concatenate(sent), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(keys))
        ends = np.cumsum([len(k) for k in sent])
        found = [(k, total[place[end - len(k):end]]) for k, end in zip(sent, ends)]
        few = [k[(n > 1) & (n <= FRAGMENTS_PER_ANCHOR)].tobytes() for k, n in found]
        many = [k[n > FRAGMENTS_PER_ANCHOR].tobytes() for k, n in found]
        return pa.table({"group": table["group"], "few": pa.array(few, pa.binary()), "many": pa.array(many, pa.binary())})

    def send_windows(parts: Fragments, texts: list[bytes], ids: np.ndarray) -> Iterator[tuple[int, str, int, bytes]]:
        """Windows of some fragments. Those that the group has in an earlier place are settled already."""
        found, base = [], 0
        for block in text_blocks(iter([pa.record_batch([pa.array(texts, pa.large_binary())], ["text"])]), "text"):
            number, start, keys = search.windows(block)
            number = number + base
            found.append((keys, parts.row[number], parts.start[number] + start))
            base += block.rows.num_rows
        keys, row, start = (np.concatenate(c) for c in zip(*found))
        later = later_windows(keys, ids[row], row, start, search.within_row)
        if later.any():
            yield int(row[0]) % shards, "settled", int(later.sum()), covered(row[later], start[later], search.length)
        keys, row, start = keys[~later], row[~later], start[~later]
        for k, which in split(keys, shards):
            numbers = np.stack([keys[which].view(np.int64), ids[row[which]], row[which], start[which]])
            yield k, "windows", len(which), zstandard.compress(numbers.tobytes(), 3)

    def send_fragments(table: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        if table.num_rows and answers.num_rows:
            table, parts, send, _ = cut_group(table, search)
            few, many = (np.frombuffer(b"".join(answers[c].to_pylist()), np.uint64) for c in ("few", "many"))
            parts = parts[send & np.isin(parts.key, np.concatenate([few, many]))]
            ids, read, last = table["doc_id"].to_numpy(), None, -1
            texts = []
            for row, start, end in zip(parts.row.tolist(), parts.start.tolist(), parts.end.tolist()):
                if row != last:
                    read, last = search.read(table["text"][row].as_py().encode()), row
                texts.append(read(start, end))
            sizes = np.array([len(t) for t in texts], np.int64)
            whole = np.isin(parts.key, many)
            if whole.any():
                out.extend(send_windows(parts[whole], [texts[w] for w in np.flatnonzero(whole)], ids))
            rest = np.flatnonzero(~whole)
            for k, which in split(parts.key[rest], shards):
                which = rest[which]
                numbers = np.stack([parts.key[which].view(np.int64), ids[parts.row[which]], parts.row[which],
                                    parts.start[which], parts.anchor[which] - parts.start[which], sizes[which]])
                packed = zstandard.compress(numbers.tobytes() + b"".join([texts[w] for w in which]), 3)
                out.append((k, "fragments", len(which), packed))
        group = table["group"][0].as_py() if table.num_rows else None
        return pa.table({"shard": pa.array([k for k, _, _, _ in out], pa.int32()),
                         "group": pa.array([group] * len(out), pa.int32()),
                         "kind": pa.array([t for _, t, _, _ in out], pa.string()),
                         "n": pa.array([n for _, _, n, _ in out], pa.int32()),
                         "packed": pa.array([p for _, _, _, p in out], pa.binary())})

    def resolve_shard(table: pa.Table) -> pa.Table:
        found, places, windows, answers = [], [], [], []
        for group, kind, n, packed in zip(*(table[c].to_pylist() for c in ("group", "kind", "n", "packed"))):
            if kind == "settled":
                answers.append((group, packed))
                continue
            data = zstandard.decompress(packed)
            if kind == "windows":
                windows.append(np.concatenate([np.frombuffer(data, np.int64).reshape(4, n), np.full((1, n), group)]))
                continue
            at = 48 * n
            for key_, doc, row, start, anchor, size in np.frombuffer(data[:at], np.int64).reshape(6, n).T.tolist():
                found.append(Found(key_, (doc, row, start), anchor, data[at:at + size]))
                places.append((group, row, start))
                at += size
        removed: dict[int, list[tuple[int, int, int]]] = {}
        for number, start, end in search.resolve(found):
            group, row, base = places[number]
            removed.setdefault(group, []).append((row, base + start, base + end))
        answers += [(group, zstandard.compress(np.array(spans, np.int64).T.tobytes(), 3)) for group, spans in removed.items()]
        if windows:
            keys, doc, row, start, group = np.concatenate(windows, axis=1)
            later = later_windows(keys, doc, row, start, search.within_row)
            for g in np.unique(group[later]):
                own = later & (group == g)
                answers.append((int(g), covered(row[own], start[own], search.length)))
        return pa.table({"group": pa.array([g for g, _ in answers], pa.int32()),
                         "spans": pa.array([spans for _, spans in answers], pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64())})
        table, parts, _, whole = cut_group(table, search)
        spans = [np.frombuffer(zstandard.decompress(b), np.int64).reshape(3, -1) for b in answers["spans"].to_pylist()]
        spans = np.concatenate([np.stack([parts.row[whole], parts.start[whole], parts.end[whole]]), *spans], axis=1)
        spans = spans[:, np.lexsort((spans[1], spans[0]))]
        bounds = np.searchsorted(spans[0], np.arange(table.num_rows + 1))
        results = [search.finish(value.as_py().encode(), spans[1, low:high], spans[2, low:high])
                   for value, low, high in zip(table["text"], bounds[:-1], bounds[1:])]
        return pa.table({"doc_id": table["doc_id"], **{name: pa.array(c) for name, c in zip(names, zip(*results))}})

    by_group = rows.groupBy("group")
    keys = by_group.applyInArrow(send_keys, "shard int, group int, keys binary, counts binary")
    repeated = keys.groupBy("shard").applyInArrow(repeated_keys, "group int, few binary, many binary")
    fragments = by_group.cogroup(repeated.groupBy("group")).applyInArrow(
        send_fragments, "shard int, group int, kind string, n int, packed binary")
    spans = fragments.groupBy("shard").applyInArrow(resolve_shard, "group int, spans binary")
    found = by_group.cogroup(spans.groupBy("group")).applyInArrow(finish, f"doc_id bigint, {columns}")
    return found.withColumn("doc_id", F.when(F.col("doc_id") < NO_ID, F.col("doc_id")))


def merged_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges sorted by start, joined where they overlap or touch."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]


def neighbour_prefixes(texts: list[bytes]) -> np.ndarray:
    """Length of the common prefix of each text with the one before it; 0 for the first."""
    sizes = np.array([len(t) for t in texts])
    out = np.zeros(len(texts), np.int64)
    for low in range(1, len(texts), 16384):
        high = min(low + 16384, len(texts))
        width = int(sizes[low - 1:high].max()) + 1
        grid = np.frombuffer(b"".join([t.ljust(width, b"\0") for t in texts[low - 1:high]]), np.uint8).reshape(-1, width)
        different = grid[1:] != grid[:-1]
        different[:, -1] = True
        out[low:high] = np.minimum(different.argmax(axis=1), np.minimum(sizes[low:high], sizes[low - 1:high - 1]))
    return out


def branch_depths(texts: list[bytes], least: int) -> list[set[int]]:
    """For each text the lengths, `least` or more, of its common prefixes with any of the others."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    common = neighbour_prefixes([texts[k] for k in order]).tolist()
    depths: list[set[int]] = [set() for _ in texts]
    for places, lengths in ((order, common), (order[::-1], [0, *common[:0:-1]])):
        open_: list[int] = []              # common prefixes with all texts before, each length once
        for place, length in zip(places, lengths):
            while open_ and open_[-1] > length:
                open_.pop()
            if length >= least and (not open_ or open_[-1] < length):
                open_.append(length)
            depths[place].update(open_)
    return depths
