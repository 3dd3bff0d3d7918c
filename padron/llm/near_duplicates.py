"""Exact Jaccard similarity join of documents on word shingles.

Every shingle flips one bit of a long sketch, so the Hamming distance of two
sketches never exceeds the number of shingles that only one document has. At a
Jaccard similarity of 4/5 or more that number is at most a ninth of both set
sizes together. If a sketch is cut into more blocks than that, two similar
documents agree in at least one block (pigeonhole), and an equi-join on blocks
finds every pair.

* Sizes fall into bands that fix the number of blocks; a document also enters
  the next band if a partner can be there.
* Documents with equal shingle sets are one node from the start.
* Each block's smallest holder leads all its holders. Nodes with a common
  leader meet in a cell, where dense sketches reject nearly all false pairs and
  shingle sets decide the rest. Only pairs that join two parts are compared, so
  a group of near copies costs about one comparison per member and no list of
  all its pairs is ever made.
* A second round looks only at pairs across parts that the first left apart,
  until every possible pair was either joined or rejected. Nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from padron.llm.textblocks import TextBlock, find_words, mix, range_hashes, running_sums, text_blocks, word_hashes
from padron.operators.graph import connected_components
from padron.session import ensure_checkpoint_dir
from padron.sources.tables import read_table

SHINGLE = 5
SKETCH_BITS = 2048
KEYS_PER_BUCKET = 1 << 20
KEYS_PER_FLUSH = 1 << 19
CELL_NODES = 4096
#: Upper ends of the size bands, each half as large again as the one before.
BANDS = np.unique(np.floor(4 * 1.5 ** np.arange(1, 60)).astype(np.int64))


def most_different(sizes: np.ndarray | int) -> np.ndarray | int:
    """How many shingles two sets with `sizes` shingles together may not share at a similarity of 4/5."""
    return sizes // 9


def shingle_sets(block: TextBlock) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its shingles; a shorter text is one shingle."""
    words = find_words(block)
    sums = running_sums(word_hashes(block, words, lower=True))
    for low, high in zip(words.bounds[:-1], words.bounds[1:]):
        starts = np.arange(low, max(low + 1, high - SHINGLE + 1)) if high > low else np.zeros(0, np.int64)
        yield np.unique(range_hashes(sums, starts, np.minimum(starts + SHINGLE, high)))


def set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)])).view(np.int64)[0])


def dense_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles on each of `SKETCH_BITS` bits, as 64-bit words."""
    counts = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash for each block of the long sketch, for each band that the set enters.

    Shingles are sorted, and their leading bits tell the block, so a block is a range. Its bits are
    held as the exclusive-or of the shingles that flipped them. Empty blocks count only for sets with
    so few other blocks that these might all differ."""
    size, keys = len(shingles), []
    band = int(np.searchsorted(BANDS, size))
    for entered in (band, band + 1):
        if entered > band and 5 * size < 4 * (BANDS[band] + 1):
            continue
        different = int(most_different(2 * BANDS[entered]))
        blocks = different + 1 + (different + 1) * 3 // 20
        number = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
        bits, number = np.bitwise_xor.reduceat(shingles, starts), number[starts]
        if len(number) <= different:
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), number)
            bits, number = np.concatenate([bits, np.zeros(len(empty), np.uint64)]), np.concatenate([number, empty])
        keys.append(mix(bits ^ mix(number + np.uint64(entered << 40))))
    return np.concatenate(keys)


def describe_sets(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: id, number of shingles, id of its shingle set and dense sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            sets = list(shingle_sets(block))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([dense_sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "node", "sketch"])
    return documents.select(F.col(key).alias("doc_id"), text).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, node bigint, sketch binary")


def meetings(documents: DataFrame, text: str, buckets: int) -> DataFrame:
    """(leader, node): nodes that share a block of the sketch, under the smallest node that has it."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            keys = np.concatenate(waiting)
            owner = np.repeat(np.arange(len(waiting)), [len(k) for k in waiting])
            bucket = keys % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            rest = (keys // np.uint64(buckets))[order].view(np.uint8).reshape(-1, 8)[:, :6]
            holders = np.array(nodes, np.int64)
            for k in np.flatnonzero(np.diff(bounds)):
                low, high = bounds[k], bounds[k + 1]
                used, index = np.unique(owner[order[low:high]], return_inverse=True)
                yield int(k), rest[low:high].tobytes(), holders[used].tobytes(), index.astype(np.uint32).tobytes()

        def packed(rows):
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3))],
                                              ["bucket", "keys", "nodes", "owners"])

        seen = set()
        waiting, nodes, size = [], [], 0
        for block in text_blocks(batches, text):
            for shingles in shingle_sets(block):
                if len(shingles) < 4:              # so small sets are similar only if they are equal: 3 of 4 is too little
                    continue
                node = set_id(shingles)
                if node in seen:                   # copies within a task are sent once
                    continue
                seen.add(node)
                waiting.append(block_keys(shingles))
                nodes.append(node)
                size += len(waiting[-1])
                if size >= KEYS_PER_FLUSH:
                    yield packed(flush())
                    waiting, nodes, size = [], [], 0
        if waiting:
            yield packed(flush())

    def match(table: pa.Table) -> pa.Table:
        keys, nodes = [], []
        for part, holders, owners in zip(*(table[c].to_pylist() for c in ("keys", "nodes", "owners"))):
            whole = np.zeros((len(part) // 6, 8), np.uint8)
            whole[:, :6] = np.frombuffer(part, np.uint8).reshape(-1, 6)
            keys.append(whole.view(np.uint64).ravel())
            nodes.append(np.frombuffer(holders, np.int64)[np.frombuffer(owners, np.uint32)])
        keys, nodes = np.concatenate(keys), np.concatenate(nodes)
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        leaders = np.repeat(nodes[starts], sizes)
        shared = np.repeat(nodes[starts] != nodes[starts + sizes - 1], sizes)
        pairs = np.unique(np.stack([leaders[shared], nodes[shared]]), axis=1)
        return pa.table({"leader": pairs[0], "node": pairs[1]})

    sent = documents.select(text).mapInArrow(emit, "bucket int, keys binary, nodes binary, owners binary")
    return sent.groupBy("bucket").applyInArrow(match, "leader bigint, node bigint").distinct()


def cells(members: DataFrame, all_pairs: bool) -> DataFrame:
    """`members` (leader, node, ...) with a `cell` of at most about `CELL_NODES` nodes. The nodes of a
    larger leader are split into parts; with `all_pairs` there is a cell for every two parts, so that
    each pair still meets, else one for every part."""
    half = CELL_NODES // 2
    parts = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / half).cast("int").alias("parts"))
    rows = members.join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.when(F.col("parts") <= 2, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.withColumn("other", F.explode(other) if all_pairs else F.col("part"))
    whole = F.col("parts") <= 2
    return rows.withColumn("cell", F.xxhash64("leader", F.when(whole, 0).otherwise(F.least("part", "other")),
                                              F.when(whole, 0).otherwise(F.greatest("part", "other")))) \
        .drop("parts", "part", "other")


def possible(sketches: np.ndarray, sizes: np.ndarray, row: int) -> np.ndarray:
    """Which of the nodes before `row` may be similar to it: sizes and Hamming distance allow it."""
    distance = np.bitwise_count(sketches[:row] ^ sketches[row]).sum(axis=1, dtype=np.int64)
    return (distance <= most_different(sizes[:row] + sizes[row])) \
        & (5 * np.minimum(sizes[:row], sizes[row]) >= 4 * np.maximum(sizes[:row], sizes[row]))


def by_cell(table: pa.Table) -> Iterator[pa.Table]:
    table = table.sort_by("cell")
    cell = table["cell"].to_numpy()
    bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]])) if len(cell) else [0]
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low > 1:
            yield table.slice(low, high - low)


def open_pairs(table: pa.Table) -> pa.Table:
    """The nodes of each cell that may be similar to a node of another part."""
    found = []
    for cell in by_cell(table):
        parts = cell["part_id"].to_numpy()
        if (parts == parts[0]).all():
            continue
        sizes = cell["n_shingles"].to_numpy()
        sketches = np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint64).reshape(len(sizes), -1)
        open_ = np.zeros(len(sizes), bool)
        for row in range(1, len(sizes)):
            across = possible(sketches, sizes, row) & (parts[:row] != parts[row])
            if across.any():
                open_[:row] |= across
                open_[row] = True
        found.append(cell.filter(pa.array(open_)).select(["cell", "node", "part_id"]))
    return pa.concat_tables(found) if found else table.select(["cell", "node", "part_id"]).slice(0, 0)


def links(table: pa.Table) -> pa.Table:
    """Links that join the parts of each cell as far as similar pairs do."""
    found = []
    for cell in by_cell(table):
        nodes, parts = cell["node"].to_pylist(), cell["part_id"].to_numpy().copy()
        column = pa.record_batch([cell["text"].combine_chunks()], ["text"])
        sets = [s for block in text_blocks(iter([column]), "text") for s in shingle_sets(block)]
        sizes = np.array([len(s) for s in sets])
        sketches = np.stack([dense_sketch(s) for s in sets])
        for row in range(1, len(nodes)):
            open_ = possible(sketches, sizes, row)
            while len(rest := np.flatnonzero(open_ & (parts[:row] != parts[row]))):
                other = rest[0]
                open_[other] = False
                shared = len(np.intersect1d(sets[row], sets[other], assume_unique=True))
                if 5 * shared >= 4 * (sizes[row] + sizes[other] - shared):
                    found.append((nodes[other], nodes[row]))
                    parts[parts == parts[row]] = parts[other]
    return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    n_shingles counts the distinct shingles of 5 words (white space separates words, capitals A-Z
    count as small letters); shorter texts are one shingle. component_id is the smallest id that is
    reachable over pairs with a Jaccard similarity of at least 4/5. Documents without words, null
    texts included, have no shingles and no partners.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    sets = describe_sets(documents, key, text).checkpoint()
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    met = meetings(documents, text, max(32, total // (2 * KEYS_PER_BUCKET))).checkpoint()

    nodes = sets.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    texts = documents.select(F.col(key).alias("doc_id"), text) \
        .join(nodes.join(met.select("node").distinct(), "node").select("node", "doc_id"), "doc_id") \
        .select("node", F.col(text).alias("text")).checkpoint()

    def link(members: DataFrame) -> DataFrame:
        rows = members.join(texts, "node").select("cell", "node", "part_id", "text")
        return rows.groupBy(F.pmod("cell", F.lit(buckets)).alias("bucket")).applyInArrow(
            lambda table: links(table), "src bigint, dst bigint")

    buckets = max(64, total // (1 << 20))
    # First each node meets others under one leader only; that joins most groups for one copy of the texts.
    first = met.groupBy("node").agg(F.min("leader").alias("leader"))
    found = link(cells(first, False).withColumn("part_id", F.col("node"))).checkpoint()
    parts = connected_components(found).select(F.col("id").alias("node"), F.col("component").alias("part_id"))
    members = met.join(parts, "node", "left").withColumn("part_id", F.coalesce("part_id", "node"))
    split = members.groupBy("leader").agg(F.min("part_id").alias("a"), F.max("part_id").alias("b")).where("a < b")
    across = cells(members.join(split.select("leader"), "leader"), True).join(nodes.drop("doc_id"), "node") \
        .select("cell", "node", "part_id", "n_shingles", "sketch") \
        .groupBy(F.pmod("cell", F.lit(buckets)).alias("bucket")).applyInArrow(
            lambda table: open_pairs(table), "cell bigint, node bigint, part_id bigint")
    found = found.unionByName(link(across)).checkpoint()

    groups = connected_components(found).select(F.col("id").alias("node"), "component")
    labelled = sets.drop("sketch").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that have a similar one of smaller id in their group.

    Of rows with equal id and text one stays. Documents without id all stay, since none can stand for them."""
    groups = similar_groups(documents, key, text)
    named = documents.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias(key)), key, "left_semi")
    return named.dropDuplicates([key, text]).select(documents.columns).unionByName(documents.where(F.col(key).isNull()))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document."""
    return similar_groups(read_table(spark, folder, "documents"))
