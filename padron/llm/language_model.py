"""Score documents with a hidden Markov language model trained on the corpus.

The model's symbols are all words of the training documents and an end sign.
Latent states learn what goes together, such as a language. A word that training
never met goes by the states of known words with the same last letters.

* Word counts cover all training documents. Groups of documents send each
  distinct word once to the shard that adds it up, and get its total back.
* Baum-Welch passes run over all training documents. How often each state is
  expected to emit each word is added up in the same way, so no task or driver
  ever holds the whole vocabulary.
* The probability of a text is exact for its whole length.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from padron.llm.files import release_files
from padron.llm.hidden_markov import Model, expected_counts, log_likelihoods
from padron.llm.textblocks import TextBlock, find_words, text_blocks, word_hashes
from padron.session import ensure_checkpoint_dir
from padron.sources.tables import read_table

STATES = 8
#: Words with a place of their own when the states are first told apart; training then goes by all words.
FREQUENT_WORDS = 4096
CLASSES = 512
PASSES = 3
SEED_WORDS = 64
GROUP_BYTES = 8 << 20
RESULT = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def word_codes(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every word, and the range of words of each row."""
    words = find_words(block)
    last = block.data[words.ends - 1].astype(np.int64) | 32
    before = np.where(words.ends - words.starts > 1, block.data[np.maximum(words.ends - 2, 0)] | 32, 0).astype(np.int64)
    return word_hashes(block, words, lower=True), (31 * last + before) % CLASSES, words.bounds


class Alphabet:
    """Symbols that the first model knows: frequent words, then classes of the others, then the end of a text."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = np.sort(frequent)
        self.end = len(frequent) + CLASSES
        self.size = self.end + 1

    def symbols(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return classes
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, at, len(self.frequent) + classes)

    def sequences(self, hashes: np.ndarray, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all rows with an end after each, and the bounds of the rows."""
        return np.insert(self.symbols(hashes, classes), bounds[1:], self.end), bounds + np.arange(len(bounds))


def group_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, classes and row bounds of a group's words; its distinct words with their places."""
    parts = [word_codes(block) for block in text_blocks(iter(table.select(["text"]).combine_chunks().to_batches()), "text")]
    hashes, classes = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
    place, words = pd.factorize(hashes)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(place), prepend=-1))
    order = np.argsort(words)
    return hashes, classes, bounds, words[order], first[order], np.argsort(order)[place]


def shards_of(words: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    shard = (words >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    for k in range(shards):
        yield k, order[cuts[k]:cuts[k + 1]]


def pack(ids: np.ndarray, counts: np.ndarray, shares: np.ndarray | None = None) -> bytes:
    """Some words of a shard, in order, with counts and how these are shared by states (to three digits).
    The last state has what the others leave."""
    data = np.diff(ids, prepend=0).astype(np.int32).tobytes() + counts.astype(np.int64).tobytes()
    if shares is not None:
        data += np.ascontiguousarray(shares[:, :-1].T.astype(np.float16)).view(np.uint8).reshape(-1, 2).T.tobytes()
    return zstandard.compress(data, 3)


def unpack(packed: bytes, states: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What `pack` was given; states: 0 if it had no shares."""
    data = zstandard.decompress(packed)
    sent = max(0, states - 1)
    n = len(data) // (12 + 2 * sent)
    shares = np.ascontiguousarray(np.frombuffer(data[12 * n:], np.uint8).reshape(2, -1).T).view(np.float16)
    shares = shares.reshape(sent, n).T.astype(np.float64)
    if states:
        shares = np.column_stack([shares, np.maximum(0, 1 - shares.sum(axis=1))])
    return np.cumsum(np.frombuffer(data[:4 * n], np.int32), dtype=np.int64), np.frombuffer(data[4 * n:12 * n], np.int64), shares


def count_words(rows: DataFrame, shards: int) -> DataFrame:
    """Totals over training documents. Rows with a group hold places and counts of its words in one shard;
    rows without hold a shard's summary: (distinct, all, most frequent words)."""
    def send(table: pa.Table) -> pa.Table:
        _, _, bounds, words, _, place = group_words(table)
        learn = np.repeat(~table["held_out"].to_numpy(), np.diff(bounds))
        counts = np.bincount(place[learn], minlength=len(words))
        sent = [(k, zstandard.compress(words[w].tobytes() + counts[w].tobytes(), 3)) for k, w in shards_of(words, shards)]
        return pa.table({"shard": pa.array([k for k, _ in sent], pa.int32()), "group": pa.array(
            [table["group"][0].as_py()] * len(sent), pa.int32()), "packed": pa.array([p for _, p in sent], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        parts = []
        for packed in table["packed"].to_pylist():
            data = zstandard.decompress(packed)
            n = len(data) // 16
            parts.append((np.frombuffer(data[:8 * n], np.uint64), np.frombuffer(data[8 * n:], np.int64)))
        words, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([p[1] for p in parts]), len(words)).astype(np.int64)
        ends = np.cumsum([len(p[0]) for p in parts])
        back = [pack(ids := place[end - len(p[0]):end], counts[ids]) for p, end in zip(parts, ends)]
        seen = counts > 0
        top = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
        top = top[counts[top] > 0]
        summary = pickle.dumps((int(seen.sum()), int(counts.sum()), (words[top], counts[top])))
        shard = table["shard"][0].as_py()
        return pa.table({"shard": pa.array([shard] * (len(back) + 1), pa.int32()),
                         "group": pa.array([*table["group"].to_pylist(), None], pa.int32()),
                         "counts": pa.array([*back, summary], pa.binary())})

    sent = rows.groupBy("group").applyInArrow(send, "shard int, group int, packed binary")
    return sent.groupBy("shard").applyInArrow(total, "shard int, group int, counts binary")


def sum_over_documents(documents: DataFrame, measure) -> list[np.ndarray]:
    """The sums of `measure(symbols of a block)` arrays over all documents, added up in parts by tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for block in text_blocks(batches, "text"):
            new = measure(*word_codes(block))
            sums = new if sums is None else [a + b for a, b in zip(sums, new)]
        for k, part in enumerate(sums or []):
            for row, values in enumerate(np.atleast_2d(part)):
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([row], pa.int32()),
                                                  pa.array([values.tobytes()], pa.binary())], ["k", "row", "sums"])

    def add(table: pa.Table) -> pa.Table:
        values = sum(np.frombuffer(b, np.float64) for b in table["sums"].to_pylist())
        return pa.table({"k": table["k"][:1], "row": table["row"][:1], "sums": pa.array([values.tobytes()], pa.binary())})

    rows = documents.select("text").mapInArrow(run, "k int, row int, sums binary") \
        .groupBy("k", "row").applyInArrow(add, "k int, row int, sums binary").collect()
    parts: dict[int, dict[int, np.ndarray]] = {}
    for r in rows:
        parts.setdefault(r["k"], {})[r["row"]] = np.frombuffer(r["sums"], np.float64)
    return [np.stack([rows[row] for row in sorted(rows)]) for _, rows in sorted(parts.items())]


def first_model(follows: np.ndarray, states: int) -> Model:
    """States that start as groups of frequent words with similar successors."""
    share = (follows + 0.01 * follows.sum(axis=0) / max(follows.sum(), 1)) + 1e-6
    share /= share.sum(axis=1, keepdims=True)
    points = np.sqrt(share)
    centres = [int(follows.sum(axis=1).argmax())]
    while len(centres) < min(states, len(points)):
        centres.append(int((1 - (points @ points[centres].T).max(axis=1)).argmax()))
    middle = points[centres]
    for _ in range(20):
        nearest = (points @ middle.T).argmax(axis=1)
        middle = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else middle[k] for k in range(len(middle))])
    emit = np.stack([follows[nearest == k].sum(axis=0) for k in range(len(middle))])
    emit = np.concatenate([emit, np.tile(follows.sum(axis=0), (states - len(emit), 1))])
    move = np.full((states, states), 0.1 / max(states - 1, 1)) + (0.9 - 0.1 / max(states - 1, 1)) * np.eye(states)
    return normalised(Model(np.ones(states), move, emit), emit.sum(axis=0))


def normalised(counts: Model, overall: np.ndarray) -> Model:
    """Probabilities from counts, smoothed so that every symbol is possible in every state."""
    share = (overall + 0.5) / (overall + 0.5).sum()
    scale = lambda m: m / m.sum(axis=-1, keepdims=True)
    return Model(scale(counts.start + 0.1), scale(counts.move + 0.1), scale(counts.emit + 10 * share))


def starting_model(documents: DataFrame, alphabet: Alphabet, seeds: np.ndarray, states: int) -> Model:
    """A model from what follows the most frequent words. Its emissions are relative to the symbols' overall shares."""
    def follow(hashes, classes, bounds):
        symbols, _ = alphabet.sequences(hashes, classes, bounds)
        place = np.full(alphabet.size, -1)
        place[seeds] = np.arange(len(seeds))
        # Every symbol counts for the latest frequent word before it.
        known = place[symbols]
        latest = np.maximum.accumulate(np.where(known >= 0, np.arange(len(symbols)), -1))
        before = np.concatenate([[-1], latest[:-1]])
        use = before >= 0
        pair = known[before[use]] * alphabet.size + symbols[use]
        return [np.bincount(pair, minlength=len(seeds) * alphabet.size).reshape(len(seeds), -1).astype(np.float64)]

    counted = sum_over_documents(documents, follow)
    model = first_model(counted[0] if counted and len(seeds) else np.zeros((1, alphabet.size)), states)
    return Model(model.start, model.move, model.emit / model.emit.mean(axis=0))


class GroupModel:
    """The model as far as the words of a group need it, from the answers of the shards.

    Emissions are relative to the smoothed frequency of a word. Half an occurrence more of each word is
    shared by the states like all words together, so the probabilities of each state add up to one."""

    def __init__(self, answers: pa.Table, words: np.ndarray, classes: np.ndarray, shards: int, learned: int,
                 first: Model, alphabet: Alphabet):
        packed = dict(zip(answers["shard"].to_pylist(), answers["counts"].to_pylist()))
        states = len(first.start)
        trained = -1 in packed
        self.ids, self.counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        shares = np.zeros((len(words), states))
        for k, which in shards_of(words, shards):
            self.ids[which], self.counts[which], part = unpack(packed[k], states if trained else 0)
            if trained:
                shares[which] = part / np.maximum(part.sum(axis=1, keepdims=True), 0.5)
        if not trained:
            symbols = np.append(alphabet.symbols(words, classes), alphabet.end)
            self.model = Model(first.start, first.move, first.emit[:, symbols])
            return
        sums = np.stack([np.frombuffer(packed[-1 - k], np.float64) for k in range(states)])
        start, move, end, by_class = sums[:, 0], sums[:, 1:states + 1].T, sums[:, [states + 1]], sums[:, states + 2:]
        usual = np.maximum(move.sum(axis=0), 1e-3)[:, None] / max(move.sum(), 1e-3)
        relative = lambda expected, count: (expected + 0.5 * usual) / ((count + 0.5) * usual)
        emit = np.where(self.counts > 0, relative(shares.T * self.counts, self.counts),
                        relative(by_class, by_class.sum(axis=0))[:, classes])
        scale = lambda m: (m + 0.1) / (m + 0.1).sum(axis=-1, keepdims=True)
        self.model = Model(scale(start), scale(move), np.concatenate([emit, relative(end, learned)], axis=1))


def train(rows: DataFrame, answers: DataFrame, shards: int, states: int, group_model) -> DataFrame:
    """One Baum-Welch pass over the training documents, each as a whole.

    Takes and returns answers to the groups: of shards from 0 the totals of their words, of -1 - k what
    is expected of state k as a whole: starts, moves into it, ends and words by class."""
    def learn(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, classes, bounds, words, first, place = group_words(table)
        known = group_model(answers, words, classes[first])
        held_out = table["held_out"].to_numpy()
        found = expected_counts(known.model, np.insert(place, bounds[1:], len(words)), bounds + np.arange(len(bounds)), ~held_out)
        counts = np.bincount(place[np.repeat(~held_out, np.diff(bounds))], minlength=len(words))
        shares = (found.emit[:, :-1] / np.maximum(counts, 1)).T
        by_class = np.stack([np.bincount(classes[first], e, CLASSES) for e in found.emit[:, :-1]])
        sums = np.concatenate([found.start[:, None], found.move.T, found.emit[:, -1:], by_class], axis=1)
        sent = [(k, pack(known.ids[w], counts[w], shares[w])) for k, w in shards_of(words, shards)] \
            + [(-1 - k, row.tobytes()) for k, row in enumerate(sums)]
        return pa.table({"shard": pa.array([k for k, _ in sent], pa.int32()), "group": pa.array(
            [table["group"][0].as_py()] * len(sent), pa.int32()), "counts": pa.array([p for _, p in sent], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        sent = table["counts"].to_pylist()
        if table["shard"][0].as_py() < 0:
            back = [sum(np.frombuffer(b, np.float64) for b in sent).tobytes()] * len(sent)
        else:
            parts = [unpack(b, states) for b in sent]
            size = max((int(ids[-1]) + 1 for ids, _, _ in parts if len(ids)), default=0)
            counts, expected = np.zeros(size, np.int64), np.zeros((size, states))
            for ids, own, shares in parts:
                counts[ids] += own
                expected[ids] += own[:, None] * shares
            expected /= np.maximum(counts, 1)[:, None]
            back = [pack(ids, counts[ids], expected[ids]) for ids, _, _ in parts]
        return pa.table({"shard": table["shard"], "group": table["group"], "counts": pa.array(back, pa.binary())})

    schema = "shard int, group int, counts binary"
    return rows.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(learn, schema) \
        .groupBy("shard").applyInArrow(total, schema)


def score_documents(documents: DataFrame, held_out, key: str = "doc_id", text: str = "text", states: int = STATES,
                    passes: int = PASSES) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from documents where the condition `held_out` is false. Tokens are the words
    (white space separates them, capitals A-Z count as small letters) and one end; n_known of them
    occur in the train_tokens training tokens. base_score is the log10 probability by smoothed word
    frequencies alone, score that by the model. Null is an empty text: one end. Without any training
    document all words are equally unknown.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size, learned = rows.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    groups = max(24, (size or 0) // GROUP_BYTES)
    shards = max(24, groups // 4)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int"))
    counted = count_words(rows, shards).checkpoint()
    release_files(spark)

    distinct, total, tops = 0, 0, []
    for row in counted.where("group is null").select("counts").toLocalIterator():
        v, n, top = pickle.loads(row["counts"])
        distinct, total = distinct + v, total + n
        tops = [np.concatenate(c) for c in zip(*[t for t in [tops, top] if len(t)])]
        best = np.argsort(-tops[1], kind="stable")[:FREQUENT_WORDS]
        tops = [c[best] for c in tops]
    words = tops[0] if len(tops) else np.zeros(0, np.uint64)
    distinct, total = distinct + (learned > 0), total + learned              # the end is a token too
    alphabet = Alphabet(words)
    seeds = np.searchsorted(alphabet.frequent, words[:SEED_WORDS])
    first = starting_model(rows.where(~F.col("held_out")), alphabet, seeds, states)
    release_files(spark)        # now without the texts as dealt out for counting
    shared = spark.sparkContext.broadcast((first, alphabet))

    def group_model(answers: pa.Table, words: np.ndarray, classes: np.ndarray) -> GroupModel:
        return GroupModel(answers, words, classes, shards, learned, *shared.value)

    answers = counted.where("group is not null")
    for _ in range(passes):
        answers = train(rows, answers, shards, states, group_model)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, classes, bounds, words, first, place = group_words(table)
        known = group_model(answers, words, classes[first])
        count = known.counts[place]
        add = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
        tokens = np.diff(bounds) + 1
        base = add(np.log10(count + 0.5)) + np.log10(learned + 0.5) - tokens * np.log10(total + 0.5 * (distinct + 1))
        symbols = np.insert(place, bounds[1:], len(words))
        found = base + log_likelihoods(known.model, symbols, bounds + np.arange(len(bounds)))
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(tokens, pa.int64()),
                         "n_known": pa.array(add(count > 0) + (learned > 0), pa.int64()),
                         "train_tokens": pa.array([total] * len(tokens), pa.int64()),
                         "base_score": pa.array(base), "score": pa.array(found)})

    schema = rows.select("doc_id", "held_out").schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    return rows.groupBy("group").cogroup(answers.groupBy("group")) \
        .applyInArrow(score, f"{schema}, {RESULT}")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document; a fifth of them, chosen by checksum of their id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(read_table(spark, folder, "documents"), held_out)
