"""Token ids in Arrow files of equal-length sequences.

A file holds record batches with two fixed-size-list columns: `ids`, and a
`mask` that is false where the last sequence is filled up. Sequence n of a file
therefore stands at a known place, and a memory-mapped file gives any sequence
as an array without copying. A second Arrow file beside it lists the documents:
id and number of tokens, in the order of the ids.

Documents follow each other in ascending order of id, within and across files.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from padron.llm.files import new_folder, open_folder
from padron.llm.textblocks import text_blocks
from padron.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
TOKENS_PER_FILE = 1 << 25
CACHED_WORDS = 2_000_000       # about 300 MB
WORDS_PER_CALL = 4096
MARKS = string.punctuation.encode()
MANIFEST = "part int, number int, name string, n_tokens bigint"
_encoders: dict[int, "WordEncoder"] = {}      # one for each tokenizer, for the life of a Python process


class WordEncoder:
    """A tokenizer whose rules ignore case and never look across white space or from a letter to the marks
    behind it, with a memory of words."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = Tokenizer(self.tokenizer.model)        # for words of a-z, which the rules leave as they are
        self.model.pre_tokenizer = WhitespaceSplit()
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict[bytes, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word[[i for piece, i in self.tokenizer.get_vocab().items() if suffix and piece.endswith(suffix)]] = True

    def encode_words(self, words: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
        """Ids of words that hold letters only. They go to the tokenizer as one text, which takes a third of the
        time of single ones, and are told apart by the ids that end a word."""
        ids = np.array(tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, self.dtype)
        ends = ids.itemsize * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words):
            return self.encode_singly(words, self.tokenizer)
        data, ends = ids.tobytes(), ends.tolist()
        return [data[low:high] for low, high in zip([0, *ends], ends)]

    def encode_singly(self, words: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
        found = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(encoding.ids, self.dtype).tobytes() for encoding in found]

    def learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words. Letters and the marks behind them are encoded apart, since most new
        words are known ones with a comma or a capital."""
        plain, letters, others, composed = set(), set(), set(), []
        for word in words:
            core = word.rstrip(MARKS)
            if core.isalpha():              # A-Z and a-z only
                core = core.lower()
                plain.add(core)
            elif core.decode().lower().isalpha():
                letters.add(core)
            else:
                others.add(word)
                continue
            if core != word:
                composed.append((word, core, word[len(core):]))
        others.update({tail for _, _, tail in composed if tail})
        known = self.known
        for encode, tokenizer, group in ((self.encode_words, self.model, plain), (self.encode_words, self.tokenizer, letters),
                                         (self.encode_singly, self.tokenizer, others)):
            new = list(group.difference(known))
            for low in range(0, len(new), WORDS_PER_CALL):
                some = new[low:low + WORDS_PER_CALL]
                known.update(zip(some, encode(some, tokenizer)))
        for word, core, tail in composed:
            known[word] = known[core] + known[tail] if tail else known[core]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text. The new words of all texts go to the tokenizer together."""
        split = [text.split() for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set().union(*split)
        self.learn(new)
        return (b"".join(map(self.known.__getitem__, words)) for words in split)


def process_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python process. Tasks get this function by its name, so they share what it remembers;
    a variable that their own function uses would be copied into each task."""
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer)
    return _encoders[key]


class SequenceWriter:
    """Writes one file of sequences and its list of documents."""

    def __init__(self, folder: str, dtype: type, length: int):
        self.system, self.path = open_folder(folder)
        self.name, self.dtype, self.length = uuid.uuid4().hex, dtype, length
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = self.system.open_output_stream(f"{self.path}/{self.name}.arrow")
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting, self.size, self.total = [], 0, 0
        self.documents: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        count = len(ids) // np.dtype(self.dtype).itemsize
        self.documents.append((doc_id, count))
        self.waiting.append(ids)
        self.size, self.total = self.size + count, self.total + count
        if self.size >= self.length * SEQUENCES_PER_BATCH:
            self.flush(False)

    def flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        whole = len(ids) if last else len(ids) - len(ids) % self.length
        rows = -(-whole // self.length)
        values = np.zeros(rows * self.length, self.dtype)
        values[:whole] = ids[:whole]
        mask = np.arange(len(values)) < whole
        step = SEQUENCES_PER_BATCH * self.length
        for low in range(0, len(values), step):
            self.writer.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(values[low:low + step]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[low:low + step]), self.length)], schema=self.schema))
        self.waiting, self.size = [ids[whole:].tobytes()], len(ids) - whole

    def close(self) -> tuple[str, int]:
        self.flush(True)
        self.writer.close()
        self.sink.close()
        index = pa.table({"doc_id": pa.array([d for d, _ in self.documents], pa.int64()),
                          "n_tokens": pa.array([n for _, n in self.documents], pa.int64())})
        with self.system.open_output_stream(f"{self.path}/{self.name}.documents.arrow") as sink, \
                pa.ipc.new_file(sink, index.schema) as writer:
            writer.write_table(index)
        return self.name, self.total


def write_sequences(documents: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all documents, write them below `folder` and return the manifest of the files.

    Each document's ids are followed by `end_id`; null text has only that. Rows with the same id are
    kept, next to each other, and rows without id come first. Tasks take ranges of ids, so a file is bounded by its task and by
    `TOKENS_PER_FILE`.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, files = process_encoder(shared.value), None, []
        end = np.array([end_id], encoder.dtype).tobytes()
        for block in text_blocks(batches, text):
            texts = [block.text(row) for row in range(block.rows.num_rows)]
            for doc_id, ids in zip(block.rows.column(0).to_pylist(), encoder.encode(texts)):
                writer = writer or SequenceWriter(folder, encoder.dtype, length)
                writer.add(doc_id, ids + end)
                if writer.total >= TOKENS_PER_FILE:
                    files.append(writer.close())
                    writer = None
        if writer:
            files.append(writer.close())
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([
            pa.array([part] * len(files), pa.int32()), pa.array(range(len(files)), pa.int32()),
            pa.array([n for n, _ in files], pa.string()), pa.array([n for _, n in files], pa.int64())],
            ["part", "number", "name", "n_tokens"])

    ordered = documents.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    return ordered.mapInArrow(run, MANIFEST).checkpoint()


def read_sequences(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document, from the files: doc_id, start (ids of all documents before), n_tokens, and the
    crc32 of its ids as little-endian 32-bit integers."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)   # one row per file
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['name']}.documents.arrow") as source:
                    index = pa.ipc.open_file(source).read_all()
                counts = index["n_tokens"].to_numpy()
                with system.open_input_file(f"{path}/{row['name']}.arrow") as source:
                    reader = pa.ipc.open_file(source)
                    ids = np.concatenate([part.column(0).values.to_numpy()[part.column(1).values.to_numpy(False)]
                                          for part in map(reader.get_batch, range(reader.num_record_batches))])
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[end - count:end].astype("<u4")) for end, count in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [index["doc_id"].combine_chunks(), pa.array(ends - counts + row["start"], pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, manifest.count()))      # a file for each task
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document as token sequences and list what the files hold.
    `tokenizers`: folder of the tokenizer, by default TOKENIZER_DIR."""
    tokenizer = Path(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()
    target = new_folder(spark, "token-sequences")
    return read_sequences(write_sequences(read_table(spark, folder, "documents"), target, tokenizer, end_id=2), target)
