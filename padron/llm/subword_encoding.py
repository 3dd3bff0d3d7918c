"""SentencePiece ids for documents, computed by the piece transducer."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T

from padron.llm.piece_transducer import PieceTransducer
from padron.llm.textblocks import text_blocks
from padron.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
_machines: dict[int, PieceTransducer] = {}   # one for each Python process and model


def encode_documents(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """`documents` with piece_ids (array of int), n_pieces and round_trip.

    round_trip tells whether decoding the ids gives the text back. It does for every text except
    those that hold the space sign U+2581 itself. Null and empty texts have no pieces. All rows and
    other columns stay; earlier columns with the names of the new ones are replaced.
    """
    new = [T.StructField("piece_ids", T.ArrayType(T.IntegerType(), False)),
           T.StructField("n_pieces", T.LongType()), T.StructField("round_trip", T.BooleanType())]
    rows = documents.drop(*[f.name for f in new])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _machines:
            _machines[key] = PieceTransducer(shared.value)
        machine = _machines[key]
        for block in text_blocks(batches, text):
            encoded, same = [], []
            for row in range(block.rows.num_rows):
                value = block.text(row).decode()
                encoded.append(machine.encode(value))
                same.append(machine.decode(np.frombuffer(encoded[-1], np.int32).tolist()) == value)
            sizes = np.array([len(e) // 4 for e in encoded], np.int64)
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                           pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.RecordBatch.from_arrays([*block.rows.columns, ids, pa.array(sizes), pa.array(same)],
                                             [*block.rows.schema.names, *(f.name for f in new)])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *new]))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document. `tokenizers`: folder of the model, by default TOKENIZER_DIR."""
    model = Path(tokenizers or os.environ["TOKENIZER_DIR"], MODEL).read_bytes()
    return encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), model)
