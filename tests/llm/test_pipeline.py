"""All stages of the corpus pipeline on a small made-up corpus."""

import os
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from padron.llm.subword_encoding import MODEL


def corpus(spark, folder, rows, items):
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect(spark, tmp_path, passages):
    clean, other = passages(0, 120) + ".", passages(500, 120) + "."
    leaked = passages(900, 20, "q")
    rows = [(1, clean), (2, clean), (3, passages(0, 119) + " changed."), (4, other), (5, "too short"), (6, None),
            (7, passages(2000, 60) + f" {leaked} " + passages(2100, 60) + "."), (None, passages(3000, 80) + "."),
            (8, passages(4000, 80) + " write to jane.doe@example.org."), (8, passages(4000, 80) + " write to jane.doe@example.org.")]
    corpus(spark, tmp_path, rows, [("b1", leaked)])
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(texts) and texts.keys() == {1, 4, 7, 8, None}
    assert texts[4].text == other and leaked not in texts[7].text and "w2000" in texts[7].text and "w2159" in texts[7].text
    assert "jane.doe" not in texts[8].text and "@" in texts[8].text
    library = sentencepiece.SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], MODEL)))
    for r in texts.values():
        assert r.n_chars == len(r.text) and list(r.piece_ids) == library.encode(r.text)


def test_empty_corpus(spark, tmp_path):
    corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
