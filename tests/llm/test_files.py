"""What is written can be read back exactly."""

import base64
import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from padron.llm import sequence_files, web_archives
from padron.llm.files import new_folder, open_folder


@pytest.mark.parametrize("file_tokens", [1 << 25, 40])
def test_sequences_hold_all_documents_in_order(spark, texts, passages, monkeypatch, file_tokens):
    monkeypatch.setattr(sequence_files, "TOKENS_PER_FILE", file_tokens)
    path = Path(os.environ["TOKENIZER_DIR"], sequence_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    rows = [(9, "Hello, World's end"), (2, None), (5, passages(0, 50)), (7, ""), (3, "É x y #")]
    folder = new_folder(spark, "sequences")
    manifest = sequence_files.write_sequences(texts(rows), folder, path.read_text(), end_id=2, length=16)
    found = {r.doc_id: tuple(r)[1:] for r in sequence_files.read_sequences(manifest, folder).collect()}
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("words", [["one", "it's", "É", "x#y", "x"], ["a\0b", "\0", "c"], ["\0"], ["alone"],
                                   ["One", "one,", "ONE...", "été", "Été!", "...", "x2%", "'s", "one's"],
                                   ["J\u030c", "j\u030c", "\u0130_", "\u0130", "\ufb01n.", "\u00bd)"]])
def test_words_encoded_together(words):
    path = Path(os.environ["TOKENIZER_DIR"], sequence_files.TOKENIZER)
    encoder, tokenizer = sequence_files.WordEncoder(path.read_text()), Tokenizer.from_file(str(path))
    found = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode([w.encode() for w in words])]
    assert found == [tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def test_archives_hold_all_pages(spark):
    page = "<html><body>" + "shared text " * 40
    rows = [(1, "http://a.example/x y", page), (2, None, page), (3, "http://c.example/é", page + "3"), (4, "u", None), (5, "v", ""), (6, "w", "é")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = new_folder(spark, "archives")
    archives = web_archives.write_pages(pages, folder, "2024-01-01T00:00:00Z").cache()
    found = {r.page_id: tuple(r)[1:] for r in web_archives.read_pages(archives, folder).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers_to = {1: 2, 4: 5}.get(page_id)
        assert found[page_id] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                  "revisit" if refers_to else "response", refers_to)
    system, path = open_folder(folder)
    for name in [r.name for r in archives.collect()]:
        with system.open_input_stream(f"{path}/{name}") as source:
            assert all(headers["WARC-Date"] == "2024-01-01T00:00:00Z" for headers, _ in web_archives.read_archive(source))


def test_pages_without_id_and_repeated_rows(spark):
    rows = [(None, "a", "same page"), (1, "b", "same page"), (2, "c", "same page"), (2, "c", "same page"), (None, None, None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")
    folder = new_folder(spark, "archives")
    found = web_archives.read_pages(web_archives.write_pages(pages, folder, "2024-01-01T00:00:00Z"), folder).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (0, 0, "response", None), (0, 9, "response", None), (1, 9, "revisit", 2), (2, 9, "response", None), (2, 9, "response", None)]


def test_no_rows(spark, texts):
    folder = new_folder(spark, "empty")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert web_archives.read_pages(web_archives.write_pages(pages, folder, "2024-01-01T00:00:00Z"), folder).count() == 0
    tokenizer = Path(os.environ["TOKENIZER_DIR"], sequence_files.TOKENIZER).read_text()
    assert sequence_files.read_sequences(sequence_files.write_sequences(texts([]), folder, tokenizer, end_id=2), folder).count() == 0
