"""Operators that judge, change or encode each text by itself."""

import os
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from padron.llm.decontamination import find_contamination, remove_contamination
from padron.llm.line_cleaning import clean_lines, keep_clean_documents
from padron.llm.phrase_index import PhraseIndex
from padron.llm.pseudonyms import luhn_digit, permute, pseudonymize, pseudonymize_text
from padron.llm.subword_encoding import MODEL, encode_documents

KEY = b"key of the tests"


def test_line_statistics_and_verdicts(texts, passages):
    clean = passages(0, 60) + ".\n" + passages(100, 20)
    menu = "Home | About | Help | Contact"     # made-up page furniture
    rows = {r.doc_id: r.cleaning for r in clean_lines(texts([
        (1, clean), (2, clean + "\n" + menu), (3, " ".join(f"{w}!!" for w in passages(0, 70).split())),
        (4, "one two three " * 30), (5, None), (6, "a b c a b c x\ny\ny"), (7, passages(0, 60) + " #$ é")])).collect()}
    assert rows[1].kept and rows[1].clean_text == clean and rows[1].n_words == 80
    assert rows[2].kept and rows[2].clean_text == clean and rows[2].n_symbols == 3
    assert not rows[3].kept and not rows[3].base_failed
    assert rows[4].base_failed and rows[4].n_repeat_words == 90
    assert rows[5].n_words == 0 and not rows[5].kept
    assert (rows[6].n_repeat_words, rows[6].n_dup_lines, rows[6].word_chars) == (6, 1, 9)
    assert rows[7].kept and rows[7].n_symbols == 2


def test_cleaning_keeps_columns_and_repeated_rows(texts, passages):
    rows = texts([(1, passages(0, 60))] * 2).withColumnRenamed("source", "cleaning")
    kept = keep_clean_documents(rows)
    assert kept.count() == 2 and kept.columns == ["doc_id", "text", "cleaning"]


def test_phrase_index_finds_all_places():
    rng = np.random.default_rng(1)
    sequence = np.append(rng.integers(0, 4, 3000), 0)
    index = PhraseIndex(sequence)
    phrases = rng.integers(1, 4, (50, 5))
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        places = [k for k in range(len(sequence) - 4) if (sequence[k:k + 5] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high))) == places


@pytest.mark.parametrize("largest", [1, 2, 3, 7])
def test_phrases_with_symbols_that_the_index_lacks(largest):
    index = PhraseIndex(np.array([*range(1, largest + 1), largest, 0]))
    low, high = index.search(np.array([[largest, largest + 1], [largest + 1, largest], [largest + 5, largest + 5], [largest, largest]]))
    assert (high - low).tolist() == [0, 0, 0, 1]


def test_benchmark_item_of_which_a_text_has_one_word(spark, texts):
    items = spark.createDataFrame([(k, f"{a} {b}") for k, (a, b) in enumerate([("red", "blue"), ("blue", "red")])], "item_id int, text string")
    rows = find_contamination(texts([(1, "red red"), (2, "blue blue")]).repartition(2, "doc_id"), items).collect()
    assert [r.contamination.spans for r in rows] == [[], []]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_benchmark_passages_go(spark, texts, passages, block_bytes):
    items = spark.createDataFrame([(1, passages(0, 15)), (2, "Short item"), (3, None), (4, passages(5, 12)), (1, passages(0, 15))],
                                  "item_id bigint, text string")
    docs = texts([(1, f"before {passages(2, 14).upper()}, after"), (2, passages(0, 9)), (3, "a SHORT, item!"), (4, None),
                  (5, passages(0, 5)), (6, passages(5, 5))])
    found = {r.doc_id: r.contamination for r in find_contamination(docs, items, block_bytes=block_bytes).collect()}
    assert found[1].items == ["1", "4"] and [(s.first_word, s.end_word) for s in found[1].spans] == [(1, 15)]
    assert found[3].items == ["2"] and found[2].spans == found[4].spans == found[5].spans == []
    left = {r.doc_id: r.text for r in remove_contamination(docs, items).collect()}
    assert left[1] == "before , after" and left[2] == passages(0, 9) and left[4] is None


def test_pseudonyms_keep_format_and_link_values(texts):
    # Made-up personal data.
    text = "Card 4111 1111 1111 1111, call +1 (202) 555-0143 or jane.7@example.org from 10.2.3.4 on 2024-02-29."
    new, counts = pseudonymize_text(text, KEY)
    assert counts == {"card": 1, "phone": 1, "email": 1, "ip": 1, "date": 1} and len(new.split()) == len(text.split())
    card = "".join(c for c in new[5:24] if c.isdigit())
    assert luhn_digit(card[:-1]) == card[-1] and card != "4111111111111111"
    assert all(part not in new for part in ("555-0143", "jane.7", "10.2.3.4", "2024-02-29"))
    assert pseudonymize_text("4111111111111111", KEY)[0] == card
    plain = "Version 4.0. has 1234567812345678 parts, 999.1.1.1 and 2023-02-30"
    assert pseudonymize_text(plain, KEY) == (plain, {})
    rows = pseudonymize(texts([(1, text), (2, None), (3, "")]), KEY).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [new, None, ""] and rows[1].replaced == {}


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(permute(k, size, KEY, "test") for k in range(size)) == list(range(size))


def test_pieces_equal_the_library(texts):
    model = Path(os.environ["TOKENIZER_DIR"], MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=str(model))
    values = ["", None, "Hello  world", " leading", "tab\tline\n", "日本 ☃ 🎉", "internationalization of x" * 3, "a" * 300,
              " " * 40, "<s> </s> <0x41>", "É é ﬁ"]
    rows = encode_documents(texts(list(enumerate(values))), model.read_bytes()).orderBy("doc_id").collect()
    assert [list(r.piece_ids) for r in rows] == [library.encode(v or "") for v in values]
    assert all(r.round_trip for r in rows)
