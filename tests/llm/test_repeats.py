"""Repeated byte strings and phrases against definitions applied window by window."""

import hashlib
import random

import pytest

from padron.llm import repeated_bytes, repeated_phrases
from padron.llm.repeated_bytes import maximal_repeats, remove_repeated_bytes
from padron.llm.repeated_phrases import remove_repeated_phrases


def expected_bytes(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            if window in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(window)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans,
                       hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    return out


def expected_words(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = set()
        for k, window in enumerate(windows):
            if window in seen:
                gone.update(range(k, k + 50))
        seen.update(windows)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with shared passages at odd places, copies, runs of one letter, null and empty."""
    random.seed(5)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (49, 50, 51, 75, 120, 200)]
    out = []
    for k in range(120):
        parts = [" ".join(word() for _ in range(random.randint(0, 80)))]
        for _ in range(random.randint(0, 3)):
            words = random.choice(passages).split(" ")
            low = random.randint(0, len(words) // 3)
            parts += [" ".join(words[low:len(words) - random.randint(0, 20)]), word()]
        out.append((k * 3, " ".join(parts)))
    return [*out, (1, None), (2, ""), (4, "a" * 350), (5, "a" * 120), (7, out[3][1]), (8, out[3][1]), (10, " \n\t ")]


def test_bytes_match_the_definition(texts, rows):
    found = {r[0]: tuple(r[1:]) for r in remove_repeated_bytes(texts(rows)).collect()}
    assert found == expected_bytes(rows)


def test_phrases_match_the_definition(texts, rows):
    found = {r[0]: tuple(r[1:]) for r in remove_repeated_phrases(texts(rows)).collect()}
    assert found == expected_words(rows)


@pytest.mark.parametrize("module, resolve, remove, expected", [
    (repeated_bytes, "later_occurrences", remove_repeated_bytes, expected_bytes),
    (repeated_phrases, "earlier_phrases", remove_repeated_phrases, expected_words)])
def test_common_line_with_many_surroundings(texts, passages, monkeypatch, module, resolve, remove, expected):
    """No task gets all fragments around a line that most texts share; some share more than the line."""
    line, usual = passages(0, 40, "common"), getattr(module, resolve)

    def watched(fragments):
        keys = [f.key for f in fragments]
        assert max(map(keys.count, set(keys)), default=0) <= 1000
        return usual(fragments)

    monkeypatch.setattr(module, resolve, watched)
    rows = [(k, f"{passages(90 * k, 30)} {line} {passages(90 * (k % 1400) + 30, 30)}") for k in range(1500)]
    rows += [(2000, f"{rows[7][1]} {rows[7][1]}"), (2001, rows[9][1])]
    assert {r[0]: tuple(r[1:]) for r in remove(texts(rows)).collect()} == expected(rows)


@pytest.mark.parametrize("remove, expected", [(remove_repeated_bytes, expected_bytes), (remove_repeated_phrases, expected_words)])
def test_documents_without_id_come_last(texts, rows, remove, expected):
    """They change nothing for others, and lose what others have."""
    shared, own = rows[3][1] + " " + rows[6][1], "own " * 5
    found = [(r[0], tuple(r[1:])) for r in remove(texts([*rows, (None, shared), (None, own)])).collect()]
    assert {k: v for k, v in found if k is not None} == expected(rows)
    last = expected([*rows, (10_000, shared), (10_001, own)])
    assert sorted(v for k, v in found if k is None) == sorted([last[10_000], last[10_001]])


def test_empty_tables(texts):
    assert remove_repeated_bytes(texts([])).collect() == []
    assert remove_repeated_phrases(texts([])).collect() == []


def test_maximal_repeats_have_all_occurrences():
    text = b"xabcd.yabcd.zabc"
    places = sorted(range(len(text)), key=lambda k: text[k:])
    groups = {(text[places[low]:places[low] + length], tuple(sorted(places[low:high]))) for length, low, high in
              maximal_repeats([text[k:] for k in places], [text[k - 1] if k else -1 for k in places], 3)}
    assert groups == {(b"abcd.", (1, 7)), (b"abc", (1, 7, 13))}
