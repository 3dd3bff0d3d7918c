"""Groups of similar documents against all pairs."""

import random

from padron.llm import near_duplicates


def expected(rows):
    sets, parent = {}, {}
    for doc_id, text in rows:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[doc_id] = doc_id

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def test_groups_match_all_pairs(texts, monkeypatch):
    random.seed(3)
    rows = []
    for family in range(12):
        words = [f"f{family}w{k}" for k in range(random.choice((1, 3, 5, 9, 14, 30, 80, 300)))]
        for copy in range(9):
            own = [w.upper() if random.random() < 0.1 else w for w in words]
            for _ in range(random.randint(0, max(1, len(words) // 25))):
                own[random.randrange(len(own))] = f"new{random.random()}"
            rows.append((len(rows), " ".join(own)))
    rows += [(900, None), (901, ""), (902, "  "), (903, rows[50][1]), (904, rows[50][1] + "\n")]
    found = {r[0]: (r[1], r[2]) for r in near_duplicates.similar_groups(texts(rows)).collect()}
    assert found == expected(rows)


def test_short_texts_with_one_more_word(texts, passages):
    rows = []
    for family in range(30):
        words = passages(0, 10, f"f{family}w").split()
        rows += [(len(rows) + k, " ".join(words[:count])) for k, count in enumerate((7, 8, 9, 10))]
    found = {r[0]: (r[1], r[2]) for r in near_duplicates.similar_groups(texts(rows)).collect()}
    assert found == expected(rows) and found[2] == (5, 1)


def test_one_document_of_each_group_stays(texts, passages):
    text = passages(0, 100)
    kept = near_duplicates.keep_one_of_each_group(texts([(5, text), (3, text + " end"), (9, passages(500, 40)), (10, None)]))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 9, 10]
    assert kept.columns == ["doc_id", "text", "source"]


def test_empty_table(texts):
    assert near_duplicates.similar_groups(texts([])).collect() == []
