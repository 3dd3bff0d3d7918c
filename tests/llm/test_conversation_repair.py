"""Repair of conversations, compared with trying the cheapest edits first. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from padron.llm import conversation_repair
from padron.llm.conversation_repair import Turn, repair, repair_conversations, repaired_turns


def cheapest(turns):
    """Cost and edits by Dijkstra's algorithm over (cost, edits); the roles so far decide what may follow."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        key = at, roles[-1:]
        if key in seen:
            continue
        seen.add(key)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        new = "a" if roles.endswith("u") else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", at, roles + new))
        if at < len(turns):
            role, _, fault = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles))
            if fault not in (1, 2):
                cost += fault == 3
                heapq.heappush(heap, (cost + 2, edits + "R", at + 1, roles + new))
                if role[:1] == new or (role[:1] == "s" and not roles):
                    heapq.heappush(heap, (cost, edits + "K", at + 1, roles + role[0]))


@pytest.mark.parametrize("piece", [1, 3, 16])
def test_search_finds_the_cheapest_edits(monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rng = random.Random(piece)
    for _ in range(1500):
        turns = [Turn(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", " "]), str(k),
                      rng.choice([None, None, None, 1, 2, 3])) for k in range(rng.randrange(12))]
        best = repair(turns)
        assert (best.cost, "".join(best.audit)) == cheapest(turns)


def test_long_conversation():
    turns = [Turn("user", "x", None)] * 5000
    assert repair(turns).cost == 5000


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut off"), (2, 4, "assistant", " \t"),
        (3, None, None, None), (4, None, "assistant", "No number!"), (4, 7, "user", "Why? \n"), (None, 1, "user", "a"), (None, 2, "tool", "b."),
    ]
    data = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, audit string")
    reports = repair_conversations(data)
    got = {r.conv_id: r for r in reports.collect()}
    assert {i: tuple(r)[1:8] for i, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 7, "KDKD"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 4, "IKKI"), None: (0, 0, 0, 1, 1, 3, "KR")}
    texts = {}
    for r in repaired_turns(data, reports).orderBy("conv_id", "number").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[4] == ["user:", "assistant:No number!", "user:Why? \n", "assistant:"]
    assert texts[None] == ["user:a", "assistant:b."] and 3 not in texts
    for i, r in got.items():
        assert hashlib.sha256("\n".join(texts.get(i, [])).encode()).hexdigest() == r.repaired_sha256


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert repair_conversations(empty).count() == repaired_turns(empty, repair_conversations(empty)).count() == 0
