"""Repair the order of roles in conversations, at the least cost.

A good conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns may be kept, given another role, deleted or inserted;
the cheapest edits are found by depth-first branch and bound. The stack holds
partial repairs. One is dropped when its cost and the least that the turns left
must cost exceed the best repair found, or when a better partial repair reached
the same turn in the same state. When the stack is empty, the best is proved.

Long conversations are searched in pieces. What follows a piece depends only on
the state in which the piece ends, so the best repair for each state is carried
on, with the digest of its text; the texts themselves are not held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

PIECE = 16      # turns; within a piece the search may go back over all of them
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
ROLES = {"u": "user", "a": "assistant"}
#: After each role, "" standing for the start: the role of a new turn, and the roles that a kept one may have.
NEW = {"": "u", "s": "u", "u": "a", "a": "u"}
KEPT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
SPACE = r"\x20\x09-\x0D"


class Turn(NamedTuple):
    role: str
    text: str
    fault: int | None


@dataclass
class Repair:
    """The best way to one state: its cost, its place among those to other states by audit, its edits."""

    cost: int
    rank: int
    audit: list[str]
    roles: list[str]
    digest: "hashlib._Hash"


def least_cost(turn: Turn) -> int:
    """What a turn costs at least, whatever stands around it."""
    if turn.fault in (BLANK, DUPLICATE):
        return COST[DELETE]
    return min(COST[DELETE], (turn.role[:1] not in ("s", "u", "a")) * COST[REROLE] + (turn.fault == TRUNCATED))


def search(turns: list[Turn], start: dict[str, tuple[int, int]], last: bool) -> dict[str, tuple[int, int, str, str]]:
    """For each state after all turns the cheapest (cost, rank of its start, edits, roles), ties to the least
    in this order. start: cost and rank of each state before. Only after the last piece may turns be added at
    the end, and only complete conversations count."""
    size = len(turns)
    bound = [0] * (size + 1)
    for k in range(size - 1, -1, -1):
        bound[k] = bound[k + 1] + least_cost(turns[k])
    goals = COMPLETE if last else tuple(NEW)
    best: dict[tuple[int, str], tuple[int, int, str]] = {}      # by turn and state
    found: dict[str, tuple[int, int, str, str]] = {}            # by state at the end
    incumbent = None
    stack = [(cost, rank, "", "", 0, state) for state, (cost, rank) in start.items()]
    stack.sort(reverse=True)
    while stack:
        cost, rank, audit, roles, at, state = stack.pop()
        label = (cost, rank, audit)
        if last and incumbent and (cost + bound[at], rank, audit) > incumbent:
            continue
        if (at, state) in best and best[at, state] <= label:
            continue
        best[at, state] = label
        if at == size and state in goals:
            found[state] = (*label, roles)
            incumbent = min(incumbent or label, label)
        new, nodes = NEW[state], []
        if at < size or last:
            nodes.append((cost + COST[INSERT], rank, audit + INSERT, roles + new, at, new))
        if at < size:
            turn = turns[at]
            nodes.append((cost + COST[DELETE], rank, audit + DELETE, roles, at + 1, state))
            if turn.fault not in (BLANK, DUPLICATE):
                cost += turn.fault == TRUNCATED
                nodes.append((cost + COST[REROLE], rank, audit + REROLE, roles + new, at + 1, new))
                role = turn.role[:1]
                if role and role in KEPT[state]:
                    nodes.append((cost, rank, audit + KEEP, roles + role, at + 1, role))
        # The most promising comes off the stack first.
        nodes.sort(key=lambda n: (n[0] + bound[n[4]], n[2]), reverse=True)
        stack += nodes
    if last:
        state = min(found, key=lambda s: found[s][:3])
        return {state: found[state]}
    return found


def edited(turns: list[Turn], audit: str, roles: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits leave."""
    turns, roles = iter(turns), iter(roles)
    for edit in audit:
        turn = None if edit == INSERT else next(turns)
        if edit != DELETE:
            role = next(roles)
            yield (turn.role if edit == KEEP else ROLES[role]), turn.text if turn else ""


def repair(turns: Iterable[Turn]) -> Repair:
    """The cheapest repair of a conversation; of equally cheap ones that with the least string of edits."""
    turns = iter(turns)
    ways = {"": Repair(0, 0, [], [], hashlib.sha256())}
    piece = list(islice(turns, PIECE))
    while True:
        following = list(islice(turns, PIECE))
        found = search(piece, {s: (w.cost, w.rank) for s, w in ways.items()}, not following)
        by_rank, after = {w.rank: (s, w) for s, w in ways.items()}, {}
        # Edits end with a turn, so no string of edits begins another one and the order of the parts is that of the whole.
        order = sorted(found, key=lambda s: found[s][1:3])
        for place, state in enumerate(order):
            cost, rank, audit, roles = found[state]
            before, way = by_rank[rank]
            digest = way.digest.copy()
            for number, (role, text) in enumerate(edited(piece, audit, roles)):
                digest.update(("\n" if number or before else "").encode() + f"{role}:{text}".encode())
            after[state] = Repair(cost, place, [*way.audit, audit], [*way.roles, roles], digest)
        ways, piece = after, following
        if not piece:
            return next(iter(ways.values()))


def faults(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in one partition and in order, with `fault`: 1 blank, 2 a repetition
    of an earlier turn of the conversation, 3 cut off before the end of a sentence."""
    text = F.col("text")
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(~text.rlike(f"[^{SPACE}]"), BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED))
    return (rows.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation (conv_id, turn, role, text): its faults, and the cheapest edits that repair it.

    * gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: turns by their
      first fault; illegal: neighbours that may not follow each other
    * cost and audit: one letter for each edit in order, K keep, R new role, D delete, I insert
    * repaired_sha256: digest of the repaired turns as role:text lines; roles: their first letters

    Turns are taken by number, nulls first, then by role and text. A null role or text is one space, a null
    conv_id a conversation of its own. Since audit and digest are single values, the rows of a conversation
    meet in one task; it reads them as a stream and holds one piece of texts. `repaired_turns` gives the texts.
    """
    def report(conv_id, rows) -> dict:
        out = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        numbers = [None, None, 0]     # first, latest, how many

        def read() -> Iterator[Turn]:
            before = None
            for _, number, role, text, fault in rows:
                if number is not None and number != numbers[1]:
                    numbers[:] = number if numbers[0] is None else numbers[0], number, numbers[2] + 1
                if fault:
                    out[("blank", "duplicate", "truncated")[fault - 1]] += 1
                out["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                yield Turn(role, text, fault)

        best = repair(read())
        if numbers[2]:
            out["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2]
        return {"conv_id": conv_id, **out, "cost": best.cost, "audit": "".join(best.audit),
                "repaired_sha256": best.digest.hexdigest(), "roles": "".join(best.roles)}

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    texts = ["audit", "repaired_sha256", "roles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:      # goes on to all batches
            schema = pa.schema([first.schema.field("conv_id"), *((c, pa.int64()) for c in counts), *((c, pa.string()) for c in texts)])
            turns = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
            reports = (report(conv_id, rows) for conv_id, rows in groupby(turns, itemgetter(0)))
            while some := list(islice(reports, 1000)):
                yield pa.RecordBatch.from_pylist(some, schema=schema)

    rows = faults(conversations)
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"conv_id {kind}", *(f"{c} bigint" for c in counts), *(f"{c} string" for c in texts)]))


def repaired_turns(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, number (from 0), role, text and the edit that each turn comes from."""
    turn_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = (conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
             .withColumn("source", F.row_number().over(turn_order)).drop("turn"))
    so_far = Window.partitionBy("conv_id").orderBy("place")
    edits = (reports.select("conv_id", "roles", F.posexplode(F.split("audit", "")).alias("place", "edit")).where("edit != ''")
             .withColumn("source", F.sum(F.when(F.col("edit") != INSERT, 1).otherwise(0)).over(so_far))
             .withColumn("number", F.sum(F.when(F.col("edit") != DELETE, 1).otherwise(0)).over(so_far) - 1)
             .where(F.col("edit") != DELETE))
    role = F.when(F.substring("roles", F.col("number").cast("int") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    inserted = F.col("edit") == INSERT
    edits = edits.select("conv_id", "number", "edit", role.alias("new_role"), F.when(~inserted, F.col("source")).alias("source"))
    joined = edits.alias("e").join(turns.alias("t"), F.col("e.conv_id").eqNullSafe(F.col("t.conv_id"))
                                   & (F.col("e.source") == F.col("t.source")), "left")
    return joined.select("e.conv_id", F.col("number").cast("int").alias("number"),
                         F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("new_role")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), "edit")
