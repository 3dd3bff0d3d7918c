"""The audit of filters, compared with applying them one after another."""

import re
from itertools import permutations

import pytest

from padron.llm.filter_audit import document_filters


def failures(rows):
    """The five conditions of each row, straight from their definitions."""
    out = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                    "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)})
    return out


def expected(rows, labels):
    found, result = failures(rows), {}
    orders = ["".join(p) for p in permutations("ABCDE")]
    for part in {s or "" for _, _, s in rows}:
        mine = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = list(mine)
            for step, name in enumerate(order, 1):
                gone = [k for k in left if found[k][name]]
                left = [k for k in left if not found[k][name]]
                shapley[name] += len(gone)
                fails = [k for k in mine if found[k][name]]
                lost = lambda c: sum(any(label[0] == rows[k][0] and label[c] == 1 for label in labels) for k in gone)
                result[part, order, step] = [len(left), len(gone), len(fails) - len(gone),
                                             sum(sum(found[k].values()) == 1 for k in fails), lost(1), lost(2)]
        for order in orders:
            for step, name in enumerate(order, 1):
                result[part, order, step].append(shapley[name])
    return result


def test_every_order_and_step(spark, passages):
    long, loud = passages(0, 60), passages(0, 60, "W")
    rows = [(1, long, "a"), (2, long, "a"), (3, long, "b"), (2, long, "a"), (4, "short", None), (5, None, "a"), (6, "", "b"),
            (7, "x y " * 40, "a"), (8, loud + " #", "b"), (None, long, ""), (None, long, "b"), (9, long + " |", "a"),
            (10, "a b\x0bc\x1cd " * 20, "b"), (11, "word " * 200_000, "c")]
    labels = [(1, 1, 0), (2, 1, 0), (2, 0, 1), (8, None, 1), (5, 1, None), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id bigint, text string, source string, part boolean")
    got = document_filters(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == expected(rows, [x for x in labels if x[0] is not None])
    assert len(got) == 4 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert document_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
