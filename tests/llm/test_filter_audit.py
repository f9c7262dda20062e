"""Filter interactions against a plain recount, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from ledgerflow.llm import filter_audit

LONG = " ".join(f"w{k}" for k in range(210))
TEXTS = [None, "", " \n", LONG, LONG, LONG + " #", "again " * 300, "again " * 300, "LOUD " * 250, "A$ b", "A$ b", LONG.upper(), "é  \x0b x", LONG + " #"]
ROWS = [(k, t, None if k % 5 == 0 else "" if k % 5 == 1 else "web", "x", "y") for k, t in enumerate(TEXTS)]
ROWS += [ROWS[3], (None, LONG, "web", "x", "y"), (4, "another text under a known id", "web", "x", "y"), (20, "another text under a known id", "books", "x", "y")]


def fails(text: str) -> set[str]:
    words = re.findall(r"[^ \t-\r]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {k for k, failed in tests.items() if failed}


def recount(rows, labels) -> dict:
    found = []
    for doc, text, part, *_ in rows:
        text = text or ""
        repeat = doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, *_ in rows)
        found.append((part or "", fails(text) | ({"E"} if repeat else set()), labels.get(doc, (0, 0))))
    out, removed = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, *_ in found}:
            left = [(f, label) for p, f, label in found if p == part]
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                failing = sum(p == part and letter in f for p, f, _ in found)
                left = [x for x in left if letter not in x[0]]
                removed[part, letter] += len(gone)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(p == part and f == {letter} for p, f, _ in found),
                                          sum(x[1][0] for x in gone), sum(x[1][1] for x in gone)]
    return {k: tuple(v + [removed[k[0], k[1][k[2] - 1]]]) for k, v in out.items()}


@pytest.mark.parametrize("limit", [filter_audit.BROADCAST_WORDS, 0])
def test_every_order_equals_a_plain_recount(spark, monkeypatch, limit):
    monkeypatch.setattr(filter_audit, "BROADCAST_WORDS", limit)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, part string, h string")
    labels = spark.createDataFrame([(3, 1, 0), (4, 1, 1), (7, 0, 1), (9, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(docs, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == recount(ROWS, {3: (1, 0), 4: (1, 1), 7: (0, 1), 9: (0, 1)})
    assert len(got) == 600 * 3


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_sketch_clears_no_repeated_text(spark):
    """Of 20,000 texts every tenth has a copy: all of those stay, and few others."""
    rows = spark.range(20_000).selectExpr("id", "concat('text ', id - if(id % 10 = 1, 1, 0)) AS text").selectExpr("*", "xxhash64(text) AS h")
    sketch = filter_audit.counting_sketch(rows, 20_000)
    maybe = {r.id for r in filter_audit._marked(rows, sketch, 20_000).filter("maybe").collect()}
    assert {k for k in range(20_000) if k % 10 < 2} <= maybe and len(maybe) < 4_000 + 600
