"""Filter audits against a plain loop over made-up documents."""

import re
from itertools import permutations

import pytest

from lectern.llm.audit import audit_filters

DOCS = "doc_id long, text string, source string, extra string"
LABELS = "doc_id long, quality int, toxic int, text string"
LONG = " ".join(f"w{i}" for i in range(250))


def _failures(docs):
    """The filters that each row fails, worked out row by row."""
    found = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and any(d[0] is not None and d[0] < doc_id and (d[1] or "") == text for d in docs)}
        found.append({f for f, failed in fails.items() if failed})
    return found


def _by_hand(docs, labels):
    good, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    failures, want = _failures(docs), {}
    for part in {d[2] or "" for d in docs}:
        rows = [(d[0], f) for d, f in zip(docs, failures) if (d[2] or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                shares[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in rows) - len(gone), sum(r[1] == {f} for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(shares[order[step - 1]])
    return want


def test_audit_equals_a_plain_loop(spark):
    docs = [(1, LONG, "a"), (2, LONG, "a"), (2, LONG, "a"), (3, LONG + " $", None), (4, None, ""), (5, "", "a"),
            (6, "AB CD " * 300, "b"), (7, "ab | ab " * 200, "b"), (8, " É\x85", "b"), (None, LONG, "b"),
            (9, LONG.upper(), "a"), (0, "ab | ab " * 200, "a"), (10, "x " * 200_000, "b")]
    labels = [(2, 1, 0), (4, 1, 1), (5, 0, 1), (6, None, 1), (7, 1, None), (7, 1, 1), (99, 1, 1), (None, 1, 1)]
    got = audit_filters(spark.createDataFrame([(*d, "x") for d in docs], DOCS),
                        spark.createDataFrame([(*x, "x") for x in labels], LABELS)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == _by_hand(docs, labels)
    assert len(got) == 600 * 3


@pytest.mark.parametrize("with_labels", [True, False])
def test_empty_tables(spark, with_labels):
    docs = spark.createDataFrame([] if with_labels else [(1, "a", "s", None)], DOCS)
    labels = spark.createDataFrame([(1, 1, 1, None)] if with_labels else [], LABELS)
    assert audit_filters(docs, labels).count() == (0 if with_labels else 600)
