"""Personal data: the fixed patterns against plain regular expressions, and numbers side by side.

All addresses and numbers are made up.
"""

import hashlib
import random
import re

import pytest

from lectern.llm import personal

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
CARDS = ["4111 1111 1111 1111", "5500-0000-0000-0004", "4222222222222220"]


def _by_regex(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((*m.span(), place))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(3)
    pieces = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "25", "300", "a.b@c.d", "1.2.3.4", "\n", "_", "@b", *CARDS, "+1 555 010 0199"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 12)))
        assert personal.pattern_spans(text) == _by_regex(text), text


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    kinds = [lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
             lambda: rng.choice(CARDS), lambda: number(16), lambda: f"am {rng.randrange(10, 29)}.11.2020 um 10-11", lambda: number(7)]
    rows = [(i, f"word {rng.choice(kinds)()} and more", None) for i in range(600)]
    rows += [(1000, f"x 10.0.0.1 {CARDS[2]} {CARDS[0]} y", "a"), (1001, f"é +1 (555) 555-0100 {CARDS[2]}. a@b.org", "a"),
             (1002, None, None), (1003, "", None), (1004, "no numbers, none", None), (1004, "no numbers, none", None),
             (1005, "in 2020 2021 2022 and 1999-2000, order 9807915762804490 1234567", None), (1006, "10.0.0.1 " * 20_000, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_numbers_side_by_side(spark, docs):
    found = personal.personal_spans(docs, personal.train_model(docs)).filter("doc_id >= 1000").collect()
    texts = {r.doc_id: r.text for r in docs.filter("doc_id >= 1000").collect()}
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.plain) for s in r.spans] for r in found}
    assert spans[1000] == [("ip", "10.0.0.1", True), ("card", CARDS[2], False), ("card", CARDS[0], False)]
    assert spans[1001] == [("phone", "+1 (555) 555-0100", False), ("card", CARDS[2], False), ("email", "a@b.org", True)]
    assert spans[1002] == spans[1003] == spans[1004] == spans[1005] == []
    assert len(spans[1006]) == 20_000 and len(found) == 8
    row = next(r for r in found if r.doc_id == 1001)
    assert personal.masked(texts[1001], row.spans) == "é [PHONE] [CARD]. [EMAIL]"


def test_without_examples_only_the_patterns_count(spark, docs):
    empty = docs.limit(0)
    model = personal.train_model(empty)
    assert personal.personal_spans(empty, model).count() == 0
    assert [s[3] for s in personal.Finder(model).spans(f"10.0.0.1 {CARDS[2]}")] == [True]


def test_counts_and_digests_of_a_table(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for row in personal.document_personal_data(spark, scratch_dir).join(docs.select("doc_id", "text"), "doc_id").collect():
        plain = _by_regex(row.text or "")
        listed = [f"{personal.KINDS[kind]}:{start}:{end}" for start, end, kind in plain]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == i for *_, k in plain) for i in range(4)]
        assert set(listed) <= set(row.spans.split(",")) | {""}
