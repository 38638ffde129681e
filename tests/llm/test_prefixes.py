"""The prefix trie against one built with plain dictionaries."""

import hashlib
import random

import pytest

from lectern.llm.prefixes import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string"


def _by_hand(turns, ids=()):
    convs = {i: [] for i in ids} | {t[0]: [] for t in turns if t[0] is not None}
    for t in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        if t[0] is not None:
            convs[t[0]].append((t[2] or "", t[3] or ""))
    members = {}
    for c, path in convs.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def below(p):
        return [p] + [x for q in children[p] for x in below(q)]

    rows = set()
    for p, who in members.items():
        tree = below(p)
        ends = ",".join(str(c) for c in sorted(who) if len(convs[c]) == len(p))
        rows.add((min(who), len(p), min(members[p[:-1]]) if p else None, len(who), len(children[p]),
                  sum(not children[q] for q in tree),
                  sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in tree if q),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows, len(members)


def _check(spark, turns, ids=(), shards=None):
    more = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame([(*t, "x") for t in turns], TURNS), more, shards).collect()]
    want, n = _by_hand(turns, ids)
    assert set(got) == want and len(got) == n


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie_of_random_conversations(spark, shards):
    # Made-up turns: few texts, so that many conversations begin alike; a third are all equal.
    rng = random.Random(shards)
    turns = []
    for c in rng.sample(range(-20, 1000), 150):
        path = [("user", "hi"), ("assistant", "yes é")] if c % 3 == 0 else [
            (rng.choice(["user", None]), rng.choice(["", None, "a", "bb", "ab"])) for _ in range(rng.randrange(1, 6))]
        turns += [(c, i, *turn) for i, turn in enumerate(path)]
    _check(spark, turns, ids=[5000, 5001], shards=shards)


def test_odd_conversations(spark):
    _check(spark, [(1, None, "user", "first"), (1, 1, "user", "x" * 100_000), (2, 7, None, "first"), (None, 1, "user", "no"),
                   (3, 1, "us", "erfirst"), (4, 1, "user", "first")] + [(5, i, "user", "again") for i in range(400)]
           + [(6, i, "user", "again") for i in range(401)])
    _check(spark, [(1, 2, "user", "same"), (1, 2, "user", "same")])  # a repeated row is a turn of its own
    _check(spark, [], ids=[3])
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
