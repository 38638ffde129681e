"""Similarity join, components and nearest neighbours against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import jaccard, neighbours
from lectern.llm.components import connected_components


def _shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _expected(rows, n, percent):
    sets, root = {i: _shingles(t, n) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (3, 50)])
def test_groups_match_brute_force(spark, n, percent):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage, rows = " ".join(word() for _ in range(60)), []
    for base in range(12):  # near copies around the threshold, and a passage that all share
        words = [word() for _ in range(rng.choice([5, 30, 200, 700]))]
        for _ in range(9):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 35))):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy) + (" " + passage if base % 3 == 0 else "")))
    rows += [(200 + i, t) for i, t in enumerate([None, "", " \n", "one two", "One  two", "one two three", passage, passage])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("other"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(
        docs, words=n, similarity=(percent, 100)).collect()}
    assert got == _expected(rows, n, percent)


def test_repeated_rows_change_no_link(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:82] + ["x"] * 3 + words[85:]))] * 2  # 0.7 to 0.85 alike
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = _expected(dict(rows).items(), 4, 95)
    got = [(r.doc_id, (r.n_shingles, r.component_id)) for r in jaccard.similar_groups(docs, similarity=(95, 100)).collect()]
    assert sorted(got) == sorted([*want.items()] * 2) and want[2][1] == 2


def test_large_group_below_the_threshold(spark):
    rng = random.Random(8)  # copies of one text, most of them 0.7 to 0.85 alike
    words = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(words))]
    for i in range(1, 250):
        copy = list(words)
        for _ in range(rng.randrange(0, 7)):
            copy[rng.randrange(150)] = f"x{rng.randrange(3000)}"
        rows.append((i, " ".join(copy)))
    rng.shuffle(rows)
    for kept in (rows, [r for r in rows if r[0]]):  # with and without the text they come from
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in
               jaccard.similar_groups(spark.createDataFrame(kept, "doc_id long, text string")).collect()}
        assert got == _expected(kept, 4, 85)


def test_groups_of_an_empty_table(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 99), (100, 99), (7, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_neighbours_match_brute_force(spark, spread):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((8, 12))[rng.integers(0, 8, 600)] + spread * rng.standard_normal((600, 12))
    vectors[300:330] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, [0.0] * 12), (1100, [float("nan")] * 12), (1200, [None] * 12), (1300, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit(0))
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == [0, 100, 200, 300, 400, 500]
    for query, found in got.items():
        distances = np.sqrt(((vectors - vectors[query])**2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(600), distances)) if i != query][:5]
        assert [i for i, _ in found] == order
        assert np.allclose([s for _, s in found], distances[order], atol=1e-12)


def test_fewer_vectors_than_neighbours(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in neighbours.nearest(frame, F.col("vec_id") == 0).collect()] == [1]
    assert neighbours.nearest(frame.filter("false"), F.col("vec_id") == 0).count() == 0


def test_vectors_of_other_lengths_remove_none(spark):
    rows = [(i, [1.0, float(i)]) for i in range(6)] + [(10, [1.0, 2.0, 3.0]), (11, [1.0, 2.0, 4.0]), (12, [5.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id").isin(0, 10, 12), k=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (10, 1, 11)]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_repeated_vectors_take_no_place(spark):
    rows = [(0, [1.0, 0.0])] + [(5, [1.0, 0.1])] * 4 + [(i, [1.0, 0.1 * i]) for i in range(10, 14)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [5, 10, 11, 12, 13]
