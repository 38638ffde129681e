"""Distributions, the trend band and the tree's substitutes against figures worked out apart."""

from __future__ import annotations

import math

import pytest

from lectern.functions import distributions as P
from lectern.plans import models as M
from lectern.plans.comparison import compare_models, confusion_statistics
from lectern.plans.tree import Cell, Node, classify, fit_rules, predict_rules


def test_quantiles_and_tails_equal_printed_tables():
    assert P.student_t_quantile(0.975, 10) == pytest.approx(2.228138852, abs=1e-8)
    assert P.student_t_quantile(0.975, 10**9) == pytest.approx(1.959963987, abs=1e-6)
    assert P.proportion_interval(8, 10) == pytest.approx((0.4439045, 0.9747893), abs=1e-7)
    assert P.proportion_interval(0, 10) == pytest.approx((0.0, 1 - 0.025 ** 0.1))
    assert P.chi_square_tail(3.841458821) == pytest.approx(0.05)
    for hits in range(0, 41):
        want = sum(math.comb(40, k) * 0.3**k * 0.7 ** (40 - k) for k in range(hits, 41))
        assert P.binomial_tail(hits, 40, 0.3) == pytest.approx(want, rel=1e-9)


def test_confusion_statistics_by_hand():
    s = confusion_statistics(tp=40, fn=10, fp=20, tn=30)
    assert s["accuracy"] == 0.7 and s["no_information_rate"] == 0.5 and s["kappa"] == pytest.approx(0.4)
    assert s["mcnemar_p"] == pytest.approx(math.erfc(math.sqrt(81 / 30 / 2)))
    assert (s["detection_rate"], s["detection_prevalence"]) == (0.4, 0.6)
    assert confusion_statistics(5, 0, 0, 0)["mcnemar_p"] is None and confusion_statistics(5, 2, 2, 0)["mcnemar_p"] == 1.0
    assert confusion_statistics(5, 0, 0, 0)["kappa"] is None and confusion_statistics(0, 0, 0, 0) == {}


def test_models_are_compared_on_the_same_rows(spark):
    rows = [("home", "home", "not_home"), ("home", "not_home", "home"), ("not_home", "home", "not_home")]
    a, b = compare_models(spark.createDataFrame(rows, "home string, one string, two string"), ["one", "two"]).collect()
    assert (a.model, a.n, a.tp, a.fn, a.fp, a.tn) == ("one", 3, 1, 1, 1, 0)
    assert (b.model, b.n, b.tp, b.fn, b.fp, b.tn) == ("two", 3, 1, 1, 0, 1)


def test_trend_band_by_hand(spark):
    rows = [(1, 1.0), (1, 3.0), (2, 3.0), (4, 8.0), (None, 1.0), (3, None)]
    band = {r.x: r for r in M.trend_band(spark.createDataFrame(rows, "x int, y double"), "y", "x").collect()}
    # Mean x 2, sxx 6, sxy 12, mean y 3.75: slope 2, squared residuals 2.75 on 2 degrees of freedom.
    spread = 4.30265273 * math.sqrt(2.75 / 2)
    for x in (1, 2, 4):
        width = spread * math.sqrt(1 / 4 + (x - 2) ** 2 / 6)
        assert tuple(band[x])[2:] == pytest.approx((3.75 + 2 * (x - 2), 3.75 + 2 * (x - 2) - width, 3.75 + 2 * (x - 2) + width))
    assert band[1].n_records == 2 and len(band) == 3
    two = M.trend_band(spark.createDataFrame([(1, 1.0), (2, 3.0)], "x int, y double"), "y", "x").collect()
    assert [(r.fit, r.lower) for r in sorted(two)] == [(1.0, None), (3.0, None)]
    one = M.trend_band(spark.createDataFrame([(1, 1.0), (1, 3.0), (1, 5.0)], "x int, y double"), "y", "x").collect()
    assert [tuple(r) for r in one] == [(1, 3, None, None, None)]


def _cell(pari, age, etni, urban, home, other):
    return Cell((pari, age, etni, urban), home, other)


def test_rows_with_unknown_parity_reach_a_leaf():
    many = [_cell("multi", "25-34", "Dutch", "urban", 50, 10), _cell("multi", "35+", "Dutch", "rural", 10, 0)]
    few = [_cell("primi", "<25", "Dutch", "urban", 5, 30), _cell("primi", "35+", "Dutch", "urban", 0, 5)]
    tree = Node(many + few, 0, frozenset({"multi"}), (Node(many), Node(few)))
    assert classify(tree, ("primi", "25-34", "Dutch", "urban")) == ("not_home", False)
    # Age agrees with parity on 60 + 35 + 10 of 110 rows, urbanity on 60 + 10: more than the 70 of the larger side.
    assert classify(tree, (None, "<25", "Dutch", "rural")) == ("not_home", True)
    assert classify(tree, (None, "35+", "Dutch", "urban")) == ("home", True)
    # An unknown age leaves no substitute that beats the larger side.
    assert classify(tree, (None, "40", "Dutch", "urban")) == ("home", True)
    assert classify(tree, ("other", "<25", "Dutch", "urban")) == ("home", False)


def test_every_birth_is_scored_once(spark):
    rows = [("home" if i % 10 else "not_home", "multi", "35+", "Dutch", "urban") for i in range(100)]
    rows += [("not_home", "primi", "<25", "Dutch", "urban")] * 60 + [("home", None, "<25", "Dutch", "urban")] * 3
    births = spark.createDataFrame(rows, "home string, pari string, age_cat string, etni string, urban string")
    scored = predict_rules(fit_rules(births), births)
    counts = {(r.pari, r.predicted, r.substituted): r["count"] for r in
              scored.groupBy("pari", "predicted", "substituted").count().collect()}
    assert counts == {("multi", "home", False): 100, ("primi", "not_home", False): 60, (None, "not_home", True): 3}
    assert fit_rules(births.limit(0)) is None
