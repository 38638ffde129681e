"""A readable classification tree of home births.

All predictors are categories, so Spark counts the rows of every combination in one pass and
the tree is grown and pruned on those few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.plans.models import HOME, NOT_HOME

PREDICTORS = ("pari", "age_cat", "etni", "urban")


class Cell(NamedTuple):
    """Rows with the same levels of all predictors."""

    levels: tuple[str, ...]
    home: int
    other: int


def _sums(cells: list[Cell]) -> tuple[int, int]:
    return sum(c.home for c in cells), sum(c.other for c in cells)


def _impurity(cells: list[Cell]) -> float:
    """Gini impurity times the number of rows."""
    home, other = _sums(cells)
    return 2 * home * other / (home + other)


class Node(NamedTuple):
    """Rows of one place in the tree; a split sends the ``left`` levels of predictor ``by`` to the first side."""

    cells: list[Cell]
    by: int = 0
    left: frozenset[str] = frozenset()
    sides: tuple[Node, Node] | tuple[()] = ()

    def leaves(self) -> list[Node]:
        return [leaf for side in self.sides for leaf in side.leaves()] or [self]

    @property
    def predicted(self) -> str:
        home, other = _sums(self.cells)
        return HOME if home >= other else NOT_HOME


def _splits(cells: list[Cell]) -> Iterator[tuple[int, frozenset[str], list[Cell], list[Cell]]]:
    """Every way to part the levels of one predictor in two."""
    for i in range(len(cells[0].levels)):
        first, *others = sorted({c.levels[i] for c in cells})
        for n in range(len(others)):
            for chosen in combinations(others, n):
                left = frozenset({first, *chosen})
                yield i, left, [c for c in cells if c.levels[i] in left], [c for c in cells if c.levels[i] not in left]


def _pruned(cells: list[Cell], leaf_cost: float, min_split: int, min_leaf: int, depth: int) -> tuple[float, Node]:
    """Least cost (errors plus ``leaf_cost`` per leaf) of a subtree, and the subtree."""
    alone = min(_sums(cells)) + leaf_cost, Node(cells)
    splits = [(_impurity(a) + _impurity(b), i, left, a, b) for i, left, a, b in _splits(cells)
              if min(sum(_sums(a)), sum(_sums(b))) >= min_leaf] if depth and sum(_sums(cells)) >= min_split else []
    if not splits:
        return alone
    left_over, i, left, *sides = min(splits, key=lambda s: s[0])
    if left_over >= _impurity(cells) * (1 - 1e-12):
        return alone
    (cost_a, a), (cost_b, b) = (_pruned(side, leaf_cost, min_split, min_leaf, depth - 1) for side in sides)
    return (cost_a + cost_b, Node(cells, i, left, (a, b))) if cost_a + cost_b < alone[0] - 1e-9 else alone


def fit_rules(births: DataFrame, complexity: float = 0.01, min_split: int = 20, min_leaf: int = 7,
              max_depth: int = 30) -> Node | None:
    """The pruned tree, or None without complete rows.

    ``births`` has ``home`` and the predictors; rows with a null predictor are left out. A
    split must pay for its leaf with ``complexity`` times the errors of the undivided root.
    """
    counted = (births.dropna(subset=list(PREDICTORS)).groupBy(*PREDICTORS)
               .agg(F.count_if(F.col("home") == HOME).alias("n_home"), F.count(F.lit(1)).alias("n")).collect())
    cells = [Cell(tuple(r[p] for p in PREDICTORS), r.n_home, r.n - r.n_home) for r in counted]
    return _pruned(cells, complexity * min(_sums(cells)), min_split, min_leaf, max_depth)[1] if cells else None


def tree_rules(births: DataFrame, **limits) -> DataFrame:
    """One row per leaf of the pruned tree: the levels that lead to it, its rows and its label.

    ``limits`` are those of ``fit_rules``.
    """
    tree, rows = fit_rules(births, **limits), []
    for leaf in tree.leaves() if tree else []:
        home, other = _sums(leaf.cells)
        levels = ["|".join(sorted({c.levels[i] for c in leaf.cells})) for i in range(len(PREDICTORS))]
        rows.append((*levels, home + other, home, leaf.predicted))
    return births.sparkSession.createDataFrame(
        rows, ", ".join(f"{p} string" for p in PREDICTORS) + ", n bigint, n_home bigint, predicted string")


def substitute_side(node: Node, levels: tuple[str | None, ...]) -> int | None:
    """The side that the best substitute for a node's split chooses for ``levels``.

    Every other predictor sends each of its levels to the side that takes most of the node's
    rows with it. The one that agrees most often with the split decides, if it beats sending
    all rows to the larger side and knows the level. None if there is no such predictor.
    """
    sizes = [sum(_sums(side.cells)) for side in node.sides]
    best, chosen = max(sizes), None
    for j in range(len(levels)):
        if j == node.by:
            continue
        votes: dict[str, list[int]] = {}
        for side, part in enumerate(node.sides):
            for cell in part.cells:
                votes.setdefault(cell.levels[j], [0, 0])[side] += cell.home + cell.other
        agreement = sum(map(max, votes.values()))
        if levels[j] in votes and agreement > best:
            best, chosen = agreement, int(votes[levels[j]][1] > votes[levels[j]][0])
    return chosen


def classify(tree: Node, levels: tuple[str | None, ...]) -> tuple[str, bool]:
    """Predicted class of a row, and whether a null predictor had to be substituted.

    A level that a node does not know goes to the node's larger side.
    """
    node, substituted = tree, False
    while node.sides:
        level, side = levels[node.by], None
        if level is None:
            side, substituted = substitute_side(node, levels), True
        elif any(c.levels[node.by] == level for c in node.cells):
            side = int(level not in node.left)
        if side is None:
            side = int(sum(_sums(node.sides[1].cells)) > sum(_sums(node.sides[0].cells)))
        node = node.sides[side]
    return node.predicted, substituted


def predict_rules(tree: Node, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted`` and ``substituted``.

    Each combination of levels is classified once; there are few, whatever the number of rows.
    """
    found = rows.select(*PREDICTORS).distinct().collect()
    answers = rows.sparkSession.createDataFrame(
        [(*r, *classify(tree, tuple(r))) for r in found],
        ", ".join(f"_{p} string" for p in PREDICTORS) + ", predicted string, substituted boolean")
    same = [rows[p].eqNullSafe(answers[f"_{p}"]) for p in PREDICTORS]
    return rows.join(F.broadcast(answers), same).drop(*[f"_{p}" for p in PREDICTORS])
