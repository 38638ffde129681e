"""Full confusion statistics of classifiers that scored the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import distributions as P
from lectern.plans.models import HOME

STATISTICS = """model string, n bigint, tp bigint, fn bigint, fp bigint, tn bigint, accuracy double, accuracy_low double,
    accuracy_high double, no_information_rate double, accuracy_p double, kappa double, mcnemar_p double,
    detection_rate double, detection_prevalence double"""


def confusion_statistics(tp: int, fn: int, fp: int, tn: int) -> dict[str, float | None]:
    """Accuracy with its exact 95% interval and its test against always naming the larger class,
    kappa, McNemar's test with continuity correction, and detection shares.

    A statistic whose denominator is 0 is None.
    """
    n, right = tp + fn + fp + tn, tp + tn
    if n == 0:
        return {}
    larger = max(tp + fn, fp + tn) / n
    low, high = P.proportion_interval(right, n)
    chance = ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / n ** 2
    differ = fn + fp
    return {"accuracy": right / n, "accuracy_low": low, "accuracy_high": high, "no_information_rate": larger,
            "accuracy_p": P.binomial_tail(right, n, larger), "kappa": (right / n - chance) / (1 - chance) if chance < 1 else None,
            "mcnemar_p": None if differ == 0 else 1.0 if fn == fp else P.chi_square_tail((abs(fn - fp) - 1) ** 2 / differ),
            "detection_rate": tp / n, "detection_prevalence": (tp + fp) / n}


def compare_models(scored: DataFrame, models: list[str], reference: str = "home", positive: str = HOME) -> DataFrame:
    """One row per column of ``models``, which hold predictions of the classes in ``reference``."""
    hit, named = F.col(reference) == positive, lambda m: F.col(m) == positive
    counts = scored.agg(*[F.count_if(c).alias(f"{m}_{k}") for m in models for k, c in {
        "tp": hit & named(m), "fn": hit & ~named(m), "fp": ~hit & named(m), "tn": ~hit & ~named(m)}.items()]).first()
    rows = []
    for model in models:
        cells = {k: counts[f"{model}_{k}"] for k in ("tp", "fn", "fp", "tn")}
        rows.append({"model": model, "n": sum(cells.values()), **cells, **confusion_statistics(**cells)})
    names = [c.split()[0] for c in STATISTICS.split(",")]
    return scored.sparkSession.createDataFrame([[r.get(c) for c in names] for r in rows], STATISTICS)
