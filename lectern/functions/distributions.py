"""Tail probabilities and quantiles for summaries of a few numbers on Spark's driver."""

from __future__ import annotations

import math
from collections.abc import Callable


def beta_cdf(x: float, a: float, b: float) -> float:
    """Probability that a beta variable with shapes ``a`` and ``b`` is at most ``x``."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):  # the fraction below converges fast on the other side
        return 1.0 - beta_cdf(1 - x, b, a)
    scale = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    # Continued fraction 1/(1 + d1/(1 + d2/(1 + ...))), as ratios of successive convergents.
    upper, lower, value = 1.0, 0.0, 1.0
    for i in range(1, 100_000):
        m = i // 2
        d = (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) if i % 2 == 0
             else -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)))
        lower, upper = 1 / (1 + d * lower), 1 + d / upper
        value *= upper * lower
        if i > 1 and abs(upper * lower - 1) < 1e-15:
            break
    return min(max(scale / value, 0.0), 1.0)


def quantile(cdf: Callable[[float], float], p: float) -> float:
    """The point in [0, 1] where ``cdf`` reaches ``p``."""
    low, high = 0.0, 1.0
    while (middle := (low + high) / 2) not in (low, high):
        low, high = (middle, high) if cdf(middle) < p else (low, middle)
    return high


def student_t_quantile(p: float, freedom: int) -> float:
    """Quantile of Student's t distribution for ``p`` of at least 0.5."""
    y = quantile(lambda y: beta_cdf(y, 0.5, freedom / 2), 2 * p - 1)
    return math.sqrt(freedom * y / (1 - y))


def proportion_interval(hits: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact (Clopper-Pearson) confidence interval of a proportion."""
    tail = (1 - level) / 2
    low = quantile(lambda x: beta_cdf(x, hits, n - hits + 1), tail) if hits else 0.0
    high = quantile(lambda x: beta_cdf(x, hits + 1, n - hits), 1 - tail) if hits < n else 1.0
    return low, high


def binomial_tail(hits: int, n: int, rate: float) -> float:
    """Chance of ``hits`` or more successes in ``n`` trials."""
    return beta_cdf(rate, hits, n - hits + 1) if hits else 1.0


def chi_square_tail(x: float) -> float:
    """Chance of ``x`` or more under chi-square with one degree of freedom."""
    return math.erfc(math.sqrt(x / 2))
