"""Shapes shared by the KPI jobs: violation rates, tie-keeping rankings, histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.relational import attach_scalar

RATE_COLUMNS = ["n_total", "n_violations", "pct"]


def pct(n: Column, total: Column) -> Column:
    """100 * n / total as a double, null when total is 0."""
    return F.when(total > 0, F.lit(100.0) * n / total)


def rate(units: DataFrame, condition: Column) -> DataFrame:
    """One row: units, units meeting ``condition`` and their percentage."""
    agg = units.agg(F.count(F.lit(1)).alias("n_total"),
                    F.count_if(condition).alias("n_violations"))
    return agg.select("n_total", "n_violations",
                      pct(F.col("n_violations"), F.col("n_total")).alias("pct"))


def rates(units: DataFrame, conditions: dict[str, Column],
          totals: dict[str, Column] | None = None, label: str = "metric") -> DataFrame:
    """Several rates over the same units in one pass, one row per metric.

    ``totals`` optionally restricts the units counted for a metric (for
    example only Fridays); by default every unit counts.
    """
    totals = totals or {}
    aggs = []
    for i, (name, cond) in enumerate(conditions.items()):
        unit = totals.get(name)
        total = F.count(F.lit(1)) if unit is None else F.count_if(unit)
        hit = F.count_if(cond if unit is None else (unit & cond))
        aggs += [total.alias(f"t{i}"), hit.alias(f"v{i}")]
    wide = units.agg(*aggs)
    rows = [F.struct(F.lit(name).alias(label), F.col(f"t{i}").alias("n_total"),
                     F.col(f"v{i}").alias("n_violations"))
            for i, name in enumerate(conditions)]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return long.withColumn("pct", pct(F.col("n_violations"), F.col("n_total")))


def ranking(totals: DataFrame, measure: str, n: int | None = 10) -> DataFrame:
    """Rank groups by ``measure`` descending, keeping ties.

    Totals that are zero or null are dropped; rank = 1 + number of groups with
    a strictly larger total. With ``n`` only ranks <= n remain. The rank runs
    over the already-aggregated groups, and Spark limits each partition to its
    top n before the single ordered partition.
    """
    kept = totals.where(F.col(measure).isNotNull() & (F.col(measure) != 0))
    ranked = kept.withColumn("rank", F.rank().over(Window.orderBy(F.desc(measure))))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def equal_width_histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max], empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw); the maximum falls in the last bin, and
    when max = min every value is in bin 1.
    """
    spark = values.sparkSession
    v = F.col(column)
    bounds = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / float(bins)
    binned = (attach_scalar(values.where(v.isNotNull()), bounds)
              .select(F.when(F.col("hi") == F.col("lo"), F.lit(1))
                      .otherwise(F.least(F.floor((v - F.col("lo")) / width) + 1,
                                         F.lit(bins))).cast("int").alias("bin")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = attach_scalar(grid, bounds)
    lo, hi = F.col("lo"), F.col("hi")
    w = (hi - lo) / float(bins)
    out = grid.select("bin", (lo + (F.col("bin") - 1) * w).alias("lower"),
                      (lo + F.col("bin") * w).alias("upper"))
    return (out.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def stack_rows(frames: Sequence[tuple[str, DataFrame]], label: str) -> DataFrame:
    """Union rate rows of several sources, tagging each with ``label``."""
    out = None
    for name, frame in frames:
        tagged = frame.select(F.lit(name).alias(label), *RATE_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out
