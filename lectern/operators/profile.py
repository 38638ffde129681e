"""Table profiles: per-column types, nulls and exact distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.streaming.batches import BatchTable

from lectern.operators.relational import count_distinct_with_null


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, type, rows, nulls and distinct non-null values.

    Each column is profiled by its own aggregate over a one-column scan, so a
    columnar source reads every column once; distinct counts are exact.
    """
    parts = []
    for position, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        parts.append(df.select(c).agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.count(F.lit(1)) - F.count(c)).alias("n_nulls"),
            F.count_distinct(c).alias("n_distinct")).select(
            F.lit(position).alias("position"), F.lit(field.name).alias("column"),
            F.lit(field.dataType.simpleString()).alias("type"), "n_rows", "n_nulls",
            "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_counts(df: DataFrame, by: str, columns: Sequence[str],
                    names: Sequence[str]) -> DataFrame:
    """Per ``by`` group, distinct values of each column (null counts as one)."""
    return df.groupBy(by).agg(*[count_distinct_with_null(F.col(c)).alias(n)
                                for c, n in zip(columns, names)])


SUMMARIES = "extract string, name binary, hostkey binary, room binary"
_SKETCH_BITS = 14  # 16,384 registers: a standard error under 1%


def growing_distinct_counts(lines: DataFrame, summaries: BatchTable) -> DataFrame:
    """Estimated distinct values of name, hostkey and room in each extract and all before it.

    A sketch per extract is stored in ``summaries``; extracts that have one are not read again,
    so a new extract costs one pass over its own lines. Nulls are not counted, and a null
    ``extract`` is left out. Extracts are ordered by name.
    """
    columns = ["name", "hostkey", "room"]
    arrived = [r["extract"] for r in lines.where("extract IS NOT NULL").select("extract").distinct().collect()]
    new = sorted(set(arrived) - summaries.labels())
    if new:
        summaries.append(lines.where(F.col("extract").isin(new)).groupBy("extract").agg(
            *[F.hll_sketch_agg(c, _SKETCH_BITS).alias(c) for c in columns]), new)
    # A few rows: one per extract, each joined with those before it.
    stored = summaries.read()
    earlier = stored.select(F.col("extract").alias("_until"), *columns)
    return (stored.select("extract").join(earlier, F.col("_until") <= F.col("extract")).groupBy("extract")
            .agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"n_{c}s") for c in columns]))
