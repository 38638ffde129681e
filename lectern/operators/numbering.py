"""Dense 1..n numbering in a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import stored

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sort_key(c: str | Column, descending: bool = False) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last() if descending else col.asc_nulls_last()


def dense_number(df: DataFrame, order: Sequence[str | Column], out: str = "seq") -> DataFrame:
    """Add ``out`` = position 1..n of each row in ``order`` (ascending, nulls last).

    ``order`` must be a total order (end it with a unique column), so the
    numbering does not depend on partitioning. The frame is range-partitioned
    and sorted once; each partition numbers its rows locally and adds the
    number of rows in all earlier partitions. The tagged rows are stored before
    they are read for the counts and again for the result: a second sort could
    split them at other places. Only the per-partition counts (one row per
    partition) are broadcast.
    """
    keys = [sort_key(c) for c in order]
    tagged = stored(df.orderBy(*keys)
                    .withColumn("_mid", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright(F.col("_mid"), _INDEX_BITS)), "numbered")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _INDEX_BITS)
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(out, F.col("_offset") + local + 1)
            .drop("_mid", "_part", "_offset"))


def dense_dimension(df: DataFrame, attrs: Sequence[str], id_col: str) -> DataFrame:
    """Distinct ``attrs`` numbered 1..n in ascending binary order, nulls last."""
    distinct = df.select(*attrs).distinct()
    numbered = dense_number(distinct, attrs, id_col)
    return numbered.select(id_col, *attrs)
