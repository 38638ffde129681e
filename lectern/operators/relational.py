"""Relational helpers whose null and ordering rules differ from Spark's defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the whole row that is smallest in ``order``, nulls last.

    Null keys form their own group. Written as an aggregation of
    ``min(struct(order..., rest...))`` so a hot key is pre-reduced on the map
    side instead of landing in one window task. ``order`` should identify a
    row within its group; remaining columns only break exact ties.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    nulls_last = [x for c in order for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    first = F.min(F.struct(*nulls_last, *rest)).alias("_first")
    picked = df.groupBy(*keys).agg(first)
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col("_first").getField(c).alias(c) for c in order + rest]
                         ).select(*df.columns)


def null_safe_full_join(left: DataFrame, right: DataFrame, left_key: str,
                        right_key: str | None = None, out_key: str | None = None) -> DataFrame:
    """Full outer join where null keys match; the key appears once."""
    right_key = right_key or left_key
    out_key = out_key or left_key
    lk, rk = "_lk", "_rk"
    lhs = left.withColumnRenamed(left_key, lk)
    rhs = right.withColumnRenamed(right_key, rk)
    joined = lhs.join(rhs, lhs[lk].eqNullSafe(rhs[rk]), "full")
    rest = [c for c in joined.columns if c not in (lk, rk)]
    return joined.select(F.coalesce(F.col(lk), F.col(rk)).alias(out_key), *rest)


def natural_join(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on every column name the two frames share."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("natural_join: the frames share no column")
    return left.join(right, shared, how)


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    The one-row side is broadcast - its size is fixed at one row - so ``df`` is
    never shuffled; each row meets exactly one partner.
    """
    key = "_scalar_key"
    scalar = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(scalar, key, "inner").drop(key)


def strict_sum(c: Column) -> Column:
    """Sum that is null as soon as one input is null (and for no rows)."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def count_distinct_with_null(c: Column) -> Column:
    """Distinct values, where null counts as one value when present."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames, matching columns by name and keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def in_set(c: Column, values: Sequence) -> Column:
    """Membership that is never null: a null value is simply not in the set."""
    return F.coalesce(c.isin(*values), F.lit(False))


def recode(condition: Column, when_true, when_false) -> Column:
    """Two-way choice; a null condition gives null (not the 'false' branch)."""
    return F.when(condition, when_true).when(~condition, when_false)


def aggregate_by(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None
                 ) -> DataFrame:
    """Grouped sum that leaves out rows with a null in any key."""
    return (df.dropna(subset=list(keys)).groupBy(*keys)
            .agg(F.sum(value).alias(out or value)))


def sort_rows(df: DataFrame, keys: Sequence[str | Column], descending: Sequence[bool] = (),
              order: str = "row_id") -> DataFrame:
    """Stable multi-key sort with nulls last; ties keep the ``order`` column's order."""
    desc = list(descending) + [False] * (len(keys) - len(descending))
    cols = [(F.col(k) if isinstance(k, str) else k) for k in keys]
    exprs = [c.desc_nulls_last() if d else c.asc_nulls_last() for c, d in zip(cols, desc)]
    return df.orderBy(*exprs, F.col(order).asc())


def head_rows(df: DataFrame, n: int = 6, order: str = "row_id") -> DataFrame:
    """The first ``n`` rows in ``order`` (Spark keeps only the top n of each partition)."""
    return df.orderBy(order).limit(n)
