"""Exactly-once loading of a source that grows over time.

The target itself is the record of progress: a run reads the newest load time it holds
and appends the rows from there on that are not in it yet. An append becomes visible as a
whole or not at all, so a run that stops at any point can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.streaming.batches import BatchTable


def load_new_rows(spark: SparkSession, source: DataFrame, target_path: str,
                  key: str = "row_id", ts: str = "loaded_at") -> DataFrame:
    """Append the rows of ``source`` that the batch table at ``target_path`` lacks.

    ``ts`` must not decrease as rows arrive. Rows with the newest time already loaded, and
    rows without a time, are compared by ``key``; older ones are not read again. The first
    run loads the whole backlog in one pass. Returns the target table.
    """
    table = BatchTable(spark, target_path, source.schema)
    if not table.records():
        table.append(source)
        return table.read()
    target = table.read()
    newest = F.broadcast(target.agg(F.max(ts).alias("_newest")))  # one row
    recent = F.col(ts).isNull() | F.col("_newest").isNull() | (F.col(ts) >= F.col("_newest"))
    present = target.join(newest, recent).select(key)
    table.append(source.join(newest, recent).drop("_newest").join(present, key, "left_anti"))
    return table.read()
