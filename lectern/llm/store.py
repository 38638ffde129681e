"""Intermediate tables in shared storage.

Unlike cached blocks they survive lost executors, and later steps read only the
columns they need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import output_root


def shared_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; where none is set, the library's output folder."""
    return (spark.conf.get("spark.checkpoint.dir", None) or output_root(spark)).rstrip("/")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back."""
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, stored table for broadcasting if it has at most ``rows`` rows.

    A larger one is returned as it is, and Spark shuffles both sides of its joins.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_in_small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let Python tasks of this session hold at most ``rows`` texts at a time."""
    if int(spark.conf.get(BATCH_ROWS)) > rows:
        spark.conf.set(BATCH_ROWS, rows)
