"""Tables that grow batch by batch, where a batch is visible as a whole or not at all.

Spark moves the files of an append into place one by one, so a reader could see half of an
append that was interrupted. Here every append writes to a folder of its own, and a record
of one row, a single small file, then makes that folder part of the table. Readers open
the recorded folders only. What an interrupted append leaves behind is never read; the
repeated append writes a new folder.

One writer at a time. Folders that are no longer needed are left for the storage's own
clean-up rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

RECORD = "position int, folder string, labels array<string>, snapshot boolean"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be opened at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


class BatchTable:
    """The table at ``path``, whose rows have ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema
        self._records = f"{self.path}/_records"  # the leading underscore hides it from file listings

    def records(self) -> list[Row]:
        """One row per append, oldest first."""
        if not path_exists(self.spark, self._records):
            return []
        return sorted(self.spark.read.schema(RECORD).parquet(self._records).collect(), key=lambda r: r.position)

    def labels(self) -> set[str]:
        """Labels of all batches that were appended."""
        return {label for record in self.records() for label in record.labels}

    def since_snapshot(self) -> list[Row]:
        """The records that make up the table now: the last snapshot and what came after it."""
        records = self.records()
        start = max((i for i, r in enumerate(records) if r.snapshot), default=0)
        return records[start:]

    def read(self) -> DataFrame:
        folders = [f"{self.path}/{r.folder}" for r in self.since_snapshot()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, rows: DataFrame, labels: Iterable[str] = (), snapshot: bool = False) -> None:
        """Add ``rows``, known by ``labels``, or replace the whole table by them as a ``snapshot``."""
        records, folder = self.records(), uuid.uuid4().hex
        rows.select(self.schema.names).write.parquet(f"{self.path}/{folder}")
        position = records[-1].position + 1 if records else 1
        record = self.spark.createDataFrame([(position, folder, sorted(labels), snapshot)], RECORD)
        record.coalesce(1).write.mode("append").parquet(self._records)
