"""Publishing results: partitioned report files and star-schema targets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def write_report(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet") -> None:
    """Replace the table at ``path`` (Parquet or CSV), optionally partitioned."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass
class WarehouseTarget:
    """Where star-schema tables go.

    ``kind='jdbc'``: tables ``schema.name`` in the database at ``url``, with
    driver and credentials in ``properties`` (supplied by the caller, never
    stored here). ``kind='catalog'``: a database of the Spark catalog whose
    table files live under ``location``.
    """

    schema: str
    kind: str = "catalog"
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    location: str | None = None

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"


def _ensure_database(spark: SparkSession, target: WarehouseTarget) -> None:
    where = f" LOCATION '{target.location}'" if target.location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target.schema}`{where}")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame],
                   target: WarehouseTarget) -> None:
    """Write every table to the target, replacing existing ones."""
    if target.kind == "jdbc":
        for name, df in tables.items():
            df.write.jdbc(target.url, target.qualified(name), mode="overwrite",
                          properties=target.properties)
        return
    _ensure_database(spark, target)
    for name, df in tables.items():
        writer = df.write.mode("overwrite").format("parquet")
        if target.location:
            writer = writer.option("path", f"{target.location.rstrip('/')}/{name}")
        writer.saveAsTable(target.qualified(name))


def list_tables(spark: SparkSession, target: WarehouseTarget) -> list[str]:
    """Names of the tables in the target schema."""
    if target.kind == "jdbc":
        listing = jdbc_query(spark, target,
                             "SELECT table_name FROM information_schema.tables "
                             f"WHERE table_schema = '{target.schema}'")
        return sorted(r[0] for r in listing.collect())
    return sorted(t.name for t in spark.catalog.listTables(target.schema))


def read_back(spark: SparkSession, target: WarehouseTarget, name: str) -> DataFrame:
    if target.kind == "jdbc":
        return spark.read.jdbc(target.url, target.qualified(name), properties=target.properties)
    return spark.table(target.qualified(name))


def jdbc_read(spark: SparkSession, target: WarehouseTarget, table: str,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a table in parallel slices of ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(target.url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=target.properties)
    return spark.read.jdbc(target.url, table, properties=target.properties)


def jdbc_query(spark: SparkSession, target: WarehouseTarget, sql: str) -> DataFrame:
    """Run a query inside the database and return its rows."""
    reader = spark.read.format("jdbc").option("url", target.url).option("query", sql)
    for k, v in target.properties.items():
        reader = reader.option(k, v)
    return reader.load()
