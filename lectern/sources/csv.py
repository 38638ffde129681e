"""Delimited text extracts (the raw form of the timetable and sales files)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.session import stored


def snake_case(name: str) -> str:
    """'Tijd van' -> 'tijd_van', 'Order ID' -> 'order_id', 'Sub-Category' -> 'sub_category'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: str | None = None,
                   sep: str = ";", encoding: str = "ISO-8859-1",
                   null_values: Sequence[str] = ("NA",), names: Sequence[str] | None = None
                   ) -> DataFrame:
    """Read delimited text with a header in one distributed scan.

    Fields are trimmed; empty fields and ``null_values`` read as null. With a
    ``schema`` (DDL) nothing is inferred. Columns are renamed by position to
    ``names`` when given (repeated headers get numbered by Spark), otherwise
    to snake case.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("encoding", encoding).option("ignoreLeadingWhiteSpace", True)
              .option("ignoreTrailingWhiteSpace", True).option("mode", "PERMISSIVE"))
    if null_values:
        reader = reader.option("nullValue", null_values[0])
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    df = df.toDF(*(names or [snake_case(c) for c in df.columns]))
    for extra in null_values[1:]:
        df = df.replace(extra, None)
    return df


def read_records(spark: SparkSession, paths: str | Sequence[str], schema: str, sep: str = ";",
                 encoding: str = "ISO-8859-1", null_values: Sequence[str] = ("", "NA")) -> tuple[DataFrame, DataFrame]:
    """Well-formed records of delimited files, and the text of the malformed ones in ``record``.

    A record is malformed if it has more or fewer cells than ``schema`` (DDL), whose columns
    stand for those of the header by position, or if a cell has the wrong type. Quoted cells
    may hold separators, doubled quotes and line breaks, so a file is read by one task; split
    very large extracts into several files. Text is kept as it is, but for ``null_values``.
    The parsed records are stored once and both results read from there.
    """
    parsed = (spark.read.schema(f"{schema}, _record string").options(
        header=True, sep=sep, encoding=encoding, multiLine=True, quote='"', escape='"', mode="PERMISSIVE",
        columnNameOfCorruptRecord="_record").csv(paths if isinstance(paths, str) else list(paths)))
    parsed = stored(parsed, "records")
    columns = [F.when(~F.col(f"`{c}`").isin(*null_values), F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`")
               for c, kind in parsed.drop("_record").dtypes]
    return (parsed.where(F.col("_record").isNull()).select(*columns),
            parsed.where(F.col("_record").isNotNull()).select(F.col("_record").alias("record")))
