"""Loading jobs: typed load with quarantine, and the resumable incremental load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.plans import timetable as TT
from lectern.session import job_path, source_tag
from lectern.sources.csv import read_records
from lectern.sources.sinks import write_report
from lectern.sources.tables import read_table
from lectern.streaming.incremental import load_new_rows

TYPED_COLUMNS = ["row_id", "extract", "name", "description", "hostkey", "hostkey_1",
                 "activity_type", "date", "start_ts", "end_ts", "size", "room", "loaded_at"]
INCREMENTAL_COLUMNS = ["row_id", "extract", "name", "hostkey", "hostkey_1", "date", "start",
                       "end", "loaded_at"]


def activity_typed_load(spark, data_dir):
    """Validate and type raw lines; write good lines per extract, quarantine the rest.

    Raises when written valid plus quarantined lines do not add up to the input.
    """
    raw = read_table(spark, data_dir, "activities")
    checked = TT.validate_lines(raw)
    base = job_path(spark, "activity_typed_load", source_tag(data_dir))
    good = checked.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    write_report(good, base + "/typed", ["extract"])
    write_report(checked.where(F.col("reason").isNotNull()).select(
        "row_id", "extract", "reason", "date_text", "start_text", "end_text", "size_text"),
        base + "/quarantine")
    typed = spark.read.schema(good.schema).parquet(base + "/typed")  # an extract named 2013 stays text
    quarantined = spark.read.parquet(base + "/quarantine")
    counts = typed.select(F.lit(1).alias("one")).unionAll(
        quarantined.select(F.lit(1).alias("one"))).count()
    if counts != raw.count():
        raise RuntimeError("typed load lost or duplicated lines")
    return typed.select(*TYPED_COLUMNS)


EXTRACT_COLUMNS = ["row_id", "extract", "name", "description", "hostkey", "hostkey_1", "activity_type", "date", "start",
                   "end", "size", "room"]


def load_extract_files(spark: SparkSession, folder: str, sep: str, encoding: str) -> DataFrame:
    """Read the delimited activity extracts in ``folder``; write good and malformed records apart.

    Malformed records keep their text, so that they can be mended and loaded again.
    """
    schema = ", ".join(f"`{c}` {'bigint' if c == 'row_id' else 'string'}" for c in EXTRACT_COLUMNS)
    good, malformed = read_records(spark, folder, schema, sep, encoding)
    base = job_path(spark, "activity_extract_files", source_tag(folder))
    write_report(good, base + "/lines")
    write_report(malformed, base + "/malformed")
    return spark.read.schema(good.schema).parquet(base + "/lines")


def activity_incremental_load(spark, data_dir):
    """Load the activity lines that have arrived since the last run, each exactly once."""
    base = job_path(spark, "activity_incremental_load", source_tag(data_dir))
    source = read_table(spark, data_dir, "activities").select(*INCREMENTAL_COLUMNS)
    return load_new_rows(spark, source, base + "/target").select(*INCREMENTAL_COLUMNS)
