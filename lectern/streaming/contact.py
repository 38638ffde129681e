"""Contact hours per cohort-day, maintained while activity lines stream in.

The stream keeps, per cohort and start time, the line with the smallest
(row_id, course) seen so far - the same line the batch job keeps - in
Spark's state store. Each micro-batch appends the keys it changed to an update
log; a micro-batch that is replayed after a restart is recorded already and left
out. The current contact hours are the per-day sums over the smallest entry of
every key in the log. After ``COMPACT_AFTER`` appends the log is replaced by that
smallest entry per key, so reading it costs the same however often the stream ran.
Late lines (loaded after their session date) simply update their key; no watermark
drops them.

Because late lines must still count, the state keeps one small entry per
cohort session and is never expired. For large timetables run the session
with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
which keeps state on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import text as X
from lectern.plans import timetable as TT
from lectern.sources.tables import SCHEMAS
from lectern.streaming.batches import BatchTable

SESSION_KEY = ["start_ts", "study_year", "programme"]
UPDATES = """start_ts timestamp_ntz, study_year string, programme string,
    best struct<row_id: bigint, no_course: boolean, course: bigint, date: date, hours: double, size: double>"""
COMPACT_AFTER = 8  # appends to the update log


def cohort_candidates(lines: DataFrame) -> DataFrame:
    """Cohort session candidates of raw lines (works on batch and streaming frames)."""
    sessions = (TT.course_sessions(lines).where(F.col("date").isNotNull())
                .withColumn("programme", X.first_word(F.col("name"))))
    return TT.with_session_fields(TT.with_cohort(sessions))


def update_log(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(spark, out_dir.rstrip("/") + "/updates", UPDATES)


def smallest_entries(log: BatchTable) -> DataFrame:
    return log.read().groupBy(*SESSION_KEY).agg(F.min("best").alias("best"))


def compact(log: BatchTable, after: int = COMPACT_AFTER) -> None:
    """Replace a log of more than ``after`` appends by one entry per key."""
    if len(log.since_snapshot()) > after:
        log.append(smallest_entries(log), snapshot=True)


def start_contact_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         files_per_batch: int = 8):
    """Start the stream over Parquet files arriving in ``source_dir``; returns the query.

    It processes what is available and stops (``availableNow``); run it again
    when new files land. Progress lives in ``out_dir/checkpoint``. A line that arrives in
    several files counts once, so what interrupted loads left in ``source_dir`` does no harm.
    """
    lines = (spark.readStream.schema(SCHEMAS["activities"])
             .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True).parquet(source_dir))
    best = cohort_candidates(lines).groupBy(*SESSION_KEY).agg(
        F.min(F.struct("row_id", F.col("course").isNull().alias("no_course"), "course", "date", "hours", "size")).alias("best"))
    log = update_log(spark, out_dir)

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in log.labels():
            log.append(batch, [str(batch_id)])
        compact(log)

    return (best.writeStream.outputMode("update").foreachBatch(write_updates)
            .option("checkpointLocation", out_dir.rstrip("/") + "/checkpoint")
            .trigger(availableNow=True).start())


def current_contact_hours(spark: SparkSession, out_dir: str, short: float = 4.0,
                          long: float = 6.0) -> DataFrame:
    """Contact hours per cohort-day from the update log written so far."""
    kept = smallest_entries(update_log(spark, out_dir)).select(
        F.col("best.date").alias("date"), "programme", "study_year",
        F.col("best.hours").alias("hours"), F.col("best.size").alias("size"))
    days = TT.daily_contact_hours(kept, short, long)
    return days.select("date", "programme", "study_year", "contact_hours", "under_4h",
                       "over_6h")


def run_contact_stream(spark: SparkSession, source_dir: str, out_dir: str,
                       files_per_batch: int = 8) -> DataFrame:
    query = start_contact_stream(spark, source_dir, out_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_contact_hours(spark, out_dir)
