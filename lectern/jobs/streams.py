"""Streaming job: contact hours per cohort-day as activity lines arrive."""

from __future__ import annotations

from lectern.session import job_path, source_tag
from lectern.sources.tables import read_table
from lectern.streaming.contact import run_contact_stream
from lectern.streaming.incremental import load_new_rows


def daily_contact_stream(spark, data_dir, files_per_batch: int = 32):
    """Land new activity lines and stream them into contact hours.

    The landing folder is filled by the exactly-once incremental loader; the
    stream picks up its files in micro-batches and resumes from its
    checkpoint, so running the job again adds nothing twice.
    """
    base = job_path(spark, "daily_contact_stream", source_tag(data_dir))
    lines = read_table(spark, data_dir, "activities")
    load_new_rows(spark, lines, base + "/landing")
    return run_contact_stream(spark, base + "/landing", base + "/stream", files_per_batch)
