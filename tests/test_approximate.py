"""Approximate answers checked against exact brute-force counts and ranks."""

from __future__ import annotations

from pyspark.sql import functions as F

from lectern.jobs import timetable as jobs
from lectern.plans import timetable as TT


def test_course_counts_within_five_percent(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        approx = {r.programme: r.n_courses_approx
                  for r in jobs.approx_course_counts(spark, folder).collect()}
        clean = TT.clean_activities(jobs._activities(spark, folder))
        exact = {r.programme: r.n for r in
                 clean.groupBy("programme").agg(F.count_distinct("course").alias("n")).collect()}
        assert approx.keys() == exact.keys()
        for k, n in exact.items():
            assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    got = {r.programme: r for r in jobs.approx_session_length_quantiles(spark, small_dir).collect()}
    sessions = jobs.cohort_frame(spark, small_dir).select("programme", "hours").collect()
    by_prog: dict = {}
    for r in sessions:
        by_prog.setdefault(r.programme, []).append(r.hours)
    assert got.keys() == by_prog.keys()
    for prog, values in by_prog.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[prog].p50), (0.9, got[prog].p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (prog, q, v)
