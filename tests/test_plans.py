"""Physical-plan checks: work stays in the JVM and rankings trim before ranking."""

from __future__ import annotations

import importlib

import pytest

JOBS = {
    "timetable": ["clean_activities", "cohort_sessions", "session_breaks", "long_break_rate",
                  "daily_contact_hours", "daily_span", "span_rates", "teacher_sessions",
                  "room_occupancy", "room_occupancy_by_year", "building_activity_mix",
                  "table_profile", "dense_row_number", "course_code_audit",
                  "approx_course_counts", "staffed_activities"],
    "serial": ["clean_serial_timetable", "weekly_spread_rate", "monthly_trend",
               "course_contact_flags"],
    "warehouse": ["build_fact", "null_safe_full_join", "sales_by_customer",
                  "returns_by_subcategory", "money_text_parse"],
}
RANKINGS = [("timetable", "break_hours_ranking"), ("timetable", "programme_hours_ranking"),
            ("timetable", "teacher_hours_ranking"), ("timetable", "room_occupancy"),
            ("serial", "serial_teacher_span_ranking")]


def _plan(spark, module, name, data_dir):
    job = getattr(importlib.import_module(f"lectern.jobs.{module}"), name)
    return job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, ns in JOBS.items() for n in ns])
def test_no_python_evaluation(spark, small_dir, module, name):
    plan = _plan(spark, module, name, small_dir)
    assert "EvalPython" not in plan and "PythonUDF" not in plan, name


@pytest.mark.parametrize("module,name", RANKINGS)
def test_rankings_limit_each_partition_first(spark, small_dir, module, name):
    plan = _plan(spark, module, name, small_dir)
    assert "WindowGroupLimit" in plan and "Partial" in plan, name


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(spark, "warehouse", "money_text_parse", small_dir)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "customer_name" not in scan and "profit" in scan


@pytest.mark.parametrize("module,name", [("timetable", "cohort_sessions"),
                                         ("timetable", "teacher_sessions"),
                                         ("timetable", "course_code_audit"),
                                         ("serial", "clean_serial_timetable")])
def test_hot_keys_are_pre_aggregated_before_the_shuffle(spark, small_dir, module, name):
    plan = _plan(spark, module, name, small_dir)
    assert "partial_" in plan, name


def test_skewed_course_keeps_one_row_per_cohort_and_start(spark):
    import datetime as dt

    from lectern.plans import timetable as TT
    schema = ("row_id bigint, extract string, name string, description string, hostkey string, "
              "hostkey_1 string, activity_type string, date string, start string, `end` string, "
              "size string, room string, loaded_at timestamp_ntz")
    loaded = dt.datetime(2013, 1, 1)
    # a third of the lines share one course, programme and start time
    rows = [(i, "x", "P B1 a", "d", "201399517", None, "HC", "2-9-2013 00:00", "09:00:00",
             "10:00:00", "10", "R 1", loaded) for i in range(1, 301)]
    rows += [(i, "x", f"Q{i % 40} B2 a", "d", f"2014{i:05d}", None, "HC", "2-9-2013 00:00",
              f"{8 + i % 9:02d}:00:00", f"{9 + i % 9:02d}:00:00", "5", "R 2", loaded)
             for i in range(301, 901)]
    progs = spark.createDataFrame([("P", "B-Pe")], "abbreviation string, name string")
    sessions = TT.cohort_sessions(spark.createDataFrame(rows, schema).repartition(6), progs)
    hot = sessions.where(sessions.programme == "P").collect()
    assert [(r.row_id, r.course) for r in hot] == [(1, 201399517)]
    keys = sessions.groupBy("start_ts", "study_year", "programme").count()
    assert keys.where("count > 1").count() == 0


def test_counting_for_a_fit_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from lectern.plans import models as M
    births = spark.createDataFrame([(i, M.HOME_BIRTH if i % 3 else "other", i % 4, "Dutch", "35+", "urban") for i in range(40)],
                                   "record_id long, child_birth string, parity long, etnicity string, age_cat string, urban string")
    counted = M.count_combinations(M.recode_births(births), {"_n": F.count(F.lit(1))})
    assert counted.rdd.getNumPartitions() == 1 and counted.agg(F.sum("_n")).first()[0] == 40
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Coalesce 1" not in plan
    counted.unpersist()


def test_conflicting_bookings_need_no_table_of_names_after_sorting(spark, small_dir):
    plan = _plan(spark, "timetable", "room_conflict_audit", small_dir).splitlines()
    sorted_at = max(i for i, line in enumerate(plan) if "Window" in line)
    grouped = [line for line in plan[:sorted_at] if "HashAggregate(keys=" in line]
    assert grouped and not any("name#" in line.split("functions=")[0] for line in grouped)
