"""Publishing jobs: build a result once, write it, and return what was written.

Every job writes under the session's output folder (see ``lectern.session``)
and replaces its previous output. Shared inputs such as the cohort sessions
are materialised once per job and read by all of its KPIs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.jobs.timetable import cohort_frame, day_frame, session_lines
from lectern.operators import kpi
from lectern.plans import occupation as O
from lectern.plans import rooms as R
from lectern.plans import serial as S
from lectern.plans import teachers as TE
from lectern.plans import timetable as TT
from lectern.plans import trends as TR
from lectern.session import job_path, release, reuse, source_tag
from lectern.sources.sinks import write_report
from lectern.sources.tables import read_table


def _publish(spark: SparkSession, df: DataFrame, path: str, partition_by=()) -> DataFrame:
    write_report(df, path, partition_by)
    return spark.read.parquet(path)


def cohort_sessions_build(spark, data_dir):
    """Cohort sessions of all extracts, written partitioned by year."""
    path = job_path(spark, "cohort_sessions", source_tag(data_dir))
    written = _publish(spark, cohort_frame(spark, data_dir), path, ["year"])
    return written.select("row_id", "course", "date", "start_ts", "end_ts", "hours", "year",
                          "programme", "programme_name", "study_year")


def student_day_kpi_report(spark, data_dir):
    """All cohort-day rates (breaks, contact hours, spans) in one table."""
    sessions = reuse(day_frame(spark, data_dir))
    breaks = TT.long_break_rate(TT.session_breaks(sessions)).select(
        F.lit("long_break").alias("metric"), *kpi.RATE_COLUMNS)
    contact = TT.contact_hours_rates(TT.daily_contact_hours(sessions))
    spans = TT.span_rates(TT.daily_span(sessions))
    report = breaks.unionByName(contact).unionByName(spans)
    written = _publish(spark, report, job_path(spark, "student_day_kpi_report", source_tag(data_dir)))
    release(sessions)
    return written


def programme_ranking_report(spark, data_dir):
    """The four programme rankings (breaks, contact hours, size, span) in one table."""
    sessions = reuse(day_frame(spark, data_dir))
    parts = [
        ("breaks", TT.break_hours_ranking(TT.session_breaks(sessions)), "hours"),
        ("contact_hours", TT.programme_hours_ranking(sessions), "hours"),
        ("size", TT.programme_size_ranking(sessions), "size_total"),
        ("span", TT.programme_span_ranking(TT.daily_span(sessions)), "hours"),
    ]
    report = None
    for name, frame, measure in parts:
        rows = frame.select(F.lit(name).alias("ranking"), "programme",
                            F.col(measure).alias("value"), "rank")
        report = rows if report is None else report.unionByName(rows)
    written = _publish(spark, report, job_path(spark, "programme_ranking_report", source_tag(data_dir)))
    release(sessions)
    return written


def programme_trend_report(spark, data_dir):
    """Monthly trends of the top programmes of four rankings, for both institutions."""
    sessions = reuse(day_frame(spark, data_dir))
    sheet = reuse(S.clean_serial_timetable(read_table(spark, data_dir, "serial_activities")))
    report = TR.programme_trend_report(sessions, TT.daily_span(sessions), sheet)
    written = _publish(spark, report, job_path(spark, "programme_trend_report", source_tag(data_dir)))
    release(sessions)
    release(sheet)
    return written


def programme_yearly_trend(spark, data_dir):
    """The monthly trends of the top programmes, summed and averaged per calendar year."""
    return TR.programme_yearly_trend(programme_trend_report(spark, data_dir))


def programme_compliance_scorecard(spark, data_dir):
    """Short days, long days and long breaks of every programme of both institutions per year."""
    columns = ["date", "programme", "start_ts", "end_ts"]
    sheet = S.clean_serial_timetable(read_table(spark, data_dir, "serial_activities"))
    sessions = (day_frame(spark, data_dir).select(F.lit("cohort").alias("population"), *columns)
                .unionByName(sheet.select(F.lit("serial").alias("population"), *columns)))
    return _publish(spark, O.compliance_scorecard(O.programme_day_gaps(sessions)),
                    job_path(spark, "programme_compliance_scorecard", source_tag(data_dir)))


def teacher_workload_report(spark, data_dir):
    """Teacher-day rates, written with the teacher hours ranking."""
    rows = reuse(TE.teacher_sessions(day_frame(spark, data_dir),
                                     read_table(spark, data_dir, "course_teachers")))
    base = job_path(spark, "teacher_workload_report", source_tag(data_dir))
    write_report(TE.teacher_hours_ranking(rows), base + "/ranking")
    written = _publish(spark, TE.teacher_workload_rates(rows), base + "/rates")
    release(rows)
    return written


def teacher_year_workload(spark, data_dir):
    """Teaching load per year and teacher, each teacher list applied to its own years."""
    columns = ["course", "year", "date", "start_ts", "end_ts"]
    lines = TT.with_session_fields(TT.course_sessions(read_table(spark, data_dir, "activities")))
    sessions = reuse(lines.select(*columns).distinct())
    roster = TE.teacher_roster(read_table(spark, data_dir, "course_teachers"), read_table(spark, data_dir, "course_staff"))
    written = _publish(spark, TE.teacher_year_workload(sessions, roster),
                       job_path(spark, "teacher_year_workload", source_tag(data_dir)))
    release(sessions)
    return written


def serial_timetable_build(spark, data_dir):
    """Decoded serial sessions with study-mode flags, partitioned by school year."""
    sessions = S.with_study_mode(S.clean_serial_timetable(
        read_table(spark, data_dir, "serial_activities")))
    written = _publish(spark, sessions, job_path(spark, "serial_sessions", source_tag(data_dir)), ["schoolyear"])
    return written.select("sheet_row", "date", "start_ts", "end_ts", "hours", "class",
                          "programme", "teacher", "part_time", "full_time")


def serial_timetable_kpi_report(spark, data_dir):
    """Every serial-timetable rate in one table."""
    sessions = reuse(S.clean_serial_timetable(read_table(spark, data_dir, "serial_activities")))
    parts = [S.teacher_span_rate(sessions).select(F.lit("teacher_span").alias("metric"),
                                                  *kpi.RATE_COLUMNS),
             S.short_day_rate(sessions).select(
                 F.concat(F.lit("short_day_"), F.col("population")).alias("metric"),
                 *kpi.RATE_COLUMNS),
             S.weekly_spread_rate(sessions).select(
                 F.concat_ws("_", F.lit("spread"), F.col("by"), F.col("population"))
                 .alias("metric"), *kpi.RATE_COLUMNS)]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    written = _publish(spark, report, job_path(spark, "serial_timetable_kpi_report", source_tag(data_dir)))
    release(sessions)
    return written


def room_occupancy_report(spark, data_dir):
    """Yearly room, building and activity-mix occupancy, each written per year."""
    lines = reuse(session_lines(spark, data_dir))
    base = job_path(spark, "room_occupancy_report", source_tag(data_dir))
    by_room = _publish(spark, R.room_occupancy_by_year(lines), base + "/rooms", ["year"])
    write_report(R.building_hours_by_year(by_room), base + "/buildings", ["year"])
    write_report(R.building_activity_mix(lines), base + "/activity_mix", ["year"])
    release(lines)
    return by_room.select("year", "room", "hours", "n_bookings", "capacity", "pct")


def course_teacher_overview(spark, data_dir):
    """Activity and teacher tables with ids per course, joined on course; all written."""
    tables = TE.course_teacher_overview(read_table(spark, data_dir, "activities"),
                                        read_table(spark, data_dir, "course_teachers"))
    base = job_path(spark, "course_teacher_overview", source_tag(data_dir))
    for name in ("activity", "teacher"):
        write_report(tables[name], f"{base}/{name}")
    return _publish(spark, tables["overview"], f"{base}/overview")
