"""Jobs over the second institution's timetable sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.plans import serial as S
from lectern.plans import timetable as TT
from lectern.plans import trends as TR
from lectern.jobs.timetable import day_frame
from lectern.sources.tables import read_table


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serial_activities")


def serial_sessions(spark, data_dir):
    return S.clean_serial_timetable(_sheet(spark, data_dir))


def clean_serial_timetable(spark, data_dir):
    return serial_sessions(spark, data_dir)


def study_mode_split(spark, data_dir):
    return S.with_study_mode(serial_sessions(spark, data_dir)).select(
        "sheet_row", "part_time", "full_time")


def teacher_span_rate(spark, data_dir):
    return S.teacher_span_rate(serial_sessions(spark, data_dir))


def short_day_rate(spark, data_dir):
    return S.short_day_rate(serial_sessions(spark, data_dir))


def weekly_spread_rate(spark, data_dir):
    return S.weekly_spread_rate(serial_sessions(spark, data_dir))


def course_contact_flags(spark, data_dir):
    return S.course_contact_flags(_sheet(spark, data_dir))


# ---------------------------------------------------------------- trends

def monthly_trend(spark, data_dir):
    return TR.monthly_trend(TT.daily_span(day_frame(spark, data_dir)),
                            serial_sessions(spark, data_dir))


def monthly_programme_trend(spark, data_dir):
    return TR.monthly_programme_trend(TT.daily_span(day_frame(spark, data_dir)),
                                      serial_sessions(spark, data_dir))


def top_programme_trend(spark, data_dir):
    cohort = day_frame(spark, data_dir)
    trend = TR.cohort_programme_trend(TT.daily_span(cohort))
    return TR.top_programme_trend(trend, TT.programme_hours_ranking(cohort))


def yearly_trend(spark, data_dir):
    return TR.yearly_trend(monthly_trend(spark, data_dir))


def serial_programme_span_ranking(spark, data_dir):
    return S.programme_span_ranking(serial_sessions(spark, data_dir))


def serial_teacher_span_ranking(spark, data_dir):
    return S.teacher_span_ranking(serial_sessions(spark, data_dir))


def full_time_share(spark, data_dir):
    return S.full_time_share(serial_sessions(spark, data_dir))
