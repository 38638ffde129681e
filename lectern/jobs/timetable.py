"""Jobs over the first institution's activity extract.

Each job takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import kpi
from lectern.operators.numbering import dense_number
from lectern.operators.profile import distinct_counts as _distinct_counts
from lectern.operators.profile import SUMMARIES
from lectern.operators.profile import growing_distinct_counts as _growing_distinct_counts
from lectern.operators.profile import table_profile as _table_profile
from lectern.plans import occupation as O
from lectern.plans import rooms as R
from lectern.plans import teachers as TE
from lectern.plans import timetable as TT
from lectern.session import job_path, source_tag, stored
from lectern.sources.tables import read_table
from lectern.streaming.batches import BatchTable


def _activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def cohort_frame(spark: SparkSession, data_dir: str, lean: bool = False) -> DataFrame:
    """Cohort sessions; ``lean`` leaves out name, activity type and room."""
    return TT.cohort_sessions(_activities(spark, data_dir),
                              read_table(spark, data_dir, "programmes"), lean)


def day_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_frame(spark, data_dir, lean=True)


def session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded lines with hours, year and programme (repeats not collapsed)."""
    return TT.with_session_fields(TT.coded_lines(_activities(spark, data_dir)))


def scrub_placeholders(spark, data_dir):
    return TT.scrub_placeholders(_activities(spark, data_dir))


def date_text_parse(spark, data_dir):
    return TT.parse_dates(_activities(spark, data_dir))


def clean_activities(spark, data_dir):
    return TT.clean_activities(_activities(spark, data_dir))


def course_code_audit(spark, data_dir):
    return TT.course_code_audit(_activities(spark, data_dir))


def classify_cohort(spark, data_dir):
    return TT.classify_cohort(_activities(spark, data_dir))


def cohort_sessions(spark, data_dir):
    return cohort_frame(spark, data_dir)


def session_breaks(spark, data_dir):
    return TT.session_breaks(day_frame(spark, data_dir))


def long_break_rate(spark, data_dir):
    return TT.long_break_rate(TT.session_breaks(day_frame(spark, data_dir)))


def break_hours_ranking(spark, data_dir):
    return TT.break_hours_ranking(TT.session_breaks(day_frame(spark, data_dir)))


def break_hours_by_year(spark, data_dir):
    return TT.break_hours_by_year(TT.session_breaks(day_frame(spark, data_dir)))


def daily_contact_hours(spark, data_dir):
    return TT.daily_contact_hours(day_frame(spark, data_dir))


def contact_hours_rates(spark, data_dir):
    return TT.contact_hours_rates(TT.daily_contact_hours(day_frame(spark, data_dir)))


def daily_span(spark, data_dir):
    return TT.daily_span(day_frame(spark, data_dir))


def daily_span_fixed_slot(spark, data_dir):
    return TT.daily_span_fixed_slot(_activities(spark, data_dir))


def span_rates(spark, data_dir):
    return TT.span_rates(TT.daily_span(day_frame(spark, data_dir)))


def late_friday_literal(spark, data_dir):
    return TT.late_friday_literal(TT.daily_span(day_frame(spark, data_dir)))


def programme_hours_ranking(spark, data_dir):
    return TT.programme_hours_ranking(day_frame(spark, data_dir))


def programme_size_ranking(spark, data_dir):
    return TT.programme_size_ranking(day_frame(spark, data_dir))


def programme_span_ranking(spark, data_dir):
    return TT.programme_span_ranking(TT.daily_span(day_frame(spark, data_dir)))


def approx_session_length_quantiles(spark, data_dir):
    return TT.session_length_quantiles(day_frame(spark, data_dir))


def approx_course_counts(spark, data_dir):
    return TT.approx_course_counts(_activities(spark, data_dir))


# ---------------------------------------------------------------- teachers

def _roster(spark, data_dir):
    return TE.teacher_roster(read_table(spark, data_dir, "course_teachers"),
                             read_table(spark, data_dir, "course_staff"))


def teacher_rows(spark, data_dir):
    return TE.teacher_sessions(day_frame(spark, data_dir),
                               read_table(spark, data_dir, "course_teachers"))


def teacher_sessions(spark, data_dir):
    return teacher_rows(spark, data_dir)


def teacher_overload_rate(spark, data_dir):
    return TE.teacher_overload_rate(teacher_rows(spark, data_dir))


def teacher_first_last_rate(spark, data_dir):
    return TE.teacher_first_last_rate(teacher_rows(spark, data_dir))


def teacher_hours_ranking(spark, data_dir):
    return TE.teacher_hours_ranking(teacher_rows(spark, data_dir))


def teacher_roster_union(spark, data_dir):
    return _roster(spark, data_dir)


def staffed_activities(spark, data_dir):
    sessions = TT.clean_activities(_activities(spark, data_dir))
    return TE.staffed_activities(sessions, _roster(spark, data_dir)).select(
        "row_id", "course", "date", "year", "hours", "programme", "activity_type", "room")


def course_teaching_hours(spark, data_dir, types=("HC", "WC")):
    sessions = (TT.course_sessions(_activities(spark, data_dir))
                .where(F.col("activity_type").isin(*types) & F.col("description").isNotNull()))
    sessions = TT.with_session_fields(sessions)
    distinct = sessions.select("course", "date", "start_ts", "description", "hours",
                               "name").distinct()
    return distinct.groupBy("course").agg(F.sum("hours").alias("hours"))


# ---------------------------------------------------------------- rooms

def room_daily_hours(spark, data_dir):
    return R.room_daily_hours(cohort_frame(spark, data_dir))


def room_occupancy(spark, data_dir):
    sessions = cohort_frame(spark, data_dir)
    return R.room_occupancy(R.room_daily_hours(sessions), sessions)


def room_utilisation(spark, data_dir):
    return R.room_utilisation(session_lines(spark, data_dir))


def room_occupancy_by_year(spark, data_dir):
    return R.room_occupancy_by_year(session_lines(spark, data_dir))


def building_hours_by_year(spark, data_dir):
    return R.building_hours_by_year(R.room_occupancy_by_year(session_lines(spark, data_dir)))


def room_conflict_audit(spark, data_dir):
    """Hours in which different activities hold the same room, per room and date."""
    return O.room_conflicts(TT.clean_activities(_activities(spark, data_dir)))


def room_load_by_hour(spark, data_dir):
    """How full the rooms are per weekday and clock hour; times in use are stored once."""
    lines = TT.coded_lines(_activities(spark, data_dir)).where(F.col("room").isNotNull())
    return O.room_load_by_hour(stored(O.busy_stretches(lines, ["room", "date"]), "room-stretches"))


def building_activity_mix(spark, data_dir):
    return R.building_activity_mix(session_lines(spark, data_dir))


# ---------------------------------------------------------------- profiles

def table_profile(spark, data_dir):
    return _table_profile(_activities(spark, data_dir)).select(
        "column", "type", "n_rows", "n_nulls", "n_distinct")


def distinct_counts(spark, data_dir):
    return _distinct_counts(_activities(spark, data_dir), "extract",
                            ["hostkey", "room", "date"], ["n_hostkeys", "n_rooms", "n_dates"])


def value_histogram(spark, data_dir, bins: int = 30):
    sessions = TT.clean_activities(_activities(spark, data_dir))
    return kpi.equal_width_histogram(sessions.select("hours"), "hours", bins)


def dense_row_number(spark, data_dir):
    lines = _activities(spark, data_dir).select("row_id", "loaded_at")
    return dense_number(lines, ["loaded_at", "row_id"], "seq").select("row_id", "seq")



def growing_distinct_counts(spark, data_dir):
    """Distinct activities, keys and rooms up to each extract; reads only extracts that are new."""
    path = job_path(spark, "growing_distinct_counts", source_tag(data_dir))
    return _growing_distinct_counts(_activities(spark, data_dir), BatchTable(spark, path, SUMMARIES))
