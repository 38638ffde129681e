"""The second institution's timetable sheet: decoding, study modes and KPIs.

Dates are spreadsheet day serials and times are fractions of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import dates as D
from lectern.functions import text as X
from lectern.operators import kpi
from lectern.operators.relational import keep_first

SESSION_COLUMNS = ["sheet_row", "date", "start_ts", "end_ts", "hours", "weekday", "class",
                   "programme", "course", "activity", "teacher", "schoolyear",
                   "calender_week", "room"]

# Part-time sessions end at or after this clock time (seconds since midnight).
EVENING_SECONDS = 18 * 3600


def decode_times(sheet: DataFrame) -> DataFrame:
    date = D.serial_date(F.col("date"))
    return (sheet.withColumn("date", date)
            .withColumn("start_ts", D.serial_time(F.col("date"), F.col("start")))
            .withColumn("end_ts", D.serial_time(F.col("date"), F.col("end")))
            .withColumn("hours", D.hours_between(F.col("start_ts"), F.col("end_ts"))))


def clean_serial_timetable(sheet: DataFrame) -> DataFrame:
    """Sessions with a programme code, one per (start_ts, class), smallest sheet_row."""
    decoded = decode_times(sheet.where(F.col("educ_code1").isNotNull())).select(
        "sheet_row", "date", "start_ts", "end_ts", "hours",
        D.iso_weekday(F.col("date")).alias("weekday"), "class",
        F.col("educ_code1").alias("programme"), F.col("bisoncode").alias("course"),
        "activity", F.col("namefull").alias("teacher"), "schoolyear", "calender_week", "room")
    return keep_first(decoded, ["start_ts", "class"], ["sheet_row"]).select(*SESSION_COLUMNS)


def with_study_mode(sessions: DataFrame) -> DataFrame:
    """part_time: ends at or after 18:00; full_time: ends by 18:00 with 'V' late in the class."""
    evening = D.at_seconds(F.col("date"), F.lit(EVENING_SECONDS))
    part = F.coalesce(F.col("end_ts") >= evening, F.lit(False))
    full = F.coalesce((F.col("end_ts") <= evening) & X.right(F.col("class"), 3).contains("V"),
                      F.lit(False))
    return sessions.withColumn("part_time", part).withColumn("full_time", full)


def populations(sessions: DataFrame) -> list[tuple[str, DataFrame]]:
    moded = with_study_mode(sessions)
    return [("all", moded), ("part_time", moded.where(F.col("part_time")))]


def teacher_span_days(sessions: DataFrame) -> DataFrame:
    named = sessions.where(F.col("teacher").isNotNull()).select(
        "teacher", "start_ts", "sheet_row", "date", "end_ts")
    kept = keep_first(named, ["teacher", "start_ts"], ["sheet_row"])
    return kept.groupBy("teacher", "date").agg(F.min("start_ts").alias("first_start"),
                                               F.max("end_ts").alias("last_end")).withColumn(
        "span_hours", D.hours_between(F.col("first_start"), F.col("last_end")))


def teacher_span_rate(sessions: DataFrame, max_hours: float = 8.0) -> DataFrame:
    return kpi.rate(teacher_span_days(sessions), F.col("span_hours") > max_hours)


def programme_days(sessions: DataFrame) -> DataFrame:
    """Span of each (date, programme) day: first start to last end."""
    return sessions.groupBy("date", "programme").agg(
        F.min("start_ts").alias("first_start"), F.max("end_ts").alias("last_end")).withColumn(
        "span_hours", D.hours_between(F.col("first_start"), F.col("last_end")))


def short_day_rate(sessions: DataFrame, min_hours: float = 4.0) -> DataFrame:
    frames = [(name, kpi.rate(programme_days(pop), F.col("span_hours") < min_hours))
              for name, pop in populations(sessions)]
    return kpi.stack_rows(frames, "population")


def weekly_spread(sessions: DataFrame, key: str, max_days: int = 4,
                  count_pairs: bool = False) -> DataFrame:
    """Rate of (key, week, school year, class) groups taught on more than ``max_days`` days.

    ``count_pairs`` counts (date, activity) pairs instead of dates.
    """
    group = [key, "calender_week", "schoolyear", "class"]
    keyed = sessions.dropna(subset=group)
    unit = F.struct("date", "activity") if count_pairs else F.col("date")
    days = keyed.groupBy(*group).agg(F.count_distinct(unit).alias("n_days"))
    return kpi.rate(days, F.col("n_days") > max_days)


def weekly_spread_rate(sessions: DataFrame, max_days: int = 4) -> DataFrame:
    rows = []
    for pop_name, pop in populations(sessions):
        for by in ("course", "programme"):
            rows.append(weekly_spread(pop, by, max_days).select(
                F.lit(pop_name).alias("population"), F.lit(by).alias("by"), *kpi.RATE_COLUMNS))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def course_contact_flags(sheet: DataFrame, short: float = 4.0, long: float = 6.0) -> DataFrame:
    """Hours per course over whole-row-distinct sheet rows, with short/long flags."""
    content = [c for c in sheet.columns if c != "sheet_row"]
    distinct = decode_times(sheet.select(*content).distinct())
    totals = (distinct.groupBy(F.col("bisoncode").alias("course"))
              .agg(F.sum("hours").alias("hours")).where(F.col("hours") != 0))
    return totals.select("course", "hours", (F.col("hours") < short).alias("under_4h"),
                         (F.col("hours") > long).alias("over_6h"))


def programme_span_ranking(sessions: DataFrame, n: int | None = 10) -> DataFrame:
    """Programmes ranked by summed (date, programme) day span, for all and part-time rows."""
    out = None
    for name, pop in populations(sessions):
        totals = programme_days(pop).groupBy("programme").agg(F.sum("span_hours").alias("hours"))
        ranked = kpi.ranking(totals, "hours", n).select(
            F.lit(name).alias("population"), "programme", "hours", "rank")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def teacher_span_ranking(sessions: DataFrame, n: int | None = 10) -> DataFrame:
    """Teachers ranked by summed daily span (first start to last end per teacher-day)."""
    totals = teacher_span_days(sessions).groupBy("teacher").agg(
        F.sum("span_hours").alias("hours"))
    return kpi.ranking(totals, "hours", n).select("teacher", "hours", "rank")


def full_time_share(sessions: DataFrame) -> DataFrame:
    """Share of full-time sessions per programme and school year; years without any stay at 0."""
    shares = with_study_mode(sessions).groupBy("programme", "schoolyear").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if("full_time").alias("n_full_time"))
    return shares.withColumn("pct", 100.0 * F.col("n_full_time") / F.col("n_total"))
