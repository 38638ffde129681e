"""Cleaning of the first institution's activity extract and its cohort KPIs.

Raw lines carry two course-key columns, date text in two layouts, clock text
and a free-form activity name. ``clean_activities`` turns them into typed
sessions (one per course code); ``cohort_sessions`` adds the programme name
and the cohort (level and study year) and keeps one session per cohort and
start time. The KPIs group those sessions by cohort-day
``(date, programme, study_year)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import dates as D
from lectern.functions import text as X
from lectern.operators import kpi
from lectern.operators.relational import keep_first, strict_sum

COHORT_DAY = ["date", "programme", "study_year"]

# Cohort tokens in activity names; a token counts only with a space on both
# sides. Level is Master for ' M. ' or ' M ' (case-sensitive, any one character
# after M). The study year is the first rule that matches, case ignored:
# ' M3 ' drops the line; Master with ' M2 ' is m2; other Master is m1; then the
# bachelor years below. Each bachelor year lists the tokens its pattern accepts:
# b4 = B4 or MOD0?1[3-6], b3 = B3, MOD0?9, MOD10 or MOD0?1[12],
# b2 = B2 or MOD0?[5-8], b1 = B1 or MOD0?[1-4].
MASTER_TOKEN = " M.? "
DROP_TOKEN = "M3"
M2_TOKEN = "M2"
BACHELOR_YEARS = [
    ("b4", ["B4", "MOD13", "MOD14", "MOD15", "MOD16", "MOD013", "MOD014", "MOD015", "MOD016"]),
    ("b3", ["B3", "MOD9", "MOD09", "MOD10", "MOD11", "MOD12", "MOD011", "MOD012"]),
    ("b2", ["B2", "MOD5", "MOD6", "MOD7", "MOD8", "MOD05", "MOD06", "MOD07", "MOD08"]),
    ("b1", ["B1", "MOD1", "MOD2", "MOD3", "MOD4", "MOD01", "MOD02", "MOD03", "MOD04"]),
]

# Placeholder teacher name that stands for "no teacher assigned".
PLACEHOLDER_TEACHER = "Docent"


# ---------------------------------------------------------------- cleaning

def scrub_placeholders(activities: DataFrame) -> DataFrame:
    """Every string column with cells starting with '#' set to null."""
    cols = []
    for f in activities.schema.fields:
        c = F.col(f.name)
        cols.append(X.scrub_placeholder(c).alias(f.name)
                    if f.dataType.simpleString() == "string" else c)
    return activities.select(*cols)


def parse_dates(activities: DataFrame) -> DataFrame:
    date, layout = D.activity_date(F.col("date"))
    return activities.select("row_id", date.alias("date"), layout.alias("layout"))


def typed_lines(activities: DataFrame) -> DataFrame:
    """One row per raw line with its course codes and typed fields.

    ``codes`` is the array of distinct course codes; lines without codes are
    kept here and dropped by the callers that need codes.
    """
    date, _ = D.activity_date(F.col("date"))
    return (activities
            .withColumn("codes", X.course_codes(F.col("hostkey"), F.col("hostkey_1")))
            .withColumn("date", date)
            .select("row_id", "codes", "name", "description", "activity_type", "date",
                    D.combine_date_time(F.col("date"), F.col("start")).alias("start_ts"),
                    D.combine_date_time(F.col("date"), F.col("end")).alias("end_ts"),
                    F.col("size").try_cast("double").alias("size"), "room"))


def coded_lines(activities: DataFrame) -> DataFrame:
    """Typed lines that carry at least one course code (codes not exploded).

    Results that only use sets, minima or distinct rows of the cleaned
    sessions read these instead: one row per line, no shuffle for the
    collapse of repeated lines.
    """
    return typed_lines(activities).where(F.size("codes") > 0)


def with_session_fields(df: DataFrame) -> DataFrame:
    hours = F.coalesce(D.hours_between(F.col("start_ts"), F.col("end_ts")), F.lit(0.0))
    return (df.withColumn("hours", hours)
            .withColumn("year", F.year("date"))
            .withColumn("programme", X.first_word(F.col("name"))))


def course_sessions(activities: DataFrame) -> DataFrame:
    """One row per line and distinct course code, before repeats collapse."""
    return (typed_lines(activities)
            .select("*", F.explode(F.col("codes").cast("array<bigint>")).alias("course"))
            .drop("codes"))


CLEAN_COLUMNS = ["row_id", "course", "date", "start_ts", "end_ts", "hours", "year", "size",
                 "programme", "name", "description", "activity_type", "room"]
COLLAPSE_KEYS = ["course", "name", "description", "activity_type", "date", "start_ts",
                 "end_ts", "size", "room"]


def clean_activities(activities: DataFrame) -> DataFrame:
    """Typed sessions, one per course code on a line, repeats collapsed.

    Rows equal in every session field collapse to the one with the smallest
    ``row_id`` (a hash aggregation, partial on the map side).
    """
    collapsed = (course_sessions(activities)
                 .groupBy(*COLLAPSE_KEYS).agg(F.min("row_id").alias("row_id")))
    return with_session_fields(collapsed).select(*CLEAN_COLUMNS)


def course_code_audit(activities: DataFrame, min_code: int = 10_000_000) -> DataFrame:
    """Each distinct code found in the key columns, its line count and validity.

    Codes are compared as numbers. Runs too long for a 64-bit number are
    reported together in one row with a null code.
    """
    codes = X.course_codes(F.col("hostkey"), F.col("hostkey_1")).cast("array<bigint>")
    found = activities.select(F.explode(codes).alias("code"))
    return (found.groupBy("code").agg(F.count(F.lit(1)).alias("n_lines"))
            .select("code", "n_lines",
                    F.coalesce(F.col("code") > min_code, F.lit(False)).alias("valid")))


def cohort_level(name: Column) -> Column:
    return F.when(name.rlike(MASTER_TOKEN), F.lit("Master")).otherwise(F.lit("Bachelor"))


def interior_tokens(name: Column) -> Column:
    """Upper-cased tokens of the name that have a space on both sides."""
    tokens = F.split(F.upper(name), " ")
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 2, F.lit(0)))


def cohort_year(name: Column, level: Column, tokens: Column | None = None) -> Column:
    """Study year from the name tokens, null when the row is to be dropped.

    Tokens are compared as sets (no regular expressions), case ignored.
    ``tokens`` may be a column already holding ``interior_tokens(name)``.
    """
    tokens = interior_tokens(name) if tokens is None else tokens

    def has(*wanted: str) -> Column:
        return F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in wanted]))

    year = F.when(name.isNull() | has(DROP_TOKEN), F.lit(None).cast("string"))
    year = year.when((level == "Master") & has(M2_TOKEN), F.lit("m2"))
    year = year.when(level == "Master", F.lit("m1"))
    for label, wanted in BACHELOR_YEARS:
        year = year.when(has(*wanted), F.lit(label))
    return year


def with_cohort(df: DataFrame, drop: bool = True) -> DataFrame:
    """Adds level and study_year; rows without a study year are dropped unless ``drop`` is off."""
    out = (df.withColumn("level", cohort_level(F.col("name")))
           .withColumn("_tokens", interior_tokens(F.col("name")))
           .withColumn("study_year", cohort_year(F.col("name"), F.col("level"), F.col("_tokens")))
           .drop("_tokens"))
    return out.where(F.col("study_year").isNotNull()) if drop else out


def classify_cohort(activities: DataFrame) -> DataFrame:
    return with_cohort(activities.select("row_id", "name")).select("row_id", "level", "study_year")


def programme_names(programmes: DataFrame) -> DataFrame:
    """Programme name per abbreviation (alphabetically first), prefix removed."""
    return (programmes.groupBy("abbreviation").agg(F.min("name").alias("name"))
            .select(F.col("abbreviation").alias("programme"),
                    F.expr("substring(name, 3)").alias("programme_name")))


COHORT_COLUMNS = ["row_id", "course", "date", "start_ts", "end_ts", "hours", "year", "size",
                  "programme", "programme_name", "level", "study_year", "name",
                  "activity_type", "room"]


LEAN_DROPPED = ("name", "activity_type", "room")


def cohort_sessions(activities: DataFrame, programmes: DataFrame,
                    lean: bool = False) -> DataFrame:
    """One session per (start_ts, study_year, programme), smallest (row_id, course).

    Collapsing repeated lines first would not change the result: a collapsed
    group shares name and start, so its smallest row is also the smallest of
    its cohort group. The collapse shuffle is therefore skipped. ``lean``
    leaves out name, activity type and room, which the day KPIs never read, so
    the kept row carried through the shuffle is small.
    """
    # Lines without a date or without a study year are dropped after keep-first,
    # through a flag carried in the kept row: a filter on the parsed date or the
    # study year would be pushed below the projection and repeat the parsing and
    # the classification. Undated lines form their own groups (``_dated`` is part
    # of the key, as an undated line has no start time either), so keeping them
    # until then changes no other group.
    lines = (course_sessions(activities)
             .withColumn("programme", X.first_word(F.col("name")))
             .withColumn("_dated", F.col("date").isNotNull()))
    cohorts = (with_cohort(lines, drop=False).drop("description")
               .withColumn("_keep", F.col("study_year").isNotNull() & F.col("_dated")))
    if lean:
        cohorts = cohorts.drop(*LEAN_DROPPED)
    kept = keep_first(cohorts, ["start_ts", "study_year", "programme", "_dated"],
                      ["row_id", "course"])
    kept = kept.where(F.col("_keep")).drop("_keep", "_dated")
    named = kept.join(programme_names(programmes), "programme", "left")
    hours = F.coalesce(D.hours_between(F.col("start_ts"), F.col("end_ts")), F.lit(0.0))
    named = named.withColumn("hours", hours).withColumn("year", F.year("date"))
    return named.select(*[c for c in COHORT_COLUMNS if not (lean and c in LEAN_DROPPED)])


# ---------------------------------------------------------------- cohort-day KPIs

def session_breaks(sessions: DataFrame) -> DataFrame:
    """Hours from each session's end to the next start in its cohort-day.

    A cohort-day holds at most one session per start time (``cohort_sessions``
    keeps one per start), so each window partition is bounded by the number of
    start times in a day.
    """
    timed = sessions.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    w = Window.partitionBy(*COHORT_DAY).orderBy("start_ts", "row_id", "course")
    gap = D.hours_between(F.col("end_ts"), F.lead("start_ts").over(w))
    return timed.select("row_id", "course", "date", "programme", "study_year", "year",
                        F.greatest(F.coalesce(gap, F.lit(0.0)), F.lit(0.0)).alias("break_hours"))


def long_break_rate(breaks: DataFrame, min_hours: float = 2.0, min_count: int = 1,
                    keys: list[str] | None = None) -> DataFrame:
    """Rate of days with at least ``min_count`` breaks of ``min_hours`` or more.

    ``keys`` is the day grain (cohort-day by default; (date, programme) for a
    programme-day view).
    """
    keys = keys or COHORT_DAY
    days = breaks.groupBy(*keys).agg(
        F.count_if(F.col("break_hours") >= min_hours).alias("n_long"),
        F.sum("break_hours").alias("total"))
    return days.agg(F.count(F.lit(1)).alias("n_total"),
                    F.count_if(F.col("n_long") >= min_count).alias("n_violations"),
                    F.sum("total").alias("total_break_hours")).select(
        "n_total", "n_violations", kpi.pct(F.col("n_violations"), F.col("n_total")).alias("pct"),
        F.coalesce(F.col("total_break_hours"), F.lit(0.0)).alias("total_break_hours"))


def break_hours_ranking(breaks: DataFrame, n: int | None = 10) -> DataFrame:
    totals = breaks.groupBy("programme").agg(F.sum("break_hours").alias("hours"))
    return kpi.ranking(totals, "hours", n).select("programme", "hours", "rank")


def break_hours_by_year(breaks: DataFrame) -> DataFrame:
    return breaks.groupBy("year").agg(F.sum("break_hours").alias("hours"))


def daily_contact_hours(sessions: DataFrame, short: float = 4.0, long: float = 6.0,
                        keys: list[str] | None = None) -> DataFrame:
    keys = keys or COHORT_DAY
    days = (sessions.groupBy(*keys)
            .agg(F.sum("hours").alias("contact_hours"), F.sum("size").alias("size"))
            .where(F.col("contact_hours") != 0))
    return days.select(*keys, "contact_hours", "size",
                       (F.col("contact_hours") < short).alias("under_4h"),
                       (F.col("contact_hours") > long).alias("over_6h"))


def contact_hours_rates(days: DataFrame) -> DataFrame:
    return kpi.rates(days, {"under_4h": F.col("under_4h"), "over_6h": F.col("over_6h")})


def daily_span(sessions: DataFrame, long_hours: float = 8.75, friday: int = 6) -> DataFrame:
    """First start, last end and span of each cohort-day with its flags.

    ``friday`` is the Spark day-of-week number tested for late days (6 is
    Friday; 5 gives Thursday).
    """
    days = sessions.groupBy(*COHORT_DAY).agg(F.min("start_ts").alias("first_start"),
                                             F.max("end_ts").alias("last_end"),
                                             F.sum("size").alias("size"))
    span = D.hours_between(F.col("first_start"), F.col("last_end"))
    days = days.withColumn("span_hours", span).where(
        F.col("span_hours").isNotNull() & (F.col("span_hours") != 0))
    first_hour = F.hour("first_start") == 8
    last_hour = F.hour("last_end") == 15
    return days.select(*COHORT_DAY, "first_start", "last_end", "span_hours", "size",
                       (F.col("span_hours") > long_hours).alias("long_day"),
                       first_hour.alias("first_hour"), last_hour.alias("last_hour"),
                       (first_hour & last_hour).alias("first_and_last"),
                       ((F.dayofweek("date") == friday) & last_hour).alias("late_friday"))


def daily_span_fixed_slot(activities: DataFrame, slot_seconds: int = 6300,
                          long_hours: float = 8.15, friday: int = 6) -> DataFrame:
    """Span per (date, programme) when a day ends ``slot_seconds`` after its last start.

    Days whose sizes sum to 0 are left out; a session of unknown size or size 0 counts
    towards the span of any other day.
    """
    lines = (coded_lines(activities).where(F.col("date").isNotNull())
             .withColumn("programme", X.first_word(F.col("name"))))
    days = (lines.groupBy("date", "programme")
            .agg(F.min("start_ts").alias("first_start"), F.max("start_ts").alias("last_start"),
                 F.sum("size").alias("size"))
            .where((F.col("size") != 0) & F.col("first_start").isNotNull()))
    day_end = F.timestamp_add("SECOND", F.lit(slot_seconds), F.col("last_start"))
    days = days.withColumn("day_end", day_end).withColumn(
        "span_hours", D.hours_between(F.col("first_start"), F.col("day_end")))
    first_hour = F.hour("first_start") == 8
    last_hour = F.hour("last_start") == 15
    return days.select("date", "programme", "first_start", "day_end", "span_hours",
                       (F.col("span_hours") > long_hours).alias("long_day"),
                       first_hour.alias("first_hour"), last_hour.alias("last_hour"),
                       ((F.dayofweek("date") == friday) & last_hour).alias("late_friday"))


def span_rates(days: DataFrame, friday: int = 6) -> DataFrame:
    return kpi.rates(days, {"long_day": F.col("long_day"),
                            "first_and_last": F.col("first_and_last"),
                            "late_friday": F.col("late_friday")},
                     totals={"late_friday": F.dayofweek("date") == friday})


def late_friday_literal(days: DataFrame, friday: int = 6, literal: int = 5) -> DataFrame:
    """Late days among Fridays, and among the days numbered ``literal`` (5 is Thursday)."""
    tested = {"late_friday": friday, f"late_weekday_{literal}": literal}
    return kpi.rates(days, dict.fromkeys(tested, F.col("last_hour")),
                     totals={name: F.dayofweek("date") == day for name, day in tested.items()})


def programme_hours_ranking(sessions: DataFrame, min_hours: float = 100.0,
                            n: int | None = 10) -> DataFrame:
    totals = (sessions.groupBy("programme").agg(F.sum("hours").alias("hours"))
              .where(F.col("hours") > min_hours))
    return kpi.ranking(totals, "hours", n).select("programme", "hours", "rank")


def programme_size_ranking(sessions: DataFrame, n: int | None = 10) -> DataFrame:
    totals = sessions.groupBy("programme").agg(strict_sum(F.col("size")).alias("size_total"))
    return kpi.ranking(totals, "size_total", n).select("programme", "size_total", "rank")


def programme_span_ranking(days: DataFrame, n: int | None = 10) -> DataFrame:
    totals = days.groupBy("programme").agg(F.sum("span_hours").alias("hours"))
    return kpi.ranking(totals, "hours", n).select("programme", "hours", "rank")


def session_length_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of session hours per programme."""
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return sessions.groupBy("programme").agg(q.alias("q")).select(
        "programme", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_course_counts(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct course codes per programme (HyperLogLog++)."""
    per_line = (activities.select(X.first_word(F.col("name")).alias("programme"),
                                  F.explode(X.course_codes(F.col("hostkey"),
                                                           F.col("hostkey_1"))).alias("course")))
    return per_line.groupBy("programme").agg(
        F.approx_count_distinct("course", rsd).alias("n_courses_approx"))


# ---------------------------------------------------------------- typed load

WHOLE_NUMBER = r"^\s*[0-9]+\s*$"


def validate_lines(activities: DataFrame) -> DataFrame:
    """Typed lines with ``reason`` = why a line is rejected (null when valid).

    Valid: the date reads in either layout, start and end read as clock
    times with end >= start, and size is empty or a whole number >= 0.
    """
    date, _ = D.activity_date(F.col("date"))
    start = D.combine_date_time(date, F.col("start"))
    end = D.combine_date_time(date, F.col("end"))
    size_ok = F.col("size").isNull() | (F.col("size").rlike(WHOLE_NUMBER)
                                        & F.trim(F.col("size")).try_cast("int").isNotNull())
    reason = (F.when(date.isNull(), F.lit("bad_date"))
              .when(start.isNull(), F.lit("bad_start"))
              .when(end.isNull(), F.lit("bad_end"))
              .when(end < start, F.lit("end_before_start"))
              .when(~size_ok, F.lit("bad_size")))
    return activities.select(
        "row_id", "extract", "name", "description", "hostkey", "hostkey_1", "activity_type",
        date.alias("date"), start.alias("start_ts"), end.alias("end_ts"),
        F.trim(F.col("size")).try_cast("int").alias("size"), "room", "loaded_at",
        reason.alias("reason"), F.col("date").alias("date_text"), F.col("start").alias("start_text"),
        F.col("end").alias("end_text"), F.col("size").alias("size_text"))
