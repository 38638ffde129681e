"""Hand-made timetable rows for cohort tokens, thresholds and keep-first rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lectern.plans import rooms as R
from lectern.plans import serial as S
from lectern.plans import timetable as TT

ACT = ("row_id bigint, extract string, name string, description string, hostkey string, "
       "hostkey_1 string, activity_type string, date string, start string, `end` string, "
       "size string, room string, loaded_at timestamp_ntz")
LOADED = dt.datetime(2013, 1, 1)


def line(rid, name, start, end, date="2-9-2013 00:00", key="201400001", size="10", room="R 1"):
    return (rid, "2013-2014", name, "d", key, None, "HC", date, start, end, size, room, LOADED)


def test_cohort_tokens(spark):
    names = {1: "P B1 x", 2: "P mod07 x", 3: "P MOD010 x", 4: "P M3 x", 5: "P M x",
             6: "P M2 x", 7: "P x MOD13", 8: "P x MOD13 ", 9: "P M1 B4 x", 10: None,
             11: "P b3 x", 12: "P MOD5 x", 13: "P m2 x"}
    df = spark.createDataFrame([line(i, n, "09:00:00", "10:00:00") for i, n in names.items()], ACT)
    got = {r.row_id: (r.level, r.study_year) for r in TT.classify_cohort(df).collect()}
    assert got == {1: ("Bachelor", "b1"), 2: ("Bachelor", "b2"), 5: ("Master", "m1"),
                   6: ("Master", "m2"), 8: ("Bachelor", "b4"), 9: ("Master", "m1"),
                   11: ("Bachelor", "b3"), 12: ("Bachelor", "b2")}


def test_day_thresholds(spark):
    rows = [line(1, "P B1 a", "08:00:00", "10:00:00"), line(2, "P B1 b", "12:00:00", "14:00:00"),
            line(3, "Q B1 a", "08:30:00", "11:00:00"), line(4, "Q B1 b", "11:00:00", "17:15:00")]
    progs = spark.createDataFrame([("P", "B-Pe"), ("Q", "B-Qu")], "abbreviation string, name string")
    sessions = TT.cohort_sessions(spark.createDataFrame(rows, ACT), progs)
    days = {r.programme: r for r in TT.daily_contact_hours(sessions).collect()}
    assert days["P"].contact_hours == 4.0 and not days["P"].under_4h
    assert days["Q"].contact_hours == 8.75
    spans = {r.programme: r for r in TT.daily_span(sessions).collect()}
    assert spans["Q"].span_hours == 8.75 and not spans["Q"].long_day
    breaks = {r.row_id: r.break_hours for r in TT.session_breaks(sessions).collect()}
    assert breaks == {1: 2.0, 2: 0.0, 3: 0.0, 4: 0.0}
    rate = TT.long_break_rate(TT.session_breaks(sessions)).first()
    assert (rate.n_total, rate.n_violations, rate.total_break_hours) == (2, 1, 2.0)


def test_friday_and_last_hour(spark):
    thu = line(1, "P B1 a", "08:00:00", "15:30:00", date="5-9-2013 00:00")
    fri = line(2, "P B1 a", "08:00:00", "15:30:00", date="6-9-2013 00:00")
    progs = spark.createDataFrame([("P", "B-Pe")], "abbreviation string, name string")
    sessions = TT.cohort_sessions(spark.createDataFrame([thu, fri], ACT), progs)
    got = {r.date.day: r.late_friday for r in TT.daily_span(sessions).collect()}
    assert got == {5: False, 6: True}
    literal = {r.date.day: r.late_friday for r in TT.daily_span(sessions, friday=5).collect()}
    assert literal == {5: True, 6: False}
    rates = {r.metric: r for r in TT.span_rates(TT.daily_span(sessions)).collect()}
    assert (rates["late_friday"].n_total, rates["late_friday"].n_violations) == (1, 1)


def test_one_session_per_cohort_start_keeps_smallest_row(spark):
    rows = [line(7, "P B1 a", "09:00:00", "10:00:00", key="201400002"),
            line(3, "P B1 b", "09:00:00", "11:00:00", key="201400009 201400001"),
            line(5, "P B2 c", "09:00:00", "12:00:00")]
    progs = spark.createDataFrame([("P", "B-Pe"), ("P", "A-Other")], "abbreviation string, name string")
    got = sorted((r.row_id, r.course, r.study_year, r.programme_name)
                 for r in TT.cohort_sessions(spark.createDataFrame(rows, ACT), progs).collect())
    assert got == [(3, 201400001, "b1", "Other"), (5, 201400001, "b2", "Other")]


def test_study_mode_at_six(spark):
    rows = [(1, 41551.0, 0.5, 0.75, "AB1-2CV"), (2, 41551.0, 0.5, 0.7, "AB1-2CD"),
            (3, 41551.0, 0.7, 0.8, "AB1-2CV")]
    sheet = spark.createDataFrame(
        [(i, "A", d, s, e, c, "E1", "B1", "Les", "T", "2013-2014", 40, "X", None, None)
         for i, d, s, e, c in rows],
        "sheet_row bigint, academy string, date double, start double, `end` double, class string, "
        "educ_code1 string, bisoncode string, activity string, namefull string, schoolyear string, "
        "calender_week int, place string, room string, remarks string")
    got = {r.sheet_row: (r.part_time, r.full_time)
           for r in S.with_study_mode(S.clean_serial_timetable(sheet)).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (True, False)}


def test_building_strips_first_outside_prefix(spark):
    df = spark.createDataFrame([("ZZ RV 1",), ("RV 2",), ("ZZ ZZ 3",), ("Q",)], "room string")
    assert [r.b for r in df.select(R.building(F.col("room")).alias("b")).collect()] == \
        ["RV", "RV", "ZZ", "Q"]


def test_long_break_needs_min_count(spark):
    rows = [line(1, "P B1 a", "08:00:00", "09:00:00"), line(2, "P B1 b", "11:00:00", "12:00:00"),
            line(3, "P B1 c", "14:00:00", "15:00:00"), line(4, "Q B1 a", "08:00:00", "09:00:00"),
            line(5, "Q B1 b", "11:00:00", "12:00:00")]
    progs = spark.createDataFrame([("P", "B-Pe"), ("Q", "B-Qu")], "abbreviation string, name string")
    breaks = TT.session_breaks(TT.cohort_sessions(spark.createDataFrame(rows, ACT), progs))
    one = TT.long_break_rate(breaks).first()
    two = TT.long_break_rate(breaks, min_count=2).first()
    assert (one.n_total, one.n_violations) == (2, 2)
    assert (two.n_total, two.n_violations) == (2, 1)


def test_typed_load_reasons(spark):
    rows = [line(1, "P B1 a", "08:00:00", "09:00:00"),
            line(2, "P B1 a", "08:00:00", "09:00:00", date="30-2-2013 00:00"),
            line(3, "P B1 a", "24:00:00", "09:00:00"),
            line(4, "P B1 a", "08:00:00", "7:00:00"),
            line(5, "P B1 a", "10:00:00", "09:00:00"),
            line(6, "P B1 a", "08:00:00", "09:00:00", size="n.t.b."),
            line(7, "P B1 a", "08:00:00", "09:00:00", size="-5"),
            line(8, "P B1 a", "08:00:00", "08:00:00", size=None),
            line(9, "P B1 a", "08:00:00", "09:00:00", size=" 12 ")]
    got = {r.row_id: (r.reason, r.size) for r in
           TT.validate_lines(spark.createDataFrame(rows, ACT)).collect()}
    assert got == {1: (None, 10), 2: ("bad_date", 10), 3: ("bad_start", 10),
                   4: ("bad_end", 10), 5: ("end_before_start", 10), 6: ("bad_size", None),
                   7: ("bad_size", -5), 8: (None, None), 9: (None, 12)}


def test_sessions_of_unknown_size_count_towards_the_day(spark):
    rows = [line(1, "P a", "08:00:00", "09:00:00", size="0"), line(2, "P b", "10:00:00", "11:00:00", size="10"),
            line(3, "P c", "15:00:00", "16:00:00", size=None), line(4, "Q a", "09:00:00", "10:00:00", size="0"),
            line(5, "Q b", "11:00:00", "12:00:00", size=None), line(6, "R a", None, "12:00:00")]
    days = TT.daily_span_fixed_slot(spark.createDataFrame(rows, ACT)).collect()
    assert [(d.programme, d.first_start.hour, d.span_hours, d.long_day) for d in days] == [("P", 8, 8.75, True)]
