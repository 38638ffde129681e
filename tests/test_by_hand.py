"""Results worked out by hand on a few made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lectern.operators.numbering import dense_number
from lectern.plans import models as M
from lectern.plans import serial as S
from lectern.plans import timetable as TT
from lectern.plans import warehouse as W
from lectern.sources.tables import SCHEMAS

LONG = "1234567890123456789"  # 19 digits


def _lines(spark, keys):
    rows = [(i, "2013-2014", "ABC B1 x", None, a, b, "HC", "2014-01-06 00:00:00", "09:00:00", "10:00:00", "10", None, None)
            for i, (a, b) in enumerate(keys)]
    return spark.createDataFrame(rows, SCHEMAS["activities"])


def test_overlong_codes_stay_as_one_null_course(spark):
    lines = _lines(spark, [(LONG, LONG + "0"), ("201400001", LONG), ("000201400001", "#SPLUS1"), (None, "none")])
    got = TT.clean_activities(lines).select("row_id", "course").collect()
    assert sorted(map(tuple, got), key=str) == [(0, None), (1, 201400001)]  # the third repeats the second
    audit = {r.code: (r.n_lines, r.valid) for r in TT.course_code_audit(lines).collect()}
    assert audit == {None: (2, False), 201400001: (2, True)}


def test_order_returned_twice_gives_its_line_once(spark):
    lines = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "row_id bigint, order_id bigint")
    returns = spark.createDataFrame([(10,), (10,), (12,), (12,)], "order_id bigint")
    got = sorted(map(tuple, W.lines_with_returns(lines, returns).collect()), key=str)
    assert got == [(10, 1, "Returned"), (10, 2, "Returned"), (11, 3, "NotReturned"),
                   (12, None, "Returned"), (12, None, "Returned")]


def test_negative_days_count_as_short(spark):
    day = dt.date(2014, 1, 6)
    sessions = spark.createDataFrame([(day, "A", "B1", -2.0, 1.0), (day, "B", "B1", 3.0, None), (day, "B", "B1", -3.0, 2.0),
                                      (day, "C", "B1", 6.0, None)],
                                     "date date, programme string, study_year string, hours double, size double")
    got = {r.programme: (r.contact_hours, r.size, r.under_4h, r.over_6h) for r in TT.daily_contact_hours(sessions).collect()}
    assert got == {"A": (-2.0, 1.0, True, False), "C": (6.0, None, False, False)}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_dense_numbers_have_no_gaps(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        frame = spark.range(2_000_000).select((F.col("id") * 7919 % 2_000_003).alias("k"), F.uuid().alias("extra"))
        got = dense_number(frame, ["k"]).agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1, 2_000_000, 2_000_000)


def test_late_days_by_weekday(spark):
    thursday, friday = dt.date(2014, 1, 9), dt.date(2014, 1, 10)
    days = spark.createDataFrame([(thursday, True), (friday, True), (friday, False)], "date date, last_hour boolean")
    got = {r.metric: (r.n_total, r.n_violations, r.pct) for r in TT.late_friday_literal(days).collect()}
    assert got == {"late_friday": (2, 1, 50.0), "late_weekday_5": (1, 1, 100.0)}


def test_full_time_share(spark):
    day = dt.date(2014, 1, 9)
    at = lambda hour: dt.datetime(2014, 1, 9, hour)
    rows = [("P", "y", day, at(12), "AV1"), ("P", "y", day, at(20), "AV1"), ("P", "y", day, at(18), "AD1"), ("Q", "y", day, at(9), "AD1")]
    sessions = spark.createDataFrame(rows, "programme string, schoolyear string, date date, end_ts timestamp_ntz, class string")
    got = {r.programme: (r.n_total, r.n_full_time) for r in S.full_time_share(sessions).collect()}
    assert got == {"P": (3, 1), "Q": (1, 0)}


def _births(spark):
    rows = [(i, M.NOT_HOME if i % 5 else M.HOME, ("multi", "primi")[i % 2], ("25-34", "35+", "<25")[i % 3],
             ("Dutch", "Non_Dutch")[i // 7 % 2], ("rural", "urban")[i // 3 % 2]) for i in range(600)]
    return spark.createDataFrame(rows, "record_id bigint, home string, pari string, age_cat string, etni string, urban string")


def test_fit_on_counts_equals_fit_on_rows(spark):
    births = _births(spark)
    rows = M.BIRTH_DESIGN.features(M.with_label(births))
    single = M.GeneralizedLinearRegression(family="binomial", link="logit", labelCol="label", maxIter=50).fit(rows)
    counted = M.fit_logistic(births)
    assert counted.coefficients.toArray() == pytest.approx(single.coefficients.toArray(), abs=1e-6)
    assert counted.intercept == pytest.approx(single.intercept, abs=1e-6)
    predicted = M.predict_logistic(counted, births)
    assert {r.predicted for r in predicted.select("predicted").distinct().collect()} == {M.NOT_HOME}


def test_bootstrap_scores_out_of_bag_rows(spark):
    got = M.bootstrap_validation(spark, _births(spark), resamples=3).collect()
    assert [r.resample for r in got] == [1, 2, 3]
    assert all(0.3 < r.n_out_of_bag / 600 < 0.44 and 0.7 < r.accuracy < 0.9 for r in got)
