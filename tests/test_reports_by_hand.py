"""Reports on a few made-up rows, with results worked out by hand."""

import datetime as dt

from lectern.plans import occupation as O
from lectern.plans import warehouse as W
from lectern.plans.models import HOME, NOT_HOME
from lectern.plans.tree import tree_rules

DAY = dt.date(2014, 1, 6)


def at(hour, minute=0):
    return dt.datetime(2014, 1, 6, hour, minute)


def test_room_conflicts(spark):
    rows = [("A 1", DAY, "x", at(9), at(11)), ("A 1", DAY, "x", at(9), at(11)),  # the same booking twice
            ("A 1", DAY, "x", at(10), at(12)), ("A 1", DAY, None, at(11, 30), at(13)), ("A 1", DAY, "y", at(13), at(14)),
            ("ZZ A 1", DAY, "y", at(9), at(10)), (None, DAY, "y", at(9), at(10)), ("A 2", DAY, "y", at(10), at(9))]
    lines = spark.createDataFrame(rows, "room string, date date, name string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = {r.room: tuple(r)[2:] for r in O.room_conflicts(lines).collect()}
    assert got == {"A 1": (4, 6.5, 5.0, 0.5), "ZZ A 1": (1, 1.0, 1.0, 0.0)}


def test_compliance_scorecard(spark):
    rows = [("cohort", DAY, "P", at(8), at(12)), ("cohort", DAY, "P", at(9), at(10)),  # lies within the first
            ("cohort", DAY, "P", at(14), at(15)), ("cohort", DAY, "P", at(15), at(17)),
            ("cohort", dt.date(2014, 1, 7), "P", at(9), at(10)), ("serial", DAY, None, at(10), at(9))]
    sessions = spark.createDataFrame(
        rows, "population string, date date, programme string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = [tuple(r) for r in O.compliance_scorecard(O.programme_day_gaps(sessions)).collect()]
    assert got == [("cohort", 2014, "P", 2, 50.0, 50.0, 50.0, 2.0)]


def test_retail_months(spark):
    rows = [("N", "05-03-2012", "06-03-2012", 1, 100.0, "1,000.5"), ("N", "05-03-2012", None, 1, 100.0, None),
            ("N", "09-03-2013", "19-03-2013", 2, 300.0, "-1"), (None, "31-02-2012", None, 3, 5.0, None)]
    lines = spark.createDataFrame(
        rows, "region string, order_date string, ship_date string, order_id bigint, sales double, profit string")
    returns = spark.createDataFrame([(2, "Returned"), (2, "Returned")], "order_id bigint, status string")
    got = {(r.region, r.year, r.month): tuple(r)[3:] for r in W.retail_monthly_report(lines, returns).collect()}
    assert got == {("N", 2012, 3): (1, 2, 200.0, 1000.5, 0.0, 0.0, None), ("N", 2013, 3): (1, 1, 300.0, -1.0, 100.0, 100.0, 50.0),
                   (None, None, None): (1, 1, 5.0, None, None, 0.0, None)}


def test_tree_rules(spark):
    def births(n, home, *levels):
        return [(home, *levels)] * n

    kinds = "home string, pari string, age_cat string, etni string, urban string"
    rows = (births(30, HOME, "multi", "a", "Dutch", "u") + births(5, NOT_HOME, "multi", "b", "Dutch", "u")
            + births(40, NOT_HOME, "primi", "a", "Dutch", "u") + births(6, HOME, "primi", "c", "Dutch", "u")
            + births(9, HOME, None, "a", "Dutch", "u"))
    got = sorted(map(tuple, tree_rules(spark.createDataFrame(rows, kinds)).collect()))
    # Neither side can be parted by age: 5 and 6 rows are too few for a leaf.
    assert got == [("multi", "a|b", "Dutch", "u", 35, 30, HOME), ("primi", "a|c", "Dutch", "u", 46, 6, NOT_HOME)]
    assert tree_rules(spark.createDataFrame([], kinds)).count() == 0
    alike = births(10, HOME, "multi", "a", "Dutch", "u") + births(10, NOT_HOME, "multi", "a", "Dutch", "u")
    assert [tuple(r)[4:] for r in tree_rules(spark.createDataFrame(alike, kinds)).collect()] == [(20, 10, HOME)]
