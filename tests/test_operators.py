"""Hand-made rows for the generic operators and column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lectern.functions import dates as D
from lectern.functions import text as X
from lectern.operators import kpi
from lectern.operators.numbering import dense_number
from lectern.operators.relational import count_distinct_with_null, keep_first, strict_sum


def test_course_codes_placeholders_suffixes_and_duplicates(spark):
    rows = [(1, "201400001", "201400001"), (2, "201400001 v3", "#SPLUS9A"),
            (3, "#SPLUS1", "#SPLUS2"), (4, None, "000123"), (5, None, None)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    got = {r.id: sorted(int(c) for c in r.codes) for r in
           df.select("id", X.course_codes(F.col("a"), F.col("b")).alias("codes")).collect()}
    assert got == {1: [201400001], 2: [3, 201400001], 3: [], 4: [123], 5: []}


def test_scrub_only_leading_hash(spark):
    df = spark.createDataFrame([("#x",), (" #x",), ("a#",), (None,)], "v string")
    got = [r.v for r in df.select(X.scrub_placeholder(F.col("v")).alias("v")).collect()]
    assert got == [None, " #x", "a#", None]


def test_decimal_text(spark):
    df = spark.createDataFrame([("-1,234.50",), ("12,5",), (" 7 ",), ("abc",), ("",), (None,),
                                ("1e5",)], "v string")
    got = [r.v for r in df.select(X.parse_decimal_text(F.col("v")).alias("v")).collect()]
    assert got == [-1234.5, 125.0, 7.0, None, None, None, None]


def test_first_match_replace_and_remove_first(spark):
    df = spark.createDataFrame([("ZZ ZZ AB 1",), ("AB ZZ 2",), ("CD 3",)], "v string")
    got = df.select(X.remove_first(F.col("v"), "ZZ ").alias("a"),
                    X.regex_replace_first(F.col("v"), "Z+", "Y").alias("b")).collect()
    assert [r.a for r in got] == ["ZZ AB 1", "AB 2", "CD 3"]
    assert [r.b for r in got] == ["Y ZZ AB 1", "AB Y 2", "CD 3"]


def test_activity_dates_and_clock(spark):
    rows = [("5-9-2013 00:00", "08:45:00"), ("2014-02-03 00:00:00", "23:59:59"),
            ("30-2-2013 00:00", "08:00:00"), ("2013-09-05", "24:00:00"), (None, None)]
    df = spark.createDataFrame(rows, "d string, t string")
    date, layout = D.activity_date(F.col("d"))
    got = df.select(date.alias("date"), layout.alias("layout"),
                    D.combine_date_time(date, F.col("t")).alias("ts")).collect()
    assert [(r.date, r.layout) for r in got] == [
        (dt.date(2013, 9, 5), "dmy"), (dt.date(2014, 2, 3), "iso"), (None, None),
        (None, None), (None, None)]
    assert got[0].ts == dt.datetime(2013, 9, 5, 8, 45)
    assert got[1].ts == dt.datetime(2014, 2, 3, 23, 59, 59)


def test_spreadsheet_serials(spark):
    df = spark.createDataFrame([(42038.0, 0.364583333, 0.75000001)], "d double, s double, e double")
    date = D.serial_date(F.col("d"))
    r = df.select(date.alias("date"), D.serial_time(date, F.col("s")).alias("s"),
                  D.serial_time(date, F.col("e")).alias("e"), D.iso_weekday(date).alias("w")).first()
    assert r.date == dt.date(2015, 2, 3)
    assert r.s == dt.datetime(2015, 2, 3, 8, 45) and r.e == dt.datetime(2015, 2, 3, 18, 0)
    assert r.w == 2


def test_keep_first_takes_smallest_order_and_groups_nulls(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), (None, 5, "p"), (None, 2, "q"), ("b", 4, "z")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = sorted(keep_first(df, ["k"], ["o"]).collect(), key=lambda r: r.o)
    assert [(r.k, r.o, r.v) for r in got] == [("a", 1, "y"), (None, 2, "q"), ("b", 4, "z")]


def test_dense_number_is_gapless_and_partition_independent(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("g"), F.col("id"))
    one = {r.id: r.seq for r in dense_number(df.repartition(1), ["g", "id"]).collect()}
    many = {r.id: r.seq for r in dense_number(df.repartition(7), ["g", "id"]).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 501))
    expected = {i: n + 1 for n, i in enumerate(sorted(range(500), key=lambda i: (i % 37, i)))}
    assert one == expected


def test_strict_sum_and_null_distinct(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 3.0)],
                               "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum(F.col("v")).alias("s")).collect()}
    assert got == {"a": None, "b": 5.0}
    n = df.agg(count_distinct_with_null(F.col("v")).alias("n")).first().n
    assert n == 4


def test_rates_and_empty_units(spark):
    units = spark.createDataFrame([(1.0,), (5.0,), (4.0,)], "h double")
    got = {r.metric: r for r in kpi.rates(units, {"low": F.col("h") < 4,
                                                   "high": F.col("h") > 4}).collect()}
    assert (got["low"].n_total, got["low"].n_violations) == (3, 1)
    assert abs(got["high"].pct - 100 / 3) < 1e-12
    empty = kpi.rate(units.where(F.lit(False)), F.col("h") > 0).first()
    assert (empty.n_total, empty.n_violations, empty.pct) == (0, 0, None)


def test_ranking_keeps_ties_and_drops_zero(spark):
    rows = [(f"p{i}", float(20 - i)) for i in range(9)] + [("t1", 5.0), ("t2", 5.0),
                                                          ("z", 0.0), ("n", None)]
    got = kpi.ranking(spark.createDataFrame(rows, "p string, v double"), "v", 10).collect()
    assert len(got) == 11
    assert sorted(r.rank for r in got)[-2:] == [10, 10]
    assert {r.p for r in got}.isdisjoint({"z", "n"})


def test_histogram_edges(spark):
    vals = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (3.0,)], "v double")
    bins = {r.bin: r for r in kpi.equal_width_histogram(vals, "v", 3).collect()}
    assert [bins[b].n for b in (1, 2, 3)] == [1, 1, 2]
    assert bins[3].upper == 3.0 and bins[1].lower == 0.0
    same = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    got = {r.bin: r.n for r in kpi.equal_width_histogram(same, "v", 4).collect()}
    assert got == {1: 2, 2: 0, 3: 0, 4: 0}


def test_small_relational_helpers(spark):
    from lectern.operators.relational import aggregate_by, head_rows, in_set, recode, sort_rows
    df = spark.createDataFrame([(1, "a", 2.0), (2, None, 3.0), (3, "a", None), (4, "b", 1.0),
                                (5, "b", 1.0)], "row_id int, k string, v double")
    flags = df.select("row_id", in_set(F.col("k"), ["a"]).alias("f"),
                      recode(F.col("v") > 1.5, "hi", "lo").alias("r")).orderBy("row_id").collect()
    assert [r.f for r in flags] == [True, False, True, False, False]
    assert [r.r for r in flags] == ["hi", "hi", None, "lo", "lo"]
    sums = {r.k: r.v for r in aggregate_by(df, ["k"], "v").collect()}
    assert sums == {"a": 2.0, "b": 2.0}
    ordered = [r.row_id for r in sort_rows(df, ["v"], [True]).collect()]
    assert ordered == [2, 1, 4, 5, 3]
    assert [r.row_id for r in head_rows(df, 2).collect()] == [1, 2]


def test_date_labels(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1), dt.datetime(2016, 1, 1, 8, 5))],
                               "d date, t timestamp_ntz")
    r = df.select(D.iso_week_label(F.col("d")).alias("w"), D.month_label(F.col("d")).alias("m"),
                  D.clock_label(F.col("t")).alias("c")).first()
    assert (r.w, r.m, r.c) == ("53", "2016/01", "08:05")
