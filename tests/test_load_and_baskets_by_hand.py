"""Room load, teaching load, address history and baskets on a few made-up rows."""

import datetime as dt

from lectern.plans import occupation as O
from lectern.plans import retail as R

MONDAY = dt.date(2014, 1, 6)


def at(hour, minute=0, day=6):
    return dt.datetime(2014, 1, day, hour, minute)


def test_room_load(spark):
    rows = [("A", MONDAY, at(9), at(11)), ("A", MONDAY, at(9, 30), at(10)), ("A", MONDAY, at(9), at(11)),
            ("B", MONDAY, at(10, 30), at(11)), ("C", MONDAY, at(11), at(11, 15)), ("C", MONDAY, at(12), at(12)),
            ("A", dt.date(2014, 1, 13), at(9, 45, 13), at(10, 0, 13))]
    lines = spark.createDataFrame(rows, "room string, date date, start_ts timestamp_ntz, end_ts timestamp_ntz")
    stretches = O.busy_stretches(lines, ["room", "date"])
    got = {(r.weekday, r.hour): (r.used_hours, round(r.pct, 6), r.peak_rooms)
           for r in O.room_load_by_hour(stretches).collect()}
    # Three rooms on two Mondays: six room hours per clock hour.
    assert got == {(1, 9): (1.25, round(125 / 6, 6), 1), (1, 10): (1.5, 25.0, 2), (1, 11): (0.25, round(25 / 6, 6), 1)}
    assert O.room_load_by_hour(stretches.limit(0)).count() == 0


def test_customers_who_move_back_get_a_third_version(spark):
    rows = [(1, "c", "01-01-2012", "N", 1.0), (2, "c", "05-01-2012", "S", 2.0), (3, "c", "05-01-2012", "N", 4.0),
            (4, "c", "09-01-2012", "S", 8.0), (5, "c", "10-01-2012", None, 16.0), (6, "c", "11-01-2012", None, 32.0),
            (7, "c", "12-01-2012", "S", 64.0), (8, "c", "31-02-2012", "W", 128.0)]
    lines = spark.createDataFrame([(i, n, d, p, "r", "s", v) for i, n, d, p, v in rows],
                                  "row_id bigint, customer_name string, order_date string, province string, region string,"
                                  " customer_segment string, sales double")
    got = [(r.version, r.province, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_lines, r.sales)
           for r in R.customer_address_history(lines).orderBy("version").collect()]
    assert got == [(1, "N", 1, 8, 3, 7.0), (2, "S", 9, 9, 1, 8.0), (3, None, 10, 11, 2, 48.0), (4, "S", 12, None, 1, 64.0)]


def test_products_count_once_per_order(spark):
    rows = [(1, "a"), (1, "a"), (1, "B"), (2, "a"), (2, "B"), (3, "a"), (4, "c"), (5, None), (5, "a")]
    lines = spark.createDataFrame(rows, "order_id bigint, product_name string")
    got = [tuple(r) for r in R.products_bought_together(R.basket_items(lines)).collect()]
    assert got == [("B", "a", 2, 1.0, 0.5, 2 * 5 / (2 * 4))]
