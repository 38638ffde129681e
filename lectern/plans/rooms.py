"""Room and building occupancy of the first institution's timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import text as X
from lectern.operators import kpi
from lectern.operators.relational import attach_scalar, keep_first

# Rooms booked on behalf of another building carry this prefix.
OUTSIDE_PREFIX = "ZZ "


def building(room):
    """First two characters of the room after removing the first 'ZZ '."""
    return F.substring(X.remove_first(room, OUTSIDE_PREFIX), 1, 2)


def dated_distinct(lines: DataFrame, cols: list[str], where=None) -> DataFrame:
    """Distinct ``cols`` over lines with a date (and ``where``).

    The date test is applied after the distinct step through a flag, not
    before it: a filter on the parsed date would be pushed below the parsing
    projection and parse every date twice. Undated lines share one group per
    remaining key and are dropped with it.
    """
    rows = lines if where is None else lines.where(where)
    return (rows.withColumn("_dated", F.col("date").isNotNull())
            .groupBy(*cols).agg(F.max("_dated").alias("_dated"))
            .where(F.col("_dated")).drop("_dated"))


def room_daily_hours(sessions: DataFrame,
                     dedupe_keys: tuple[str, ...] = ("room", "start_ts")) -> DataFrame:
    """Hours per room and day, one booking per ``dedupe_keys`` (room and start time).

    Other keys, such as (hours, date, room), count a booking once per value.
    """
    booked = sessions.where(F.col("room").isNotNull() & F.col("date").isNotNull()).select(
        *dict.fromkeys(["room", "start_ts", "row_id", "course", "date", "hours",
                        *dedupe_keys]))
    kept = keep_first(booked, list(dedupe_keys), ["row_id", "course"])
    return kept.groupBy("room", "date").agg(F.sum("hours").alias("hours"))


def room_occupancy(daily: DataFrame, sessions: DataFrame, day_hours: float = 8.75,
                   n: int | None = 10) -> DataFrame:
    """Top rooms by hours, and hours / (teaching days * day_hours)."""
    totals = daily.groupBy("room").agg(F.sum("hours").alias("hours"))
    days = sessions.where(F.col("date").isNotNull()).agg(
        F.count_distinct("date").alias("days"))
    ranked = kpi.ranking(totals, "hours", n)
    return attach_scalar(ranked, days).select(
        "room", "hours", (F.col("hours") / (F.col("days") * day_hours)).alias("occupancy"),
        "rank")


def room_utilisation(lines: DataFrame, short_day: float = 8.0,
                     long_day: float = 14.0) -> DataFrame:
    """Room hours against 8- and 14-hour days on which any room was booked."""
    booked = dated_distinct(lines, ["room", "date", "end_ts", "hours"],
                            F.col("room").isNotNull())
    totals = booked.groupBy("room").agg(F.sum("hours").alias("hours"))
    days = booked.agg(F.count_distinct("date").alias("days"))
    return attach_scalar(totals, days).select(
        "room", "hours", (F.col("hours") / (F.col("days") * short_day)).alias("util_8h"),
        (F.col("hours") / (F.col("days") * long_day)).alias("util_14h"))


def room_occupancy_by_year(lines: DataFrame, day_hours: float = 8.0) -> DataFrame:
    """Per year and room: hours, bookings and percentage of an 8-hour capacity.

    Capacity counts every teaching date of the year, with or without a room.
    The per-year date counts are one row per year, joined back by year.
    """
    dated = lines.withColumn("year", F.year("date"))
    bookings = dated_distinct(dated, ["year", "room", "date", "start_ts", "end_ts", "hours"],
                              F.col("room").isNotNull())
    per_room = bookings.groupBy("year", "room").agg(F.sum("hours").alias("hours"),
                                                    F.count(F.lit(1)).alias("n_bookings"))
    # Undated lines fall in the null year, which no room row joins.
    capacity = dated.groupBy("year").agg((F.count_distinct("date") * day_hours)
                                         .cast("double").alias("capacity"))
    return per_room.join(capacity, "year", "inner").select(
        "year", "room", "hours", "n_bookings", "capacity",
        (F.lit(100.0) * F.col("hours") / F.col("capacity")).alias("pct"))


def building_hours_by_year(by_room: DataFrame) -> DataFrame:
    return (by_room.withColumn("building", building(F.col("room")))
            .groupBy("year", "building").agg(F.sum("hours").alias("hours")))


def building_activity_mix(lines: DataFrame) -> DataFrame:
    """Bookings per year, building and type, with each type's share of the building."""
    bookings = dated_distinct(lines, ["room", "activity_type", "date", "start_ts", "end_ts"],
                              F.col("room").isNotNull() & F.col("activity_type").isNotNull())
    counts = (bookings.select(F.year("date").alias("year"),
                              building(F.col("room")).alias("building"), "activity_type")
              .groupBy("year", "building", "activity_type").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("year", "building"))
    return counts.withColumn("total", total).withColumn(
        "pct", F.lit(100.0) * F.col("n") / F.col("total"))
