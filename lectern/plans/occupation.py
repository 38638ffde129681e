"""Time covered by overlapping sessions: room conflicts, room load and gaps in programme days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import dates as D
from lectern.operators.kpi import pct
from lectern.operators.relational import attach_scalar


def busy_stretches(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Disjoint times during which at least one session of a key runs.

    ``keys`` include the date, so that one key's start times are bounded by the clock. Of
    sessions that start together only the longest matters. Those that don't end after their
    start are left out.
    """
    longest = (sessions.where(F.col("end_ts") > F.col("start_ts"))
               .groupBy(*keys, "start_ts").agg(F.max("end_ts").alias("end_ts")))
    in_order = Window.partitionBy(*keys).orderBy("start_ts")
    covered = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_ts") > F.col("_covered"), F.lit(True)).cast("int")
    return (longest.withColumn("_covered", covered)
            .withColumn("_stretch", F.sum(opens).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_stretch").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
            .drop("_stretch"))


def room_load_by_hour(stretches: DataFrame) -> DataFrame:
    """Hours in use, share of all room hours and most rooms at once, per weekday and clock hour.

    ``stretches`` are those of ``busy_stretches`` per room and date; they are read three times.
    The share compares with every room on every date of that weekday. A stretch that ends as
    another starts is not in use together with it.
    """
    last_hour = F.hour(F.col("end_ts") - F.expr("INTERVAL 1 SECOND"))
    opening = D.at_seconds(F.col("date"), F.col("hour") * 3600)
    pieces = (stretches.select("date", "start_ts", "end_ts", F.explode(F.sequence(F.hour("start_ts"), last_hour)).alias("hour"))
              .select("date", "hour", F.greatest("start_ts", opening).alias("start_ts"),
                      F.least("end_ts", F.timestamp_add("HOUR", F.lit(1), opening)).alias("end_ts")))
    edges = F.array(F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("rooms")),
                    F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("rooms")))
    moments = (pieces.select("date", "hour", F.explode(edges).alias("e"))
               .groupBy("date", "hour", F.col("e.at").alias("at")).agg(F.sum("e.rooms").alias("rooms")))
    by_time = Window.partitionBy("date", "hour").orderBy("at")
    weekday = D.iso_weekday(F.col("date")).alias("weekday")
    running = (moments.withColumn("_running", F.sum("rooms").over(by_time))
               .withColumn("_seconds", D.seconds_between(F.col("at"), F.lead("at").over(by_time)))
               .groupBy(weekday, "hour")
               .agg((F.sum(F.col("_running") * F.col("_seconds")) / 3600.0).alias("used_hours"),
                    F.max("_running").alias("peak_rooms")))
    dates = stretches.select("date").distinct().groupBy(weekday).agg(F.count(F.lit(1)).alias("_dates"))
    rooms = stretches.agg(F.count_distinct("room").alias("_rooms"))
    return (attach_scalar(running.join(dates, "weekday"), rooms)
            .select("weekday", "hour", "used_hours", pct(F.col("used_hours"), F.col("_rooms") * F.col("_dates")).alias("pct"),
                    "peak_rooms"))


def room_conflicts(lines: DataFrame) -> DataFrame:
    """Booked, busy and conflicting hours per room and date.

    A booking is a distinct (room, name, start, end). ``busy_hours`` counts every moment with
    a booking once; ``conflict_hours`` those with bookings of two or more names. Bookings that
    only touch don't conflict. A null name is a name of its own; lines without a room, or that
    don't end after their start, are left out.
    """
    day = ["room", "date"]
    seconds = D.seconds_between(F.col("start_ts"), F.col("end_ts"))
    bookings = (lines.where(F.col("room").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
                .select(*day, "name", "start_ts", "end_ts").distinct())

    # Overlapping bookings of one name are one stretch, so that running stretches count names. The
    # first booking of a stretch opens it, the last one closes it at the latest end so far. Both are
    # told from the sorted bookings, so no task holds a table of all its stretches.
    in_order = Window.partitionBy(*day, "name").orderBy("start_ts", "end_ts")
    until = lambda row: F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, row))
    edges = F.array(F.struct(F.col("start_ts").alias("at"), F.coalesce(F.col("start_ts") > F.col("_before"), F.lit(True)).cast("int").alias("names"),
                             F.lit(1).cast("bigint").alias("n"), seconds.alias("booked")),
                    F.struct(F.col("_covered").alias("at"), (-F.coalesce(F.col("_next") > F.col("_covered"), F.lit(True)).cast("int")).alias("names"),
                             F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("booked")))
    moments = (bookings.withColumns({"_before": until(-1), "_covered": until(0), "_next": F.lead("start_ts").over(in_order)})
               .select(*day, F.explode(edges).alias("e")).where("e.names != 0 OR e.n > 0").groupBy(*day, F.col("e.at").alias("at"))
               .agg(F.sum("e.names").alias("names"), F.sum("e.n").alias("n"), F.sum("e.booked").alias("booked")))
    by_time = Window.partitionBy(*day).orderBy("at")
    lasting = D.seconds_between(F.col("at"), F.col("_next"))
    return (moments.withColumn("_next", F.lead("at").over(by_time)).withColumn("_running", F.sum("names").over(by_time))
            .groupBy(*day)
            .agg(F.sum("n").alias("n_bookings"), (F.sum("booked") / 3600.0).alias("booked_hours"),
                 (F.sum(F.when(F.col("_running") > 0, lasting).otherwise(0)) / 3600.0).alias("busy_hours"),
                 (F.sum(F.when(F.col("_running") > 1, lasting).otherwise(0)) / 3600.0).alias("conflict_hours")))


def programme_day_gaps(sessions: DataFrame) -> DataFrame:
    """Span, longest break and summed breaks of every (population, date, programme) day.

    A break is time inside the span that no session covers; sessions that overlap, repeat or
    lie within others don't add any. Sessions that don't end after their start are left out.
    """
    day = ["population", "date", "programme"]
    before = Window.partitionBy(*day).orderBy("start_ts", "end_ts").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.greatest(D.hours_between(F.max("end_ts").over(before), F.col("start_ts")), F.lit(0.0))
    return (sessions.where(F.col("end_ts") > F.col("start_ts")).select(*day, "start_ts", "end_ts").distinct()
            .withColumn("_gap", F.coalesce(gap, F.lit(0.0))).groupBy(*day)
            .agg(D.hours_between(F.min("start_ts"), F.max("end_ts")).alias("span_hours"),
                 F.max("_gap").alias("longest_break"), F.sum("_gap").alias("break_hours")))


def compliance_scorecard(days: DataFrame, short: float = 4.0, long: float = 8.75, long_break: float = 2.0) -> DataFrame:
    """Shares of short days, long days and days with a long break per population, year and programme."""
    n_days = F.count(F.lit(1))
    return days.groupBy("population", F.year("date").alias("year"), "programme").agg(
        n_days.alias("n_days"),
        pct(F.count_if(F.col("span_hours") < short), n_days).alias("short_pct"),
        pct(F.count_if(F.col("span_hours") > long), n_days).alias("long_pct"),
        pct(F.count_if(F.col("longest_break") >= long_break), n_days).alias("break_pct"),
        F.sum("break_hours").alias("break_hours"))
