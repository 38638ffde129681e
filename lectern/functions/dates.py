"""Date and time column functions.

Wall-clock times are ``timestamp_ntz`` built from their parts, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of activity date text: day first with minutes, and ISO with seconds,
# each with the text shape it accepts.
DMY_LAYOUT = "d-M-yyyy HH:mm"
ISO_LAYOUT = "yyyy-MM-dd HH:mm:ss"
DMY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4,} [0-9]{2}:[0-9]{2}$"
ISO_SHAPE = r"^[0-9]{4,}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Clock time 'HH:mm:ss' with a real hour, minute and second.
CLOCK_TEXT = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"

# Day serials of spreadsheets count from this date.
SPREADSHEET_EPOCH = _dt.date(1899, 12, 30)


def parse_date_layouts(c: Column, layouts: list[tuple[str, str, str | None]]
                       ) -> tuple[Column, Column]:
    """Date read with the first layout that fits, and that layout's label.

    A layout with a shape regex is only tried on text of that shape: a failed
    parse costs an exception inside Spark, a regex test does not.
    """
    parsed = [(label, F.try_to_date(c, fmt) if shape is None
               else F.when(c.rlike(shape), F.try_to_date(c, fmt)))
              for label, fmt, shape in layouts]
    date = F.coalesce(*[p for _, p in parsed])
    label = F.lit(None).cast("string")
    for lab, p in reversed(parsed):
        label = F.when(p.isNotNull(), F.lit(lab)).otherwise(label)
    return date, label


def activity_date(c: Column) -> tuple[Column, Column]:
    """Activity date text, day first or ISO; invalid dates give null."""
    return parse_date_layouts(c, [("dmy", DMY_LAYOUT, DMY_SHAPE),
                                  ("iso", ISO_LAYOUT, ISO_SHAPE)])


def clock_seconds(c: Column) -> Column:
    """Seconds since midnight of 'HH:mm:ss' text, null if it does not read.

    One shape test, then fixed-position substrings (no regex captures).
    """
    def part(pos: int) -> Column:
        return F.substring(c, pos, 2).cast("int")

    return F.when(c.rlike(CLOCK_TEXT), part(1) * 3600 + part(4) * 60 + part(7))


def at_seconds(date: Column, seconds: Column) -> Column:
    """Timestamp ``seconds`` after midnight of ``date`` (timestamp_ntz)."""
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def combine_date_time(date: Column, clock_text: Column) -> Column:
    """Put 'HH:mm:ss' text on a date; null if either part is missing or bad."""
    return at_seconds(date, clock_seconds(clock_text))


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Signed hours from ``start`` to ``end`` as a double."""
    return seconds_between(start, end) / 3600.0


def serial_date(serial: Column, epoch: _dt.date = SPREADSHEET_EPOCH) -> Column:
    """Spreadsheet day serial (days since ``epoch``) to a date."""
    return F.date_add(F.lit(epoch), F.floor(serial).cast("int"))


def serial_time(date: Column, fraction: Column) -> Column:
    """Day fraction on a date, rounded to the nearest minute."""
    minutes = F.round(fraction * 1440).cast("long")
    return at_seconds(date, minutes * 60)


def iso_weekday(date: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return ((F.dayofweek(date) + 5) % 7) + 1


def is_friday(date: Column) -> Column:
    return F.dayofweek(date) == 6


def iso_week_label(date: Column) -> Column:
    """ISO week number as two-digit text ('01'..'53')."""
    return F.lpad(F.weekofyear(date).cast("string"), 2, "0")


def month_label(date: Column) -> Column:
    """'YYYY/MM' label of a date."""
    return F.date_format(date, "yyyy/MM")


def clock_label(ts: Column) -> Column:
    """'HH:mm' label of a timestamp."""
    return F.date_format(ts, "HH:mm")
