"""Reference SQL (DuckDB dialect) for the serial-timetable and trend jobs."""

from lectern.jobs.timetable_sql import _SPAN, _rank, _rate

_DECODED = """
dec0 AS (
  SELECT s.*, DATE '1899-12-30' + CAST(floor(s.date) AS INTEGER) AS d
  FROM serial_activities s WHERE educ_code1 IS NOT NULL
),
dec1 AS (
  SELECT *, CAST(d AS TIMESTAMP) + to_minutes(CAST(round(start * 1440) AS BIGINT)) AS start_ts,
         CAST(d AS TIMESTAMP) + to_minutes(CAST(round("end" * 1440) AS BIGINT)) AS end_ts
  FROM dec0
),
ser AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT sheet_row, d AS date, start_ts, end_ts,
           date_diff('second', start_ts, end_ts) / 3600.0 AS hours, isodow(d) AS weekday,
           class, educ_code1 AS programme, bisoncode AS course, activity, namefull AS teacher,
           schoolyear, calender_week, room,
           row_number() OVER (PARTITION BY start_ts, class ORDER BY sheet_row) AS rn
    FROM dec1) WHERE rn = 1
),
moded AS (
  SELECT *,
         coalesce(end_ts >= CAST(date AS TIMESTAMP) + INTERVAL 18 HOUR, false) AS part_time,
         coalesce(end_ts <= CAST(date AS TIMESTAMP) + INTERVAL 18 HOUR
                  AND contains(right(class, 3), 'V'), false) AS full_time
  FROM ser
),
pops AS (
  SELECT 'all' AS population, * FROM moded
  UNION ALL SELECT 'part_time', * FROM moded WHERE part_time
),
pdays AS (
  SELECT population, date, programme,
         date_diff('second', min(start_ts), max(end_ts)) / 3600.0 AS span_hours
  FROM pops GROUP BY population, date, programme
)"""


def _pop_rate(units: str, cond: str, keys: str) -> str:
    return (f"SELECT {keys}, count(*) AS n_total, count(*) FILTER (WHERE {cond}) AS n_violations, "
            f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {cond}) / count(*) END "
            f"AS pct FROM {units} GROUP BY {keys}")


CLEAN_SERIAL_TIMETABLE = "WITH " + _DECODED + " SELECT * FROM ser"

STUDY_MODE_SPLIT = "WITH " + _DECODED + " SELECT sheet_row, part_time, full_time FROM moded"

TEACHER_SPAN_RATE = "WITH " + _DECODED + """,
t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY teacher, start_ts ORDER BY sheet_row) AS rn
    FROM ser WHERE teacher IS NOT NULL) WHERE rn = 1
),
td AS (SELECT date_diff('second', min(start_ts), max(end_ts)) / 3600.0 AS span
       FROM t GROUP BY teacher, date)
""" + _rate("td", "span > 8")

SHORT_DAY_RATE = ("WITH " + _DECODED + " "
                  + _pop_rate("pdays", "span_hours < 4", "population"))

WEEKLY_SPREAD_RATE = "WITH " + _DECODED + """,
g AS (
  SELECT population, 'course' AS "by", count(DISTINCT date) AS n_days FROM pops
  WHERE course IS NOT NULL AND calender_week IS NOT NULL AND schoolyear IS NOT NULL
    AND class IS NOT NULL
  GROUP BY population, course, calender_week, schoolyear, class
  UNION ALL
  SELECT population, 'programme', count(DISTINCT date) FROM pops
  WHERE programme IS NOT NULL AND calender_week IS NOT NULL AND schoolyear IS NOT NULL
    AND class IS NOT NULL
  GROUP BY population, programme, calender_week, schoolyear, class
)
""" + _pop_rate("g", "n_days > 4", 'population, "by"')

COURSE_CONTACT_FLAGS = """
WITH d AS (SELECT DISTINCT * EXCLUDE (sheet_row) FROM serial_activities),
t AS (
  SELECT bisoncode AS course,
         date_diff('second',
           CAST(DATE '1899-12-30' + CAST(floor(date) AS INTEGER) AS TIMESTAMP)
             + to_minutes(CAST(round(start * 1440) AS BIGINT)),
           CAST(DATE '1899-12-30' + CAST(floor(date) AS INTEGER) AS TIMESTAMP)
             + to_minutes(CAST(round("end" * 1440) AS BIGINT))) / 3600.0 AS hours
  FROM d
)
SELECT course, sum(hours) AS hours, sum(hours) < 4 AS under_4h, sum(hours) > 6 AS over_6h
FROM t GROUP BY course HAVING sum(hours) <> 0"""

_TRENDS = _SPAN + "," + _DECODED

MONTHLY_TREND = "WITH " + _TRENDS + """
SELECT 'cohort' AS population, year(date) AS year, month(date) AS month,
       avg(span_hours) AS mean_span_hours, avg(size) AS mean_size
FROM span GROUP BY ALL
UNION ALL
SELECT 'serial_' || population, year(date), month(date), avg(span_hours), CAST(NULL AS DOUBLE)
FROM pdays GROUP BY ALL"""

MONTHLY_PROGRAMME_TREND = "WITH " + _TRENDS + """
SELECT 'cohort' AS population, year(date) AS year, month(date) AS month, programme,
       avg(span_hours) AS mean_hours
FROM span GROUP BY ALL
UNION ALL
SELECT 'serial_' || population, year(date), month(date), programme, avg(hours)
FROM pops GROUP BY ALL"""

TOP_PROGRAMME_TREND = "WITH " + _SPAN + """,
totals AS (SELECT programme, sum(hours) AS hours FROM cohort GROUP BY programme
           HAVING sum(hours) > 100),
top AS (""" + _rank("totals", "hours", "programme, hours") + """)
SELECT year(date) AS year, month(date) AS month, programme, avg(span_hours) AS mean_hours
FROM span WHERE programme IN (SELECT programme FROM top) GROUP BY ALL"""

YEARLY_TREND = "WITH " + _TRENDS + """,
m AS (
  SELECT 'cohort' AS population, year(date) AS year, month(date) AS month,
         avg(span_hours) AS mean_span_hours FROM span GROUP BY ALL
  UNION ALL
  SELECT 'serial_' || population, year(date), month(date), avg(span_hours)
  FROM pdays GROUP BY ALL
)
SELECT population, year, sum(mean_span_hours) AS sum_of_means,
       avg(mean_span_hours) AS mean_of_means
FROM m GROUP BY population, year"""

SERIAL_PROGRAMME_SPAN_RANKING = "WITH " + _DECODED + """,
totals AS (SELECT population, programme, sum(span_hours) AS hours FROM pdays
           GROUP BY population, programme)
SELECT population, programme, hours,
       CAST(rank() OVER (PARTITION BY population ORDER BY hours DESC) AS INTEGER) AS rank
FROM totals WHERE hours IS NOT NULL AND hours <> 0
QUALIFY rank() OVER (PARTITION BY population ORDER BY hours DESC) <= 10"""

SERIAL_TEACHER_SPAN_RANKING = "WITH " + _DECODED + """,
t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY teacher, start_ts ORDER BY sheet_row) AS rn
    FROM ser WHERE teacher IS NOT NULL) WHERE rn = 1
),
td AS (SELECT teacher, date_diff('second', min(start_ts), max(end_ts)) / 3600.0 AS span
       FROM t GROUP BY teacher, date),
totals AS (SELECT teacher, sum(span) AS hours FROM td GROUP BY teacher)
""" + _rank("totals", "hours", "teacher, hours")
