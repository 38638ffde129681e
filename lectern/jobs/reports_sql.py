"""Reference SQL (DuckDB dialect) for the publishing, loading and streaming jobs."""

from lectern.jobs import serial_sql as S
from lectern.jobs import timetable_sql as T

_CLOCK = "'%Y-%m-%d %H:%M:%S'"

ACTIVITY_TYPED_LOAD = """
WITH t AS (
  SELECT a.*, CAST(coalesce(try_strptime(a.date, '%d-%m-%Y %H:%M'),
                            try_strptime(a.date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS d
  FROM activities a
),
u AS (
  SELECT t.*,
         try_strptime(strftime(d, '%Y-%m-%d') || ' ' || start, """ + _CLOCK + """) AS s,
         try_strptime(strftime(d, '%Y-%m-%d') || ' ' || "end", """ + _CLOCK + """) AS e
  FROM t
)
SELECT row_id, extract, name, description, hostkey, hostkey_1, activity_type, d AS date,
       s AS start_ts, e AS end_ts, TRY_CAST(trim(size) AS INTEGER) AS size, room, loaded_at
FROM u
WHERE d IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e >= s
  AND (size IS NULL OR (regexp_matches(size, '^\\s*[0-9]+\\s*$')
                        AND TRY_CAST(trim(size) AS INTEGER) IS NOT NULL))"""

ACTIVITY_INCREMENTAL_LOAD = """
SELECT row_id, extract, name, hostkey, hostkey_1, date, start, "end", loaded_at
FROM activities"""

COHORT_SESSIONS_BUILD = "WITH " + T._COHORT + """
SELECT row_id, course, date, start_ts, end_ts, hours, year, programme, programme_name,
       study_year
FROM cohort"""

STUDENT_DAY_KPI_REPORT = ("WITH " + T._COHORT + "," + T._BREAKS_PART + "," + T._BREAK_DAYS
                          + "," + T._CONTACT_PART + "," + T._SPAN_PART
                          + " SELECT 'long_break' AS metric, n_total, n_violations, pct FROM ("
                          + T._LONG_BREAK_SELECT + ") UNION ALL SELECT * FROM ("
                          + T._CONTACT_RATES_SELECT + ") UNION ALL SELECT * FROM ("
                          + T._SPAN_RATES_SELECT + ")")

PROGRAMME_RANKING_REPORT = ("WITH " + T._COHORT + "," + T._BREAKS_PART + "," + T._SPAN_PART
                            + """,
bt AS (SELECT programme, sum(break_hours) AS v FROM breaks GROUP BY programme),
ct AS (SELECT programme, sum(hours) AS v FROM cohort GROUP BY programme HAVING sum(hours) > 100),
st AS (SELECT programme, CASE WHEN count(size) = count(*) THEN sum(size) END AS v
       FROM cohort GROUP BY programme),
pt AS (SELECT programme, sum(span_hours) AS v FROM span GROUP BY programme)
SELECT 'breaks' AS ranking, * FROM (""" + T._rank("bt", "v", "programme, v AS value") + """)
UNION ALL SELECT 'contact_hours', * FROM (""" + T._rank("ct", "v", "programme, v") + """)
UNION ALL SELECT 'size', * FROM (""" + T._rank("st", "v", "programme, v") + """)
UNION ALL SELECT 'span', * FROM (""" + T._rank("pt", "v", "programme, v") + ")")

TEACHER_WORKLOAD_REPORT = ("WITH " + T._TEACHERS + " SELECT 'over_8h' AS metric, * FROM ("
                           + T._rate("tdays", "hours > 8") + ") UNION ALL "
                           + "SELECT 'first_and_last', * FROM ("
                           + T._rate("tdays", "hour(first_start) = 8 AND hour(last_start) = 15")
                           + ")")

SERIAL_TIMETABLE_BUILD = "WITH " + S._DECODED + """
SELECT sheet_row, date, start_ts, end_ts, hours, class, programme, teacher, part_time,
       full_time
FROM moded"""

SERIAL_TIMETABLE_KPI_REPORT = ("SELECT 'teacher_span' AS metric, * FROM ("
                               + S.TEACHER_SPAN_RATE + ") UNION ALL "
                               "SELECT 'short_day_' || population, n_total, n_violations, pct "
                               "FROM (" + S.SHORT_DAY_RATE + ") UNION ALL "
                               "SELECT 'spread_' || \"by\" || '_' || population, n_total, "
                               "n_violations, pct FROM (" + S.WEEKLY_SPREAD_RATE + ")")

ROOM_OCCUPANCY_REPORT = T.ROOM_OCCUPANCY_BY_YEAR

DAILY_CONTACT_STREAM = "WITH " + T._CONTACT + """
SELECT date, programme, study_year, contact_hours, contact_hours < 4 AS under_4h,
       contact_hours > 6 AS over_6h
FROM contact"""

COURSE_TEACHER_OVERVIEW = """
WITH a0 AS (
  SELECT DISTINCT coalesce(CASE WHEN hostkey LIKE '#%' THEN NULL ELSE hostkey END,
                           CASE WHEN hostkey_1 LIKE '#%' THEN NULL ELSE hostkey_1 END) AS course,
         date, start, "end"
  FROM activities
),
a AS (SELECT row_number() OVER (ORDER BY course NULLS LAST, date NULLS LAST, start NULLS LAST,
                                "end" NULLS LAST) AS activity_id, * FROM a0),
t AS (SELECT row_number() OVER (ORDER BY course NULLS LAST, teacher_nr NULLS LAST)
               AS teacher_id, *
      FROM (SELECT DISTINCT course, teacher_nr FROM course_teachers))
SELECT coalesce(a.course, t.course) AS course, a.activity_id, t.teacher_id
FROM a FULL OUTER JOIN t ON a.course = t.course"""

# Lists every minute that a teacher teaches; sessions start and end on whole minutes.
TEACHER_YEAR_WORKLOAD = "WITH " + T._LINES + "," + T._ROSTER + """,
given AS (
  SELECT DISTINCT c.year, r.teacher, c.course, c.date, c.start_ts, c.end_ts
  FROM clean c JOIN roster r ON TRY_CAST(trim(r.course) AS BIGINT) = c.course AND r.year = c.year
  WHERE r.teacher <> 'Docent' AND c.end_ts > c.start_ts
),
minutes AS (
  SELECT DISTINCT year, teacher, date, unnest(generate_series(CAST(epoch(start_ts) AS BIGINT) // 60,
                                                              CAST(epoch(end_ts) AS BIGINT) // 60 - 1)) AS minute
  FROM given
),
days AS (SELECT year, teacher, date, count(*) AS n FROM minutes GROUP BY ALL)
SELECT year, teacher, (SELECT count(DISTINCT course) FROM given g WHERE g.year = d.year AND g.teacher = d.teacher) AS n_courses,
       count(*) AS n_days, sum(n) / 60.0 AS hours, count(*) FILTER (WHERE n > 480) AS overload_days
FROM days d GROUP BY year, teacher"""
