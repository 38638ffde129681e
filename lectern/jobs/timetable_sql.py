"""Reference SQL (DuckDB dialect) for the timetable jobs.

Each constant states, over views named after the raw tables, what one job
returns. The test-suite runs them in DuckDB and compares with the Spark jobs.
They are written from the definitions, not from the Spark code: for example
``cohort_sessions`` here collapses repeated lines first, which the Spark job
proves unnecessary and skips.
"""

# Lines with placeholder keys removed and the date text parsed.
_LINES = """
lines AS (
  SELECT a.*,
         CASE WHEN hostkey LIKE '#%' THEN NULL ELSE hostkey END AS hk1,
         CASE WHEN hostkey_1 LIKE '#%' THEN NULL ELSE hostkey_1 END AS hk2,
         CAST(coalesce(try_strptime(a.date, '%d-%m-%Y %H:%M'),
                       try_strptime(a.date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS d
  FROM activities a
),
codes AS (
  SELECT DISTINCT row_id, TRY_CAST(code AS BIGINT) AS course FROM (
    SELECT row_id, unnest(regexp_extract_all(coalesce(hk1, ''), '[0-9]+')) AS code FROM lines
    UNION ALL
    SELECT row_id, unnest(regexp_extract_all(coalesce(hk2, ''), '[0-9]+')) AS code FROM lines)
),
typed AS (
  SELECT l.row_id, c.course, l.name, l.description, l.activity_type, l.d AS date,
         try_strptime(strftime(l.d, '%Y-%m-%d') || ' ' || l.start, '%Y-%m-%d %H:%M:%S') AS start_ts,
         try_strptime(strftime(l.d, '%Y-%m-%d') || ' ' || l."end", '%Y-%m-%d %H:%M:%S') AS end_ts,
         TRY_CAST(l.size AS DOUBLE) AS size, l.room
  FROM lines l JOIN codes c ON c.row_id = l.row_id
  WHERE c.course IS NOT NULL
),
collapsed AS (
  SELECT min(row_id) AS row_id, course, name, description, activity_type, date, start_ts,
         end_ts, size, room
  FROM typed
  GROUP BY course, name, description, activity_type, date, start_ts, end_ts, size, room
),
clean AS (
  SELECT row_id, course, date, start_ts, end_ts,
         coalesce(date_diff('second', start_ts, end_ts) / 3600.0, 0.0) AS hours,
         year(date) AS year, size, split_part(name, ' ', 1) AS programme, name, description,
         activity_type, room
  FROM collapsed
)"""

_COHORT = _LINES + """,
leveled AS (
  SELECT c.*, CASE WHEN regexp_matches(name, ' M.? ') THEN 'Master' ELSE 'Bachelor' END AS level
  FROM clean c WHERE date IS NOT NULL
),
yeared AS (
  SELECT *, CASE
      WHEN name IS NULL OR regexp_matches(name, '(?i) M3 ') THEN NULL
      WHEN level = 'Master' AND regexp_matches(name, '(?i) M2 ') THEN 'm2'
      WHEN level = 'Master' THEN 'm1'
      WHEN regexp_matches(name, '(?i) (B4|MOD0?1[3-6]) ') THEN 'b4'
      WHEN regexp_matches(name, '(?i) (B3|MOD0?9|MOD10|MOD0?1[12]) ') THEN 'b3'
      WHEN regexp_matches(name, '(?i) (B2|MOD0?[5-8]) ') THEN 'b2'
      WHEN regexp_matches(name, '(?i) (B1|MOD0?[1-4]) ') THEN 'b1'
    END AS study_year
  FROM leveled
),
picked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY start_ts, study_year, programme
                                 ORDER BY row_id, course) AS rn
    FROM yeared WHERE study_year IS NOT NULL) WHERE rn = 1
),
progs AS (SELECT abbreviation, min(name) AS pname FROM programmes GROUP BY abbreviation),
cohort AS (
  SELECT p.row_id, p.course, p.date, p.start_ts, p.end_ts, p.hours, p.year, p.size, p.programme,
         substring(g.pname, 3) AS programme_name, p.level, p.study_year, p.name,
         p.activity_type, p.room
  FROM picked p LEFT JOIN progs g ON g.abbreviation = p.programme
)"""

_BREAKS_PART = """
breaks AS (
  SELECT row_id, course, date, programme, study_year, year,
         greatest(coalesce(date_diff('second', end_ts,
                  lead(start_ts) OVER (PARTITION BY date, programme, study_year
                                       ORDER BY start_ts, row_id, course)) / 3600.0, 0.0),
                  0.0) AS break_hours
  FROM cohort WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
)"""
_BREAKS = _COHORT + "," + _BREAKS_PART

_CONTACT_PART = """
contact AS (
  SELECT date, programme, study_year, sum(hours) AS contact_hours, sum(size) AS size
  FROM cohort GROUP BY date, programme, study_year HAVING sum(hours) <> 0
)"""
_CONTACT = _COHORT + "," + _CONTACT_PART

_SPAN_PART = """
span0 AS (
  SELECT date, programme, study_year, min(start_ts) AS first_start, max(end_ts) AS last_end,
         sum(size) AS size
  FROM cohort GROUP BY date, programme, study_year
),
span AS (
  SELECT *, date_diff('second', first_start, last_end) / 3600.0 AS span_hours,
         hour(first_start) = 8 AS first_hour, hour(last_end) = 15 AS last_hour
  FROM span0
  WHERE date_diff('second', first_start, last_end) IS NOT NULL
    AND date_diff('second', first_start, last_end) <> 0
)"""
_SPAN = _COHORT + "," + _SPAN_PART

_TEACHERS = _COHORT + """,
cand AS (
  SELECT c.row_id, c.course, t.teacher_nr, t.teacher_lastname, c.date, c.start_ts, c.end_ts,
         c.hours, c.size
  FROM cohort c JOIN course_teachers t ON TRY_CAST(trim(t.course) AS BIGINT) = c.course
),
tsess AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY teacher_lastname, start_ts
                                 ORDER BY row_id, course, teacher_nr) AS rn FROM cand)
  WHERE rn = 1 AND hours <> 0 AND teacher_lastname IS NOT NULL
    AND teacher_lastname <> 'Docent'
),
tdays AS (
  SELECT teacher_lastname, date, sum(hours) AS hours, min(start_ts) AS first_start,
         max(start_ts) AS last_start
  FROM tsess GROUP BY teacher_lastname, date
)"""

_ROSTER = """
roster AS (
  SELECT college_year AS year, course, course_name, teacher_lastname AS teacher,
         'workbook' AS source FROM course_teachers
  UNION ALL
  SELECT collegejaar, cursus, cursusnaam, medewerker, 'csv' FROM course_staff
)"""


def _rate(units: str, cond: str) -> str:
    return (f"SELECT count(*) AS n_total, count(*) FILTER (WHERE {cond}) AS n_violations, "
            f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {cond}) / count(*) "
            f"END AS pct FROM {units}")


def _rank(totals: str, measure: str, cols: str) -> str:
    return (f"SELECT {cols}, CAST(rank() OVER (ORDER BY {measure} DESC) AS INTEGER) AS rank "
            f"FROM {totals} WHERE {measure} IS NOT NULL AND {measure} <> 0 "
            f"QUALIFY rank() OVER (ORDER BY {measure} DESC) <= 10")


SCRUB_PLACEHOLDERS = """
SELECT row_id, extract,
       CASE WHEN name LIKE '#%' THEN NULL ELSE name END AS name,
       CASE WHEN description LIKE '#%' THEN NULL ELSE description END AS description,
       CASE WHEN hostkey LIKE '#%' THEN NULL ELSE hostkey END AS hostkey,
       CASE WHEN hostkey_1 LIKE '#%' THEN NULL ELSE hostkey_1 END AS hostkey_1,
       CASE WHEN activity_type LIKE '#%' THEN NULL ELSE activity_type END AS activity_type,
       CASE WHEN date LIKE '#%' THEN NULL ELSE date END AS date,
       CASE WHEN start LIKE '#%' THEN NULL ELSE start END AS start,
       CASE WHEN "end" LIKE '#%' THEN NULL ELSE "end" END AS "end",
       CASE WHEN size LIKE '#%' THEN NULL ELSE size END AS size,
       CASE WHEN room LIKE '#%' THEN NULL ELSE room END AS room,
       loaded_at
FROM activities"""

DATE_TEXT_PARSE = """
SELECT row_id,
       CAST(coalesce(try_strptime(date, '%d-%m-%Y %H:%M'),
                     try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS date,
       CASE WHEN try_strptime(date, '%d-%m-%Y %H:%M') IS NOT NULL THEN 'dmy'
            WHEN try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso' END AS layout
FROM activities"""

CLEAN_ACTIVITIES = "WITH " + _LINES + " SELECT * FROM clean"

COURSE_CODE_AUDIT = """
WITH runs AS (
  SELECT row_id, unnest(regexp_extract_all(
           coalesce(CASE WHEN hostkey LIKE '#%' THEN NULL ELSE hostkey END, ''), '[0-9]+')) AS r
  FROM activities
  UNION ALL
  SELECT row_id, unnest(regexp_extract_all(
           coalesce(CASE WHEN hostkey_1 LIKE '#%' THEN NULL ELSE hostkey_1 END, ''), '[0-9]+'))
  FROM activities
),
coded AS (
  SELECT DISTINCT row_id,
         CASE WHEN length(ltrim(r, '0')) <= 18 THEN TRY_CAST(r AS BIGINT) END AS code
  FROM runs
)
SELECT code, count(*) AS n_lines, coalesce(code > 10000000, false) AS valid
FROM coded GROUP BY code"""

CLASSIFY_COHORT = """
WITH leveled AS (
  SELECT row_id, name,
         CASE WHEN regexp_matches(name, ' M.? ') THEN 'Master' ELSE 'Bachelor' END AS level
  FROM activities
),
yeared AS (
  SELECT row_id, level, CASE
      WHEN name IS NULL OR regexp_matches(name, '(?i) M3 ') THEN NULL
      WHEN level = 'Master' AND regexp_matches(name, '(?i) M2 ') THEN 'm2'
      WHEN level = 'Master' THEN 'm1'
      WHEN regexp_matches(name, '(?i) (B4|MOD0?1[3-6]) ') THEN 'b4'
      WHEN regexp_matches(name, '(?i) (B3|MOD0?9|MOD10|MOD0?1[12]) ') THEN 'b3'
      WHEN regexp_matches(name, '(?i) (B2|MOD0?[5-8]) ') THEN 'b2'
      WHEN regexp_matches(name, '(?i) (B1|MOD0?[1-4]) ') THEN 'b1'
    END AS study_year
  FROM leveled
)
SELECT row_id, level, study_year FROM yeared WHERE study_year IS NOT NULL"""

COHORT_SESSIONS = "WITH " + _COHORT + " SELECT * FROM cohort"

SESSION_BREAKS = "WITH " + _BREAKS + " SELECT * FROM breaks"

_LONG_BREAK_SELECT = """
SELECT count(*) AS n_total, count(*) FILTER (WHERE longest >= 2) AS n_violations,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE longest >= 2) / count(*) END
         AS pct,
       coalesce((SELECT sum(break_hours) FROM breaks), 0.0) AS total_break_hours
FROM days"""
_BREAK_DAYS = """
days AS (SELECT max(break_hours) AS longest FROM breaks GROUP BY date, programme, study_year)"""
LONG_BREAK_RATE = "WITH " + _BREAKS + "," + _BREAK_DAYS + _LONG_BREAK_SELECT

BREAK_HOURS_RANKING = "WITH " + _BREAKS + """,
totals AS (SELECT programme, sum(break_hours) AS hours FROM breaks GROUP BY programme)
""" + _rank("totals", "hours", "programme, hours")

BREAK_HOURS_BY_YEAR = ("WITH " + _BREAKS
                       + " SELECT year, sum(break_hours) AS hours FROM breaks GROUP BY year")

DAILY_CONTACT_HOURS = "WITH " + _CONTACT + """
SELECT date, programme, study_year, contact_hours, size, contact_hours < 4 AS under_4h,
       contact_hours > 6 AS over_6h
FROM contact"""

_CONTACT_RATES_SELECT = (" SELECT 'under_4h' AS metric, * FROM ("
                       + _rate("contact", "contact_hours < 4") + ") UNION ALL "
                       + "SELECT 'over_6h', * FROM (" + _rate("contact", "contact_hours > 6")
                       + ")")
CONTACT_HOURS_RATES = "WITH " + _CONTACT + _CONTACT_RATES_SELECT

DAILY_SPAN = "WITH " + _SPAN + """
SELECT date, programme, study_year, first_start, last_end, span_hours, size,
       span_hours > 8.75 AS long_day, first_hour, last_hour,
       first_hour AND last_hour AS first_and_last,
       isodow(date) = 5 AND last_hour AS late_friday
FROM span"""

DAILY_SPAN_FIXED_SLOT = "WITH " + _LINES + """,
days AS (
  SELECT date, programme, min(start_ts) AS first_start, max(start_ts) AS last_start
  FROM clean WHERE date IS NOT NULL
  GROUP BY date, programme HAVING sum(size) <> 0 AND min(start_ts) IS NOT NULL
)
SELECT date, programme, first_start, last_start + INTERVAL 6300 SECOND AS day_end,
       date_diff('second', first_start, last_start + INTERVAL 6300 SECOND) / 3600.0
         AS span_hours,
       date_diff('second', first_start, last_start + INTERVAL 6300 SECOND) / 3600.0 > 8.15
         AS long_day,
       hour(first_start) = 8 AS first_hour, hour(last_start) = 15 AS last_hour,
       isodow(date) = 5 AND hour(last_start) = 15 AS late_friday
FROM days"""

_SPAN_RATES_SELECT = (" SELECT 'long_day' AS metric, * FROM ("
              + _rate("span", "span_hours > 8.75") + ") UNION ALL SELECT 'first_and_last', * "
              + "FROM (" + _rate("span", "first_hour AND last_hour") + ") UNION ALL "
              + "SELECT 'late_friday', * FROM ("
              + _rate("(SELECT * FROM span WHERE isodow(date) = 5)", "last_hour") + ")")
SPAN_RATES = "WITH " + _SPAN + _SPAN_RATES_SELECT

PROGRAMME_HOURS_RANKING = "WITH " + _COHORT + """,
totals AS (SELECT programme, sum(hours) AS hours FROM cohort GROUP BY programme
           HAVING sum(hours) > 100)
""" + _rank("totals", "hours", "programme, hours")

PROGRAMME_SIZE_RANKING = "WITH " + _COHORT + """,
totals AS (SELECT programme,
                  CASE WHEN count(size) = count(*) THEN sum(size) END AS size_total
           FROM cohort GROUP BY programme)
""" + _rank("totals", "size_total", "programme, size_total")

PROGRAMME_SPAN_RANKING = "WITH " + _SPAN + """,
totals AS (SELECT programme, sum(span_hours) AS hours FROM span GROUP BY programme)
""" + _rank("totals", "hours", "programme, hours")

TEACHER_SESSIONS = "WITH " + _TEACHERS + " SELECT * FROM tsess"

TEACHER_OVERLOAD_RATE = "WITH " + _TEACHERS + " " + _rate("tdays", "hours > 8")

TEACHER_FIRST_LAST_RATE = ("WITH " + _TEACHERS + " "
                           + _rate("tdays", "hour(first_start) = 8 AND hour(last_start) = 15"))

TEACHER_HOURS_RANKING = "WITH " + _TEACHERS + """,
totals AS (SELECT teacher_lastname AS teacher, sum(hours) AS hours FROM tsess
           GROUP BY teacher_lastname)
""" + _rank("totals", "hours", "teacher, hours")

TEACHER_ROSTER_UNION = "WITH " + _ROSTER + " SELECT * FROM roster"

STAFFED_ACTIVITIES = "WITH " + _LINES + "," + _ROSTER + """
SELECT row_id, course, date, year, hours, programme, activity_type, room FROM clean c
WHERE EXISTS (SELECT 1 FROM roster r WHERE r.teacher IS NOT NULL
              AND TRY_CAST(trim(r.course) AS BIGINT) = c.course AND r.year = c.year)"""

COURSE_TEACHING_HOURS = "WITH " + _LINES + """
SELECT course, sum(hours) AS hours FROM (
  SELECT DISTINCT course, date, start_ts, description, hours, name FROM clean
  WHERE activity_type IN ('HC', 'WC') AND description IS NOT NULL)
GROUP BY course"""

ROOM_DAILY_HOURS = "WITH " + _COHORT + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY room, start_ts ORDER BY row_id, course) AS rn
    FROM cohort WHERE room IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
)
SELECT room, date, sum(hours) AS hours FROM kept GROUP BY room, date"""

ROOM_OCCUPANCY = "WITH " + _COHORT + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY room, start_ts ORDER BY row_id, course) AS rn
    FROM cohort WHERE room IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
),
totals AS (SELECT room, sum(hours) AS hours FROM kept GROUP BY room),
ranked AS (""" + _rank("totals", "hours", "room, hours") + """)
SELECT room, hours,
       hours / ((SELECT count(DISTINCT date) FROM cohort) * 8.75) AS occupancy, rank
FROM ranked"""

ROOM_UTILISATION = "WITH " + _LINES + """,
booked AS (SELECT DISTINCT room, date, end_ts, hours FROM clean
           WHERE room IS NOT NULL AND date IS NOT NULL),
n AS (SELECT count(DISTINCT date) AS days FROM booked)
SELECT room, sum(hours) AS hours, sum(hours) / (max(n.days) * 8) AS util_8h,
       sum(hours) / (max(n.days) * 14) AS util_14h
FROM booked, n GROUP BY room"""

_BY_YEAR = _LINES + """,
bookings AS (
  SELECT DISTINCT year, room, date, start_ts, end_ts, hours FROM clean
  WHERE date IS NOT NULL AND room IS NOT NULL
),
caps AS (SELECT year, 8.0 * count(DISTINCT date) AS capacity FROM clean
         WHERE date IS NOT NULL GROUP BY year),
by_room AS (
  SELECT b.year, b.room, sum(b.hours) AS hours, count(*) AS n_bookings,
         CAST(max(c.capacity) AS DOUBLE) AS capacity,
         100.0 * sum(b.hours) / max(c.capacity) AS pct
  FROM bookings b JOIN caps c ON c.year = b.year GROUP BY b.year, b.room
)"""

ROOM_OCCUPANCY_BY_YEAR = "WITH " + _BY_YEAR + " SELECT * FROM by_room"

BUILDING_HOURS_BY_YEAR = "WITH " + _BY_YEAR + """
SELECT year,
       substring(CASE WHEN strpos(room, 'ZZ ') > 0
                      THEN substring(room, 1, strpos(room, 'ZZ ') - 1)
                           || substring(room, strpos(room, 'ZZ ') + 3)
                      ELSE room END, 1, 2) AS building,
       sum(hours) AS hours
FROM by_room GROUP BY ALL"""

BUILDING_ACTIVITY_MIX = "WITH " + _LINES + """,
b AS (
  SELECT DISTINCT room, activity_type, date, start_ts, end_ts FROM clean
  WHERE room IS NOT NULL AND activity_type IS NOT NULL AND date IS NOT NULL
),
n AS (
  SELECT year(date) AS year,
         substring(CASE WHEN strpos(room, 'ZZ ') > 0
                        THEN substring(room, 1, strpos(room, 'ZZ ') - 1)
                             || substring(room, strpos(room, 'ZZ ') + 3)
                        ELSE room END, 1, 2) AS building,
         activity_type, count(*) AS n
  FROM b GROUP BY ALL
)
SELECT year, building, activity_type, n, sum(n) OVER (PARTITION BY year, building) AS total,
       100.0 * n / sum(n) OVER (PARTITION BY year, building) AS pct
FROM n"""

TABLE_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count(*) AS n_rows, "
    f"count(*) - count(\"{c}\") AS n_nulls, count(DISTINCT \"{c}\") AS n_distinct "
    f"FROM activities"
    for c, t in [("row_id", "bigint"), ("extract", "string"), ("name", "string"),
                 ("description", "string"), ("hostkey", "string"), ("hostkey_1", "string"),
                 ("activity_type", "string"), ("date", "string"), ("start", "string"),
                 ("end", "string"), ("size", "string"), ("room", "string"),
                 ("loaded_at", "timestamp_ntz")])

DISTINCT_COUNTS = """
SELECT extract,
       count(DISTINCT hostkey) + max(CASE WHEN hostkey IS NULL THEN 1 ELSE 0 END) AS n_hostkeys,
       count(DISTINCT room) + max(CASE WHEN room IS NULL THEN 1 ELSE 0 END) AS n_rooms,
       count(DISTINCT date) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS n_dates
FROM activities GROUP BY extract"""

VALUE_HISTOGRAM = "WITH " + _LINES + """,
b AS (SELECT min(hours) AS lo, max(hours) AS hi FROM clean),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((c.hours - b.lo) / ((b.hi - b.lo) / 30.0)) AS BIGINT) + 1, 30)
         END AS bin
  FROM clean c, b
),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30.0) AS lower,
       b.lo + g.bin * ((b.hi - b.lo) / 30.0) AS upper,
       (SELECT count(*) FROM binned x WHERE x.bin = g.bin) AS n
FROM grid g, b"""

DENSE_ROW_NUMBER = """
SELECT row_id, row_number() OVER (ORDER BY loaded_at, row_id) AS seq FROM activities"""

# Lists every minute in which a room is in use; sessions start and end on whole minutes.
ROOM_LOAD_BY_HOUR = "WITH " + _LINES + """,
booked AS (SELECT DISTINCT room, date, start_ts, end_ts FROM clean WHERE room IS NOT NULL AND end_ts > start_ts),
used AS (
  SELECT DISTINCT room, date, unnest(generate_series(CAST(epoch(start_ts) AS BIGINT) // 60,
                                                     CAST(epoch(end_ts) AS BIGINT) // 60 - 1)) AS minute
  FROM booked
),
together AS (SELECT date, minute, count(*) AS rooms FROM used GROUP BY date, minute),
days AS (SELECT isodow(date) AS weekday, count(DISTINCT date) AS n FROM booked GROUP BY 1)
SELECT CAST(isodow(t.date) AS INTEGER) AS weekday, CAST(minute // 60 % 24 AS INTEGER) AS hour,
       sum(rooms) / 60.0 AS used_hours,
       100.0 * sum(rooms) / 60.0 / ((SELECT count(DISTINCT room) FROM booked) * any_value(days.n)) AS pct,
       max(rooms) AS peak_rooms
FROM together t JOIN days ON days.weekday = isodow(t.date) GROUP BY 1, 2"""
