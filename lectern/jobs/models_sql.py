"""Reference SQL (DuckDB dialect) for the model jobs that SQL can state exactly."""

SIMPLE_REGRESSION = """
SELECT regr_count(chol, leeftijd) AS n, regr_intercept(chol, leeftijd) AS intercept,
       regr_slope(chol, leeftijd) AS slope, regr_r2(chol, leeftijd) AS r2
FROM cholesterol"""

RECODE_FEATURES = """
SELECT record_id,
       CASE WHEN child_birth = 'first line child birth, at home' THEN 'home'
            ELSE 'not_home' END AS home,
       CASE WHEN parity > 1 THEN 'multi' WHEN parity <= 1 THEN 'primi' END AS pari,
       CASE WHEN etnicity = 'Dutch' THEN 'Dutch' ELSE 'Non_Dutch' END AS etni
FROM births"""
