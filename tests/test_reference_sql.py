"""Every job with reference SQL returns exactly what the SQL returns (DuckDB).

Run on the smallest scale and on the small table copy full of nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from compare import diff, duck

PAIRS = [("timetable", "timetable_sql"), ("serial", "serial_sql"),
         ("warehouse", "warehouse_sql"), ("models", "models_sql"), ("loads", "reports_sql"),
         ("reports", "reports_sql"), ("streams", "reports_sql")]


def _cases():
    out = []
    for jobs_name, sql_name in PAIRS:
        jobs = importlib.import_module(f"lectern.jobs.{jobs_name}")
        sql = importlib.import_module(f"lectern.jobs.{sql_name}")
        for const in dir(sql):
            if const.isupper() and not const.startswith("_") and hasattr(jobs, const.lower()):
                out.append((const.lower(), getattr(jobs, const.lower()), getattr(sql, const)))
    return out


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    problem = diff(job(spark, data_dir), duck(data_dir), sql)
    assert problem is None, f"{name} on {folder}: {problem}"
