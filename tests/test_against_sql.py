"""Every job that has an SQL statement gives the same rows as DuckDB does."""

import decimal
import math
import os

import duckdb
import pytest

from retailwx import jobs, jobs_sql

TABLES = ["city_locations", "weather_responses", "shop_sites", "product_catalog", "till_lines",
          "alert_responses", "point_responses", "forecast_responses"]
STATEMENTS = sorted(n for n in dir(jobs_sql) if n.isupper() and not n.startswith("_"))


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("statement", STATEMENTS)
def test_job_matches_statement(spark, folder, duck, statement):
    name = "findings_digest" if statement == "FINDINGS_DIGEST_TODAY" else statement.lower()
    df = getattr(jobs, name)(spark, folder)
    got = _rows(df.collect())
    cur = duck.execute(getattr(jobs_sql, statement))
    assert [c[0] for c in cur.description] == df.columns
    assert got == _rows(cur.fetchall())
