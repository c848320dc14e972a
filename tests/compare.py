"""Run a job with Spark and its SQL statement with DuckDB over the same tables; compare."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("complaints_raw", "census_estimates", "employment_raw", "holiday_dates_raw")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, data_dir: str, sql: str):
    """Return a list of problems (empty when the two results are equal as multisets)."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if list(cols) != list(spark_df.columns):
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        problems.append(
            f"rows differ: spark {sum(got.values())} sql {sum(want.values())}; "
            f"missing {missing}; extra {extra}")
    return problems
