"""Comparing Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import os
from collections import Counter

import duckdb

TABLES = ["descriptor", "edorg", "edorg_address", "staff", "staff_race", "staff_assignment",
          "staff_subject", "staff_credential", "student", "enrollment", "student_race", "open_position"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(folder: str, sql: str) -> Counter:
    con = duck(folder)
    try:
        return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, folder: str, sql: str, limit: int = 5):
    got = rows_of_spark(df)
    want = rows_of_sql(folder, sql)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")


JOB_MODULES = ["expansions", "snapshots", "current", "lookups", "staff_reports", "student_reports",
               "vacancy_reports", "point_in_time", "audits", "equity"]


def job(name: str):
    """The job function called ``name`` from the library's plan modules."""
    for module in JOB_MODULES:
        mod = importlib.import_module(f"staffscope.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)
