"""Helpers that compare a job with its expected SQL run by DuckDB."""

from __future__ import annotations

import glob
import importlib
import math
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(importlib.import_module("recordflow").__file__),
                       "jobs", "sql")
JOB_MODULES = ("sales", "billing", "text", "flights", "messages", "streams")


def sql_names() -> list[str]:
    return sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def job(name: str):
    for m in JOB_MODULES:
        mod = importlib.import_module(f"recordflow.jobs.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duckdb_result(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rows(rel.fetchall())


def expected_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()
