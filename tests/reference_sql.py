"""Run a query's reference SQL in DuckDB and compare it with the Spark result.

Reference SQL files sit beside the code of the query they describe, named
after the query.  DuckDB sees each source table as a view of its Parquet
file.  Results are compared as multisets (row order is tested separately),
with doubles compared to nine significant digits.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

import wardline

PACKAGE_DIR = Path(wardline.__file__).parent
TABLES = ["departments", "patients", "admissions", "appointments", "admission_changes", "wards"]


def reference_sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


def run_duckdb(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def normalise_rows(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted(normalise_rows(rows), key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
