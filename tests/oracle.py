"""Compare a Spark job's result with a DuckDB statement of it, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["feed_catalog", "feed_columns", "stockexchangemaster", "company_master", "monthlyprice",
          "price_changes", "deliveries", "rejected_ingestion_rows", "run_attempts",
          "raw_api_payloads"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    return (f"spark={len(spark_rows)} sql={len(sql_rows)} "
            f"only_spark={sorted(a - b, key=_key)[:limit]} only_sql={sorted(b - a, key=_key)[:limit]}")
