"""Compare a Spark query with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "legacy_customer", "legacy_account", "core_customer", "core_account", "customer_xwalk", "baseline_key",
    "upload_key", "code_map", "class_map", "account_class", "status_gl",
]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def compare(df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    problems = []
    names, rows = duckdb_rows(folder, sql)
    if list(df.columns) != names:
        problems.append(f"columns differ: spark={df.columns} sql={names}")
    spark_rows = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    sql_rows = Counter(tuple(_norm(v) for v in r) for r in rows)
    if spark_rows != sql_rows:
        only_spark = spark_rows - sql_rows
        only_sql = sql_rows - spark_rows
        problems.append(
            f"rows differ: spark={sum(spark_rows.values())} sql={sum(sql_rows.values())} "
            f"only_spark={list(only_spark.items())[:3]} only_sql={list(only_sql.items())[:3]}"
        )
    return problems
