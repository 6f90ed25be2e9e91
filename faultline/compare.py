"""Comparing a Spark result with DuckDB SQL over the same Parquet tables.

Used by the tests: rows are compared as multisets after normalising values
(floats rounded, lists made hashable), so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

TABLES = ["log_feed", "monitor_feed", "failure_summaries", "alert_outbox", "alert_targets", "consumer_commits"]


def _norm(v, digits: int):
    if isinstance(v, float):
        if v != v:
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def duckdb_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, sql: str, tables_dir: str, digits: int = 6):
    """(ok, message): whether the Spark rows equal the SQL rows as multisets."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = spark_df.select(*spark_df.columns).collect()
    if len(spark_df.columns) != len(cols):
        return False, f"columns differ: spark {spark_df.columns} sql {cols}"
    g = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if g == e:
        return True, f"{len(got)} rows equal"
    only_g, only_e = g - e, e - g
    return False, (f"spark {len(got)} rows, sql {len(expected)} rows; "
                   f"only in spark ({sum(only_g.values())}): {list(only_g)[:3]}; "
                   f"only in sql ({sum(only_e.values())}): {list(only_e)[:3]}")
