"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets.  Values are normalised first: instants to
naive UTC, floats to 9 significant digits, structs and arrays to tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "on_time", "delay_features", "aircraft", "registry_pages", "aircraft_images", "airlines", "delay_requests",
    "request_messages", "prediction_results", "status_polls",
)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v + 0.0:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x)) for x in v.toArray())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def difference(spark_result: list[tuple], oracle_result: list[tuple], limit: int = 5) -> str:
    a, b = Counter(map(repr, spark_result)), Counter(map(repr, oracle_result))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return (f"{len(spark_result)} spark rows vs {len(oracle_result)} oracle rows\n"
            f"only in spark: {only_a}\nonly in oracle: {only_b}")
