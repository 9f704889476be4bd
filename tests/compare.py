"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "access_lines", "http_lines", "ip_ranges", "text_lines", "socket_lines", "kafka_messages",
    "person_lines", "student_lines", "score_json", "employee_json",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
        f"only in spark: {list(only_a.items())[:limit]}; only in duckdb: {list(only_b.items())[:limit]}"
    )


def sql_file(module_file: str, name: str) -> str:
    return (Path(module_file).parent / "sql" / f"{name}.sql").read_text()
