"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "sensor_feed", "word_feed", "text_lines", "login_events", "browse_log", "goods",
    "roster_lines", "person_rows", "kv_updates",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None):
    left = spark_rows(spark_df)
    right = duck_rows(con, sql)
    if columns is not None:
        assert spark_df.columns == columns
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"results differ: spark {sum(left.values())} rows, sql {sum(right.values())} rows; "
            f"only in spark {only_spark}; only in sql {only_duck}")
