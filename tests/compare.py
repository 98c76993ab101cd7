"""Helpers to compare Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
TABLES = ("raw_customers", "landing_lines", "alert_thresholds", "quality_daily", "quality_alerts")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=_dt.timezone.utc)
        return (v - _EPOCH) // _dt.timedelta(microseconds=1)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect with timestamps as epoch microseconds (time-zone free)."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
        else F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name) if isinstance(f.dataType, TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)
    return names, rows


def assert_same(df: DataFrame, sql: str, data_dir: str) -> int:
    names, expected = duckdb_rows(sql, data_dir)
    assert df.columns == names, (df.columns, names)
    actual = spark_rows(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
    return len(actual)
