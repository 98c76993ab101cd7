"""Scans of the input tables kept as one Parquet dataset per table.

Only the named columns are selected, so Spark prunes the Parquet read to
them and later filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read table ``name`` and cast it to ``schema`` (column order included)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_customers", schemas.RAW_CUSTOMERS)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines", schemas.LANDING_LINES)


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_thresholds", schemas.ALERT_THRESHOLDS)


def quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_daily", schemas.QUALITY_DAILY)


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_alerts", schemas.QUALITY_ALERTS)
