"""Which landed files and email domains stand behind an anomaly in the raw counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions import email_domain, local_date, normalize_email, parse_utc_time
from signalyard.operators import scoring
from signalyard.plans import defaults
from signalyard.plans.marts import TOKYO
from signalyard.plans.quality_replay import history_as_loaded
from signalyard.sources import tables


def alert_causes(raw: DataFrame, thresholds: DataFrame, now, tz: str = TOKYO) -> DataFrame:
    """For every anomaly in the number of raw rows or of invalid times, the files and
    email domains of the rows loaded on its date: ``run_date``, ``metric_name``,
    ``dimension``, ``value``, ``rows``, ``share`` of the change, and ``rank`` by rows.

    Rows are counted per date and value first, so the join with the anomalies sees
    counts only.
    """
    alerts = scoring.score_current(history_as_loaded(raw, defaults.DEFAULT_FEED, tz), thresholds, now)
    anomalies = alerts.where("is_anomaly").select("run_date", "metric_name", "delta_value")
    values = F.array(
        F.struct(F.lit("source_file").alias("dimension"), F.col("source_file").alias("value")),
        F.struct(F.lit("email_domain").alias("dimension"), email_domain(normalize_email("email")).alias("value")),
    )
    counted = (
        raw.select(local_date("loaded_at", tz).alias("run_date"), parse_utc_time("created_at").isNull().alias("_invalid"), F.inline(values))
        .groupBy("run_date", "dimension", "value")
        .agg(F.count(F.lit(1)).alias("raw_row_count"), F.count_if("_invalid").alias("raw_created_at_invalid_count"))
        .unpivot(["run_date", "dimension", "value"], ["raw_row_count", "raw_created_at_invalid_count"], "metric_name", "rows")
        .where("rows > 0")
    )
    most = Window.partitionBy("run_date", "metric_name", "dimension").orderBy(F.desc("rows"))
    return counted.join(anomalies, ["run_date", "metric_name"]).select(
        "run_date", "metric_name", "dimension", "value", "rows",
        F.try_divide(F.col("rows").cast("double"), F.col("delta_value").cast("double")).alias("share"),
        F.rank().over(most).cast("bigint").alias("rank"),
    )


def alert_causes_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_causes(tables.raw_customers(spark, data_dir), tables.alert_thresholds(spark, data_dir), defaults.DEFAULT_NOW)
