"""Clean layer and the four sign-up marts.

Days and months are Asia/Tokyo calendar days; record times are UTC.  The
clean layer keeps the latest record per customer, so a customer counts on
the day of its latest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import local_date
from signalyard.operators import cleaning, series
from signalyard.sources import tables

TOKYO = "Asia/Tokyo"


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer id with its latest record (see ``operators.cleaning``)."""
    return cleaning.clean_customers(raw)


def daily_signups(clean: DataFrame, tz: str = TOKYO) -> DataFrame:
    """Customers per local calendar day of their time; NULL times excluded.

    The clean layer is unique per id, so each customer is one row here.
    """
    out = series.count_by(clean, local_date("created_at", tz), "signup_date", "new_customers")
    return out.select("signup_date", "new_customers")


def daily_cumulative(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last signup day, zero-filled, with a
    running total."""
    filled = series.fill_date_gaps(daily, "signup_date", ["new_customers"])
    return series.running_total(filled, "signup_date", "new_customers", "cumulative_customers")


def monthly_signups(daily: DataFrame) -> DataFrame:
    """Customers per local month, labelled by the month's first day.

    Rolled up from the daily mart (one row per day), so it never rescans the
    customers and always sums to the same total.
    """
    return (
        daily.groupBy(F.trunc("signup_date", "month").alias("signup_month"))
        .agg(F.sum("new_customers").cast("bigint").alias("new_customers"))
    )


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Running total, previous listed month's count and growth rate.

    Months are not gap-filled: the previous month is the closest earlier
    month with signups.
    """
    out = series.running_total(monthly, "signup_month", "new_customers", "cumulative_customers")
    out = series.period_growth(out, "signup_month", "new_customers", "prev_month_new_customers", "mom_growth_rate")
    return out.select(
        "signup_month", "new_customers", "cumulative_customers", "prev_month_new_customers", "mom_growth_rate"
    )


# Named queries over the input tables -------------------------------------------------


def clean_customers_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(tables.raw_customers(spark, data_dir))


def daily_signups_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_signups(clean_customers_from_dir(spark, data_dir))


def daily_cumulative_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_cumulative(daily_signups_from_dir(spark, data_dir))


def monthly_signups_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_signups(daily_signups_from_dir(spark, data_dir))


def monthly_growth_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_growth(monthly_signups_from_dir(spark, data_dir))
