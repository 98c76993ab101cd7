"""Reports over the raw customer records: first sign-ups, record summaries,
email history, change capture, late arrivals and duplicate diagnostics.

All of them group or join on the customer id as given, so they are hash
aggregates with map-side partial results (a hot id costs one partial row
per task) or equi-joins; none collects a group into one task.  Only copies of a
landed line, as many as it was loaded or inserted, are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.functions import (
    email_domain,
    is_blank,
    local_date,
    local_month,
    normalize_email,
    parse_utc_time,
    timestamp_literal,
    trim_unicode,
)
from signalyard.functions.times import utc_date
from signalyard.operators import cleaning
from signalyard.operators.ordering import bucketed, key_of, with_neighbours
from signalyard.plans import defaults, marts
from signalyard.sources import tables
from signalyard.sources.storage import checkpoint_root

TOKYO = marts.TOKYO

# Arrival-lag buckets: (name, upper bound in days, exclusive).
LAG_BUCKETS = (("within_1d", 1), ("within_7d", 7), ("within_30d", 30))

TOP_IDS = 20
TOP_DOMAINS = 10


def _not_header(raw: DataFrame) -> DataFrame:
    """Rows whose created_at is not exactly the header text (NULL times dropped too)."""
    return cleaning.drop_header_rows(raw, "created_at")


def first_signup_per_customer(raw: DataFrame) -> DataFrame:
    """Earliest valid time per id over all its records, and its record count."""
    rows = _not_header(raw).withColumn("_t", parse_utc_time("created_at"))
    out = rows.groupBy("customer_id").agg(F.min("_t").alias("first_created_at"), F.count(F.lit(1)).alias("records"))
    return out.where(F.col("first_created_at").isNotNull())


def true_first_daily_signups(first: DataFrame, tz: str = TOKYO) -> DataFrame:
    """Customers per local day of their first record."""
    out = first.groupBy(local_date("first_created_at", tz).alias("signup_date")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    return out


def customer_record_summary(raw: DataFrame) -> DataFrame:
    """Records, valid times, time range and distinct emails per id."""
    rows = raw.where(F.col("created_at").isNull() | (F.col("created_at") != F.lit("created_at")))
    rows = rows.withColumn("_t", parse_utc_time("created_at")).withColumn(
        "_e", F.nullif(normalize_email("email"), F.lit(""))
    )
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("_t").alias("valid_times"),
        F.min("_t").alias("first_created_at"),
        F.max("_t").alias("last_created_at"),
        F.count_distinct("_e").alias("distinct_emails"),
    )


def customer_email_history(raw: DataFrame) -> DataFrame:
    """Type-2 periods of each customer's email: consecutive records (by time,
    then email, NULL first) with the same email form one period.

    Rows are partitioned once by customer and UTC day; the dedupe, both
    neighbour passes and their joins reuse that partitioning.  Each pass
    reads its input twice (rows and per-bucket summary), so the input of
    each pass is checkpointed, which keeps the partitioning and scans raw
    once.
    """
    records = (
        _not_header(raw)
        .select("customer_id", parse_utc_time("created_at").alias("t"), normalize_email("email").alias("email"))
        .where(F.col("t").isNotNull())
    )
    keyed = bucketed(records, "customer_id", utc_date("t"))
    checkpoint_root(raw.sparkSession)
    distinct = keyed.select("_k", "_bucket", "t", "email").distinct().checkpoint()
    neighbours = with_neighbours(distinct, ["t", "email"], ["email"])
    starts = (
        neighbours.where(~F.col("has_prev") | ~F.col("email").eqNullSafe(F.col("prev_email")))
        .select("_k", "_bucket", "t", "email")
        .checkpoint()
    )
    periods = with_neighbours(starts, ["t", "email"], ["t"])
    return periods.select(
        key_of("_k").alias("customer_id"),
        F.col("t").alias("valid_from"),
        "email",
        F.col("next_t").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
    )


def clean_changes(old_clean: DataFrame, new_clean: DataFrame) -> DataFrame:
    """Customers inserted or updated between two clean tables (NULL id is a value)."""
    o = old_clean.select(
        F.col("customer_id").alias("_oid"), F.col("email").alias("old_email"), F.col("created_at").alias("old_created_at")
    ).withColumn("_present", F.lit(True))
    n = new_clean.select(
        "customer_id", F.col("email").alias("new_email"), F.col("created_at").alias("new_created_at")
    )
    joined = n.join(o, n["customer_id"].eqNullSafe(o["_oid"]), "left")
    changed = joined.where(
        F.col("_present").isNull()
        | ~F.col("old_email").eqNullSafe(F.col("new_email"))
        | ~F.col("old_created_at").eqNullSafe(F.col("new_created_at"))
    )
    return changed.select(
        "customer_id",
        F.when(F.col("_present").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        "old_email",
        "new_email",
        "old_created_at",
        "new_created_at",
    )


def restated_daily(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose signup count differs between two versions of the daily mart."""
    b = before.select("signup_date", F.col("new_customers").alias("before_count"))
    a = after.select("signup_date", F.col("new_customers").alias("after_count"))
    joined = b.join(a, "signup_date", "full_outer").select(
        "signup_date",
        F.coalesce("before_count", F.lit(0)).cast("bigint").alias("before_count"),
        F.coalesce("after_count", F.lit(0)).cast("bigint").alias("after_count"),
    )
    return joined.withColumn("change", F.col("after_count") - F.col("before_count")).where(F.col("change") != 0)


def email_domain_monthly(clean: DataFrame, tz: str = TOKYO) -> DataFrame:
    """Customers per local month and email domain (NULL domain is a group)."""
    timed = clean.where(F.col("created_at").isNotNull())
    return timed.groupBy(local_month("created_at", tz).alias("signup_month"), email_domain("email").alias("domain")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def email_change_rate(raw: DataFrame, tz: str = TOKYO) -> DataFrame:
    """Per local month, the customers whose latest record changed their email.

    The email before is that of the latest record at an earlier time.  Records are
    first reduced to one per customer and time, and each task then forwards a
    customer's two latest, so a customer with very many records is no burden.
    """
    timed = cleaning.normalized_records(raw).where(F.col("created_at").isNotNull())
    # Of records at one time the smallest email counts, NULL first.
    by_time = timed.groupBy("customer_id", "created_at").agg(F.min(F.struct("email")).alias("_email"))
    latest_first = Window.partitionBy("customer_id").orderBy(F.col("created_at").desc())
    two = by_time.withColumn("_rank", F.row_number().over(latest_first)).where(F.col("_rank") <= 2)
    customers = two.groupBy("customer_id").agg(
        F.max("created_at").alias("_t"),
        (~F.max_by("_email", "created_at").eqNullSafe(F.min_by("_email", "created_at"))).alias("_changed"),
    )
    return (
        customers.groupBy(local_month("_t", tz).alias("month"))
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("_changed").alias("changed"))
        .withColumn("change_rate", F.col("changed").cast("double") / F.col("customers"))
    )


def top_repeated_ids(raw: DataFrame, n: int = TOP_IDS) -> DataFrame:
    """The ``n`` ids with the most raw rows; ties by id in code-point order.

    A partial-aggregated count per id, then a top-k that keeps ``n`` rows per
    task; only ``n`` rows are ranked at the end.
    """
    counts = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("customer_id").asc()).limit(n)
    w = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("customer_id").asc()))
    return top.select(w.cast("bigint").alias("rank"), "customer_id", "rows")


def late_arrival(raw: DataFrame) -> DataFrame:
    """Rows per UTC load date and arrival-lag bucket."""
    t = parse_utc_time("created_at")
    lag_us = F.unix_micros(F.col("loaded_at")) - F.unix_micros(t)
    day_us = 86_400_000_000
    bucket = F.when(t.isNull(), F.lit("no_time")).when(lag_us < 0, F.lit("early"))
    for name, days in LAG_BUCKETS:
        bucket = bucket.when(lag_us < days * day_us, F.lit(name))
    bucket = bucket.otherwise(F.lit("later"))
    return raw.groupBy(utc_date("loaded_at").alias("load_date"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def dedupe_replayed(raw: DataFrame) -> DataFrame:
    """One row per landed line: the copy with the earliest ``loaded_at``.

    Nearly all lines are there once, so the rows are dealt out before they are ranked:
    ranking them in the tasks that read the table would sort whole files in memory
    and drop next to nothing."""
    line = ["source_file", "line_no"]
    kept = cleaning.latest_per_key(raw.repartition(*line), line, [F.col("loaded_at").asc()])
    return kept.select("source_file", "line_no", "loaded_at", "customer_id", "email", "created_at")


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Non-blank ids with more than one raw row and how their records differ."""
    rows = raw.where(~is_blank("customer_id")).withColumn("_t", parse_utc_time("created_at"))
    out = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(normalize_email("email")).alias("distinct_emails"),
        F.count("_t").alias("valid_times"),
        F.min("_t").alias("first_created_at"),
        F.max("_t").alias("last_created_at"),
    )
    return out.where(F.col("row_count") > 1).select(
        "customer_id",
        "row_count",
        (F.col("row_count") - 1).alias("surplus_rows"),
        "distinct_emails",
        "valid_times",
        "first_created_at",
        "last_created_at",
    )


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """Rows identical in every column that occur more than once.

    Nearly all rows are there once, so they are dealt out before they are counted: the tasks
    that read the table would hold every row of their files and combine next to nothing."""
    cols = ["customer_id", "email", "created_at", "source_file", "line_no", "loaded_at"]
    # Files mostly hold their lines in order, which makes sorting by file and line cheap.
    same = Window.partitionBy(*cols[3:], *cols[:3]).orderBy("line_no")
    counted = raw.repartition(*cols).select(
        *cols,
        F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("copies"),
        F.row_number().over(same).alias("_copy"),
    )
    return counted.where((F.col("copies") > 1) & (F.col("_copy") == 1)).drop("_copy")


def replayed_files(raw: DataFrame) -> DataFrame:
    """Files loaded more than once, with the size of the first and last load."""
    loads = raw.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("_rows"))
    out = loads.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("_rows", "loaded_at").alias("rows_first_load"),
        F.max_by("_rows", "loaded_at").alias("rows_last_load"),
    )
    return out.where(F.col("loads") > 1)


def whitespace_variants(raw: DataFrame) -> DataFrame:
    """Trimmed ids spelled in two or more ways in raw."""
    rows = raw.where(~is_blank("customer_id")).withColumn("trimmed_id", trim_unicode("customer_id"))
    out = rows.groupBy("trimmed_id").agg(
        F.count_distinct("customer_id").alias("variants"), F.count(F.lit(1)).alias("rows")
    )
    return out.where(F.col("variants") >= 2)


def unparseable_times(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL created_at texts that are not valid times."""
    bad = raw.where(F.col("created_at").isNotNull() & parse_utc_time("created_at").isNull())
    return bad.groupBy("created_at").agg(F.count(F.lit(1)).alias("rows"))


def shared_emails(clean: DataFrame) -> DataFrame:
    """Normalised emails held by two or more clean customers."""
    rows = clean.where(F.col("email").isNotNull() & (F.col("email") != "") & ~is_blank("customer_id"))
    return rows.groupBy("email").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= 2)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and lengths of the three text
    columns, from one aggregate over one scan."""
    names = ["customer_id", "email", "created_at"]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in names:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & (trim_unicode(c) == "")).alias(f"{c}__blank"),
            F.count_distinct(c).alias(f"{c}__distinct"),
            F.min(F.char_length(c)).cast("bigint").alias(f"{c}__min"),
            F.max(F.char_length(c)).cast("bigint").alias(f"{c}__max"),
        ]
    one = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("row_count").alias("row_count"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__blank").alias("blank_count"),
                F.col(f"{c}__distinct").alias("distinct_count"),
                F.col(f"{c}__min").alias("min_length"),
                F.col(f"{c}__max").alias("max_length"),
            )
            for c in names
        ]
    )
    return one.select(F.inline(rows))


def approx_distinct_monthly(raw: DataFrame, tz: str = TOKYO, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per local month of valid times."""
    t = parse_utc_time("created_at")
    rows = raw.where(t.isNotNull() & ~is_blank("customer_id"))
    return rows.groupBy(local_month(t, tz).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("distinct_customers")
    )


def top_domains(clean: DataFrame, n: int = TOP_DOMAINS) -> DataFrame:
    """Most common email domains among clean customers.

    The counts are exact: a partial-aggregated count per domain costs no more
    than a sketch here, and a top-k keeps only ``n`` rows per task.
    """
    counts = (
        clean.select(email_domain("email").alias("domain"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return counts.orderBy(F.col("customers").desc(), F.col("domain").asc()).limit(n)


def arrival_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5/0.9/0.99 quantiles of arrival lag (hours) per UTC load month."""
    t = parse_utc_time("created_at")
    lag_h = (F.unix_micros("loaded_at") - F.unix_micros(t)).cast("double") / F.lit(3_600_000_000.0)
    rows = raw.where(t.isNotNull()).select(F.trunc(utc_date("loaded_at"), "month").alias("load_month"), lag_h.alias("lag"))
    q = rows.groupBy("load_month").agg(F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("load_month", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# Named queries -------------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_customers(spark, data_dir)


def first_signup_per_customer_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_signup_per_customer(_raw(spark, data_dir))


def true_first_daily_signups_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return true_first_daily_signups(first_signup_per_customer(_raw(spark, data_dir)))


def customer_record_summary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_record_summary(_raw(spark, data_dir))


def customer_email_history_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_email_history(_raw(spark, data_dir))


def _split_at_cutoff(spark: SparkSession, data_dir: str):
    raw = _raw(spark, data_dir)
    cutoff = defaults.recent_load_cutoff(raw)
    return raw, raw.where(F.col("loaded_at") < timestamp_literal(cutoff))


def clean_changes_between_loads_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes made by the rows of the last ninety days of loads."""
    raw, before = _split_at_cutoff(spark, data_dir)
    return clean_changes(marts.clean_customers(before), marts.clean_customers(raw))


def restated_daily_signups_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, before = _split_at_cutoff(spark, data_dir)
    return restated_daily(
        marts.daily_signups(marts.clean_customers(before)), marts.daily_signups(marts.clean_customers(raw))
    )


def email_domain_monthly_signups_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_domain_monthly(marts.clean_customers(_raw(spark, data_dir)))


def top_repeated_customer_ids_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_repeated_ids(_raw(spark, data_dir))


def late_arrival_report_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival(_raw(spark, data_dir))


def dedupe_replayed_loads_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_replayed(_raw(spark, data_dir))


def duplicate_customer_ids_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_ids(_raw(spark, data_dir))


def exact_duplicate_raw_rows_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(_raw(spark, data_dir))


def replayed_source_files_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return replayed_files(_raw(spark, data_dir))


def whitespace_variant_ids_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitespace_variants(_raw(spark, data_dir))


def unparseable_created_at_values_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return unparseable_times(_raw(spark, data_dir))


def shared_email_customers_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_emails(marts.clean_customers(_raw(spark, data_dir)))


def raw_column_profile_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_column_profile(_raw(spark, data_dir))


def approx_distinct_customers_monthly_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_monthly(_raw(spark, data_dir))


def approx_top_email_domains_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_domains(marts.clean_customers(_raw(spark, data_dir)))


def approx_arrival_lag_quantiles_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_lag_quantiles(_raw(spark, data_dir))


def email_change_rate_monthly_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_change_rate(_raw(spark, data_dir))


# Jobs that write --------------------------------------------------------------------


def write_deduplicated_raw(store, raw: DataFrame, name: str = "raw_customers") -> int:
    """Write the deduplicated raw rows as a new version of ``name``; the
    earlier versions, the original included, are kept."""
    return store.replace(name, dedupe_replayed(raw))


def publish_clean_changes(store, old_clean: DataFrame, new_clean: DataFrame, name: str = "clean_changes") -> int:
    """Write the change rows as the next numbered batch for downstream readers."""
    return store.replace(name, clean_changes(old_clean, new_clean))
