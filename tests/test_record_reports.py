"""Reports over raw records, on rows made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.functions import local_date
from signalyard.plans import customers, marts, quality
from signalyard.plans.quality_replay import history_as_loaded

LANDED = [
    # customer_id, email, created_at, source_file, line_no, day of loading
    ("customer_id", "email", "created_at", "a", 1, 1),
    ("1", "x@x.com", "2024-01-10 00:00:00", "a", 2, 1),
    ("1", " X@x.com", "2024-02-10 00:00:00", "a", 3, 1),
    ("2", "y@x.com", "oops", "a", 4, 1),
    (None, None, "2024-03-20 00:00:00", "a", 5, 1),
    ("2", "y@x.com", "2024-03-31 15:00:00", "b", 1, 3),
    ("1", "x@x.com", "2024-02-10 00:00:00", "b", 2, 3),
    ("1", "x@x.com", "2024-02-10 00:00:00", "b", 2, 4),
    ("3", None, "2024-01-01 00:00:00", "b", 3, 4),
    ("3", "z@x.com", "2024-04-02 00:00:00", "c", 1, 6),
    ("2", "w@x.com", "2024-04-01 00:00:00", "c", 2, 6),
    (" ", "w@x.com", None, "c", 3, 6),
    ("4", "v@x.com", "2019-04-01 00:00:00", "c", 4, 9),
    (None, "a@x.com", "2024-04-08 00:00:00", "c", 5, 9),
]


def _raw(spark):
    rows = spark.createDataFrame(
        LANDED, "customer_id string, email string, created_at string, source_file string, line_no long, day int"
    )
    loaded = F.timestamp_seconds(F.lit(int(dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc).timestamp())) + (F.col("day") - 1) * 86400)
    return rows.withColumn("loaded_at", loaded).select(*schemas.RAW_CUSTOMERS.names)


def test_email_changes_follow_the_latest_earlier_record(spark):
    got = {r.month: (r.customers, r.changed) for r in customers.email_change_rate(_raw(spark)).collect()}
    assert got == {dt.date(2019, 4, 1): (1, 0), dt.date(2024, 2, 1): (1, 0), dt.date(2024, 4, 1): (3, 3)}
    signups = marts.monthly_signups(marts.daily_signups(marts.clean_customers(_raw(spark))))
    assert {r.signup_month: r.new_customers for r in signups.collect()} == {m: n for m, (n, _) in got.items()}


def test_replayed_history_equals_snapshots_of_what_was_loaded(spark):
    raw = _raw(spark)
    rebuilt = {r.run_date: r for r in history_as_loaded(raw, "f").collect()}
    days = [dt.date(2024, 4, d) for d in range(1, 10)]
    assert sorted(rebuilt) == days
    for day in days:
        loaded = raw.where(local_date("loaded_at", "Asia/Tokyo") <= F.lit(day))
        assert rebuilt[day] == quality.snapshot_from_raw(loaded, "f", day).first(), day
    assert history_as_loaded(raw.limit(0), "f").count() == 0


def test_sign_ups_leave_the_sum_when_they_are_old(spark):
    raw = _raw(spark).where("source_file <> 'c'")
    late = raw.limit(1).withColumn("loaded_at", F.timestamp_seconds(F.lit(1_720_000_000)))
    raw = raw.unionByName(late)
    rebuilt = {r.run_date: r for r in history_as_loaded(raw, "f").collect()}
    for day in (dt.date(2024, 5, 10), dt.date(2024, 5, 11), dt.date(2024, 6, 18), dt.date(2024, 6, 30), dt.date(2024, 7, 1)):
        loaded = raw.where(local_date("loaded_at", "Asia/Tokyo") <= F.lit(day))
        assert rebuilt[day] == quality.snapshot_from_raw(loaded, "f", day).first(), day


def _steps_before_shuffle(df):
    """The part of the plan that runs in the tasks that read the table."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().rsplit("Exchange", 1)[1]


def test_copies_are_counted_without_holding_whole_files(spark):
    raw = _raw(spark)
    blank = raw.where("customer_id IS NULL AND email IS NULL")
    copies = customers.exact_duplicates(raw.unionByName(blank).unionByName(blank).unionByName(raw.where("source_file = 'b'")))
    found = {(r["customer_id"], r["source_file"], r["line_no"], r["copies"]) for r in copies.collect()}
    assert found == {(None, "a", 5, 3), ("2", "b", 1, 2), ("1", "b", 2, 2), ("3", "b", 3, 2)}
    assert copies.count() == 5  # line 2 of b was loaded on two days
    assert "Aggregate" not in _steps_before_shuffle(copies)


def test_landed_lines_are_ranked_without_sorting_whole_files(spark):
    raw = _raw(spark)
    kept = customers.dedupe_replayed(raw.unionByName(raw))
    first_day = raw.agg(F.min("loaded_at")).first()[0]
    days = {(r["source_file"], r["line_no"]): (r["loaded_at"] - first_day).days + 1 for r in kept.collect()}
    assert kept.count() == len(days) == 13
    assert (days["a", 2], days["b", 2], days["c", 5]) == (1, 3, 9)
    before = _steps_before_shuffle(kept)
    assert "Sort" not in before and "Window" not in before
