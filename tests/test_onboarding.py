"""A feed that joins late, and what stopped writes leave; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.operators import scoring
from signalyard.plans import daily_run, onboarding
from signalyard.sources.storage import TableStore
from tests.test_fixtures import NOW, _defaults, _history

# Line, and the day of April 2024 on which its file was uploaded.
UPLOADS = [
    ("a.csv", 1, "customer_id,email,created_at", 1),
    *[("a.csv", i, f"{i},c{i}@example.com,2024-03-{i:02d} 00:00:00", 1) for i in range(2, 20)],
    ("a.csv", 20, '"broken', 1),
    ("b.csv", 1, "3,new@example.com,2024-04-02 00:00:00", 2),
    ("b.csv", 2, ",,", 2),
    ("b.csv", 1, "3,new@example.com,2024-04-02 00:00:00", 4),
    ("b.csv", 2, ",,", 4),
    *[("c.csv", i, f"{i},d{i}@example.com,oops", 4) for i in range(10, 40)],
]


def _lines(spark):
    rows = spark.createDataFrame(UPLOADS, "source_file string, line_no long, line string, day int")
    noon = int(dt.datetime(2024, 4, 1, 3, tzinfo=dt.timezone.utc).timestamp())
    return rows.withColumn("loaded_at", F.timestamp_seconds(F.lit(noon) + (F.col("day") - 1) * 86400)).drop("day")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _shared(store):
    return [
        _rows(store.read_history(daily_run.QUALITY, schemas.QUALITY_DAILY)),
        _rows(store.read_history(daily_run.ALERTS, schemas.QUALITY_ALERTS)),
    ]


def _new_store(spark, folder):
    store = TableStore(spark, folder)
    history = _history(spark)
    daily_run.import_tables(store, _defaults(spark), history, scoring.score_current(history, _defaults(spark), NOW))
    return store


def test_onboarding_can_be_stopped_and_repeated(spark, scratch_dir, monkeypatch):
    store = _new_store(spark, scratch_dir)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(scoring, "score_current", stop)
        with pytest.raises(InterruptedError):
            onboarding.onboard_feed(_lines(spark), store, "new", NOW)
    first = _rows(onboarding.onboard_feed(_lines(spark), store, "new", NOW))
    state = _shared(store)
    assert _rows(onboarding.onboard_feed(_lines(spark).orderBy(F.desc("line")), store, "new", NOW)) == first
    assert _shared(store) == state
    assert onboarding.onboard_feed(_lines(spark).limit(0), store, "empty", NOW).count() == 0


def test_contradictory_thresholds_stop_onboarding_before_it_writes(spark, scratch_dir):
    store = _new_store(spark, scratch_dir)
    store.replace(daily_run.THRESHOLDS, _defaults(spark).unionByName(_defaults(spark)))
    with pytest.raises(Exception, match="more than one enabled alert threshold"):
        onboarding.onboard_feed(_lines(spark), store, "new", NOW)
    assert not onboarding.feed_tables(store, "new").exists("raw_customers")


def test_unfinished_versions_are_found_in_all_kinds_of_tables(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, os.path.join(scratch_dir, "a +b"), buckets=2)
    assert store.unfinished_versions().count() == 0
    schema = spark.range(1).schema
    store.replace("whole", spark.range(5))
    store.append("added", spark.range(5), schema, "first")
    assert store.unfinished_versions().count() == 0

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "_commit", stop)
        for write in (
            lambda: store.replace("whole", spark.range(7)),
            lambda: store.replace("whole", spark.range(0)),
            lambda: store.append("added", spark.range(3), schema, "second"),
        ):
            with pytest.raises(InterruptedError):
                write()
    store.replace("whole", spark.range(9))
    # A write that stopped in the middle: one file is cut off, others were not moved yet.
    os.makedirs(f"{store.path('whole')}/version=9")
    with open(f"{store.path('whole')}/version=9/part-0.parquet", "wb") as f:
        f.write(b"PAR1 cut off")
    os.makedirs(f"{store.path('added')}/_temporary/0")
    with open(f"{store.path('added')}/_temporary/0/part-0.parquet", "wb") as f:
        f.write(b"12345")

    found = {r.folder.removeprefix(f"{store.root}/"): r for r in store.unfinished_versions().collect()}
    assert {folder: (r.table_name, r.version, r.rows) for folder, r in found.items()} == {
        "whole/version=2": ("whole", 2, 7),
        "whole/version=3": ("whole", 3, 0),
        "whole/version=9": ("whole", 9, 0),
        "added/batch=second/version=2": ("added", 2, 3),
        "added/_temporary": ("added", None, 0),
    }
    assert found["added/_temporary"].bytes == 5 and found["whole/version=9"].bytes == 12
    assert store.read("whole").count() == 9 and store.read_appended("added", schema).count() == 5
