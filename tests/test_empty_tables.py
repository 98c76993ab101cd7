"""Jobs over tables without rows."""

from __future__ import annotations

import os

import pytest

from signalyard import schemas
from signalyard.plans import alerting, customers, daily_run, incremental, quality


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    tables = {
        "raw_customers": schemas.RAW_CUSTOMERS, "alert_thresholds": schemas.ALERT_THRESHOLDS,
        "quality_daily": schemas.QUALITY_DAILY, "quality_alerts": schemas.QUALITY_ALERTS,
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_snapshot_of_nothing_is_one_row_of_zeros(spark, empty_dir):
    for job in (quality.quality_snapshot_from_dir, alerting.upsert_quality_snapshot_from_dir):
        (row,) = job(spark, empty_dir).collect()
        assert row.raw_row_count == row.clean_row_count == row.mart_latest_cumulative == 0
        assert row.alert_raw_zero and row.alert_clean_zero and row.run_date is not None
    assert quality.backfill_quality_snapshots_from_dir(spark, empty_dir).count() == 30


@pytest.mark.parametrize(
    "job",
    [
        customers.clean_changes_between_loads_from_dir, customers.restated_daily_signups_from_dir,
        incremental.incremental_clean_merge_from_dir, alerting.alerts_thresholds_from_dir, daily_run.daily_run_from_dir,
    ],
)
def test_no_rows_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
