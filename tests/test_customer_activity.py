"""Active customers, cohorts and similar ids against plain versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from signalyard import schemas
from signalyard.plans import activity, id_typos
from signalyard.plans.id_typos import similar_ids

START = dt.datetime(2023, 12, 20, 14, 0)


def _raw(spark, rows):
    frame = spark.createDataFrame(rows, "customer_id string, email string, created_at string")
    return frame.select(
        "*", F.lit("f").alias("source_file"), F.lit(1).cast("long").alias("line_no"), F.current_timestamp().alias("loaded_at")
    ).select(*schemas.RAW_CUSTOMERS.names)


def _records(rng, n=4000):
    rows = []
    for _ in range(n):
        time = START + dt.timedelta(hours=rng.randrange(24 * 500))
        rows.append((str(rng.randrange(900)), "a@x.com", time.strftime("%Y-%m-%d %H:%M:%S")))
    return rows + [("hot", "a@x.com", "2024-02-01 15:00:00")] * 500 + [(None, "e", "2024-02-01 00:00:00"), ("　", "e", "2024-02-01 00:00:00"), ("9999", "e", "n/a")]


def _days(rows):
    found = defaultdict(set)
    for customer, _, text in rows:
        if customer and customer.strip() and text[0] == "2":
            day = (dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") + dt.timedelta(hours=9)).date()
            found[day].add(customer)
    return found


def test_rolling_customers_are_near_the_exact_counts(spark):
    rows = _records(random.Random(1))
    days = _days(rows)
    summaries = activity.activity_summaries(_raw(spark, rows)).checkpoint()
    found = {r.day: r for r in activity.rolling_customers(summaries).collect()}
    assert set(found) == set(days)

    def exact(first, last):
        return len(set().union(*(members for day, members in days.items() if first <= day <= last)))

    for day, row in found.items():
        for n in (7, 30, 365):
            true = exact(day - dt.timedelta(days=n - 1), day)
            assert abs(row[f"customers_{n}d"] - true) <= 0.05 * true
    rng = random.Random(2)
    ranges = [tuple(sorted(START.date() + dt.timedelta(days=rng.randrange(520)) for _ in range(2))) for _ in range(20)]
    asked = spark.createDataFrame(sorted(set(ranges)), "first_day date, last_day date")
    for r in activity.distinct_customers(summaries, asked).collect():
        assert abs(r.customers - exact(r.first_day, r.last_day)) <= 0.05 * exact(r.first_day, r.last_day)
    assert activity.rolling_customers(activity.activity_summaries(_raw(spark, rows).limit(0))).count() == 0


def test_cohorts(spark):
    rows = _records(random.Random(3), 1500)
    months = defaultdict(set)
    for day, members in _days(rows).items():
        for customer in members:
            months[customer].add(day.replace(day=1))
    expected = defaultdict(int)
    for active in months.values():
        for month in active:
            expected[min(active), month] += 1
    found = activity.cohorts_monthly(_raw(spark, rows)).collect()
    assert {(r.cohort_month, r.active_month): r.active_customers for r in found} == expected
    assert all(r.cohort_size == expected[r.cohort_month, r.cohort_month] and r.retention == r.active_customers / r.cohort_size for r in found)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_only_addresses_with_many_ids_make_rows_per_key(spark, monkeypatch):
    seen = []
    by_key = id_typos._pairs_by_key
    monkeypatch.setattr(id_typos, "_pairs_by_key", lambda names: seen.append(names) or by_key(names))
    monkeypatch.setattr(id_typos, "FEW_ROWS", 5)
    # Made-up addresses.
    rows = [(f"{i:06}", f"a{i // 4}@x.com", None) for i in range(40)] + [(f"9{i:05}", "all@x.com", None) for i in range(6)]
    found = {(r.customer_id, r.similar_id) for r in similar_ids(_raw(spark, rows)).collect()}
    assert {r.email for r in seen[0].collect()} == {"all@x.com"}
    assert {("000000", "000003"), ("900000", "900005")} <= found and len(found) == 10 * 6 + 15


@pytest.mark.parametrize("few_rows", [1, id_typos.FEW_ROWS, 10_000])
def test_similar_ids_equal_comparing_all_pairs(spark, monkeypatch, few_rows):
    monkeypatch.setattr(id_typos, "FEW_ROWS", few_rows)
    rng = random.Random(5)
    ids = ["7", "77", "é7", " 7", "0012", "12"]
    for length in (3, 8, 22, 23, 24, 25, 26, 27, 60):
        for _ in range(6):
            ids.append("".join(rng.choice("01é") for _ in range(length)))
            for _ in range(4):
                changed = list(ids[-1])
                for _ in range(rng.randrange(1, 4)):
                    at = rng.randrange(len(changed))
                    changed[at : at + rng.randrange(2)] = rng.choice(["", "2", "x"])
                    changed = changed or ["0"]
                ids.append("".join(changed))
    used = {(i, rng.choice(["a@x.com", "b@x.com", "c@x.com"])) for i in ids for _ in range(2)}
    rows = [(i, e.upper() if rng.random() < 0.5 else f" {e}", None) for i, e in used for _ in range(rng.randrange(1, 3))]
    rows += [("customer_id", "email", "created_at"), ("8", "", "t"), ("7", None, "t"), (None, "a@x.com", "t"), (" ", "a@x.com", "t")]
    addresses = defaultdict(set)
    for i, e in used:
        addresses[i].add(e)
    expected = set()
    for a in addresses:
        for b in addresses:
            if a < b and addresses[a] & addresses[b] and _edits(a, b) <= 2:
                expected.add((a, b, _edits(a, b), len(addresses[a] & addresses[b])))
    found = [tuple(r) for r in similar_ids(_raw(spark, rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
