"""Drift and column profile on made-up rows with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from retention.operators.drift import feature_drift
from retention.operators.profiling import column_profile

FEATURES = "age int, total_purchase double, account_manager int, years double, num_sites int"
MONDAY, SUNDAY, NEXT = (datetime(2026, 1, day, tzinfo=timezone.utc) for day in (5, 11, 12))


def test_drift_of_a_known_shift(spark):
    nan = float("nan")
    train = spark.createDataFrame([(a, 0.1, 1, float(a), 5) for a in (1, 2, 3, 4)], FEATURES)
    new = spark.createDataFrame(
        [(MONDAY, 1, 0.1, 1, 3.0, None), (MONDAY, 2, 0.1, 1, 4.0, None), (SUNDAY, 3, 0.1, 0, 5.0, None),
         (SUNDAY, 4, nan, 0, 6.0, None), (NEXT, 9, 0.2, 1, 2.5, 5)], "arrived_at timestamp, " + FEATURES)
    found = {(r.week_start.day, r.feature): (r.customers, r.missing, r.distance, r["shift"]) for r in feature_drift(train, new).collect()}
    sd = (5 / 3) ** 0.5
    assert found[5, "age"] == (4, 0, 0.0, 0.0)
    assert found[5, "years"] == (4, 0, 0.5, pytest.approx(2 / sd))
    assert found[5, "total_purchase"] == (4, 1, 0.0, None)
    assert found[5, "account_manager"] == (4, 0, 0.5, None)
    assert found[5, "num_sites"] == (4, 4, None, None)
    assert found[12, "age"] == (1, 0, 1.0, pytest.approx(6.5 / sd))
    assert found[12, "years"] == (1, 0, 0.5, 0.0)
    assert {r.distance for r in feature_drift(train.limit(0), new).collect()} == {None}


def test_column_profile_counts_what_was_delivered(spark):
    rows = [(1, "Zoë", 3.0), (1, "Zoë", 3.0), (2, "zoë ", float("nan")), (3, None, None), (4, "", 6.0)]
    history = spark.createDataFrame(rows, "customer_id long, name string, years double")
    found = {r.column: tuple(r)[1:] for r in column_profile(history).collect()}
    assert found == {"name": (1, 0, 3, None, None, None, None, 4), "years": (1, 1, 2, 3.0, 6.0, 4.0, pytest.approx(3**0.5), None)}
    assert {(r.nulls, r.distinct_values, r.mean) for r in column_profile(history.limit(0)).collect()} == {(0, 0, None)}
