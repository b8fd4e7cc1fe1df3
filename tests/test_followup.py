"""Follow-up of scored customers on made-up rows with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from retention.operators import followup

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
ARRIVALS = "customer_id long, account_manager int, arrived_at timestamp, company string, total_purchase double, valid boolean"


def after(days: float) -> datetime:
    return START + timedelta(days=days)


def arrivals(spark, companies=(None,) * 4, amounts=(None,) * 4):
    return spark.createDataFrame([(i + 1, None, START, c, a, True) for i, (c, a) in enumerate(zip(companies, amounts))], ARRIVALS)


def test_retention_curve_counts_customers_until_last_seen(spark):
    seen = [(1, 1, after(2.5)), (2, 1, after(3)), (3, 0, after(3.9)), (4, 1, after(5))]
    outcomes = spark.createDataFrame(seen, "customer_id long, label int, observed_at timestamp")
    rows = followup.retention_curve(arrivals(spark), outcomes).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.churners) for r in rows] == [(2, 4, 1), (3, 3, 1), (5, 1, 1)]
    assert [r.retained for r in rows] == pytest.approx([0.75, 0.5, 0.0])


def test_uplift_compares_within_bands(spark):
    targets = spark.createDataFrame([(1, 1.0), (2, 0.95), (3, 0.91), (4, 0.2)], "customer_id long, score double")
    outcomes = spark.createDataFrame([(1, 0, after(9)), (2, 1, after(9)), (3, 0, after(9)), (4, 1, after(9))],
                                     "customer_id long, label int, observed_at timestamp")
    # The second contact came too late to count, and so did the one with customer 3.
    contacts = spark.createDataFrame([(1, after(0)), (1, after(10)), (3, after(9)), (4, after(1))],
                                     "customer_id long, contacted_at timestamp")
    rows = followup.uplift_of_contact(targets, arrivals(spark), outcomes, contacts).collect()
    found = {r.band: tuple(r)[1:] for r in rows}
    assert found == {9: (1, 2, 0.0, 0.5, 0.5), 2: (1, 0, 1.0, None, None), None: (2, 2, 0.5, 0.5, 0.5)}


def test_purchases_at_risk_match_companies_loosely(spark):
    people = arrivals(spark, ("Acme  Ltd", " acme ltd", "Bolt", None), (100.0, float("nan"), None, 5.0))
    scores = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.5), (4, 1.0)], "customer_id long, score double")
    found = {tuple(r) for r in followup.purchases_at_risk(people, scores).collect()}
    assert found == {("acme ltd", 2, 0.75, 100.0, 50.0), ("bolt", 1, 0.5, None, None)}


def test_scoring_gaps_list_each_model_without_a_score(spark):
    log = spark.createDataFrame(
        [("a", 1, after(1), [0.5, 0.5]), ("a", 2, after(1), None), ("a", 2, after(2), None), ("b", 9, after(1), None)],
        "model_name string, customer_id long, scored_at timestamp, probability array<double>")
    found = {(r.model_name, r.customer_id): r.attempts for r in followup.scoring_gaps(arrivals(spark), log).collect()}
    assert found == {("a", 2): 2, ("a", 3): 0, ("a", 4): 0, ("b", 1): 0, ("b", 2): 0, ("b", 3): 0, ("b", 4): 0}
    assert followup.scoring_gaps(arrivals(spark), log.limit(0)).count() == 0
