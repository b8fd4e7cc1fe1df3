"""Versions of customers, with values worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

from retention.operators.versions import customer_versions, versions_as_of
from retention.sources.tables import CHURN_HISTORY_SCHEMA

NAN = float("nan")


def day(n: int) -> datetime:
    return datetime(2026, 1, n, tzinfo=timezone.utc)


def export(customer: int, at: int, city: str | None, years: float | None = 1.0, churn: int = 0) -> tuple:
    """A made-up export of a customer."""
    return (customer, "Ann", 40, 5.0, 1, years, 3, city, None, churn, day(at))


def test_value_that_returns_makes_three_versions(spark):
    rows = [export(1, 4, "Rome"), export(1, 1, "Rome"), export(1, 1, "Rome"), export(1, 2, "Rome"), export(1, 3, "rome", churn=1),
            export(2, 5, None, NAN), export(2, 6, None, NAN), export(2, 7, None, None), export(2, 8, "", None)]
    versions = customer_versions(spark.createDataFrame(rows, CHURN_HISTORY_SCHEMA)).cache()
    found = [(r.customer_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.exports, r.changed, r.location)
             for r in versions.orderBy("customer_id", "version").collect()]
    assert found == [(1, 1, 1, 3, 2, [], "Rome"), (1, 2, 3, 4, 1, ["location", "churn"], "rome"),
                     (1, 3, 4, None, 1, ["location", "churn"], "Rome"), (2, 1, 5, 7, 2, [], None),
                     (2, 2, 7, 8, 1, ["years"], None), (2, 3, 8, None, 1, ["location"], "")]
    known = lambda at: {(r.customer_id, r.version) for r in versions_as_of(versions, f"timestamp '2026-01-{at:02} 00:00:00Z'").collect()}
    assert [known(at) for at in (1, 3, 6, 8)] == [{(1, 1)}, {(1, 2)}, {(1, 3), (2, 1)}, {(1, 3), (2, 3)}]
