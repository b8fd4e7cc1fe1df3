"""Contacts with customers, with values worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from retention.operators.followup import contact_campaigns, scores_at_contact
from retention.sources.tables import CONTACT_LOG_SCHEMA, SCORE_LOG_SCHEMA

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
SECOND = timedelta(seconds=1)


def day(n: int) -> datetime:
    return START + timedelta(days=n)


def hours(moment: datetime | None) -> float | None:
    return moment and (moment.astimezone(timezone.utc) - START) / timedelta(days=1)


def test_score_known_at_each_contact(spark):
    log = [(1, "m", 1, day(2), [0.7, 0.3]), (2, "m", 1, day(2), [0.6, 0.4]), (3, "m", 1, day(4), None), (4, "m", 1, day(5), [0.9, 0.1]),
           (5, "n", 2, day(1), [0.5, 0.5])]
    contacts = [(1, day(1), "phone"), (1, day(2), None), (1, day(4), " Visit"), (1, day(4), " Visit"), (1, day(9), "email"), (3, day(1), "")]
    found = scores_at_contact(spark.createDataFrame(contacts, CONTACT_LOG_SCHEMA), spark.createDataFrame(log, SCORE_LOG_SCHEMA))
    rows = sorted((r.customer_id, hours(r.contacted_at), r.model_name, r.channel, hours(r.scored_at), r.score) for r in found.collect()
                  if r.model_name == "m")
    assert found.count() == 5 * 2
    assert rows == [(1, 1, "m", "phone", None, None), (1, 2, "m", None, 2, 0.4), (1, 4, "m", " Visit", 2, 0.4),
                    (1, 9, "m", "email", 5, 0.1), (3, 1, "m", "", None, None)]


def test_campaigns_end_after_a_week_of_silence(spark):
    contacts = [(1, day(15), "phone"), (1, day(1), " Phone\t"), (1, day(8), "email"), (1, day(8), "email"), (1, day(22) + SECOND, None),
                (2, day(3), " ")]
    outcomes = spark.createDataFrame([(1, 1, day(15) + SECOND), (2, 0, day(3))], "customer_id long, label int, observed_at timestamp")
    found = contact_campaigns(spark.createDataFrame(contacts, CONTACT_LOG_SCHEMA), outcomes)
    assert sorted((r.customer_id, r.campaign, hours(r.started_at), r.attempts, r.channels, r.churned) for r in found.collect()) == [
        (1, 1, 1, 3, ["email", "phone"], 1), (1, 2, hours(day(22) + SECOND), 1, [], None), (2, 1, 3, 1, [], None)]
