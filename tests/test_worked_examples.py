"""Queries over a few made-up customers, with results worked out by hand."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pytest

from retention.plans import backtest, customers, jobs
from retention.sources import table_path
from retention.sources.tables import SCHEMAS

NAN = float("nan")
FOREST, LOGIT = "forest_v3", "logit_v2"


def at(month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0, year: int = 2026) -> datetime:
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def person(customer_id, manager, company="Acme", *, age=40, purchase=100.0, years=5.0):
    return customer_id, f"Name {customer_id}", age, purchase, manager, years, 8, "1 Main St", company


FEBRUARY = at(2, 1, year=2025)
TABLES = {
    "churn_history": [
        (*person(1, 1), 0, at(1, 1, year=2025)), (*person(1, 1), 1, FEBRUARY), (*person(1, 1), 1, FEBRUARY),
        (*person(2, 0, " ACME "), 0, FEBRUARY),
        (*person(3, 0, purchase=NAN), 0, FEBRUARY),
        (*person(4, 0), 2, FEBRUARY),
        (*person(5, 1, None), 0, FEBRUARY),
        (*person(6, 0, "Bolt", age=0), 1, at(8, 1, year=2025)),
        (*person(7, 1, "bolt"), 0, FEBRUARY)],
    "new_customers": [
        (*person(11, 1), at(1, 5, 10), at(1, 5, 10, 30)), (*person(11, 1), at(1, 5, 10), at(1, 6, 10, 30)),
        (*person(12, 1), at(1, 11, 23, 30), at(1, 12, 0, 30)),
        (*person(13, 0, years=NAN), at(1, 11, 9), at(1, 11, 12)),
        (*person(14, 0), at(1, 12), at(1, 12, 0, 0, 1))],
    "churn_outcomes": [
        (11, 0, at(3, 1), "billing"), (11, 1, at(3, 5), "billing"), (12, 0, at(3, 1), "billing"),
        (13, 1, at(3, 1), "billing"), (14, 0, at(3, 1), "billing"), (14, None, at(3, 9), "billing")],
    "score_log": [
        (1, FOREST, 11, at(1, 13), [0.1, 0.9]), (2, FOREST, 12, at(1, 13), [0.2, 0.8]), (3, FOREST, 12, at(1, 20), [0.6, 0.4]),
        (4, FOREST, 13, at(1, 13), [0.6, 0.4]), (5, FOREST, 13, at(1, 20), None), (6, FOREST, 14, at(1, 13), [0.9, 0.1]),
        (7, LOGIT, 11, at(1, 13), [0.8, 0.2]), (8, LOGIT, 14, at(1, 13), [0.4, 0.6])],
}


@pytest.fixture(scope="module")
def result(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="worked-"), "tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))

    def rows(query, *columns):
        """The query's rows, as a set of tuples of the named columns."""
        found = query(spark, folder)
        found = [tuple(r) for r in found.select(*(columns or found.columns)).collect()]
        assert len(found) == len(set(found))
        return {tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in found}
    return rows


def test_history_cleaning(result):
    kept = {(1, 1, FEBRUARY), (2, 0, FEBRUARY), (5, 0, FEBRUARY), (6, 1, at(8, 1, year=2025)), (7, 0, FEBRUARY)}
    assert result(jobs.clean_training_set, "customer_id", "churn", "extracted_at") == kept
    assert result(jobs.validate_training_input, "customer_id", "reason", "n_rows") == {(3, "missing_feature", 1), (4, "invalid_label", 1)}
    assert result(customers.row_count) == {(9, 8, 7, 5, 2)}
    assert result(customers.training_set_as_of, "customer_id") == {(1,), (2,), (5,), (7,)}
    assert result(customers.preview_rows, "customer_id") == {(1,), (2,), (5,)}


def test_history_profiles(result):
    assert result(customers.value_counts) == {("churn", 1, 2), ("churn", 0, 3), ("account_manager", 1, 3), ("account_manager", 0, 2)}
    assert result(customers.distinct_values) == {("Acme",), (" ACME ",), (None,), ("Bolt",), ("bolt",)}
    assert result(customers.base_rate) == {(5, 2, 0.4)}
    assert result(customers.label_crosstab) == {(1, 1, 2), (0, 1, 1)}
    assert result(customers.segment_churn_rate) == {(1, 3, 1, 100 / 3), (0, 2, 1, 50.0)}
    assert result(customers.class_filter, "customer_id") == {(1,), (6,)}
    assert result(customers.segment_filter, "customer_id") == {(1,)}
    assert result(customers.company_churn_rate) == {("acme", 2, 1, 50.0), ("bolt", 2, 1, 50.0)}


def test_features_in_order(result):
    def first(spark, folder):
        return customers.assemble_features(spark, folder).filter("customer_id = 6").selectExpr("array_join(features, ' ') AS features")
    assert result(first) == {("0.0 100.0 0.0 5.0 8.0",)}


def test_arrivals(result):
    assert result(jobs.ingest_new_customers, "customer_id", "first_ingested_at", "deliveries", "valid") == {
        (11, at(1, 5, 10, 30), 2, True), (12, at(1, 12, 0, 30), 1, True), (13, at(1, 11, 12), 1, False), (14, at(1, 12, 0, 0, 1), 1, True)}
    assert result(customers.arrival_lateness) == {  # exactly an hour isn't late
        (date(2026, 1, 5), 1, 0, 1800), (date(2026, 1, 6), 1, 1, 88200), (date(2026, 1, 11), 1, 1, 10800), (date(2026, 1, 12), 2, 0, 3600)}
    assert result(customers.cohort_churn_by_arrival_week) == {(at(1, 5), 3, 3, 2, 2 / 3), (at(1, 12), 1, 1, 0, 0.0)}


def test_scores_and_outcomes(result):
    assert result(backtest.positive_probability, "score_id", "score") == {
        (1, 0.9), (2, 0.8), (3, 0.4), (4, 0.4), (5, None), (6, 0.1), (7, 0.2), (8, 0.6)}
    assert result(jobs.latest_scores, "model_name", "customer_id", "score", "n_scores") == {
        (FOREST, 11, 0.9, 1), (FOREST, 12, 0.4, 2), (FOREST, 13, 0.4, 1), (FOREST, 14, 0.1, 1), (LOGIT, 11, 0.2, 1), (LOGIT, 14, 0.6, 1)}
    assert result(backtest.backtest_set) == {
        (FOREST, 11, 0.9, 1), (FOREST, 12, 0.4, 0), (FOREST, 13, 0.4, 1), (FOREST, 14, 0.1, 0), (LOGIT, 11, 0.2, 1), (LOGIT, 14, 0.6, 0)}
    assert result(backtest.apply_threshold, "model_name", "customer_id", "prediction") == {
        (FOREST, 11, 1.0), (FOREST, 12, 1.0), (FOREST, 13, 1.0), (FOREST, 14, 0.0), (LOGIT, 11, 1.0), (LOGIT, 14, 1.0)}
    assert result(backtest.outcome_flags) == {
        (FOREST, 11, 1, 0, 0, 0), (FOREST, 12, 0, 1, 0, 0), (FOREST, 13, 1, 0, 0, 0), (FOREST, 14, 0, 0, 0, 1),
        (LOGIT, 11, 1, 0, 0, 0), (LOGIT, 14, 0, 1, 0, 0)}
    assert result(backtest.daily_target_lists, "day", "rank", "customer_id") == {(date(2026, 1, 11), 1, 12)}


def test_evaluation(result):
    assert result(backtest.confusion_matrix) == {(FOREST, 2, 1, 0, 1), (LOGIT, 1, 1, 0, 0)}
    assert result(backtest.auc_roc, "model_name", "auc") == {(FOREST, 0.875), (LOGIT, 0.0)}  # a tie counts half
    assert result(backtest.auc_difference) == {(2, 1, 1.0, 0.0, 1.0, None, None, None)}  # too few for an error
    assert result(backtest.auc_hard_label) == {(FOREST, 0.5, 1.0, 0.75), (LOGIT, 0.0, 0.0, 0.0)}
    assert result(backtest.model_auc_by_segment) == {
        (FOREST, 1, 2, 1, 1.0), (FOREST, 0, 2, 1, 1.0), (LOGIT, 1, 1, 1, None), (LOGIT, 0, 1, 0, None)}
    assert result(backtest.positives_in_top_k) == {(m, k, n, p) for m, n, p in ((FOREST, 4, 2), (LOGIT, 2, 1)) for k in (100, 1000, 10000)}


def test_curves(result):
    """A score equal to the threshold isn't above it."""
    roc = {r[1]: r[2:] for r in result(backtest.roc_curve) if r[0] == FOREST}
    assert (roc[0.05], roc[0.1], roc[0.35], roc[0.4]) == ((1.0, 1.0), (0.5, 1.0), (0.5, 1.0), (0.0, 0.5))
    pr = {r[1]: r[2:] for r in result(backtest.pr_curve) if r[0] == FOREST}
    assert (pr[0.05], pr[0.35], pr[0.4]) == ((1.0, 0.5), (1.0, 2 / 3), (0.5, 1.0))
    metrics = {r[2]: r[3] for r in result(backtest.metric_by_threshold) if r[:2] == (FOREST, 0.4)}
    assert metrics == {"sensitivity": 0.5, "specificity": 1.0, "precision": 1.0, "recall": 0.5, "f1": pytest.approx(2 / 3)}


def near(*values):
    """The values as doubles that allow for rounding errors."""
    return tuple(v if v is None else pytest.approx(v) for v in values)


def by_key(rows, size):
    """Rows as a dictionary from their first columns to the others."""
    return {row[:size]: row[size:] for row in rows}


def test_scaling_fitted_on_the_history(result):
    """Age is 40 four times and 0 once, so its variance is 320; that of the
    account manager (three of five) is 0.3; the other features are constant."""
    def scaled(spark, folder):
        return customers.fit_apply_features(spark, folder).selectExpr("customer_id", *(f"features[{i}] AS f{i}" for i in range(5)))
    age = 5**0.5
    assert by_key(result(scaled), 1) == {(11,): near(age, 0, 0.3**-0.5, 0, 0), (12,): near(age, 0, 0.3**-0.5, 0, 0), (14,): near(age, 0, 0, 0, 0)}


def test_anchor_cutoff_holds_for_every_model(result):
    """The forest finds both churners up to 0.35, and only one from 0.4 on."""
    assert by_key(result(backtest.operating_point), 1) == {(FOREST,): near(0.35, 1, 0.5, 2 / 3, 1), (LOGIT,): near(0.35, 0, 1, 0, 0)}
    assert by_key(result(backtest.model_scorecard), 1) == {
        (FOREST,): (0.35, 0.75, 0.67, 1.0, 0.8, 0.88), (LOGIT,): (0.35, 0.0, 0.0, 0.0, 0.0, 0.0)}


def test_random_targeting(result):
    assert by_key(result(backtest.random_baseline), 2) == {
        (model, 10 * d): near(d * churners / 10, 50, 10 * d, 1) for model, churners in ((FOREST, 2), (LOGIT, 1)) for d in range(1, 11)}


def test_gain_side_by_side(result):
    forest = [0, 0, 50, 50, 50, 50, 50, 100, 100, 100]
    lift = [0, 0, 1.67, 1.25, 1, 0.83, 0.71, 1.25, 1.11, 1]
    wanted = {(10 * d + 10,): near(forest[d], 100 * (d == 9), 10 * d + 10, lift[d], int(d == 9), 1) for d in range(10)}
    assert by_key(result(backtest.gain_lift_comparison), 1) == {(0,): (0, 0, 0, None, None, None), **wanted}


def test_monitoring(result):
    filled = {row[:2]: row[2:] for row in result(backtest.calibration_by_decile) if row[2]}
    assert filled == {(FOREST, 30): near(1, 0.9, 1, -0.1), (FOREST, 50): near(1, 0.4, 0, 0.4), (FOREST, 80): near(1, 0.4, 1, -0.6),
                      (FOREST, 100): near(1, 0.1, 0, 0.1), (LOGIT, 50): near(1, 0.6, 0, 0.6), (LOGIT, 100): near(1, 0.2, 1, -0.8)}
    assert by_key(result(backtest.score_drift_by_week), 2) == {
        (FOREST, at(1, 12)): near(4, 0, 0.55, 0.1, 0.9, 0.75), (FOREST, at(1, 19)): near(2, 1, 0.4, 0.4, 0.4, 1),
        (LOGIT, at(1, 12)): near(2, 0, 0.4, 0.2, 0.6, 1)}
    assert result(backtest.model_agreement) == {(at(1, 5), 1, 1, 0, 0, 0.0), (at(1, 12), 1, 0, 1, 0, 0.0)}
    assert result(customers.churn_by_segment_and_week) == {(1, at(1, 5), 2, 2, 1, 0.5), (0, at(1, 5), 1, 1, 1, 1.0), (0, at(1, 12), 1, 1, 0, 0.0)}
