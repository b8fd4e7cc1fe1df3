"""Physical plans: pruned scans, pushed filters, no Python in the JVM-only
paths, and no unpartitioned window over customer-level rows."""

from __future__ import annotations

from retention.operators import ranking
from retention.plans import backtest, customers
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(customers.distinct_values(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<company:string>" in plan


def test_null_probabilities_are_filtered_in_the_scan(spark):
    plan = _plan(backtest.current_scores(spark, data_dir("sf0.01")))
    assert "IsNotNull(probability)" in plan
    assert "score_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_evaluation_runs_without_python_workers(spark):
    tables = data_dir("sf0.01")
    for df in (backtest.threshold_sweep(spark, tables), backtest.backtest_set(spark, tables),
               backtest.confusion_matrix(spark, tables)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_large_groups_are_ranked_without_a_window(spark):
    scores = backtest.current_scores(spark, data_dir("sf0.01")).select("model_name", "customer_id", "score")
    ranked = ranking.rank_by_risk(scores, window_limit=100)
    plan = _plan(ranked)
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_as_of_cut_is_pushed_into_the_scan(spark):
    plan = _plan(customers.training_set_as_of(spark, data_dir("sf0.01")))
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
    assert any("LessThan(extracted_at" in line for line in pushed)


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    plan = _plan(customers.company_churn_rate(spark, data_dir("sf0.01")))
    lines = plan.split("\n")
    shuffled = [i for i, line in enumerate(lines) if "hashpartitioning(company#" in line]
    assert shuffled and all("partial_count" in lines[i + 1] for i in shuffled)


def test_profiles_read_no_unused_customer_columns(spark):
    plan = _plan(customers.class_filter(spark, data_dir("sf0.01")))
    schema = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "location" not in schema and "name" not in schema and "company" not in schema


def test_cohorts_read_no_unused_customer_columns(spark):
    tables = data_dir("sf0.01")
    for df in (customers.cohort_churn_by_arrival_week(spark, tables), customers.fit_apply_features(spark, tables),
               customers.row_count(spark, tables)):
        for schema in (line for line in _plan(df).split("\n") if "ReadSchema" in line):
            assert not any(f"{column}:" in schema for column in ("name", "location", "company"))
