"""Training, scoring and tuning: laws that hold for any fitted model and
closed-form answers where the model is fully determined."""

from __future__ import annotations

import math
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from retention.operators import cleaning, evaluation, models
from retention.sources import read_table
from tests.conftest import data_dir


def _auc(df, score="score", label="label"):
    rows = df.select(F.lit("m").alias("model_name"), "customer_id", F.col(score).alias("score"),
                     F.col(label).cast("int").alias("label"))
    return evaluation.auc_exact(rows).collect()[0].auc


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_training_set(read_table(spark, data_dir("sf0.01"), "churn_history")).checkpoint()


@pytest.fixture(scope="module")
def forest(clean):
    return models.fit_churn_model(clean, models.forest_classifier())


def test_forest_scores_are_probabilities_with_signal(clean, forest):
    scored = models.score_customers(forest, models.training_frame(clean), keep=("customer_id", "label"))
    stats = scored.agg(F.min("score"), F.max("score"),
                       F.max(F.abs(F.col("probability")[0] + F.col("probability")[1] - 1))).collect()[0]
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] < 1e-9
    assert _auc(scored) >= 0.85


def test_reloaded_model_scores_the_same(spark, clean, forest):
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    models.save_model(forest, path)
    models.save_model(forest, path, overwrite=True)
    again = models.load_model(path)
    rows = models.training_frame(clean)
    a = models.score_customers(forest, rows).select("customer_id", F.col("score").alias("a"))
    b = models.score_customers(again, rows).select("customer_id", F.col("score").alias("b"))
    assert a.join(b, "customer_id").filter(F.col("a") != F.col("b")).count() == 0


def test_score_does_not_depend_on_the_batch(spark, forest):
    arrivals = cleaning.ingest_arrivals(read_table(spark, data_dir("sf0.01"), "new_customers")).filter("valid")
    batch = {r.customer_id: r.score for r in models.score_customers(forest, arrivals).collect()}
    one = arrivals.orderBy("customer_id").limit(1)
    alone = models.score_customers(forest, one).collect()[0]
    assert alone.score == batch[alone.customer_id]


def test_unpenalised_logistic_matches_the_churn_rate(clean):
    model = models.fit_churn_model(clean, models.logistic_classifier())
    scored = models.score_customers(model, models.training_frame(clean), keep=("customer_id", "label"))
    mean_score, rate = scored.agg(F.avg("score"), F.avg("label")).collect()[0]
    assert abs(mean_score - rate) < 1e-4
    assert _auc(scored) >= 0.85


def test_logistic_on_one_binary_feature_gives_group_log_odds(spark):
    # Made-up rows: two groups with churn rates 1/4 and 2/3.
    rows = [(i, 1 if i < 4 else 14, 1 if i in (0, 5, 6) else 0) for i in range(7)]
    df = spark.createDataFrame(rows, "customer_id long, num_sites int, churn int") \
        .withColumn("flag", (F.col("num_sites") > 13).cast("double"))
    model = models.churn_pipeline(models.logistic_classifier(), ("flag",)).fit(
        models.training_frame(df, ("flag",)))
    scored = models.score_customers(model, df.withColumn("label", F.col("churn").cast("double")))
    got = {r.customer_id: r.score for r in scored.collect()}
    assert got[0] == pytest.approx(0.25, abs=1e-4)
    assert got[6] == pytest.approx(2 / 3, abs=1e-4)


def test_importances_sum_to_one(spark, forest):
    rows = models.feature_importances(spark, forest).collect()
    assert [r.feature for r in rows] == ["age", "total_purchase", "account_manager", "years", "num_sites"]
    assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-9)
    assert max(rows, key=lambda r: r.importance).feature == "num_sites"


def test_production_forest_ranks_new_customers(spark):
    from retention.plans import modeling

    scored = modeling.train_forest(spark, data_dir("sf0.01"))
    assert scored.filter("score < 0 or score > 1").count() == 0
    assert _auc(scored) >= 0.82


def test_model_selection_publishes_consistent_results(spark):
    from retention.plans import modeling

    tables = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="selection-"), "run")
    summary = {r.estimator: r for r in modeling.run_model_selection(spark, tables, out).collect()}
    assert set(summary) == {"logistic_regression", "random_forest"}
    raw = spark.read.parquet(f"{out}/cv_results_raw").collect()
    assert len(raw) == 90
    for estimator, row in summary.items():
        best = max(r.mean_auc for r in raw if r.estimator == estimator)
        assert row.cv_auc == best
        assert row.grid_id == min(r.grid_id for r in raw if r.estimator == estimator and r.mean_auc == best)
        assert row.chosen == (estimator == "random_forest")
    cutoffs = {r.cutoff for r in summary.values()}
    assert len(cutoffs) == 1
    cutoff = cutoffs.pop()
    assert cutoff is None or (0 <= cutoff <= 0.5 and round(cutoff * 20, 9) == int(round(cutoff * 20)))
    params = spark.read.json(f"{out}/model_params.json").collect()[0]
    grid = {r.grid_id: r for r in spark.read.parquet(f"{tables}/param_grid.parquet").collect()}
    forest = grid[summary["random_forest"].grid_id]
    assert (params.max_depth, params.num_trees, params.max_bins, params.min_instances_per_node) == (
        forest.max_depth, forest.num_trees, forest.max_bins, forest.min_instances_per_node)
    assert params.decile == 0.5 and params.threshold == cutoff
    for estimator in summary:
        assert models.load_model(f"{out}/{estimator}") is not None
    trained = modeling.run_train_job(spark, tables, os.path.join(out, "retrain"),
                                     params_path=f"{out}/model_params.json")
    assert trained.count() > 0
