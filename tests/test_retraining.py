"""Reasons behind a score, and retraining with later outcomes."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from retention import FEATURES
from retention.operators import models
from retention.operators.reasons import average_log_odds, churn_reasons
from retention.plans import modeling
from retention.plans.customers import arrivals, clean_history
from retention.session import materialize
from retention.sources import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def logistic(spark):
    return models.fit_churn_model(materialize(clean_history(spark, data_dir("sf0.01"))), models.logistic_classifier())


def test_reasons_add_up_to_the_score(spark, logistic):
    valid = arrivals(spark, data_dir("sf0.01")).filter("valid").cache()
    rows = churn_reasons(logistic, valid)
    scores = {r.customer_id: r.score for r in models.score_customers(logistic, valid).collect()}
    by_customer: dict[int, list] = {}
    for r in rows.orderBy("customer_id", "rank").collect():
        by_customer.setdefault(r.customer_id, []).append(r)
    assert set(by_customer) == set(scores)
    base = average_log_odds(logistic)
    for customer, found in by_customer.items():
        assert [r.rank for r in found] == [1, 2, 3, 4, 5] and {r.feature for r in found} == set(FEATURES)
        assert [(-r.contribution, r.feature) for r in found] == sorted((-r.contribution, r.feature) for r in found)
        odds = math.log(scores[customer] / (1 - scores[customer]))
        assert base + sum(r.contribution for r in found) == pytest.approx(odds, abs=1e-6)
    one = min(by_customer)
    assert churn_reasons(logistic, valid.filter(F.col("customer_id") == one)).orderBy("rank").collect() == by_customer[one]


def test_constant_feature_gives_no_reason(spark):
    rows = spark.range(400).select(F.col("id").alias("customer_id"), *[F.lit(3.0).alias(f) for f in FEATURES[:4]],
                                   (F.col("id") % 10).alias(FEATURES[4]), (F.col("id") % 10 + F.col("id") % 7 > 9).cast("int").alias("churn"))
    model = models.fit_churn_model(materialize(rows), models.logistic_classifier())
    found = churn_reasons(model, rows.filter("customer_id = 9")).collect()
    assert [(r.feature, r.contribution) for r in found] == [
        (FEATURES[4], found[0].contribution), *((f, 0.0) for f in sorted(FEATURES[:4]))]
    assert found[0].contribution > 0


def test_training_partitions_follow_the_rows():
    assert [models.training_partitions(n) for n in (0, 1000, 16_000_000, 16_000_001, 10**9)] == [16, 16, 16, 17, 1000]


def test_training_deals_its_rows_out_once(spark):
    """Training reads the rows once to count them and once to deal them out."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(200).selectExpr("id AS customer_id", *[f"double(id % {i + 5}) AS {name}" for i, name in enumerate(FEATURES)], "int(id % 2) AS churn")
    models.fit_churn_model(rows.mapInArrow(counted, rows.schema), models.forest_classifier(num_trees=2, max_depth=2))
    assert read.value == 400


def test_later_outcomes_never_reach_the_models(spark):
    """All outcomes from the cut on are turned round: only labels may change."""
    tables, cut = data_dir("sf0.01"), datetime(2026, 5, 1, tzinfo=timezone.utc)
    turned = tempfile.mkdtemp(prefix="turned-")
    for name in ("churn_history", "new_customers"):
        read_table(spark, tables, name).write.parquet(f"{turned}/{name}.parquet")
    later = F.col("observed_at") >= F.lit("2026-05-01T00:00:00Z").cast("timestamp")
    outcomes = read_table(spark, tables, "churn_outcomes")
    outcomes.withColumn("churned", F.when(later, 1 - F.col("churned")).otherwise(F.col("churned"))).write.parquet(f"{turned}/churn_outcomes.parquet")
    old = f"{modeling.trained_model_dir(spark, tables)}/model"
    runs = [{r.customer_id: r for r in modeling.run_retrain_with_outcomes(spark, folder, old, f"{turned}/out{i}", cut).collect()}
            for i, folder in enumerate((tables, turned))]
    assert runs[0].keys() == runs[1].keys() and runs[0]
    for customer, row in runs[0].items():
        other = runs[1][customer]
        assert row.label == 1 - other.label
        assert (row.old_score, row.new_score) == pytest.approx((other.old_score, other.new_score))
    report = {r.model_name: r for r in spark.read.parquet(f"{turned}/out0/report").collect()}
    best = max(report.values(), key=lambda r: (r.auc, r.model_name == "old"))
    assert best.kept and sum(r.kept for r in report.values()) == 1
    listed = modeling.run_score_and_target_job(spark, tables, f"{turned}/out0/model", f"{turned}/scored",
                                               params_path=f"{turned}/out0/model_params.json")
    score = getattr(runs[0][next(iter(runs[0]))], f"{best.model_name}_score")
    predictions = spark.read.orc(f"{turned}/scored/predictions").filter(F.col("customer_id") == next(iter(runs[0])))
    assert predictions.first().score == pytest.approx(score) and listed.count() > 0
