"""End-to-end jobs on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retention.plans import jobs

UTC = dt.timezone.utc


def _write_backtest_tables(folder: str, forest_labels, logit_labels) -> None:
    # Made-up score log and outcomes for a handful of customers.
    t0 = dt.datetime(2026, 1, 2, tzinfo=UTC)
    ids = list(range(1, len(forest_labels) + 1))
    log = {"score_id": [], "model_name": [], "customer_id": [], "scored_at": [], "probability": []}
    sid = 0
    for model in ("forest_v3", "logit_v2"):
        for i in ids:
            sid += 1
            p = (i % 10) / 10
            log["score_id"].append(sid)
            log["model_name"].append(model)
            log["customer_id"].append(i)
            log["scored_at"].append(t0)
            log["probability"].append([1 - p, p])
    log_schema = pa.schema([("score_id", pa.int64()), ("model_name", pa.string()),
                            ("customer_id", pa.int64()), ("scored_at", pa.timestamp("us", tz="UTC")),
                            ("probability", pa.list_(pa.float64()))])
    pq.write_table(pa.table(log, schema=log_schema), os.path.join(folder, "score_log.parquet"))
    outcomes = {"customer_id": ids, "churned": list(forest_labels),
                "observed_at": [t0 + dt.timedelta(days=60)] * len(ids), "source": ["billing"] * len(ids)}
    outcome_schema = pa.schema([("customer_id", pa.int64()), ("churned", pa.int32()),
                                ("observed_at", pa.timestamp("us", tz="UTC")), ("source", pa.string())])
    pq.write_table(pa.table(outcomes, schema=outcome_schema), os.path.join(folder, "churn_outcomes.parquet"))


def test_backtest_report_stops_on_a_single_class(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    _write_backtest_tables(folder, [0] * 12, [0] * 12)
    with pytest.raises(jobs.SingleClassError, match="single class"):
        jobs.run_backtest_report(spark, folder, tempfile.mkdtemp(prefix="report-"))


def test_backtest_report_writes_its_tables(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    labels = [1 if i % 10 >= 6 else 0 for i in range(1, 31)]
    _write_backtest_tables(folder, labels, labels)
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "run")
    report = {r.model_name: r for r in jobs.run_backtest_report(spark, folder, out).collect()}
    assert set(report) == {"forest_v3", "logit_v2"}
    assert report["forest_v3"].auc == pytest.approx(1.0)
    for table in ("threshold_sweep", "decile_gain", "report"):
        assert spark.read.parquet(f"{out}/{table}").count() > 0
    with pytest.raises(Exception):
        jobs.run_backtest_report(spark, folder, out)


def test_train_then_score_and_target(spark):
    from retention.plans import modeling
    from tests.conftest import data_dir

    tables = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="train-"), "run")
    scored = modeling.run_train_job(spark, tables, out)
    assert scored.columns == ["customer_id", "label", "score"]
    assert scored.filter("score < 0 or score > 1").count() == 0

    target_dir = os.path.join(tempfile.mkdtemp(prefix="targets-"), "run")
    targets = modeling.run_score_and_target_job(spark, tables, f"{out}/model", target_dir)
    rows = targets.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    predictions = spark.read.orc(f"{target_dir}/predictions")
    assert len(rows) == predictions.count() // 2
    unlisted = predictions.join(targets.select("customer_id"), "customer_id", "left_anti")
    assert unlisted.filter(unlisted.score > rows[-1].score).count() == 0
    names = [r.value for r in spark.read.text(f"{target_dir}/targets").collect()]
    assert len(names) == len(rows)
    with pytest.raises(Exception):
        modeling.run_score_and_target_job(spark, tables, f"{out}/model", target_dir)

    params = os.path.join(tempfile.mkdtemp(prefix="params-"), "model_params.json")
    with open(params, "w") as file:
        file.write('{"threshold": 0.6, "decile": 0.1}')
    fewer = modeling.run_score_and_target_job(spark, tables, f"{out}/model", target_dir, mode="overwrite", params_path=params)
    predictions = spark.read.orc(f"{target_dir}/predictions")
    assert fewer.count() == predictions.count() // 10
    assert predictions.filter("(score > 0.6) <> (prediction = 1)").count() == 0


def test_training_input_report_and_tables(spark):
    from tests.conftest import data_dir

    out = os.path.join(tempfile.mkdtemp(prefix="prepare-"), "run")
    report = jobs.run_prepare_training_input(spark, data_dir("odd"), out).collect()[0]
    clean = spark.read.parquet(f"{out}/clean_training_set")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert report.kept_customers == clean.count()
    assert report.rejected_customers == quarantine.count()
    history = spark.read.parquet(f"{data_dir('odd')}/churn_history.parquet")
    assert report.rows_read == history.count()
    assert report.rows_read - report.exact_repeats == history.distinct().count()
    customers = history.select("customer_id").distinct().count()
    assert report.kept_customers + report.rejected_customers == customers
    assert report.rows_read - report.exact_repeats - report.superseded_rows == customers


def test_score_merges_are_idempotent_and_order_free(spark):
    from retention.operators import scores
    from tests.conftest import data_dir

    log = spark.read.parquet(f"{data_dir('odd')}/score_log.parquet")
    want = sorted(tuple(r) for r in scores.latest_scores(log).collect())
    first, second, third = log.randomSplit([0.3, 0.3, 0.4], seed=11)
    table = os.path.join(tempfile.mkdtemp(prefix="scores-"), "current")
    jobs.merge_score_batch(spark, table, third, 2)
    jobs.merge_score_batch(spark, table, first, 0)
    jobs.merge_score_batch(spark, table, first, 0)
    got = jobs.merge_score_batch(spark, table, second, 1)
    assert sorted(tuple(r) for r in got.select(*scores.LATEST_SCORE_COLUMNS).collect()) == want
