"""Results follow the tables' content: not their file layout, not the number
of cores, and not what the same application read before."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retention import session
from retention.operators import models
from retention.operators.profiling import correlation_long
from retention.plans import modeling
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split_tables(spark):
    """The smallest tables, each as a folder of part files."""
    folder = tempfile.mkdtemp(prefix="retention-split-")
    for table in ("churn_history", "new_customers", "churn_outcomes", "score_log"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").coalesce(1).write.option(
            "maxRecordsPerFile", 300).parquet(f"{folder}/{table}.parquet")
    return folder


def test_rewritten_table_is_trained_on_again(spark, split_tables):
    before = modeling.train_job(spark, split_tables).count()
    assert modeling.train_job(spark, split_tables).count() == before
    path = f"{split_tables}/churn_history.parquet"
    half = spark.read.parquet(path).filter("customer_id % 2 = 0").checkpoint()
    expected = half.select("customer_id").distinct().count()
    half.write.mode("overwrite").parquet(path)
    assert 0 < modeling.train_job(spark, split_tables).count() <= expected < before


def test_model_does_not_depend_on_partitions(spark):
    rows = spark.range(600).select(
        F.col("id").alias("customer_id"), *[((F.col("id") * (7 + i)) % (31 + i)).cast("double").alias(f)
                                            for i, f in enumerate(models.FEATURES)],
        (F.col("id") % 31 > 20).cast("int").alias("churn"))
    scores = []
    for layout in (rows.repartition(2), rows.orderBy(F.desc("customer_id")).coalesce(1)):
        model = models.fit_churn_model(layout, models.forest_classifier())
        scored = models.score_customers(model, rows).select("customer_id", "score")
        scores.append({r.customer_id: round(r.score, 9) for r in scored.collect()})
    assert scores[0] == scores[1]


def test_constant_column_has_no_correlation(spark):
    rows = spark.range(1000).select(F.lit(0.1).alias("a"), F.col("id").cast("double").alias("b"))
    found = {(r.feature_a, r.feature_b): r["corr"] for r in correlation_long(rows, ["a", "b"]).collect()}
    assert found == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


class _Context:
    """A made-up Spark context without a checkpoint folder."""

    def __init__(self, master: str) -> None:
        self.master = master

    def getCheckpointDir(self) -> None:
        return None

    def getConf(self) -> dict:
        return {}


def test_cluster_needs_a_shared_checkpoint_folder():
    cluster = type("Session", (), {"sparkContext": _Context("yarn")})()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(cluster)


def test_scoring_refuses_existing_outputs_before_it_starts(spark):
    folder = tempfile.mkdtemp(prefix="retention-outputs-")
    os.mkdir(f"{folder}/targets")
    with pytest.raises(FileExistsError, match="targets"):
        modeling.run_score_and_target_job(spark, data_dir("sf0.001"), "no model", folder)
    assert os.listdir(folder) == ["targets"]
