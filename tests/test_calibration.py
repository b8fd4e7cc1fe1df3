"""Calibrated scores against worked values and a plain isotonic regression."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from retention.operators.calibration import calibrate_scores, fit_curves, load_curves, save_curves
from retention.plans import jobs
from retention.plans.backtest import backtest_rows
from tests.conftest import data_dir

BACKTEST = "model_name string, score double, label int"


def plain_curve(rows: list[tuple[float, int]]) -> dict[float, float]:
    """At each score: the largest over all starts of the smallest mean label
    of any range from there to beyond the score."""
    scores = sorted({score for score, _ in rows})
    mean = lambda low, high: (lambda x: sum(x) / len(x))([label for score, label in rows if low <= score <= high])
    return {at: max(min(mean(low, high) for high in scores if high >= at) for low in scores if low <= at) for at in scores}


def values(spark, curves, model: str, scores: list) -> list:
    rows = spark.createDataFrame([(model, i, score) for i, score in enumerate(scores)], "model_name string, id int, score double")
    return [r.calibrated for r in sorted(calibrate_scores(rows, curves).collect(), key=lambda r: r.id)]


def test_worked_example_and_saved_curves(spark):
    rows = [("a/b", 0.1, 0), ("a/b", 0.2, 1), ("a/b", 0.3, 0), ("a/b", 0.4, 1), ("flat", 0.5, 1), ("flat", 0.5, 0)]
    curves = fit_curves(spark.createDataFrame(rows, BACKTEST))
    folder = tempfile.mkdtemp(prefix="curves-")
    save_curves(curves, folder)
    for found in (curves, load_curves(spark, folder, ["a/b", "flat", "new"])):
        assert set(found) == {"a/b", "flat"}
        wanted = [0, 0, 0.25, 0.5, 0.5, 0.75, 1, 1]
        assert values(spark, found, "a/b", [0.0, 0.1, 0.15, 0.2, 0.3, 0.35, 0.4, 0.9]) == pytest.approx(wanted)
        assert values(spark, found, "flat", [0.1, 0.5, 0.9]) == [0.5, 0.5, 0.5]
        assert values(spark, found, "new", [0.1]) == [None]
        assert values(spark, found, "flat", [None, float("nan")]) == [None, None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_curve_is_the_closest_that_never_falls(spark, partitions):
    draw = random.Random(partitions)
    rows = [(s := draw.randint(0, 25) / 25, int(draw.random() < s * s)) for _ in range(120)]
    curves = fit_curves(spark.createDataFrame([("m", *row) for row in rows], BACKTEST).repartition(partitions))
    wanted = plain_curve(rows)
    assert values(spark, curves, "m", list(wanted)) == pytest.approx(list(wanted.values()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_keeps_its_promises(spark, scale):
    tables, out = data_dir(scale), tempfile.mkdtemp(prefix="calibration-")
    found = jobs.run_calibrate_scores(spark, tables, f"{out}/first")
    rows = found.orderBy("model_name", "score").collect()
    assert len(rows) == jobs.latest_scores(spark, tables).count()
    for before, after in zip(rows, rows[1:]):
        assert 0 <= after.calibrated <= 1
        assert before.model_name != after.model_name or before.calibrated <= after.calibrated + 1e-12
    tested = backtest_rows(spark, tables).join(found.drop("score"), ["model_name", "customer_id"])
    for row in tested.groupBy("model_name").agg(F.avg("label").alias("churned"), F.avg("calibrated").alias("expected")).collect():
        assert row.expected == pytest.approx(row.churned)
    later = jobs.run_calibrate_scores(spark, tables, f"{out}/second", curves_dir=f"{out}/first/curves")
    assert sorted(later.collect()) == sorted(found.collect())
