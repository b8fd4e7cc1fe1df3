"""Calibration of churn scores: a score of 0.3 should mean that about 30% of
such customers leave."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.session import exists

Curves = dict[str, IsotonicRegressionModel]


def fit_curves(backtest: DataFrame) -> Curves:
    """For each model, the never-falling curve over its scores that is closest
    to the observed labels, by least squares.

    Rows of equal score are counted first.  MLlib then merges neighbouring
    scores within ranges, so only the curve's steps reach the driver.
    """
    known = backtest.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    points = known.groupBy("model_name", "score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))
    regression = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="rows")
    names = [r.model_name for r in known.select("model_name").distinct().collect()]
    return {name: regression.fit(points.filter(F.col("model_name") == name)) for name in sorted(names)}


def _folder(path: str, name: str) -> str:
    return f"{path}/model={quote(name, safe='')}"


def save_curves(curves: Curves, path: str, overwrite: bool = False) -> None:
    """Write each model's curve to a folder of its own."""
    for name, curve in curves.items():
        writer = curve.write()
        (writer.overwrite() if overwrite else writer).save(_folder(path, name))


def load_curves(spark: SparkSession, path: str, names: list[str]) -> Curves:
    """The saved curves of those models that have one."""
    return {name: IsotonicRegressionModel.load(_folder(path, name)) for name in names if exists(spark, _folder(path, name))}


def calibrate_scores(scores: DataFrame, curves: Curves) -> DataFrame:
    """Add ``calibrated``, the score read off its model's curve.

    Between two scores of the curve it lies on the straight line between their
    values; beyond both ends it stays at the last value.  It is null for a
    missing score and for models without a curve.  All curves are applied in
    one pass, as there are few models.
    """
    usable = F.col("score").isNotNull() & ~F.isnan("score")
    found = scores.withColumn("__score", F.when(usable, F.col("score")).otherwise(0.0))
    calibrated = F.lit(None).cast("double")
    for i, (name, curve) in enumerate(curves.items()):
        curve = curve.copy().setFeaturesCol("__score").setPredictionCol(f"__curve{i}")
        found = curve.transform(found)
        calibrated = F.when(F.col("model_name") == name, F.col(f"__curve{i}")).otherwise(calibrated)
    return found.select(*scores.columns, F.when(usable, calibrated).alias("calibrated"))
