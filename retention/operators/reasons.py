"""Why a customer is at risk: the share of each feature in the score."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention import FEATURES


def churn_reasons(model: PipelineModel, customers: DataFrame, features=FEATURES) -> DataFrame:
    """Each customer's features by how much they raise the churn risk above
    that of an average customer.

    ``model`` is a fitted pipeline of assembler, scaler and logistic
    regression.  A feature's contribution is its part of the log-odds, less
    that part at the training mean; a feature that was constant in training
    has none.  Contributions add up to the log-odds less ``average_log_odds``.
    Only the model's own statistics are used, so a customer's rows are the same
    in any batch.  Returns (customer_id, feature, value, contribution, rank).
    """
    _, scaler, regression = model.stages
    parts = []
    for name, weight, mean, spread in zip(features, regression.coefficients, scaler.mean, scaler.std):
        value = F.col(name).cast("double")
        contribution = (value - F.lit(float(mean))) * F.lit(float(weight)) / F.lit(float(spread)) if spread else F.lit(0.0)
        parts.append(F.struct((-contribution).alias("order"), F.lit(name).alias("feature"), value.alias("value"),
                              contribution.alias("contribution")))
    ranked = customers.select("customer_id", F.posexplode(F.sort_array(F.array(*parts))).alias("place", "part"))
    return ranked.select("customer_id", "part.feature", "part.value", "part.contribution", (F.col("place") + 1).alias("rank"))


def average_log_odds(model: PipelineModel) -> float:
    """The model's log-odds of churn at the training means."""
    _, scaler, regression = model.stages
    scaled = [weight * mean / spread for weight, mean, spread in zip(regression.coefficients, scaler.mean, scaler.std) if spread]
    return float(regression.intercept + sum(scaled))
