"""Approximate answers from mergeable sketches: quantiles per group and
distinct customers per loosely matched company.

Both reduce on the map side, so a hot group (one company may hold a tenth
of all rows or more) never travels to one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention import FEATURES
from retention.functions.columns import percent
from retention.functions.text import loose_key_udf

QUANTILE_ACCURACY = 10_000


def quantiles_by_group(df: DataFrame, group_cols, value_col: str, probs,
                       prob_col: str = "q", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, rank error at most
    1/accuracy) of ``value_col`` per group, one row per probability; each
    value is one of the group's values."""
    probs = list(probs)
    agg = F.percentile_approx(F.col(value_col).cast("double"), probs, accuracy).alias("__vals")
    return (df.groupBy(*group_cols).agg(agg)
            .select(*group_cols, F.inline(F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias(prob_col), F.col("__vals").alias("value")))))


def score_deciles_approx(scores: DataFrame) -> DataFrame:
    """Approximate decile boundaries q = 0.1 .. 0.9 of each model's scores."""
    probs = [i / 10 for i in range(1, 10)]
    return quantiles_by_group(scores, ["model_name"], "score", probs, prob_col="q")


def feature_quartiles_by_class(clean: DataFrame, features=FEATURES) -> DataFrame:
    """Approximate quartiles of each feature per churn class."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                      for f in features])
    long = clean.select("churn", F.inline(pairs))
    return quantiles_by_group(long, ["feature", "churn"], "x", [0.25, 0.5, 0.75], prob_col="p")


def _keyed_companies(per_company: DataFrame) -> DataFrame:
    """Attach the loose company key to a table with one row per raw company
    value; the Python normaliser runs once per distinct raw value."""
    return per_company.withColumn("company_key", loose_key_udf(F.col("company")))


def company_churn_rate(clean: DataFrame) -> DataFrame:
    """Customers, churners and churn % per loosely matched company."""
    per_company = (clean.filter(F.col("company").isNotNull()).groupBy("company")
                   .agg(F.count(F.lit(1)).alias("customers"),
                        F.count_if(F.col("churn") == 1).alias("churners")))
    return (_keyed_companies(per_company).groupBy("company_key")
            .agg(F.sum("customers").cast("long").alias("customers"),
                 F.sum("churners").cast("long").alias("churners"))
            .withColumn("churn_pct", percent(F.col("churners"), F.col("customers"))))


def company_customers_approx(history: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct customers per loosely matched company.

    A HyperLogLog sketch is built per raw company value (partial on the map
    side), the raw values are keyed, and the sketches of one key are
    unioned; the key set is exact, the counts are estimates.
    """
    per_company = (history.filter(F.col("company").isNotNull()).groupBy("company")
                   .agg(F.hll_sketch_agg(F.col("customer_id"), lg_config_k).alias("sketch")))
    return (_keyed_companies(per_company).groupBy("company_key")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("company_key", F.hll_sketch_estimate("sketch").cast("long").alias("customers")))
