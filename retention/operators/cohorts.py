"""Arrival cohorts, ingestion lateness and per-segment model quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention import TARGET_FRACTION
from retention.functions.columns import (
    floor_fraction_of,
    safe_ratio,
    utc_date,
    utc_week_start,
    whole_seconds_between,
)
from retention.operators.deciles import top_fraction
from retention.operators.evaluation import auc_exact
from retention.operators.ranking import rank_by_risk

LATE_AFTER_SECONDS = 3600


def _weekly_churn(arrivals: DataFrame, outcomes: DataFrame, segments: list[str]) -> DataFrame:
    """Arrivals, customers with a current outcome, churners and churn rate
    among those with an outcome, per segment values and arrival week."""
    weeks = arrivals.select("customer_id", *segments, utc_week_start("arrived_at").alias("week_start"))
    joined = weeks.join(outcomes.select("customer_id", "label"), "customer_id", "left")
    return (joined.groupBy(*segments, "week_start")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count("label").alias("with_outcome"),
                 F.count_if(F.col("label") == 1).alias("churners"))
            .withColumn("churn_rate", safe_ratio(F.col("churners"), F.col("with_outcome"))))


def cohort_churn_by_arrival_week(arrivals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Arrivals, customers with a current outcome, churners and churn rate
    per arrival week (Monday 00:00 UTC).  Outcomes of unknown customers are
    ignored (left join from the arrivals)."""
    return _weekly_churn(arrivals, outcomes, [])


def churn_by_segment_and_week(arrivals: DataFrame, outcomes: DataFrame,
                              segment: str = "account_manager") -> DataFrame:
    """The same per segment value and arrival week; a NULL segment value is
    its own group."""
    return _weekly_churn(arrivals, outcomes, [segment])


def arrival_lateness(new_customers: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC ingestion day: records, records ingested more than
    ``late_after`` seconds after arrival, and the largest lag in whole
    seconds (every delivery counts, repeats included)."""
    lag = whole_seconds_between("ingested_at", "arrived_at")
    return (new_customers.select(utc_date("ingested_at").alias("day"), lag.alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag") > late_after).alias("late_records"),
                 F.max("lag").alias("max_lag_seconds")))


def model_auc_by_segment(backtest: DataFrame, arrivals: DataFrame,
                         segment: str = "account_manager") -> DataFrame:
    """Exact ROC area per model within each segment of the customers;
    backtest rows without a matching arrival are left out and a NULL
    segment is its own group."""
    seg = arrivals.select("customer_id", segment)
    rows = backtest.join(seg, "customer_id")
    return auc_exact(rows, ["model_name", segment]).select("model_name", segment, "n", "churners", "auc")


def ranked_targets(scores: DataFrame, arrivals: DataFrame, fraction=TARGET_FRACTION) -> DataFrame:
    """Per model, the riskiest ``fraction`` of scored customers with names
    as delivered (NULL when the customer never arrived)."""
    ranked = top_fraction(rank_by_risk(scores.select("model_name", "customer_id", "score"),
                                       size_col="n"), fraction)
    names = arrivals.select("customer_id", "name")
    return (ranked.join(names, "customer_id", "left")
            .select("model_name", "rank", "customer_id", "name", "score"))


def daily_target_lists(scores: DataFrame, arrivals: DataFrame, model: str = "forest_v3",
                       fraction=TARGET_FRACTION) -> DataFrame:
    """For each UTC arrival day, the riskiest ``fraction`` of that day's
    customers scored by ``model``, ranked by score then id."""
    model_scores = scores.filter(F.col("model_name") == model).select("customer_id", "score")
    days = arrivals.select("customer_id", "name", utc_date("arrived_at").alias("day"))
    joined = days.join(model_scores, "customer_id")
    ranked = top_fraction(rank_by_risk(joined, group_cols=["day"], size_col="n"), fraction)
    return ranked.select("day", "rank", "customer_id", "name", "score")


def model_agreement(scores: DataFrame, arrivals: DataFrame, models=("forest_v3", "logit_v2"),
                    fraction=TARGET_FRACTION) -> DataFrame:
    """Per arrival week (Monday 00:00 UTC), how far two models' contact
    lists overlap among customers scored by both: the customers each model
    puts in its riskiest ``fraction`` (ranked over all its current scores),
    those both do, and their Jaccard agreement."""
    a, b = models
    picked = scores.filter(F.col("model_name").isin(a, b)).select("model_name", "customer_id", "score")
    ranked = rank_by_risk(picked, size_col="n")
    top = F.col("rank") <= floor_fraction_of("n", fraction)
    per_customer = ranked.groupBy("customer_id").agg(
        F.count_if(F.col("model_name") == a).alias("__a"),
        F.count_if(F.col("model_name") == b).alias("__b"),
        F.count_if((F.col("model_name") == a) & top).alias("__ta"),
        F.count_if((F.col("model_name") == b) & top).alias("__tb"))
    both = per_customer.filter((F.col("__a") > 0) & (F.col("__b") > 0))
    weeks = arrivals.select("customer_id", utc_week_start("arrived_at").alias("week_start"))
    joined = weeks.join(both, "customer_id")
    counts = joined.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("__ta") > 0).alias(f"targeted_{a}"),
        F.count_if(F.col("__tb") > 0).alias(f"targeted_{b}"),
        F.count_if((F.col("__ta") > 0) & (F.col("__tb") > 0)).alias("targeted_both"))
    union = F.col(f"targeted_{a}") + F.col(f"targeted_{b}") - F.col("targeted_both")
    return counts.withColumn("agreement", safe_ratio(F.col("targeted_both"), union))
