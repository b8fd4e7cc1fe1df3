"""Score-log and outcome reductions: current scores, current outcomes and the
backtest set that joins them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.columns import churn_probability, safe_ratio, utc_week_start

LATEST_SCORE_COLUMNS = ("model_name", "customer_id", "score", "scored_at", "n_scores")


def positive_probabilities(score_log: DataFrame) -> DataFrame:
    """Every logged score with P(churn) pulled out of the probability pair."""
    return score_log.select("score_id", "model_name", "customer_id", "scored_at",
                            churn_probability("probability").alias("score"))


def score_partials(score_log: DataFrame) -> DataFrame:
    """Per (model_name, customer_id): the latest successful score and the
    number of successful writes, over whatever rows are given.

    The struct maximum (scored_at, score) picks the latest time and, among
    rows at that time, the largest score.  Because the reduction is a
    maximum plus a count, partial results of any split of the log combine
    with :func:`combine_score_partials` into the same table.
    """
    scored = score_log.filter(F.col("probability").isNotNull()).select(
        "model_name", "customer_id", "scored_at",
        churn_probability("probability").alias("score"))
    return (scored.groupBy("model_name", "customer_id")
            .agg(F.max(F.struct("scored_at", "score")).alias("best"),
                 F.count(F.lit(1)).alias("n_scores"))
            .select("model_name", "customer_id", F.col("best.score").alias("score"),
                    F.col("best.scored_at").alias("scored_at"), "n_scores"))


def combine_score_partials(partials: DataFrame) -> DataFrame:
    """Merge partial current-score rows (from separate batches) per key."""
    return (partials.groupBy("model_name", "customer_id")
            .agg(F.max(F.struct("scored_at", "score")).alias("best"),
                 F.sum("n_scores").cast("long").alias("n_scores"))
            .select("model_name", "customer_id", F.col("best.score").alias("score"),
                    F.col("best.scored_at").alias("scored_at"), "n_scores"))


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Current score per model and customer: the latest successful score
    wins; pairs whose every write failed are absent."""
    return score_partials(score_log)


def current_outcomes(outcomes: DataFrame) -> DataFrame:
    """Current observed outcome per customer.

    Rows with unknown churned are ignored; among the rows at the latest
    observed_at, a customer whose rows disagree has no current outcome.
    """
    known = outcomes.filter(F.col("churned").isNotNull())
    per_customer = known.groupBy("customer_id").agg(
        F.max(F.struct("observed_at", "churned")).alias("hi"),
        F.max(F.struct("observed_at", (-F.col("churned")).alias("neg"))).alias("lo"))
    return (per_customer
            .filter(F.col("hi.churned") == -F.col("lo.neg"))
            .select("customer_id", F.col("hi.churned").alias("label"),
                    F.col("hi.observed_at").alias("observed_at")))


def backtest_set(score_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each model's current score of a customer with the customer's current
    outcome: one row per (model_name, customer_id) having both."""
    scores = latest_scores(score_log).select("model_name", "customer_id", "score")
    labels = current_outcomes(outcomes).select("customer_id", "label")
    return scores.join(labels, "customer_id").select("model_name", "customer_id", "score", "label")


def score_drift_by_week(score_log: DataFrame, cutoff: float) -> DataFrame:
    """Per model and UTC week of scoring (Monday start): scores written,
    failed writes (no probability), and the mean, minimum and maximum
    P(churn) and share above ``cutoff`` of the successful ones, to spot a
    model whose scores shift between runs."""
    score = churn_probability("probability")
    rows = score_log.select("model_name", utc_week_start("scored_at").alias("week_start"),
                            score.alias("score"))
    return (rows.groupBy("model_name", "week_start")
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.count_if(F.col("score").isNull()).alias("failed"),
                 F.avg("score").alias("mean_score"),
                 F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"),
                 F.count_if(F.col("score") > F.lit(cutoff)).alias("__above"),
                 F.count("score").alias("__scored"))
            .withColumn("share_above_cutoff", safe_ratio(F.col("__above"), F.col("__scored")))
            .drop("__above", "__scored"))
