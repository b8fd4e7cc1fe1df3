"""Queries that follow scored customers up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import ANCHOR_MODEL
from retention.operators import followup
from retention.operators.scores import current_outcomes
from retention.plans.backtest import current_scores, daily_target_lists, score_log
from retention.plans.customers import arrivals
from retention.sources import read_table


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_outcomes(read_table(spark, tables_dir, "churn_outcomes"))


def scoring_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers for whom a deployed model has no usable score."""
    return followup.scoring_gaps(arrivals(spark, tables_dir), score_log(spark, tables_dir))


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new customers still there after each number of days."""
    return followup.retention_curve(arrivals(spark, tables_dir), _outcomes(spark, tables_dir))


def uplift_of_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn of contacted against comparable uncontacted listed customers."""
    return followup.uplift_of_contact(daily_target_lists(spark, tables_dir), arrivals(spark, tables_dir),
                                      _outcomes(spark, tables_dir), read_table(spark, tables_dir, "contact_log"))


def purchases_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and money each company's accounts are expected to lose."""
    scores = current_scores(spark, tables_dir).filter(F.col("model_name") == ANCHOR_MODEL)
    return followup.purchases_at_risk(arrivals(spark, tables_dir, ("company",)), scores)


def scores_at_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each deployed model said of a customer when they were contacted."""
    return followup.scores_at_contact(read_table(spark, tables_dir, "contact_log"), score_log(spark, tables_dir))


def contact_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive attempts to reach each customer, and the outcome after them."""
    return followup.contact_campaigns(read_table(spark, tables_dir, "contact_log"), _outcomes(spark, tables_dir))
