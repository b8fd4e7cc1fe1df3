"""Queries over the labelled history and the new-customer arrivals."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import FEATURES
from retention.operators import cleaning, cohorts, drift, features, profiling, scores, sketches
from retention.session import materialize
from retention.sources import read_table

# Exports delivered on or after this moment are ignored by the as-of set.
AS_OF_CUT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "churn_history")


def clean_history(spark: SparkSession, tables_dir: str, attributes=cleaning.ATTRIBUTES) -> DataFrame:
    """The clean set carrying only ``attributes`` (besides the features), so
    the scan of churn_history reads no other customer columns."""
    return cleaning.clean_training_set(history(spark, tables_dir), attributes)


def arrivals(spark: SparkSession, tables_dir: str, attributes=FEATURES) -> DataFrame:
    """New customers, carrying only ``attributes`` besides the features."""
    return cleaning.ingest_arrivals(read_table(spark, tables_dir, "new_customers"), attributes)


def training_set_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean set as it stood at the cut, for reproducible retraining."""
    return cleaning.clean_training_set(cleaning.history_as_of(history(spark, tables_dir), AS_OF_CUT))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three clean customers with the smallest ids."""
    return profiling.preview_rows(clean_history(spark, tables_dir), 3)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and customer counts before and after cleaning."""
    return cleaning.history_counts(history(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customers per value of churn and of account_manager."""
    return profiling.value_counts(clean_history(spark, tables_dir, FEATURES))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct company values exactly as delivered."""
    return profiling.distinct_values(history(spark, tables_dir), "company")


def base_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clean customers who churned."""
    return profiling.base_rate(clean_history(spark, tables_dir, FEATURES))


def label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account-manager flag against churn label."""
    return profiling.label_crosstab(clean_history(spark, tables_dir, FEATURES))


def segment_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn percentage per account-manager segment."""
    return profiling.segment_churn_rate(clean_history(spark, tables_dir, FEATURES))


def class_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean customers who churned."""
    return profiling.class_filter(clean_history(spark, tables_dir, FEATURES), 1)


def segment_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churners who had an account manager."""
    return profiling.segment_filter(clean_history(spark, tables_dir, FEATURES), 1, 1)


def class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins per class for four features."""
    return profiling.class_histogram(clean_history(spark, tables_dir, FEATURES))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of location and company."""
    return features.index_categories(clean_history(spark, tables_dir, FEATURES + ("location", "company")))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations of features, category codes and the label over
    clean customers with both location and company."""
    variables = list(FEATURES) + ["location_code", "company_code", "churn"]
    rows = materialize(clean_history(spark, tables_dir, FEATURES + ("location", "company"))
                       .filter(F.col("location").isNotNull() & F.col("company").isNotNull())
                       .select(*FEATURES, "location", "company", "churn"))
    codes = materialize(features.index_categories(rows))
    sizes = features.code_table_sizes(codes)
    coded = features.attach_codes(rows, codes, "location", "location_code", sizes.get("location", 0))
    coded = features.attach_codes(coded, codes, "company", "company_code", sizes.get("company", 0))
    return profiling.correlation_long(coded, variables)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five features of each clean customer as an ordered list."""
    return features.assemble_features(clean_history(spark, tables_dir, FEATURES))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features divided by their sample standard deviation, not centred."""
    return features.scale_features(clean_history(spark, tables_dir, FEATURES))


def fit_apply_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers' features scaled with the training statistics."""
    valid = arrivals(spark, tables_dir).filter(F.col("valid"))
    return features.scale_features(clean_history(spark, tables_dir, FEATURES), valid)


def company_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per loosely matched company."""
    return sketches.company_churn_rate(clean_history(spark, tables_dir, FEATURES + ("company",)))


def company_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per loosely matched company."""
    return sketches.company_customers_approx(history(spark, tables_dir))


def feature_percentiles_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each feature per churn class."""
    return sketches.feature_quartiles_by_class(clean_history(spark, tables_dir, FEATURES))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily audit of ingestion lag of new-customer records."""
    return cohorts.arrival_lateness(read_table(spark, tables_dir, "new_customers"))


def cohort_churn_by_arrival_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed churn rate per arrival week."""
    outcomes = scores.current_outcomes(read_table(spark, tables_dir, "churn_outcomes"))
    return cohorts.cohort_churn_by_arrival_week(arrivals(spark, tables_dir), outcomes)


def churn_by_segment_and_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed churn rate per account-manager segment and arrival week."""
    outcomes = scores.current_outcomes(read_table(spark, tables_dir, "churn_outcomes"))
    return cohorts.churn_by_segment_and_week(arrivals(spark, tables_dir), outcomes)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and different values, range and spread of every column of the
    labelled history as delivered."""
    return profiling.column_profile(history(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each week's new customers have moved from the training set."""
    return drift.feature_drift(clean_history(spark, tables_dir, FEATURES), arrivals(spark, tables_dir))
