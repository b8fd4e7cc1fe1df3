"""Queries that evaluate the deployed models against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import ANCHOR_MODEL, CONFIGURED_CUTOFF
from retention.operators import cohorts, deciles, evaluation, ranking, scores, sketches
from retention.plans.customers import arrivals
from retention.session import materialize
from retention.sources import read_table


def score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log")


def current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.latest_scores(score_log(spark, tables_dir))


def backtest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.backtest_set(score_log(spark, tables_dir),
                               read_table(spark, tables_dir, "churn_outcomes"))


def positive_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(churn) of every logged score."""
    return scores.positive_probabilities(score_log(spark, tables_dir))


def backtest_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current score joined to current outcome, per model and customer."""
    return backtest_rows(spark, tables_dir)


def apply_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest rows with the predicted class at the configured cutoff."""
    return evaluation.apply_threshold(backtest_rows(spark, tables_dir), CONFIGURED_CUTOFF)


def outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP/FP/FN/TN flags of each backtest row at the configured cutoff."""
    return evaluation.outcome_flags(backtest_rows(spark, tables_dir), CONFIGURED_CUTOFF)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per model at the configured cutoff."""
    return evaluation.confusion_matrix(backtest_rows(spark, tables_dir), CONFIGURED_CUTOFF)


def auc_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area per model, ties counted one half."""
    return evaluation.auc_exact(backtest_rows(spark, tables_dir))


def auc_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the forest ranks churners better than the logistic model."""
    return evaluation.auc_difference(backtest_rows(spark, tables_dir), ANCHOR_MODEL, "logit_v2").withColumnsRenamed(
        {"auc_one": "auc_forest", "auc_other": "auc_logit"})


def auc_hard_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the 0/1 prediction at 0.5 per model."""
    return evaluation.auc_hard_label(backtest_rows(spark, tables_dir), 0.5)


def auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area per model from a curve of at most about a thousand points."""
    return evaluation.auc_binned(backtest_rows(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per model at thresholds 0, 0.05, ..., 0.5."""
    return evaluation.threshold_sweep(backtest_rows(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model at the sweep thresholds and both ends."""
    return evaluation.roc_curve(backtest_rows(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points per model."""
    return evaluation.pr_curve(backtest_rows(spark, tables_dir))


def metric_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep metrics as long series."""
    return evaluation.metric_by_threshold(evaluation.threshold_sweep(backtest_rows(spark, tables_dir)))


def _sweep_and_cutoffs(spark: SparkSession, tables_dir: str):
    sweep = evaluation.threshold_sweep(backtest_rows(spark, tables_dir), keep_totals=True)
    sweep = materialize(sweep)
    return sweep, evaluation.select_cutoff(sweep)


def select_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the threshold just before sensitivity and specificity cross."""
    return _sweep_and_cutoffs(spark, tables_dir)[1]


def operating_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's TPR, FPR, precision and recall at the anchor's cutoff."""
    sweep, cutoffs = _sweep_and_cutoffs(spark, tables_dir)
    return evaluation.operating_point(sweep, cutoffs, ANCHOR_MODEL)


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-place scorecard of every model at the anchor's cutoff."""
    rows = backtest_rows(spark, tables_dir)
    sweep, cutoffs = _sweep_and_cutoffs(spark, tables_dir)
    return evaluation.model_scorecard(sweep, cutoffs, evaluation.auc_exact(rows), ANCHOR_MODEL)


def rank_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every currently scored customer ranked per model, riskiest first."""
    return ranking.rank_by_risk(current_scores(spark, tables_dir).select(
        "model_name", "customer_id", "score"))


def top_fraction_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The riskiest half of scored customers per model, with names."""
    return cohorts.ranked_targets(current_scores(spark, tables_dir), arrivals(spark, tables_dir, ("name",)))


def daily_target_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, the riskiest half of that day's customers."""
    return cohorts.daily_target_lists(current_scores(spark, tables_dir), arrivals(spark, tables_dir, ("name",)),
                                      ANCHOR_MODEL)


def positives_in_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churners among each model's 100, 1,000 and 10,000 riskiest."""
    return deciles.positives_in_top_k(backtest_rows(spark, tables_dir))


def _tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deciles.decile_tallies(backtest_rows(spark, tables_dir))


def decile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churners per risk decile and their running total."""
    return deciles.decile_counts(_tallies(spark, tables_dir))


def decile_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn % per decile and its running sum."""
    return deciles.decile_churn_rate(_tallies(spark, tables_dir)).select(
        "model_name", "decile", "churn_pct", "churn_pct_running_sum")


def random_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected results of random targeting per decile."""
    return deciles.random_baseline(_tallies(spark, tables_dir))


def gain_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain and lift per risk decile of each model."""
    return deciles.gain_lift(_tallies(spark, tables_dir))


def decile_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix capture, precision, recall, F1 and lift per decile."""
    return deciles.decile_precision_recall(_tallies(spark, tables_dir))


def gain_lift_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models and random targeting side by side per decile."""
    return deciles.gain_lift_comparison(deciles.gain_lift(_tallies(spark, tables_dir)))


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate decile boundaries of each model's current scores."""
    return sketches.score_deciles_approx(current_scores(spark, tables_dir))


def model_auc_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area per model and account-manager segment."""
    return cohorts.model_auc_by_segment(backtest_rows(spark, tables_dir), arrivals(spark, tables_dir))


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score against observed churn rate per risk decile of each model."""
    return deciles.calibration_by_decile(backtest_rows(spark, tables_dir))


def score_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly volume and distribution of each model's logged scores."""
    return scores.score_drift_by_week(score_log(spark, tables_dir), CONFIGURED_CUTOFF)


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the two deployed models' contact lists per arrival week."""
    return cohorts.model_agreement(current_scores(spark, tables_dir), arrivals(spark, tables_dir))
