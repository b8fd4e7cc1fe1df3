"""End-to-end jobs: each reads the tables, writes its outputs as tables in
an output folder, and returns its headline result read back from storage
(so the returned DataFrame does not recompute the job)."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import ANCHOR_MODEL
from retention.functions.columns import percent
from retention.operators import calibration, cleaning, deciles, evaluation, scores, versions
from retention.plans.backtest import backtest_rows
from retention.session import materialize, new_work_dir
from retention.sources import read_table
from retention.streaming.batches import write_batch
from retention.streaming.jobs import current_score_table

log = logging.getLogger(__name__)

REPORT_COLUMNS = ("model_name", "n", "churners", "auc", "cutoff", "accuracy", "precision",
                  "recall", "f1", "gain_10", "gain_50")


class SingleClassError(ValueError):
    """A model's backtest holds only churners or only non-churners."""


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def run_prepare_training_input(spark: SparkSession, tables_dir: str, output_dir: str,
                               mode: str = "error") -> DataFrame:
    """Validate and deduplicate the labelled history.

    Reads churn_history with its declared schema (no type inference), and
    writes ``clean_training_set`` (one usable row per customer),
    ``quarantine`` (customers whose latest export is unusable, with the
    reason) and ``input_report`` (rows read, exact repeats, superseded rows,
    kept and rejected customers), all from one per-customer aggregation.
    Returns the report.
    """
    history = read_table(spark, tables_dir, "churn_history")
    assessed = cleaning.assessed_customers(history).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept, rejected, report = cleaning.split_training_input(assessed)
        write_table(kept, f"{output_dir}/clean_training_set", mode)
        write_table(rejected, f"{output_dir}/quarantine", mode)
        result = write_table(report, f"{output_dir}/input_report", mode)
    finally:
        assessed.unpersist()
    log.info("training input: %s", result.collect()[0].asDict())
    return result


def run_ingest_new_customers(spark: SparkSession, tables_dir: str, output_dir: str,
                             mode: str = "error") -> DataFrame:
    """Collapse repeated and redelivered new-customer records into one row
    per customer (with its validity flag) and write them as ``arrivals``."""
    arrivals = cleaning.ingest_arrivals(read_table(spark, tables_dir, "new_customers"))
    return write_table(arrivals, f"{output_dir}/arrivals", mode)


def merge_score_batch(spark: SparkSession, table_path: str, score_rows: DataFrame,
                      batch_id: int) -> DataFrame:
    """Merge a batch of score-log rows into the current-score table at
    ``table_path`` and return the table.

    The batch is stored as its own partial (latest successful score and
    count per key) under ``batch_id``; the table combines all partials by
    maximum (scored_at, score) and sum of counts.  Merging batches in any
    order gives the same table, an older score never replaces a newer one,
    and merging the same batch id again changes nothing.
    """
    write_batch(scores.score_partials(score_rows), table_path, batch_id)
    return current_score_table(spark, table_path)


def run_backtest_report(spark: SparkSession, tables_dir: str, output_dir: str,
                        anchor: str = ANCHOR_MODEL, mode: str = "error") -> DataFrame:
    """Backtest the deployed models against observed outcomes.

    Writes ``threshold_sweep``, ``decile_gain`` and ``report`` under
    ``output_dir`` and returns the report: per model N, P, exact AUC, the
    anchor model's cutoff (applied to every model), accuracy, precision,
    recall and F1 there, and unrounded gain of the top decile and top half.
    Stops with :class:`SingleClassError` before writing anything when a
    model's backtest has a single class.
    """
    rows = materialize(backtest_rows(spark, tables_dir))
    classes = rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("p"))
    single = [r.model_name for r in classes.filter((F.col("p") == 0) | (F.col("p") == F.col("n")))
              .select("model_name").collect()]
    if single:
        raise SingleClassError(
            "backtest of model(s) %s has a single class; AUC and the cutoff are undefined"
            % ", ".join(sorted(single)))

    sweep = write_table(evaluation.threshold_sweep(rows, keep_totals=True),
                        f"{output_dir}/threshold_sweep", mode)
    tallies = deciles.decile_tallies(rows, stored=True)
    gains = write_table(deciles.gain_lift(tallies), f"{output_dir}/decile_gain", mode)
    cutoffs = evaluation.select_cutoff(sweep)
    at_cut = evaluation.anchor_cutoff_rows(sweep, cutoffs, anchor)
    aucs = evaluation.auc_exact(rows)
    capture = tallies.filter(F.col("d").isin(1, 5)).groupBy("model_name").agg(
        F.max(F.when(F.col("d") == 1, percent(F.col("cum_churners"), F.col("p")))).alias("gain_10"),
        F.max(F.when(F.col("d") == 5, percent(F.col("cum_churners"), F.col("p")))).alias("gain_50"))
    report = (aucs.join(at_cut.select("model_name", F.col("threshold").alias("cutoff"), "accuracy",
                                      "precision", "recall", "f1"), "model_name", "left")
              .join(capture, "model_name", "left")
              .select(*REPORT_COLUMNS))
    result = write_table(report, f"{output_dir}/report", mode)
    log.info("backtest report written to %s (%d decile rows)", output_dir, gains.count())
    return result


def backtest_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest report of the deployed models, written to a fresh folder."""
    return run_backtest_report(spark, tables_dir, new_work_dir(spark, "backtest-report"))


def clean_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training input and return its clean part: one row per
    customer from its latest export, kept only when usable."""
    out = new_work_dir(spark, "training-input")
    run_prepare_training_input(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/clean_training_set")


def validate_training_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training input and return its quarantine: customers whose
    latest export is unusable, with the reason."""
    out = new_work_dir(spark, "training-input")
    run_prepare_training_input(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/quarantine")


def ingest_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one record per new customer from its first delivery, with validity."""
    return run_ingest_new_customers(spark, tables_dir, new_work_dir(spark, "arrivals"))


def latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the score log into a current-score table and return the table."""
    table = f"{new_work_dir(spark, 'scores')}/current"
    return merge_score_batch(spark, table, read_table(spark, tables_dir, "score_log"), 0)


def run_customer_versions(spark: SparkSession, tables_dir: str, output_dir: str, mode: str = "error") -> DataFrame:
    """Write the labelled history as ``customer_versions``, to look up any
    customer as known at any time (see :func:`versions.versions_as_of`)."""
    found = versions.customer_versions(read_table(spark, tables_dir, "churn_history"))
    return write_table(found, f"{output_dir}/customer_versions", mode)


def customer_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each customer with validity periods, written to a fresh folder."""
    return run_customer_versions(spark, tables_dir, new_work_dir(spark, "versions"))


def run_calibrate_scores(spark: SparkSession, tables_dir: str, output_dir: str, curves_dir: str | None = None,
                         mode: str = "error") -> DataFrame:
    """Correct each model's current scores by what its customers did.

    Fits one curve for each model on its backtest and saves them as ``curves``;
    with ``curves_dir``, curves saved by an earlier run are used instead and
    no outcomes are read.  Writes and returns ``calibrated_scores``
    (model_name, customer_id, score, calibrated).
    """
    current = materialize(scores.latest_scores(read_table(spark, tables_dir, "score_log")).select("model_name", "customer_id", "score"))
    if curves_dir:
        names = [r.model_name for r in current.select("model_name").distinct().collect()]
        curves = calibration.load_curves(spark, curves_dir, names)
    else:
        labels = scores.current_outcomes(read_table(spark, tables_dir, "churn_outcomes")).select("customer_id", "label")
        curves = calibration.fit_curves(materialize(current.join(labels, "customer_id")))
        calibration.save_curves(curves, f"{output_dir}/curves", mode == "overwrite")
    return write_table(calibration.calibrate_scores(current, curves), f"{output_dir}/calibrated_scores", mode)


def calibrate_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current scores corrected by observed outcomes, with the curves saved in
    a fresh folder."""
    return run_calibrate_scores(spark, tables_dir, new_work_dir(spark, "calibration"))
