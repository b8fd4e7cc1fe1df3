"""Training, scoring, tuning and model-selection jobs and their queries.

Jobs write their outputs (models, predictions, target lists, tables) to an
output folder and return their headline result.  Within one Spark
application the query functions reuse the outputs of a job already run on
the same files instead of refitting, because a model fit is the expensive step
they share.  Once a table is rewritten, the job runs again.
"""

from __future__ import annotations

import json
import logging
import time
from datetime import datetime, timezone
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import CONFIGURED_CUTOFF, FEATURES, TARGET_FRACTION
from retention.functions.columns import before
from retention.operators import evaluation, models, reasons, tuning
from retention.operators.cleaning import ATTRIBUTES
from retention.operators.deciles import top_fraction
from retention.operators.ranking import rank_by_risk
from retention.operators.scores import current_outcomes
from retention.plans.customers import arrivals, clean_history
from retention.plans.jobs import run_prepare_training_input, write_table
from retention.session import exists, input_version, materialize, new_work_dir
from retention.sources import files, read_table

log = logging.getLogger(__name__)

_completed: dict[tuple[str, str, str], str] = {}


def _reuse(spark: SparkSession, job: str, tables_dir: str, tables: tuple[str, ...], run):
    version = input_version(spark, *(f"{tables_dir}/{table}.parquet" for table in tables))
    key = (spark.sparkContext.applicationId, job, version)
    if key not in _completed:
        out = new_work_dir(spark, job)
        run(out)
        _completed[key] = out
    return _completed[key]


# --- training ---------------------------------------------------------------

def run_train_job(spark: SparkSession, tables_dir: str, output_dir: str,
                  params_path: str | None = None) -> DataFrame:
    """Fit the production churn model on the clean labelled history.

    Prepares the training input (clean set, quarantine with reasons and a
    count report, see :func:`run_prepare_training_input`), fits scaler and
    forest as one pipeline (settings from the ``params_path`` file written
    by model selection when given, else the production settings), saves it
    under ``output_dir/model`` overwriting an earlier one, and returns
    in-sample scores (customer_id, label, score).
    """
    run_prepare_training_input(spark, tables_dir, output_dir, mode="overwrite")
    clean = spark.read.parquet(f"{output_dir}/clean_training_set")

    settings = dict(models.PRODUCTION_FOREST)
    if params_path:
        chosen = spark.read.json(params_path).collect()[0].asDict()
        settings.update({k: int(chosen[k]) for k in settings if chosen.get(k) is not None})
    started = time.monotonic()
    model = models.fit_churn_model(clean, models.forest_classifier(**settings))
    models.save_model(model, f"{output_dir}/model", overwrite=True)
    log.info("forest %s fitted and saved in %.2f s", settings, time.monotonic() - started)
    scored = models.score_customers(model, models.training_frame(clean),
                                    keep=("customer_id", "label"))
    return write_table(scored.select("customer_id", "label", "score"),
                       f"{output_dir}/training_scores", "overwrite")


def trained_model_dir(spark: SparkSession, tables_dir: str) -> str:
    return _reuse(spark, "train", tables_dir, ("churn_history",), lambda out: run_train_job(spark, tables_dir, out))


def train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample scores of the production model fitted on the clean history."""
    out = trained_model_dir(spark, tables_dir)
    return spark.read.parquet(f"{out}/training_scores")


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the production forest and score new customers whose current
    outcome is known: (customer_id, score, label)."""
    model = models.fit_churn_model(materialize(clean_history(spark, tables_dir)), models.forest_classifier())
    valid = arrivals(spark, tables_dir).filter(F.col("valid"))
    scored = models.score_customers(model, valid)
    labels = current_outcomes(read_table(spark, tables_dir, "churn_outcomes"))
    return scored.join(labels, "customer_id").select("customer_id", "score", "label")


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised logistic regression on scaled features; in-sample P(churn)."""
    clean = materialize(clean_history(spark, tables_dir))
    model = models.fit_churn_model(clean, models.logistic_classifier())
    return models.score_customers(model, models.training_frame(clean)).select("customer_id", "score")


def churn_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature raises or lowers each new customer's churn risk."""
    model = models.fit_churn_model(materialize(clean_history(spark, tables_dir, FEATURES)), models.logistic_classifier())
    return reasons.churn_reasons(model, arrivals(spark, tables_dir).filter(F.col("valid")))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in the production forest."""
    model = models.load_model(f"{trained_model_dir(spark, tables_dir)}/model")
    return models.feature_importances(spark, model)


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid new customers scored with the saved production model."""
    model = models.load_model(f"{trained_model_dir(spark, tables_dir)}/model")
    valid = arrivals(spark, tables_dir).filter(F.col("valid"))
    return models.score_customers(model, valid, cutoff=0.5)


# --- retraining --------------------------------------------------------------

def run_retrain_with_outcomes(spark: SparkSession, tables_dir: str, old_model_dir: str, output_dir: str, cut: datetime,
                              cutoff: float = CONFIGURED_CUTOFF, fraction=TARGET_FRACTION, mode: str = "error") -> DataFrame:
    """Train on the outcomes observed before ``cut`` too, and keep the new
    model if it beats the old one.

    The new model has the production settings and learns from the labelled
    history and from all valid arrivals whose outcome was known at the cut.
    Both models then score the arrivals whose outcome came later, whom neither
    has seen.  Writes their scores as ``test_scores``, both ROC areas and which
    model was kept as ``report``, the better model (the old one on a tie) as
    ``model`` and, for scoring, its parameters with the cutoff and targeting
    fraction as ``model_params.json``.  Returns the test scores.
    """
    outcomes = read_table(spark, tables_dir, "churn_outcomes")
    valid = materialize(arrivals(spark, tables_dir).filter(F.col("valid")).select("customer_id", *FEATURES))
    known = materialize(current_outcomes(before(outcomes, "observed_at", cut)).select("customer_id", F.col("label").alias("churn")))
    learned = clean_history(spark, tables_dir, FEATURES).select("customer_id", *FEATURES, "churn").unionByName(valid.join(known, "customer_id"))
    fitted = {"old": models.load_model(old_model_dir), "new": models.fit_churn_model(materialize(learned), models.forest_classifier())}

    tested = valid.join(known, "customer_id", "left_anti").join(current_outcomes(outcomes).select("customer_id", "label"), "customer_id")
    for name, model in fitted.items():
        own = models.score_customers(model, tested, keep=tested.columns)
        tested = own.withColumnRenamed("score", f"{name}_score").drop("probability", "prediction")
    tested = write_table(tested.select("customer_id", "label", "old_score", "new_score"), f"{output_dir}/test_scores", mode)

    scored = tested.select("label", F.explode(F.create_map(F.lit("old"), "old_score", F.lit("new"), "new_score")).alias("model_name", "score"))
    areas = {r.model_name: r for r in evaluation.auc_exact(scored).collect()}
    auc = lambda name: areas[name].auc if name in areas and areas[name].auc is not None else 0.0
    kept = "new" if auc("new") > auc("old") else "old"
    report = [(name, areas[name].n if name in areas else 0, areas[name].auc if name in areas else None, name == kept) for name in fitted]
    write_table(spark.createDataFrame(report, "model_name string, customers long, auc double, kept boolean"), f"{output_dir}/report", mode)
    models.save_model(fitted[kept], f"{output_dir}/model", mode == "overwrite")
    params = {"model_algorithm": tuning.FOREST, **models.PRODUCTION_FOREST, "threshold": cutoff, "decile": float(fraction)}
    spark.createDataFrame([params], _PARAMS_SCHEMA).coalesce(1).write.mode(mode).json(f"{output_dir}/model_params.json")
    log.info("kept the %s model; test areas: old %.4f, new %.4f", kept, auc("old"), auc("new"))
    return tested


#: Outcomes observed from this moment on test a retrained model.
RETRAINING_CUT = datetime(2026, 5, 1, tzinfo=timezone.utc)


def retrain_with_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and retrained model's scores of customers whom neither has seen."""
    return run_retrain_with_outcomes(spark, tables_dir, f"{trained_model_dir(spark, tables_dir)}/model",
                                     new_work_dir(spark, "retrain"), RETRAINING_CUT)


# --- scoring and targeting -------------------------------------------------

def run_score_and_target_job(spark: SparkSession, tables_dir: str, model_dir: str,
                             output_dir: str, cutoff: float = CONFIGURED_CUTOFF,
                             fraction=TARGET_FRACTION, mode: str = "error",
                             params_path: str | None = None) -> DataFrame:
    """Score new customers with a saved model and write the target list.

    Arrivals with a missing feature go to ``quarantine``; every scored
    customer goes to ``predictions`` (ORC: input columns, scaled features,
    class probabilities, score, prediction at ``cutoff``); the riskiest
    ``fraction`` goes to ``targets`` as headerless CSV of names, riskiest
    first.  Outputs fail if they exist unless ``mode='overwrite'``.  The
    cutoff and fraction chosen by model selection, in the ``params_path`` file,
    take the place of ``cutoff`` and ``fraction``.
    Returns the ranked target list (rank, customer_id, name, score).
    """
    outputs = ("quarantine", "predictions", "target_list", "targets")
    present = [name for name in outputs if mode == "error" and exists(spark, f"{output_dir}/{name}")]
    if present:
        raise FileExistsError(f"{output_dir} already has {', '.join(present)}")
    if params_path:
        chosen = spark.read.schema(_PARAMS_SCHEMA).json(params_path).first()
        cutoff = cutoff if chosen.threshold is None else chosen.threshold
        fraction = fraction if chosen.decile is None else chosen.decile
    model = models.load_model(model_dir)
    batch = arrivals(spark, tables_dir, ATTRIBUTES)
    batch.filter(~F.col("valid")).write.mode(mode).parquet(f"{output_dir}/quarantine")
    valid = batch.filter(F.col("valid"))
    scored = model.transform(valid)
    prob = vector_to_array("probability")
    predictions = scored.select(
        *valid.columns, vector_to_array("features").alias("features"), prob.alias("probability"),
        F.get(prob, 1).alias("score"),
        F.when(F.get(prob, 1) > F.lit(cutoff), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))
    files.write_predictions(predictions, f"{output_dir}/predictions", mode)
    stored = spark.read.orc(f"{output_dir}/predictions")
    ranked = rank_by_risk(stored.select(F.lit("model").alias("model_name"), "customer_id", "name", "score"),
                          size_col="n", stored=True)
    targets = top_fraction(ranked, fraction).select("rank", "customer_id", "name", "score")
    targets.write.mode(mode).parquet(f"{output_dir}/target_list")
    listed = spark.read.parquet(f"{output_dir}/target_list")
    files.write_target_names(listed, f"{output_dir}/targets", mode)
    return listed


def score_and_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked target list of new customers from the saved model."""
    model_dir = f"{trained_model_dir(spark, tables_dir)}/model"
    return run_score_and_target_job(spark, tables_dir, model_dir, new_work_dir(spark, "score-target"))


# --- tuning and model selection --------------------------------------------

def run_model_selection(spark: SparkSession, tables_dir: str, output_dir: str,
                        parallelism: int = 4, anchor: str = tuning.FOREST) -> DataFrame:
    """Tune both estimators over param_grid, choose the cutoff and publish.

    Writes ``cv_results`` (one row per grid point, mean AUC to two places)
    and ``cv_results_raw`` (unrounded), both refitted models,
    ``model_params.json`` beside the forest, and the in-sample
    ``threshold_sweep`` and ``scorecard`` of the refits; returns one row per
    estimator: grid_id, cv_auc, in-sample auc, the forest's cutoff and
    whether it is the chosen algorithm (the forest).
    """
    clean = materialize(clean_history(spark, tables_dir))
    grid = read_table(spark, tables_dir, "param_grid").collect()

    def search(estimator: str) -> tuning.SearchResult:
        started = time.monotonic()
        found = tuning.search_grid(clean, grid, estimator, parallelism)
        log.info("%s grid searched in %.1f s", estimator, time.monotonic() - started)
        return found

    # Logistic fits are many short jobs: they use the cores that forests leave idle between their levels.
    estimators = (tuning.LOGISTIC, tuning.FOREST)
    with ThreadPool(len(estimators)) as pool:
        results = dict(zip(estimators, pool.map(inheritable_thread_target(spark)(search), estimators, chunksize=1)))

    cv_rows = [(gid, est, auc) for est, res in results.items()
               for gid, auc in zip(res.grid_ids, res.mean_aucs)]
    cv = spark.createDataFrame(cv_rows, "grid_id bigint, estimator string, mean_auc double")
    write_table(cv, f"{output_dir}/cv_results_raw", "overwrite")
    write_table(cv.withColumn("mean_auc", F.round("mean_auc", 2)), f"{output_dir}/cv_results", "overwrite")

    scored_parts = []
    best_rows = []
    for estimator, res in results.items():
        best = res.model
        models.save_model(best, f"{output_dir}/{estimator}", overwrite=True)
        scored = models.score_customers(best, models.training_frame(clean), keep=("customer_id", "label"))
        scored_parts.append(scored.select(F.lit(estimator).alias("model_name"), "customer_id",
                                          "score", F.col("label").cast("int").alias("label")))
        i = res.best_index
        best_rows.append((estimator, res.grid_ids[i], res.mean_aucs[i]))
    in_sample = materialize(scored_parts[0].unionByName(scored_parts[1]))
    sweep = write_table(evaluation.threshold_sweep(in_sample, keep_totals=True),
                        f"{output_dir}/threshold_sweep", "overwrite")
    cutoffs = evaluation.select_cutoff(sweep)
    aucs = evaluation.auc_exact(in_sample)
    write_table(evaluation.model_scorecard(sweep, cutoffs, aucs, anchor), f"{output_dir}/scorecard", "overwrite")

    best = spark.createDataFrame(best_rows, "estimator string, grid_id bigint, cv_auc double")
    anchor_cut = cutoffs.filter(F.col("model_name") == anchor).select(F.col("cutoff").alias("anchor_cutoff"))
    summary = (best.join(aucs.select(F.col("model_name").alias("estimator"), "auc"), "estimator", "left")
               .join(F.broadcast(anchor_cut), how="left")
               .select("estimator", "grid_id", "cv_auc", "auc", F.col("anchor_cutoff").alias("cutoff"),
                       (F.col("estimator") == F.lit(anchor)).alias("chosen")))
    summary = write_table(summary, f"{output_dir}/selection", "overwrite")

    forest_best = [r for r in grid if r.grid_id == results[tuning.FOREST].grid_ids[
        results[tuning.FOREST].best_index]][0]
    cut_row = summary.filter(F.col("estimator") == anchor).select("cutoff").collect()
    params = {"model_algorithm": tuning.FOREST, "max_depth": forest_best.max_depth,
              "num_trees": forest_best.num_trees, "max_bins": forest_best.max_bins,
              "min_instances_per_node": forest_best.min_instances_per_node,
              "threshold": cut_row[0].cutoff if cut_row else None,
              "decile": float(TARGET_FRACTION)}
    params_df = spark.createDataFrame([params], _PARAMS_SCHEMA)
    params_df.coalesce(1).write.mode("overwrite").json(f"{output_dir}/model_params.json")
    log.info("chosen parameters: %s", json.dumps(params))
    return summary


_PARAMS_SCHEMA = ("model_algorithm string, max_depth int, num_trees int, max_bins int, "
                  "min_instances_per_node int, threshold double, decile double")


def selection_dir(spark: SparkSession, tables_dir: str) -> str:
    return _reuse(spark, "selection", tables_dir, ("churn_history", "param_grid"),
                  lambda out: run_model_selection(spark, tables_dir, out))


def model_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per estimator: best grid point, its CV AUC, in-sample AUC, cutoff, choice."""
    return spark.read.parquet(f"{selection_dir(spark, tables_dir)}/selection")


def cross_validate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per estimator, the best grid point and its mean three-fold AUC."""
    return model_selection_job(spark, tables_dir).select("estimator", "grid_id", "cv_auc")


def cv_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean three-fold AUC of every grid point, rounded to two places."""
    return spark.read.parquet(f"{selection_dir(spark, tables_dir)}/cv_results")


def best_model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters handed from tuning to training."""
    return spark.read.schema(_PARAMS_SCHEMA).json(f"{selection_dir(spark, tables_dir)}/model_params.json")


def model_params_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{selection_dir(spark, tables_dir)}/model_params.json"

