"""Command line for the jobs:

    python -m retention import     CSV OUT [--unlabelled] [--single-line] [--exported-at TIME]
    python -m retention targets    CSV OUT --model DIR [--single-line] [--overwrite]
    python -m retention prepare    TABLES OUT
    python -m retention train      TABLES OUT [--params FILE]
    python -m retention retrain    TABLES OUT --model DIR --cut TIME
    python -m retention score      TABLES OUT --model DIR [--params FILE] [--overwrite]
    python -m retention select     TABLES OUT
    python -m retention backtest   TABLES OUT
    python -m retention calibrate  TABLES OUT [--curves DIR]
    python -m retention versions   TABLES OUT
    python -m retention ingest     TABLES OUT
    python -m retention stream-JOB TABLES OUT [--model DIR] [--available-now]

On a cluster, pass this file to ``spark-submit`` as the application with
the package on ``--py-files``.  TABLES is the folder of Parquet tables, OUT
the folder the job writes to.  ``import`` makes such a folder of tables from
CSV exports, and ``targets`` goes from a CSV file to a target list at once.
Times are written as 2026-05-01T00:00:00+00:00.

The streams are ``arrivals``, ``hourly``, ``outcomes``, ``scores``,
``scoring`` (with --model) and ``quality``.  They read files as they arrive in
the tables' folders and run until stopped; started again with the same OUT,
they go on where they were.
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime

from retention.plans import imports, jobs, modeling, streams
from retention.session import build_session

BATCH_JOBS = ("import", "targets", "prepare", "train", "retrain", "score", "select", "backtest", "calibrate", "versions", "ingest")
NEED_MODEL = ("targets", "retrain", "score", "stream-scoring")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retention", description="Retention analytics jobs")
    parser.add_argument("job", choices=[*BATCH_JOBS, *(f"stream-{name}" for name in streams.STREAMS)])
    parser.add_argument("tables", help="folder of the Parquet tables (import, targets: of the CSV files)")
    parser.add_argument("output", help="folder the job writes to")
    parser.add_argument("--model", help="saved model folder (%s)" % ", ".join(NEED_MODEL))
    parser.add_argument("--params", help="parameter file written by select or retrain (train, score)")
    parser.add_argument("--curves", help="curves saved by an earlier run (calibrate)")
    parser.add_argument("--cut", type=datetime.fromisoformat, help="outcomes from then on test the model (retrain)")
    parser.add_argument("--exported-at", type=datetime.fromisoformat, help="time of exports without ids and times (import)")
    parser.add_argument("--unlabelled", action="store_true", help="the exports lack the Churn column (import)")
    parser.add_argument("--single-line", action="store_true", help="no text holds a line break, so files can be split (import, targets)")
    parser.add_argument("--available-now", action="store_true", help="stop when the files present are done (streams)")
    parser.add_argument("--overwrite", action="store_true", help="replace existing outputs")
    args = parser.parse_args(argv)
    if args.job in NEED_MODEL and not args.model:
        parser.error(f"{args.job} needs --model")
    if args.job == "retrain" and not args.cut:
        parser.error("retrain needs --cut")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(app_name=f"retention-{args.job}")
    mode = "overwrite" if args.overwrite else "error"
    source, out = args.tables, args.output
    run = {
        "import": lambda: imports.run_import_csv(spark, source, out, not args.unlabelled, not args.single_line, mode, args.exported_at),
        "targets": lambda: imports.run_csv_to_targets(spark, source, args.model, out, multi_line=not args.single_line, mode=mode),
        "prepare": lambda: jobs.run_prepare_training_input(spark, source, out, mode),
        "train": lambda: modeling.run_train_job(spark, source, out, params_path=args.params),
        "retrain": lambda: modeling.run_retrain_with_outcomes(spark, source, args.model, out, args.cut, mode=mode),
        "score": lambda: modeling.run_score_and_target_job(spark, source, args.model, out, mode=mode, params_path=args.params),
        "select": lambda: modeling.run_model_selection(spark, source, out),
        "backtest": lambda: jobs.run_backtest_report(spark, source, out, mode=mode),
        "calibrate": lambda: jobs.run_calibrate_scores(spark, source, out, args.curves, mode),
        "versions": lambda: jobs.run_customer_versions(spark, source, out, mode),
        "ingest": lambda: jobs.run_ingest_new_customers(spark, source, out, mode),
    }
    if args.job in run:
        result = run[args.job]()
    else:
        result = streams.run_stream(spark, args.job.removeprefix("stream-"), source, out, args.model, args.available_now)
    result.show(20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
