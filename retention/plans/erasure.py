"""Erasing customers who ask for it from all tables and written results."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.plans.jobs import write_table
from retention.session import exists, materialize
from retention.sources import files
from retention.sources.tables import table_path

log = logging.getLogger(__name__)

#: Tables that hold rows of customers.
CUSTOMER_TABLES = ("churn_history", "new_customers", "churn_outcomes", "score_log", "contact_log")


class ErasureError(RuntimeError):
    """Written tables still hold a customer to erase, or lack other rows."""


def _tallies(tables: dict[str, DataFrame], requested: DataFrame) -> DataFrame:
    """Rows of each table (``name``), and those of requested customers, by customer."""
    asked = requested.withColumn("asked", F.lit(True))
    counts = [rows.groupBy("customer_id").agg(F.count("*").alias("rows")).join(asked, "customer_id", "left").withColumn("name", F.lit(name))
              for name, rows in tables.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def _totals(tallies: DataFrame) -> dict[str, tuple[int, int]]:
    """Rows of each table: those of requested customers, and all others."""
    own = F.coalesce(F.sum(F.when(F.col("asked"), F.col("rows"))), F.lit(0))
    return {r["name"]: (r.own, r.total - r.own) for r in tallies.groupBy("name").agg(own.alias("own"), F.sum("rows").alias("total")).collect()}


def _erase(tables: dict[str, DataFrame], requested: DataFrame, write) -> DataFrame:
    """Write all tables without the requested customers and check what was
    written; ``write`` takes a name and rows and returns the rows read back."""
    before = materialize(_tallies(tables, requested))
    written = {name: write(name, rows.join(requested, "customer_id", "left_anti").select(rows.columns)) for name, rows in tables.items()}
    expected, found = _totals(before), _totals(_tallies(written, requested))
    for name in tables:
        others = expected.get(name, (0, 0))[1]
        if found.get(name, (0, 0)) != (0, others):
            raise ErasureError(f"{name}: expected {others} rows of other customers and none to erase, found {found.get(name)}")
    return before


def run_erase_customers(spark: SparkSession, tables_dir: str, requests: DataFrame, output_dir: str,
                        scored_dir: str | None = None) -> DataFrame:
    """Write all customer tables anew without the customers in ``requests``
    (customer_id), and return a receipt of what was removed for each.

    The tables go to ``output_dir``, which must not hold them yet; the given
    ones stay as they are.  With ``scored_dir``, the output folder of a scoring
    job, its predictions and target lists go to ``output_dir``/scored without
    these customers too; all others keep their ranks.  The ``receipt`` is written
    last, after the check that no requested customer and every other row is
    there, so only a folder with a receipt may take the place of earlier tables.

    The receipt has one row per requested customer, with the rows removed from
    each table; 0 if it held none.  Repeated requests count once, requests
    without an id are ignored, and rows without an id are kept.
    """
    if exists(spark, f"{output_dir}/receipt"):
        raise FileExistsError(f"{output_dir} already has a receipt")
    requested = materialize(requests.select("customer_id").dropna().distinct())
    tables = {name: spark.read.parquet(table_path(tables_dir, name)) for name in CUSTOMER_TABLES}
    removed = _erase(tables, requested, lambda name, rows: write_table(rows, table_path(output_dir, name)))
    if scored_dir:
        _erase_results(spark, scored_dir, requested, f"{output_dir}/scored")
    counts = removed.filter("asked").groupBy("customer_id").pivot("name", list(CUSTOMER_TABLES)).agg(F.sum("rows"))
    receipt = write_table(requested.join(counts, "customer_id", "left").fillna(0), f"{output_dir}/receipt")
    log.info("erased %d customers", receipt.count())
    return receipt


def _erase_results(spark: SparkSession, scored_dir: str, requested: DataFrame, output_dir: str) -> None:
    def write(name: str, rows: DataFrame) -> DataFrame:
        if name != "predictions":
            return write_table(rows, f"{output_dir}/{name}")
        files.write_predictions(rows, f"{output_dir}/{name}")
        return spark.read.orc(f"{output_dir}/{name}")

    results = {name: spark.read.parquet(f"{scored_dir}/{name}") for name in ("quarantine", "target_list")}
    _erase(results | {"predictions": spark.read.orc(f"{scored_dir}/predictions")}, requested, write)
    files.write_target_names(spark.read.parquet(f"{output_dir}/target_list"), f"{output_dir}/targets")
