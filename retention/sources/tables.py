"""Declared schemas of the retention tables and a reader that uses them.

Reading with a declared schema skips the inference pass and makes a drifted
input fail at the scan instead of deep inside a job.  Parquet column pruning
and filter pushdown still apply, because the schema only fixes the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CUSTOMER_ATTRIBUTES = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("total_purchase", T.DoubleType()),
    T.StructField("account_manager", T.IntegerType()),
    T.StructField("years", T.DoubleType()),
    T.StructField("num_sites", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("company", T.StringType()),
]

# Labelled customer exports: one row per customer per export.
CHURN_HISTORY_SCHEMA = T.StructType(_CUSTOMER_ATTRIBUTES + [
    T.StructField("churn", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
])

# New-customer deliveries; file order is ingestion order.
NEW_CUSTOMERS_SCHEMA = T.StructType(_CUSTOMER_ATTRIBUTES + [
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Observed outcomes of new customers.
CHURN_OUTCOMES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("churned", T.IntegerType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

# Contacts made with customers of the target lists.
CONTACT_LOG_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("contacted_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

# Scores written by deployed models: probability is [P(stay), P(churn)].
SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

# Hyperparameter grid for model selection.
PARAM_GRID_SCHEMA = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("estimator", T.StringType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("num_trees", T.IntegerType()),
    T.StructField("max_bins", T.IntegerType()),
    T.StructField("min_instances_per_node", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "churn_history": CHURN_HISTORY_SCHEMA,
    "new_customers": NEW_CUSTOMERS_SCHEMA,
    "churn_outcomes": CHURN_OUTCOMES_SCHEMA,
    "contact_log": CONTACT_LOG_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "param_grid": PARAM_GRID_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one retention table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
