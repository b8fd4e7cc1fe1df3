"""Deduplication and validation of labelled history and new arrivals.

Each customer's rows meet in one aggregation keyed by customer_id.  The
aggregation is partial on the map side, so a customer (or any key) that holds
a large share of rows collapses before the shuffle instead of landing whole
in one task, and the per-customer pick of the latest (or earliest) row is a
``max``/``min`` over a struct whose first field is the timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention import FEATURES
from retention.functions.columns import before, features_usable

ATTRIBUTES = ("name", "age", "total_purchase", "account_manager", "years",
              "num_sites", "location", "company")

CLEAN_COLUMNS = ("customer_id",) + ATTRIBUTES + ("churn", "label", "extracted_at")

MISSING_FEATURE = "missing_feature"
INVALID_LABEL = "invalid_label"


def latest_exports(history: DataFrame, with_exports: bool = False,
                   attributes=ATTRIBUTES) -> DataFrame:
    """One row per customer: its latest export and ``n_rows``, the number
    of rows it has (exact repeats included).

    Rows equal in (customer_id, extracted_at) are copies, so the struct
    maximum led by extracted_at is the latest export whatever the tie.
    With ``with_exports`` it also counts distinct exports (``n_exports``):
    copies are first collapsed per (customer_id, extracted_at), which
    spreads a customer with very many exports over many tasks, and the
    per-customer step is again partial on the map side.  ``attributes``
    limits the carried columns (the five features are always kept), so the
    scan reads only what the caller needs.
    """
    row = F.struct("extracted_at", *_carried(attributes), "churn")
    if not with_exports:
        per_customer = history.groupBy("customer_id").agg(
            F.max(row).alias("latest"), F.count(F.lit(1)).alias("n_rows"))
        return per_customer.select("customer_id", "latest.*", "n_rows")
    exports = history.groupBy("customer_id", "extracted_at").agg(
        F.max(row).alias("export"), F.count(F.lit(1)).alias("copies"))
    per_customer = exports.groupBy("customer_id").agg(
        F.max("export").alias("latest"),
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_exports"))
    return per_customer.select("customer_id", "latest.*", "n_rows", "n_exports")


def _carried(attributes) -> list[str]:
    wanted = set(attributes) | set(FEATURES)
    return [a for a in ATTRIBUTES if a in wanted]


def _with_reason(exports: DataFrame) -> DataFrame:
    reason = (F.when(~features_usable(FEATURES), F.lit(MISSING_FEATURE))
              .when(F.col("churn").isNull() | ~F.col("churn").isin(0, 1), F.lit(INVALID_LABEL)))
    return exports.withColumn("reason", reason)


def clean_training_set(history: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """Customers whose latest export is usable for training, one row each.

    A customer is kept only when its latest row has all five features
    present and not NaN and a churn label of 0 or 1; an unusable latest row
    rejects the customer rather than falling back to an older export.
    Values are kept as delivered; ``label`` is churn as a double.
    ``attributes`` limits the carried customer attributes (the five
    features are always kept).
    """
    assessed = _with_reason(latest_exports(history, attributes=attributes))
    return (assessed.filter(F.col("reason").isNull())
            .withColumn("label", F.col("churn").cast("double"))
            .select("customer_id", *_carried(attributes), "churn", "label", "extracted_at"))


def quarantined_customers(history: DataFrame) -> DataFrame:
    """Customers whose latest export cannot be used, with the reason.

    ``missing_feature`` wins over ``invalid_label``.  Together with
    :func:`clean_training_set` this covers every customer exactly once.
    """
    assessed = _with_reason(latest_exports(history, attributes=FEATURES))
    return (assessed.filter(F.col("reason").isNotNull())
            .select("customer_id", "extracted_at", "reason", "n_rows"))


def assessed_customers(history: DataFrame) -> DataFrame:
    """Every customer's latest export with its row and export counts and
    rejection reason (NULL when usable): the aggregation the training-input
    outputs share."""
    return _with_reason(latest_exports(history, with_exports=True))


def split_training_input(assessed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean rows, quarantined rows and a one-row count report from the
    output of :func:`assessed_customers` (persist it when using all three)."""
    kept = (assessed.filter(F.col("reason").isNull())
            .withColumn("label", F.col("churn").cast("double"))
            .select(*CLEAN_COLUMNS))
    rejected = (assessed.filter(F.col("reason").isNotNull())
                .select("customer_id", "extracted_at", "reason", "n_rows"))
    report = assessed.agg(
        F.sum("n_rows").cast("long").alias("rows_read"),
        (F.sum("n_rows") - F.sum("n_exports")).cast("long").alias("exact_repeats"),
        (F.sum("n_exports") - F.count(F.lit(1))).cast("long").alias("superseded_rows"),
        F.count_if(F.col("reason").isNull()).alias("kept_customers"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_customers"),
    )
    return kept, rejected, report


def history_as_of(history: DataFrame, cut: datetime) -> DataFrame:
    """Rows exported strictly before ``cut`` (an aware datetime)."""
    return before(history, "extracted_at", cut)


def history_counts(history: DataFrame) -> DataFrame:
    """Row and customer counts before and after cleaning, in one row.

    distinct_rows counts distinct (customer_id, extracted_at): rows equal in
    those two columns are copies, so this equals whole-row distinctness
    while shuffling two columns instead of all of them.
    """
    assessed = _with_reason(latest_exports(history, with_exports=True, attributes=FEATURES))
    kept = F.col("reason").isNull()
    return assessed.agg(
        F.sum("n_rows").cast("long").alias("total_rows"),
        F.sum("n_exports").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_customers"),
        F.count_if(kept).alias("kept_customers"),
        F.count_if(kept & (F.col("churn") == 1)).alias("churners"),
    )


def ingest_arrivals(new_customers: DataFrame, attributes=ATTRIBUTES) -> DataFrame:
    """One record per new customer from its earliest delivery.

    Attributes and arrived_at come from the row with the earliest
    ingested_at (rows equal in customer_id and ingested_at are copies);
    ``deliveries`` counts every row, repeats included; ``valid`` says whether
    all five features are present and not NaN.  ``attributes`` limits the
    carried attributes (the five features are always kept).
    """
    carried = _carried(attributes)
    first = F.min(F.struct("ingested_at", *carried, "arrived_at")).alias("first")
    per_customer = new_customers.groupBy("customer_id").agg(
        first, F.count(F.lit(1)).alias("deliveries"))
    return per_customer.select(
        "customer_id", *[F.col(f"first.{c}").alias(c) for c in carried],
        F.col("first.arrived_at").alias("arrived_at"),
        F.col("first.ingested_at").alias("first_ingested_at"),
        "deliveries",
    ).withColumn("valid", features_usable(FEATURES))
