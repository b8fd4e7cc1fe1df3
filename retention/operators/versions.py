"""History of customers: what was known of each of them, and when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.operators.cleaning import ATTRIBUTES

TRACKED = (*ATTRIBUTES, "churn")


def customer_versions(history: DataFrame, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """Turn repeated exports into versions with validity periods.

    A version starts with a customer's first export and with each one that
    differs from the export before it in a tracked column, where null equals
    null and NaN equals NaN.  It is valid from that export to the start of the
    next version (null: still valid).  ``exports`` counts the exports that
    confirm it, copies once, and ``changed`` names the columns that differ
    from the version before.

    Copies collapse before the shuffle by customer, and all windows share one
    sort.
    """
    exports = history.groupBy("customer_id", "extracted_at").agg(F.max(F.struct(*tracked)).alias("now"))
    by_time = Window.partitionBy("customer_id").orderBy("extracted_at")
    rows = exports.select("*", F.lag("now").over(by_time).alias("before"), F.row_number().over(by_time).alias("place"),
                          F.count(F.lit(1)).over(Window.partitionBy("customer_id")).alias("last"))
    first = F.col("place") == 1
    differs = {c: ~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in tracked}
    names = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in tracked]))
    starts = rows.filter(first | reduce(lambda a, b: a | b, differs.values()))
    following = F.coalesce(F.lead("place").over(by_time), F.col("last") + 1)
    return starts.select(
        "customer_id", F.row_number().over(by_time).alias("version"), F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(by_time).alias("valid_to"), (following - F.col("place")).cast("long").alias("exports"),
        F.when(first, F.array().cast("array<string>")).otherwise(names).alias("changed"), "now.*")


def versions_as_of(versions: DataFrame, moment: str) -> DataFrame:
    """The version of each customer that was valid at a column or moment given
    as a SQL expression; customers first exported later are left out."""
    at = F.expr(moment)
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
