"""How far new customers' features have moved from the training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention import FEATURES
from retention.functions.columns import safe_ratio, utc_week_start
from retention.session import materialize

#: Ranges that each feature's values are cut into, so that many tasks share
#: the running counts of a feature with very many different values.
CELLS = 200


def _long(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per feature: ``keys``, ``feature`` and ``x``, null for NaN."""
    value = lambda name: F.col(name).cast("double")
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.when(~F.isnan(value(f)), value(f)).alias("x")) for f in FEATURES])
    return rows.select(*keys, F.inline(pairs))


def _distances(train: DataFrame, weeks: DataFrame) -> DataFrame:
    """Largest gap between the shares of values up to x in training and in a week.

    A week's share only changes at its own values, and the training share only
    grows, so the largest gap lies at one of the week's values or just before.
    """
    counts = materialize(weeks.unionByName(train.withColumn("week_start", F.lit(None).cast("timestamp"))).filter("x is not null")
                         .groupBy("feature", "week_start", "x").agg(F.count(F.lit(1)).alias("n")))
    cuts = counts.groupBy("feature").agg(F.percentile_approx("x", [i / CELLS for i in range(1, CELLS)], 10 * CELLS).alias("cuts"))
    counts = counts.join(F.broadcast(cuts), "feature").withColumn(
        "cell", F.size(F.filter("cuts", lambda cut: cut < F.col("x")))).drop("cuts")
    trained = F.coalesce(F.sum(F.when(F.col("week_start").isNull(), F.col("n"))), F.lit(0))

    # Counts before each cell: tables of at most features x cells x weeks rows.
    by_cell = counts.groupBy("feature", "cell").agg(trained.alias("cell_train"))
    over = Window.partitionBy("feature").orderBy("cell")
    by_cell = by_cell.select("feature", "cell", (F.sum("cell_train").over(over) - F.col("cell_train")).alias("train_before"),
                             F.sum("cell_train").over(Window.partitionBy("feature")).alias("train_total"))
    by_week = counts.filter("week_start is not null").groupBy("feature", "week_start", "cell").agg(F.sum("n").alias("cell_n"))
    week = Window.partitionBy("feature", "week_start")
    by_week = by_week.select("feature", "week_start", "cell",
                             (F.sum("cell_n").over(week.orderBy("cell")) - F.col("cell_n")).alias("week_before"),
                             F.sum("cell_n").over(week).alias("week_total"))

    # Counts within a cell: up to and including x, and at x.
    at = Window.partitionBy("feature", "cell").orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    only_train = F.when(F.col("week_start").isNull(), F.col("n")).otherwise(0)
    running = counts.select(
        "feature", "cell", "week_start", "x", "n", F.sum(only_train).over(at).alias("train_to"),
        F.sum(only_train).over(Window.partitionBy("feature", "cell", "x")).alias("train_at"),
        F.sum("n").over(Window.partitionBy("feature", "cell", "week_start").orderBy("x")).alias("week_to"))
    found = running.filter("week_start is not null").join(by_cell, ["feature", "cell"]).join(by_week, ["feature", "week_start", "cell"])
    train_to, week_to = F.col("train_before") + F.col("train_to"), F.col("week_before") + F.col("week_to")
    gap = lambda a, b: F.abs(safe_ratio(a, F.col("train_total")) - safe_ratio(b, F.col("week_total")))
    return found.groupBy("feature", "week_start").agg(F.max(F.greatest(
        gap(train_to, week_to), gap(train_to - F.col("train_at"), week_to - F.col("n")))).alias("distance"))


def feature_drift(clean: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compare every week's new customers with the training customers.

    Per week of arrival (from Monday, UTC) and feature: ``customers``,
    ``missing`` (null or NaN, ignored in the rest), ``distance`` (the
    Kolmogorov-Smirnov distance, 0 for equal distributions to 1) and ``shift``
    (difference of the means in training standard deviations).  Both are null
    without values on either side, ``shift`` also for a constant feature.
    """
    train = _long(clean)
    weeks = _long(arrivals.withColumn("week_start", utc_week_start("arrived_at")), "week_start")
    spread = F.when(F.min("x") < F.max("x"), F.stddev_samp("x"))  # rounding may leave a constant some deviation
    trained = train.groupBy("feature").agg(F.avg("x").alias("train_mean"), spread.alias("train_sd"))
    weekly = weeks.groupBy("week_start", "feature").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("x").isNull()).alias("missing"), F.avg("x").alias("mean"))
    return weekly.join(F.broadcast(trained), "feature", "left").join(_distances(train, weeks), ["feature", "week_start"], "left").select(
        "week_start", "feature", "customers", "missing", "distance",
        safe_ratio(F.col("mean") - F.col("train_mean"), F.col("train_sd")).alias("shift"))
