"""Profiling of the clean labelled customers: counts, crosstabs, class
histograms and the correlation matrix, each as one or two aggregations
whose results are bounded by the number of features, classes or segments."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions.columns import percent, safe_ratio
from retention.session import materialize

PROFILE_COLUMNS = ("customer_id", "age", "total_purchase", "account_manager", "years",
                   "num_sites", "churn")
HISTOGRAM_FEATURES = ("age", "total_purchase", "years", "num_sites")
HISTOGRAM_BINS = 10


def preview_rows(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the smallest ids (a top-k, not a full sort)."""
    return clean.orderBy("customer_id").limit(n)


def class_filter(clean: DataFrame, churn: int = 1) -> DataFrame:
    """Customers of one class, with the profile columns."""
    return clean.filter(F.col("churn") == churn).select(*PROFILE_COLUMNS)


def segment_filter(clean: DataFrame, churn: int = 1, account_manager: int = 1) -> DataFrame:
    """Customers of one class within one account-manager segment."""
    return (clean.filter((F.col("churn") == churn) & (F.col("account_manager") == account_manager))
            .select(*PROFILE_COLUMNS))


def value_counts(clean: DataFrame, columns=("churn", "account_manager")) -> DataFrame:
    """Rows per occurring value of each named integer column, as
    (column, value, n); one pass over the data for all columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("int").alias("value"))
                      for c in columns])
    return (clean.select(F.inline(pairs)).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def distinct_values(df: DataFrame, column: str = "company") -> DataFrame:
    """Distinct values of one column compared exactly (NULL is one value)."""
    return df.select(column).distinct()


def base_rate(clean: DataFrame) -> DataFrame:
    """Customers, churners (churn = 1) and their ratio, NULL on no rows."""
    return clean.agg(F.count(F.lit(1)).alias("customers"),
                     F.count_if(F.col("churn") == 1).alias("churners")
                     ).withColumn("base_rate", safe_ratio(F.col("churners"), F.col("customers")))


def label_crosstab(clean: DataFrame, segment: str = "account_manager") -> DataFrame:
    """Churned and retained counts per segment value, in one aggregation."""
    return clean.groupBy(segment).agg(F.count_if(F.col("churn") == 1).alias("churned"),
                                      F.count_if(F.col("churn") == 0).alias("retained"))


def segment_churn_rate(clean: DataFrame, segment: str = "account_manager") -> DataFrame:
    """Customers, churners and churn percentage (unrounded) per segment."""
    return (clean.groupBy(segment)
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churners"))
            .withColumn("churn_pct", percent(F.col("churners"), F.col("customers"))))


def class_histogram(clean: DataFrame, features=HISTOGRAM_FEATURES, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins per feature and churn class over the class's own
    range; a constant range is widened by 0.5 each way; the maximum falls in
    the last bin; empty bins are listed with n = 0.

    The rows are unpivoted to (feature, churn, x); the per-(feature, class)
    ranges are a table of at most features x classes rows, broadcast to the
    binning step.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                      for f in features])
    long = materialize(clean.select("churn", F.inline(pairs)))
    ranges = long.groupBy("feature", "churn").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        "feature", "churn",
        F.when(same, F.col("lo0") - F.lit(0.5)).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + F.lit(0.5)).otherwise(F.col("hi0")).alias("hi"))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = long.join(F.broadcast(ranges), ["feature", "churn"]).select(
        "feature", "churn",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + F.lit(1), F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("feature", "churn", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["feature", "churn", "bin"], "left")
            .select("feature", "churn", "bin",
                    (F.col("lo") + (F.col("bin") - F.lit(1)) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def correlation_long(df: DataFrame, variables) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns as
    (feature_a, feature_b, corr).

    Two aggregation passes over the data: the means and constant columns, then sums of centred
    cross-products.  Centring first keeps the sums numerically stable, and
    plain sums keep the generated code small.  Both results are one row of
    size bounded by the number of variables, so the matrix is assembled on
    the driver.  corr is NULL when either variable is constant; the
    diagonal is 1 otherwise; corr(a, b) equals corr(b, a) exactly.
    """
    variables = list(variables)
    cast = materialize(df.select(*[F.col(v).cast("double").alias(v) for v in variables]))
    means = cast.agg(*[F.avg(v).alias(v) for v in variables],
                     *[(F.min(v) == F.max(v)).alias(f"constant {v}") for v in variables]).collect()[0].asDict()
    centred = cast.select(*[(F.col(v) - F.lit(means[v] if means[v] is not None else 0.0)).alias(v)
                            for v in variables])
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    sums = centred.agg(*[F.sum(F.col(variables[i]) * F.col(variables[j])).alias(f"s{i}_{j}")
                         for i, j in pairs]).collect()[0]

    def corr(i: int, j: int):
        if i > j:
            i, j = j, i
        if means[f"constant {variables[i]}"] or means[f"constant {variables[j]}"]:
            return None  # the mean of equal values may be off by a rounding error
        si, sj = sums[f"s{i}_{i}"], sums[f"s{j}_{j}"]
        if not si or not sj or si <= 0 or sj <= 0:
            return None
        return 1.0 if i == j else float(sums[f"s{i}_{j}"] / math.sqrt(si * sj))

    rows = [(variables[i], variables[j], corr(i, j))
            for i in range(len(variables)) for j in range(len(variables))]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def column_profile(history: DataFrame, keys=("customer_id", "extracted_at")) -> DataFrame:
    """Profile every column but ``keys``, of the rows as delivered.

    Per column: nulls, NaNs, the exact number of different values, and for
    numbers minimum, maximum, mean and sample standard deviation, for text the
    longest value's characters.  One pass takes all but the different values;
    these are reduced before the shuffle, so a frequent value costs nothing.
    """
    kinds = {name: kind for name, kind in history.dtypes if name not in keys}
    none = F.lit(None)
    measures, values = [], []
    for name, kind in kinds.items():
        text = kind == "string"
        nan = F.isnan(name) if kind in ("double", "float") else F.lit(False)
        number = none.cast("double") if text else F.when(~nan, F.col(name).cast("double"))
        measures.append(F.struct(
            F.lit(name).alias("column"), F.count_if(F.col(name).isNull()).alias("nulls"), F.count_if(nan).alias("nans"),
            F.min(number).alias("min"), F.max(number).alias("max"), F.avg(number).alias("mean"), F.stddev_samp(number).alias("stddev"),
            (F.max(F.char_length(name)) if text else none).cast("int").alias("max_length")))
        values.append(F.struct(F.lit(name).alias("column"), number.alias("number"), (F.col(name) if text else none.cast("string")).alias("text")))
    different = (history.select(F.inline(F.array(*values))).filter("number is not null or text is not null").distinct()
                 .groupBy("column").agg(F.count(F.lit(1)).alias("different")))
    profile = history.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))
    return profile.join(different, "column", "left").select(
        "column", "nulls", "nans", F.coalesce("different", F.lit(0)).alias("distinct_values"), "min", "max", "mean", "stddev", "max_length")
