"""Feature engineering: the ordered feature vector, scaling by the sample
standard deviation (no centring) and frequency coding of categories.

Scaling is fitted once on the training rows and applied unchanged to any
other rows, so a customer's features never depend on the rest of its batch.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention import FEATURES
from retention.operators.ranking import rank_within


def assemble_features(df: DataFrame, features=FEATURES, id_col: str = "customer_id") -> DataFrame:
    """customer_id and the features as an ordered array of doubles."""
    return df.select(id_col, F.array(*[F.col(f).cast("double") for f in features]).alias("features"))


def feature_stages(features=FEATURES, raw_col: str = "raw_features",
                   scaled_col: str = "features", handle_invalid: str = "error"):
    """Assembler and scaler stages: divide each feature by its sample
    standard deviation without centring (a constant feature becomes 0)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=raw_col, handleInvalid=handle_invalid)
    scaler = StandardScaler(inputCol=raw_col, outputCol=scaled_col, withMean=False, withStd=True)
    return [assembler, scaler]


def fit_feature_scaling(train: DataFrame, features=FEATURES) -> PipelineModel:
    """Fit the assembler and scaler on ``train`` (one aggregation pass)."""
    return Pipeline(stages=feature_stages(features)).fit(train.select(*features))


def apply_feature_scaling(model: PipelineModel, df: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """customer_id and scaled features as an array of doubles."""
    return model.transform(df).select(id_col, vector_to_array("features").alias("features"))


def scale_features(train: DataFrame, apply_to: DataFrame | None = None,
                   id_col: str = "customer_id") -> DataFrame:
    """Scale ``apply_to`` (default: ``train``) with statistics of ``train``."""
    model = fit_feature_scaling(train)
    return apply_feature_scaling(model, train if apply_to is None else apply_to, id_col)


def index_categories(df: DataFrame, columns=("location", "company")) -> DataFrame:
    """Frequency codes per column: 0 for the most frequent non-null value,
    ties ordered by the value ascending (code-point order).

    Near-unique columns such as addresses have about one value per row, so
    the code is an exact distributed rank over (column, -n, value) rather
    than a single-task window or a driver-side dictionary.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    counts = (df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = rank_within(counts, ["column"], [F.col("n").desc(), F.col("value").asc()], rank_col="__r")
    return ranked.select("column", "value", "n", (F.col("__r") - F.lit(1)).cast("int").alias("code"))


#: Code tables of at most this many bytes are broadcast to the join.
BROADCAST_BYTES = 32_000_000


def code_table_sizes(codes: DataFrame) -> dict[str, int]:
    """Bytes of the code table of each column (one row per column)."""
    size = F.sum(F.octet_length("value") + 16).alias("bytes")
    return {r["column"]: r["bytes"] for r in codes.groupBy("column").agg(size).collect()}


def attach_codes(df: DataFrame, codes: DataFrame, column: str, code_col: str, size: int) -> DataFrame:
    """Join the frequency code of ``column`` onto ``df``.

    A column with a hot value (one company may hold a large share of rows)
    would put all those rows in one task of a shuffle join, so a code table
    of checked, bounded size is broadcast instead; a larger one (near-unique
    values such as addresses, which have no hot value) is shuffle-joined,
    with adaptive skew-join splitting as the fallback.  ``size`` is the table's
    size in bytes (see :func:`code_table_sizes`).
    """
    table = codes.filter(F.col("column") == column).select(
        F.col("value").alias(column), F.col("code").alias(code_col))
    return df.join(F.broadcast(table) if size <= BROADCAST_BYTES else table, column, "left")
