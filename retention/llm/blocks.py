"""Splitting a table into blocks of consecutive ids."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The id that rows without one are ordered by: after all others.
LAST_ID = 2**63 - 1


def id_blocks(rows: DataFrame, id_col: str, count: int, block_col: str = "block") -> DataFrame:
    """Number blocks of about equally many rows, so that every id in a block
    is smaller than every id in later blocks.  Rows without an id come last.

    Only ``count - 1`` quantiles of the ids reach the driver.
    """
    order = F.coalesce(F.col(id_col).cast("double"), F.lit(float(LAST_ID)))
    shares = [i / count for i in range(1, count)]
    cuts = rows.select(order.alias("id")).approxQuantile("id", shares, 0.2 / count) if shares else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        return rows.withColumn(block_col, F.lit(0))
    helper = f"{block_col}_order"
    cut = Bucketizer(splits=splits, inputCol=helper, outputCol=block_col)
    return cut.transform(rows.withColumn(helper, order)).drop(helper).withColumn(
        block_col, F.col(block_col).cast("int"))


def text_bytes(rows: DataFrame, text_col: str) -> int:
    """Bytes of all texts together."""
    return rows.select(F.sum(F.octet_length(text_col))).first()[0] or 0
