"""Exact ranking within groups without funnelling a large group into one task.

A window ``row_number() over (partition by model order by score)`` puts every
row of a model into a single task.  That is used only when a count shows
every group is small enough for one task.  Otherwise the rows are
range-partitioned on (group, order), so one group may span many tasks, and
each row's rank is its position inside its range partition plus the number
of rows of its group in earlier partitions:

1. ``repartitionByRange`` on the group and order columns, then sort within
   partitions;
2. ``checkpoint`` the result, because range boundaries come from sampling
   and every later branch must see the same partitions (it also cuts the
   lineage, so a lost executor recomputes from the checkpoint);
3. read each row's position in its partition from
   ``monotonically_increasing_id`` (partition index in the upper bits, row
   index in the lower 33 bits) and count rows per (partition, group);
4. prefix-sum those counts per group - a table bounded by the number of
   partitions plus the number of groups - and join it back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.session import ensure_checkpoint_dir, materialize

# Above this many (partition, group) rows the offset table is joined with a
# shuffle instead of being broadcast.
BROADCAST_OFFSET_ROWS = 100_000

# Groups of at most this many rows are ranked with a window per group: one
# task then holds a bounded number of rows.  Larger groups use the
# range-partitioned path.
WINDOW_RANK_ROWS = 1_000_000

_PART = "__part"
_POS = "__pos"


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", size_col: str | None = None,
                num_partitions: int | None = None,
                window_limit: int = WINDOW_RANK_ROWS, stored: bool = False) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order within each group (end it with a unique
    key) for the ranks to be reproducible; they then do not depend on the
    number or contents of partitions.  ``size_col`` adds the group's row
    count.  Group keys may be NULL; NULL keys form their own group.

    The input is checkpointed first, so it is computed once however many
    passes follow; ``stored`` says that it was read from storage and needn't be.  The group sizes are counted (a partial aggregation);
    when the largest group has at most ``window_limit`` rows a window per
    group ranks them, otherwise the range-partitioned path below does.
    """
    df = df if stored else materialize(df)
    groups = list(group_cols)
    largest = df.groupBy(*groups).count().agg(F.max("count")).collect()[0][0] or 0
    if largest <= window_limit:
        by_group = Window.partitionBy(*groups)
        extra = [F.count(F.lit(1)).over(by_group).cast("long").alias(size_col)] if size_col else []
        return df.select("*", F.row_number().over(by_group.orderBy(*order)).cast("long").alias(rank_col),
                         *extra)
    return _rank_by_ranges(df, groups, order, rank_col, size_col, num_partitions)


def _rank_by_ranges(df: DataFrame, groups: list[str], order: Sequence[Column], rank_col: str,
                    size_col: str | None, num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data; it only merges adjacent ranges, so the
    # partitions stay in (group, order) order.
    ranged = (df.repartitionByRange(num_partitions, *sort_keys) if num_partitions
              else df.repartitionByRange(*sort_keys))
    ranged = materialize(ranged.sortWithinPartitions(*sort_keys))
    part = F.spark_partition_id()
    positioned = ranged.select(
        "*", part.alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_POS))

    sizes = positioned.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first"))
    by_group = Window.partitionBy(*groups).orderBy(_PART)
    keys = [F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)]
    offsets = sizes.select(
        F.col(_PART).alias("__opart"), *keys, "__first",
        F.coalesce(F.sum("__n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__before"),
        *([F.sum("__n").over(Window.partitionBy(*groups)).alias("__size")] if size_col else []))
    # The offset table has at most (partitions + groups) rows.  When that is
    # small it is fetched once and broadcast; otherwise it is materialised
    # and joined with a shuffle.
    head = offsets.limit(BROADCAST_OFFSET_ROWS + 1).collect()
    if len(head) <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(spark.createDataFrame(head, offsets.schema))
    else:
        offsets = materialize(offsets)

    cond = F.col(_PART) == F.col("__opart")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    joined = positioned.join(offsets, cond, "inner")
    rank = (F.col(_POS) - F.col("__first") + F.col("__before") + F.lit(1)).cast("long")
    extra = [F.col("__size").cast("long").alias(size_col)] if size_col else []
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(rank_col), *extra)


def rank_by_risk(scores: DataFrame, group_cols: Sequence[str] = ("model_name",),
                 score_col: str = "score", id_col: str = "customer_id",
                 rank_col: str = "rank", size_col: str | None = None,
                 window_limit: int = WINDOW_RANK_ROWS, stored: bool = False) -> DataFrame:
    """Riskiest first: score descending, ties broken by id ascending."""
    return rank_within(scores, group_cols,
                       [F.col(score_col).desc_nulls_last(), F.col(id_col).asc()],
                       rank_col=rank_col, size_col=size_col, window_limit=window_limit, stored=stored)
