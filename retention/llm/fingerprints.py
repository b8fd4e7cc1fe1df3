"""Mergeable fingerprints of documents, from DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.blocks import id_blocks

#: Words in a shingle, and the share of all shingle hashes that is retained.
SHINGLE = 5
FRACTION = 1 / 8
#: Blocks of neighbouring ids; bounds the table of their first ids.
BLOCKS = 4096


def fingerprint(text: Column, shingle: int = SHINGLE, fraction: float = FRACTION) -> Column:
    """Every shingle hash below a fixed fraction of all hashes, in order.

    As the threshold is the same for all texts, fingerprints can be merged and
    compared however unequal the texts' sizes are.  A text of which no hash is
    below keeps its smallest one; a text of fewer words than a shingle has one
    shingle, and a text without words an empty fingerprint.
    """
    words = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    last = int(-(2**63) + fraction * 2**64)

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - shingle)
        return F.when(F.size(words) >= shingle, F.transform(
            starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(shingle))))).when(
            F.size(words) > 0, F.array(F.xxhash64(F.array_join(words.cast("array<string>"), " ")))).otherwise(
            F.array().cast("array<long>"))

    def kept(all_hashes: Column) -> Column:
        low = F.filter(all_hashes, lambda h: h < last)
        return F.when((F.size(low) > 0) | (F.size(all_hashes) == 0), F.array_sort(F.array_distinct(low))).otherwise(
            F.array(F.array_min(all_hashes)))

    return _let(_let(words, hashes), kept)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too,
    from 0 to 1; two empty fingerprints are alike."""
    least = F.least(F.size(one), F.size(other))
    return F.when(least > 0, F.size(F.array_intersect(one, other)) / least).otherwise(
        (F.size(one) == F.size(other)).cast("double"))


def with_next(documents: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add ``next``, a struct of ``columns`` in the row with the next larger id;
    after the last row comes the first.

    Rows are dealt into blocks of neighbouring ids.  Every block's first row
    also goes to the block before, so no window spans more than a block.
    """
    blocks = id_blocks(documents, id_col, BLOCKS)
    order = F.coalesce(F.col(id_col), F.lit(2**63 - 1))
    firsts = blocks.groupBy("block").agg(F.min(order).alias("first_id"))
    # At most BLOCKS rows: small enough for one window and for each task.
    around = Window.orderBy("block")
    firsts = firsts.select("block", "first_id", F.coalesce(F.lag("block").over(around), F.max("block").over(
        around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    guests = blocks.join(F.broadcast(firsts), ["block"]).filter(order == F.col("first_id")).drop("first_id", "block")
    together = blocks.withColumn("guest", F.lit(False)).unionByName(
        guests.withColumnRenamed("before", "block").withColumn("guest", F.lit(True)))
    following = Window.partitionBy("block").orderBy("guest", order)
    return together.withColumn("next", F.lead(F.struct(*columns)).over(following)).filter(~F.col("guest")).drop("guest", "block")


def edited_text(text: Column, following: Column) -> Column:
    """The text with its last quarter of characters replaced by as many from
    the start of the following text, or all of it."""
    size = F.char_length(text)
    quarter = F.floor(size / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), size - quarter), F.substring(following, F.lit(1), quarter))


def hex_list(hashes: Column) -> Column:
    """Hashes as text: sixteen hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
