"""Exact deduplication by merging runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.session import materialize

#: Runs at the start, and how many of them meet in one node of each round.
RUNS = 64
FAN_IN = 4


def collapsed(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """For every row, which row of equal text stays: the one with the smallest id.

    Documents are dealt into ``runs``.  Each run keeps one entry for a digest
    (SHA-256 and length) with its smallest id and count.  In every round,
    ``fan_in`` neighbouring runs send their entries to the first of them, which
    merges them; Spark sorts the entries and spreads each run over tasks by
    digest.  The last run then holds every digest once.  Its answers go back to
    the runs and from there to the rows, so that no step gathers the copies of
    a text, however many there are.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null texts count as empty.  Of rows with the same id and
    text exactly one is kept; rows without an id come after all others.
    """
    text = collapsed(F.col(text_col))
    rows = materialize(documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"), F.monotonically_increasing_id().alias("row"))
        .withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int")))
    text_key = ["digest", "n_bytes"]
    entry = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first_runs = rows.groupBy("run", *text_key).agg(F.min(entry).alias("first"), F.count("*").alias("group_size"))
    merged, width = first_runs, 1
    while width < runs:
        width *= fan_in
        merged = merged.groupBy((F.col("run") - F.col("run") % width).alias("run"), *text_key).agg(
            F.min("first").alias("first"), F.sum("group_size").alias("group_size"))
    answers = first_runs.select("run", *text_key).join(merged.drop("run"), text_key)
    return rows.join(answers, ["run", *text_key]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
