"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before kept.  ``run`` writes every stage's result as Parquet and reads it back,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import queries
from retention.llm.exact_dedup import collapsed, exact_duplicates
from retention.llm.near_dedup import near_duplicates
from retention.llm.packing import pack_documents
from retention.llm.toxicity import fit_toxicity, label_sample, score_toxicity
from retention.llm.word_repeats import remove_repeated_passages
from retention.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from their labels, accepts."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~queries.held_out())
    score = "toxicity score of the text"  # no name that a table would have
    scored = score_toxicity(docs, fit_toxicity(label_sample(docs, labels)), score_col=score)
    return scored.filter(F.col(score) < queries.TOXIC).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the smallest id."""
    kept = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    digest = "digest of the text"
    texts = docs.withColumn(digest, F.sha2(collapsed(F.col("text")), 256))
    same = texts["doc_id"].eqNullSafe(kept["kept_id"]) & (texts[digest] == kept["kept_text"])
    return texts.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that stand earlier in the corpus."""
    found = remove_repeated_passages(docs, rest=F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))))
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return found.select(*(new.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return pack_documents(docs, queries.tokenizer("byte_bpe_50k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    queries.share_package(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
