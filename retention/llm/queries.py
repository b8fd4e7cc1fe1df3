"""Queries over a folder of corpus tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.llm import fingerprints
from retention.llm.byte_repeats import remove_repeated_bytes
from retention.llm.collocations import collocations
from retention.llm.exact_dedup import collapsed, exact_duplicates
from retention.llm.licenses import scan_licenses
from retention.llm.near_dedup import near_duplicates
from retention.llm.packing import pack_documents
from retention.llm.periodic_runs import periodic_runs
from retention.llm.quality import fit_quality, score_quality
from retention.llm.sentencepieces import encode_documents
from retention.llm.toxicity import fit_toxicity, label_sample, score_toxicity
from retention.llm.word_repeats import remove_repeated_passages

#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Score from which a document counts as good.
GOOD = 0.3


def share_package(spark: SparkSession) -> None:
    """Let Python workers find this package where the driver found it."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read on the driver and sent with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sentencepiece_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and decoded text."""
    encoded = encode_documents(_table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier ones."""
    found = remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def held_out() -> Column:
    """Documents whose labels are never learned from: a third of all."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = fit_toxicity(label_sample(documents, labels.filter(~held_out())))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json", tokenizer_dir).decode())


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version of it, with their
    likeness and that of the next document, to judge how well they tell apart."""
    texts = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = fingerprints.with_next(texts.withColumn("print", fingerprints.fingerprint(F.col("text"))), ["text", "print"])
    edited = pairs.withColumn("edited", fingerprints.edited_text(F.col("text"), F.col("next.text")))
    prints = edited.withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return prints.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.hex_list(F.col("print")).alias("fingerprint"),
        fingerprints.hex_list(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next.print")).alias("near_next"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    found = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    words = F.trim(collapsed(F.col("kept")))  # joined by one space
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    return collocations(_table(spark, tables_dir, "documents"))


def strongest_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the one with the
    most periods, and digests of all runs and of the text without them."""
    found = periodic_runs(documents.select("doc_id", "text"))
    runs = F.col("repeats.runs")
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce(runs, F.get(runs, 0), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform(runs, lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (found.withColumns({"best": best, "lines": F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")})
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2("lines", 256).alias("runs_sha256"), F.sha2("repeats.collapsed", 256).alias("collapsed_sha256")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document; labels of a fifth are never learned from."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    tested = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = fit_quality(documents, labels.filter(~tested))
    return score_quality(documents.select("doc_id", "text"), network).select(
        "doc_id", tested.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
