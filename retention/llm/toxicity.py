"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.arrays import BYTE_CODES, NOT_ALPHANUMERIC, flat_utf8, mix, words_of
from retention.session import materialize

#: Labelled documents to learn from; those with the smallest hashed ids are taken.
SAMPLE = 20_000
#: Hashed terms, and how many of them, those that tell most, enter the model.
BUCKETS = 1 << 18
TERMS = 512
#: Terms are words and the first bytes of longer words, for inflected forms.
PREFIXES = (4, 5, 6)
#: Texts whose terms a task holds at a time; they take many times the texts' room.
SLICE = 250
#: Partitions of the sample; each training step runs a task on each.
PARTITIONS = 6
#: Pairwise interactions are learned through this many factors a term.
FACTORS = 4


class ToxicityModel(NamedTuple):
    """Place of each bucket's term in the model (-1: not in it), and the
    machine's intercept, linear weights and factors."""

    place: np.ndarray
    intercept: float
    linear: np.ndarray
    factors: np.ndarray


def _terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of all texts, and which text each belongs to."""
    data, offsets = flat_utf8(pc.utf8_lower(text))
    words = words_of(data, offsets, NOT_ALPHANUMERIC)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
    terms, documents = [words.codes], [document]
    code = np.zeros(len(words.codes), np.uint64)
    for i in range(max(PREFIXES)):
        longer = words.starts + i < words.ends
        code[longer] = mix(code[longer] + BYTE_CODES[data[words.starts[longer] + i]])
        if i + 1 in PREFIXES:
            terms.append(code[longer])
            documents.append(document[longer])
    return (np.concatenate(terms) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(documents)


def _present(text: pa.Array, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's terms once, in order: of all buckets or of the model's."""
    found = [np.zeros(0, np.int64)]
    for low in range(0, len(text), SLICE):
        terms, document = _terms(text.slice(low, SLICE))
        if place is not None:
            terms = place[terms]
            document, terms = document[terms >= 0], terms[terms >= 0]
        found.append(np.unique((document + low) * BUCKETS + terms))
    pairs = np.concatenate(found)
    return pairs % BUCKETS, pairs // BUCKETS


def _lists(values: np.ndarray, document: np.ndarray, count: int) -> pa.ListArray:
    offsets = np.searchsorted(document, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from a bounded table of labelled texts (see ``label_sample``).

    The terms that tell the classes apart best, by a chi-squared statistic of
    the number of texts that hold them, enter a factorization machine.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, document = _present(batch.column(0))
            yield pa.record_batch([_lists(found, document, batch.num_rows), batch.column(1)], ["terms", "label"])

    rows = materialize(labelled.filter(F.col(label_col).isin(0, 1)).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("double").alias("label"))
        .mapInArrow(terms, "terms array<int>, label double")).coalesce(PARTITIONS)
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < toxic < total:  # one class only: nothing to learn
        return ToxicityModel(np.full(BUCKETS, -1), 20.0 if toxic else -20.0, np.zeros(1), np.zeros((1, 1)))
    seen, hits = F.count("*").cast("double"), F.sum("label")
    excess = F.col("hits") - F.col("seen") * toxic / total
    best = (rows.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(seen.alias("seen"), hits.alias("hits"))
            .withColumn("tells", excess * excess / (F.col("seen") * (1 - F.col("seen") / (total + 1))))
            .orderBy(F.desc("tells"), "term").limit(TERMS).collect())
    place = np.full(BUCKETS, -1)
    place[[r.term for r in best]] = np.arange(len(best))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column(0)
            document = np.repeat(np.arange(len(terms)), np.diff(terms.offsets))
            found = place[terms.flatten()]
            dense = np.zeros((len(terms), len(best)))
            dense[document[found >= 0], found[found >= 0]] = 1
            offsets = pa.array(np.arange(len(terms) + 1) * len(best), pa.int32())
            yield pa.record_batch([pa.ListArray.from_arrays(offsets, dense.ravel()), batch.column(1)], ["features", "label"])

    table = rows.mapInArrow(features, "features array<double>, label double")
    machine = FMClassifier(featuresCol="features", labelCol="label", factorSize=FACTORS, stepSize=0.1, maxIter=60,
                           regParam=1e-4, seed=7, solver="adamW")
    model = machine.fit(materialize(table.select(array_to_vector("features").alias("features"), "label")))
    return ToxicityModel(place, float(model.intercept), model.linear.toArray(), model.factors.toArray())


def label_sample(documents: DataFrame, labels: DataFrame, size: int = SAMPLE, id_col: str = "doc_id") -> DataFrame:
    """Texts of at most ``size`` labelled documents, chosen by hashed id.

    ``size`` bounds the rows of (id, label) that are broadcast.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col("toxic").isNotNull()).select(id_col, "toxic")
              .orderBy(F.xxhash64(id_col), id_col).limit(size))
    return documents.select(id_col, "text").join(F.broadcast(chosen), id_col)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, from 0 to 1.

    Only the text is read.  Null and empty texts get the score of a text
    without any of the model's terms.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        terms, document = _present(text, model.place)
        values = np.full(len(text), model.intercept)
        values += np.bincount(document, model.linear[terms], len(text))
        for factor in model.factors.T:
            weight = factor[terms]
            values += (np.bincount(document, weight, len(text)) ** 2 - np.bincount(document, weight**2, len(text))) / 2
        return pa.array(1 / (1 + np.exp(-np.clip(values, -500, 500))))

    return documents.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))
