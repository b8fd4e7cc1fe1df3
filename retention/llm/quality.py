"""Quality of texts from a small convolutional network over their bytes.

A text is cut into blocks of 16 bytes, and each two neighbouring blocks are a
chunk, so chunks overlap by half and cover the whole text.  Every byte stands
for a few learned numbers.  Learned filters respond to each chunk, the
strongest response of each filter in the text counts, and a weighted sum of
these gives the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.arrays import flat_utf8
from retention.llm.wordlists import slices

#: Labelled texts to learn from; those with the smallest hashed ids are taken.
SAMPLE = 4000
#: Longer texts are not learned from; they are scored like all others.
SAMPLE_BYTES = 20_000
#: Learning steps, and the texts that each of them looks at.
STEPS = 1000
BATCH = 32
RATE = 0.003

BLOCK = 16
#: Numbers that stand for a byte.
CODE = 8
FILTERS = 48
#: Blocks that filters respond to at a time.
RANGE = 16_384

#: The network's parameters by name: codes of bytes, filters for a chunk's first
#: and second block, their thresholds, and the weights of the final sum.
Network = dict[str, np.ndarray]
_SHAPES = {"codes": (256, CODE), "filters": (2, BLOCK * CODE, FILTERS), "thresholds": (FILTERS,), "weights": (FILTERS,), "base": (1,)}


def _start(draw: np.random.Generator) -> Network:
    spread = {"codes": 0.3, "filters": (BLOCK * CODE) ** -0.5, "thresholds": 0, "weights": 0.3, "base": 0}
    return {name: draw.normal(0, spread[name], shape).astype(np.float32) for name, shape in _SHAPES.items()}


def _blocks(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts in blocks of bytes, and the first block of each.  Zero bytes fill
    up the last block; every text has two blocks at least."""
    data, places = flat_utf8(text)
    offsets = np.zeros(len(places), np.int64)
    np.cumsum(np.maximum(2, -(-np.diff(places) // BLOCK)), out=offsets[1:])
    padded = np.zeros(offsets[-1] * BLOCK, np.uint8)
    for start, low, high in zip((offsets * BLOCK).tolist(), places[:-1].tolist(), places[1:].tolist()):
        padded[start:start + high - low] = data[low:high]
    return padded.reshape(-1, BLOCK), offsets


def _responses(blocks: np.ndarray, offsets: np.ndarray, network: Network) -> np.ndarray:
    """How strongly each filter responds to each chunk, by its first block."""
    codes = network["codes"][blocks].reshape(len(blocks), -1)
    first, second = network["filters"]
    found = (codes[:-1] @ first) + (codes[1:] @ second)
    ends = offsets[(offsets > 0) & (offsets < len(blocks))]
    found[ends - 1] = -np.inf  # a chunk never crosses texts
    return found


def _probabilities(strongest: np.ndarray, network: Network, digits: int | None = None) -> np.ndarray:
    total = np.maximum(strongest + network["thresholds"], 0) @ network["weights"] + network["base"]
    if digits is not None:
        total = total.astype(np.float64).round(digits)
    return 1 / (1 + np.exp(-np.clip(total.astype(np.float64), -500, 500)))


def score_texts(text: pa.Array, network: Network, digits: int | None = None) -> np.ndarray:
    """The probability of each text to be good.

    Sums of 32-bit numbers differ in their last digits with the texts that are
    scored together.  With the log odds rounded to some ``digits``, equal texts
    score the same.
    """
    blocks, offsets = _blocks(text)
    strongest = np.full((len(text), FILTERS), -np.inf, np.float32)
    for low in range(0, len(blocks) - 1, RANGE):
        high = min(low + RANGE, len(blocks) - 1)
        found = _responses(blocks[low:high + 1], offsets - low, network)
        begin, end = np.searchsorted(offsets, low, side="right") - 1, np.searchsorted(offsets[:-1], high)
        best = np.maximum.reduceat(found, np.maximum(offsets[begin:end] - low, 0))
        strongest[begin:end] = np.maximum(strongest[begin:end], best)
    return _probabilities(strongest, network, digits)


def _slopes(blocks: np.ndarray, offsets: np.ndarray, good: np.ndarray, network: Network) -> Network:
    """How the mean log loss of a few texts changes with each parameter."""
    found = _responses(blocks, offsets, network)
    place = np.stack([low + found[low:high - 1].argmax(0) for low, high in zip(offsets[:-1], offsets[1:])])
    strongest = np.take_along_axis(found, place, 0)
    error = ((_probabilities(strongest, network) - good) / len(good)).astype(np.float32)
    active = strongest + network["thresholds"] > 0
    at_filter = error[:, None] * network["weights"] * active
    chunks = np.stack([blocks[place], blocks[place + 1]])  # only the strongest chunk of each filter matters
    codes = network["codes"][chunks].reshape(*chunks.shape[:3], -1)
    at_codes = np.einsum("tf,bkf->btfk", at_filter, network["filters"]).reshape(-1, CODE)
    slopes = {"filters": np.einsum("tf,btfk->bkf", at_filter, codes), "thresholds": at_filter.sum(0),
              "weights": error @ np.maximum(strongest + network["thresholds"], 0), "base": error.sum(keepdims=True),
              "codes": np.stack([np.bincount(chunks.ravel(), column, 256) for column in at_codes.T], 1)}
    return slopes


def train(text: pa.Array, good: np.ndarray) -> Network:
    """Learn from labelled texts by gradient steps of adapted size (Adam)."""
    draw = np.random.default_rng(7)
    network = _start(draw)
    mean, square = ({name: np.zeros(shape) for name, shape in _SHAPES.items()} for _ in range(2))
    blocks, offsets = _blocks(text)
    order = np.zeros(0, np.int64)
    for step in range(1, STEPS + 1):
        if not len(order):
            order = draw.permutation(len(good))
        chosen, order = order[:BATCH], order[BATCH:]
        part = [blocks[offsets[i]:offsets[i + 1]] for i in chosen]
        slopes = _slopes(np.concatenate(part), np.cumsum([0, *map(len, part)]), good[chosen], network)
        for name, slope in slopes.items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.001 * (slope**2 - square[name])
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
            network[name] = (network[name] - RATE * change).astype(np.float32)
    return network


def fit_quality(documents: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality",
                id_col: str = "doc_id", size: int = SAMPLE) -> Network:
    """Learn from at most ``size`` labelled texts of at most ``SAMPLE_BYTES``.

    One task trains on this bounded sample.  Labels other than 0 and 1 are
    left out.  Without any labels, every text will score 0.5.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("good")).orderBy(F.xxhash64("id"), "id").limit(size))
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").filter(F.octet_length("text") <= SAMPLE_BYTES)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if sum(map(len, found)):
            rows = pa.Table.from_batches(found)
            network = train(rows["text"].combine_chunks(), rows["good"].to_numpy())
            yield pa.record_batch([list(network), [x.ravel().tolist() for x in network.values()]], ["name", "numbers"])

    rows = sample.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text", "good").select("text", "good")
    learned = rows.mapInArrow(learn, "name string, numbers array<double>").collect()
    if not learned:
        return {name: np.zeros(shape, np.float32) for name, shape in _SHAPES.items()}
    return {row.name: np.array(row.numbers, np.float32).reshape(_SHAPES[row.name]) for row in learned}


def score_quality(documents: DataFrame, network: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a text is good, from 0 to 1.

    Only the text is read, and all of it.  Null and empty texts are scored as
    zero bytes.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [score_texts(part.column(0), network, digits=4) for part in slices(pa.record_batch([text], ["text"]), "text")]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return documents.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))
