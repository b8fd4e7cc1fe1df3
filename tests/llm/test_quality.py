"""The byte network: slopes, whole texts, and accuracy on unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from retention.llm import quality
from tests.conftest import data_dir


def test_slopes_match_small_changes():
    draw = np.random.default_rng(1)
    network = {name: x.astype(np.float64) for name, x in quality._start(draw).items()}
    texts, good = pa.array(["short", "A longer text! " * 9, "", "été " * 20]), np.array([1.0, 0, 1, 0])
    blocks, offsets = quality._blocks(texts)

    def loss() -> float:
        p = quality.score_texts(texts, network)
        return float(-np.log(np.where(good > 0, p, 1 - p)).mean())

    for name, slope in quality._slopes(blocks, offsets, good, network).items():
        for at in {tuple(np.unravel_index(np.abs(slope).argmax(), slope.shape)), tuple(0 for _ in slope.shape)}:
            before, change = network[name][at], []
            for step in (1e-3, -1e-3):
                network[name][at] = before + step
                change.append(loss())
            network[name][at] = before
            assert abs((change[0] - change[1]) / 2e-3 - slope[at]) < 1e-3


def test_every_part_of_a_text_counts(monkeypatch):
    network = quality._start(np.random.default_rng(2))
    texts = ["", "x", "plain words " * 400, "plain words " * 400 + "@#%&" * 8, "é" * 31, "plain words " * 3]
    together = quality.score_texts(pa.array(texts), network)
    assert together[2] != together[3]
    monkeypatch.setattr(quality, "RANGE", 7)
    assert np.allclose(together, quality.score_texts(pa.array(texts), network))
    assert np.allclose(together, [quality.score_texts(pa.array([text]), network)[0] for text in texts])


def test_unseen_texts_are_told_apart(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    tested = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    network = quality.fit_quality(documents, labels.filter(~tested))
    rows = quality.score_quality(documents, network).join(labels.filter(tested), "doc_id").select("quality", "score").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.95
    assert np.mean(np.array(good) >= 0.3) > 0.95


def test_odd_rows(spark, monkeypatch):
    """Made-up rows: null and repeated ids, null texts, clashing columns."""
    monkeypatch.setattr(quality, "STEPS", 5)
    draw = random.Random(4)
    rows = [(i % 9 or None, draw.choice([None, "", "good text", "bad!!"]), 5.0) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, good double")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (4, 7)], "doc_id long, quality int")
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels)).collect()
    assert len(scored) == 40 and all(0 <= r.score <= 1 and r.good == 5 for r in scored)
    assert len({r.score for r in scored if not r.text}) == 1
    none = quality.fit_quality(documents, labels.limit(0))
    assert {r.score for r in quality.score_quality(documents, none).collect()} == {0.5}
    assert quality.score_quality(documents.limit(0), none).collect() == []


def test_equal_texts_score_the_same_in_any_company():
    draw = np.random.default_rng(1)
    network = quality._start(draw)
    network["weights"] = draw.normal(size=network["weights"].shape).astype(np.float32)
    scores = [quality.score_texts(pa.array(["", "good text"] * n), network, digits=4) for n in range(1, 60)]
    assert len(set(np.concatenate(scores))) == 2
