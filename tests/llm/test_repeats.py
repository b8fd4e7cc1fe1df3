"""Removal of repeated byte strings and passages against plain definitions."""

from __future__ import annotations

import random
import re

import pytest

from corpus_pipeline import cut_repeated_passages
from retention.llm import repeats
from retention.llm.byte_repeats import remove_repeated_bytes
from retention.llm.word_repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, kept string, block int"


def corpus(seed: int) -> list[tuple]:
    """Made-up texts that share passages, copies, repeated lines and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["ab", "the", "of", "été", "x", "longer-word", "日本", "to", "in"] + [f"w{i}" for i in range(60)]
    passages = [" ".join(draw.choices(vocabulary, k=draw.randint(5, 40))) for _ in range(6)]
    texts: list[str | None] = [None, "", " ", "\n\t ", "short", "a" * 300, "a" * 120, "ab " * 90]
    for _ in range(70):
        parts = [draw.choice(passages) if draw.random() < 0.4 else " ".join(draw.choices(vocabulary, k=draw.randint(1, 30)))
                 for _ in range(draw.randint(1, 6))]
        texts.append(draw.choice([" ", "\n", "  "]).join(parts))
    texts += draw.choices(texts, k=15)
    draw.shuffle(texts)
    return [(i * 7 - 40, text, "clash", i) for i, text in enumerate(texts)]


def cut_bytes(rows: list[tuple], window: int) -> dict:
    seen: set[bytes] = set()
    out = {}
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        windows = [data[i:i + window] for i in range(len(data) - window + 1)]
        cut = {i + j for i, w in enumerate(windows) if w in seen for j in range(window)}
        seen.update(windows)
        out[doc_id] = (len(data), len(cut), sum(i - 1 not in cut for i in cut), bytes(b for i, b in enumerate(data) if i not in cut))
    return out


def cut_words(rows: list[tuple], window: int) -> dict:
    seen: set[tuple] = set()
    out = {}
    for doc_id, text, *_ in sorted(rows):
        found = list(re.finditer(r"[^\x20\x09-\x0D]+", text or ""))
        words = [w[0] for w in found]
        cut: set[int] = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            cut |= set(range(i, i + window)) if passage in seen else set()
            seen.add(passage)
        kept, end = "", 0
        for i in sorted(cut):
            kept += "" if i - 1 in cut else (text or "")[end:found[i].start()]
            end = found[i].end()
        out[doc_id] = (len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut), kept + (text or "")[end:])
    return out


@pytest.mark.parametrize("block_bytes", [700, 12_000_000])
def test_repeated_bytes_and_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", block_bytes * 3)
    rows = corpus(5)
    documents = spark.createDataFrame(rows, SCHEMA)
    found = remove_repeated_bytes(documents, 50).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.length for s in r.removed), len(r.removed), bytes(r.kept)) for r in found} == cut_bytes(rows, 50)
    found = remove_repeated_passages(documents, 20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join(r.kept.split()), r.kept) for r in found} == cut_words(rows, 20)


def test_rows_without_id_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(30))
    documents = spark.createDataFrame([(None, text), (3, text), (3, text), (None, None)], "doc_id long, text string")
    kept = sorted((r.doc_id is None, len(r.kept)) for r in remove_repeated_bytes(documents).collect())
    assert kept == [(False, len(text)), (False, len(text)), (True, 0), (True, 0)]
    kept = sorted((r.doc_id is None, r.kept) for r in remove_repeated_passages(documents).collect())
    assert kept == [(False, ""), (False, text), (True, ""), (True, "")]
    assert remove_repeated_bytes(documents.limit(0)).count() == 0
    assert remove_repeated_passages(documents.limit(0)).count() == 0


def test_cut_texts_keep_their_layout(spark):
    passage = " ".join(f"word{i}" for i in range(25))
    code = "def f():\n\n    return 1\t# one\n"
    documents = spark.createDataFrame([(1, f"{passage}\n"), (2, code), (3, f"First.\n\n{passage}\n\n  Last.\n")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in cut_repeated_passages(spark, documents, "").collect()}
    assert found == {1: f"{passage}\n", 2: code, 3: "First.\n\n\n\n  Last.\n"}
