"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from retention.llm import collocations as module
from retention.llm.collocations import collocations


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts: Counter = Counter()
    words: Counter = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i:i + k])) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    ranked: dict[str, list] = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < least:
            continue
        if len(phrase) == 2 and any(f >= least and 100 * f >= 50 * a for (other, longer), f in counts.items()
                                    if other == lang and len(longer) == 3 and phrase in (longer[:2], longer[1:])):
            continue
        score, _, l, r = min((1_000_000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k,
                              counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase)))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, words[lang], -score) for lang, found in ranked.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


def made_up_rows(seed: int) -> list[tuple]:
    """Made-up texts with common words, fixed phrases and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["the", "The", "of", "a", "ÉTÉ", "日本", "x y", "new", "york", "city"] + [f"w{i}" for i in range(25)]
    phrases = ["New York City", "of the", "a\tb  c", "the the the the", "red tape"]
    rows: list[tuple] = [(None, None), ("en", ""), ("en", " \n\t. "), ("en", "the " * 200), ("und", "red tape " * 9)]
    for _ in range(300):
        parts = [draw.choice(phrases) if draw.random() < 0.3 else draw.choice(vocabulary) for _ in range(draw.randint(1, 40))]
        rows.append((draw.choice(["en", "en", "en", "fr", None]), "".join(p + draw.choice([" ", " ", " ", ", ", "\n", "\t"]) for p in parts)))
    return rows


@pytest.mark.parametrize("stretch", [module.STRETCH, 50])
def test_phrases_match_a_plain_count(spark, monkeypatch, stretch):
    monkeypatch.setattr(module, "STRETCH", stretch)
    monkeypatch.setattr(module, "TASK_WORDS", 1000)
    rows = made_up_rows(3)
    documents = spark.createDataFrame([(*row, "clash", i) for i, row in enumerate(rows)], "lang string, text string, phrase string, n int")
    for top in (2000, 7):
        assert {tuple(r) for r in collocations(documents, top=top).collect()} == expected(rows, 10, top)


def test_counts_beyond_64_bits(spark, monkeypatch):
    a, l, r = 3_000_000_000_001, 4_000_000_000_003, 5_000_000_000_007
    counts = spark.createDataFrame([("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)], "lang string, phrase string, size int, n long")
    monkeypatch.setattr(module, "count_phrases", lambda *_: (counts, spark.createDataFrame([("en", l + r)], "lang string, n long")))
    assert [tuple(r) for r in collocations(None).collect()] == [("en", 1, "x y", a, l, r, l + r, 1_000_000 * a * a // (l * r))]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
