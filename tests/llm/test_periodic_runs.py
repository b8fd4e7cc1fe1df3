"""Runs of repeated words against their plain definition."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from retention.llm.periodic_runs import periodic_runs, runs_of


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch with a period, unless a smaller period fits it."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 7)), max_size=8))
def test_runs_of_sequences(parts):
    words = [word for part, times in parts for word in part * times]
    assert runs_of(words) == plain_runs(words)


def made_up_texts() -> list[str | None]:
    """Made-up texts, with repeated phrases, next to each other and apart."""
    draw = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 5, "a " * 6, "a\tb\n" * 4, "x " + "é 日本 " * 900, "  " * 7]
    for _ in range(150):
        words: list[str] = []
        while len(words) < draw.randint(1, 200):
            part = draw.choices(["the", "of", "a", *(f"w{i}" for i in range(30))], k=draw.randint(1, 9))
            words += part * draw.choice([1, 1, 1, 1, 2, 4, 5]) + part[:draw.randint(0, len(part))]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    return texts


def test_runs_of_texts(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic_runs(rows).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.text, row.runs) == (texts[row.doc_id], "clash")
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.repeats.n_words == len(words)
        assert [tuple(run) for run in row.repeats.runs] == runs
        assert row.repeats.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "text string")).collect() == []
