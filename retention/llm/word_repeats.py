"""Removing passages that stand earlier in the corpus.

Every document is parsed greedily against the text before it, as in relative
Lempel-Ziv compression.  Blocks of documents are the references; their index is
the hashed windows of ``repeats``.  A factor is a longest run of words that can
be copied from earlier text a window at a time; where one factor ends, windows
across the boundary are looked up like all others, so none is missed.  Factors
of at least a window become the spans to remove.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from retention.llm.arrays import Words, covered, expand, flat_utf8, text_column, words_of
from retention.llm.repeats import Rules, remove_repeats

#: Words in a passage that counts as a repeat.
WINDOW = 20


class _Parsed(NamedTuple):
    tokens: np.ndarray
    offsets: np.ndarray
    words: Words
    data: np.ndarray
    lines: np.ndarray  # first byte of each text


def _parse(text: pa.ChunkedArray) -> _Parsed:
    data, offsets = flat_utf8(text)
    words = words_of(data, offsets)
    return _Parsed(words.codes, words.offsets, words, data, offsets)


def _factors(first: np.ndarray, last: np.ndarray, window: int, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end of each factor: windows that start one after the other
    extend it by a word each."""
    starts = np.unique(expand(first, last))
    if not len(starts):
        return starts, starts
    document = np.searchsorted(offsets, starts, side="right")
    new = np.append(True, (np.diff(starts) > 1) | (np.diff(document) > 0))
    at = np.flatnonzero(new)
    return starts[at], starts[np.append(at[1:], len(starts)) - 1] + window


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text", rest: Column | None = None) -> DataFrame:
    """Cut every word in a passage of ``window`` words that also starts earlier:
    in a document with a smaller id, or before it in the same document.

    Words are runs of anything but ASCII white space.  Returns for each row
    ``doc_id``, ``n_words``, ``kept`` (the text without these passages, and
    otherwise byte for byte as it was, with its line breaks and indentation),
    ``factors`` (start and length in words, may overlap), ``n_removed`` and
    ``rest``, the column given under that name.  A null text has no words.
    Rows without an id come last; rows that share an id count as documents one
    after the other, ordered by text.  An empty table gives an empty result.
    """
    def result(parsed: _Parsed, rows: pa.Table, first: np.ndarray, last: np.ndarray) -> pa.Table:
        words, offsets = parsed.words, parsed.offsets
        starts, ends = _factors(first, last, window, offsets)
        cut = covered(len(words.codes), starts, ends)
        # White space goes only between two words that both go.
        first_word = np.zeros(len(cut) + 1, bool)
        first_word[offsets] = True
        follows = np.append(cut[1:], False)[:len(cut)] & ~first_word[1:]
        until = np.where(follows, np.append(words.starts[1:], 0)[:len(cut)], words.ends)
        gone = np.append(0, np.cumsum(np.where(cut, until - words.starts, 0)))
        data = parsed.data[~covered(len(parsed.data), words.starts[cut], until[cut])]
        lines = parsed.lines - gone[offsets]
        spans = np.searchsorted(starts, offsets)
        base = np.repeat(offsets[:-1], np.diff(spans))
        factors = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - starts)], ["start", "length"])
        removed = np.append(0, np.cumsum(cut))[offsets]
        return pa.table({
            "doc_id": rows["given_id"], "n_words": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(removed)),
            "kept": text_column(data, lines), "factors": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), factors),
            "rest": rows["rest"]})

    kind = "int" if rest is None else documents.select(rest.alias("rest")).schema["rest"].dataType.simpleString()
    return remove_repeats(
        documents, Rules(window, 6, True, _parse, result),
        "doc_id long, n_words long, n_removed long, kept string, "
        f"factors array<struct<start: long, length: long>>, rest {kind}", id_col, text_col, rest)
