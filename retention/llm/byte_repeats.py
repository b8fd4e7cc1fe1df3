"""Removing byte strings that an earlier document has already.

The documents' suffixes are ordered only as far as the threshold, by
most-significant-digit passes: each pass splits the groups of the last one on
the next digit and leaves out what stands alone.  After the last digit, the
groups are exactly the repeated windows.  A digit is a hash of a part of the
window, so the passes are Spark exchanges of a few bytes for each suffix; see
``repeats`` for what they are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retention.llm.arrays import covered, flat_utf8, text_column
from retention.llm.repeats import Rules, remove_repeats

#: Length in bytes of a string that counts as a repeat.
WINDOW = 50


class _Bytes(NamedTuple):
    tokens: np.ndarray
    offsets: np.ndarray


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Cut every byte that a ``window``-byte string covers which also starts in
    a document with a smaller id.

    Returns for each row ``doc_id``, ``n_bytes``, ``kept`` (binary: a cut may
    split a character) and ``removed``, the maximal runs cut, as
    (start, length).  A null text counts as empty.  Rows without an id come
    after all others; rows that share an id don't count as earlier than each
    other.  An empty table gives an empty result.
    """
    def result(parsed: _Bytes, rows: pa.Table, first: np.ndarray, last: np.ndarray) -> pa.Table:
        data, offsets = parsed
        cut = covered(len(data), first, last + window)
        kept_before = np.append(0, np.cumsum(~cut))
        edges = cut.copy()
        edges[1:] &= ~cut[:-1]
        begins = offsets[:-1][np.diff(offsets) > 0]
        edges[begins] = cut[begins]
        starts = np.flatnonzero(edges)
        closing = np.ones(len(data), bool) & cut
        closing[:-1] &= ~cut[1:]
        closing[begins[1:] - 1] = cut[begins[1:] - 1]
        ends = np.flatnonzero(closing) + 1
        spans = np.searchsorted(starts, offsets)
        base = np.repeat(offsets[:-1], np.diff(spans))
        runs = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - starts)], ["start", "length"])
        return pa.table({
            "doc_id": rows["given_id"], "n_bytes": pa.array(np.diff(offsets)),
            "kept": text_column(data[~cut], kept_before[offsets], pa.binary()),
            "removed": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), runs)})

    rules = Rules(window, window // 2, False, lambda text: _Bytes(*flat_utf8(text)), result)
    return remove_repeats(
        documents, rules, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, length: long>>",
        id_col, text_col)
