"""Words of a batch of texts as an Arrow column, compared by their own bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from retention.llm.arrays import flat_utf8

#: Bytes of text that are split at a time (a longer text is split alone).
SLICE_BYTES = 3_000_000


class WordList(NamedTuple):
    """``words`` of all texts in order, as bytes; ``offsets`` of each text's
    first word (one more than texts); ``piece`` numbers the stretch of text
    that a word stands in."""

    words: pa.Array
    offsets: np.ndarray
    piece: np.ndarray


def split_words(text: pa.Array, blanks: np.ndarray, breaks: np.ndarray | None = None,
                lower: np.ndarray | None = None) -> WordList:
    """Split texts where ``blanks`` has the byte.

    A new piece starts with every text and after every byte in ``breaks``,
    which must be blanks too.  ``lower`` maps bytes before anything else.
    """
    data, offsets = flat_utf8(text)
    if lower is not None:
        data = lower[data]
    blank = blanks[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1] | border[1:-1]
    closes[:-1] &= blank[1:] | border[1:-1]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[~blank])])
    new_piece = border[:-1] if breaks is None else border[:-1] | breaks[data]
    return WordList(words, np.searchsorted(starts, offsets), np.cumsum(new_piece, dtype=np.int32)[starts])


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``SLICE_BYTES`` together."""
    _, offsets = flat_utf8(batch.column(text))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high
