"""Text columns as flat numpy arrays, and rolling hashes over them.

Spark hands tasks Arrow batches; these helpers turn a batch of texts into one
array of tokens (bytes or hashed words) with document offsets, so that every
window of every document is hashed by a few vectorised passes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Positions hashed at a time: the arrays of one chunk stay in the CPU's cache.
CHUNK = 1 << 17


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-and-shift finalizer)."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


#: A 64-bit code for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.full(CHUNK + 4096, _BASE, np.uint64)
_POWERS[0] = 1
_POWERS = np.cumprod(_POWERS, dtype=np.uint64)
_INVERSE = np.full(CHUNK + 4096, pow(_BASE, -1, 2**64), np.uint64)
_INVERSE[0] = 1
_INVERSE = np.cumprod(_INVERSE, dtype=np.uint64)


def flat_utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one
    more offset than texts).  A null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    if not len(values) or values.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    data = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """Words of a batch: hash, first byte and end byte of each, and the index
    of each document's first word (one more than documents)."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


#: Which bytes are ASCII white space (space, tab to carriage return).
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Which bytes are ASCII, but neither letter nor digit.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split where ``separators`` has the byte and hash every word; words never
    cross documents."""
    blank = separators[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1] | border[1:-1]
    closes[:-1] &= blank[1:] | border[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK, side="right")))
        low, high = int(starts[first]), int(ends[last - 1])
        if high - low > CHUNK:  # a single word longer than a chunk
            codes[first] = _long_word(data[low:high])
        else:
            sums = _prefix_sums(BYTE_CODES[data[low:high]])
            s, e = starts[first:last] - low, ends[first:last] - low
            codes[first:last] = mix((sums[e] - sums[s]) * _INVERSE[s] + (e - s).astype(np.uint64))
        first = last
    return Words(codes, starts, ends, np.searchsorted(starts, offsets))


def _long_word(data: np.ndarray) -> np.uint64:
    total = np.uint64(len(data))
    for low in range(0, len(data), CHUNK):
        part = _prefix_sums(BYTE_CODES[data[low:low + CHUNK]])[-1:]
        total = mix(part + np.uint64(low) + total * np.ones(1, np.uint64))[0]
    return total


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _POWERS[:len(codes)], out=sums[1:])
    return sums


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` codes, by its first position."""
    out = np.empty(max(0, len(codes) - size + 1), np.uint64)
    for low in range(0, len(out), CHUNK):
        part = codes[low:low + CHUNK + size - 1]
        sums = _prefix_sums(part)
        count = len(part) - size + 1
        out[low:low + count] = mix((sums[size:] - sums[:count]) * _INVERSE[:count])
    return out


class Anchors(NamedTuple):
    """Anchors of all windows: the windows that start in [first, last] share
    an anchor; ``key`` hashes the anchor and ``segment`` all that these
    windows cover, with the anchor's place in it."""

    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    segment: np.ndarray


def anchors(tokens: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Anchors:
    """Choose for every window of ``window`` tokens the run of ``gram`` tokens
    in it with the smallest hash.

    Equal windows choose the same anchor at the same place, wherever they
    stand, and neighbouring windows mostly share theirs; so windows can be
    compared through far fewer anchors.  Windows don't cross documents.
    ``tokens`` are bytes or 64-bit codes.
    """
    parts: list[tuple[np.ndarray, ...]] = []
    total, span = len(tokens), window - gram + 1
    index_bits = np.uint64((1 << 18) - 1)
    for low in range(0, total - window + 1, CHUNK - window + 1):
        high = min(total, low + CHUNK)
        codes = tokens[low:high]
        codes = BYTE_CODES[codes] if codes.dtype == np.uint8 else codes
        sums = _prefix_sums(codes)
        count = len(codes) - gram + 1
        hashes = mix((sums[gram:] - sums[:count]) * _INVERSE[:count])
        least = (hashes & ~index_bits) | np.arange(count, dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        starts = len(codes) - window + 1
        chosen = (least[:starts] & index_bits).astype(np.int64)
        begin = int(np.searchsorted(offsets, low, side="right")) - 1
        until = int(np.searchsorted(offsets, low + starts, side="left"))
        bounds = np.clip(offsets[begin:until + 1] - low, 0, starts)
        ends = np.repeat(offsets[begin + 1:until + 1] - low, np.diff(bounds))
        place = np.flatnonzero(np.arange(window, window + starts) <= ends)
        if not len(place):
            continue
        chosen = chosen[place]
        new = np.ones(len(place), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (place[1:] != place[:-1] + 1)
        at = np.flatnonzero(new)
        first, last = place[at], place[np.append(at[1:], len(place)) - 1]
        anchor = chosen[at]
        shape = ((anchor - first) * 4096 + (last - first)).astype(np.uint64)
        segment = mix((sums[last + window] - sums[first]) * _INVERSE[first] + shape * np.uint64(0xA24BAED4963EE407))
        parts.append((first + low, last + low, hashes[anchor], segment))
    if not parts:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    return Anchors(*(np.concatenate(x) for x in zip(*parts)))


def window_hashes(tokens: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The hash of the window of ``window`` tokens at each of ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(window):
        codes = tokens[starts + i]
        codes = BYTE_CODES[codes] if codes.dtype == np.uint8 else codes
        total += codes * _POWERS[i + 1]
    return mix(total)


def expand(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All integers of the ranges [first, last], range after range."""
    sizes = last - first + 1
    if not len(sizes):
        return np.zeros(0, np.int64)
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(first - (ends - sizes), sizes)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in any range [start, end)."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps)[:length] > 0


def text_column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A text column (or binary, as ``kind`` says) from flat bytes and offsets."""
    values = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return values.cast(kind or pa.string())
