"""Finding the windows of text that also stand in an earlier document.

Documents are cut into blocks of consecutive ids.  Within a block, windows are
compared directly; between blocks, three exchanges narrow down what has to be
compared, each on the next digit of a window's hashed key:

1. the anchor that the window chooses (see ``arrays.anchors``): an anchor that
   no other block has settles all of its windows;
2. the segment that all windows of an anchor cover: one that an earlier block
   has too settles its windows as well;
3. the window itself, for what is left, mostly the edges of repeated passages.

Every block sends each distinct key once and keys are dealt out by hash, so a
passage that a third of all documents share is no heavier than any other.  As
blocks are ordered by id, "the smallest block that has it" is all that must be
known about a key.  What travels is a few hashes for each repeated passage, and
the texts themselves once, into their blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention.llm.arrays import anchors, expand, window_hashes
from retention.llm.blocks import id_blocks, text_bytes

#: Bytes of text in a block, and bytes of text behind the keys of a bucket.
BLOCK_BYTES = 8_000_000
BUCKET_BYTES = 6_000_000

_KEYS = "bucket int, block int, digits binary, keys binary"
_ANSWERS = "block int, exchange int, bucket int, answers binary"
#: Answers of the second digit: settled in the block, covered by an earlier block, or open.
_OWN, _EARLIER, _OPEN = 0, 1, 2


class Rules(NamedTuple):
    """What counts as a token and as a repeat.

    ``tokens`` turns a text column into an object with ``tokens`` and
    ``offsets``; ``result`` gets that object, the block's rows and the windows'
    ranges found, and returns the output rows.  With ``within`` a window that
    starts earlier in its own document counts as well.
    """

    window: int
    gram: int
    within: bool
    tokens: Callable
    result: Callable


class _Block(NamedTuple):
    rows: pa.Table
    parsed: object
    document: np.ndarray  # of each anchor: the rank of its document's id
    first: np.ndarray
    last: np.ndarray
    entry: np.ndarray  # of each anchor: its distinct (key, segment)
    key: np.ndarray  # of each entry
    segment: np.ndarray


def _read_block(rows: pa.Table, rules: Rules) -> _Block:
    """Anchors of a block, in the order of (key, segment, id, place)."""
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    parsed = rules.tokens(rows["text"])
    found = anchors(parsed.tokens, parsed.offsets, rules.window, rules.gram)
    ids = rows["id"].to_numpy()
    row = np.searchsorted(parsed.offsets, found.first, side="right") - 1
    rank = np.arange(len(ids)) if rules.within else np.cumsum(np.append(0, ids[1:] != ids[:-1]))
    order = np.lexsort((found.segment, found.key))  # stable: earlier places come first
    key, segment = found.key[order], found.segment[order]
    new = np.ones(len(order), bool)
    new[1:] = (key[1:] != key[:-1]) | (segment[1:] != segment[:-1])
    return _Block(rows, parsed, rank[row[order]], found.first[order], found.last[order],
                  np.cumsum(new) - 1, key[new], segment[new])


def _cut(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted hashes."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def _send(block: int, buckets: int, keys: np.ndarray, digits: np.ndarray | None) -> pa.Table:
    cuts = _cut(keys if digits is None else digits, buckets)
    sent = [i for i in range(buckets) if cuts[i] < cuts[i + 1]]
    part = lambda values: pa.array([values[cuts[i]:cuts[i + 1]].tobytes() for i in sent], pa.binary())
    return pa.table({
        "bucket": pa.array(sent, pa.int32()), "block": pa.array([block] * len(sent), pa.int32()),
        "digits": pa.nulls(len(sent), pa.binary()) if digits is None else part(digits.astype(np.uint32)),
        "keys": part(keys)})


def _answer(rows: pa.Table, exchange: int) -> pa.Table:
    """For every key of a bucket, whether earlier blocks have it too."""
    blobs = rows["keys"].to_pylist()
    sizes = np.array([len(x) // 8 for x in blobs])
    keys = np.frombuffer(b"".join(blobs), np.uint64)
    block = np.repeat(rows["block"].to_numpy(), sizes)
    answers = np.empty(len(keys), np.uint8)
    if exchange == 1:
        digits = np.frombuffer(b"".join(rows["digits"].to_pylist()), np.uint32)
        order = np.lexsort((block, keys, digits))
        digits, keys = digits[order], keys[order]
        new_digit = np.append(True, digits[1:] != digits[:-1])
        new = new_digit | np.append(True, keys[1:] != keys[:-1])
        group = np.cumsum(new_digit) - 1
        at = np.flatnonzero(new_digit)
        shared = np.minimum.reduceat(block[order], at) != np.maximum.reduceat(block[order], at)
        several = np.bincount(group, weights=new) > 1
        answers[order] = np.where(~new, _EARLIER, np.where((shared & several)[group], _OPEN, _OWN))
    else:
        order = np.lexsort((block, keys))
        answers[order] = np.append(False, keys[order][1:] == keys[order][:-1])
    ends = np.cumsum(sizes)
    return pa.table({
        "block": rows["block"].cast(pa.int32()), "exchange": pa.array([exchange] * len(sizes), pa.int32()),
        "bucket": rows["bucket"].cast(pa.int32()),
        "answers": pa.array([answers[e - s:e].tobytes() for s, e in zip(sizes, ends)], pa.binary())})


def _answers(rows: pa.Table, exchange: int) -> np.ndarray:
    """Answers to one exchange, in the order in which the block sent its keys."""
    found = sorted((b, a) for x, b, a in zip(*(rows[c].to_pylist() for c in ("exchange", "bucket", "answers")))
                   if x == exchange)
    return np.frombuffer(b"".join(a for _, a in found), np.uint8)


def _open_windows(block: _Block, answers: np.ndarray, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of open segments, sorted, each once."""
    firsts = np.flatnonzero(np.append(True, block.entry[1:] != block.entry[:-1]))[answers == _OPEN] \
        if len(answers) else np.zeros(0, np.int64)
    starts = expand(block.first[firsts], block.last[firsts])
    return np.unique(window_hashes(block.parsed.tokens, starts, rules.window))


def _repeats(block: _Block, answers: np.ndarray, earlier: np.ndarray, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Ranges [first, last] of window starts that are repeats."""
    count = len(block.entry)
    if not count:
        return block.first, block.last
    at = np.flatnonzero(np.append(True, block.entry[1:] != block.entry[:-1]))
    least = np.minimum.reduceat(block.document, at)[block.entry]
    whole = (answers[block.entry] == _EARLIER) | (block.document > least)
    if rules.within:
        whole |= np.arange(count) != at[block.entry]
    # Segments differ, but may share windows, where an anchor has several.
    several = np.zeros(len(at), bool)
    same = block.key[1:] == block.key[:-1]
    several[1:] |= same
    several[:-1] |= same
    rest = ~whole & (several | (answers == _OPEN))[block.entry]
    first, last = block.first[rest], block.last[rest]
    starts = expand(first, last)
    document = np.repeat(block.document[rest], last - first + 1)
    hashes = window_hashes(block.parsed.tokens, starts, rules.window)
    order = np.lexsort((starts, document, hashes))
    hashes, document, starts = hashes[order], document[order], starts[order]
    repeated = np.zeros(len(hashes), bool)
    if len(hashes):
        new = np.append(True, hashes[1:] != hashes[:-1])
        repeated = document > document[new][np.cumsum(new) - 1]
        if rules.within:
            repeated |= ~new
        if len(earlier):
            place = np.minimum(np.searchsorted(earlier, hashes), len(earlier) - 1)
            repeated |= earlier[place] == hashes
    singles = starts[repeated]
    return np.concatenate([block.first[whole], singles]), np.concatenate([block.last[whole], singles])


def remove_repeats(rows: DataFrame, rules: Rules, schema: str, id_col: str, text_col: str,
                   rest: Column | None = None) -> DataFrame:
    """Apply ``rules.result`` to every block, given the windows that repeat.

    ``rest`` is passed through to the result, for columns to keep.
    """
    size = text_bytes(rows, text_col)
    blocks = 1 + size // BLOCK_BYTES
    buckets = 1 + size // BUCKET_BYTES
    texts = id_blocks(rows.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), F.col(id_col).alias("given_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        (F.lit(None).cast("int") if rest is None else rest).alias("rest")), "given_id", blocks)

    def send_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        block = _read_block(rows, rules)
        return _send(key[0].as_py(), buckets, block.segment, block.key)

    def send_windows(key: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        block = _read_block(rows, rules)
        return _send(key[0].as_py(), buckets, _open_windows(block, _answers(known, 1), rules), None)

    def finish(key: tuple, rows: pa.Table, known: pa.Table) -> Iterator[pa.Table] | pa.Table:
        block = _read_block(rows, rules)
        answers = _answers(known, 1)
        windows = _open_windows(block, answers, rules)
        earlier = windows[_answers(known, 2).astype(bool)]
        return rules.result(block.parsed, block.rows, *_repeats(block, answers, earlier, rules))

    by_block = texts.groupBy("block")
    segments = by_block.applyInArrow(send_anchors, _KEYS).groupBy("bucket").applyInArrow(
        lambda rows: _answer(rows, 1), _ANSWERS)
    windows = by_block.cogroup(segments.groupBy("block")).applyInArrow(send_windows, _KEYS).groupBy(
        "bucket").applyInArrow(lambda rows: _answer(rows, 2), _ANSWERS)
    return by_block.cogroup(segments.union(windows).groupBy("block")).applyInArrow(finish, schema)
