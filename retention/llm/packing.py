"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.wordcache import WordIds
from retention.session import materialize

#: Tokens in a sequence, and the id that ends each document.
CAPACITY = 1024
END_ID = 2
#: Pieces of one length that are numbered together in one task.
SHARD_ROWS = 50_000


#: How the byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Ids of texts in a byte-level BPE vocabulary, given as JSON.

    The vocabulary's ids are its merge ranks.  Words are split off at white
    space before bytes merge, so a word with the space before it always gets
    the same ids and is encoded once.  Texts with white space on both sides of
    a space, or with a special token's text, are encoded whole.  Very long white
    space is cut out first, as the pattern can't be matched over it.
    """

    _joined = re.compile(r"\s (?!\S)|  ")
    _long = re.compile(r"[^\S\x1c-\x1f]{1000,}")

    def __init__(self, vocabulary: str) -> None:
        from tiktoken import Encoding

        parsed = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]  # stand as characters from 256 on
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.encoding = Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        opens = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        opens[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.words = WordIds(self._whole, opens)

    def _whole(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in self._long.finditer(text):
            # The last blank belongs to what follows, if that is a word.
            ends = run.end() == len(text) or (self.special and self.special.match(text, run.end()))
            until = run.end() if ends else run.end() - 1
            parts += [self._matched(text[at:run.start()]), np.array(self.encoding._encode_single_piece(text[run.start():until]), "<u4")]
            at = until
        return np.concatenate([*parts, self._matched(text[at:])]) if parts else self._matched(text)

    def _matched(self, text: str) -> np.ndarray:
        return np.asarray(self.encoding.encode_to_numpy(text, allowed_special="all"), "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        whole = [bool(self._joined.search(t) or t.endswith(" ") or (self.special and self.special.search(t))) for t in texts]
        split = [[t] if w else t.split(" ") for t, w in zip(texts, whole)]
        rest = self.words.of([words[1:] for words in split])
        return [self._whole(words[0]).tobytes() + ids for words, ids in zip(split, rest)]


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> ByteEncoder:
    """One encoder for all tasks of a Python worker."""
    return ByteEncoder(vocabulary)


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-two-fit for pieces of which only the number of each length is known.

    A sequence is filled greedily with the longest pieces that fit.  Then its
    smallest piece gives way to two unpacked ones that fill the gap better.
    The pattern found is used as often as its lengths last, so the plan has at
    most a few thousand entries however many pieces there are.

    Returns (length, first rank, end rank, first sequence, offset): pieces of a
    length with these ranks go to successive sequences, at that offset.
    """
    left = np.array(counts, np.int64)
    used, sequence = np.zeros_like(left), 0
    plan: list[tuple[int, int, int, int, int]] = []
    sizes = np.arange(len(left))
    while left.any():
        free, gap, pattern = left.copy(), capacity, []
        while gap and (fits := np.flatnonzero(free[1:gap + 1])).size:
            pattern.append(int(fits[-1]) + 1)
            free[pattern[-1]] -= 1
            gap -= pattern[-1]
        if gap and len(pattern) > 1:
            room = pattern[-1] + gap
            one = np.flatnonzero(free[:room] > 0)
            # For each first piece, the longest second one that still fits.
            longest = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            other = longest[room - one]
            other = np.where((other == one) & (free[one] < 2), longest[np.maximum(one - 1, 0)], other)
            sums = np.where(other > 0, one + other, 0)
            if sums.size and sums.max() > pattern[-1]:
                best = int(sums.argmax())
                pattern[-1:] = [int(one[best]), int(other[best])]
        lengths, uses = np.unique(pattern, return_counts=True)
        times = int((left[lengths] // uses).min())
        offset = 0
        for length in pattern:
            plan.append((length, int(used[length]), int(used[length]) + times, sequence, offset))
            used[length] += times
            offset += length
        left[lengths] -= uses * times
        sequence += times
    return plan


def _cut(vocabulary: str, capacity: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(vocabulary), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        piece = ids[4 * a:4 * b]
                        for name, value in zip(out, (doc_id, i, a, b - a, zlib.crc32(piece), piece if with_ids else None)):
                            out[name].append(value)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))
    return cut


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize all texts and pack them into as few sequences as possible.

    ``vocabulary`` is the JSON of a byte-level BPE tokenizer.  Every document
    ends with id 2.  Only documents longer than ``capacity`` are cut; their
    first piece takes what is left over.  Returns for each piece ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, with ``with_ids`` also the ``ids`` as little-endian unsigned
    32-bit numbers.  A null text is an empty one and takes one token; rows
    without an id or with a repeated one are packed like others.

    Only the number of pieces of each length reaches the driver.  Pieces are
    numbered by length in shards, so one very frequent length is no bottleneck.
    """
    pieces = materialize(documents.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(
        _cut(vocabulary, capacity, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()))
    shards = 1 + pieces.count() // SHARD_ROWS
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    sizes = materialize(pieces.groupBy("length", "shard").agg(F.count("*").alias("rows")))
    counts = np.zeros(capacity + 1, np.int64)
    for r in sizes.groupBy("length").agg(F.sum("rows").alias("rows")).collect():
        counts[r["length"]] = r["rows"]
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    # Lengths and ranks as one ascending number, to look slots up by.
    keys = [(int(length) << 44) + int(first) for length, first in plan[:, :2]]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = (length.to_numpy() << 44) + rank.to_numpy()
        slot = plan[np.searchsorted(keys, key, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 3] + rank.to_numpy() - slot[:, 1]), pa.array(slot[:, 4])],
                                          ["sequence_id", "offset"])

    before = F.sum("rows").over(Window.partitionBy("length").orderBy("shard")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("length", "shard").orderBy("row")) - 1
    ranked = pieces.withColumn("within", within).join(sizes.select("length", "shard", before.alias("before")), ["length", "shard"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return ranked.withColumn("place", place("length", F.col("before") + F.col("within"))).select(*columns, "place.*")
