"""Phrases whose words stand together more often than their parts suggest.

The counting follows the stripes pattern.  A stripe belongs to one word of one
language and counts what follows it: each pair of a second and a third word,
either of which is missing where the piece of text ends.  Stripes are built for
a few million words at a time and merged entry by entry.  A merged stripe then
gives the word's total, all its two-word phrases and all its three-word
phrases.

Very frequent words are found first, and their stripes are split into parts by
what follows, so that no task has to merge a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.wordlists import slices, split_words
from retention.session import materialize

#: Bits of a word's number within a stretch of words; three fit in one integer.
BITS = 21
STRETCH = (1 << BITS) - 4
#: A word with more than this share of all words has its stripe split.  At most
#: twice as many words can be reported as having it, which bounds the broadcast.
HOT_SHARE = 1 / 4096
PARTS = 64
#: Words whose stripes one task merges.
TASK_WORDS = 2_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BREAKS = np.isin(_BYTES, [*b".,;:!?", *range(10, 14)])
_BLANKS = _BREAKS | np.isin(_BYTES, [9, 32])


class _Stretch(NamedTuple):
    """``count`` words of (lang, text) rows, and the two words after them: the
    words, the place of each one's language in ``names``, and its piece."""

    names: pa.Array
    words: pa.DictionaryArray
    lang: np.ndarray
    piece: np.ndarray
    count: int


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Stretch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = split_words(part.column("text"), _BLANKS, _BREAKS, _LOWER)
            langs = part.column("lang").dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy(), np.diff(found.offsets))
            for low in range(0, len(found.words), STRETCH):
                high = min(len(found.words), low + STRETCH)
                yield _Stretch(langs.dictionary, found.words[low:high + 2].dictionary_encode(), lang[low:high + 2],
                               found.piece[low:high + 2], high - low)


def _text(values: pa.Array) -> pa.Array:
    return values.cast(pa.binary()).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language (without a word), and counts of the words that
    are frequent in their stretch (without a language)."""
    for names, words, lang, _, count in _stretches(batches):
        seen = np.bincount(words.indices.to_numpy()[:count], minlength=len(words.dictionary))
        often = np.flatnonzero(seen > count * HOT_SHARE / 2)
        totals = np.bincount(lang[:count], minlength=len(names))
        yield pa.record_batch([
            pa.concat_arrays([names, pa.nulls(len(often), names.type)]),
            pa.concat_arrays([pa.nulls(len(names), pa.string()), _text(words.dictionary.take(pa.array(often)))]),
            pa.array(np.concatenate([totals, seen[often]]))], ["lang", "word", "n"])


def _part(words: pa.Array) -> np.ndarray:
    """A number for each word that depends on its bytes alone."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    sums = np.zeros(offsets[-1] + 1, np.int64)
    if len(sums) > 1:
        np.cumsum(np.frombuffer(words.buffers()[2], np.uint8)[:offsets[-1]], out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _stripes(hot: pa.Array):
    """Build the stripes of each stretch of words."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches):
            yield stripes_of(*stretch)

    def stripes_of(names: pa.Array, words: pa.DictionaryArray, lang: np.ndarray, piece: np.ndarray, count: int) -> pa.RecordBatch:
        own = words.indices.to_numpy().astype(np.int64)
        following = np.zeros((2, count), np.int64)  # 0: the piece has ended
        for k in (1, 2):
            here = piece[k:count + k] == piece[:max(0, min(count, len(own) - k))]
            following[k - 1, :len(here)] = np.where(here, own[k:count + k] + 1, 0)
        firsts = pa.array(lang[:count].astype(np.int64) << BITS | own[:count]).dictionary_encode()
        keys, counts = np.unique(firsts.indices.to_numpy().astype(np.int64) << 2 * BITS | following[0] << BITS | following[1],
                                 return_counts=True)
        low_bits = (1 << BITS) - 1
        first, second, third = keys >> 2 * BITS, keys >> BITS & low_bits, keys & low_bits
        lang_of, word_of = (x := firsts.dictionary.to_numpy()) >> BITS, x & low_bits

        texts = pa.concat_arrays([pa.array([b""], pa.large_binary()), words.dictionary])
        is_hot = np.append(False, pc.is_in(words.dictionary, value_set=hot).to_numpy(zero_copy_only=False))
        number = _part(texts)
        split = number[second] + np.where(is_hot[second], 31 * number[third], 0)
        split = np.where(is_hot[word_of[first] + 1], split % PARTS, 0)
        order = np.argsort(first * PARTS + split, kind="stable")
        stripe = (first * PARTS + split)[order]
        starts = np.flatnonzero(np.append(True, stripe[1:] != stripe[:-1]))
        bounds = np.append(starts, len(stripe))
        heads = first[order][starts]
        lists = [pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), _text(texts.take(pa.array(x[order])))), "\n")
                 for x in (second, third)]
        totals = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(bounds * 4), pa.py_buffer(counts[order].astype(np.uint32))]).cast(pa.binary())
        return pa.record_batch([names.take(pa.array(lang_of[heads])), _text(texts.take(pa.array(word_of[heads] + 1))),
                                pa.array(split[order][starts].astype(np.int32)), *lists, totals],
                               ["lang", "word", "part", "second", "third", "counts"])

    return build


def _merge(hot: pa.Array, least: int):
    """Merge a task's stripes entry by entry and read the phrases off them.
    Counts below ``least`` are left out once they are complete."""
    keys = ["lang", "first", "second", "third"]

    def total(table: pa.Table, size: int) -> pa.Table:
        return table.group_by(keys[:size], use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys[:size], "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged, waiting, size = None, [], 0
        for batch in batches:
            counts = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("counts")]
            entry = pa.array(np.repeat(np.arange(len(counts)), [len(x) for x in counts]))
            waiting.append(pa.table([batch.column("lang").take(entry), batch.column("word").take(entry),
                                     *(pc.list_flatten(pc.split_pattern(batch.column(c), "\n")) for c in ("second", "third")),
                                     pa.array(np.concatenate(counts).astype(np.int64))], [*keys, "n"]))
            size += len(entry)
            if size > TASK_WORDS / 4:
                merged = total(pa.concat_tables([*([merged] if merged else []), *waiting]), 4)
                waiting, size = [], 0
        if not merged and not waiting:
            return
        merged = total(pa.concat_tables([*([merged] if merged else []), *waiting]), 4)
        pairs = total(merged.filter(pc.not_equal(merged["second"], "")), 3)
        triples = merged.filter(pc.not_equal(merged["third"], ""))
        words = total(merged, 2)
        frequent = [pc.is_in(x["first"], value_set=hot) for x in (words, pairs)]
        frequent[1] = pc.and_(frequent[1], pc.is_in(pairs["second"], value_set=hot))
        words = words.filter(pc.or_(frequent[0], pc.greater_equal(words["n"], least)))
        pairs = pairs.filter(pc.or_(frequent[1], pc.greater_equal(pairs["n"], least)))
        triples = triples.filter(pc.greater_equal(triples["n"], least))
        for size, table in enumerate((words, pairs, triples), 1):
            texts = [table[c] for c in keys[1:size + 1]]
            phrase = pc.binary_join_element_wise(*texts, " ") if size > 1 else texts[0]
            out = pa.table([table["lang"], phrase, pa.array(np.full(len(table), size, np.int32)), table["n"]],
                           ["lang", "phrase", "size", "n"])
            yield from out.to_batches()

    return merge


def count_phrases(documents: DataFrame, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to three words that occur at least ``least`` times in
    their language, as (lang, phrase, size, n), and words of each language, as
    (lang, n).

    Phrases never cross punctuation or line ends; A to Z count as a to z.
    Texts without a language have ``und``; null texts are empty.
    """
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = materialize(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = words.filter("word IS NULL").select("lang", "n")
    total = languages.agg(F.sum("n")).first()[0] or 0
    frequent = words.filter(F.col("word").isNotNull() & (F.col("n") > total * HOT_SHARE / 2)).select("word").collect()
    hot = pa.array([r.word for r in frequent], pa.string())

    stripes = texts.mapInArrow(_stripes(hot.cast(pa.large_binary())),
                               "lang string, word string, part int, second string, third string, counts binary")
    merged = stripes.repartition(1 + total // TASK_WORDS, "lang", "word", "part").mapInArrow(
        _merge(hot, least), "lang string, phrase string, size int, n long")
    phrases = merged.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return materialize(phrases), languages


def collocations(documents: DataFrame, least: int = 10, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two or three words that belong together.

    A phrase that occurs ``a`` times is cut after its first or second word into
    parts that occur ``l`` and ``r`` times.  Its score is a * a / (l * r) in
    millionths, rounded down, at the cut where it is lowest.  Phrases inside a
    longer one that occurs at least half as often are left out.  Returns
    (lang, rank, phrase, a, l, r, n, score), ``n`` being the language's words.
    An empty table, or one without frequent phrases, gives no rows.
    """
    phrases, languages = count_phrases(documents, least, text_col, lang_col)
    candidates = phrases.filter("size > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    longer = (candidates.filter("size = 3").select("lang", "a", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (candidates.join(longer, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (2 * F.col("longer") < F.col("a"))))

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                       part(F.col("cut") + 1, F.col("size")).alias("right"))
    parts = phrases.select("lang", "phrase", "n")
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    exact = lambda c: F.col(c).cast("decimal(15,0)")  # products need more than 64 bits
    cuts = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")), "below": exact("l") * exact("r")})
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("at"))

    scored = lowest.select("lang", "phrase", "a", "at.l", "at.r", "at.score", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("share"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "share"], ["lang"]):  # the best of each share first, so that no task orders a whole language
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return scored.join(languages, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
