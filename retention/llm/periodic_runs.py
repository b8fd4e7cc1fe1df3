"""Stretches of words that repeat themselves at least four times in a row.

The suffix automaton of a word sequence has a state for each set of strings
that end at the same places, and a tree of links from each state to that of
its longest shorter suffix.  Appending a word visits the path from its state to
the root and gives all strings on it a new last end.  The path falls into
segments of equal previous ends; as in a link-cut tree's access, the segments
are joined into one, so that all visits together stay cheap.  Where a segment's
longest string is at least as long as the distance of its two ends, the string
overlaps or touches itself: a square, which belongs to a run.

Nearly all text repeats too little for that.  Distances between equal words
tell which stretches can hold a run at all, and only they enter an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retention.llm.arrays import WHITE_SPACE
from retention.llm.wordlists import slices, split_words

#: A run has at least this many periods and this many words.
PERIODS = 4
WORDS = 6

#: Rounds of narrowing down where runs can be; more would only save work.
PASSES = 30

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Automaton:
    """Suffix automaton of a sequence: the links, the longest string and the
    end state of each prefix."""

    def __init__(self, words: list[int]) -> None:
        self.link, self.longest, self.prefix = [-1], [0], []
        follow: list[dict[int, int]] = [{}]
        link, longest, last = self.link, self.longest, 0
        for word in words:
            state = len(link)
            link.append(0)
            longest.append(longest[last] + 1)
            follow.append({})
            at, last = last, state
            while at >= 0 and word not in follow[at]:
                follow[at][word] = state
                at = link[at]
            if at >= 0:
                target = follow[at][word]
                if longest[target] > longest[at] + 1:  # only shorter strings end here too: split the state
                    clone = len(link)
                    link.append(link[target])
                    longest.append(longest[at] + 1)
                    follow.append(follow[target].copy())
                    link[target] = clone
                    while at >= 0 and follow[at].get(word) == target:
                        follow[at][word] = clone
                        at = link[at]
                    target = clone
                link[state] = target
            self.prefix.append(state)


class LastEnds:
    """Where the strings of each state last ended, kept by paths of the links.

    The tree falls into chains, each going on into the largest subtree.  A
    visit always renews a chain from its top, so the ends of a chain are a
    stack of segments with the latest on top, each known by its deepest state.
    """

    def __init__(self, automaton: Automaton) -> None:
        self.link, self.longest = link, longest = automaton.link, automaton.longest
        order = sorted(range(1, len(link)), key=longest.__getitem__)
        size = [1] * len(link)
        for state in reversed(order):
            size[link[state]] += size[state]
        heavy = [0] * len(link)
        for state in order:
            parent = link[state]
            if parent and (not heavy[parent] or size[state] > size[heavy[parent]]):
                heavy[parent] = state
        self.top = top = list(range(len(link)))
        for state in order:
            if link[state] and heavy[link[state]] == state:
                top[state] = top[link[state]]
        self.segments: dict[int, list[tuple[int, int]]] = {}

    def visit(self, state: int, end: int) -> list[tuple[int, int]]:
        """Renew the last end on the path from ``state``.  Returns (length of
        the longest string, previous end) of each segment on it."""
        link, longest, top = self.link, self.longest, self.top
        passed = []
        while state > 0:
            head, length, reached = top[state], longest[state], 0
            stack = self.segments.setdefault(head, [])
            while stack and stack[-1][0] <= length:
                passed.append(stack.pop())
                reached = passed[-1][0]
            if stack and reached < length:
                passed.append((length, stack[-1][1]))
            stack.append((length, end))
            state = link[head]
        return passed


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence, by start and period."""
    automaton = Automaton(words)
    ends = LastEnds(automaton)
    found = []
    for end, state in enumerate(automaton.prefix):
        for length, before in ends.visit(state, end):
            period = end - before
            whole = length + period
            if whole >= PERIODS * period and whole >= WORDS:
                after = end + 1
                if after == len(words) or words[after] != words[after - period]:  # else the run goes on
                    found.append((end + 1 - whole, whole, period))
    return sorted(found)


def stretches(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of words that can hold runs, as (first, start, end).

    After its first period, each word of a run stands at most one period after
    its last equal, for at least three periods in a row.  ``start`` to ``end``
    are such words; a run of theirs may begin as early as ``first``.
    """
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(codes, kind="stable")
    same = (codes[order[1:]] == codes[order[:-1]]) & (document[order[1:]] == document[order[:-1]])
    gaps = np.zeros(len(codes), np.int64)
    gaps[order[1:][same]] = (order[1:] - order[:-1])[same]
    at = np.flatnonzero(gaps)
    for _ in range(PASSES):
        breaks = np.flatnonzero((at[1:] != at[:-1] + 1) | (document[at[1:]] != document[at[:-1]])) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(at))
        size = np.repeat(ends - starts, ends - starts)
        keep = ((PERIODS - 1) * gaps[at] <= size) & (size >= WORDS - 1)
        if not len(at) or keep.all():
            break
        at = at[keep]
    if not len(at):
        return at, at, at
    breaks = np.flatnonzero((at[1:] != at[:-1] + 1) | (document[at[1:]] != document[at[:-1]])) + 1
    starts, ends = at[np.append(0, breaks)], at[np.append(breaks, len(at)) - 1] + 1
    return np.maximum(starts - (ends - starts) // (PERIODS - 1), offsets[document[starts]]), starts, ends


def _repeats(text: pa.Array) -> pa.Array:
    """The result column for a slice of texts."""
    found = split_words(text, WHITE_SPACE)
    codes = found.words.dictionary_encode().indices.to_numpy()
    runs: list[tuple[int, int, int]] = []
    kept = np.ones(len(codes), bool)
    for first, start, end in zip(*(x.tolist() for x in stretches(codes, found.offsets))):
        for at, length, period in runs_of(codes[first:end].tolist()):
            if first + at + period >= start:  # else it belongs to an earlier stretch
                runs.append((first + at, length, period))
                kept[first + at + period:first + at + length] = False
    at, length, period = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    document = np.searchsorted(found.offsets, at, side="right") - 1
    each_run = pa.StructArray.from_arrays([pa.array(at - found.offsets[document]), pa.array(length), pa.array(period)], fields=list(RUN))
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, found.offsets), pa.int32()), each_run)
    words = found.words.filter(pa.array(kept)).cast(pa.binary()).cast(pa.string())
    left = np.append(0, np.cumsum(kept))[found.offsets]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words), " ")
    return pa.StructArray.from_arrays([pa.array(np.diff(found.offsets)), listed, collapsed], ["n_words", "runs", "collapsed"])


def periodic_runs(documents: DataFrame, text_col: str = "text", to: str = "repeats") -> DataFrame:
    """Add the runs of each text, and what is left of it when each run is cut
    to its first period.

    Words are what stands between ASCII white space, numbered from 0.  A run is
    a stretch whose words equal those one period before, for the smallest such
    period; it has at least six words and four periods, and can't be extended.
    The struct ``to`` holds ``n_words``, ``runs`` (start, length, period; by
    start, then period) and ``collapsed``: the words that no run holds after
    its first period, joined by one space.  Null and empty texts have no words.
    Memory grows with the longest text, by about a kilobyte for each word of a
    stretch that repeats itself.  A column that ``to`` names is replaced.
    """
    def add_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.append_column(to, _repeats(part.column(text_col)))

    rows = documents.select(*(c for c in documents.columns if c != to))
    added = T.StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.mapInArrow(add_repeats, T.StructType([*rows.schema.fields, T.StructField(to, added)]))
