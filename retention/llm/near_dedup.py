"""Near-duplicate documents by consistent weighted sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.arrays import NOT_ALPHANUMERIC, flat_utf8, gram_hashes, mix, words_of
from retention.session import materialize

#: Words in a shingle, and the weighted Jaccard similarity of near-duplicates.
SHINGLE = 5
SIMILARITY = 0.8
#: Bands of samples.  Texts of similarity 0.8 share a band with a probability
#: of 1 - (1 - 0.8**4)**12 = 0.998.
BANDS, ROWS = 12, 4
#: Buckets in which the documents of words or shingles are counted; bounds what tasks get.
WORD_BUCKETS = 1 << 16
#: Texts in a bucket before it is split, and searched a second time.
BUCKET_TEXTS = 256
_COUNTERS = 16
#: Ids that are sent to all tasks, so that the texts needn't be shuffled to find theirs.
SENT_IDS = 1 << 20
#: Share by which bounds on sums of weights are loosened for rounding.
_ROUNDING = 1e-6


def _word_codes(text: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of lower-cased texts, without punctuation, and offsets."""
    words = words_of(*flat_utf8(pc.utf8_lower(text)), NOT_ALPHANUMERIC)
    return words.codes, words.offsets


def _shingle_codes(text: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of texts, and offsets."""
    codes, offsets = _word_codes(text)
    grams = [gram_hashes(codes[low:high], min(SHINGLE, high - low)) if low < high else codes[:0]
             for low, high in zip(offsets[:-1], offsets[1:])]
    return np.concatenate([codes[:0], *grams]), np.cumsum([0, *map(len, grams)])


def _document_counts(texts: DataFrame, codes_of: Callable) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them the codes of each hashed bucket are.

    Tasks count into tables of fixed size, which are added up in a few groups;
    the driver gets 16 tables of 512 KB, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total, group = np.zeros(WORD_BUCKETS, np.int64), 0, 0
        for batch in batches:
            codes, offsets = codes_of(batch.column(0))
            document = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            pairs = np.unique(document * WORD_BUCKETS + (codes % np.uint64(WORD_BUCKETS)).astype(np.int64))
            counts += np.bincount(pairs % WORD_BUCKETS, minlength=WORD_BUCKETS)
            total += batch.num_rows
            group = (group + int(counts.sum())) % _COUNTERS
        yield pa.record_batch([pa.array([group], pa.int32()), pa.array([total]), pa.array([counts.tobytes()])],
                              ["part", "total", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x.as_py(), np.int64) for x in rows["counts"])
        return pa.table({"part": rows["part"][:1], "total": [pc.sum(rows["total"]).as_py()], "counts": [counts.tobytes()]})

    schema = "part int, total long, counts binary"
    tables = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    counts = sum((np.frombuffer(r.counts, np.int64) for r in tables), np.zeros(WORD_BUCKETS, np.int64))
    return sum(r.total for r in tables), counts


def word_weights(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of words, by hashed bucket, over all texts."""
    total, counts = _document_counts(documents.select(text_col), _word_codes)
    return np.log1p(total / np.maximum(counts, 1)).astype(np.float32)


def _shingles(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingles in order, with their TF-IDF weights: how
    often each occurs, times the mean weight of its words.  A text of fewer
    words is one shingle."""
    if not len(codes):
        return codes, np.zeros(0, np.float32)
    size = min(SHINGLE, len(codes))
    grams = gram_hashes(codes, size)
    sums = np.append(np.float64(0), np.cumsum(weights[codes % np.uint64(WORD_BUCKETS)], dtype=np.float64))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    new = np.append(True, grams[1:] != grams[:-1])
    at = np.flatnonzero(new)
    often = np.diff(np.append(at, len(grams)))
    mean = (sums[size:] - sums[:-size])[order[at]] / size
    return grams[at], (often * mean).astype(np.float32)


class _Sampler:
    """Improved consistent weighted sampling: for each sample, the shingle with
    the least ln a = ln c - r (t - b) - r, where t = floor(ln weight / r + b).
    The random r, ln c and b of a shingle come from a table, by its hash."""

    def __init__(self) -> None:
        draw, size = np.random.default_rng(11), 1 << 14
        r = draw.gamma(2, 1, size)
        c, b = np.log(draw.gamma(2, 1, size)), draw.random(size)
        self.r, self.inverse, self.b, self.rest = (x.astype(np.float32) for x in (r, 1 / r, b, c + r * b - r))
        self.multipliers = draw.integers(1, 2**63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A key for each band of the text's samples."""
        log = np.log(weights)
        best, samples = np.full(BANDS * ROWS, np.inf, np.float32), np.zeros(BANDS * ROWS, np.uint64)
        for low in range(0, len(grams), 2048):
            part = grams[low:low + 2048]
            place = ((part * self.multipliers) >> np.uint64(50)).astype(np.int32)
            steps = np.floor(log[low:low + 2048] * self.inverse[place] + self.b[place])
            least = self.rest[place] - self.r[place] * steps
            at = least.argmin(axis=1)  # of equal ones the first: the smallest hash
            value = least[np.arange(len(at)), at]
            better = value < best
            best[better], samples[better] = value[better], part[at[better]]
        keys = np.arange(BANDS, dtype=np.uint64)
        for column in samples.reshape(BANDS, ROWS).T:
            keys = mix(keys + column)
        return keys


def _signatures(weights: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _Sampler()
        for batch in batches:
            codes, offsets = _word_codes(batch.column(1))
            content, bands = np.zeros(batch.num_rows, np.uint64), np.zeros((batch.num_rows, BANDS), np.uint64)
            for i, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
                if low < high:
                    grams, weight = _shingles(codes[low:high], weights)
                    bands[i] = sampler.bands(grams, weight)
                    content[i] = mix(np.array([mix(grams + weight.view(np.uint32)).sum()], np.uint64))[0]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), pa.array(content.view(np.int64)), lists], ["doc_id", "content", "bands"])
    return sign


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    both = np.minimum(one[1][i], other[1][j]).sum(dtype=np.float64)
    return both / max(1e-9, one[1].sum(dtype=np.float64) + other[1].sum(dtype=np.float64) - both)


def _verify(weights: np.ndarray, threshold: float):
    """Link the texts of a bucket into groups.  A text joins every group of
    which any member is similar to it, so that chains of texts hold together."""
    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_leader", "descending"), ("doc_id", "ascending")])
        codes, offsets = _word_codes(rows["text"])
        groups: list[list[tuple[int, tuple[np.ndarray, np.ndarray]]]] = []
        links: list[tuple[int, int]] = []
        for doc_id, low, high in zip(rows["doc_id"].to_pylist(), offsets[:-1], offsets[1:]):
            own = _shingles(codes[low:high], weights)
            near, apart = [], []
            for group in groups:
                (near if any(similarity(own, its) >= threshold for _, its in group) else apart).append(group)
            links += [(doc_id, group[0][0]) for group in near if group[0][0] != doc_id]
            groups = [*apart, [*(member for group in near for member in group), (doc_id, own)]]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return verify


def _rare_shingles(weights: np.ndarray, counts: np.ndarray, threshold: float):
    """Each text's shingles, rarest first, for as long as all that two similar
    texts share may still follow; with the weight of the text (``size``) and of
    the shingle and those after it (``rest``)."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets = _word_codes(batch.column(2))
            keys, sizes, rests = [np.zeros(0, np.uint64)], [np.zeros(0)], [np.zeros(0)]
            for low, high in zip(offsets[:-1], offsets[1:]):
                grams, weight = _shingles(codes[low:high], weights)
                order = np.lexsort((grams, counts[grams % np.uint64(WORD_BUCKETS)]))
                rest = np.cumsum(weight[order][::-1], dtype=np.float64)[::-1]
                size = rest[:1].sum()
                rest = rest[rest >= threshold * size * (1 - _ROUNDING)]
                keys.append(grams[order[:len(rest)]])
                sizes.append(np.full(len(rest), size))
                rests.append(rest)
            row = pa.array(np.repeat(np.arange(batch.num_rows), [len(k) for k in keys[1:]]))
            yield pa.record_batch(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(np.concatenate(keys).view(np.int64)),
                 pa.array(np.concatenate(sizes)), pa.array(np.concatenate(rests))], ["text_id", "class_id", "key", "size", "rest"])
    return choose


def _similar_pairs(weights: np.ndarray, threshold: float):
    """The pairs of texts (a, b, text, other) that are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (one, i), (other, j) = _word_codes(batch.column(2)), _word_codes(batch.column(3))
            near = [similarity(_shingles(one[i[k]:i[k + 1]], weights), _shingles(other[j[k]:j[k + 1]], weights)) >= threshold
                    for k in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return compare


def _links_between_classes(rows: DataFrame, crowded: DataFrame, classes: DataFrame, weights: np.ndarray,
                           threshold: float) -> DataFrame:
    """All links between texts of crowded buckets (leader, text_id) that are in
    different classes so far.

    Texts of weights A and B are similar when they share t / (1 + t) (A + B).
    With shingles in one order for all texts, what two texts share begins with
    a shingle from which on both still have that much.  So pairs are looked up
    by such shingles, and no similar pair is missed.  As the order is rarest
    first, wording that all texts of a bucket have in common seldom brings two
    together.  Buckets that are one class already have no links to find.
    """
    members = crowded.select("leader", "text_id").union(crowded.select("leader", F.col("leader"))).distinct()
    classed = materialize(members.join(classes, members.text_id == classes.id, "left").select(
        "leader", "text_id", F.coalesce("label", "text_id").alias("class_id")))
    several = classed.groupBy("leader").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low < high")
    wanted = materialize(classed.join(several, "leader", "left_semi").select("text_id", "class_id").distinct())
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    texts = materialize(rows.join(wanted, rows.doc_id == wanted.text_id).select("text_id", "class_id", "text"))
    _, counts = _document_counts(texts.select("text"), _shingle_codes)
    entries = materialize(texts.mapInArrow(
        _rare_shingles(weights, counts, threshold), "text_id long, class_id long, key long, size double, rest double"))
    share = threshold / (1 + threshold) * (1 - _ROUNDING)
    # The lighter text of a pair has twice its own share left at least.
    light, heavy = entries.filter(F.col("rest") >= 2 * share * F.col("size")).alias("light"), entries.alias("heavy")
    pairs = light.join(heavy, F.expr(
        "light.key = heavy.key and light.class_id <> heavy.class_id and light.size <= heavy.size "
        f"and least(light.rest, heavy.rest) >= {share!r}D * (light.size + heavy.size)")).select(
        F.least("light.text_id", "heavy.text_id").alias("a"), F.greatest("light.text_id", "heavy.text_id").alias("b")).distinct()
    one, other = texts.select(F.col("text_id").alias("a"), "text"), texts.select(F.col("text_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text", "other").mapInArrow(
        _similar_pairs(weights, threshold), "a long, b long")


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest id that each id in the links (a, b) is connected to.

    Every round, each id takes the smallest label among its neighbours', and
    then its label's own label, so that long chains shorten fast.
    """
    links = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "id"))
    while True:
        near = links.join(labels, links.b == labels.id).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels.id == near.a).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = closer.select(F.col("id").alias("label"), F.col("label").alias("next"))
        new = materialize(closer.join(jump, "label", "left").select(
            "id", "old", F.least("label", F.coalesce("next", "label")).alias("label")))
        labels = new.drop("old")
        if not new.filter("old <> label").limit(1).count():
            return labels


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = SIMILARITY) -> DataFrame:
    """For every row, the class of near-duplicates that it belongs to.

    Texts are compared by their shingles of five words (lower case, without
    punctuation), weighted by TF-IDF.  Samples put similar texts into common
    buckets.  There, each text is compared with the groups found so far, and
    with one after another of a group's members until one is similar.  Links
    join to classes.  Equal texts are one text throughout.  Buckets of many
    different texts are first split by further samples, each part with the
    bucket's first text; what is then still in different classes is searched
    again for similar pairs, by rare shingles and without missing any.

    Returns ``doc_id``, ``class_id`` (the smallest id of the class) and
    ``kept`` (whether the row is the one to keep).  Null and wordless texts
    each form a class of their own, as do rows without an id.  Rows that repeat
    an id share its class and its ``kept``.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    weights = word_weights(rows)
    signed = materialize(rows.select("doc_id", "text").mapInArrow(
        _signatures(weights), "doc_id long, content long, bands array<long>"))
    # Wordless texts and rows without an id have no partners.
    usable = F.col("doc_id").isNotNull() & (F.col("content") != 0)
    texts = materialize(signed.filter(usable).groupBy("content").agg(
        F.min(F.struct("doc_id", "bands")).alias("one")).select("content", F.col("one.doc_id").alias("text_id"), "one.bands"))
    following = F.element_at("bands", ((F.col("band") + 1) % BANDS + 1).cast("int"))
    keys = texts.select("text_id", "bands", F.posexplode("bands").alias("band", "key")).select(
        "text_id", "key", following.alias("next"))
    buckets = keys.groupBy("key").agg(F.min("text_id").alias("leader"), F.count("*").alias("size")).filter("size > 1")
    many = F.col("size") > BUCKET_TEXTS
    shares = (F.col("size") / (4 * BUCKET_TEXTS)).cast("long") + 1
    part = F.when(many, F.xxhash64("next", F.pmod(F.xxhash64("text_id"), shares))).otherwise(0)
    members = materialize(keys.join(buckets, "key").filter("text_id <> leader").select(
        "leader", part.alias("part"), "text_id", many.alias("crowded")).distinct())
    leaders = members.select("leader", "part").distinct().withColumn("text_id", F.col("leader"))
    wanted = members.drop("crowded").withColumn("is_leader", F.lit(False)).unionByName(leaders.withColumn("is_leader", F.lit(True)))
    # One row of each wanted text, then to its buckets.
    found = rows.join(wanted, rows.doc_id == wanted.text_id).select("leader", "part", "doc_id", "is_leader", "text")
    links = found.groupBy("leader", "part").applyInArrow(_verify(weights, threshold), "a long, b long")
    classes = connected_classes(links)
    crowded = members.filter("crowded")
    if crowded.limit(1).count():
        more = materialize(_links_between_classes(rows, crowded, classes, weights, threshold))
        if more.limit(1).count():
            classes = connected_classes(classes.select(F.col("id").alias("a"), F.col("label").alias("b")).union(more))
    classed = texts.join(classes, texts.text_id == classes.id, "left").select(
        "content", F.coalesce("label", "text_id").alias("class_id"))
    own = F.when(usable, F.col("class_id")).otherwise(F.col("doc_id"))
    return signed.join(classed, "content", "left").select(
        "doc_id", own.alias("class_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))
