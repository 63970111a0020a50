"""Find near copies of documents by bottom-k sketches of one hash function.

A document's shingles are hashed once.  The hashes are dealt into bins by
their low bits, and a sketch retains the smallest few of each bin.  Inverted
lists hold the documents that agree on all retained hashes of a bin.  Within a
list, the parity bits of two sets bound the number of shingles that only one
of them has, so pairs that cannot be similar enough go no further.  Two passes
link each document with its nearest ones in other groups, a third takes all
pairs that are then still apart.  The joint sketch of a pair estimates its
overlap, and the Jaccard similarity of the full shingle sets decides.
Documents with equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.blocks import broadcast_if_small, slices, text_buffer
from eventide.llm.groups import components, split_groups
from eventide.session import checkpoint_root, ship_package
from eventide.sources.tables import read_table

BINS = 24
RETAINED = 4
# Parity bits per shingle, before rounding up to a power of two.
PARITY_BITS = 4
# Partners of a document that each list proposes in each pass; None for all.
PASSES = (2, 2, None)
# Lists of up to so many documents are compared in full at once.
SHORT_LIST = 6
# Allowance for the error of the estimate from two sketches.
MARGIN = 0.2
BLOCK_BYTES = 2_000_000
PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(PRIME), -1, 1 << 64))
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base)
    steps[:1] = 1
    return np.cumprod(steps)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, A-Z lower-cased, and the n + 1 offsets of the texts."""
    data, at = text_buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[at[:-1][at[:-1] < len(data)]] |= inside[at[:-1][at[:-1] < len(data)]]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = at[1:][at[1:] > at[:-1]] - 1
    ends[last] |= inside[last]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum((LOWER[data] + np.uint64(1)) * powers(PRIME, len(data)))])
    hashes = mixed((sums[stop] - sums[start]) * powers(INVERSE, len(data) + 1)[start])
    return hashes, np.searchsorted(start, at)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `width` words.

    A text with fewer words has its whole sequence as one shingle; a null or
    blank text has none.
    """
    hashes, at = word_hashes(texts)
    joined = hashes.copy()
    for k in range(1, width):
        joined[:len(hashes) - k] = mixed(joined[:len(hashes) - k] * PRIME + hashes[k:])
    for start, end in zip(at[:-1], at[1:]):
        if end - start >= width:
            yield np.unique(joined[start:end - width + 1])
        elif end > start:
            whole = hashes[start:start + 1]
            for k in range(start + 1, end):
                whole = mixed(whole * PRIME + hashes[k:k + 1] + np.uint64(end - start))
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest RETAINED hashes of each bin; free places hold the largest value."""
    retained = np.full((BINS, RETAINED), np.iinfo(np.uint64).max, np.uint64)
    bins = (shingles % np.uint64(BINS)).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    place = np.arange(len(bins)) - np.searchsorted(bins, bins)
    small = place < RETAINED
    retained[bins[small], place[small]] = shingles[order][small]
    return retained


def bin_keys(retained: np.ndarray) -> np.ndarray:
    """One hash of the retained values of each bin; 0 for an empty bin."""
    keys = np.arange(BINS, dtype=np.uint64)
    for column in retained.T:
        keys = mixed(keys * PRIME + column)
    return np.where(retained[:, 0] == np.iinfo(np.uint64).max, np.uint64(0), keys)


def parity_bits(shingles: np.ndarray) -> bytes:
    """For each remainder of the hashes, whether an odd number of them leaves it.

    Two sets differ in at least as many shingles as their parities differ in
    bits.  The number of bits is a power of two, so the parities of a larger
    set can be folded to the length of a smaller one's.
    """
    bits = 1 << max(6, (PARITY_BITS * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_id (hash of the whole set), keys (hash per bin) and parity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                sizes, names, keys, parities = [], [], [], []
                for shingles in shingle_sets(part.column("text"), width):
                    sizes.append(len(shingles))
                    names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    keys.append(bin_keys(sketch(shingles)).tobytes())
                    parities.append(parity_bits(shingles))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                     pa.array(keys, pa.binary()), pa.array(parities, pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "keys", "parity"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, keys binary, parity binary")


def inverted_lists(sketched: DataFrame) -> DataFrame:
    """bucket, doc_id: one row for each document and filled bin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("keys").to_pylist()), np.uint64).reshape(-1, BINS)
            rows, bins = np.nonzero(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[rows, bins].view(np.int64)), batch.column("doc_id").take(pa.array(rows))],
                ["bucket", "doc_id"])

    return sketched.select("doc_id", "keys").mapInArrow(run, "bucket long, doc_id long")


class Parities:
    """Parity bits of many sets, comparable where their lengths are equal or one is twice the other."""

    def __init__(self, parity: np.ndarray):
        self.length = np.fromiter(map(len, parity), np.int64, len(parity))
        # Per length: the sets of that length, then those twice as long, folded.
        self.rows, self.bits, self.place = {}, {}, {}
        for length in np.unique(self.length):
            own, longer = (np.flatnonzero(self.length == x) for x in (length, 2 * length))
            folded = self.words(parity[longer], 2 * length).reshape(len(longer), 2, length // 8)
            self.rows[length] = np.concatenate([own, longer])
            self.bits[length] = np.concatenate([self.words(parity[own], length), folded[:, 0] ^ folded[:, 1]])
            self.place[length] = np.zeros(len(parity), np.int64)
            self.place[length][self.rows[length]] = np.arange(len(own) + len(longer))

    @staticmethod
    def words(parity: np.ndarray, length: int) -> np.ndarray:
        return np.frombuffer(b"".join(parity), np.uint64).reshape(len(parity), length // 8)

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Differing bits of the pairs of rows; the largest integer where lengths are too different."""
        found = np.full(len(a), np.iinfo(np.int32).max, np.int64)
        short, long = np.minimum(self.length[a], self.length[b]), np.maximum(self.length[a], self.length[b])
        for length in np.unique(short):
            pick = np.flatnonzero((short == length) & (long <= 2 * length))
            bits, place = self.bits[length], self.place[length]
            found[pick] = np.bitwise_count(bits[place[a[pick]]] ^ bits[place[b[pick]]]).sum(axis=1, dtype=np.int64)
        return found


def may_link(differing: np.ndarray, size: np.ndarray, other_size: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes that differ in so many shingles are similar enough."""
    return (100 + percent) * differing <= (100 - percent) * (size + other_size)


def list_pairs(lists: np.ndarray, ids: np.ndarray, component: np.ndarray, parity: np.ndarray,
               size: np.ndarray, nearest: int | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of all lists of a block of rows, which are ordered by list.

    Short lists, by far the most, are compared together: each row with the
    next, the next but one, and so on.
    """
    edges = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1], [True]]))
    length = np.repeat(np.diff(edges), np.diff(edges))
    left, right = [], []
    short = np.flatnonzero(length <= SHORT_LIST)
    parities = Parities(parity[short])
    for step in range(1, SHORT_LIST):
        a = np.flatnonzero((lists[short][:-step] == lists[short][step:])
                           & (component[short][:-step] != component[short][step:]))
        one, other = short[a], short[a + step]
        linked = may_link(parities.differences(a, a + step), size[one], size[other], percent)
        left.append(ids[one[linked]])
        right.append(ids[other[linked]])
    for start, end in zip(edges[:-1], edges[1:]):
        if end - start > SHORT_LIST:
            a, b = candidate_pairs(*(x[start:end] for x in (ids, component, parity, size)), nearest, percent)
            left.append(a)
            right.append(b)
    a, b = np.concatenate(left), np.concatenate(right)
    both = np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0)
    return both[:, 0], both[:, 1]


def candidate_pairs(ids: np.ndarray, component: np.ndarray, parity: np.ndarray, size: np.ndarray,
                    nearest: int | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents in one list whose parities allow a link.

    Only pairs of different components count.  Members of the largest one are
    not paired with each other, so only the others are compared with all.
    `nearest` keeps that many best partners of each among those of like length.
    """
    names, sizes = np.unique(component, return_counts=True)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(names) > 1:
        largest = names[sizes.argmax()]
        parities = Parities(parity)
        for length, rows in parities.rows.items():
            bits, own = parities.bits[length], np.count_nonzero(parities.length == length)
            for place in np.flatnonzero(component[rows] != largest):
                row = rows[place]
                # Two longer sets meet at their own length.
                others = rows if place < own else rows[:own]
                differing = np.bitwise_count(bits[:len(others)] ^ bits[place]).sum(axis=1, dtype=np.int64)
                partners = np.flatnonzero(may_link(differing, size[row], size[others], percent)
                                          & (component[others] != component[row]))
                if nearest and len(partners) > nearest:
                    partners = partners[np.argpartition(differing[partners], nearest)[:nearest]]
                left.append(np.full(len(partners), row))
                right.append(others[partners])
    return ids[np.concatenate(left)], ids[np.concatenate(right)]


def pairs_of_lists(members: DataFrame, nearest: int | None, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of all lists (list, doc_id, component, parity, n_shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in [*batches, None]:
            frame = batch.to_pandas() if batch is not None else None
            rows = pd.concat([x for x in (rest, frame) if x is not None]) if rest is not None else frame
            if rows is None or not len(rows):
                continue
            lists = rows["list"].to_numpy()
            # The last list may go on in the next batch.
            end = len(rows) if batch is None else int(np.searchsorted(lists, lists[-1]))
            rest, rows, lists = rows.iloc[end:], rows.iloc[:end], lists[:end]
            if len(rows):
                a, b = list_pairs(lists, rows["doc_id"].to_numpy(), rows["component"].to_numpy(),
                                  rows["parity"].to_numpy(), rows["n_shingles"].to_numpy(), nearest, percent)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            if batch is None:
                rest = None

    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.select("list", "doc_id", "component", "parity", "n_shingles")
            .repartition(partitions, "list").sortWithinPartitions("list")
            .mapInArrow(run, "a long, b long").distinct())


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """doc_id and shingles: the sorted hashes of the whole set, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def similar_enough(one: bytes, other: bytes, percent: int) -> bool:
    """Estimate the overlap from the joint sketch, then count it on the full sets."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    size = BINS * RETAINED
    joint = np.unique(np.concatenate([a[:size], b[:size]]))[:size]
    shared = np.isin(joint, a[:size]) & np.isin(joint, b[:size])
    if len(joint) and shared.mean() < percent / 100 - MARGIN:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def confirmed(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar_enough(x.as_py(), y.as_py(), percent)
                    for x, y in zip(batch.column("one"), batch.column("other"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = full_sets(documents.join(broadcast_if_small(ids), "doc_id"), width).dropDuplicates(["doc_id"])
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(
        run, "a long, b long")


def unsettled(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the lists that still hold documents of several components."""
    named = (lists.join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("list", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed_lists = (named.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where(F.col("low") != F.col("high")).select("list"))
    return named.join(mixed_lists, "list")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document (doc_id, text).

    Documents link when 100 times the shared shingles are at least `percent`
    times all shingles of both.  A component is named by its smallest doc_id,
    which is the one to keep.  Texts without a word link with nothing.
    """
    checkpoint_root(documents.sparkSession)
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    sketched = sketches(texts, width).checkpoint()
    filled = sketched.where(F.col("n_shingles") > 0)
    classes = filled.groupBy("set_id").agg(F.min(F.struct("doc_id", "keys", "parity", "n_shingles")).alias("first"))
    firsts = classes.select("first.*").checkpoint()
    lists = (split_groups(inverted_lists(firsts), "bucket", "doc_id")
             .select(F.xxhash64("bucket", "cell").alias("list"), "doc_id").checkpoint())
    sets = firsts.select("doc_id", "parity", "n_shingles")

    groups = None
    for nearest in PASSES:
        if groups is None:
            members = lists.withColumn("component", F.col("doc_id"))
        else:
            members = unsettled(lists, groups)
        pairs = pairs_of_lists(members.join(sets, "doc_id"), nearest, percent).checkpoint()
        if groups is not None and pairs.isEmpty():
            break
        links = confirmed(pairs, texts, width, percent)
        if groups is not None:
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = components(links).checkpoint()
    of_class = (classes.select("set_id", F.col("first.doc_id").alias("first_id"))
                .join(groups, F.col("first_id") == F.col("node"), "left")
                .select("set_id", F.coalesce("component", "first_id").alias("component_id")))
    linked = filled.select("doc_id", "n_shingles", "set_id").join(of_class, "set_id").drop("set_id")
    alone = sketched.where(F.col("n_shingles") == 0).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents that share at least 80% of their word pairs."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=2)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, and all that have no copy."""
    copies = (near_duplicates(documents).where(~F.col("kept")).select("doc_id"))
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
