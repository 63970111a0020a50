"""Remove passages that an earlier document already has, byte by byte.

A passage counts when it has at least LENGTH bytes.  Every string of that
length has a landmark: the place of its smallest hashed run of a few bytes.
Equal strings have equal landmarks, so a document is cut into pieces whose
strings share a landmark, and the landmark's hash deals the pieces out.  All
copies of a string then lie in one bucket, whatever surrounds them.

Some short runs are so common that their strings alone would fill a task.
They are counted first, and become landmarks only of strings that have no
other run, so a bucket's share of the text doesn't grow with the corpus.

Equal pieces are reduced to one of the earliest document, first in each block
of text and then in the bucket, so a passage that very many documents share
costs a bucket little more than its places.

Within a bucket, suffixes are sorted by mergesort.  Two suffixes are compared
by their prefix hashes: binary search finds how far they agree, and the next
byte decides.  Neighbours that agree over the whole length are compared byte
by byte before the later document loses the string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.blocks import text_buffer
from eventide.session import ship_package
from eventide.sources.tables import read_table

LENGTH = 50
LANDMARK = 8
# Text whose pieces are dealt out together: the more, the fewer and larger the rows.
BLOCK_BYTES = 32_000_000
# Arrays of several numbers a byte are made for so many bytes at a time.
SLICE_BYTES = 1_000_000
# Compressed pieces that a batch of rows holds.
BATCH_BYTES = 8_000_000
BUCKETS_PER_PARTITION = 16
# Beyond so many bytes, a bucket is freed of copies while it is still being read.
REDUCE_BYTES = 16_000_000
# Suffixes of more bytes than these are not sorted at once.
SORT_BYTES = 4_000_000
# A bucket is sorted in so many cells, whose arrays fit the processor's cache.
CELLS = 8
PRIME = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(PRIME), -1, 1 << 64))


POWERS: dict[np.uint64, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, 1, ...; the longest list so far is kept for later calls."""
    if len(POWERS.get(base, ())) < count:
        steps = np.full(count, base)
        steps[:1] = 1
        POWERS[base] = np.cumprod(steps)
    return POWERS[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class PrefixHashes:
    """Polynomial hashes of all prefixes of a buffer, from which any run of bytes gets its own."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(PRIME, len(data)), out=self.sums[1:])
        self.shift = powers(INVERSE, len(data) + 1)

    def all_runs(self, length: int) -> np.ndarray:
        """Hash of the run of `length` bytes at every place where one fits."""
        return (self.sums[length:] - self.sums[:-length]) * self.shift[:len(self.sums) - length]

    def runs(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces_of(data: np.ndarray, at: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start, end, landmark hash and own hash of every piece of the texts in a buffer.

    The strings that start at start, ..., end - LENGTH share the landmark.
    Runs whose hashes are in `common` are landmarks only where there is no other.
    """
    found = [(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)]
    for low in range(0, len(data) - LENGTH + 1, SLICE_BYTES):
        part = data[low:low + SLICE_BYTES + LENGTH - 1]
        first = int(np.searchsorted(at, low, side="right")) - 1
        last = int(np.searchsorted(at, low + len(part)))
        row, start, end, *hashes = pieces_of_slice(part, np.clip(at[first:last + 1] - low, 0, len(part)), common)
        found.append((row + first, start + low, end + low, *hashes))
    return tuple(np.concatenate(x) for x in zip(*found))


def pieces_of_slice(data: np.ndarray, at: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    prefixes = PrefixHashes(data)
    hashes = mixed(prefixes.all_runs(LANDMARK))
    ranked = hashes >> np.uint64(1) & np.uint64(0x7FFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    if len(common):
        # Few runs share their leading bits with a common one; only those are looked up.
        maybe = np.zeros(1 << 20, bool)
        maybe[(common >> np.uint64(44)).astype(np.int64)] = True
        places = np.flatnonzero(maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        ranked[places[np.isin(hashes[places], common)]] |= np.uint64(1 << 63)
    landmark = (sliding_least(ranked, LENGTH - LANDMARK + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fits = np.zeros(len(landmark) + 1, bool)
    for start, end in zip(at[:-1], at[1:]):
        fits[start:max(start, end - LENGTH + 1)] = True
    fits[-1] = False
    begins = fits[:-1].copy()
    begins[1:] &= (landmark[1:] != landmark[:-1]) | ~fits[:-2]
    begins[at[1:-1][at[1:-1] < len(begins)]] |= fits[at[1:-1][at[1:-1] < len(begins)]]
    start = np.flatnonzero(begins)
    closes = fits[:-1] & (np.append(begins[1:], True) | ~fits[1:])
    end = np.flatnonzero(closes) + LENGTH
    return (np.searchsorted(at, start, side="right") - 1, start, end, hashes[landmark[start]],
            whole_hashes(prefixes, start, end - start))


def whole_hashes(hashes: PrefixHashes, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of whole pieces, which tell their sizes apart too."""
    return mixed(hashes.runs(begin, size) + size.astype(np.uint64))


def hashed_slices(size: np.ndarray, data: np.ndarray) -> Iterator[tuple[slice, int, PrefixHashes]]:
    """Runs of about SLICE_BYTES of pieces that follow each other: which, where they begin, and their hashes."""
    ends = np.cumsum(size)
    for a, b in slice_bounds(ends):
        low = int(ends[a] - size[a])
        yield slice(a, b), low, PrefixHashes(data[low:ends[b - 1]])


def common_landmarks(documents: DataFrame, buckets: int) -> np.ndarray:
    """Hashes of all landmarks with more pieces than a bucket has on average, and of some with half as many.

    A block of text reports those with more than half that share of its
    pieces, so the reports hold at least half of what a common landmark has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, at, _, _ in text_blocks(batch):
                landmark = pieces_of(data, at, np.zeros(0, np.uint64))[3]
                names, counts = np.unique(landmark, return_counts=True)
                often = counts * 2 * buckets > len(landmark)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, *names[often].view(np.int64).tolist()], pa.int64()),
                     pa.array([len(landmark), *counts[often].tolist()], pa.int64())], ["landmark", "n"])

    # The row without a landmark counts all pieces and so comes first.
    rows = (documents.select("doc_id", "text").mapInArrow(run, "landmark long, n long")
            .groupBy("landmark").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first("landmark")).limit(2 * buckets + 1).collect())
    return np.array([r["landmark"] for r in rows[1:] if r["n"] * 2 * buckets > rows[0]["n"]],
                    np.int64).view(np.uint64)


def slice_bounds(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """First piece, and the one after the last, of runs of about SLICE_BYTES; pieces end at `ends`."""
    if len(ends):
        inner = np.searchsorted(ends, np.arange(SLICE_BYTES, ends[-1], SLICE_BYTES), side="right")
        cuts = np.unique([0, *inner.tolist(), len(ends)]).tolist()
        yield from zip(cuts, cuts[1:])


def gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of `size` bytes at the given places, one after the other."""
    ends = np.cumsum(size)
    out = np.empty(ends[-1] if len(ends) else 0, data.dtype)
    for a, b in slice_bounds(ends):
        low, high = ends[a] - size[a], ends[b - 1]
        out[low:high] = data[np.arange(low, high) + np.repeat((start - ends + size)[a:b], size[a:b])]
    return out


def text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, offsets, doc_ids and first places of about BLOCK_BYTES of text at a time.

    Longer texts are cut; neighbouring parts share LENGTH - 1 bytes, so every
    string lies in exactly one part.
    """
    data, at = text_buffer(batch.column("text"))
    ids = batch.column("doc_id").to_numpy()
    rows, starts, ends = [], [], []
    for row, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        for part in range(start, max(end - LENGTH + 1, start), BLOCK_BYTES):
            rows.append(row)
            starts.append(part)
            ends.append(min(end, part + BLOCK_BYTES + LENGTH - 1))
    rows, starts, ends = (np.array(x, np.int64) for x in (rows, starts, ends))
    block = np.cumsum(ends - starts) // BLOCK_BYTES
    for k in np.unique(block):
        own = block == k
        size = ends[own] - starts[own]
        yield (np.concatenate([data[a:b] for a, b in zip(starts[own], ends[own])]), np.concatenate([[0], np.cumsum(size)]),
               ids[rows[own]], starts[own] - at[rows[own]])


def later_copies(ids, begin, size, data, whole) -> np.ndarray:
    """Marks the pieces that an earlier document has too.

    `begin` is their place in the data, `whole` their hashes.
    """
    often = np.flatnonzero(repeated(whole))
    order = often[np.lexsort((ids[often], whole[often]))]
    later = np.zeros(len(ids), bool)
    if len(order):
        new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
        lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        copies = ids[order] > ids[lead]
        order, lead = order[copies], lead[copies]
        later[order] = same_bytes(data, begin[order], begin[lead], size[order], size[lead])
    return later


def deal_pieces(documents: DataFrame, buckets: int, common: np.ndarray = np.zeros(0, np.uint64)) -> DataFrame:
    """bucket and compressed pieces: one row for each block of text and bucket.

    Pieces that an earlier document of the block has too are settled here.
    Their places come joined in a row without `pieces`, in any bucket.
    """
    def rows(bucket, size, pieces, settled) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket, pa.int64()), pa.array(size, pa.int64()),
             pa.array(pieces, pa.binary()), pa.array(settled, pa.binary())],
            ["bucket", "size", "pieces", "settled"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = buckets * CELLS
        for batch in batches:
            for data, at, ids, first in text_blocks(batch):
                row, start, end, landmark, whole = pieces_of(data, at, common)
                later = later_copies(ids[row], start, end - start, data, whole)
                place = start[later] - at[row[later]] + first[row[later]]
                settled = pack_spans(*join_spans(ids[row[later]], place, place + (end - start)[later]))
                # The first document spreads the rows of settled places over the buckets.
                spread = int(mixed(ids[:1].astype(np.uint64))[0] % np.uint64(buckets)) if len(ids) else 0
                yield rows([spread], [settled[0]], [None], [settled[1]])
                row, start, end, landmark = (x[~later] for x in (row, start, end, landmark))
                # The smallest integer type that holds all cells sorts fastest.
                cell = (mixed(landmark) % np.uint64(cells)).astype(np.min_scalar_type(cells))
                order = np.argsort(cell, kind="stable")
                cell, row, start, size = cell[order].astype(np.int64), row[order], start[order], (end - start)[order]
                place, owner = start - at[row] + first[row], ids[row]
                names, cuts = np.unique(cell // CELLS, return_index=True)
                packed, held = [], 0
                for name, a, b in zip(names.tolist(), cuts, [*cuts[1:], len(cell)]):
                    packed.append((name, *pack(np.bincount(cell[a:b] % CELLS, minlength=CELLS), owner[a:b],
                                               place[a:b], size[a:b], gather(data, start[a:b], size[a:b]))))
                    held += len(packed[-1][2])
                    if held > BATCH_BYTES or b == len(cell):
                        yield rows(*zip(*packed), [None] * len(packed))
                        packed, held = [], 0

    return documents.select("doc_id", "text").mapInArrow(
        run, "bucket long, size long, pieces binary, settled binary")


def pack_spans(ids, start, end) -> tuple[int, bytes]:
    """Spans ordered by document, compressed; and their size before."""
    raw = np.concatenate([np.diff(ids, prepend=0), start, end - start])
    raw = raw.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(raw), pa.Codec("zstd").compress(raw, asbytes=True)


def unpack_spans(size: int, packed: bytes) -> tuple[np.ndarray, ...]:
    """doc_id, start and end of packed spans."""
    raw = np.frombuffer(pa.Codec("zstd").decompress(packed, size, asbytes=True), np.uint8)
    ids, start, length = raw.reshape(8, -1).T.copy().view(np.int64)[:, 0].reshape(3, -1)
    return np.cumsum(ids), start, start + length


def pack(counts, ids, place, size, texts) -> tuple[int, bytes]:
    """Pieces per cell, their numbers by column and their bytes, compressed; and the size before."""
    raw = b"".join([counts.astype(np.int64).tobytes(), np.diff(ids, prepend=0).astype(np.int64).tobytes(),
                    place.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(),
                    size.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), texts.tobytes()])
    return len(raw), pa.Codec("zstd", 3).compress(raw, asbytes=True)


def unpack(size: int, pieces: bytes) -> list[tuple[np.ndarray, ...]]:
    """For each cell doc_id, place in the document and size of its pieces, and all their bytes."""
    raw = np.frombuffer(pa.Codec("zstd").decompress(pieces, size, asbytes=True), np.uint8)
    counts, raw = raw[:8 * CELLS].view(np.int64), raw[8 * CELLS:]
    n = int(counts.sum())
    ids = np.cumsum(raw[:8 * n].view(np.int64))
    place = np.ascontiguousarray(raw[8 * n:16 * n].reshape(8, n).T).view(np.int64)[:, 0]
    length = np.ascontiguousarray(raw[16 * n:20 * n].reshape(4, n).T).view(np.int32)[:, 0].astype(np.int64)
    cuts = np.concatenate([[0], np.cumsum(counts)])
    edges = 20 * n + np.concatenate([[0], np.cumsum(length)])[cuts]
    return [(ids[a:b], place[a:b], length[a:b], raw[low:high])
            for a, b, low, high in zip(cuts, cuts[1:], edges, edges[1:])]


def words_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that orders like them."""
    words = np.ndarray(max(len(data) - 7, 0), np.uint64, np.ascontiguousarray(data), strides=(1,))
    return words[places].byteswap()


def agreement(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of bytes, below LENGTH, over which the different suffixes at a and b agree."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.runs(a, middle) == hashes.runs(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray) -> np.ndarray:
    """The starts in the order of the LENGTH bytes that follow them; equal ones keep their order.

    Mergesort of all runs at once: binary search gives each element's rank in
    the run it is merged with.  The first sixteen bytes, read as numbers,
    settle most comparisons; prefix hashes settle the rest.
    """
    head, following = words_at(data, starts), words_at(data, starts + 8)
    order = np.lexsort((following, head))
    starts, head, following = starts[order], head[order], following[order]
    strings = hashes.runs(starts, LENGTH)
    new = np.ones(len(starts), bool)
    new[1:] = (head[1:] != head[:-1]) | (following[1:] != following[:-1])
    group = np.flatnonzero(new)[np.cumsum(new) - 1]
    size = np.diff(np.append(np.flatnonzero(new), len(starts)))[np.cumsum(new) - 1]
    width = 1
    while width < size.max(initial=0):
        active = np.flatnonzero(size > width)
        base, own = group[active], active - group[active]
        run = own // width
        left = run % 2 == 0
        low = np.where(left, run + 1, run - 1) * width
        high = np.minimum(low + width, size[active])
        low = np.minimum(low, high)
        first = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            mine, other = active[open_], base[open_] + middle
            after = ~left[open_]
            differ = np.flatnonzero(strings[mine] != strings[other])
            mine, other = starts[mine[differ]], starts[other[differ]]
            agree = agreement(hashes, mine, other)
            after[differ] = data[other + agree] < data[mine + agree]
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        target = base + run // 2 * 2 * width + own % width + low - first
        starts[target], strings[target] = starts[active], strings[active]
        width *= 2
    return starts


def repeated(values: np.ndarray) -> np.ndarray:
    """Marks values that may occur more than once; none that does is left out."""
    bits = max(10, int(len(values)).bit_length() + 2)
    slot = (mixed(values) >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(slot, minlength=1 << bits)[slot] > 1


def removed_in_bucket(ids, place, size, data) -> tuple[np.ndarray, ...]:
    """doc_id, start and end of the strings that an earlier document has too."""
    if len(data) <= SORT_BYTES:
        return removed_by_sorting(ids, place, size, data)
    settled = []
    ids, place, size, data = without_copies([(ids, place, size, data)], settled)
    found = [*settled, *(removed_by_sorting(*part) for part in strings_by_hash(ids, place, size, data))]
    return tuple(np.concatenate(x) for x in zip(*found))


def strings_by_hash(ids, place, size, data) -> Iterator[tuple[np.ndarray, ...]]:
    """The strings whose hash occurs again, as pieces of their own, in parts of at most about SORT_BYTES.

    The hash decides on the part, so equal strings stay together.
    """
    begin = np.cumsum(size) - size
    ends = np.cumsum(size - LENGTH + 1)
    starts = np.empty(ends[-1] if len(ends) else 0, np.int64)
    strings = np.empty(len(starts), np.uint64)
    for own, low, hashes in hashed_slices(size, data):
        count = size[own] - LENGTH + 1
        here = slice(ends[own][0] - count[0], ends[own][-1])
        starts[here] = np.arange(here.start, here.stop) + np.repeat(begin[own] - ends[own] + count, count)
        strings[here] = mixed(hashes.runs(starts[here] - low, LENGTH))
    parts = len(starts) * LENGTH // SORT_BYTES + 1
    part = (strings % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.cumsum(np.bincount(part, minlength=parts))[:-1]):
        own = starts[own[repeated(strings[own])]]
        piece = np.searchsorted(begin, own, side="right") - 1
        length = np.full(len(own), LENGTH)
        yield ids[piece], place[piece] + own - begin[piece], length, gather(data, own, length)


def removed_by_sorting(ids, place, size, data) -> tuple[np.ndarray, ...]:
    ends = np.cumsum(size)
    begin = ends - size
    hashes = PrefixHashes(data)
    # Equal pieces of later documents are removed whole.
    copies = later_copies(ids, begin, size, data, whole_hashes(hashes, begin, size))
    single = ~copies
    found = [(ids[copies], place[copies], place[copies] + size[copies])]
    # Strings of different pieces: sort those whose hash occurs again.
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begin[single]] += 1
    edges[ends[single] - LENGTH + 1] -= 1
    starts = np.flatnonzero(np.cumsum(edges, dtype=np.int8)[:len(data) - LENGTH + 1])
    starts = starts[repeated(hashes.runs(starts, LENGTH))]
    piece = np.searchsorted(ends, starts, side="right")
    by_document = np.argsort(ids[piece], kind="stable")
    ordered = sort_suffixes(data, hashes, starts[by_document])
    owner = np.searchsorted(ends, ordered, side="right")
    if len(ordered):
        strings = hashes.runs(ordered, LENGTH)
        equal = np.concatenate([[False], strings[1:] == strings[:-1]])
        pair = np.flatnonzero(equal)
        fixed = np.full(len(pair), LENGTH)
        equal[pair] = same_bytes(data, ordered[pair], ordered[pair - 1], fixed, fixed)
        earliest = np.flatnonzero(~equal)[np.cumsum(~equal) - 1]
        gone = ids[owner] > ids[owner[earliest]]
        start = (place[owner] + ordered - begin[owner])[gone]
        found.append((ids[owner[gone]], start, start + LENGTH))
    return tuple(np.concatenate(x) for x in zip(*found))


def same_bytes(data, a, b, size_a, size_b) -> np.ndarray:
    """Whether two runs of at least eight bytes are equal, for many pairs."""
    same = size_a == size_b
    for k in range(0, int(size_a.max(initial=0)), 8):
        # The last eight bytes may overlap those before.
        open_ = np.flatnonzero(same & (k < size_a))
        step = np.minimum(k, size_a[open_] - 8)
        same[open_] = words_at(data, a[open_] + step) == words_at(data, b[open_] + step)
    return same


def join_spans(ids, start, end) -> tuple[np.ndarray, ...]:
    """Merge spans of one document that overlap or touch."""
    order = np.lexsort((start, ids))
    ids, start, end = ids[order], start[order], end[order]
    if not len(ids):
        return ids, start, end
    # Offsets by document keep the running end from reaching into the next one.
    shift = np.cumsum(np.concatenate([[0], ids[1:] != ids[:-1]])) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate([[True], (start + shift)[1:] > reach[:-1]]) | np.concatenate([[True], ids[1:] != ids[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], start[first], reach[last] - shift[last]


def repeated_spans(documents: DataFrame, partitions: int) -> DataFrame:
    """part, size and spans: packed places of repeated strings, for documents of each part.

    A partition handles its buckets one by one and sends each part one row,
    so the number of rows doesn't depend on the number of buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for pieces in cells_of(batches, found):
            found.append(join_spans(*removed_in_bucket(*(np.concatenate(c) for c in zip(*pieces)))))
        if not found:
            return
        ids, start, end = join_spans(*(np.concatenate(c) for c in zip(*found)))
        part = part_of(ids, partitions)
        order = np.argsort(part, kind="stable")
        names, cuts = np.unique(part[order], return_index=True)
        packed = []
        for own in np.split(order, cuts[1:]):
            if len(own):
                packed.append(pack_spans(ids[own], start[own], end[own]))
        sizes, spans = zip(*packed) if packed else ([], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), pa.array(spans, pa.binary())],
            ["part", "size", "spans"])

    buckets = partitions * BUCKETS_PER_PARTITION
    return (deal_pieces(documents, buckets, common_landmarks(documents, buckets))
            .repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "part long, size long, spans binary"))


def cells_of(batches: Iterator[pa.RecordBatch], settled: list) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """The unpacked pieces of one cell after the other; rows come ordered by bucket.

    Spans found on the way are added to `settled`.  Whenever the pieces of a
    bucket have doubled, those of later documents leave it.
    """
    bucket, cells, held, most = None, [[] for _ in range(CELLS)], 0, REDUCE_BYTES
    for batch in batches:
        for name, size, packed, spans in zip(*(batch.column(c) for c in ("bucket", "size", "pieces", "settled"))):
            if name.as_py() != bucket:
                yield from filter(None, cells)
                bucket, cells, held, most = name.as_py(), [[] for _ in range(CELLS)], 0, REDUCE_BYTES
            if spans.is_valid:
                settled.append(unpack_spans(size.as_py(), spans.as_py()))
                continue
            for cell, pieces in zip(cells, unpack(size.as_py(), packed.as_py())):
                if len(pieces[0]):
                    cell.append(pieces)
            held += size.as_py()
            if held > most:
                cells = [[without_copies(cell, settled)] if cell else [] for cell in cells]
                held = sum(len(cell[0][3]) for cell in cells if cell)
                most = max(REDUCE_BYTES, 2 * held)
    yield from filter(None, cells)


def without_copies(pieces: list[tuple[np.ndarray, ...]], settled: list) -> tuple[np.ndarray, ...]:
    """The pieces that no earlier document has; the places of the others go to `settled`."""
    ids, place, size, data = (np.concatenate(c) for c in zip(*pieces))
    begin = np.cumsum(size) - size
    whole = [whole_hashes(hashes, begin[own] - low, size[own]) for own, low, hashes in hashed_slices(size, data)]
    later = later_copies(ids, begin, size, data, np.concatenate(whole))
    settled.append(join_spans(ids[later], place[later], (place + size)[later]))
    return ids[~later], place[~later], size[~later], gather(data, begin[~later], size[~later])


def compressed_texts(documents: DataFrame, partitions: int) -> DataFrame:
    """part, doc_id, n_bytes and the compressed text, which halves what the join moves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            texts = [(text.as_py() or "").encode() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part_of(batch.column("doc_id").to_numpy(), partitions), pa.int64()),
                 batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())],
                ["part", "doc_id", "n_bytes", "packed"])

    return documents.mapInArrow(run, "part long, doc_id long, n_bytes long, packed binary")


def part_of(doc_ids: np.ndarray, parts: int) -> np.ndarray:
    """Part of the corpus that a document belongs to; hashed, as doc_ids may come in steps."""
    return (mixed(doc_ids.astype(np.uint64) * PRIME) % np.uint64(parts)).astype(np.int64)


def remove_repeats(text: bytes, start: np.ndarray, end: np.ndarray) -> bytes:
    """What is left of a text without the given, ordered spans."""
    edges = [0, *np.column_stack([start, end]).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `kept`, the bytes that stay, of every text.

    A byte goes when a string of LENGTH bytes covers it that also starts in a
    document with a smaller doc_id.  Null texts are empty, and texts shorter
    than LENGTH lose nothing.  What stays can break a character apart.
    """
    ship_package(documents.sparkSession)
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        spans = [unpack_spans(n.as_py(), p.as_py()) for n, p in zip(found["size"], found["spans"])]
        ids, start, end = join_spans(*(
            np.concatenate(x) for x in zip(*spans))) if spans else (np.zeros(0, np.int64),) * 3
        rows = []
        for doc_id, size, packed in zip(*(texts[c].to_pylist() for c in ("doc_id", "n_bytes", "packed"))):
            low, high = np.searchsorted(ids, [doc_id, doc_id + 1])
            whole = pa.Codec("zstd").decompress(packed, size, asbytes=True)
            kept = remove_repeats(whole, start[low:high], end[low:high])
            rows.append((doc_id, len(whole), len(whole) - len(kept), int(high - low), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = documents.select("doc_id", "text")
    return (compressed_texts(texts, partitions).groupBy("part")
            .cogroup(repeated_spans(texts, partitions).groupBy("part"))
            .applyInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document how much of it earlier documents have, and a hash of what stays."""
    return without_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
