"""Pack tokenised documents into training sequences of equal cost and almost no padding.

A sequence costs time in proportion to its tokens, and its attention grows with
the square of each document in it.  Documents are therefore taken in descending
length and each goes to the cheapest sequence that still has room for it.

A task packs the documents it reads, a bounded group at a time, so no text is
shuffled.  A group gets exactly the room it needs: full sequences, and for the
rest sequences of a power of two, which need no padding.  A document that fits
nowhere whole is cut.  Text beyond a full sequence needs no packing: it is cut
into full sequences as it is read.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.blocks import slices
from eventide.llm.token_counts import WORD_END
from eventide.session import ship_package
from eventide.sources.tables import read_table

LONGEST = 2048
END_ID = 1
# Hidden size of the model that the costs are estimated for.
WIDTH = 1024
BLOCK_BYTES = 8_000_000
# A group is packed when it holds this many tokens; they take 4 bytes each.
GROUP_TOKENS = 1 << 22
# A worker forgets the pieces it knows when they take more bytes than this.
KNOWN_BYTES = 100_000_000
# A piece longer than this is encoded each time it occurs.
KNOWN_PIECE = 64

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
EMPTY = 2 ** 62


def cost(length: int, width: int = WIDTH) -> int:
    """Relative training time of one document piece: matrix products and attention."""
    return length * (6 * width + length)


def rooms(tokens: int, longest: int) -> list[int]:
    """Lengths of the sequences that hold exactly so many tokens."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def assign(lengths: np.ndarray, longest: int = LONGEST) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents: (document, start in it, length, sequence, offset there) of each piece.

    `least` has the lowest cost among the sequences with just so much room,
    so the cheapest one with enough room is a minimum over its upper part.
    """
    waiting: dict[int, list[tuple[int, int]]] = {}
    sizes = rooms(int(lengths.sum()), longest)
    for sequence, size in enumerate(sizes):
        waiting.setdefault(size, []).append((0, sequence))
    least = np.full(longest + 1, EMPTY)
    least[list(waiting)] = 0
    for document in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[document])
        while left:
            room = left + int(least[left:].argmin()) if left <= longest else longest
            if least[room] == EMPTY:  # it fits nowhere whole: fill the sequence with the most room
                room = int(np.flatnonzero(least < EMPTY)[-1])
            taken = min(left, room)
            spent, sequence = heapq.heappop(waiting[room])
            least[room] = waiting[room][0][0] if waiting[room] else EMPTY
            yield int(document), start, taken, sequence, sizes[sequence] - room
            if room > taken:
                group = waiting.setdefault(room - taken, [])
                heapq.heappush(group, (spent + cost(taken), sequence))
                least[room - taken] = group[0][0]
            start, left = start + taken, left - taken


class Encoder:
    """Token ids of texts; short pieces between blanks are encoded once and kept."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.size = 0

    def pieces(self, distinct: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit numbers."""
        if self.size > KNOWN_BYTES:
            self.known.clear()
            self.size = 0
        new = [piece for piece in distinct if piece not in self.known]
        found = {piece: np.array(x.ids, "<u4").tobytes() for piece, x in zip(
            new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))}
        out = [found[piece] if piece in found else self.known[piece] for piece in distinct]
        short = {piece: ids for piece, ids in found.items() if len(piece) <= KNOWN_PIECE}
        self.known |= short
        self.size += sum(len(ids) + 150 for ids in short.values())  # with Python's own bytes
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; a null text is empty."""
        filled = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(filled, WORD_END, r"\1 \2"), " ")
        words = split.flatten().dictionary_encode()
        pieces = self.pieces(words.dictionary.to_pylist())
        pool = np.frombuffer(b"".join(pieces), "<u4")
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        order = words.indices.to_numpy()
        length, first = sizes[order], (np.cumsum(sizes) - sizes)[order]
        ends = np.cumsum(length)
        # Position of each id in the pool: its word's first id there, plus its place in the word.
        ids = pool[np.arange(length.sum()) + np.repeat(first - ends + length, length)]
        last_word = np.cumsum(pc.list_value_length(split).to_numpy())
        return np.split(ids, np.concatenate([[0], ends])[last_word[:-1]])


def pack(documents: DataFrame, tokenizer_file: str, longest: int = LONGEST,
         end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its place in a sequence, and its token ids.

    A document is its ids and `end_id`; a null or empty text is `end_id` alone.
    `ids` holds little-endian unsigned 32-bit numbers, `start` counts the
    document's ids before the piece.  Each row is a document of its own, also
    when it repeats a doc_id or has none; other columns are ignored.  A sequence
    has `longest` tokens or a power of two, without gaps.  `tokenizer_file` must
    be at this path on every machine.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file)
        waiting: list[tuple] = []  # (doc_id, start, ids, tokens of the document)
        tokens, sequence = 0, 0

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names)

        def group() -> Iterator[pa.RecordBatch]:
            nonlocal waiting, tokens, sequence
            lengths = np.array([len(ids) for _, _, ids, _ in waiting], np.int64)
            found = []
            for k, start, length, place, offset in assign(lengths, longest):
                doc_id, before, ids, size = waiting[k]
                found.append((doc_id, before + start, length, ids[start:start + length].tobytes(),
                              size, sequence + place, offset))
            sequence += len(rooms(tokens, longest))
            waiting, tokens = [], 0
            for at in range(0, len(found), 10_000):
                yield rows(found[at:at + 10_000])

        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            if batch.num_rows and not sequence:
                sequence = batch.column("part")[0].as_py() << 33
            for part in slices(batch, "text", BLOCK_BYTES):
                full = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder.encode(part.column("text"))):
                    ids = np.append(ids, np.uint32(end_id))
                    whole = len(ids) - len(ids) % longest
                    for start in range(0, whole, longest):
                        full.append((doc_id, start, longest, ids[start:start + longest].tobytes(),
                                     len(ids), sequence, 0))
                        sequence += 1
                    if whole < len(ids):
                        waiting.append((doc_id, whole, ids[whole:], len(ids)))
                        tokens += len(ids) - whole
                    if tokens >= GROUP_TOKENS:
                        yield from group()
                if full:
                    yield rows(full)
        if waiting:
            yield from group()

    return (documents.select("doc_id", "text", F.spark_partition_id().alias("part"))
            .mapInArrow(packed, PIECES))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, with a checksum of each piece's ids.

    The tokenizer's folder defaults to TOKENIZER_DIR.
    """
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(read_table(spark, sf_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
