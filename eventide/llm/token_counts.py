"""Count the tokens of every text with a public tokenizer.

Workers get whole Arrow batches, cut into blocks of about equal bytes, and
return lengths only.  The tokenizer never joins characters across a blank, nor
a word with the full stop or comma that ends it, so texts of any length are
split there.  Each distinct piece of a block is encoded once, a worker keeps
the lengths of recent pieces, and the lengths are added up per text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.blocks import slices
from eventide.session import ship_package
from eventide.sources.tables import read_table

LIMIT = 2048
BLOCK_BYTES = 8_000_000
# A worker forgets the lengths it knows when it has more pieces than this.
KNOWN_PIECES = 1_000_000
# Latin letters that stay one letter when lower-cased, before a full stop or comma.
WORD_END = r"([a-zA-Z\x{E0}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}])([.,] )"


def piece_lengths(texts: pa.Array, tokenizer, known: dict[str, int]) -> np.ndarray:
    """Tokens of each text; null counts as empty.

    A line end is as safe a boundary as a blank.  `known` holds lengths of
    pieces from earlier calls and is extended.
    """
    filled = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    filled = pc.replace_substring_regex(filled, WORD_END, r"\1 \2")
    pieces = pc.split_pattern(filled, " ")
    found = pieces.flatten().dictionary_encode()
    distinct = found.dictionary.to_pylist()
    if len(known) > KNOWN_PIECES:
        known.clear()
    new = [piece for piece in distinct if piece not in known]
    encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
    known.update(zip(new, map(len, encoded)))
    lengths = np.fromiter((known[piece] for piece in distinct), np.int64, len(distinct))
    per_piece = lengths[found.indices.to_numpy()]
    ends = np.cumsum(pc.list_value_length(pieces).to_numpy())
    running = np.concatenate([[0], np.cumsum(per_piece)])
    return running[ends] - running[np.concatenate([[0], ends[:-1]])]


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of every text.

    `tokenizer_file` must be at this path on every machine.  Begin, end and
    other added tokens are not counted; special strings inside a text count
    as the tokenizer treats them by default.  A null text is empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                texts = part.column("text")
                tokens = piece_lengths(texts, tokenizer, known)
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the folder defaults to TOKENIZER_DIR."""
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, sf_dir, "documents"),
                        os.path.join(folder, "word_bpe_49k.json"))
