"""Rank all documents for each item of a query set by the terms they share.

A term counts the more, the fewer documents hold it, and its repeats count the
less, the longer a document is.  One pass reads the texts and writes, for each
document, how often it has the terms of the items.  The statistics come from
that table.  Each task then indexes the documents it reads, a bounded block at a
time (`grid_index`), and finds every item's best documents in the block; the
best of all blocks are the result.  Nothing but those is shuffled.

The items' terms travel to every task, so the items are taken in portions of a
bounded number of bytes; an ordinary benchmark is one portion.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.grid_index import GridIndex
from eventide.session import scratch_path, ship_package
from eventide.sources.tables import read_table

RESULTS = 20
PORTION_BYTES = 16_000_000
# A block ends with this many cells or documents.
BLOCK_CELLS = 1 << 20
BLOCK_DOCUMENTS = 1 << 14

# In UTF-8, a term is a run of ASCII letters, digits and bytes above 127.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TERM_BYTES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text with A-Z lower-cased; null has none."""
    return (text or "").encode().translate(TERM_BYTES).lower().split()


def weight(documents: int, holding: int) -> int:
    """Weight of a term that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Score that each occurrence of a term in an item adds for a document."""
    return weights * (1_000_000_000 * counts // (1000 * counts + 12 * damping))


def count_terms(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, the number of its terms, and the places in `vocabulary` that it has, with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {term: k for k, term in enumerate(vocabulary)}
        for batch in batches:
            size, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                held = Counter(filter(place.__contains__, words))
                size.append(len(words))
                terms.append([place[term] for term in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "size", "terms", "counts"])

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, size long, terms array<int>, counts array<long>")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches until they have BLOCK_CELLS cells or BLOCK_DOCUMENTS rows, about."""
    held, cells, rows = [], 0, 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            held.append(part)
            cells += len(part.column("terms").flatten())
            rows += part.num_rows
            if cells >= BLOCK_CELLS or rows >= BLOCK_DOCUMENTS:
                yield pa.Table.from_batches(held)
                held, cells, rows = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def search_blocks(counted: DataFrame, queries: list[tuple], weights: np.ndarray,
                  documents: int, terms: int, most: int) -> DataFrame:
    """Each query's best documents of every block; `queries` hold (item_id, terms, repeats).

    Terms of like weight are neighbours in the index, so that a node's highest
    impact is close to that of each term below it.
    """
    row_of = np.argsort(np.argsort(weights, kind="stable"))
    queries = [(item_id, row_of[held], repeats) for item_id, held, repeats in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            block = block.sort_by("doc_id").combine_chunks()  # equal scores go by doc_id
            size = block["size"].to_numpy()
            damping = 100 - 25 + 25 * size * documents // terms
            lists = block["terms"].combine_chunks()
            column = np.repeat(np.arange(len(size)), lists.value_lengths().to_numpy())
            term = lists.flatten().to_numpy()
            counts = block["counts"].combine_chunks().flatten().to_numpy()
            index = GridIndex(row_of[term], column, impacts(weights[term], counts, damping[column]))
            found = [(item_id, *index.search(rows, repeats, most)) for item_id, rows, repeats in queries]
            if not found:
                return
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, best, _ in found for _ in best], pa.int64()),
                 block["doc_id"].take(pa.array(np.concatenate([best for _, best, _ in found]))).combine_chunks(),
                 pa.array(np.concatenate([scores for _, _, scores in found]))],
                ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(spark: SparkSession, documents: DataFrame, items: DataFrame,
                   most: int = RESULTS) -> DataFrame:
    """item_id, rank, doc_id and score of each item's `most` best documents with a score above 0.

    Equal scores rank by ascending doc_id (null first).  Items without a term
    that a document holds have no rows.  A repeated row of `items` counts once;
    rows that share an item_id but not their text are taken as one longer item.
    Repeated documents rank separately.  Other columns are ignored.
    """
    items = (items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
             .withColumn("bytes", F.octet_length("text").cast("long")))
    total = items.agg(F.sum("bytes")).first()[0] or 0
    portions = total // PORTION_BYTES + 1
    portion = F.pmod(F.xxhash64("item_id"), F.lit(portions))
    found = [best_of_portion(spark, documents, items.where(portion == k), most) for k in range(portions)]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score"))


def best_of_portion(spark: SparkSession, documents: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """Best documents of every block for some items of a bounded size."""
    texts: dict[int | None, Counter] = {}
    for item in items.select("item_id", "text").toLocalIterator():
        texts.setdefault(item.item_id, Counter()).update(terms_of(item.text))
    vocabulary = sorted(set().union(*texts.values()))
    path = scratch_path(spark, "term-counts")
    count_terms(documents, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    totals = counted.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([weight(totals[0], int(n)) for n in holding], np.int64)
    place = {term: k for k, term in enumerate(vocabulary)}
    queries = []
    for item_id, held in texts.items():
        queries.append((item_id, np.array([place[term] for term in held], np.int64),
                        np.array(list(held.values()), np.int64)))
    return search_blocks(counted.where("size > 0"), queries, weights, totals[0], totals[1] or 1, most)


def ranked_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    ship_package(spark)
    return rank_documents(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
