"""Link embeddings that point in nearly the same direction.

A random projection, cut into steps of equal width, puts close vectors into
the same step more often than distant ones.  Several projections together
make a bucket, several tables of buckets make sure that hardly any close pair
is missed, and the exact cosine decides.  Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.groups import components, local_components, split_groups
from eventide.session import checkpoint_root, ship_package
from eventide.sources.tables import read_table

COSINE = 0.9
WIDTH = 2.0
# Share of the pairs just at the cosine limit that may be missed.
MISSED = 0.001
# Unrelated vectors per bucket that the number of projections aims at.
CHANCE_ROWS = 150
# Sizes of the steps in which a task compares vectors; they bound its memory.
STACKED_VALUES = 1_000_000
BLOCK_ROWS = 512
PAIRS_AT_ONCE = 100_000


def step_probability(distance: float, width: float = WIDTH) -> float:
    """Probability that two vectors at a distance fall into the same step."""
    ratio = width / distance
    tail = math.erfc(ratio / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio ** 2 / 2))


def table_shape(vectors: int, cosine: float = COSINE) -> tuple[int, int]:
    """Number of tables and of projections per table for so many vectors."""
    near = step_probability(math.sqrt(2 - 2 * cosine))
    far = step_probability(math.sqrt(2))
    projections = max(2, math.ceil(math.log(max(vectors, 1) / CHANCE_ROWS) / -math.log(far)))
    return math.ceil(math.log(MISSED) / math.log(1 - near ** projections)), projections


def bucket_keys(unit: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """One 64-bit bucket per unit vector and table."""
    size = unit.shape[1]
    random = np.random.default_rng([size, tables, projections])
    directions = random.standard_normal((size, tables * projections))
    shifts = random.uniform(0, WIDTH, tables * projections)
    steps = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64)
    keys = np.zeros((len(unit), tables), np.int64)
    for k in range(projections):
        keys = keys * np.int64(6364136223846793005) + steps[:, k::projections][:, :tables] + 1442695
    return keys ^ (np.arange(tables) * np.int64(0x5851F42D4C957F2D) + size)


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite parts, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from lists of one common length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Places of the vectors of each length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        yield np.flatnonzero(lengths == length)


def close_pairs(unit: np.ndarray, cells: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places a < b of all rows of one cell whose cosine reaches the limit.

    `cells` numbers the rows' cells in ascending order.  Small cells of one
    size are compared in one stacked product, large ones in blocks of rows.
    """
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    sizes = np.diff(starts, append=len(cells))
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in np.unique(sizes[sizes > 1]):
        same = starts[sizes == size]
        step = max(1, STACKED_VALUES // (size * max(size, unit.shape[1])))
        for first in range(0, len(same), step):
            begin = same[first:first + step]
            members = unit[begin[:, None] + np.arange(size)]
            for block in range(0, size, BLOCK_ROWS):
                near = members[:, block:block + BLOCK_ROWS] @ members.transpose(0, 2, 1) >= cosine
                cell, a, b = np.nonzero(near)
                a += block
                keep = a < b
                left.append(begin[cell[keep]] + a[keep])
                right.append(begin[cell[keep]] + b[keep])
    return np.concatenate(left), np.concatenate(right)


def compare_cells(rows: pa.Table, tables: int, projections: int, cosine: float) -> pa.RecordBatch:
    """Links found in whole cells: vec_id, links (copies linked), and `other` in the same component.

    A pair counts in the first table whose bucket it shares, and a pair of
    one part counts in that part's own cell, so no pair counts twice.
    """
    vectors = rows["embedding"].combine_chunks()
    table, part, low, high, copies, ids = (
        rows[name].to_numpy() for name in ("table", "part", "low", "high", "copies", "vec_id"))
    cells = cell_numbers(rows)
    left, right = [], []
    for places in by_length(vectors):
        unit = unit_rows(vectors.take(pa.array(places)))
        a, b = close_pairs(unit, cells[places], cosine)
        own = places[a]
        keep = (low[own] == high[own]) | (part[own] != part[places[b]])
        a, b = a[keep], b[keep]
        # Only rows with a link need their buckets in the other tables.
        linked, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        keys = bucket_keys(unit[linked], tables, projections)
        for first in range(0, len(a), PAIRS_AT_ONCE):
            pairs = slice(first, first + PAIRS_AT_ONCE)
            shared = keys[place[:len(a)][pairs]] == keys[place[len(a):][pairs]]
            counts = shared.argmax(axis=1) == table[places[a[pairs]]]
            left.append(places[a[pairs][counts]])
            right.append(places[b[pairs][counts]])
    a, b = np.concatenate([*left, np.empty(0, np.int64)]), np.concatenate([*right, np.empty(0, np.int64)])
    a, b = a.astype(np.int64), b.astype(np.int64)
    links = (np.bincount(a, copies[b], minlength=len(ids))
             + np.bincount(b, copies[a], minlength=len(ids))).astype(np.int64)
    linked = links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[linked]), pa.array(links[linked]),
         pa.array(ids[local_components(len(ids), a, b)][linked])], ["vec_id", "links", "other"])


def cell_numbers(rows: pa.Table) -> np.ndarray:
    """Number of each row's cell; rows of a cell follow each other."""
    new = np.zeros(len(rows), bool)
    for name in ("bucket", "low", "high"):
        values = rows[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows again, cut only between cells; holds one batch and one cell at most."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        before = [rows.slice(len(rows) - 1) for rows in held[-1:]]
        numbers = cell_numbers(pa.Table.from_batches([*before, batch]))[len(before):]
        if numbers[-1] > 0:
            last = int(np.searchsorted(numbers, numbers[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def link_embeddings(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of embeddings (vec_id, embedding).

    Vectors that are null, zero, or hold null or non-finite parts link with
    nothing, nor do vectors of different lengths.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = embeddings.select("vec_id", "embedding").withColumn("usable", usable(F.col("embedding")))
    classes = (rows.where("usable").groupBy("embedding")
               .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
               .checkpoint())
    tables, projections = table_shape(classes.count(), cosine)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places in by_length(batch.column("embedding")):
                taken = batch.take(pa.array(places))
                keys = bucket_keys(unit_rows(taken.column("embedding")), tables, projections)
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[:, table]), pa.array(np.full(len(places), table, np.int32)),
                         *taken.columns], ["bucket", "table", "embedding", "vec_id", "copies"])

    kind = classes.schema["embedding"].dataType.simpleString()
    dealt = (classes.withColumnRenamed("first_id", "vec_id")
             .mapInArrow(buckets, f"bucket long, table int, embedding {kind}, vec_id long, copies long"))
    cells = (split_groups(dealt, "bucket", "vec_id")
             .select("*", "cell.low", "cell.high").drop("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            yield compare_cells(rows, tables, projections, cosine)

    found = (cells.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
             .mapInArrow(compare, "vec_id long, links long, other long").checkpoint())
    linked = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    known = (classes.join(linked, classes["first_id"] == linked["vec_id"], "left").drop("vec_id")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    alone = rows.where(~F.col("usable")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("usable").join(known, "embedding").select("vec_id", "n_links", "component_id")
            .unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_embeddings(read_table(spark, sf_dir, "embeddings"))
