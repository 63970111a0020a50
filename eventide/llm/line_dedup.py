"""Drop lines that an earlier document already has, reversibly.

An index remembers which document holds which line.  Its exact table has one
row per line key and document, so the number of rows of a key is its
reference count, and deleting a document takes back just its own rows.  In
front of the table stands one cuckoo filter per shard of the keys: lines the
filter has not seen need no look at the table, and most lines are new.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.blocks import ascii_lower, broadcast_if_small
from eventide.llm.cuckoo import CuckooFilter
from eventide.session import checkpoint_root, scratch_path, ship_package
from eventide.sources.tables import read_table

LEAST_LENGTH = 10
# A line of more documents than this is looked up without moving its rows.
COMMON_LINE = 5_000
BLANKS = " \t\n\x0b\f\r"


@dataclass
class LineIndex:
    """references: key, doc_id, maybe_known; filters: shard, marks; both are stored tables.

    `maybe_known` marks keys that the shard's filter had seen, or that came
    more than once, when the row was added.  No other key can have two
    documents.  Every key of the table has a mark of its own in the filter, so
    that taking one back leaves those of the other keys.
    """

    references: DataFrame
    filters: DataFrame
    shards: int


def lines_of(text: Column) -> Column:
    """Lines of a text; a null text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """Hash of the lower-cased line without blanks at its ends; null when it is too short to count."""
    bare = ascii_lower(F.btrim(line, F.lit(BLANKS)))
    return F.when(F.char_length(bare) >= LEAST_LENGTH, F.md5(bare))


def keys_of(documents: DataFrame) -> DataFrame:
    """One row (doc_id, key) per document and distinct line.

    The outer explode keeps Spark from filtering on the keys first, which
    would compute them twice.  Keys are strings until they are distinct,
    because Spark compares each binary value of an array with all others.
    """
    keys = F.array_distinct(F.array_compact(F.transform(lines_of(F.col("text")), line_key)))
    return (documents.select("doc_id", F.explode_outer(keys).alias("key")).where("key is not null")
            .withColumn("key", F.unhex("key")))


def key_hash(key: bytes) -> int:
    return int.from_bytes(key[:8], "little")


def empty_index(spark: SparkSession, shards: int | None = None) -> LineIndex:
    """An index without documents; by default with a shard per shuffle partition."""
    return LineIndex(
        spark.createDataFrame([], "key binary, doc_id long, maybe_known boolean"),
        spark.createDataFrame([], "shard int, marks binary"),
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")))


def through_filters(keys: DataFrame, index: LineIndex, change: str = "add unseen") -> DataFrame:
    """Pass distinct keys through the filter of their shard.

    Returns the keys with `maybe_known`, and a row with the changed filter
    (`marks`) per shard.  The change is "add unseen", which leaves out keys
    that the filter may know, "add" or "remove".
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = None, CuckooFilter()

        def row(key, known, marks):
            return pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(key), pa.int32()), pa.array(key, pa.binary()),
                 pa.array(known, pa.bool_()), pa.array(marks, pa.binary())],
                ["shard", "key", "maybe_known", "marks"])

        for batch in batches:
            done, known = [], []
            for place, key, marks in zip(*(c.to_pylist() for c in batch.columns)):
                if place != shard:
                    if shard is not None:
                        yield row(done, known, [None] * len(done))
                        yield row([None], [None], [seen.to_bytes()])
                    shard, seen, done, known = place, CuckooFilter(), [], []
                if marks is not None:
                    seen = CuckooFilter.from_bytes(marks)
                    continue
                value = key_hash(key)
                done.append(key)
                known.append(value in seen)
                if change == "remove":
                    seen.remove(value)
                elif change == "add" or not known[-1]:
                    seen.add(value)
            if done:
                yield row(done, known, [None] * len(done))
        if shard is not None:
            yield row([None], [None], [seen.to_bytes()])

    shard = F.pmod(F.hash("key"), F.lit(index.shards)).alias("shard")
    rows = index.filters.select("shard", F.lit(None).cast("binary").alias("key"), "marks").unionByName(
        keys.select(shard, "key", F.lit(None).cast("binary").alias("marks")))
    return (rows.repartition(index.shards, "shard")
            .sortWithinPartitions("shard", F.col("key").asc_nulls_first())
            .mapInArrow(run, "shard int, key binary, maybe_known boolean, marks binary"))


def stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared scratch folder and read them back."""
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def add_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index with these documents (doc_id, text), which it must not hold yet."""
    spark = documents.sparkSession
    held = stored(spark, keys_of(documents), "line-keys")
    distinct = held.groupBy("key").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    passed = stored(spark, through_filters(distinct, index), "line-filters")
    seen = passed.where(F.col("key").isNotNull() & F.col("maybe_known")).select("key")
    # Keys that only share another key's mark get their own.
    mistaken = seen.join(index.references.select("key").distinct(), "key", "left_anti")
    filters = passed.where(F.col("marks").isNotNull()).select("shard", "marks")
    marked = stored(spark, through_filters(
        mistaken, LineIndex(index.references, filters, index.shards), "add"), "line-marks")
    known = (seen.unionByName(distinct.where("repeated").select("key")).distinct()
             .withColumn("maybe_known", F.lit(True)))
    added = held.join(known, "key", "left").select(
        "key", "doc_id", F.coalesce("maybe_known", F.lit(False)).alias("maybe_known"))
    return LineIndex(
        index.references.unionByName(stored(spark, added, "line-references")),
        marked.where(F.col("marks").isNotNull()).select("shard", "marks"), index.shards)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents in `doc_ids` (column doc_id) had never been added."""
    spark = doc_ids.sparkSession
    left = stored(spark, index.references.join(doc_ids, "doc_id", "left_anti")
                  .select("key", "doc_id", "maybe_known"), "line-references")
    gone = index.references.select("key").distinct().join(left, "key", "left_anti")
    passed = stored(spark, through_filters(gone, index, "remove"), "line-filters")
    changed = passed.where(F.col("marks").isNotNull()).select("shard", "marks")
    return LineIndex(left, changed, index.shards)


def repeated_lines(index: LineIndex) -> DataFrame:
    """key, first_doc (smallest doc_id) and holders of every line that several documents hold.

    Only one row of a key can lack the mark `maybe_known`, so all others are
    summed up before they meet it, and a common line burdens no task.
    """
    early = index.references.where(~F.col("maybe_known")).select("key", F.col("doc_id").alias("early"))
    marked = (index.references.where("maybe_known").groupBy("key")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                   F.count(F.lit(1)).alias("holders")))
    first, last = F.least("low", "early"), F.greatest("high", "early")
    return (marked.join(early, "key", "left").where(first < last)
            .select("key", first.alias("first_doc"), "holders"))


def dropped_keys(index: LineIndex) -> DataFrame:
    """doc_id and the keys (`drop_keys`) of the lines that it loses to an earlier document.

    Lines of very many documents are few.  They are looked up where their
    rows lie, and only the rows of rarer lines move to be joined.
    """
    repeats = stored(index.references.sparkSession, repeated_lines(index), "repeated-lines")
    common = broadcast_if_small(repeats.where(F.col("holders") > COMMON_LINE).drop("holders"))
    rare = repeats.where(F.col("holders") <= COMMON_LINE).drop("holders")
    held = index.references.select("key", "doc_id")
    return (held.join(common, "key").unionByName(held.join(common, "key", "left_anti").join(rare, "key"))
            .where(F.col("doc_id") != F.col("first_doc"))
            .groupBy("doc_id").agg(F.collect_set("key").alias("drop_keys")))


def other_lines(text: str, dropped: set[bytes]) -> list[str]:
    """Lines of a text whose key is not among the dropped ones."""
    kept = []
    for line in text.split("\n"):
        bare = line.strip(BLANKS)
        if len(bare) < LEAST_LENGTH or md5(bare.encode().lower()).digest() not in dropped:
            kept.append(line)
    return kept


def drop_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Number and text of the lines that stay; null where there is nothing to drop."""
    kept = [None if keys is None else other_lines(text, set(keys)) for text, keys in zip(texts, dropped)]
    return pd.DataFrame({"n_kept": pd.array([None if k is None else len(k) for k in kept], "Int64"),
                         "text": [None if k is None else "\n".join(k) for k in kept]})


def without_repeats(documents: DataFrame, index: LineIndex) -> DataFrame:
    """Documents with n_lines, n_dropped and the text that stays (`kept_text`).

    A line that several documents hold stays only in the one with the
    smallest doc_id, there as often as it occurs.
    """
    touched = F.col("drop_keys").isNotNull()
    remaining = F.pandas_udf(drop_lines, "n_kept long, text string")
    return (documents.join(dropped_keys(index), "doc_id", "left")
            .withColumn("stays", remaining(F.when(touched, F.col("text")), F.col("drop_keys")))
            .withColumn("n_lines", F.size(lines_of(F.col("text"))).cast("long"))
            .withColumn("n_dropped", F.when(touched, F.col("n_lines") - F.col("stays.n_kept")).otherwise(F.lit(0)))
            .withColumn("kept_text", F.coalesce("stays.text", "text", F.lit("")))
            .drop("drop_keys", "stays"))


def index_in_batches(documents: DataFrame, batches: int = 2) -> LineIndex:
    """An index of all documents, which arrive in `batches` parts."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    index = empty_index(spark)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for k in range(batches):
        index = add_documents(index, documents.select("doc_id", "text").where(part == k))
    return index


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of lines, of dropped lines, and a hash of what stays."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return without_repeats(documents, index_in_batches(documents)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents with repeated lines removed from their text; n_chars follows the text.

    All other columns stay.  Documents of which nothing stays are dropped,
    those that were empty before are kept.
    """
    others = [name for name in documents.columns if name not in ("doc_id", "text")]
    rows = documents.select("doc_id", "text", F.struct(*others).alias("others"))
    cleaned = without_repeats(rows, index_in_batches(rows))
    touched = F.col("n_dropped") > 0
    changed = {
        "doc_id": F.col("doc_id"),
        "text": F.when(touched, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(touched, F.char_length("kept_text").cast("long")).otherwise(F.col("others.n_chars"))}
    return (cleaned.where(~touched | (F.btrim("kept_text", F.lit(BLANKS)) != ""))
            .select(*[changed.get(name, F.col("others").getField(name)).alias(name)
                      for name in documents.columns]))
