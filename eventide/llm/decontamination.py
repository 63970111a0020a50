"""Find benchmark items that have leaked into documents.

Every window of a document that is as long as an item and shares a five-word
shingle with it gets a SimHash fingerprint.  Fingerprints are cut into one
more block than the bits in which they may differ, so two close fingerprints
agree in at least one block and an equality join finds them.  The weighted
similarity of the shingles decides.

All steps are DataFrame functions.  Equal windows of many documents are
compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.blocks import broadcast_if_small
from eventide.session import checkpoint_root
from eventide.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
# Fingerprints of windows with the similarity above differ in 10 of 64 bits on average.
RADIUS = 20


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; a null text has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles_at(found: Column, place: Column) -> Column:
    """Hash of the five words that start at a place."""
    return F.xxhash64(*[F.get(found, place + k) for k in range(SHINGLE)])


def shingle_places(found: Column) -> Column:
    """Places at which five words start; null below five words."""
    return F.when(F.size(found) >= SHINGLE, F.sequence(F.lit(0), F.size(found) - SHINGLE))


def shingles_of(rows: DataFrame) -> DataFrame:
    """Replace `words` by one row (place, hash) for each shingle.

    The outer explode keeps Spark from filtering on the words first, which
    would cut every text into words twice.
    """
    placed = rows.withColumn("place", F.explode_outer(shingle_places(F.col("words"))))
    return placed.withColumn("hash", shingles_at(F.col("words"), F.col("place"))).drop("words")


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash: each bit is what most of the hashes have there."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0).cast("bigint"),
                           lambda n, h: n + F.getbit(h, b).cast("bigint"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)) \
            .otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"),
                       lambda all_bits, b: all_bits.bitwiseOR(bit(b)))


def fingerprint_blocks(value: Column, radius: int = RADIUS) -> Column:
    """Array of (block number, bits) that covers a fingerprint with radius + 1 blocks."""
    edges = [round(k * 64 / (radius + 1)) for k in range(radius + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned(value, low).bitwiseAND(
                     F.lit((1 << (high - low)) - 1).cast("bigint")).alias("bits"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over total weight of two shingle lists; a shingle weighs its occurrences."""
    def times(hashes: Column, h: Column) -> Column:
        return F.size(F.filter(hashes, lambda x: x == h))

    shared = F.aggregate(F.array_distinct(F.array_intersect(a, b)), F.lit(0),
                         lambda n, h: n + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def leaked_items(documents: DataFrame, benchmark: DataFrame,
                 similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, start, similarity: each item found in a document, at its best window.

    `start` counts shingles from 0.  Null texts, and items under five words,
    match nothing.  Each text of the benchmark is an item of its own: equal
    texts are reported under all their ids, different texts under one id with
    a row each, and a repeated row counts once.
    """
    checkpoint_root(documents.sparkSession)
    # The checkpoint keeps Spark from filtering on the shingles before the words are cut.
    named = (benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
             .select("item_id", F.transform(
                 shingle_places(F.col("words")), lambda place: shingles_at(F.col("words"), place)).alias("item"))
             .checkpoint().where(F.col("item").isNotNull()).distinct())
    items = named.select("item", F.size("item").alias("length")).distinct()
    # A similar window misses less than 1 - similarity of an item's shingles, so
    # it shares one of any set of places that is larger than that.
    enough = F.floor(F.col("length") * (1 - similarity) + 1e-9).cast("int") + 1
    places = F.slice(F.array_sort(F.transform(
        "item", lambda h, i: F.struct(h.alias("hash"), i.alias("item_place")))), F.lit(1), enough)
    index = (items.select("length", F.explode(places).alias("at"))
             .select("at.hash", "at.item_place", "length").distinct())
    found = documents.select("doc_id", plain_words(F.col("text")).alias("words"))
    # An item that lost words at the start of a document would begin before it.
    start = F.greatest(F.col("place") - F.col("item_place"), F.lit(0))
    spans = (shingles_of(found).join(broadcast_if_small(index), "hash")
             .select("doc_id", start.alias("start"), "length").distinct()
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
             .checkpoint())
    windows = (documents.select("doc_id", "text").join(broadcast_if_small(spans), "doc_id")
               .select("doc_id", "spans", plain_words(F.col("text")).alias("words"))
               .select("doc_id", "words", F.explode_outer("spans").alias("span"))
               .select("doc_id", "span.start", F.transform(
                   F.sequence(F.col("span.start"), F.col("span.start") + F.col("span.length") - 1),
                   lambda place: shingles_at(F.col("words"), place)).alias("window"))
               .checkpoint())
    distinct = windows.select("window").distinct().withColumn("print", fingerprint(F.col("window")))
    item_blocks = (items.withColumn("item_print", fingerprint(F.col("item")))
                   .withColumn("at", F.explode(fingerprint_blocks(F.col("item_print"))))
                   .select("item", "item_print", "at.block", "at.bits", "length"))
    close = (distinct.withColumn("at", F.explode(fingerprint_blocks(F.col("print"))))
             .select("window", "print", "at.block", "at.bits", F.size("window").alias("length"))
             .join(broadcast_if_small(item_blocks), ["block", "bits", "length"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select("window", "item").distinct()
             .withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
             .where(F.col("similarity") >= similarity))
    return (windows.join(close, "window").groupBy("doc_id", "item")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .join(broadcast_if_small(named), "item")
            .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.similarity"))


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return leaked_items(read_table(spark, sf_dir, "documents"),
                        read_table(spark, sf_dir, "benchmark"))


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    found = leaked_items(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
