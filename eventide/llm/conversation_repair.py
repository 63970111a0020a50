"""Find what is wrong with conversations and repair them with the cheapest edits.

Turns are put in order by a range sort, so a conversation of any length is dealt
over many tasks.  Each piece of a conversation is parsed on its own
(`repair_grammar`), the results of its pieces are combined, and the chosen edits
are joined back to the turns.  Texts never meet in one task, except as a stream
that passes a checksum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import repair_grammar as grammar
from eventide.session import scratch_path, ship_package

WHITE = " \t\n\x0b\f\r"
# Up to 2 ** PIECE_BITS turns of a conversation are parsed together.
PIECE_BITS = 12
BATCH_ROWS = 10_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared folder and read again."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def same(left: DataFrame, right: DataFrame, column: str) -> Column:
    return left[column].eqNullSafe(right[column])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their `fault` and their `place`, a number that rises along each conversation.

    A turn's first fault counts: blank, duplicate (an earlier turn of the
    conversation has its role and text) or truncated (no end of a sentence).
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("said", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    repeated = stored(rows.groupBy("conv_id", "said")
                      .agg(F.min(F.struct("turn", "row")).alias("first"), F.count("*").alias("copies"))
                      .where("copies > 1"), "repeated-turns")
    end = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(end == "", "blank").when(F.col("row") != F.col("first.row"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    marked = rows.join(repeated, same(rows, repeated, "conv_id") & (rows.said == repeated.said), "left").select(
        rows.conv_id, "turn", "role", "text", "row", fault.alias("fault"))
    # Long texts stay out of the sort key, of which Spark takes samples.
    key = [F.col("conv_id"), F.col("turn"), F.col("role"), F.left("text", F.lit(64)), F.col("row")]
    placed = (marked.repartitionByRange(*key).sortWithinPartitions(*key)
              .withColumn("place", F.monotonically_increasing_id()))
    return stored(placed.drop("row"), "ordered-turns")


def parsed_pieces(turns: DataFrame) -> DataFrame:
    """One row for each piece of a conversation, with its grammar cells."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                initials = [turn["initial"] for turn in row["turns"]]
                cells = grammar.combine([grammar.turn_cells(turn["initial"], turn["fault"])
                                         for turn in row["turns"]])
                found.append({
                    "conv_id": row["conv_id"], "place": row["turns"][0]["place"], "size": len(initials),
                    "first": initials[0], "last": initials[-1], "illegal": illegal_pairs(initials),
                    "cells": [{"before": before, "after": after, "cost": cost, "audit": audit}
                              for (before, after), (cost, audit) in cells.items()]})
            yield pa.RecordBatch.from_pylist(found, piece_schema)

    cell = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    piece_schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("size", pa.int64()),
                              ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()),
                              ("cells", pa.list_(cell))])
    turn = F.struct("place", F.left("role", F.lit(1)).alias("initial"), "fault")
    grouped = (turns.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece"))
               .agg(F.array_sort(F.collect_list(turn)).alias("turns")).select("conv_id", "turns"))
    return grouped.mapInArrow(parse, "conv_id long, place long, size long, first string, last string, "
                                     "illegal long, cells array<struct<before int, after int, cost long, audit string>>")


def illegal_pairs(initials: list[str]) -> int:
    """Neighbours whose roles cannot follow each other."""
    return sum(a + b not in grammar.LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:]))


def chosen_edits(pieces: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation: its cost and audit, and where its turns are."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                parts = row["pieces"]
                cost, audit = grammar.cheapest(grammar.combine(
                    [{(c["before"], c["after"]): (c["cost"], c["audit"]) for c in part["cells"]}
                     for part in parts]))
                found.append({
                    "conv_id": row["conv_id"], "cost": cost, "audit": audit,
                    "illegal": sum(part["illegal"] for part in parts)
                    + sum(illegal_pairs([a["last"], b["first"]]) for a, b in zip(parts, parts[1:])),
                    "pieces": [{"place": part["place"], "size": part["size"]} for part in parts]})
            yield pa.RecordBatch.from_pylist(found, schema)

    part = pa.struct([("place", pa.int64()), ("size", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()),
                        ("audit", pa.string()), ("pieces", pa.list_(part))])
    piece = F.struct("place", "size", "first", "last", "illegal", "cells")
    return (pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
            .mapInArrow(choose, "conv_id long, illegal long, cost long, audit string, "
                                "pieces array<struct<place long, size long>>"))


def remaining_turns(edits: DataFrame) -> DataFrame:
    """One row for each turn of the repaired conversations: its position, edit, new role and old place."""
    def turns_of(row: dict) -> Iterator[tuple]:
        places = (part["place"] + k for part in row["pieces"] for k in range(part["size"]))
        roles = grammar.roles_after(row["audit"])
        position = 0
        for edit in row["audit"]:
            place = None if edit == "I" else next(places)
            if edit != "D":
                yield row["conv_id"], position, edit, roles[position], place
                position += 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = chain.from_iterable(map(turns_of, batch.to_pylist()))
            while rows := list(islice(turns, BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
                    zip(*rows), schema)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                        ("new_role", pa.string()), ("place", pa.int64())])
    return edits.select("conv_id", "audit", "pieces").mapInArrow(
        spread, "conv_id long, position long, edit string, new_role string, place long")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and all turns of the repaired ones.

    The first table has conv_id, gaps (turn numbers missing between the first and
    the last), the numbers of blank, duplicate and truncated turns, illegal
    (neighbours whose roles cannot follow each other), and the cost and the audit
    of the repair.  The second has conv_id, position (from 0), edit, role and text.

    Turns go by `turn` (null first), equal ones by role, by the first 64
    characters of the text and then as they are stored.  A null role or text is
    empty.  Rows without a conv_id form one conversation.  Other columns are
    ignored.  An empty table gives empty tables.
    """
    turns = ordered_turns(conversations)
    edits = stored(chosen_edits(parsed_pieces(turns)), "conversation-edits")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    report = counts.join(edits, same(counts, edits, "conv_id")).select(
        counts.conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    left = remaining_turns(edits)
    repaired = left.join(turns.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def checksums(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of `role:text`, joined by line ends.

    A conversation's turns pass through one task in order, a batch at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, sums = [], []
            for conv_id, position, role, text in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if position == 0:
                    if running:
                        ids.append(current)
                        sums.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], names)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([running.hexdigest()])],
                                             names)

    names = ["conv_id", "repaired_sha256"]
    return (repaired.select("conv_id", "position", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position")
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))


def repair_report(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The first table of `repair`, with a checksum of each repaired conversation."""
    ship_package(spark)
    report, repaired = repair(conversations)
    sums = checksums(repaired)
    return report.join(sums, same(report, sums, "conv_id"), "left").select(
        *[report[column] for column in report.columns],
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
