"""Mix the sources of a corpus to target weights.

Every document gets a random but repeatable key.  Within a source the keys
order the documents, and the source gives the words of its first documents
until its budget is used up; a budget above the source's size repeats the
whole source first.  Keys are hashes, so equal ranges of the key space hold
about equally many documents: summing the ranges gives the prefix sums, and
only the one range in which a source's cut falls is sorted by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.blocks import broadcast_if_small, words
from eventide.session import checkpoint_root
from eventide.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
SEED = 20260301
ROWS_PER_RANGE = 2_000


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.size(words(text)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size, number of documents and target in words.

    Sources in code-point order, null last, take the weights in turn.  They
    share `share` times all words by weight; what a source would get beyond
    `max_epochs` times its size goes to the others.  Works on one row per
    source, never on documents.
    """
    totals = (sized.groupBy("source")
              .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    limited = (totals.withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * float(max_epochs))
               .withColumn("total", F.sum("source_size").over(everything) * share)
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    # Sources fill up in the order of limit / weight.  `level` is what a unit
    # of weight gets if exactly the sources before this one are full.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = limited.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size", "documents",
        F.least("limit", F.coalesce(reached * F.col("weight"), F.col("limit"))).alias("target"))


def with_key(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `mix_key`, a uniform number in [0, 1) fixed by doc_id and seed."""
    digest = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return documents.withColumn("mix_key", F.shiftrightunsigned(digest, 11) / float(2 ** 53))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, whole repeats, remaining budget, and the key range of its cut."""
    ranges = F.greatest(F.ceil(F.col("documents") / ROWS_PER_RANGE), F.lit(1))
    repeats = F.when(F.col("source_size") > 0,
                     F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    cuts = (targets.withColumn("ranges", ranges).withColumn("repeats", repeats)
            .withColumn("budget", F.round(F.col("target") - F.col("repeats") * F.col("source_size"))
                        .cast("long")))
    small = broadcast_if_small(cuts.withColumnRenamed("source", "cut_source"))
    sums = (sized.join(small, F.col("source").eqNullSafe(F.col("cut_source")))
            .groupBy("source", "budget", F.floor(F.col("mix_key") * F.col("ranges")).alias("range"))
            .agg(F.sum("size").alias("words")))
    running = Window.partitionBy("source").orderBy("range")
    ended = F.sum("words").over(running)
    found = (sums.withColumn("ended", ended)
             .where(F.col("ended") > F.col("budget"))
             .groupBy("source")
             .agg(F.min_by(F.struct("range", (F.col("ended") - F.col("words")).alias("before")),
                           F.col("range")).alias("cut"))
             .select(F.col("source").alias("cut_source"), "cut.range", "cut.before"))
    return (cuts.join(found, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select(F.col("source").alias("cut_source"), "source_size", "target", "repeats",
                    "budget", "ranges", "range", "before"))


def take_words(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and taken (words the mix takes, repeats counted).

    `rows` needs doc_id, source, size and mix_key.  The document at a source's
    cut gives only its first words, so every source meets its target exactly.
    """
    small = broadcast_if_small(cuts)
    placed = (rows.join(small, F.col("source").eqNullSafe(F.col("cut_source")))
              .withColumn("own_range", F.floor(F.col("mix_key") * F.col("ranges"))))
    at_cut = F.coalesce(F.col("own_range") == F.col("range"), F.lit(False))
    ordered = (Window.partitionBy("source").orderBy("mix_key", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("budget") - F.col("before") - (F.sum("size").over(ordered) - F.col("size"))
    cut = (placed.where(at_cut)
           .withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), left))))
    whole = placed.where(~at_cut).withColumn(
        "extra", F.when(F.col("range").isNull() | (F.col("own_range") < F.col("range")),
                        F.when(F.col("budget") > 0, F.col("size")).otherwise(F.lit(0)))
        .otherwise(F.lit(0)))
    return (whole.unionByName(cut)
            .withColumn("taken", (F.col("repeats") * F.col("size") + F.col("extra")).cast("long"))
            .drop("cut_source", "repeats", "budget", "ranges", "range", "before", "own_range",
                  "extra", "mix_key"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes.

    Null texts have size 0 and give nothing; null sources form one source.
    """
    checkpoint_root(spark)
    sized = with_key(read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))).checkpoint()
    taken = take_words(sized, source_cuts(sized, source_targets(sized)))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its `count`-th word, blanks between words as they are."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def mix_corpus(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The mixed corpus: one row each time that the mix takes a document.

    Keeps all columns of the documents and adds `epoch` (from 1), and `taken`,
    the words of this row.  The document at a source's cut ends after its
    share, and n_chars follows.  Documents without words are not taken.  Only
    sizes are summed and sorted: texts are joined to one row per source,
    which moves no text between machines.
    """
    checkpoint_root(spark)
    measured = with_key(documents.select(
        "doc_id", "source", F.struct(*documents.columns).alias("row"),
        word_count(F.col("text")).alias("size")))
    sized = measured.drop("row").checkpoint()
    cuts = source_cuts(sized, source_targets(sized))
    size, epoch = F.col("size"), F.col("epoch")
    repeated = (take_words(measured, cuts).where(F.col("taken") > 0)
                .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / size).cast("int"))))
                .withColumn("taken", F.least(size, F.col("taken") - (epoch - 1) * size)))
    text = F.col("row.text")
    shortened = repeated.withColumn("part", F.when(F.col("taken") < size, first_words(text, F.col("taken"))))
    changed = {"text": F.coalesce("part", text),
               "n_chars": F.coalesce(F.char_length("part").cast("long"), F.col("row.n_chars"))}
    return shortened.select(
        *[changed.get(name, F.col("row").getField(name)).alias(name)
          for name in documents.columns if name not in ("epoch", "taken")], "epoch", "taken")
