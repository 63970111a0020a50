"""Connected components, and comparison of all members of large groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

# Members that one task compares with each other at once.
GROUP_ROWS = 4_000


def components(links: DataFrame) -> DataFrame:
    """node and component (smallest node reachable) of every node in links (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  The number
    of steps grows with the logarithm of a component's diameter, and a node
    with very many links is aggregated before it is joined.
    """
    checkpoint_root(links.sparkSession)

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
                    .distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(smallest(both), "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = smallest(large)
        edges = (large.join(low, "a").where(F.col("b") != F.col("low"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b")))
                 .distinct().checkpoint())


def split_groups(rows: DataFrame, key: str, member: str, most: int = GROUP_ROWS) -> DataFrame:
    """Rows of groups with several members, ready to be compared group by group.

    Adds `cell` and `part`.  A group of up to `most` rows is one cell.  A
    larger one is dealt into parts of about that size, and each pair of parts
    is a cell, so no task ever holds a whole large group and still every two
    members meet in exactly one cell or, when they share a part, in several.
    """
    sizes = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
             .withColumn("parts", F.ceil(F.col("members") / most).cast("int")))
    shared = rows.join(sizes.select(key, "parts"), key)
    part = F.pmod(F.xxhash64(F.lit(3), member), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (shared.withColumn("part", part).withColumn("other", other)
            .withColumn("cell", F.struct(F.least("part", "other").alias("low"),
                                         F.greatest("part", "other").alias("high")))
            .drop("parts", "other"))


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of `count` nodes over the links."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
