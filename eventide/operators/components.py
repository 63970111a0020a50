"""Groups of nodes that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path


def linked_groups(members: DataFrame) -> DataFrame:
    """`node` and `group` of every node: the smallest node that links lead to.

    `members` has rows (node, link): nodes that share a link belong together.  A
    null link joins nothing.

    Each node starts as its own label.  In a round, every label takes the
    smallest label that it shares a link with, then follows these steps twice
    more, and links that are left with one label are done.  So the rows shrink
    from round to round, and chains take a number of rounds that grows with the
    logarithm of their length.  No step gathers the nodes of a link or a group.
    Every round is written to the shared folder, to cut the lineage.
    """
    spark = members.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "linked-groups")
        df.write.parquet(path)
        return spark.read.parquet(path)

    groups = stored(members.select("node", F.col("node").alias("group")).distinct())
    links = members.where("link IS NOT NULL").select(F.col("node").alias("label"), "link")
    while True:
        ends = links.groupBy("link").agg(F.min("label").alias("least"), F.max("label").alias("most"))
        links = stored(links.join(ends.where("least < most"), "link").select("label", "link", "least").distinct())
        if links.isEmpty():
            return groups
        steps = stored(links.groupBy("label").agg(F.min("least").alias("next")))
        for _ in range(2):
            further = steps.select(F.col("label").alias("next"), F.col("next").alias("further"))
            steps = stored(steps.join(further, "next", "left").select(
                "label", F.coalesce("further", "next").alias("next")))
        groups = stored(groups.join(steps, groups.group == steps.label, "left").select(
            "node", F.coalesce("next", "group").alias("group")))
        links = links.join(steps, "label").select(F.col("next").alias("label"), "link").distinct()
