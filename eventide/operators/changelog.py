"""Query results as change streams: rows added and rows withdrawn.

An append-only query (a scan or a filter) only ever adds rows, so its
change stream is the result with `is_add` true.  A grouped count changes a
group's row at every event: the old row is withdrawn and the new one added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Ordering, prefix_sums


def append_changes(df: DataFrame) -> DataFrame:
    """The change stream of an append-only result: every row added once."""
    return df.select(F.lit(True).alias("is_add"), *df.columns)


def count_changes(df: DataFrame, key: str, order: list[str], kind: str = "millis",
                  seq: str | None = None) -> DataFrame:
    """Change stream of `count(*) group by key` maintained in `order`.

    Per event: (is_add true, count 1) for a group's first event, otherwise
    (is_add false, old count) then (is_add true, new count).  A null key is
    its own group.  Output: `seq` (the event's id, default the last order
    column), is_add, key, count.
    """
    seq = seq or order[-1]
    keyed = df.select(*dict.fromkeys([*order, seq, key]),
                      F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_gkey"),
                      F.col(key).isNull().alias("_gnull"))
    o = Ordering(["_gkey", "_gnull"], order, kind=kind)
    counted = prefix_sums(keyed, o, {"_c": F.lit(1).cast("long")})
    change = F.when(F.col("_c") == 1, F.array(F.struct(F.lit(True).alias("is_add"),
                                                       F.col("_c").alias("count")))) \
        .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), (F.col("_c") - 1).alias("count")),
                           F.struct(F.lit(True).alias("is_add"), F.col("_c").alias("count"))))
    return counted.select(seq, key, F.inline(change)).select(seq, "is_add", key, "count")
