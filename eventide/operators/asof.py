"""As-of joins: each row with the nearest earlier or later row of another table for the same key.

Both tables form one timeline per key, which an ordered scan carries events
along.  A hot key is split like in every such scan, and no row meets more than
one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import Ordering, prefix_sums, with_next_where


def join_latest(rows: DataFrame, events: DataFrame, key: list[str], time: str, sequence: str,
                columns: list[str], prefix: str) -> DataFrame:
    """Add `prefix + c` for `columns` of the latest event of the same key at or before each row.

    Both tables have the `key` columns, which must not be null, and `time` in
    epoch milliseconds.  Among events of equal time the greatest `sequence`
    counts.  Rows without an earlier event stay, with nulls.
    """
    event = F.struct(time, sequence, *[F.col(c).alias(f"_{c}") for c in columns])
    timeline = (rows.select(*key, F.col(time).alias("_time"), F.lit(True).alias("_is_row"),
                            F.struct(*rows.columns).alias("_row"))
                .unionByName(events.select(*key, F.col(time).alias("_time"), F.lit(False).alias("_is_row"),
                                           event.alias("_event")), allowMissingColumns=True))
    found = prefix_sums(timeline, Ordering(key, ["_time", "_is_row"]), {}, maxes={"_latest": F.col("_event")})
    return found.where("_is_row").select(
        "_row.*", *[F.col(f"_latest._{c}").alias(prefix + c) for c in columns])


def join_next(rows: DataFrame, events: DataFrame, key: list[str], time: str, sequence: str,
              columns: list[str], prefix: str) -> DataFrame:
    """Add `prefix + c` for `columns` of the first event of the same key at or after each row.

    As `join_latest`, but the least `sequence` counts among events of equal time,
    and `rows` must have this column too.
    """
    place = [*key, F.col(time).alias("_time"), F.col(sequence).alias("_sequence")]
    timeline = (rows.select(*place, F.lit(False).alias("_is_event"), F.struct(*rows.columns).alias("_row"))
                .unionByName(events.select(*place, F.lit(True).alias("_is_event"),
                                           F.struct(*columns).alias("_event")), allowMissingColumns=True))
    found = with_next_where(timeline, Ordering(key, ["_time", "_is_event", "_sequence"]), F.col("_is_event"),
                            ["_event"], prefix="_next")
    return found.where(~F.col("_is_event")).select(
        "_row.*", *[F.col(f"_next_event.{c}").alias(prefix + c) for c in columns])
