"""Exact batch replay of a micro-batched stream's watermark.

A streaming job sees its input in micro-batches and, between batches,
advances the watermark to the greatest event time seen so far minus the
allowed disorder.  Which rows a streaming window or pattern drops therefore
depends on the batch boundaries.  When the boundaries are fixed by a column
(for example the arrival minute), the same decisions can be computed over
the whole table in one batch job: this module assigns each row its batch and
the watermark in force while that batch ran.

The per-batch maxima form a table with one row per batch (bounded by the
time span, not by the data volume); the running maximum over it is the only
step without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div

BATCH = "_batch"


def arrival_minute(arrival: str | Column) -> Column:
    """Micro-batch id: the arrival time truncated to the minute (epoch seconds)."""
    c = F.col(arrival) if isinstance(arrival, str) else arrival
    return floor_div(F.unix_micros(c), 60_000_000) * 60


def with_batch_watermark(df: DataFrame, batch: Column, ts: Column, delay_ms: int,
                         name: str = "watermark") -> DataFrame:
    """Add `name`: the watermark during the row's batch.

    It is the greatest non-null `ts` over all strictly earlier batches minus
    `delay_ms`; null for the first batch (and while no event time was seen).
    """
    d = df.withColumn(BATCH, batch)
    # One row per batch; a batch without any event time has a null maximum
    # and leaves the watermark where the earlier batches put it.
    maxima = d.groupBy(BATCH).agg(F.max(ts).alias("_bmax"))
    earlier = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    marks = maxima.select(BATCH, F.try_subtract(F.max("_bmax").over(earlier), F.lit(delay_ms)).alias(name))
    return d.join(marks, on=BATCH, how="inner").drop(BATCH)
