"""Writers to external stores: key-value lists, JDBC tables, topics, files.

Transport is kept thin: each writer takes a caller-given client factory or
URL, runs on the executors (`foreachPartition`), and batches its calls.
Writes through `foreachBatch` are at-least-once; writers that must not
repeat rows take the batch id and record it in the target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package

PUSH_BATCH = 500


def push_to_lists(df: DataFrame, key: Column, value: str, order: list[str],
                  client_factory: Callable[[], object], batch: int = PUSH_BATCH) -> None:
    """Push each row's `value` onto the head of the list named by `key`.

    Rows of one key are pushed in `order`, so the list ends newest first.
    Rows are hash-partitioned by key and sorted inside each partition; a
    client from `client_factory()` receives `lpush(key, *values)` calls of at
    most `batch` values, which push left to right exactly like single pushes.
    A list is one key of the store, so its pushes are sequential by nature;
    different keys are written in parallel.
    """
    ship_package(df.sparkSession)
    rows = (df.select(key.alias("_k"), F.col(value).alias("_v"), *order)
            .repartition("_k").sortWithinPartitions("_k", *order).select("_k", "_v"))

    def write(partition):
        client = client_factory()
        current, values = None, []
        for row in partition:
            if row._k != current or len(values) >= batch:
                if values:
                    client.lpush(current, *values)
                current, values = row._k, []
            values.append(row._v)
        if values:
            client.lpush(current, *values)
        close = getattr(client, "close", None)
        if close:
            close()

    rows.foreachPartition(write)
