"""User functions where the built-in expressions cannot say it.

Both run in Arrow batches on the executors, never row by row through the
JVM boundary: `vectorized` wraps a function of pandas Series as a column
expression (a mapping, predicate or key), and `flat_map` applies a function
returning any number of output rows per input row over whole batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package


def vectorized(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Turn `fn(series, ...) -> series` into a column function usable in
    `select`, `where` or `groupBy`."""
    return F.pandas_udf(fn, return_type)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Call `fn(row_as_dict)` for every row; each returned tuple becomes an
    output row of `schema`.  Rows are handed over in Arrow batches."""
    ship_package(df.sparkSession)
    names = [f.split()[0] for f in schema.split(",")]

    def run(batches):
        for pdf in batches:
            out = [t for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def count_keys(texts: DataFrame, column: str, split: Callable[[str], Iterable[str]],
               key_of: Callable[[str], str]) -> DataFrame:
    """Count the keys that the caller's functions find in a text column.

    `split` turns a text into tokens and `key_of` a token into its key; tokens
    with an empty key are dropped.  Each batch is counted before it leaves its
    task, so `key_of` runs once for each distinct token of a batch and repeats
    are not shuffled.  Columns: key, count, spellings (distinct tokens).
    """
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(token for text in batch.column(0).to_pylist() if text is not None for token in split(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key_of(token) for token in found], pa.string()), pa.array(found, pa.string()),
                 pa.array(found.values(), pa.int64())], ["key", "token", "count"])

    counted = texts.select(column).mapInArrow(count, "key string, token string, count long")
    return (counted.where("key != ''").groupBy("key", "token").agg(F.sum("count").alias("count"))
            .groupBy("key").agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("spellings")))
