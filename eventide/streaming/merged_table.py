"""Keyed state of a stream kept as tables: nothing is lost or counted twice after a stop.

A stream's state is a table of rows that can be merged in any order, such as a
count and a sum per key.  Each micro-batch adds its own rows under its number,
so a batch that runs again after a failure replaces what it wrote before, and
the numbers record which batches are in.

Rewriting the whole table for every batch would cost its full size each time.
Batch n (from 1) instead writes the merged rows of the last `n & -n` batches,
itself included: 1, 2, 1, 4, 1, 2, 1, 8 and so on.  The state after n batches
is the merge of at most log2(n) + 1 such folders, and a row is rewritten at
most log2(n) times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordered import Ordering, prefix_sums
from eventide.session import ship_package


def folders_of(n: int) -> list[int]:
    """Numbers of the folders that together hold the first n batches, latest first."""
    found = []
    while n:
        found.append(n)
        n -= n & -n
    return found


class MergedTable:
    """State below `path` with the columns of `schema`.

    `merge` takes rows of several batches, in no order, and returns fewer rows of
    the same meaning and schema.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.path, self.schema, self.merge = path, schema, merge

    def _rows(self, spark: SparkSession, folders: list[int]) -> DataFrame:
        if not folders:
            # From a range, whose size Spark knows, unlike that of an empty list.
            return spark.range(0).select(F.from_json(F.lit(None).cast("string"), self.schema).alias("row")).select("row.*")
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{n}" for n in folders])

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state when batch `batch_id` (from 0) starts."""
        folders = folders_of(batch_id)
        rows = self._rows(spark, folders)
        return self.merge(rows) if len(folders) > 1 else rows

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, in place of what an interrupted run of it left."""
        n = batch_id + 1
        covered = [m for m in folders_of(batch_id) if m > n - (n & -n)]
        if covered:
            rows = rows.unionByName(self._rows(rows.sparkSession, covered))
        self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/{n}")

    def batches(self, spark: SparkSession) -> int:
        """How many batches are in: the highest number of a completely written folder."""
        jvm = spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        written = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
        return max((int(x.getPath().getParent().getName()) for x in written or ()), default=0)

    def current(self, spark: SparkSession) -> DataFrame:
        """The state after all batches."""
        return self.before(spark, self.batches(spark))


def process_added(stream: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None]) -> None:
    """Run `step(rows, batch number)` on what was added since `checkpoint` was last used.

    A step that was interrupted runs again with the same rows and number.
    """
    ship_package(stream.sparkSession)
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
     .trigger(availableNow=True).start().awaitTermination())


def running_totals(stream: DataFrame, state: str, records_of: Callable[[DataFrame], DataFrame],
                   order: Ordering, totals: list[str]) -> DataFrame:
    """Every record of a stream with its key's running totals, going on from earlier calls.

    `records_of` turns rows of the stream into records with one key column, the
    columns of `order` and, under the names in `totals`, the whole numbers that
    each record adds.  Records are taken to arrive in order from batch to batch.
    The folder `state` keeps them with their totals, and each key's last totals.

    A key's earlier totals enter as one more row at the start of its order, so
    they reach its records in the same scan.
    """
    key, = order.key
    kind = records_of(stream).schema[key].dataType.simpleString()
    table = MergedTable(f"{state}/totals", ", ".join([f"{key} {kind}", *[f"{n} long" for n in totals]]),
                        lambda rows: rows.groupBy(key).agg(*[F.sum(n).alias(n) for n in totals]))

    def step(batch: DataFrame, batch_id: int) -> None:
        records = records_of(batch)
        rows = records.withColumn("_record", F.lit(True)).unionByName(
            table.before(batch.sparkSession, batch_id), allowMissingColumns=True)
        counted = prefix_sums(rows, order, {f"_{n}": F.col(n) for n in totals}).where("_record")
        (counted.select(*[F.col(f"_{c}").alias(c) if c in totals else c for c in records.columns])
         .write.mode("overwrite").parquet(f"{state}/records/batch={batch_id}"))
        table.add(records.select(key, *totals), batch_id)

    process_added(stream, f"{state}/checkpoint", step)
    return stream.sparkSession.read.parquet(f"{state}/records").drop("batch")
