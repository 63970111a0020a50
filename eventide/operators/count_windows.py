"""Windows over the last so many rows of each key, of any size and slide.

Rows are first summed up in runs whose length divides size and slide, so every
window is a whole number of runs and a row is counted once however much the
windows overlap.  Runs are then gathered in blocks; a run that a window of the
next block reaches back to is copied there.  No step sees all rows of a key.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Least number of runs in a block.
BLOCK_RUNS = 1000


def count_windows(rows: DataFrame, key: list[str], position: str, size: int, slide: int,
                  partial: dict[str, Column], block_runs: int = BLOCK_RUNS) -> DataFrame:
    """One row at every `slide`-th row of a key, for its last `size` rows or all so far.

    `position` numbers each key's rows from 1.  `partial` names aggregates over
    the rows of a run.  The result has the key, `window_no` from 1, and `runs`,
    an array with a struct of these aggregates for each run, first to last.
    Rows after a key's last full slide give nothing.
    """
    run = gcd(size, slide)
    back = size // run - 1  # runs before the last one of a window
    block = max(block_runs, 4 * back, 1)
    runs = rows.groupBy(*key, F.expr(f"(`{position}` - 1) div {run}").alias("_run")).agg(
        F.count(F.lit(1)).alias("_rows"), F.struct(*[c.alias(name) for name, c in partial.items()]).alias("_part"))
    own, reached = F.expr(f"_run div {block}"), F.expr(f"(_run + {back}) div {block}")
    placed = runs.where(F.col("_rows") == run).withColumn(
        "_block", F.explode(F.array_distinct(F.array(own, reached))))
    frame = Window.partitionBy(*key, "_block").orderBy("_run").rowsBetween(-back, 0)
    windows = placed.withColumn("runs", F.collect_list("_part").over(frame))
    end = (F.col("_run") + 1) * run
    return windows.where((own == F.col("_block")) & (end % slide == 0)).select(
        *key, F.expr(f"(_run + 1) * {run} div {slide}").alias("window_no"), "runs")
