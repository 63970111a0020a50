"""Reading the shop's Parquet tables.

Every table is one Parquet file (or folder) named after the table below a
base folder.  Reads are plain `spark.read.parquet`, so column pruning and
filter pushdown reach the scan; nothing is cached or collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_TABLES = (
    "login_events", "user_actions", "action_rules", "order_events",
    "payment_events", "message_log", "pair_lines", "tick_lines", "text_lines", "people",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table below `base`."""
    return spark.read.parquet(table_path(base, name))
