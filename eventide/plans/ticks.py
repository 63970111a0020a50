"""Tick jobs over `tick_lines`: raw `key,ts` socket lines, event-time windows,
late-data accounting and quarantine.

Keys are kept as text (leading zeros matter); `ts` is epoch milliseconds.
Windows are epoch-aligned and half-open, [start, start + 4000).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import explode_valid, parse_long, with_tick
from eventide.functions.time import ceil_above, floor_to
from eventide.operators.count_windows import count_windows
from eventide.operators.ordered import Ordering, with_previous_rows
from eventide.session import scratch_path, ship_package
from eventide.sources.tables import read_table
from eventide.streaming.replay import arrival_minute, with_batch_watermark

WINDOW_MS = 4_000
WINDOW_DISORDER_MS = 3_000


def with_ticks(lines: DataFrame) -> DataFrame:
    """Add `tick`: struct(key, ts, reason) validating each line."""
    return with_tick(lines, "line", "tick")


def valid_ticks(lines: DataFrame) -> DataFrame:
    """(line_id, arrival_time, key, ts) of the valid lines."""
    return explode_valid(with_ticks(lines), "tick", ["line_id", "arrival_time"], ["key", "ts"])


_TICKS_SQL = """
f AS (
  SELECT line_id, line, arrival_time,
         CASE WHEN regexp_replace(line, ',+$', '') = '' AND line <> '' THEN []
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM tick_lines),
v AS (
  SELECT *, CASE
      WHEN len(fields) < 2 THEN 'missing_field'
      WHEN fields[1] = '' THEN 'empty_key'
      WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]+') THEN 'not_integer'
      WHEN TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'out_of_range'
    END AS reason
  FROM f),
ticks AS (
  SELECT line_id, line, arrival_time, reason,
         CASE WHEN reason IS NULL THEN fields[1] END AS key,
         CASE WHEN reason IS NULL THEN CAST(fields[2] AS BIGINT) END AS ts
  FROM v)
"""


def _with_ticks_sql(body: str) -> str:
    return "WITH " + _TICKS_SQL + body


def cast_columns(spark: SparkSession, base: str) -> DataFrame:
    """Text fields of tick lines cast to numbers and back.  Empty fields stay
    empty; only a line without a comma has no second field."""
    lines = read_table(spark, base, "tick_lines").withColumn("_fields", F.split("line", ",", -1))
    texts = lines.select("line_id", F.get("_fields", 0).alias("key_text"),
                         F.get("_fields", 1).alias("ts_text"))
    typed = texts.withColumn("ts", parse_long(F.col("ts_text")))
    return typed.withColumn("ts_back", F.col("ts").cast("string"))


CAST_COLUMNS_SQL = ("""
WITH f AS (SELECT line_id, string_split(line, ',') AS fields FROM tick_lines),
c AS (SELECT line_id, fields[1] AS key_text, fields[2] AS ts_text,
      CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+')
           THEN TRY_CAST(fields[2] AS BIGINT) END AS ts FROM f)
SELECT line_id, key_text, ts_text, ts, CAST(ts AS VARCHAR) AS ts_back FROM c
""")


def tick_windows(ticks: DataFrame, width: int = WINDOW_MS) -> DataFrame:
    """Per key and window: count and first/last event time.  All three are
    partial aggregates, so a hot key is combined before the shuffle.  A bound of
    a window that 64 bits cannot hold is null."""
    agg = (ticks.groupBy("key", floor_to("ts", width).alias("window_start"),
                         ceil_above("ts", width).alias("window_end"))
           .agg(F.count(F.lit(1)).alias("count"), F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts")))
    return agg.select("key", "window_start", "window_end", "count", "first_ts", "last_ts")


def event_time_window_job(spark: SparkSession, base: str,
                          quarantine: str | None = None) -> DataFrame:
    """Ticks per key in 4 s event-time windows, every valid line counted.
    Invalid lines are first written to `quarantine`, by default a new folder
    below the checkpoint folder."""
    lines = read_table(spark, base, "tick_lines")
    (split_tick_lines(lines).where(F.col("outcome") == "rejected")
     .select("line_id", "line", "arrival_time", "reason")
     .write.mode("errorifexists").parquet(quarantine or scratch_path(spark, "ticks_quarantine")))
    return tick_windows(valid_ticks(lines))


EVENT_TIME_WINDOW_SQL = _with_ticks_sql("""
SELECT key, (ts // 4000) * 4000 AS window_start, (ts // 4000) * 4000 + 4000 AS window_end,
       count(*) AS count, min(ts) AS first_ts, max(ts) AS last_ts
FROM ticks WHERE reason IS NULL GROUP BY 1, 2, 3
""")


def mark_late_ticks(lines: DataFrame, delay_ms: int = WINDOW_DISORDER_MS,
                    width: int = WINDOW_MS) -> DataFrame:
    """Valid ticks with the watermark of their arrival minute and whether a
    windowed stream drops them (their window ended at or before it)."""
    v = valid_ticks(lines)
    marked = with_batch_watermark(v, arrival_minute("arrival_time"), F.col("ts"), delay_ms)
    return marked.withColumn("window_end", ceil_above("ts", width)).withColumn(
        "dropped", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def event_time_window_stream(spark: SparkSession, base: str) -> DataFrame:
    """The window counts a stream with a 3 s watermark and per-minute
    micro-batches emits: lines whose window had closed on arrival are
    dropped; a line behind the watermark in an open window still counts."""
    marked = mark_late_ticks(read_table(spark, base, "tick_lines"))
    return tick_windows(marked.where(~F.col("dropped")))


_LATE_TICKS_SQL = """
, b AS (SELECT *, date_trunc('minute', arrival_time) AS batch FROM ticks WHERE reason IS NULL),
m AS (SELECT batch, max(ts) AS bmax FROM b GROUP BY batch),
wm AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING) - 3000 AS watermark FROM m),
late AS (SELECT b.*, (ts // 4000) * 4000 + 4000 AS window_end, wm.watermark,
                coalesce((ts // 4000) * 4000 + 4000 <= wm.watermark, false) AS dropped
         FROM b JOIN wm USING (batch))
"""

EVENT_TIME_WINDOW_STREAM_SQL = _with_ticks_sql(_LATE_TICKS_SQL + """
SELECT key, (ts // 4000) * 4000 AS window_start, (ts // 4000) * 4000 + 4000 AS window_end,
       count(*) AS count, min(ts) AS first_ts, max(ts) AS last_ts
FROM late WHERE NOT dropped GROUP BY 1, 2, 3
""")


def drop_late_events(spark: SparkSession, base: str) -> DataFrame:
    """Tick lines a windowed stream drops because their window had closed."""
    marked = mark_late_ticks(read_table(spark, base, "tick_lines"))
    return marked.where(F.col("dropped")).select("line_id", "key", "ts", "window_end",
                                                 "watermark")


DROP_LATE_EVENTS_SQL = _with_ticks_sql(_LATE_TICKS_SQL + """
SELECT line_id, key, ts, window_end, watermark FROM late WHERE dropped
""")


def split_tick_lines(lines: DataFrame) -> DataFrame:
    """Every line with `outcome` ('clean'/'rejected'), typed key and ts when
    clean, and the reason when rejected."""
    t = with_ticks(lines)
    ok = F.col("tick.reason").isNull()
    return t.select(F.when(ok, F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
                    "line_id", "line", "arrival_time", F.col("tick.key").alias("key"),
                    F.col("tick.ts").alias("ts"), F.col("tick.reason").alias("reason"))


def write_tick_outcomes(lines: DataFrame, target: str) -> None:
    """Clean and rejected lines to `target/outcome=clean|rejected`, one pass."""
    split_tick_lines(lines).write.mode("errorifexists").partitionBy("outcome").parquet(target)


def quarantine_bad_tick_lines(spark: SparkSession, base: str,
                              target: str | None = None) -> DataFrame:
    """Write clean ticks and rejected lines as two tables; return the
    quarantine table."""
    target = target or scratch_path(spark, "ticks_quarantine")
    lines = read_table(spark, base, "tick_lines")
    write_tick_outcomes(lines, target)
    # With a declared schema the table can be read even when no line was rejected.
    return (spark.read.schema(split_tick_lines(lines).schema).parquet(target)
            .where(F.col("outcome") == "rejected").select("line_id", "line", "reason"))


QUARANTINE_BAD_TICK_LINES_SQL = _with_ticks_sql("""
SELECT line_id, line, reason FROM ticks WHERE reason IS NOT NULL
""")


# ---------------------------------------------------------- window UDF

WINDOW_SUMMARY_SCHEMA = ("key string, window_start long, window_end long, count long, "
                         "first_ts long, last_ts long, max_gap_ms long")


def summarize_window(key: str, start: int, end: int, records: pd.DataFrame) -> pd.DataFrame:
    """Default window function: count, first and last time and the largest
    gap between consecutive ticks of the window."""
    ts = np.sort(records["ts"].to_numpy())
    gap = int(np.diff(ts).max()) if len(ts) > 1 else 0
    return pd.DataFrame({"key": [key], "window_start": [start], "window_end": [end],
                         "count": [len(ts)], "first_ts": [int(ts[0])], "last_ts": [int(ts[-1])],
                         "max_gap_ms": [gap]})


def apply_to_windows(ticks: DataFrame, fn: Callable[[str, int, int, pd.DataFrame], pd.DataFrame],
                     schema: str, width: int = WINDOW_MS) -> DataFrame:
    """Call `fn(key, window_start, window_end, records)` once per key and
    event-time window with all of the window's records, as pandas.

    The records of each window are gathered on the JVM side (one row per
    window, bounded by one key's rate over one window), then batches of
    windows go through Arrow to Python workers.  One shuffle by window, over
    the session's parallelism, serves both steps.  A bound that 64 bits cannot
    hold is None.
    """
    ship_package(ticks.sparkSession)
    spark = ticks.sparkSession
    record_cols = [c for c in ticks.columns if c != "key"]
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Bounds travel as text: pandas would turn a column of integers with a null into floats.
    bounds = {"_start": floor_to("ts", width).cast("string"), "_end": ceil_above("ts", width).cast("string")}
    windows = (ticks.withColumns(bounds).repartition(parts, "key", "_start", "_end")
               .groupBy("key", "_start", "_end").agg(F.collect_list(F.struct(*record_cols)).alias("_records")))

    def run(batches):
        for pdf in batches:
            outs = [fn(key, start and int(start), end and int(end), pd.DataFrame(list(records)))
                    for key, start, end, records in pdf.itertuples(index=False)]
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return windows.mapInPandas(run, schema)


def udf_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """The default window function applied to every key's 4 s windows."""
    ticks = valid_ticks(read_table(spark, base, "tick_lines")).select("key", "ts", "line_id")
    return apply_to_windows(ticks, summarize_window, WINDOW_SUMMARY_SCHEMA)


# ------------------------------------------------------------------- gaps

TICK_ORDER = Ordering(["key"], ["ts", "line_id"])


def tick_gaps(ticks: DataFrame, size: int = 100, slide: int = 50) -> DataFrame:
    """At every `slide`-th tick of a key, the mean and longest gap between its last `size` ticks.

    A gap that 64 bits cannot hold is left out.
    """
    placed = with_previous_rows(ticks.select("key", "ts", "line_id"), TICK_ORDER, ["ts"], 1)
    gap = F.try_subtract("ts", "prev1_ts")
    # The gap before a run's first tick counts only where the run before it is in the window too.
    first = F.col("pos") % math.gcd(size, slide) == 1 % math.gcd(size, slide)
    windows = count_windows(placed, ["key"], "pos", size, slide, {
        "ticks": F.count(F.lit(1)), "first_ts": F.min("ts"), "last_ts": F.max("ts"),
        "line_id": F.max_by("line_id", "pos"), "before": F.max(F.when(first, gap)),
        "inside": F.max(F.when(~first, gap))})
    last = F.element_at("runs", -1)
    spans = windows.select(
        "key", "window_no", last["line_id"].alias("line_id"),
        F.aggregate("runs.ticks", F.lit(0).cast("long"), lambda n, x: n + x).alias("ticks"),
        F.get("runs", 0)["first_ts"].alias("first_ts"), last["last_ts"].alias("last_ts"),
        F.array_max(F.concat("runs.inside", F.slice("runs.before", 2, F.size("runs")))).alias("max_gap_ms"))
    return spans.withColumn("mean_gap_ms", F.when(
        F.col("ticks") > 1, F.try_subtract("last_ts", "first_ts") / (F.col("ticks") - 1)))


def tick_gap_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Every 50 ticks of a device, the gaps between its last 100, to spot stalls."""
    return tick_gaps(valid_ticks(read_table(spark, base, "tick_lines")))


TICK_GAP_MONITOR_SQL = _with_ticks_sql("""
, n AS (SELECT key, ts, line_id, row_number() OVER w AS pos, ts - lag(ts) OVER w AS gap
        FROM ticks WHERE reason IS NULL WINDOW w AS (PARTITION BY key ORDER BY ts, line_id))
SELECT e.key, e.pos // 50 AS window_no, e.line_id, count(*) AS ticks, min(n.ts) AS first_ts, max(n.ts) AS last_ts,
       max(n.gap) FILTER (n.pos > greatest(1, e.pos - 99)) AS max_gap_ms,
       (max(n.ts) - min(n.ts)) / (count(*) - 1) AS mean_gap_ms
FROM n e JOIN n ON n.key = e.key AND n.pos BETWEEN e.pos - 99 AND e.pos
WHERE e.pos % 50 = 0 GROUP BY 1, 2, 3
""")
