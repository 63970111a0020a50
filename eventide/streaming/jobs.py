"""Restartable Structured Streaming jobs.

Each job reads an append-only landing folder (or the Kafka source) and keeps
its state in the checkpoint folder it is given.  Jobs whose state is a table
that batches merge into are built on `merged_table` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package
from eventide.sources.tables import table_path


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """Stream one table below `base`, a single file or a folder that files are added to."""
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a plain path for a folder; braces make it a pattern, which may also name a file.
    folder, file = path.rsplit("/", 1)
    return reader.parquet(f"{folder}/{{{file}}}")


# ----------------------------------------------------------- keyed state

# 2200-01-01T00:00:00Z: a time no real event reaches, still inside the range
# of nanosecond timestamps used on the pandas side.
END_OF_INPUT_MS = 7_258_118_400_000


def _keyed(df: DataFrame, key: list[str]):
    """groupBy for a stateful processor.

    The processors are pickled by value (they depend only on pandas, numpy
    and pyspark), because the Python process that plans a stateful query
    does not see files added with `addPyFile`; executors get the package
    shipped as well for everything else.
    """
    from pyspark import cloudpickle

    from eventide.streaming import stateful

    cloudpickle.register_pickle_by_value(stateful)
    ship_package(df.sparkSession)
    return df.groupBy(*key)


def with_event_time(stream: DataFrame, ts_ms: str, delay: str) -> DataFrame:
    """Declare event time from an epoch-millisecond column with a bounded delay."""
    return stream.withColumn("event_time", F.timestamp_millis(F.col(ts_ms))).withWatermark(
        "event_time", delay)


def failure_alert_stream(logins: DataFrame, within_ms: int = 5_000,
                         delay: str = "500 milliseconds") -> DataFrame:
    """Consecutive failures per account from a stream of sign-ins, in event
    time with bounded disorder: (user_id, event_seq, ts, next_event_seq, next_ts)."""
    from eventide.streaming.stateful import NextPatternAlert

    timed = with_event_time(logins, "ts", delay).select(
        "user_id", "ts", F.col("event_seq").alias("seq"), "state")
    return _keyed(timed, ["user_id"]).transformWithStateInPandas(
        statefulProcessor=NextPatternAlert(["user_id"], "fail", "fail", within_ms),
        outputStructType="user_id long, event_seq long, ts long, next_event_seq long, "
                         "next_ts long",
        outputMode="Append", timeMode="EventTime")


def unpaid_timeout_stream(orders: DataFrame, within_ms: int = 600_000,
                          delay: str = "500 milliseconds") -> DataFrame:
    """Order creations not paid within the limit, emitted when the watermark
    passes their deadline: (order_id, event_seq, ts, amount, timeout_ts)."""
    from eventide.streaming.stateful import FollowedByTimeout

    timed = with_event_time(orders, "ts", delay).select(
        "order_id", "ts", F.col("event_seq").alias("seq"), "state", "amount")
    return _keyed(timed, ["order_id"]).transformWithStateInPandas(
        statefulProcessor=FollowedByTimeout(["order_id"], "create", "pay", within_ms),
        outputStructType="order_id long, event_seq long, ts long, amount double, "
                         "timeout_ts long",
        outputMode="Append", timeMode="EventTime")


def running_totals_stream(records: DataFrame, key: list[str], order: list[str],
                          keep: list[str], value: str | None = None,
                          integral: bool = True) -> DataFrame:
    """Per-key running count (and sum of `value`) after every record."""
    from eventide.streaming.stateful import RunningTotals

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in records.schema.fields
              if f.name in key]
    fields += [f"{f.name} {f.dataType.simpleString()}" for f in records.schema.fields
               if f.name in keep]
    fields.append("count long")
    if value is not None:
        fields.append("total " + ("long" if integral else "double"))
    cols = list(dict.fromkeys([*key, *order, *keep, *([value] if value else [])]))
    return _keyed(records.select(*cols), key).transformWithStateInPandas(
        statefulProcessor=RunningTotals(key, order, keep, value, integral),
        outputStructType=", ".join(fields), outputMode="Append", timeMode="None")


def group_release_stream(records: DataFrame, key: list[str], order: list[str],
                         cols: list[str], n: int, value: str | None = None,
                         average: bool = False) -> DataFrame:
    """Release records per key only in complete groups of `n` (or emit each
    group's average of `value`)."""
    from eventide.streaming.stateful import GroupRelease

    types = {f.name: f.dataType.simpleString() for f in records.schema.fields}
    col_types = ", ".join(f"{c} {types[c]}" for c in cols)
    if average:
        out = ", ".join([*(f"{k} {types[k]}" for k in key), "group_no long", "average long"])
    else:
        out = ", ".join([col_types, "group_no long", *(f"{k} {types[k]}" for k in key
                                                       if k not in cols)])
    needed = list(dict.fromkeys([*key, *order, *cols]))
    return _keyed(records.select(*needed), key).transformWithStateInPandas(
        statefulProcessor=GroupRelease(key, order, cols, col_types, n, value, average),
        outputStructType=out, outputMode="Append", timeMode="None")


def run_available(stream: DataFrame, checkpoint: str, output: str):
    """Process everything available now into Parquet at `output` (file sink:
    exactly-once through its metadata log), resuming from `checkpoint`."""
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .option("path", output).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def tick_window_stream(lines: DataFrame, width_ms: int = 4_000,
                       delay: str = "3 seconds") -> DataFrame:
    """Ticks per key in event-time windows from a stream of raw `key,ts`
    lines, emitted once per window when the watermark passes its end.

    A line whose window had ended by its batch's watermark is dropped; a
    line behind the watermark whose window is still open counts.  Columns:
    key, window_start, window_end (epoch ms), count, first_ts, last_ts.
    """
    from eventide.functions.parsing import explode_valid, with_tick
    from eventide.functions.time import floor_to
    from eventide.streaming.stateful import WindowCounter

    ticks = explode_valid(with_tick(lines, "line", "tick"), "tick", [], ["key", "ts"])
    timed = with_event_time(ticks, "ts", delay).select(
        "key", floor_to("ts", width_ms).alias("window_start"), "ts")
    return _keyed(timed, ["key", "window_start"]).transformWithStateInPandas(
        statefulProcessor=WindowCounter(width_ms),
        outputStructType="key string, window_start long, window_end long, count long, "
                         "first_ts long, last_ts long",
        outputMode="Append", timeMode="EventTime")


def processing_time_window_stream(lines: DataFrame, width: str = "5 seconds",
                                  delay: str = "0 seconds") -> DataFrame:
    """Lines per bucket in windows of arrival time, from a stream of landed
    lines stamped at arrival; each window is emitted once it has closed."""
    from eventide.plans.text import stamp_and_bucket

    rendered = F.concat("line", F.lit("..."), "stamp", F.lit("..."), "bucket")
    timed = stamp_and_bucket(lines).withWatermark("arrival_time", delay).select(
        "bucket", "arrival_time",
        F.struct(F.col("arrival_time").alias("t"), F.col("line_id").alias("i"),
                 rendered.alias("r")).alias("_line"))
    agg = (timed.groupBy("bucket", F.window("arrival_time", width).alias("w"))
           .agg(F.count(F.lit(1)).alias("count"), F.collect_list("_line").alias("_lines")))
    return agg.select(
        "bucket", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "count",
        F.array_join(F.transform(F.array_sort("_lines"), lambda x: x["r"]), "").alias("lines"))


def line_session_stream(lines: DataFrame, gap: str = "10 seconds",
                        delay: str = "0 seconds") -> DataFrame:
    """Sessions of identical lines in arrival time (a gap of more than `gap`
    closes one), emitted when the watermark passes the session's end."""
    timed = lines.withWatermark("arrival_time", delay)
    agg = (timed.groupBy("line", F.session_window("arrival_time", gap).alias("s"))
           .agg(F.count(F.lit(1)).alias("count")))
    return agg.select("line", F.col("s.start").alias("session_start"),
                      F.col("s.end").alias("session_end"), "count",
                      (F.col("count") * F.length("line")).alias("total_length"))


def count_window_stream(actions: DataFrame, size: int = 3, slide: int = 2) -> DataFrame:
    """At every second action of a user, the last three actions joined, from
    a stream of actions arriving in order per user:
    (user_id, window_no, event_seq, actions)."""
    from eventide.streaming.stateful import CountWindowEmitter

    keyed = actions.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "event_seq", "action")
    return _keyed(keyed, ["user_id"]).transformWithStateInPandas(
        statefulProcessor=CountWindowEmitter(["user_id"], ["ts", "event_seq"], "action", "ts",
                                             size, slide),
        outputStructType="user_id long, window_no long, event_seq long, actions string",
        outputMode="Append", timeMode="None")


def previous_action_stream(actions: DataFrame) -> DataFrame:
    """Each action with the user's previous action and its event_seq, from a
    stream of actions arriving in order per user."""
    from eventide.streaming.stateful import PreviousEvent

    keyed = actions.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", "ts", "event_seq", "action")
    return _keyed(keyed, ["user_id"]).transformWithStateInPandas(
        statefulProcessor=PreviousEvent(["user_id"], ["ts", "event_seq"],
                                        ["event_seq", "action"],
                                        "event_seq long, action string", ["ts", "event_seq", "action"]),
        outputStructType="user_id long, ts long, event_seq long, action string, "
                         "previous_event_seq long, previous_action string",
        outputMode="Append", timeMode="None")


def start_rule_alerts(actions: DataFrame, read_rules, checkpoint: str, output: str,
                      trigger: dict | None = None):
    """Match consecutive action pairs against the rule in force, from a
    stream.  `read_rules()` is called for every micro-batch, so a rule added
    to the rule table replaces the old one from its `valid_from` on; each
    batch's matches go to `output/batch=<id>` (overwritten on retry)."""
    from eventide.operators.rules import rules_in_force

    def write(batch: DataFrame, batch_id: int) -> None:
        ruled = rules_in_force(batch, read_rules(), "ts")
        hit = ((F.col("action") == F.col("second_action"))
               & (F.col("previous_action") == F.col("first_action")))
        (ruled.where(hit).select("event_seq", "user_id", "ts", "previous_event_seq", "rule_id",
                                 "first_action", "second_action")
         .write.mode("overwrite").parquet(f"{output}/batch={batch_id}"))

    writer = (previous_action_stream(actions).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def frequent_payment_stream(payments: DataFrame, n: int = 5, within_ms: int = 86_400_000,
                            delay: str = "500 milliseconds") -> DataFrame:
    """Starts of `n` or more positive payments of a payer within the limit,
    in event time, each reported once the watermark passes its deadline:
    (uid, event_seq, ts, window_events, matches, last_ts)."""
    from eventide.streaming.stateful import TimesOrMoreAlert

    timed = with_event_time(payments, "ts", delay).select(
        "uid", "ts", F.col("event_seq").alias("seq"),
        F.coalesce(F.col("money") > 0, F.lit(False)).alias("q"))
    return _keyed(timed, ["uid"]).transformWithStateInPandas(
        statefulProcessor=TimesOrMoreAlert(["uid"], n, within_ms),
        outputStructType="uid string, event_seq long, ts long, window_events long, "
                         "matches long, last_ts long",
        outputMode="Append", timeMode="EventTime")


def count_changes_stream(events: DataFrame, key: str, order: list[str],
                         seq: str) -> DataFrame:
    """Change stream of a running `count(*) group by key` from a stream of
    events arriving in order per key: (seq, is_add, key, count), where every
    event after a group's first withdraws the old count and adds the new."""
    counted = running_totals_stream(events, [key], order, [seq])
    change = F.when(F.col("count") == 1, F.array(F.struct(F.lit(True).alias("is_add"),
                                                          F.col("count").alias("n")))) \
        .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), (F.col("count") - 1).alias("n")),
                           F.struct(F.lit(True).alias("is_add"), F.col("count").alias("n"))))
    return counted.select(seq, key, F.inline(change)).select(
        seq, "is_add", key, F.col("n").alias("count"))
