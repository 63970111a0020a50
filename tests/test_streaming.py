"""Streaming forms give the batch answer, across micro-batches and restarts.

Each test lands its input as files, one per micro-batch, streams them with
one file per trigger, stops, lands more, and resumes on the same checkpoint.
"""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.ordered import Ordering, prefix_sums
from eventide.plans.messages import release_in_groups
from eventide.plans.signins import failure_pairs
from eventide.streaming.jobs import (
    END_OF_INPUT_MS, failure_alert_stream, group_release_stream, run_available,
    running_totals_stream, unpaid_timeout_stream,
)
from eventide.streaming.replay import with_batch_watermark


def _root() -> str:
    return tempfile.mkdtemp(prefix="eventide-stream-")


def _land(df, landing: str, batches: list[int]) -> None:
    for b in batches:
        df.where(F.col("batch") == b).drop("batch").coalesce(1).write.mode("append").parquet(
            landing)


def _stream(spark, landing: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def _kept(df, delay: int):
    marked = with_batch_watermark(df, F.col("batch"), F.col("ts"), delay)
    return marked.where(F.col("watermark").isNull() | (F.col("ts") >= F.col("watermark")))


def _events(seed: int, states: list, n_batches: int = 4, per_batch: int = 50):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for b in range(n_batches):
        for _ in range(per_batch):
            seq += 1
            ts = b * 20_000 + rnd.randint(-6_000, 20_000) if rnd.random() > 0.05 else None
            rows.append((seq, rnd.choice([1, 2, 3, None]), rnd.choice(states), ts,
                         rnd.choice([None, 5.0, 7.5]), b))
    return rows


EVENT_SCHEMA = "event_seq long, k long, state string, ts long, amount double, batch long"


def _end_marker(spark, landing: str, schema: str) -> None:
    """A row far in the future that moves the watermark past every deadline."""
    names = [f.split()[0] for f in schema.split(",")]
    row = tuple(END_OF_INPUT_MS if n == "ts" else None for n in names)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)


def test_failure_alert_stream_equals_replay(spark):
    rows = _events(3, ["fail", "fail", "success", None])
    df = spark.createDataFrame(rows, EVENT_SCHEMA).withColumnRenamed("k", "user_id")
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema
    _land(df, landing, [0, 1])
    run_available(failure_alert_stream(_stream(spark, landing, schema)), f"{root}/ck",
                  f"{root}/out")
    _land(df, landing, [2, 3])
    _end_marker(spark, landing, "event_seq long, user_id long, state string, ts long, "
                                "amount double")
    run_available(failure_alert_stream(_stream(spark, landing, schema)), f"{root}/ck",
                  f"{root}/out")
    cols = ["event_seq", "user_id", "ts", "next_event_seq", "next_ts"]
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").select(*cols).collect()))
    kept = _kept(df, 500).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    want = sorted(map(tuple, failure_pairs(kept).select(*cols).collect()))
    assert got == want and len(want) > 5


def test_unpaid_timeout_stream_equals_replay(spark):
    rows = _events(8, ["create", "create", "pay", "cancel", None])
    df = spark.createDataFrame(rows, EVENT_SCHEMA).withColumnRenamed("k", "order_id")
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema
    _land(df, landing, [0, 1, 2])
    run_available(unpaid_timeout_stream(_stream(spark, landing, schema), within_ms=9_000),
                  f"{root}/ck", f"{root}/out")
    _land(df, landing, [3])
    _end_marker(spark, landing, "event_seq long, order_id long, state string, ts long, "
                                "amount double")
    run_available(unpaid_timeout_stream(_stream(spark, landing, schema), within_ms=9_000),
                  f"{root}/ck", f"{root}/out")
    cols = ["event_seq", "order_id", "ts", "amount", "timeout_ts"]
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").select(*cols).collect()))
    from eventide.operators.patterns import followed_by
    kept = _kept(df, 500).where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())
    m = followed_by(kept.select("event_seq", "order_id", "state", "ts", "amount"),
                    Ordering(["order_id"], ["ts", "event_seq"]), F.col("state") == "create",
                    F.col("state") == "pay", 9_000, "ts", ["ts"], prefix="pay_")
    want = sorted(map(tuple, m.where(F.col("status") == "timeout").select(*cols).collect()))
    assert got == want and len(want) > 5


@pytest.fixture(scope="module")
def pair_records(spark):
    rnd = random.Random(4)
    rows = [(p, off, rnd.choice([1, 1, 1, 2, 3]), rnd.randint(-50, 50), off % 4)
            for p in range(3) for off in range(40)]
    return spark.createDataFrame(rows, "partition int, offset long, key long, value long, "
                                       "batch long")


def test_running_totals_stream_equals_scan(spark, pair_records):
    df = pair_records
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema

    def run():
        s = _stream(spark, landing, schema)
        out = running_totals_stream(s, ["key"], ["offset", "partition"],
                                    ["partition", "offset"], "value")
        run_available(out, f"{root}/ck", f"{root}/out")

    _land(df, landing, [0, 1])
    run()
    _land(df, landing, [2, 3])
    run()
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out")
                     .select("partition", "offset", "key", "count", "total").collect()))
    o = Ordering(["key"], ["batch", "offset", "partition"], width_ms=1)
    scan = prefix_sums(df, o, {"count": F.lit(1).cast("long"), "total": F.col("value")})
    want = sorted(map(tuple, scan.select("partition", "offset", "key", "count", "total")
                      .collect()))
    assert got == want


def test_group_release_stream_equals_batch(spark, pair_records):
    df = pair_records.withColumn("batch", (F.col("offset") / 10).cast("long"))
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema

    def run():
        out = group_release_stream(_stream(spark, landing, schema), ["partition"], ["offset"],
                                   ["partition", "offset", "key", "value"], 3)
        run_available(out, f"{root}/ck", f"{root}/out")

    _land(df, landing, [0, 1])
    run()
    _land(df, landing, [2, 3])
    run()
    cols = ["partition", "offset", "group_no", "key", "value"]
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").select(*cols).collect()))
    batch = release_in_groups(df.drop("batch"), "partition",
                              Ordering(["partition"], ["offset"], width_ms=7), 3)
    want = sorted(map(tuple, batch.select(*cols).collect()))
    assert got == want and len(want) == 117


def test_tick_window_stream_equals_replay(spark):
    """Windows of a 3 s-watermarked stream equal the batch replay of the
    same micro-batches, including the lines dropped as late."""
    from eventide.plans.ticks import mark_late_ticks, tick_windows
    from eventide.streaming.jobs import tick_window_stream

    rnd = random.Random(9)
    rows, i = [], 0
    for b in range(4):
        for _ in range(40):
            i += 1
            ts = 1_000_000 + b * 12_000 + rnd.randint(-9_000, 12_000)
            line = rnd.choice([f"0{rnd.randint(1, 3)},{ts}", f"01,{ts}", "bad", f",{ts}"])
            rows.append((i, line, b))
    df = spark.createDataFrame(rows, "line_id long, line string, batch long")
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema
    _land(df, landing, [0, 1])
    run_available(tick_window_stream(_stream(spark, landing, schema)), f"{root}/ck",
                  f"{root}/out")
    _land(df, landing, [2, 3])
    spark.createDataFrame([(0, f"end,{END_OF_INPUT_MS}")], "line_id long, line string") \
        .coalesce(1).write.mode("append").parquet(landing)
    run_available(tick_window_stream(_stream(spark, landing, schema)), f"{root}/ck",
                  f"{root}/out")
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").where(F.col("key") != "end")
                     .collect()))
    lines = df.withColumn("arrival_time", F.timestamp_seconds(F.col("batch") * 60))
    marked = mark_late_ticks(lines.drop("batch"))
    want = sorted(map(tuple, tick_windows(marked.where(~F.col("dropped"))).collect()))
    assert got == want and marked.where(F.col("dropped")).count() > 0


@pytest.fixture(scope="module")
def arriving_lines(spark):
    rnd = random.Random(12)
    rows = []
    for i in range(120):
        batch = i // 30
        rows.append((i, rnd.choice(["hello", "", "a b", "hello"]),
                     batch * 3600 + i * rnd.choice([1, 3, 10, 11]), batch))
    return spark.createDataFrame(rows, "line_id long, line string, secs long, batch long") \
        .withColumn("arrival_time", F.timestamp_seconds("secs")).drop("secs")


def _run_twice(spark, df, build):
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema
    for chunk in ([0, 1], [2, 3]):
        _land(df, landing, chunk)
        run_available(build(_stream(spark, landing, schema)), f"{root}/ck", f"{root}/out")
    # one more line far later closes the last windows and sessions
    spark.createDataFrame([(10_000, "end", END_OF_INPUT_MS // 1000)],
                          "line_id long, line string, secs long") \
        .withColumn("arrival_time", F.timestamp_seconds("secs")).drop("secs") \
        .coalesce(1).write.mode("append").parquet(landing)
    run_available(build(_stream(spark, landing, schema)), f"{root}/ck", f"{root}/out")
    return spark.read.parquet(f"{root}/out")


def test_processing_time_window_stream_equals_batch(spark, arriving_lines):
    from eventide.plans.text import processing_time_windows
    from eventide.streaming.jobs import processing_time_window_stream

    out = _run_twice(spark, arriving_lines, processing_time_window_stream)
    got = sorted(map(tuple, out.where(~F.col("lines").startswith("end...")).collect()))
    want = sorted(map(tuple, processing_time_windows(arriving_lines.drop("batch")).collect()))
    assert got == want


def test_line_session_stream_equals_batch(spark, arriving_lines):
    from eventide.plans.text import line_sessions
    from eventide.streaming.jobs import line_session_stream

    out = _run_twice(spark, arriving_lines, line_session_stream)
    got = sorted(map(tuple, out.where(F.col("line") != "end").collect()))
    want = sorted(map(tuple, line_sessions(arriving_lines.drop("batch")).collect()))
    assert got == want


@pytest.fixture(scope="module")
def ordered_actions(spark):
    rnd = random.Random(31)
    rows = []
    for i in range(160):
        rows.append((i, rnd.choice([1, 2, 3, None]), 1_000 * i + rnd.choice([0, 0, 500]),
                     rnd.choice(["login", "view", "car", "pay", "logout", None]), i // 40))
    return spark.createDataFrame(rows, "event_seq long, user_id long, ts long, action string, "
                                       "batch long")


def test_count_window_stream_equals_batch(spark, ordered_actions):
    from eventide.plans.actions import last_actions
    from eventide.streaming.jobs import count_window_stream

    df = ordered_actions
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema
    for chunk in ([0, 1], [2, 3]):
        _land(df, landing, chunk)
        run_available(count_window_stream(_stream(spark, landing, schema)), f"{root}/ck",
                      f"{root}/out")
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").collect()))
    keyed = df.drop("batch").where(F.col("user_id").isNotNull())
    want = sorted(map(tuple, last_actions(keyed).collect()))
    assert got == want and len(want) > 20


def test_rule_alert_stream_rereads_rules(spark, ordered_actions):
    from eventide.plans.actions import match_action_rules
    from eventide.streaming.jobs import start_rule_alerts

    df = ordered_actions
    root = _root()
    landing, rules_dir = f"{root}/landing", f"{root}/rules"
    schema = df.drop("batch").schema
    rule_schema = "rule_id long, first_action string, second_action string, valid_from long"
    spark.createDataFrame([(1, "login", "view", 0), (2, "view", "car", 60_000)], rule_schema) \
        .write.mode("append").parquet(rules_dir)

    def run():
        q = start_rule_alerts(_stream(spark, landing, schema),
                              lambda: spark.read.parquet(rules_dir), f"{root}/ck",
                              f"{root}/out", trigger={"availableNow": True})
        q.awaitTermination()

    _land(df, landing, [0, 1])
    run()
    # a new rule arrives; it applies from its own start on
    spark.createDataFrame([(3, "car", "pay", 100_000)], rule_schema).write.mode("append") \
        .parquet(rules_dir)
    _land(df, landing, [2, 3])
    run()
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").drop("batch").collect()))
    all_rules = spark.read.parquet(rules_dir)
    keyed = df.drop("batch").where(F.col("user_id").isNotNull())
    want = sorted(map(tuple, match_action_rules(keyed, all_rules).collect()))
    assert got == want and any(r[4] == 3 for r in want)


def test_frequent_payment_stream_equals_replay(spark):
    from eventide.operators.patterns import times_or_more
    from eventide.streaming.jobs import frequent_payment_stream

    rnd = random.Random(17)
    rows, seq = [], 0
    for b in range(4):
        for _ in range(60):
            seq += 1
            ts = 1_000_000 + b * 20_000 + rnd.randint(-4_000, 20_000)
            rows.append((seq, rnd.choice(["0001", "0002", " 0001"]),
                         rnd.choice([None, -1.0, 0.0, 3.0, 4.0, 5.0]), ts, b))
    df = spark.createDataFrame(rows, "event_seq long, uid string, money double, ts long, "
                                     "batch long")
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema
    for chunk in ([0, 1], [2, 3]):
        _land(df, landing, chunk)
        if chunk == [2, 3]:
            spark.createDataFrame([(None, None, None, END_OF_INPUT_MS)],
                                  "event_seq long, uid string, money double, ts long") \
                .coalesce(1).write.mode("append").parquet(landing)
        run_available(frequent_payment_stream(_stream(spark, landing, schema), 5, 15_000),
                      f"{root}/ck", f"{root}/out")
    cols = ["event_seq", "uid", "ts", "window_events", "matches", "last_ts"]
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").select(*cols).collect()))
    kept = _kept(df, 500).where(F.col("uid").isNotNull())
    want = sorted(map(tuple, times_or_more(kept.select("event_seq", "uid", "ts", "money"),
                                           Ordering(["uid"], ["ts", "event_seq"]),
                                           F.col("money") > 0, 5, 15_000, "ts")
                      .select(*cols).collect()))
    assert got == want and len(want) > 5


def test_pair_average_stream_equals_batch(spark, pair_records):
    """Averages of every two values per key, released from keyed list state,
    equal the batch plan across a restart."""
    from eventide.plans.messages import pair_averages

    df = pair_records.withColumn("timestamp", F.timestamp_seconds(F.col("offset") * 10 +
                                                                  F.col("partition")))
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema
    for chunk in ([0, 1], [2, 3]):
        # land in arrival order: every batch holds later records than the one before
        _land(df.withColumn("batch", (F.col("offset") / 10).cast("long")), landing, chunk)
        out = group_release_stream(_stream(spark, landing, schema), ["key"],
                                   ["timestamp", "partition", "offset"], ["value"], 2,
                                   value="value", average=True)
        run_available(out, f"{root}/ck", f"{root}/out")
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out")
                     .select("key", "group_no", "average").collect()))
    want = sorted(map(tuple, pair_averages(df.drop("batch")).collect()))
    assert got == want and len(want) > 20


def test_count_changes_stream_equals_batch(spark, ordered_actions):
    from eventide.operators.changelog import count_changes
    from eventide.streaming.jobs import count_changes_stream

    df = ordered_actions
    root = _root()
    landing = f"{root}/landing"
    schema = df.drop("batch").schema
    for chunk in ([0, 1], [2, 3]):
        _land(df, landing, chunk)
        out = count_changes_stream(_stream(spark, landing, schema), "action",
                                   ["ts", "event_seq"], "event_seq")
        run_available(out, f"{root}/ck", f"{root}/out")
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").collect()),
                 key=lambda r: (r[0], r[1]))
    want = sorted(map(tuple, count_changes(df.drop("batch"), "action", ["ts", "event_seq"],
                                           seq="event_seq").collect()),
                  key=lambda r: (r[0], r[1]))
    assert got == want
