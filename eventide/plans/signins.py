"""Sign-in jobs over `login_events`: failure alerts, rates, rankings, bursts.

Each job is a function of (spark, base folder) returning a DataFrame; the
SQL constants beside them state the same result for a DuckDB cross-check
over the tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import (
    MS_PER_DAY, MS_PER_HOUR, floor_to, format_utc_millis, millis_to_timestamp, utc_day,
)
from eventide.operators.asof import join_next
from eventide.operators.components import linked_groups
from eventide.operators.ordered import Ordering, prefix_sums, sessions
from eventide.operators.patterns import match_select, next_pattern
from eventide.session import scratch_path
from eventide.sources.tables import read_table
from eventide.streaming.jobs import table_stream
from eventide.streaming.merged_table import process_added
from eventide.streaming.replay import arrival_minute, with_batch_watermark

LOGIN_ORDER = Ordering(["user_id"], ["ts", "event_seq"])
FAIL_WITHIN_MS = 5_000
PATTERN_DISORDER_MS = 500


def _keyed_logins(spark: SparkSession, base: str) -> DataFrame:
    return (read_table(spark, base, "login_events")
            .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))


def failure_pairs(logins: DataFrame) -> DataFrame:
    """Failures immediately followed on the same account by another failure
    within 5 s.  Any other event in between (also a null state) breaks it."""
    fail = F.col("state") == "fail"
    return next_pattern(logins.select("event_seq", "user_id", "state", "ts"),
                        LOGIN_ORDER, fail, fail, FAIL_WITHIN_MS, "ts",
                        ["event_seq", "ts"], prefix="next_")


def login_failure_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive sign-in failures per account, one row per matching pair."""
    return failure_pairs(_keyed_logins(spark, base)).select(
        "event_seq", "user_id", "state", "ts", "next_event_seq", "next_ts")


LOGIN_FAILURE_ALERT_SQL = """
WITH e AS (
  SELECT event_seq, user_id, state, ts FROM login_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (
  SELECT *, lead(state) OVER w AS next_state, lead(ts) OVER w AS next_ts,
         lead(event_seq) OVER w AS next_event_seq
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_seq))
SELECT event_seq, user_id, state, ts, next_event_seq, next_ts FROM n
WHERE state = 'fail' AND next_state = 'fail' AND next_ts - ts < 5000
"""


def kept_by_watermark(df: DataFrame, arrival: str, delay_ms: int) -> DataFrame:
    """Rows a stream with per-minute micro-batches keeps: event time at or
    after the watermark of the row's batch (rows of the first batch stay)."""
    marked = with_batch_watermark(df, arrival_minute(arrival), F.col("ts"), delay_ms)
    return marked.where(F.col("watermark").isNull() | (F.col("ts") >= F.col("watermark")))


def login_failure_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    """The failure alert as a stream with 500 ms disorder would produce it:
    rows behind the watermark of their arrival minute are dropped first."""
    logins = read_table(spark, base, "login_events")
    kept = kept_by_watermark(logins, "ingest_time", PATTERN_DISORDER_MS)
    kept = kept.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return failure_pairs(kept).select("event_seq", "user_id", "ts",
                                      "next_event_seq", "next_ts")


_STREAM_KEEP_SQL = """
  b AS (SELECT *, date_trunc('minute', ingest_time) AS batch FROM {table}),
  m AS (SELECT batch, max(ts) AS bmax FROM b GROUP BY batch),
  wm AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) - {delay} AS watermark FROM m),
  kept AS (SELECT b.* FROM b JOIN wm USING (batch)
           WHERE wm.watermark IS NULL OR b.ts >= wm.watermark)
"""

LOGIN_FAILURE_ALERT_STREAM_SQL = "WITH " + _STREAM_KEEP_SQL.format(
    table="login_events", delay=500) + """,
e AS (SELECT event_seq, user_id, state, ts FROM kept
      WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, lead(state) OVER w AS next_state, lead(ts) OVER w AS next_ts,
             lead(event_seq) OVER w AS next_event_seq
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_seq))
SELECT event_seq, user_id, ts, next_event_seq, next_ts FROM n
WHERE state = 'fail' AND next_state = 'fail' AND next_ts - ts < 5000
"""


def pattern_match_select(spark: SparkSession, base: str) -> DataFrame:
    """Named steps 'first' and 'second' (both failures, strictly consecutive,
    within 5 s) with the events bound to each step."""
    logins = _keyed_logins(spark, base).select("event_seq", "user_id", "state", "ts")
    fail = F.col("state") == "fail"
    m = match_select(logins, LOGIN_ORDER, [("first", fail), ("second", fail)],
                     FAIL_WITHIN_MS, "ts", ["event_seq", "state", "ts"])
    return m.select(F.col("event_seq").alias("first_seq"), "user_id", "first", "second",
                    "match_start", "match_end")


def login_failure_rate_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Attempts, failures, successes and failure ratio per UTC hour of event time."""
    logins = read_table(spark, base, "login_events").where(F.col("ts").isNotNull())
    agg = (logins.groupBy(floor_to("ts", MS_PER_HOUR).alias("_hour"))
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count(F.when(F.col("state") == "fail", 1)).alias("failures"),
                F.count(F.when(F.col("state") == "success", 1)).alias("successes")))
    return agg.select(
        millis_to_timestamp("_hour").alias("hour_start"), "attempts", "failures", "successes",
        (F.col("attempts") - F.col("failures") - F.col("successes")).alias("other"),
        (F.col("failures") / F.col("attempts")).alias("fail_ratio"))


LOGIN_FAILURE_RATE_HOURLY_SQL = """
SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS hour_start,
       count(*) AS attempts,
       count(*) FILTER (WHERE state = 'fail') AS failures,
       count(*) FILTER (WHERE state = 'success') AS successes,
       count(*) FILTER (WHERE state IS DISTINCT FROM 'fail'
                          AND state IS DISTINCT FROM 'success') AS other,
       count(*) FILTER (WHERE state = 'fail') / count(*) AS fail_ratio
FROM login_events WHERE ts IS NOT NULL GROUP BY 1
"""


def top_failing_accounts_daily(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k accounts with the most failed sign-ins.

    Counts are aggregated per (day, account) first (map-side partial
    aggregation); the ranking is a two-step top-k, so no task sorts all of a
    day's accounts.
    """
    fails = _keyed_logins(spark, base).where(F.col("state") == "fail")
    per = fails.groupBy(utc_day("ts").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("failures"))
    return top_k_per_group(per, "day", [F.col("failures").desc(), F.col("user_id").asc()], k)


def top_k_per_group(df: DataFrame, group: str, order: list, k: int,
                    spread: int = 64) -> DataFrame:
    """The first k rows of each group under a total `order`, as `rank`.

    Ranked in two steps so that no task sorts a whole group: first within
    `spread` hash buckets of the rows (any row of the group's top k is in
    its bucket's top k), then over at most spread * k candidates per group.
    """
    bucket = F.pmod(F.xxhash64(*[c for c in df.columns if c != group]), F.lit(spread))
    pre = Window.partitionBy(group, "_bucket").orderBy(*order)
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_r", F.row_number().over(pre))
                  .where(F.col("_r") <= k).drop("_bucket", "_r"))
    final = Window.partitionBy(group).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final))
    return ranked.where(F.col("rank") <= k).select(group, "rank", *[
        c for c in df.columns if c != group])


TOP_FAILING_ACCOUNTS_DAILY_SQL = """
WITH per AS (
  SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, user_id, count(*) AS failures
  FROM login_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND state = 'fail' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY failures DESC, user_id) AS rank
      FROM per)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, failures FROM r WHERE rank <= 10
"""


def suspicious_ip_windows(spark: SparkSession, base: str, window_ms: int = 600_000,
                          threshold: int = 20) -> DataFrame:
    """Client addresses with `threshold` or more failures in a 10-minute window."""
    fails = (read_table(spark, base, "login_events")
             .where(F.col("source_ip").isNotNull() & F.col("ts").isNotNull()
                    & (F.col("state") == "fail")))
    start = floor_to("ts", window_ms)
    agg = (fails.groupBy("source_ip", start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("failures"),
                F.count_distinct("user_id").alias("accounts")))
    return agg.where(F.col("failures") >= threshold).select(
        "source_ip", "window_start", (F.col("window_start") + window_ms).alias("window_end"),
        "failures", "accounts")


SUSPICIOUS_IP_WINDOWS_SQL = """
SELECT source_ip, (ts // 600000) * 600000 AS window_start,
       (ts // 600000) * 600000 + 600000 AS window_end,
       count(*) AS failures, count(DISTINCT user_id) AS accounts
FROM login_events
WHERE source_ip IS NOT NULL AND ts IS NOT NULL AND state = 'fail'
GROUP BY 1, 2, 3 HAVING count(*) >= 20
"""

PAYLOAD_COLUMNS = ["user_id", "state", "ts", "source_ip"]


def dedupe_logins(logins: DataFrame) -> DataFrame:
    """Keep the first arrival (smallest event_seq) of each distinct payload.

    Grouping treats nulls as equal, which is what copies of a payload with a
    null field need; `min` and `min_by` are partial hash aggregates, so a
    payload repeated a million times is combined before the shuffle.
    """
    agg = logins.groupBy(*PAYLOAD_COLUMNS).agg(
        F.min("event_seq").alias("event_seq"),
        F.min_by("ingest_time", "event_seq").alias("ingest_time"))
    return agg.select("event_seq", "user_id", "state", "ts", "ingest_time", "source_ip")


def dedupe_redelivered_events(spark: SparkSession, base: str,
                              target: str | None = None) -> DataFrame:
    """Write the sign-ins without redelivered copies as a Parquet table and
    return the table as written.  `target` defaults to a new folder below
    the session's checkpoint folder."""
    clean = dedupe_logins(read_table(spark, base, "login_events"))
    target = target or scratch_path(spark, "login_events_clean")
    clean.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


DEDUPE_REDELIVERED_EVENTS_SQL = """
SELECT min(event_seq) AS event_seq, user_id, state, ts,
       arg_min(ingest_time, event_seq) AS ingest_time, source_ip
FROM login_events GROUP BY user_id, state, ts, source_ip
"""


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """How late sign-ins arrive, per UTC hour of arrival."""
    logins = read_table(spark, base, "login_events")
    lag = F.expr("(unix_micros(ingest_time) - ts * 1000) div 1000")
    hour = floor_to(F.unix_millis("ingest_time"), MS_PER_HOUR)
    agg = (logins.select(hour.alias("_hour"), lag.alias("lag_ms"), "ts")
           .groupBy("_hour")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count("ts").alias("timed_rows"),
                F.count(F.when(F.col("lag_ms") > 60_000, 1)).alias("late_rows"),
                F.count(F.when(F.col("lag_ms") > 3_600_000, 1)).alias("very_late_rows"),
                F.max("lag_ms").alias("max_lag_ms")))
    return agg.select(millis_to_timestamp("_hour").alias("hour_start"), "rows", "timed_rows",
                      "late_rows", "very_late_rows", "max_lag_ms")


LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (
  SELECT date_trunc('hour', ingest_time) AS hour_start, ts,
         CAST(trunc((epoch_us(ingest_time) - ts * 1000) / 1000.0) AS BIGINT) AS lag_ms
  FROM login_events)
SELECT hour_start, count(*) AS rows, count(ts) AS timed_rows,
       count(*) FILTER (WHERE lag_ms > 60000) AS late_rows,
       count(*) FILTER (WHERE lag_ms > 3600000) AS very_late_rows,
       max(lag_ms) AS max_lag_ms
FROM l GROUP BY 1
"""


def login_failure_bursts(spark: SparkSession, base: str, gap_ms: int = 10_000,
                         min_failures: int = 10) -> DataFrame:
    """Bursts of an account's failures separated by more than `gap_ms`,
    reported when they hold at least `min_failures` failures."""
    fails = _keyed_logins(spark, base).where(F.col("state") == "fail").select(
        "event_seq", "user_id", "ts", "source_ip")
    numbered = sessions(fails, LOGIN_ORDER, "ts", gap_ms, name="_burst")
    agg = (numbered.groupBy("user_id", "_burst")
           .agg(F.min("ts").alias("burst_start"), F.max("ts").alias("_last"),
                F.count(F.lit(1)).alias("failures"),
                F.max(F.when(F.col("_burst_start"), F.col("event_seq"))).alias("first_seq"),
                F.count_distinct("source_ip").alias("ips")))
    return agg.where(F.col("failures") >= min_failures).select(
        "user_id", "burst_start", (F.col("_last") + gap_ms).alias("burst_end"), "failures",
        "first_seq", "ips")


LOGIN_FAILURE_BURSTS_SQL = """
WITH f AS (
  SELECT event_seq, user_id, ts, source_ip,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS prev_ts
  FROM login_events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND state = 'fail'),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 10000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, event_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM f)
SELECT user_id, min(ts) AS burst_start, max(ts) + 10000 AS burst_end, count(*) AS failures,
       arg_min(event_seq, (ts, event_seq)) AS first_seq, count(DISTINCT source_ip) AS ips
FROM s GROUP BY user_id, burst HAVING count(*) >= 10
"""


def time_columns(spark: SparkSession, base: str, window_ms: int = 4_000) -> DataFrame:
    """Event times as timestamps and UTC text, their 4 s window bounds and
    the arrival lag."""
    logins = read_table(spark, base, "login_events")
    start = floor_to("ts", window_ms)
    return logins.select(
        "event_seq",
        millis_to_timestamp("ts").alias("event_time"),
        format_utc_millis("ts").alias("ts_text"),
        start.alias("window_start"),
        (start + window_ms).alias("window_end"),
        F.expr("(unix_micros(ingest_time) - ts * 1000) div 1000").alias("ingest_lag_ms"))


TIME_COLUMNS_SQL = """
SELECT event_seq, make_timestamp(ts * 1000) AS event_time,
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S.%g') AS ts_text,
       (ts // 4000) * 4000 AS window_start, (ts // 4000) * 4000 + 4000 AS window_end,
       CAST(trunc((epoch_us(ingest_time) - ts * 1000) / 1000.0) AS BIGINT) AS ingest_lag_ms
FROM login_events
"""


def rowtime_table(logins: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Declare `rowtime` (from epoch-millisecond `ts`) as the table's event
    time with a bounded-disorder watermark; rows without a time are left out
    because they cannot be placed in event time."""
    timed = logins.where(F.col("ts").isNotNull()).withColumn(
        "rowtime", millis_to_timestamp("ts"))
    return timed.withWatermark("rowtime", delay)


def table_rowtime(spark: SparkSession, base: str) -> DataFrame:
    """Sign-ins as a table with a declared event-time column and a 60 s watermark."""
    table = rowtime_table(read_table(spark, base, "login_events"))
    return table.select("event_seq", "user_id", "state", "rowtime")


TABLE_ROWTIME_SQL = """
SELECT event_seq, user_id, state, make_timestamp(ts * 1000) AS rowtime
FROM login_events WHERE ts IS NOT NULL
"""


def guessed_passwords(logins: DataFrame, min_failures: int = 3) -> DataFrame:
    """Successful sign-ins right after a run of at least `min_failures`
    consecutive failures of the same account; any other event, null state
    included, ends a run.

    A running count of non-failures numbers the runs: the failures right
    before a success S carry S's number minus one.  Each non-failure joins
    the run it ends (its number minus one), so a group holds one run of
    failures and at most one row that ends it, and a single partial
    aggregate per (account, run) gives the run length, its first time and
    the ending success, without a join.
    """
    fail = F.coalesce(F.col("state") == "fail", F.lit(False))
    runs = prefix_sums(logins.select("event_seq", "user_id", "state", "ts", "source_ip"), LOGIN_ORDER,
                       {"_run": (~fail).cast("long")})
    ended = runs.withColumn("_group", F.when(fail, F.col("_run")).otherwise(F.col("_run") - 1))
    success = F.when(F.col("state") == "success", F.struct("event_seq", "ts", "source_ip"))
    groups = ended.groupBy("user_id", "_group").agg(
        F.count(F.when(fail, 1)).alias("failures"), F.min(F.when(fail, F.col("ts"))).alias("first_fail_ts"),
        F.max(success).alias("success"))
    return groups.where(F.col("success").isNotNull() & (F.col("failures") >= min_failures)).select(
        "success.event_seq", "user_id", "success.ts", "success.source_ip", "failures", "first_fail_ts")


def failures_before_success(spark: SparkSession, base: str, min_failures: int = 3) -> DataFrame:
    """Successful sign-ins right after three or more consecutive failures: a guessed password."""
    return guessed_passwords(_keyed_logins(spark, base), min_failures).drop("source_ip")


FAILURES_BEFORE_SUCCESS_SQL = """
WITH r AS (
  SELECT event_seq, user_id, state, ts,
         sum(CASE WHEN state = 'fail' THEN 0 ELSE 1 END) OVER (
           PARTITION BY user_id ORDER BY ts, event_seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, run, count(*) AS failures, min(ts) AS first_fail_ts
      FROM r WHERE state = 'fail' GROUP BY 1, 2)
SELECT s.event_seq, s.user_id, s.ts, f.failures, f.first_fail_ts
FROM r s JOIN f ON s.user_id = f.user_id AND s.run - 1 = f.run
WHERE s.state = 'success' AND f.failures >= 3
"""


def account_takeover_alert(spark: SparkSession, base: str, within_ms: int = MS_PER_DAY) -> DataFrame:
    """Guessed passwords after which the account pays within a day: a likely takeover.

    One payment can follow several such sign-ins.
    """
    payments = read_table(spark, base, "user_actions").where(
        (F.col("action") == "pay") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    found = join_next(guessed_passwords(_keyed_logins(spark, base)), payments, ["user_id"], "ts", "event_seq",
                      ["event_seq", "ts"], prefix="pay_")
    return found.where(F.col("pay_ts") - F.col("ts") < within_ms).select(
        F.col("event_seq").alias("success_seq"), "user_id", F.col("ts").alias("success_ts"), "source_ip",
        "failures", F.col("first_fail_ts").alias("first_failure_ts"),
        F.col("pay_event_seq").alias("pay_seq"), "pay_ts")


ACCOUNT_TAKEOVER_ALERT_SQL = """
WITH l AS (SELECT *, row_number() OVER w AS pos,
             coalesce(max(CASE WHEN state IS DISTINCT FROM 'fail' THEN n END) OVER (w ROWS BETWEEN
               UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS other
           FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS n FROM login_events
                 WHERE user_id IS NOT NULL AND ts IS NOT NULL)
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_seq)),
s AS (SELECT s.event_seq, s.user_id, s.ts, s.source_ip, s.pos - s.other - 1 AS failures, f.ts AS first_failure_ts
      FROM l s JOIN l f ON f.user_id = s.user_id AND f.pos = s.other + 1
      WHERE s.state = 'success' AND s.pos - s.other - 1 >= 3),
p AS (SELECT user_id, ts, min(event_seq) AS event_seq FROM user_actions
      WHERE action = 'pay' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT s.event_seq AS success_seq, s.user_id, s.ts AS success_ts, s.source_ip, s.failures, s.first_failure_ts,
       p.event_seq AS pay_seq, p.ts AS pay_ts
FROM s ASOF JOIN p ON p.user_id = s.user_id AND p.ts >= s.ts WHERE p.ts - s.ts < 86400000
"""


# --------------------------------------------------------- linked accounts


def account_groups(signins: DataFrame) -> DataFrame:
    """Accounts that share client addresses, directly or through other accounts."""
    used = signins.select(F.col("user_id").alias("node"), F.col("source_ip").alias("link")).distinct()
    groups = linked_groups(used)
    sizes = groups.join(used, "node").groupBy("group").agg(
        F.count_distinct("node").alias("accounts"), F.count_distinct("link").alias("addresses"))
    return groups.join(sizes, "group").select(
        F.col("node").alias("user_id"), F.col("group").alias("group_id"), "accounts", "addresses")


def linked_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of accounts linked by the addresses of their successful sign-ins,
    so that a ring of accounts can be reviewed together."""
    return account_groups(read_table(spark, base, "login_events").where(
        (F.col("state") == "success") & F.col("user_id").isNotNull()))


# ----------------------------------------------------------- daily activity

ACTIVITY = "user_id long, ts long, is_signin boolean, what string, source_ip string"


def daily_activity(events: DataFrame) -> DataFrame:
    """One row per account and day from distinct sign-ins and actions."""
    def count(is_signin: bool, what: str | None = None) -> Column:
        return F.count_if((F.col("is_signin") == is_signin) & (F.lit(True) if what is None else F.col("what") == what))

    return events.groupBy("user_id", "day").agg(
        count(True).alias("attempts"), count(True, "fail").alias("failures"),
        count(True, "success").alias("successes"), F.count_distinct("source_ip").alias("addresses"),
        count(False).alias("actions"), count(False, "pay").alias("pays"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def account_daily_activity(spark: SparkSession, base: str, state: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """A table of each account's sign-ins and actions per day.

    Both tables are read as streams.  The folder `state` keeps the distinct
    events and the result, each by batch and day.  A batch writes its events,
    then rebuilds the days that they touch from all events of these days; a day
    is read from the last batch that rebuilt it.  A call with the same folder
    goes on from the last one; without it a new folder is made.
    """
    state = state or scratch_path(spark, "daily_activity")
    signins, actions = (table_stream(spark, base, name, max_files) for name in ("login_events", "user_actions"))
    both = signins.select("user_id", "ts", F.lit(True).alias("is_signin"), F.col("state").alias("what"),
                          "source_ip").unionByName(
        actions.select("user_id", "ts", F.lit(False).alias("is_signin"), F.col("action").alias("what")),
        allowMissingColumns=True)
    results = ("user_id long, attempts long, failures long, successes long, addresses long, actions long, "
               "pays long, first_ts long, last_ts long")

    def kept(session: SparkSession, name: str, columns: str) -> DataFrame:
        return session.read.schema(f"{columns}, batch long, day date").parquet(f"{state}/{name}")

    def keep(df: DataFrame, name: str, batch_id: int) -> None:
        # Rows of a day come together in files, and a large day is split.
        (df.hint("rebalance", "day").write.mode("overwrite").partitionBy("day")
         .parquet(f"{state}/{name}/batch={batch_id}"))

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        timed = batch.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        keep(timed.distinct().withColumn("day", utc_day("ts")), "events", batch_id)
        events = kept(session, "events", ACTIVITY).where(F.col("batch") <= batch_id)
        touched = [row.day for row in events.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        keep(daily_activity(events.where(F.col("day").isin(touched)).drop("batch").distinct()), "days", batch_id)

    process_added(both, f"{state}/checkpoint", step)
    days = kept(spark, "days", results)
    latest = days.groupBy("day").agg(F.max("batch").alias("batch"))
    return days.join(latest, ["day", "batch"]).select(
        "user_id", "day", *[c for c in days.columns if c not in ("user_id", "day", "batch")])


ACCOUNT_DAILY_ACTIVITY_SQL = """
SELECT user_id, CAST(epoch_ms(ts) AS DATE) AS day,
       count(*) FILTER (s) AS attempts, count(*) FILTER (s AND what = 'fail') AS failures,
       count(*) FILTER (s AND what = 'success') AS successes, count(DISTINCT source_ip) AS addresses,
       count(*) FILTER (NOT s) AS actions, count(*) FILTER (NOT s AND what = 'pay') AS pays,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT user_id, ts, true AS s, state AS what, source_ip FROM login_events
      UNION SELECT user_id, ts, false, action, NULL FROM user_actions)
WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""
