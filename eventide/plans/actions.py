"""Click-stream jobs over `user_actions`: broadcast rules, count windows,
visit sessions, cart abandonment, active users, transitions and open visits.

Per-user order is (ts, event_seq); rows without a user or a time are left
out of every keyed job.  Actions compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_MINUTE, floor_to, utc_day
from eventide.operators.ordered import (
    Ordering, number_rows, sessions, with_next_chain, with_previous,
)
from eventide.operators.asof import join_latest
from eventide.operators.changelog import count_changes
from eventide.operators.count_windows import count_windows
from eventide.operators.patterns import followed_by
from eventide.operators.rules import rules_in_force
from eventide.session import scratch_path
from eventide.sources.tables import read_table
from eventide.streaming.jobs import table_stream
from eventide.streaming.merged_table import MergedTable, process_added

USER_ORDER = Ordering(["user_id"], ["ts", "event_seq"])
VISIT_GAP_MS = 1_800_000
CART_WITHIN_MS = 1_800_000


def _keyed_actions(spark: SparkSession, base: str) -> DataFrame:
    return (read_table(spark, base, "user_actions")
            .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))


# ---------------------------------------------------------------- rules


def match_action_rules(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Events whose (previous action, action) equals the rule in force at the
    event's time.  Events before the first rule cannot match but still serve
    as the previous event; a match does not reset anything, so matches may
    overlap."""
    with_prev = with_previous(actions.select("event_seq", "user_id", "ts", "action"),
                              USER_ORDER, ["event_seq", "action"], prefix="previous_")
    ruled = rules_in_force(with_prev, rules, "ts")
    hit = ((F.col("action") == F.col("second_action"))
           & (F.col("previous_action") == F.col("first_action")))
    return ruled.where(hit).select("event_seq", "user_id", "ts", "previous_event_seq",
                                   "rule_id", "first_action", "second_action")


def broadcast_rule_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive action pairs that match the action rule in force."""
    return match_action_rules(_keyed_actions(spark, base),
                              read_table(spark, base, "action_rules"))


BROADCAST_RULE_ALERT_SQL = """
WITH e AS (
  SELECT event_seq, user_id, ts, action,
         lag(action) OVER w AS previous_action, lag(event_seq) OVER w AS previous_event_seq
  FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_seq))
SELECT e.event_seq, e.user_id, e.ts, e.previous_event_seq, r.rule_id, r.first_action,
       r.second_action
FROM e ASOF JOIN action_rules r ON e.ts >= r.valid_from
WHERE e.action = r.second_action AND e.previous_action = r.first_action
"""


# ---------------------------------------------------------- count window


def _render(action: str, ts: str):
    return F.concat(F.coalesce(F.col(action), F.lit("null")), F.lit(".."),
                    F.col(ts).cast("string"))


def last_actions(actions: DataFrame, size: int = 3, slide: int = 2) -> DataFrame:
    """At every `slide`-th event of a user, that user's last `size` events (fewer
    at the start), rendered as action..ts and joined with nothing in between."""
    placed = number_rows(actions.select("event_seq", "user_id", "ts", "action"), USER_ORDER)
    event = F.struct("pos", "event_seq", _render("action", "ts").alias("text"))
    windows = count_windows(placed, ["user_id"], "pos", size, slide,
                            {"events": F.array_sort(F.collect_list(event))})
    events = F.flatten("runs.events")
    return windows.select("user_id", "window_no", F.element_at(events, -1)["event_seq"].alias("event_seq"),
                          F.array_join(events["text"], "").alias("actions"))


def count_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Sliding count window of size 3 and slide 2 over each user's actions."""
    return last_actions(_keyed_actions(spark, base))


COUNT_WINDOW_SQL = """
WITH n AS (
  SELECT user_id, event_seq, ts, action,
         row_number() OVER w AS pos,
         lag(action, 1) OVER w AS a1, lag(ts, 1) OVER w AS t1,
         lag(action, 2) OVER w AS a2, lag(ts, 2) OVER w AS t2
  FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_seq))
SELECT user_id, pos // 2 AS window_no, event_seq,
       CASE WHEN pos = 2 THEN '' ELSE coalesce(a2, 'null') || '..' || t2 END
       || coalesce(a1, 'null') || '..' || t1 || coalesce(action, 'null') || '..' || ts
         AS actions
FROM n WHERE pos % 2 = 0
"""


# -------------------------------------------------------------- sessions


def visit_sessions(actions: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Event-time sessions per user closed by `gap_ms` of inactivity."""
    a = actions.select("event_seq", "user_id", "ts", "action")
    numbered = sessions(a, USER_ORDER, "ts", gap_ms, name="_session")
    agg = (numbered.groupBy("user_id", "_session")
           .agg(F.min("ts").alias("session_start"), F.max("ts").alias("_last"),
                F.count(F.lit(1)).alias("events"),
                F.count(F.when(F.col("action") == "pay", 1)).alias("pays"),
                F.max(F.when(F.col("_session_start"), F.col("event_seq"))).alias("first_seq")))
    return agg.select("user_id", "session_start",
                      (F.col("_last") + gap_ms).alias("session_end"), "events", "pays",
                      "first_seq")


def user_visit_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's visits as 30-minute inactivity sessions."""
    return visit_sessions(_keyed_actions(spark, base))


USER_VISIT_SESSIONS_SQL = """
WITH f AS (
  SELECT event_seq, user_id, ts, action,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS prev_ts
  FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, event_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) + 1800000 AS session_end,
       count(*) AS events, count(*) FILTER (WHERE action = 'pay') AS pays,
       arg_min(event_seq, (ts, event_seq)) AS first_seq
FROM s GROUP BY user_id, session
"""


def cart_abandonment_alert(spark: SparkSession, base: str) -> DataFrame:
    """Add-to-cart events not followed by a payment within 30 minutes."""
    a = _keyed_actions(spark, base).select("event_seq", "user_id", "ts", "action")
    m = followed_by(a, USER_ORDER, F.col("action") == "car", F.col("action") == "pay",
                    CART_WITHIN_MS, "ts", ["ts"], prefix="pay_")
    return m.where(F.col("status") == "timeout").select("event_seq", "user_id", "ts",
                                                        "timeout_ts")


CART_ABANDONMENT_ALERT_SQL = """
WITH e AS (
  SELECT event_seq, user_id, ts, action,
         first_value(CASE WHEN action = 'pay' THEN ts END IGNORE NULLS) OVER (
           PARTITION BY user_id ORDER BY ts, event_seq
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pay_ts
  FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT event_seq, user_id, ts, ts + 1800000 AS timeout_ts FROM e
WHERE action = 'car' AND (pay_ts IS NULL OR pay_ts - ts >= 1800000)
"""


# ---------------------------------------------------------- active users


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active users and events per UTC day."""
    a = _keyed_actions(spark, base)
    return (a.groupBy(utc_day("ts").alias("day"))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("events")))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(*) AS events
FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""


def daily_active_users_approx(spark: SparkSession, base: str,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per day (relative standard
    error `rsd`); the sketch is a fixed-size partial aggregate, so no
    distinct set of ids is ever shuffled."""
    a = _keyed_actions(spark, base)
    return (a.groupBy(utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("active_users_est")))


# ---------------------------------------------------------- transitions


def action_transitions(actions: DataFrame) -> DataFrame:
    """How often each action directly follows another for the same user."""
    a = actions.select("event_seq", "user_id", "ts", "action")
    p = with_previous(a, USER_ORDER, ["event_seq", "action"], prefix="prev_")
    pairs = p.where(F.col("prev_event_seq").isNotNull())
    return (pairs.groupBy(F.col("prev_action").alias("first_action"),
                          F.col("action").alias("second_action"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("user_id").alias("users")))


def action_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Transition counts between consecutive actions, to choose rules."""
    return action_transitions(_keyed_actions(spark, base))


ACTION_TRANSITION_COUNTS_SQL = """
WITH p AS (
  SELECT user_id, action, lag(action) OVER w AS prev_action, lag(event_seq) OVER w AS prev_seq
  FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_seq))
SELECT prev_action AS first_action, action AS second_action, count(*) AS transitions,
       count(DISTINCT user_id) AS users
FROM p WHERE prev_seq IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------- open visits


VISIT_EVENTS = "user_id long, ts long, event_seq long, action string"


def since_last_marker(events: DataFrame) -> DataFrame:
    """Each user's events from the last login or logout on; all where there is none.

    That is all that later events can still change, in whatever order they
    arrive, so it serves as the state of a stream.
    """
    place = F.struct("ts", "event_seq")
    markers = events.groupBy("user_id").agg(
        F.max(F.when(F.col("action").isin("login", "logout"), place)).alias("marker"))
    return (events.join(markers, "user_id").where(F.col("marker").isNull() | (place >= F.col("marker")))
            .select("user_id", "ts", "event_seq", "action"))


def open_visits(events: DataFrame) -> DataFrame:
    """Users whose last login is not followed by a logout, with the number of
    their events after it, from rows of `since_last_marker`."""
    first = F.min(F.struct("ts", "event_seq", "action")).alias("first")
    return (events.groupBy("user_id").agg(first, (F.count(F.lit(1)) - 1).alias("events_since"))
            .where(F.col("first.action") == "login")
            .select("user_id", F.col("first.event_seq").alias("login_event_seq"),
                    F.col("first.ts").alias("login_ts"), "events_since"))


def open_visit_state(spark: SparkSession, base: str, state: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Visits still open (login without a later logout) after all events.

    The actions are read as a stream.  A call with the same folder `state` goes
    on from the visits of the last one and reads only the files added since;
    events may arrive late.  Without it a new folder is made.
    """
    state = state or scratch_path(spark, "open_visits")
    visits = MergedTable(f"{state}/events", VISIT_EVENTS, since_last_marker)

    def step(actions: DataFrame, batch_id: int) -> None:
        keyed = actions.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        visits.add(keyed.select("user_id", "ts", "event_seq", "action"), batch_id)

    process_added(table_stream(spark, base, "user_actions", max_files), f"{state}/checkpoint", step)
    return open_visits(visits.current(spark))


OPEN_VISIT_STATE_SQL = """
WITH n AS (
  SELECT user_id, event_seq, ts, action,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS pos,
         count(*) OVER (PARTITION BY user_id) AS total
  FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL),
m AS (
  SELECT user_id, arg_max(action, pos) AS last_action, arg_max(event_seq, pos) AS seq,
         arg_max(ts, pos) AS login_ts, max(pos) AS pos, any_value(total) AS total
  FROM n WHERE action IN ('login', 'logout') GROUP BY user_id)
SELECT user_id, seq AS login_event_seq, login_ts, total - pos AS events_since
FROM m WHERE last_action = 'login'
"""


# ------------------------------------------------------------- changelog


def grouped_count_changelog(actions: DataFrame) -> DataFrame:
    """A running count per action as a change stream, events taken in
    arrival order (ingest_time, event_seq); a null action is its own group."""
    return count_changes(actions, "action", ["ingest_time", "event_seq"], kind="timestamp")


def grouped_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Count per action maintained as events arrive, as withdrawn/added rows."""
    return grouped_count_changelog(read_table(spark, base, "user_actions"))


GROUPED_CHANGELOG_SQL = """
WITH c AS (
  SELECT event_seq, action,
         row_number() OVER (PARTITION BY action ORDER BY ingest_time, event_seq) AS c
  FROM user_actions)
SELECT event_seq, false AS is_add, action, c - 1 AS count FROM c WHERE c > 1
UNION ALL
SELECT event_seq, true AS is_add, action, c AS count FROM c
"""


# ------------------------------------------------------------ list push


def list_positions(actions: DataFrame) -> DataFrame:
    """The per-user lists that pushing each action to the head yields:
    position 0 is the newest action.  Positions are a running count in
    reverse order (newest first), so no per-user total has to be joined."""
    a = actions.where(F.col("action").isNotNull()).select(
        "user_id", "action", (-F.col("ts")).alias("_rts"), (-F.col("event_seq")).alias("_rseq"))
    newest_first = Ordering(["user_id"], ["_rts", "_rseq"])
    numbered = number_rows(a, newest_first, name="_pos")
    return numbered.select(F.col("user_id").cast("string").alias("list_key"),
                           (F.col("_pos") - 1).alias("position"), "action")


def redis_list_push_job(spark: SparkSession, base: str, client_factory=None) -> DataFrame:
    """Push every user's actions onto the head of a per-user list.

    With `client_factory` (a picklable callable returning a client with
    `lpush(key, *values)`), the pushes go to that store from the executors;
    the returned DataFrame is the lists' resulting content.
    """
    actions = _keyed_actions(spark, base)
    if client_factory is not None:
        from eventide.sources.sinks import push_to_lists
        push_to_lists(actions.where(F.col("action").isNotNull()),
                      key=F.col("user_id").cast("string"), value="action",
                      order=["ts", "event_seq"], client_factory=client_factory)
    return list_positions(actions)


REDIS_LIST_PUSH_SQL = """
SELECT CAST(user_id AS VARCHAR) AS list_key,
       row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_seq DESC) - 1
         AS position, action
FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL AND action IS NOT NULL
"""


# ------------------------------------------------------------- connect


def connect_two_streams_job(spark: SparkSession, base: str) -> DataFrame:
    """Sign-ins and actions mapped to one record type and merged."""
    logins = read_table(spark, base, "login_events").select(
        F.lit("login").alias("source"), "event_seq", "user_id", "ts",
        F.col("state").alias("value"))
    actions = read_table(spark, base, "user_actions").select(
        F.lit("action").alias("source"), "event_seq", "user_id", "ts",
        F.col("action").alias("value"))
    return logins.unionByName(actions)


CONNECT_TWO_STREAMS_SQL = """
SELECT 'login' AS source, event_seq, user_id, ts, state AS value FROM login_events
UNION ALL
SELECT 'action' AS source, event_seq, user_id, ts, action AS value FROM user_actions
"""


# --------------------------------------------------------- literal rules

# The two rules the rule-matching job defines in code, in their given order.
LITERAL_RULES = [("login", "logout"), ("car", "logout")]


def source_values(spark: SparkSession, base: str) -> DataFrame:
    """The literal rules as a typed table, with each user's number of matches:
    a second action right after the first."""
    rules = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(LITERAL_RULES)],
                                  "seq long, first_action string, second_action string")
    actions = with_previous(_keyed_actions(spark, base).select("event_seq", "user_id", "ts", "action"),
                            USER_ORDER, ["action"])
    matched = (F.col("prev_action") == F.col("first_action")) & (F.col("action") == F.col("second_action"))
    return (actions.join(F.broadcast(rules), matched)
            .groupBy("seq", "first_action", "second_action", "user_id")
            .agg(F.count(F.lit(1)).alias("matches")))


SOURCE_VALUES_SQL = """
WITH rules AS (
  SELECT * FROM (VALUES (0::BIGINT, 'login', 'logout'), (1::BIGINT, 'car', 'logout'))
    AS t(seq, first_action, second_action)),
a AS (
  SELECT user_id, action, lag(action) OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS before
  FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT seq, first_action, second_action, user_id, count(*) AS matches
FROM a JOIN rules ON before = first_action AND action = second_action
GROUP BY 1, 2, 3, 4
"""


def cart_conversion_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of the add-to-cart: carts, carts paid within 30 minutes
    (first later payment of the user), the conversion rate and the mean
    time to pay of converted carts."""
    a = _keyed_actions(spark, base).select("event_seq", "user_id", "ts", "action")
    m = followed_by(a, USER_ORDER, F.col("action") == "car", F.col("action") == "pay",
                    CART_WITHIN_MS, "ts", ["ts"], prefix="pay_")
    paid = F.col("status") == "matched"
    agg = (m.groupBy(utc_day("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("carts"), F.count(F.when(paid, 1)).alias("converted"),
                F.avg(F.when(paid, F.col("pay_ts") - F.col("ts"))).alias("mean_time_to_pay_ms")))
    return agg.select("day", "carts", "converted",
                      (F.col("converted") / F.col("carts")).alias("conversion_rate"),
                      "mean_time_to_pay_ms")


CART_CONVERSION_DAILY_SQL = """
WITH e AS (
  SELECT event_seq, user_id, ts, action,
         first_value(CASE WHEN action = 'pay' THEN ts END IGNORE NULLS) OVER (
           PARTITION BY user_id ORDER BY ts, event_seq
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pay_ts
  FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT ts, pay_ts, pay_ts IS NOT NULL AND pay_ts - ts < 1800000 AS paid
      FROM e WHERE action = 'car')
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS carts,
       count(*) FILTER (WHERE paid) AS converted,
       count(*) FILTER (WHERE paid) / count(*) AS conversion_rate,
       avg(pay_ts - ts) FILTER (WHERE paid) AS mean_time_to_pay_ms
FROM c GROUP BY 1
"""


# ------------------------------------------------------------ attribution


def payment_signin_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each payment action with the account's latest successful sign-in, to
    trace payments to client addresses."""
    payments = _keyed_actions(spark, base).where(F.col("action") == "pay").select("event_seq", "user_id", "ts")
    signins = read_table(spark, base, "login_events").where(
        (F.col("state") == "success") & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    found = join_latest(payments, signins, ["user_id"], "ts", "event_seq",
                        ["event_seq", "ts", "source_ip"], prefix="signin_")
    return found.select("event_seq", "user_id", "ts", F.col("signin_event_seq").alias("signin_seq"), "signin_ts",
                        F.col("signin_source_ip").alias("source_ip"),
                        (F.col("ts") - F.col("signin_ts")).alias("age_ms"))


PAYMENT_SIGNIN_ATTRIBUTION_SQL = """
WITH s AS (SELECT user_id, ts, max(event_seq) AS event_seq, arg_max(struct_pack(ip := source_ip), event_seq).ip AS ip
           FROM login_events WHERE state = 'success' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT p.event_seq, p.user_id, p.ts, s.event_seq AS signin_seq, s.ts AS signin_ts, s.ip AS source_ip,
       p.ts - s.ts AS age_ms
FROM (SELECT * FROM user_actions WHERE action = 'pay' AND user_id IS NOT NULL AND ts IS NOT NULL) p
ASOF LEFT JOIN s ON p.user_id = s.user_id AND p.ts >= s.ts
"""


# ----------------------------------------------------------------- funnel


def visit_funnel(actions: DataFrame, within_ms: int = 1_800_000) -> DataFrame:
    """Per UTC day of the login: logins that lead on to a view, an add-to-cart
    and a payment, in that order, each less than `within_ms` after the login."""
    steps = [F.col("action") == action for action in ("view", "car", "pay")]
    chains = with_next_chain(actions.select("event_seq", "user_id", "ts", "action"), USER_ORDER, steps, ["ts"])
    waits = chains.where(F.col("action") == "login").select(
        utc_day("ts").alias("day"), *[(F.col(f"step{i}.ts") - F.col("ts")).alias(f"wait{i}") for i in (1, 2, 3)])
    paid = F.when(F.col("wait3") < within_ms, F.col("wait3"))
    return waits.groupBy("day").agg(
        F.count(F.lit(1)).alias("logins"), F.count_if(F.col("wait1") < within_ms).alias("viewed"),
        F.count_if(F.col("wait2") < within_ms).alias("carted"), F.count(paid).alias("paid"),
        F.avg(paid).alias("mean_ms_to_pay"))


def visit_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """How far the logins of each day lead within 30 minutes: view, cart, payment."""
    return visit_funnel(_keyed_actions(spark, base))


VISIT_FUNNEL_DAILY_SQL = """
WITH e AS (SELECT user_id, ts, action, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_seq) AS pos
           FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT l.user_id, l.pos AS login, l.ts, min(v.pos) AS pos FROM e l LEFT JOIN e v
      ON v.user_id = l.user_id AND v.pos > l.pos AND v.action = 'view' WHERE l.action = 'login' GROUP BY 1, 2, 3),
c AS (SELECT v.user_id, login, v.ts, v.pos AS view, min(c.pos) AS pos FROM v LEFT JOIN e c
      ON c.user_id = v.user_id AND c.pos > v.pos AND c.action = 'car' GROUP BY 1, 2, 3, 4),
p AS (SELECT c.user_id, login, c.ts, view, c.pos AS cart, min(p.pos) AS pos FROM c LEFT JOIN e p
      ON p.user_id = c.user_id AND p.pos > c.pos AND p.action = 'pay' GROUP BY 1, 2, 3, 4, 5),
w AS (SELECT p.ts, v.ts - p.ts AS w1, c.ts - p.ts AS w2, e.ts - p.ts AS w3 FROM p
      LEFT JOIN e v ON v.user_id = p.user_id AND v.pos = view
      LEFT JOIN e c ON c.user_id = p.user_id AND c.pos = cart
      LEFT JOIN e ON e.user_id = p.user_id AND e.pos = p.pos)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS logins, count(*) FILTER (w1 < 1800000) AS viewed,
       count(*) FILTER (w2 < 1800000) AS carted, count(*) FILTER (w3 < 1800000) AS paid,
       avg(w3) FILTER (w3 < 1800000) AS mean_ms_to_pay
FROM w GROUP BY 1
"""


# -------------------------------------------------------------- retention


def user_retention(actions: DataFrame) -> DataFrame:
    """How many users of each first day are active again on each later day.

    A user's set of active days says all there is to know, and its size is
    bounded by the time span.  Users are shuffled once, as partial sets.
    """
    users = actions.groupBy("user_id").agg(F.collect_set(utc_day("ts")).alias("days"))
    first = F.array_min("days")
    active = users.select(first.alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("day_no")).agg(
        F.count(F.lit(1)).alias("users"))
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_users", cohort).withColumn("share", F.col("users") / F.col("cohort_users"))


def user_retention_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day of users' first activity, how many are active on each later day."""
    return user_retention(_keyed_actions(spark, base))


USER_RETENTION_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(epoch_ms(ts) AS DATE) AS day FROM user_actions
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY 1),
c AS (SELECT first_day, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, count(*) AS users, any_value(cohort_users) AS cohort_users,
       count(*) / any_value(cohort_users) AS share
FROM d JOIN f USING (user_id) JOIN c USING (first_day) GROUP BY 1, 2
"""


# -------------------------------------------------------------- open visits


def visits_per_minute(visits: DataFrame) -> DataFrame:
    """Open, started and greatest number of simultaneous visits of every minute with one.

    `visits` has the first and last time of each, both included.  A visit adds
    one at its start and takes one away after its end.  These changes are summed
    up per moment, then per minute; only one row per minute enters the running
    sum over all time.
    """
    def change(at: Column, started: int) -> Column:
        return F.struct(at.alias("at"), F.lit(2 * started - 1).alias("by"), F.lit(started).alias("started"))

    changes = visits.select(F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, 0))))
    moments = changes.groupBy("at").agg(F.sum("by").alias("by"), F.sum("started").alias("started"))
    minute = floor_to("at", MS_PER_MINUTE)
    running = F.sum("by").over(Window.partitionBy("minute_start").orderBy("at"))
    at_start = F.col("at") == F.col("minute_start")
    minutes = (moments.withColumn("minute_start", minute).withColumn("running", running).groupBy("minute_start").agg(
        F.sum("by").alias("by"), F.sum("started").alias("started"), F.max("running").alias("rise"),
        F.coalesce(F.max(F.when(at_start, F.col("by") - F.col("started"))), F.lit(0)).alias("ended_before"),
        F.max(at_start).alias("changes_at_start")))
    order = Window.orderBy("minute_start")
    before = F.sum("by").over(order) - F.col("by")
    placed = minutes.withColumn("before", before).withColumn("next", F.lead("minute_start").over(order))
    # While nothing changes, the same visits stay open.
    quiet = F.transform(F.when((F.col("before") + F.col("by") > 0) & (F.col("next") > F.col("minute_start") + MS_PER_MINUTE),
                               F.sequence(F.col("minute_start") + MS_PER_MINUTE, F.col("next") - MS_PER_MINUTE,
                                          F.lit(MS_PER_MINUTE).cast("long"))).otherwise(F.array().cast("array<long>")),
                        lambda at: F.struct(at.alias("minute_start"), (F.col("before") + F.col("by")).alias("open_visits"),
                                            F.lit(0).cast("long").alias("started"),
                                            (F.col("before") + F.col("by")).alias("peak")))
    top = F.col("before") + F.when(F.col("changes_at_start"), F.col("rise")).otherwise(F.greatest("rise", F.lit(0)))
    own = F.struct("minute_start", (F.col("before") + F.col("ended_before") + F.col("started")).alias("open_visits"),
                   "started", top.alias("peak"))
    return placed.select(F.inline(F.concat(F.array(own), quiet))).where("open_visits > 0")


def concurrent_visits_minutely(spark: SparkSession, base: str) -> DataFrame:
    """How many visits are open in each minute, to plan capacity."""
    visits = visit_sessions(_keyed_actions(spark, base))
    return visits_per_minute(visits.select(F.col("session_start").alias("first"),
                                           (F.col("session_end") - VISIT_GAP_MS).alias("last")))
