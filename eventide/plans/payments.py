"""Payment jobs over `payment_events`: frequent payers, daily totals and
running balances.  The payer id is used exactly as stored, so a padded id is
another payer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY, utc_day
from eventide.operators.ordered import Ordering, prefix_sums, sessions, with_previous_rows
from eventide.operators.patterns import nth_qualifying, times_or_more
from eventide.sources.tables import read_table

PAYER_ORDER = Ordering(["uid"], ["ts", "event_seq"])
FREQUENT_TIMES = 5


def _keyed_payments(spark: SparkSession, base: str) -> DataFrame:
    return (read_table(spark, base, "payment_events")
            .where(F.col("uid").isNotNull() & F.col("ts").isNotNull()))


def frequent_payment_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Starts of five or more positive payments within 24 h, with how many
    matches each start opens (one per end of length five or more)."""
    pays = _keyed_payments(spark, base).select("event_seq", "uid", "ts", "money")
    m = times_or_more(pays, PAYER_ORDER, F.col("money") > 0, FREQUENT_TIMES, MS_PER_DAY, "ts")
    return m.select("event_seq", "uid", "ts", "window_events", "matches", "last_ts")


FREQUENT_PAYMENT_ALERT_SQL = """
WITH q AS (
  SELECT event_seq, uid, ts FROM payment_events
  WHERE uid IS NOT NULL AND ts IS NOT NULL AND money > 0),
c AS (
  SELECT *,
    count(*) OVER (PARTITION BY uid ORDER BY ts
                   RANGE BETWEEN CURRENT ROW AND 86399999 FOLLOWING) AS in_range,
    max(ts) OVER (PARTITION BY uid ORDER BY ts
                  RANGE BETWEEN CURRENT ROW AND 86399999 FOLLOWING) AS last_ts,
    row_number() OVER (PARTITION BY uid, ts ORDER BY event_seq) - 1 AS same_ts_before
  FROM q)
SELECT event_seq, uid, ts, in_range - same_ts_before AS window_events,
       in_range - same_ts_before - 4 AS matches, last_ts
FROM c WHERE in_range - same_ts_before >= 5
"""


def frequent_payment_shortest(spark: SparkSession, base: str) -> DataFrame:
    """For each positive payment, the fifth positive payment of the payer
    (counting itself) when it comes within 24 h."""
    # Only positive payments qualify; filtering them first keeps the money
    # column out of the scan's rows, which then match its block summaries.
    pays = (_keyed_payments(spark, base).where(F.col("money") > 0)
            .select("event_seq", "uid", "ts"))
    m = nth_qualifying(pays, PAYER_ORDER, F.lit(True), FREQUENT_TIMES, MS_PER_DAY,
                       "ts", ["event_seq", "ts"], prefix="end_")
    return m.select("event_seq", "uid", "ts", "end_event_seq", "end_ts")


FREQUENT_PAYMENT_SHORTEST_SQL = """
WITH q AS (
  SELECT event_seq, uid, ts,
         lead(event_seq, 4) OVER w AS end_event_seq, lead(ts, 4) OVER w AS end_ts
  FROM payment_events
  WHERE uid IS NOT NULL AND ts IS NOT NULL AND money > 0
  WINDOW w AS (PARTITION BY uid ORDER BY ts, event_seq))
SELECT * FROM q WHERE end_ts IS NOT NULL AND end_ts - ts < 86400000
"""


def daily_payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per payer and UTC day: payments, positive ones, total and refunds."""
    pays = _keyed_payments(spark, base)
    return (pays.groupBy("uid", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count(F.when(F.col("money") > 0, 1)).alias("positive"),
                 F.sum("money").alias("total"),
                 F.coalesce(F.sum(F.when(F.col("money") < 0, F.col("money"))),
                            F.lit(0.0)).alias("refunds")))


DAILY_PAYMENT_TOTALS_SQL = """
SELECT uid, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS payments,
       count(*) FILTER (WHERE money > 0) AS positive, sum(money) AS total,
       coalesce(sum(money) FILTER (WHERE money < 0), 0.0) AS refunds
FROM payment_events WHERE uid IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""


def payment_running_balance(spark: SparkSession, base: str) -> DataFrame:
    """Each payer's balance and payment count after every payment."""
    pays = _keyed_payments(spark, base).select("event_seq", "uid", "ts", "money")
    out = prefix_sums(pays, PAYER_ORDER, {"balance": F.col("money").cast("double"),
                                          "payments": F.lit(1).cast("long")})
    return out.select("event_seq", "uid", "ts", "money", "balance", "payments")


PAYMENT_RUNNING_BALANCE_SQL = """
SELECT event_seq, uid, ts, money,
       coalesce(sum(money) OVER w, 0.0) AS balance, count(*) OVER w AS payments
FROM payment_events WHERE uid IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY uid ORDER BY ts, event_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def payment_bursts(spark: SparkSession, base: str, gap_ms: int = 60_000,
                   min_payments: int = 5) -> DataFrame:
    """Each payer's payments grouped into bursts separated by more than
    `gap_ms`; bursts with at least `min_payments` payments, with their span,
    sum of non-null money and first payment."""
    pays = _keyed_payments(spark, base).select("event_seq", "uid", "ts", "money")
    numbered = sessions(pays, PAYER_ORDER, "ts", gap_ms, name="_burst")
    agg = (numbered.groupBy("uid", "_burst")
           .agg(F.min("ts").alias("burst_start"), F.max("ts").alias("_last"),
                F.count(F.lit(1)).alias("payments"), F.sum("money").alias("total"),
                F.max(F.when(F.col("_burst_start"), F.col("event_seq"))).alias("first_seq")))
    return agg.where(F.col("payments") >= min_payments).select(
        "uid", "burst_start", (F.col("_last") + gap_ms).alias("burst_end"), "payments",
        "total", "first_seq")


PAYMENT_BURSTS_SQL = """
WITH f AS (
  SELECT event_seq, uid, ts, money,
         lag(ts) OVER (PARTITION BY uid ORDER BY ts, event_seq) AS prev_ts
  FROM payment_events WHERE uid IS NOT NULL AND ts IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 60000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY uid ORDER BY ts, event_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM f)
SELECT uid, min(ts) AS burst_start, max(ts) + 60000 AS burst_end, count(*) AS payments,
       sum(money) AS total, arg_min(event_seq, (ts, event_seq)) AS first_seq
FROM s GROUP BY uid, burst HAVING count(*) >= 5
"""


def payment_spikes(payments: DataFrame, before: int = 10, factor: float = 5.0) -> DataFrame:
    """Positive payments of more than `factor` times the mean of the payer's `before` positive ones before.

    The mean is taken from the payments themselves, so a large balance costs no digits.
    """
    positive = payments.where(F.col("money") > 0).select("event_seq", "uid", "ts", "money")
    placed = with_previous_rows(positive, PAYER_ORDER, ["money"], before)
    mean = reduce(Column.__add__, [F.col(f"prev{i}_money") for i in range(1, before + 1)]) / before
    return placed.select("event_seq", "uid", "ts", "money", mean.alias("mean_before")).where(
        F.col("money") > factor * F.col("mean_before"))


def payment_spike_alert(spark: SparkSession, base: str) -> DataFrame:
    """Payments of more than five times the mean of the payer's ten before."""
    return payment_spikes(_keyed_payments(spark, base))


PAYMENT_SPIKE_ALERT_SQL = """
WITH m AS (SELECT event_seq, uid, ts, money, avg(money) OVER w AS mean_before, count(*) OVER w AS n
           FROM payment_events WHERE uid IS NOT NULL AND ts IS NOT NULL AND money > 0
           WINDOW w AS (PARTITION BY uid ORDER BY ts, event_seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT event_seq, uid, ts, money, mean_before FROM m WHERE n = 10 AND money > 5 * mean_before
"""
