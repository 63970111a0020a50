"""Order lifecycle jobs over `order_events`: payment matching and timeouts.

A 'create' is paid by the first later 'pay' of the same order when that pay
comes less than 600 s after it; otherwise the create times out (also when no
pay ever comes).  Events in between are ignored and one pay may complete
several creates.  States compare exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators.ordered import Ordering, prefix_sums
from eventide.operators.patterns import followed_by
from eventide.plans.signins import PATTERN_DISORDER_MS, kept_by_watermark
from eventide.session import scratch_path
from eventide.sources.tables import read_table
from eventide.streaming.jobs import table_stream
from eventide.streaming.merged_table import MergedTable, process_added

ORDER_ORDER = Ordering(["order_id"], ["ts", "event_seq"])
PAY_WITHIN_MS = 600_000

ALERT_COLUMNS = ["event_seq", "order_id", "ts", "amount", "status", "pay_event_seq",
                 "pay_ts", "timeout_ts"]


def match_payments(orders: DataFrame) -> DataFrame:
    """Every create with its status ('paid' or 'timeout') and paying event."""
    keyed = orders.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull()).select(
        "event_seq", "order_id", "state", "ts", "amount")
    m = followed_by(keyed, ORDER_ORDER, F.col("state") == "create", F.col("state") == "pay",
                    PAY_WITHIN_MS, "ts", ["event_seq", "ts"], prefix="pay_")
    return m.select(
        "event_seq", "order_id", "ts", "amount",
        F.when(F.col("status") == "matched", F.lit("paid")).otherwise(F.lit("timeout"))
        .alias("status"),
        "pay_event_seq", "pay_ts", "timeout_ts")


def unpaid_order_alert_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Creates with their first payment within 600 s, or marked as timed out.

    Delivered as two outputs, `status=paid` and `status=timeout` below the
    folder `target`, by default a new one, and returned as delivered.
    """
    alerts = match_payments(read_table(spark, base, "order_events"))
    target = target or scratch_path(spark, "order_alerts")
    alerts.write.mode("errorifexists").partitionBy("status").parquet(target)
    return spark.read.schema(alerts.schema).parquet(target).select(*ALERT_COLUMNS)


_PAYMENT_MATCH_SQL = """
e AS (SELECT event_seq, order_id, state, ts, amount FROM {source}
      WHERE order_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *,
        first_value(CASE WHEN state = 'pay' THEN ts END IGNORE NULLS) OVER w AS p_ts,
        first_value(CASE WHEN state = 'pay' THEN event_seq END IGNORE NULLS) OVER w AS p_seq
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_seq
                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
a AS (SELECT event_seq, order_id, ts, amount,
        CASE WHEN p_ts IS NOT NULL AND p_ts - ts < 600000 THEN 'paid' ELSE 'timeout' END
          AS status, p_seq, p_ts
      FROM n WHERE state = 'create'),
alerts AS (SELECT event_seq, order_id, ts, amount, status,
        CASE WHEN status = 'paid' THEN p_seq END AS pay_event_seq,
        CASE WHEN status = 'paid' THEN p_ts END AS pay_ts,
        CASE WHEN status = 'timeout' THEN ts + 600000 END AS timeout_ts
      FROM a)
"""

UNPAID_ORDER_ALERT_SQL = ("WITH " + _PAYMENT_MATCH_SQL.format(source="order_events")
                          + "SELECT * FROM alerts")


def unpaid_order_timeout_stream(spark: SparkSession, base: str) -> DataFrame:
    """Timed-out creates as a stream with 500 ms disorder reports them: rows
    behind the watermark of their arrival minute are dropped before
    matching, and creates still pending at the end time out."""
    orders = read_table(spark, base, "order_events")
    kept = kept_by_watermark(orders, "ingest_time", PATTERN_DISORDER_MS)
    alerts = match_payments(kept)
    return alerts.where(F.col("status") == "timeout").select(
        "event_seq", "order_id", "ts", "amount", "timeout_ts")


UNPAID_ORDER_TIMEOUT_STREAM_SQL = """
WITH
  b AS (SELECT *, date_trunc('minute', ingest_time) AS batch FROM order_events),
  m AS (SELECT batch, max(ts) AS bmax FROM b GROUP BY batch),
  wm AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) - 500 AS watermark FROM m),
  kept AS (SELECT b.* FROM b JOIN wm USING (batch)
           WHERE wm.watermark IS NULL OR b.ts >= wm.watermark),
""" + _PAYMENT_MATCH_SQL.format(source="kept") + """
SELECT event_seq, order_id, ts, amount, timeout_ts FROM alerts WHERE status = 'timeout'
"""


def order_payment_delay_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of the create: creates, paid, timed out, paid amount and
    mean payment delay."""
    alerts = unpaid_order_alert_job(spark, base)
    paid = F.col("status") == "paid"
    return (alerts.groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("creates"),
                 F.count(F.when(paid, 1)).alias("paid"),
                 F.count(F.when(~paid, 1)).alias("timed_out"),
                 F.sum(F.when(paid, F.col("amount"))).alias("paid_amount"),
                 F.avg(F.when(paid, F.col("pay_ts") - F.col("ts"))).alias("mean_delay_ms")))


ORDER_PAYMENT_DELAY_DAILY_SQL = ("WITH " + _PAYMENT_MATCH_SQL.format(source="order_events") + """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS creates,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'timeout') AS timed_out,
       sum(amount) FILTER (WHERE status = 'paid') AS paid_amount,
       avg(pay_ts - ts) FILTER (WHERE status = 'paid') AS mean_delay_ms
FROM alerts GROUP BY 1
""")


def approx_payment_delay_quantiles(spark: SparkSession, base: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment delay per day.

    `percentile_approx` keeps a bounded sketch per group, so the cost does
    not grow with the number of paid orders of a day; its rank error is at
    most 1/accuracy of the group size.
    """
    alerts = unpaid_order_alert_job(spark, base).where(F.col("status") == "paid")
    delay = (F.col("pay_ts") - F.col("ts"))
    agg = (alerts.groupBy(utc_day("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("paid"),
                F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return agg.select("day", "paid", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def orphan_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments of orders that have no earlier creation (by event time, then
    arrival): payments that arrive for unknown orders or ahead of their
    order.  A running count of creates per order finds them in one scan."""
    keyed = (read_table(spark, base, "order_events")
             .where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())
             .select("event_seq", "order_id", "state", "ts", "amount"))
    counted = prefix_sums(keyed, ORDER_ORDER,
                          {"_creates": (F.col("state") == "create").cast("long")})
    return counted.where((F.col("state") == "pay") & (F.col("_creates") == 0)).select(
        "event_seq", "order_id", "ts", "amount")


ORPHAN_PAYMENTS_SQL = """
WITH c AS (
  SELECT event_seq, order_id, state, ts, amount,
         count(*) FILTER (WHERE state = 'create') OVER (
           PARTITION BY order_id ORDER BY ts, event_seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS creates
  FROM order_events WHERE order_id IS NOT NULL AND ts IS NOT NULL)
SELECT event_seq, order_id, ts, amount FROM c WHERE state = 'pay' AND creates = 0
"""


def repeated_payments(spark: SparkSession, base: str) -> DataFrame:
    """Orders paid more than once (redelivered or duplicated payments),
    with the number of payments, their time span and total amount."""
    pays = (read_table(spark, base, "order_events")
            .where(F.col("order_id").isNotNull() & (F.col("state") == "pay")))
    agg = (pays.groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("pays"), F.min("ts").alias("first_pay_ts"),
                F.max("ts").alias("last_pay_ts"), F.sum("amount").alias("total_amount")))
    return agg.where(F.col("pays") > 1)


REPEATED_PAYMENTS_SQL = """
SELECT order_id, count(*) AS pays, min(ts) AS first_pay_ts, max(ts) AS last_pay_ts,
       sum(amount) AS total_amount
FROM order_events WHERE order_id IS NOT NULL AND state = 'pay'
GROUP BY order_id HAVING count(*) > 1
"""


# -------------------------------------------------------- current state

ORDER_STATES = """order_id long, latest struct<ts: long, event_seq: long, state: string>,
    priced struct<ts: long, event_seq: long, amount: double>, created_ts long, events long"""


def order_summaries(events: DataFrame) -> DataFrame:
    """One row per order of what its current state depends on (`ORDER_STATES`)."""
    keyed = events.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull())

    def last(column: str) -> Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct("ts", "event_seq", column)))

    return keyed.groupBy("order_id").agg(
        last("state").alias("latest"), last("amount").alias("priced"),
        F.min(F.when(F.col("state") == "create", F.col("ts"))).alias("created_ts"),
        F.count(F.lit(1)).alias("events"))


def merge_order_summaries(rows: DataFrame) -> DataFrame:
    """Summaries of any parts of the events, in any order, as one row per order."""
    return rows.groupBy("order_id").agg(
        F.max("latest").alias("latest"), F.max("priced").alias("priced"),
        F.min("created_ts").alias("created_ts"), F.sum("events").alias("events"))


def order_current_state(spark: SparkSession, base: str, state: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Each order's current state, kept in a table that new events are merged into.

    The events are read as a stream.  A call with the same folder `state` updates
    the table of the last one with the files added since; a late event never
    replaces a later one.  Without it a new folder is made.
    """
    state = state or scratch_path(spark, "order_states")
    table = MergedTable(f"{state}/orders", ORDER_STATES, merge_order_summaries)
    process_added(table_stream(spark, base, "order_events", max_files), f"{state}/checkpoint",
                  lambda events, batch_id: table.add(order_summaries(events), batch_id))
    return table.current(spark).select(
        "order_id", F.col("latest.state").alias("state"), F.col("latest.ts").alias("state_ts"),
        F.col("latest.event_seq").alias("state_seq"), F.col("priced.amount").alias("amount"),
        "created_ts", "events")


ORDER_CURRENT_STATE_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, event_seq) AS pos
           FROM order_events WHERE order_id IS NOT NULL AND ts IS NOT NULL)
SELECT order_id, arg_max(state, pos) FILTER (state IS NOT NULL) AS state,
       arg_max(ts, pos) FILTER (state IS NOT NULL) AS state_ts,
       arg_max(event_seq, pos) FILTER (state IS NOT NULL) AS state_seq,
       arg_max(amount, pos) FILTER (amount IS NOT NULL) AS amount,
       min(ts) FILTER (state = 'create') AS created_ts, count(*) AS events
FROM e GROUP BY order_id
"""
