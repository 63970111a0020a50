"""Keyed event-sequence patterns over event time, as batch DataFrame plans.

Spark has no row-pattern operator, so each pattern shape is a plan built
from the balanced ordered scans in `eventide.operators.ordered`:

* `next_pattern` - A immediately followed by B (any other event in between
  breaks it), within a time limit;
* `followed_by` - A, then the first later B, events in between ignored; A
  without such a B inside the limit is a timeout;
* `times_or_more` - n or more qualifying events within a limit, one match
  per start and per length (events that do not qualify are skipped);
* `nth_qualifying` - the shortest form: the n-th qualifying event from each
  start, if it falls inside the limit;
* `match_select` - named steps with the events bound to each step.

Rules shared by all: events are ordered by (time, arrival sequence) within
the key; a limit T is strict (last - first < T); every qualifying event
starts its own match, so matches overlap; predicates are `Column`s that read
only the current event, and a null predicate does not match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import (
    Ordering, number_rows, prefix_sums, with_next, with_next_chain, with_next_where, with_previous_rows,
)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def next_pattern(df: DataFrame, o: Ordering, first: Column, second: Column,
                 within: int, time_col: str, cols: list[str],
                 prefix: str = "next_") -> DataFrame:
    """Rows A satisfying `first` whose next row B satisfies `second` with
    B.time - A.time < within.  B's `cols` are added with `prefix`.

    The predicates are evaluated before the scan so that the next row is the
    next row of the key whatever it is; filtering first would skip events
    that must break the chain.
    """
    d = df.withColumn("_p1", _true(first)).withColumn("_p2", _true(second))
    cols = list(dict.fromkeys([*cols, "_p2", time_col]))
    nxt = with_next(d, o, cols, prefix="_n_")
    hit = (F.col("_p1") & F.coalesce(F.col("_n__p2"), F.lit(False))
           & ((F.col(f"_n_{time_col}") - F.col(time_col)) < F.lit(within)))
    out = nxt.where(hit)
    return out.select(*df.columns, *[F.col(f"_n_{c}").alias(prefix + c)
                               for c in cols if c not in ("_p2",)])


def followed_by(df: DataFrame, o: Ordering, start: Column, end: Column,
                within: int, time_col: str, cols: list[str],
                prefix: str = "match_") -> DataFrame:
    """For every row satisfying `start`, the first later row satisfying `end`.

    Adds `status` ('matched' when that row exists and is inside the limit,
    else 'timeout') and the end row's `cols` with `prefix` (null on timeout),
    plus `timeout_ts` = time + within on timeout.  One end row may complete
    several starts.
    """
    d = df.withColumn("_ps", _true(start))
    cols = list(dict.fromkeys([*cols, time_col]))
    found = with_next_where(d, o, _true(end), cols, prefix="_e_")
    ok = (F.col(f"_e_{time_col}").isNotNull()
          & ((F.col(f"_e_{time_col}") - F.col(time_col)) < F.lit(within)))
    out = found.where(F.col("_ps"))
    return out.select(
        *df.columns,
        F.when(ok, F.lit("matched")).otherwise(F.lit("timeout")).alias("status"),
        *[F.when(ok, F.col(f"_e_{c}")).alias(prefix + c) for c in cols],
        F.when(~ok, F.col(time_col) + F.lit(within)).alias("timeout_ts"),
    )


def times_or_more(df: DataFrame, o: Ordering, cond: Column, n: int, within: int,
                  time_col: str) -> DataFrame:
    """Starts of `n`-or-more runs of qualifying events within `within`.

    For each qualifying start S: m = number of qualifying events from S on
    (S included) with time - S.time < within.  Rows with m >= n are returned
    with `window_events` = m, `matches` = m - n + 1 (one per end) and
    `last_<time_col>` of the m-th event.

    Plan: qualifying rows get their rank r within the key.  Each of them
    then becomes two rows in one pass: itself as an event and a probe at
    S.time + within that carries S's columns.  A running count over events
    and probes (probes sort before events at the same time) tells how many
    events lie before the probe, so m = count_at_probe - r + 1, and a
    running maximum of event times gives the m-th event's time, since times
    never decrease along the order.  No join back to the starts is needed.
    """
    q = df.where(_true(cond))
    o = o.measured(q)
    ranked = number_rows(q, o, name="_rank")
    start = F.struct(*[F.col(c) for c in df.columns])
    start_type = ranked.select(start.alias("_s")).schema["_s"].dataType
    rest = o.order[1:]

    def row(t: Column, kind: int, start_rank: Column, carried: Column) -> Column:
        return F.struct(t.alias("_t"), F.lit(kind).alias("_kind"),
                        *[(F.col(c) if kind else F.lit(None).cast(ranked.schema[c].dataType))
                          .alias(f"_ord{i}") for i, c in enumerate(rest)],
                        start_rank.alias("_start_rank"), carried.alias("_start"))

    # Probes (kind 0) sort before events (kind 1) at equal time, so a probe
    # counts only events strictly earlier than S.time + within.
    event = row(F.col(time_col), 1, F.lit(None).cast("long"), F.lit(None).cast(start_type))
    probe = row(F.col(time_col) + F.lit(within), 0, F.col("_rank"), start)
    both = (ranked.select(*o.key, F.explode(F.array(event, probe)).alias("_x"))
            .select(*o.key, "_x.*"))
    po = o.with_order(["_t", "_kind", *[f"_ord{i}" for i in range(len(rest))],
                       "_start_rank"], kind="millis")
    is_event = F.col("_kind") == 1
    counted = prefix_sums(both, po, {"_seen": is_event.cast("long")},
                          maxes={"_last_t": F.when(is_event, F.col("_t"))})
    m = F.col("_seen") - F.col("_start_rank") + 1
    ends = (counted.where(F.col("_kind") == 0)
            .select("_start.*", m.alias("window_events"),
                    F.col("_last_t").alias(f"last_{time_col}"))
            .where(F.col("window_events") >= n))
    return ends.select(*df.columns, "window_events",
                       (F.col("window_events") - F.lit(n - 1)).alias("matches"),
                       f"last_{time_col}")


def nth_qualifying(df: DataFrame, o: Ordering, cond: Column, n: int, within: int,
                   time_col: str, cols: list[str], prefix: str = "end_") -> DataFrame:
    """For each qualifying start, the n-th qualifying event counting the start
    (the shortest match of `n` or more), when it lies within the limit.

    The pair is read off at the end: the n-th qualifying event E from a
    start S is the event whose (n-1)-th earlier qualifying event is S, so
    one balanced scan of earlier rows pairs them without a join.
    """
    cols = list(dict.fromkeys([*cols, time_col]))
    q = df.where(_true(cond))
    ends = [F.col(c).alias(prefix + c) for c in cols]
    if n == 1:
        return q.select(*df.columns, *ends).where(F.lit(within) > 0)
    back = n - 1
    paired = with_previous_rows(q, o, df.columns, back, prefix="_p")
    starts = [F.col(f"_p{back}_{c}").alias(c) for c in df.columns]
    out = paired.where((F.col("pos") > back) &
                       ((F.col(time_col) - F.col(f"_p{back}_{time_col}")) < F.lit(within)))
    return out.select(*starts, *ends)


def match_select(df: DataFrame, o: Ordering, steps: list[tuple[str, Column]],
                 within: int, time_col: str, event_cols: list[str],
                 contiguity: str = "next") -> DataFrame:
    """Two or more named steps chained strictly (`next`) or relaxed (`followed_by`).

    Returns one row per match with one array<struct(event_cols)> column per
    step name, plus `match_start` and `match_end` (times of the first and
    last bound events).  Each step binds one event.
    """
    if len(steps) < 2:
        raise ValueError("match_select chains two or more steps")
    cols = list(dict.fromkeys([*event_cols, time_col]))
    names = [name for name, _ in steps]
    first, *later = [_true(condition) for _, condition in steps]
    if contiguity == "next":
        # Each pass brings the row one place further on.
        found = df.withColumn("_starts", first).withColumn("_s0", F.struct(*cols, F.array(*later).alias("_is")))
        for i in range(len(later)):
            found = with_next(found, o, [f"_s{i}"], prefix="_next").withColumnRenamed(f"_next_s{i}", f"_s{i + 1}")
        matched = found.where(reduce(Column.__and__, [F.col("_starts"), *[
            _true(F.col(f"_s{i + 1}._is")[i]) for i in range(len(later))]]))
    elif contiguity == "followed_by":
        found = with_next_chain(df.withColumn("_starts", first), o, later, cols, prefix="_s")
        matched = found.where(F.col("_starts") & F.col(f"_s{len(later)}").isNotNull()).withColumn(
            "_s0", F.struct(*cols))
    else:
        raise ValueError(f"unknown contiguity {contiguity!r}")
    events = [F.col(f"_s{i}") for i in range(len(steps))]
    start, end = events[0][time_col], events[-1][time_col]
    return matched.where(end - start < F.lit(within)).select(
        *df.columns, *[F.array(F.struct(*[event[c].alias(c) for c in event_cols])).alias(name)
                    for name, event in zip(names, events)],
        start.alias("match_start"), end.alias("match_end"))
