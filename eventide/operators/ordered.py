"""Per-key ordered scans that stay balanced when one key is huge.

Most jobs here ask questions along each key's event order: the next or
previous event, the n-th event, a running total, the first later event of a
kind.  The textbook plan is a window partitioned by the key alone, which
sends all rows of a key to one task; a single account holding a third of a
100 TB table would then be processed by one core.

Every scan below splits such hot keys, and only those:

1. the rows of a hot key get a *block*: a coarse bucket that never decreases
   along the order (by default the minute of the first order column); every
   other key is one block.  A window partitioned by (key, block) does the
   row-level work, so a hot key is spread over as many tasks as it has busy
   minutes;
2. a summary with one row per block of a hot key carries what crosses block
   boundaries (block totals, first and last rows), and a window over that
   summary stitches neighbouring blocks.  It depends on the time that hot keys
   span, not on the number of rows or keys;
3. the stitched summary is joined back on (key, block).  The data side is
   already partitioned on those columns by the first window, so only the
   summary moves; adaptive execution broadcasts it when it is small, and drops
   the join when no key is hot.

Which keys are hot is estimated from one row in `SAMPLED`, picked by a hash of its
key and place.  The estimate decides where rows are worked on, never the result.

Key columns must be non-null.  Where a null is its own group, add a flag
column such as `isnull(col)` to the key and fill the value.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div

BLOCK = "_blk"

# A key with more rows than this is split into blocks.  There is at most one such
# key for as many rows of the input, which bounds the table that is broadcast.
HOT_ROWS = 1_000_000
# One row of so many is counted to find these keys.
SAMPLED = 1_000
# An input that Spark estimates to have fewer bytes than these rows at least take
# has no such key, and is not sampled.
ROW_BYTES = 16

# Default block width for epoch-millisecond orderings: one minute.
DEFAULT_BLOCK_MS = 60_000


def block_of_millis(col: str | Column, width_ms: int = DEFAULT_BLOCK_MS) -> Column:
    """Order-preserving block id of an epoch-millisecond column."""
    return floor_div(col, width_ms)


def block_of_timestamp(col: str | Column, width_ms: int = DEFAULT_BLOCK_MS) -> Column:
    """Order-preserving block id of a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return floor_div(F.unix_micros(c), width_ms * 1000)


@dataclass(frozen=True)
class Ordering:
    """Key columns, ascending order columns and the block width.

    Blocks are buckets of the first order column, which is either epoch
    milliseconds (`kind="millis"`) or a timestamp (`kind="timestamp"`), so
    they never decrease along the order.  The order must be total within a
    key: end it with a unique column such as an arrival sequence.
    """

    key: list[str]
    order: list[str]
    width_ms: int = DEFAULT_BLOCK_MS
    kind: str = "millis"
    hot: list[DataFrame | None] = field(default_factory=list)

    def measured(self, df: DataFrame) -> "Ordering":
        """The same, with the hot keys of `df` found for several scans of its rows."""
        return replace(self, hot=[_hot_keys(df, self)])

    @property
    def block(self) -> Column:
        if self.kind == "timestamp":
            return block_of_timestamp(self.order[0], self.width_ms)
        return block_of_millis(self.order[0], self.width_ms)

    def with_order(self, order: list[str], kind: str | None = None) -> "Ordering":
        """Same key and block width over another order."""
        return replace(self, order=order, kind=kind or self.kind)

    def asc(self) -> list[Column]:
        return [F.col(c).asc() for c in self.order]

    def desc(self) -> list[Column]:
        return [F.col(c).desc() for c in self.order]

    def in_block(self) -> Window:
        return Window.partitionBy(*self.key, BLOCK)

    def across_blocks(self) -> Window:
        return Window.partitionBy(*self.key)


# Block of rows whose first order column is null: before every other block,
# as nulls sort first in the ascending order.
NULL_BLOCK = -(2 ** 63)


def _hot_keys(df: DataFrame, o: Ordering) -> DataFrame | None:
    """Hashes of the keys with more than about HOT_ROWS rows; None where there can be none."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(estimate)) < HOT_ROWS * ROW_BYTES:
        return None
    picked = df.where(F.pmod(F.xxhash64(*o.key, *o.order), F.lit(SAMPLED)) == 0)
    counts = picked.groupBy(F.xxhash64(*o.key).alias("_hot")).count()
    return counts.where(F.col("count") * SAMPLED > HOT_ROWS).select("_hot")


def _with_block(df: DataFrame, o: Ordering) -> DataFrame:
    """Add each row's block, and `_hot`, which is null where the key is one block."""
    # A block that is never null gives the join back on (key, block) no null
    # filter to infer; such a filter would be pushed below the data side's
    # window only, and the two reads of the input would no longer match.
    hot, = o.hot or [_hot_keys(df, o)]
    if hot is None:
        marked = df.withColumn("_hot", F.lit(None).cast("long"))
    else:
        marked = df.join(F.broadcast(hot), F.xxhash64(*o.key) == F.col("_hot"), "left")
    return marked.withColumn(BLOCK, F.when(F.col("_hot").isNull(), F.lit(0).cast("long"))
                             .otherwise(F.coalesce(o.block, F.lit(NULL_BLOCK))))


def _edge_rows(local: DataFrame, neighbour: str) -> DataFrame:
    """Rows of hot keys that have no `neighbour` in their block: one per block."""
    return local.where(F.col(neighbour).isNull() & F.col("_hot").isNotNull())


def _stitch(local: DataFrame, summary: DataFrame, o: Ordering) -> DataFrame:
    """Add the columns of the summary; they are null for keys that are one block."""
    return local.join(summary, on=[*o.key, BLOCK], how="left")


def prefix_sums(df: DataFrame, o: Ordering, sums: dict[str, Column],
                maxes: dict[str, Column] | None = None,
                key_totals: bool = False) -> DataFrame:
    """Add inclusive running sums (and running maxima) along each key's order.

    `sums` maps an output column name to the expression summed; nulls count
    as zero.  A running count is `{"n": F.lit(1)}`.  `maxes` maps a name to
    an expression whose running maximum is wanted; nulls are skipped and the
    result is null until the first non-null value.  With `key_totals`,
    `n + "_total"` holds each sum over the whole key.  The block totals are
    read off the last row of each block, so the input is scanned and
    shuffled once.
    """
    maxes = maxes or {}
    d = _with_block(df, o)
    vals = {n: F.coalesce(e, F.lit(0)) for n, e in sums.items()}
    w = o.in_block().orderBy(*o.asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.select("*", F.lead(F.lit(1)).over(w).alias("_more"),
                     *[F.sum(v).over(running).alias(f"_loc_{n}") for n, v in vals.items()],
                     *[F.max(e).over(running).alias(f"_loc_{n}") for n, e in maxes.items()],
                     *[F.sum(v).over(o.in_block()).alias(f"_block_{n}")
                       for n, v in (vals.items() if key_totals else [])])
    totals = _edge_rows(local, "_more").select(
        *o.key, BLOCK, *[F.col(f"_loc_{n}").alias(f"_tot_{n}") for n in [*sums, *maxes]])
    wb = o.across_blocks().orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *o.key, BLOCK,
        *[F.coalesce(F.sum(f"_tot_{n}").over(wb), F.lit(0)).alias(f"_off_{n}") for n in sums],
        *[F.max(f"_tot_{n}").over(wb).alias(f"_off_{n}") for n in maxes],
        *[F.sum(f"_tot_{n}").over(o.across_blocks()).alias(f"_all_{n}")
          for n in (sums if key_totals else [])])
    out = _stitch(local, offsets, o)
    return out.select(
        *df.columns,
        *[(F.col(f"_loc_{n}") + F.coalesce(F.col(f"_off_{n}"), F.lit(0))).alias(n) for n in sums],
        *[F.greatest(F.col(f"_loc_{n}"), F.col(f"_off_{n}")).alias(n) for n in maxes],
        *[F.coalesce(f"_all_{n}", f"_block_{n}").alias(f"{n}_total") for n in (sums if key_totals else [])])


def number_rows(df: DataFrame, o: Ordering, name: str = "pos",
                with_total: bool = False) -> DataFrame:
    """1-based position of each row within its key; with `with_total`, also
    the key's row count as `name + "_total"`."""
    return prefix_sums(df, o, {name: F.lit(1).cast("long")}, key_totals=with_total)


def _neighbour(df: DataFrame, o: Ordering, cols: list[str], prefix: str,
               forward: bool) -> DataFrame:
    d = _with_block(df, o)
    w = o.in_block().orderBy(*o.asc())
    step = F.lead if forward else F.lag
    edge = F.lag if forward else F.lead
    # `_has`: a neighbour inside the block; `_edge`: this row is the block's
    # first (looking forward) or last (looking back) row.
    local = d.select("*", step(F.lit(1)).over(w).alias("_has"),
                     edge(F.lit(1)).over(w).alias("_inner"),
                     *[step(c).over(w).alias(f"_nb_{c}") for c in cols])
    # The edge row travels whole, so both branches read the same shuffle.
    edges = _edge_rows(local, "_inner").select(
        *o.key, BLOCK, F.struct(*[F.col(c) for c in d.columns]).alias("_edge"))
    wb = o.across_blocks().orderBy(BLOCK)
    linked = edges.select(*o.key, BLOCK, step("_edge").over(wb).alias("_other"))
    out = _stitch(local, linked, o)
    return out.select(*df.columns, *[
        F.when(F.col("_has").isNotNull(), F.col(f"_nb_{c}"))
        .otherwise(F.col("_other")[c]).alias(prefix + c) for c in cols])


def with_next(df: DataFrame, o: Ordering, cols: list[str],
              prefix: str = "next_") -> DataFrame:
    """Add `prefix + c` holding column c of the key's next row (null at the end)."""
    return _neighbour(df, o, cols, prefix, forward=True)


def with_previous(df: DataFrame, o: Ordering, cols: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add `prefix + c` holding column c of the key's previous row (null at the start)."""
    return _neighbour(df, o, cols, prefix, forward=False)


def with_previous_rows(df: DataFrame, o: Ordering, cols: list[str], depth: int,
                       prefix: str = "prev") -> DataFrame:
    """Add `f"{prefix}{i}_{c}"` for i in 1..depth: column c of the row i
    places earlier in the key's order (null before the start), plus the
    1-based position `pos`, all in one pass over the data.

    Rows near the start of a block take their earlier rows from the last
    `depth` rows of the blocks before it, gathered into a small array per
    block (one row per block) and stitched by a window over the blocks.
    """
    d = _with_block(df, o)
    w = o.in_block().orderBy(*o.asc())
    whole = o.in_block()
    local = d.select("*", F.row_number().over(w).alias("_idx"),
                     F.count(F.lit(1)).over(whole).alias("_size"),
                     *[F.lag(c, i).over(w).alias(f"_l{i}_{c}")
                       for i in range(1, depth + 1) for c in cols])
    tail_row = F.struct(F.col("_idx").alias("i"), *[F.col(c) for c in cols])
    tails = (local.where((F.col("_size") - F.col("_idx") < depth) & F.col("_hot").isNotNull())
             .groupBy(*o.key, BLOCK)
             .agg(F.array_sort(F.collect_list(tail_row)).alias("_tail"),
                  F.first("_size").alias("_n")))
    wb = o.across_blocks().orderBy(BLOCK)
    earlier = wb.rowsBetween(-depth, -1)
    linked = tails.select(
        *o.key, BLOCK,
        F.flatten(F.collect_list("_tail").over(earlier)).alias("_before"),
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    out = _stitch(local, linked, o)
    before_len = F.size("_before")
    picks = []
    for i in range(1, depth + 1):
        # the i-th earlier row lies in an earlier block when _idx <= i; it is
        # then element (i - _idx) counted from the end of `_before`.
        back = F.lit(i) - F.col("_idx") + 1
        outer = F.when(before_len - back >= 0,
                       F.get(F.col("_before"), (before_len - back).cast("int")))
        for c in cols:
            picks.append(F.when(F.col("_idx") > i, F.col(f"_l{i}_{c}"))
                         .otherwise(outer[c]).alias(f"{prefix}{i}_{c}"))
    return out.select(*df.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_idx")).cast("long").alias("pos"),
                      *picks)


def with_next_where(df: DataFrame, o: Ordering, cond: Column, cols: list[str],
                    prefix: str) -> DataFrame:
    """Add `prefix + c` from the first *later* row of the key satisfying `cond`.

    Rows in between are skipped; null when no later row qualifies.  Within a
    block this is a running minimum over a descending frame, which is linear
    (a frame reaching to the end of the partition would be quadratic).  The
    block's first qualifying row is read off its first row.
    """
    cand = F.when(cond, F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(o.order)],
                                 *[F.col(c) for c in cols]))
    d = _with_block(df, o).withColumn("_cand", cand)
    wd = o.in_block().orderBy(*o.desc())
    local = d.select("*", F.min("_cand").over(
        wd.rowsBetween(Window.unboundedPreceding, -1)).alias("_local"),
        F.lead(F.lit(1)).over(wd).alias("_inner"))
    firsts = _edge_rows(local, "_inner").select(
        *o.key, BLOCK, F.coalesce(F.col("_cand"), F.col("_local")).alias("_first"))
    wb = o.across_blocks().orderBy(F.col(BLOCK).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    later = firsts.select(*o.key, BLOCK, F.min("_first").over(wb).alias("_later"))
    out = _stitch(local, later, o)
    chosen = F.coalesce(F.col("_local"), F.col("_later"))
    return out.select(*df.columns, *[chosen[c].alias(prefix + c) for c in cols])


def with_next_chain(df: DataFrame, o: Ordering, steps: list[Column], cols: list[str],
                    prefix: str = "step") -> DataFrame:
    """Add `prefix + i` for each of the `steps` (from 1): a struct of `cols` from
    the first row after step i - 1 that satisfies step i.

    The search starts after the row itself, skips rows in between, and is null
    from the first step without such a row.

    The chain is built from its end.  Once every row knows its next rows for the
    steps i + 1 and later, the next row for step i brings the rest of the chain
    along.  Within a block these are running minima over one sort.  A chain that
    leaves its block goes on with the chains that start after the block, which
    are found in the same way from one row per block.
    """
    last = len(steps)
    d = _with_block(df, o).select("*", *[F.coalesce(c, F.lit(False)).alias(f"_is{i}")
                                         for i, c in enumerate(steps, 1)])
    place = [F.col(c).alias(f"o{i}") for i, c in enumerate(o.order)]
    event = F.struct(*cols).alias("event")

    def found(i: int, rest: str) -> Column:
        """This row as step i, with what follows it."""
        then = [F.col(f"{rest}{i + 1}").alias("then")] if i < last else []
        return F.when(F.col(f"_is{i}"), F.struct(*place, event, *then))

    def resolved(chain: Column, i: int) -> Column:
        """A chain from step i on; what its block lacks comes from the blocks after it."""
        if i == last:
            return chain
        parts = [chain[f"o{k}"].alias(f"o{k}") for k in range(len(o.order))]
        then = F.coalesce(resolved(chain["then"], i + 1), F.col(f"_after{i + 1}"))
        return F.when(chain.isNotNull(), F.struct(*parts, chain["event"].alias("event"), then.alias("then")))

    backwards = o.in_block().orderBy(*o.desc())
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    local = d
    for i in range(last, 0, -1):
        local = local.withColumn(f"_in{i}", F.min(found(i, "_in")).over(later))
    local = local.withColumn("_inner", F.lead(F.lit(1)).over(backwards))
    blocks = _edge_rows(local, "_inner").select(
        *o.key, BLOCK, *[F.coalesce(found(i, "_in"), F.col(f"_in{i}")).alias(f"_first{i}")
                         for i in range(1, last + 1)])
    later_blocks = o.across_blocks().orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    for i in range(last, 0, -1):
        blocks = blocks.withColumn(f"_after{i}", F.min(resolved(F.col(f"_first{i}"), i)).over(later_blocks))
    out = _stitch(local, blocks.select(*o.key, BLOCK, *[f"_after{i}" for i in range(1, last + 1)]), o)
    out = out.withColumn("_chain", F.coalesce(resolved(F.col("_in1"), 1), F.col("_after1")))
    events, chain = [], F.col("_chain")
    for i in range(1, last + 1):
        events.append(chain["event"].alias(f"{prefix}{i}"))
        chain = chain["then"] if i < last else chain
    return out.select(*df.columns, *events)


def sessions(df: DataFrame, o: Ordering, time_col: str, gap: int,
             name: str = "session_no") -> DataFrame:
    """Number each key's sessions: a new one starts when the gap to the
    previous row's `time_col` is greater than `gap` (equal gaps stay).

    Adds `name` (1-based per key) and `name + "_start"`, true on the first
    row of each session, so that per-session first values can be taken
    with plain (hash) aggregates.

    One pass: inside a block every start except the block's first row is
    known locally; whether the first row starts a session depends only on
    the previous block's last time, which the per-block summary supplies.
    """
    d = _with_block(df, o)
    t = F.col(time_col)
    w = o.in_block().orderBy(*o.asc())
    prev_t = F.lag(t).over(w)
    local = d.select("*", (prev_t.isNull()).alias("_first"),
                     F.lead(F.lit(1)).over(w).isNull().alias("_last"),
                     F.coalesce((t - prev_t) > F.lit(gap), F.lit(False)).alias("_inner"))
    local = local.withColumn("_inner_cum", F.sum(F.col("_inner").cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    edges = (local.where((F.col("_first") | F.col("_last")) & F.col("_hot").isNotNull()).groupBy(*o.key, BLOCK)
             .agg(F.max(F.when(F.col("_first"), t)).alias("_first_t"),
                  F.max(F.when(F.col("_last"), t)).alias("_last_t"),
                  F.max(F.when(F.col("_last"), F.col("_inner_cum"))).alias("_inner_total")))
    wb = o.across_blocks().orderBy(BLOCK)
    prev_last = F.lag("_last_t").over(wb)
    flagged = edges.withColumn(
        "_opens", (prev_last.isNull() | ((F.col("_first_t") - prev_last) > F.lit(gap)))
        .cast("long"))
    linked = flagged.select(*o.key, BLOCK, "_opens", F.coalesce(
        F.sum(F.col("_inner_total") + F.col("_opens")).over(
            wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    out = _stitch(local, linked, o)
    opens = F.coalesce("_opens", F.lit(1))
    start = (F.col("_first") & (opens == 1)) | F.col("_inner")
    return out.select(*df.columns,
                      (F.coalesce("_offset", F.lit(0)) + opens + F.col("_inner_cum")).alias(name),
                      start.alias(f"{name}_start"))
