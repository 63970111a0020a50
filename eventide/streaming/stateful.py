"""Keyed state for streaming jobs, as `transformWithStateInPandas` processors.

Each processor keeps small per-key state in the state store (RocksDB,
checkpointed with the query), so a stopped query resumes where it left off:

* `RunningTotals` - count and sum per key, one output row per input record;
* `GroupRelease` - hold records until a full group of n exists, then
  release the group (or its average); the remainder waits in list state;
* `NextPatternAlert` / `FollowedByTimeout` / `TimesOrMoreAlert` - event-time
  patterns that buffer events until the watermark passes them, replay them
  in (time, sequence) order and fire timeouts from event-time timers;
* `WindowCounter`, `PreviousEvent`, `CountWindowEmitter` - event-time
  windows, the previous record per key, and sliding count windows.

Order-only processors (the first two) assume each key's records arrive in
order across micro-batches (a topic partition, a landing folder filled in
order) and sort within a batch.  The event-time processors make no such
assumption: they drop records behind the watermark of their batch and
reorder the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


def _frame(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def _native(value, kind: str):
    """A pandas cell as the Python value a state field of type `kind` takes."""
    if value is None or (not isinstance(value, str) and pd.isna(value)):
        return None
    if kind in ("long", "bigint", "int"):
        return int(value)
    if kind == "double":
        return float(value)
    return value


def _state_rows(frame: pd.DataFrame, types: str) -> list[tuple]:
    """Rows of `frame` as tuples typed for a state schema like "a long, b string"."""
    kinds = [part.split()[1] for part in types.split(",")]
    return [tuple(_native(v, k) for v, k in zip(row, kinds))
            for row in frame.itertuples(index=False, name=None)]


def _exact_cumsum(values: np.ndarray, start: int) -> np.ndarray:
    """Running sums of 64-bit integers that raise instead of wrapping."""
    exact = np.cumsum(values.astype(object)) + start
    if len(exact) and (max(exact) > 2 ** 63 - 1 or min(exact) < -(2 ** 63)):
        raise OverflowError("running total exceeds 64 bits")
    return exact.astype(np.int64)


class RunningTotals(StatefulProcessor):
    """Per key: records so far and the sum of `value`, emitted per record.

    Output columns: the key columns, `keep` columns, `count`, and `total`
    when a value column is given.  Null values add nothing.
    """

    def __init__(self, key_cols: list[str], order: list[str], keep: list[str],
                 value: str | None = None, integral: bool = True):
        self.key_cols, self.order, self.keep = key_cols, order, keep
        self.value, self.integral = value, integral

    def init(self, handle: StatefulProcessorHandle) -> None:
        total_type = "long" if self.integral else "double"
        self.acc = handle.getValueState("acc", f"n long, total {total_type}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _frame(rows)
        if batch.empty:
            return
        batch = batch.sort_values(self.order, kind="stable").reset_index(drop=True)
        n0, t0 = self.acc.get() if self.acc.exists() else (0, 0)
        counts = np.arange(n0 + 1, n0 + len(batch) + 1, dtype=np.int64)
        out = pd.DataFrame({c: v for c, v in zip(self.key_cols, key)}, index=batch.index)
        for c in self.keep:
            out[c] = batch[c]
        out["count"] = counts
        last_total = t0
        if self.value is not None:
            vals = batch[self.value]
            if self.integral:
                totals = _exact_cumsum(vals.fillna(0).to_numpy(), int(t0))
            else:
                totals = np.cumsum(vals.fillna(0.0).to_numpy(dtype=float)) + float(t0)
            out["total"] = totals
            last_total = totals[-1].item()
        self.acc.update((int(counts[-1]), last_total))
        yield out

    def close(self) -> None:
        pass


class GroupRelease(StatefulProcessor):
    """Release a key's records only in complete groups of `n`.

    Records wait in list state until the group is full; `group_no` counts
    released groups per key.  With `average`, one row per group is emitted
    with the group's average of `value`, truncated toward zero.
    """

    def __init__(self, key_cols: list[str], order: list[str], cols: list[str],
                 col_types: str, n: int, value: str | None = None, average: bool = False):
        self.key_cols, self.order, self.cols, self.col_types = key_cols, order, cols, col_types
        self.n, self.value, self.average = n, value, average

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.buffer = handle.getListState("buffer", self.col_types)
        self.groups = handle.getValueState("groups", "released long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _frame(rows)
        if batch.empty:
            return
        batch = batch.sort_values(self.order, kind="stable")[self.cols]
        held = pd.DataFrame(list(self.buffer.get()), columns=self.cols) if self.buffer.exists() \
            else pd.DataFrame(columns=self.cols)
        pending = pd.concat([held, batch], ignore_index=True) if len(held) else \
            batch.reset_index(drop=True)
        full = len(pending) // self.n * self.n
        done = self.groups.get()[0] if self.groups.exists() else 0
        released, rest = pending.iloc[:full].copy(), pending.iloc[full:]
        self.buffer.clear()
        if len(rest):
            self.buffer.put(_state_rows(rest, self.col_types))
        if not full:
            return
        released["group_no"] = done + np.arange(full, dtype=np.int64) // self.n
        self.groups.update((done + full // self.n,))
        for c, v in zip(self.key_cols, key):
            released[c] = v
        if self.average:
            sums = released.groupby("group_no")[self.value].apply(
                lambda s: sum(int(x) for x in s))
            avg = [int(abs(t) // self.n) * (1 if t >= 0 else -1) for t in sums]
            out = pd.DataFrame({c: v for c, v in zip(self.key_cols, key)}, index=sums.index)
            out["group_no"] = sums.index.astype(np.int64)
            out["average"] = np.array(avg, dtype=np.int64)
            yield out.reset_index(drop=True)
        else:
            yield released.reset_index(drop=True)

    def close(self) -> None:
        pass


class _EventTimeSequencer(StatefulProcessor):
    """Buffer events until the watermark passes them, then replay them in
    (ts, seq) order through `on_event`; `on_watermark` handles timeouts.

    Rows behind the batch's watermark are dropped on arrival.  One timer per
    key is kept at the earliest moment something can happen (the earliest
    buffered event or pending deadline).
    """

    event_fields: list[str] = []
    event_types: str = ""

    def __init__(self, key_cols: list[str]):
        self.key_cols = key_cols

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.event_types)
        self.timer = handle.getValueState("timer", "at long")
        self.init_state(handle)

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _frame(rows)
        if batch.empty or any(pd.isna(k) for k in key):
            return iter([])
        batch = batch[batch["ts"].notna()]
        wm = timerValues.getCurrentWatermarkInMs()
        if wm > 0:
            batch = batch[batch["ts"] >= wm]
        if batch.empty:
            return iter([])
        self.buffer.appendList(_state_rows(batch[self.event_fields], self.event_types))
        # A timer at or before the current watermark would not fire again, so
        # the earliest useful moment is just after it.
        self._arm(max(int(batch["ts"].min()), wm + 1))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm = timerValues.getCurrentWatermarkInMs()
        self.timer.clear()
        events = pd.DataFrame(list(self.buffer.get()), columns=self.event_fields) \
            if self.buffer.exists() else pd.DataFrame(columns=self.event_fields)
        ready = events[events["ts"] <= wm].sort_values(["ts", "seq"], kind="stable")
        later = events[events["ts"] > wm]
        self.buffer.clear()
        if len(later):
            self.buffer.put(_state_rows(later, self.event_types))
        out = []
        for ev in ready.itertuples(index=False):
            out.extend(self.on_event(key, ev))
        out.extend(self.on_watermark(key, wm))
        nxt = [int(later["ts"].min())] if len(later) else []
        deadline = self.next_deadline()
        if deadline is not None:
            nxt.append(deadline)
        if nxt:
            self._arm(max(min(nxt), wm + 1))
        if out:
            yield pd.DataFrame(out, columns=self.output_columns)

    def _arm(self, at: int) -> None:
        current = self.timer.get()[0] if self.timer.exists() else None
        if current is not None and current <= at:
            return
        if current is not None:
            self.handle.deleteTimer(current)
        self.handle.registerTimer(at)
        self.timer.update((at,))

    # hooks
    output_columns: list[str] = []

    def on_event(self, key, ev) -> list[tuple]:
        return []

    def on_watermark(self, key, wm: int) -> list[tuple]:
        return []

    def next_deadline(self) -> int | None:
        return None

    def close(self) -> None:
        pass


class NextPatternAlert(_EventTimeSequencer):
    """`first` immediately followed by `second` within `within` ms, on the
    `state` field.  Emits (key..., event_seq, ts, next_event_seq, next_ts)."""

    event_fields = ["ts", "seq", "state"]
    event_types = "ts long, seq long, state string"

    def __init__(self, key_cols: list[str], first: str, second: str, within: int):
        super().__init__(key_cols)
        self.first, self.second, self.within = first, second, within
        self.output_columns = [*key_cols, "event_seq", "ts", "next_event_seq", "next_ts"]

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "ts long, seq long, state string")

    def on_event(self, key, ev) -> list[tuple]:
        out = []
        if self.last.exists():
            ts, seq, state = self.last.get()
            if state == self.first and ev.state == self.second and ev.ts - ts < self.within:
                out.append((*key, int(seq), int(ts), int(ev.seq), int(ev.ts)))
        self.last.update((int(ev.ts), int(ev.seq), ev.state))
        return out


class FollowedByTimeout(_EventTimeSequencer):
    """Each `start` event either completed by the first later `end` event
    within `within` ms or timed out; emits the timeouts as (key...,
    event_seq, ts, amount, timeout_ts) once the watermark reaches the
    deadline."""

    event_fields = ["ts", "seq", "state", "amount"]
    event_types = "ts long, seq long, state string, amount double"

    def __init__(self, key_cols: list[str], start: str, end: str, within: int):
        super().__init__(key_cols)
        self.start, self.end, self.within = start, end, within
        self.output_columns = [*key_cols, "event_seq", "ts", "amount", "timeout_ts"]

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getListState("pending", "ts long, seq long, amount double")

    def _pending(self) -> list[tuple]:
        return list(self.pending.get()) if self.pending.exists() else []

    def on_event(self, key, ev) -> list[tuple]:
        out = []
        if ev.state == self.end:
            for ts, seq, amount in self._pending():
                if ev.ts - ts >= self.within:
                    out.append((*key, int(seq), int(ts), amount, int(ts) + self.within))
            self.pending.clear()
        if ev.state == self.start:
            amount = None if pd.isna(ev.amount) else float(ev.amount)
            self.pending.appendValue((int(ev.ts), int(ev.seq), amount))
        return out

    def on_watermark(self, key, wm: int) -> list[tuple]:
        pending = self._pending()
        expired = [p for p in pending if p[0] + self.within <= wm]
        if not expired:
            return []
        keep = [p for p in pending if p[0] + self.within > wm]
        self.pending.clear()
        if keep:
            self.pending.put(keep)
        return [(*key, int(seq), int(ts), amount, int(ts) + self.within)
                for ts, seq, amount in expired]

    def next_deadline(self) -> int | None:
        pending = self._pending()
        return min(p[0] for p in pending) + self.within if pending else None


class WindowCounter(StatefulProcessor):
    """Count, first and last time of one (key, window) group, emitted once
    when the watermark reaches the window's end.

    A row whose window has already ended by the batch's watermark is dropped
    on arrival; a row behind the watermark whose window is still open
    counts.  (The built-in windowed aggregate filters late rows with the
    previous batch's watermark instead, which keeps rows whose window closes
    in the same batch.)
    """

    def __init__(self, width: int):
        self.width = width

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.acc = handle.getValueState("acc", "n long, first long, last long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _frame(rows)
        if batch.empty:
            return iter([])
        start = int(key[1])
        end = start + self.width
        wm = timerValues.getCurrentWatermarkInMs()
        if wm > 0 and end <= wm:
            return iter([])
        ts = batch["ts"].astype("int64")
        if self.acc.exists():
            n, first, last = self.acc.get()
        else:
            n, first, last = 0, None, None
            self.handle.registerTimer(end)
        n += len(ts)
        first = int(ts.min()) if first is None else min(first, int(ts.min()))
        last = int(ts.max()) if last is None else max(last, int(ts.max()))
        self.acc.update((n, first, last))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.acc.exists():
            return iter([])
        n, first, last = self.acc.get()
        self.acc.clear()
        start = int(key[1])
        return iter([pd.DataFrame({"key": [key[0]], "window_start": [start],
                                   "window_end": [start + self.width], "count": [n],
                                   "first_ts": [first], "last_ts": [last]})])

    def close(self) -> None:
        pass


class PreviousEvent(StatefulProcessor):
    """Each record with the key's previous record (`previous_<field>`), kept
    in value state across micro-batches; records of a key are assumed to
    arrive in order across batches and are sorted within a batch."""

    def __init__(self, key_cols: list[str], order: list[str], fields: list[str],
                 field_types: str, keep: list[str]):
        self.key_cols, self.order, self.fields = key_cols, order, fields
        self.field_types, self.keep = field_types, keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", self.field_types)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _frame(rows)
        if batch.empty:
            return
        batch = batch.sort_values(self.order, kind="stable").reset_index(drop=True)
        first = self.last.get() if self.last.exists() else tuple(None for _ in self.fields)
        out = pd.DataFrame({c: v for c, v in zip(self.key_cols, key)}, index=batch.index)
        for c in self.keep:
            out[c] = batch[c]
        for i, f in enumerate(self.fields):
            shifted = batch[f].shift(1).astype(object)
            shifted.iloc[0] = first[i]
            out[f"previous_{f}"] = shifted
        self.last.update(_state_rows(batch[self.fields].iloc[[-1]], self.field_types)[0])
        yield out

    def close(self) -> None:
        pass


class CountWindowEmitter(StatefulProcessor):
    """At every `slide`-th record of a key, the last `size` records (fewer
    at the start) rendered as `field..time` and concatenated.  The count and
    the last size - 1 records are kept in state."""

    def __init__(self, key_cols: list[str], order: list[str], field: str, time_col: str,
                 size: int = 3, slide: int = 2):
        self.key_cols, self.order, self.field, self.time_col = key_cols, order, field, time_col
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")
        self.recent = handle.getListState("recent", "text string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _frame(rows)
        if batch.empty:
            return
        batch = batch.sort_values(self.order, kind="stable")
        n = self.count.get()[0] if self.count.exists() else 0
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        out = []
        for rec in batch.itertuples(index=False):
            value = getattr(rec, self.field)
            text = ("null" if value is None or (not isinstance(value, str) and pd.isna(value))
                    else str(value)) + ".." + str(int(getattr(rec, self.time_col)))
            n += 1
            recent = (recent + [text])[-self.size:]
            if n % self.slide == 0:
                out.append((*key, n // self.slide, int(rec.event_seq), "".join(recent)))
        self.count.update((n,))
        self.recent.clear()
        self.recent.put([(t,) for t in recent[-(self.size - 1):]] if self.size > 1 else [])
        if out:
            yield pd.DataFrame(out, columns=[*self.key_cols, "window_no", "event_seq",
                                             "actions"])

    def close(self) -> None:
        pass


class TimesOrMoreAlert(_EventTimeSequencer):
    """Starts of `n` or more qualifying events (flag field `q`) within
    `within` ms, decided once the watermark passes the start's deadline:
    emits (key..., event_seq, ts, window_events, matches, last_ts)."""

    event_fields = ["ts", "seq", "q"]
    event_types = "ts long, seq long, q boolean"

    def __init__(self, key_cols: list[str], n: int, within: int):
        super().__init__(key_cols)
        self.n, self.within = n, within
        self.output_columns = [*key_cols, "event_seq", "ts", "window_events", "matches",
                               "last_ts"]

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getListState("open", "ts long, seq long")

    def _open(self) -> list[tuple]:
        return list(self.open.get()) if self.open.exists() else []

    def on_event(self, key, ev) -> list[tuple]:
        if bool(ev.q):
            self.open.appendValue((int(ev.ts), int(ev.seq)))
        return []

    def on_watermark(self, key, wm: int) -> list[tuple]:
        events = sorted(self._open())
        out, keep = [], []
        end = 0
        for i, (ts, seq) in enumerate(events):
            if ts + self.within > wm:
                keep.append((ts, seq))
                continue
            # events are sorted, so the window's end only moves forward
            end = max(end, i)
            while end + 1 < len(events) and events[end + 1][0] - ts < self.within:
                end += 1
            m = end - i + 1
            if m >= self.n:
                out.append((*key, seq, ts, m, m - self.n + 1, events[end][0]))
        self.open.clear()
        if keep:
            self.open.put(keep)
        return out

    def next_deadline(self) -> int | None:
        events = self._open()
        return min(e[0] for e in events) + self.within if events else None
