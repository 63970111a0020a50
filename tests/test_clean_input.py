"""Jobs on input without faults, or with the largest values allowed."""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.plans import messages, ticks

NOW = dt.datetime(2026, 3, 1)


def write_ticks(spark, folder, *lines):
    rows = [(k, line, NOW) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, line string, arrival_time timestamp").write.parquet(
        f"{folder}/tick_lines.parquet")
    return str(folder)


def test_no_bad_tick_line_gives_an_empty_quarantine(spark, tmp_path):
    base = write_ticks(spark, tmp_path, "a,1", "b,2")
    assert ticks.quarantine_bad_tick_lines(spark, base).collect() == []


def test_no_bad_pair_gives_an_empty_quarantine(spark, tmp_path):
    rows = [(None, b"1,2", "pairs", 0, 0, NOW, 0)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp, timestampType int").write.parquet(
        f"{tmp_path}/message_log.parquet")
    assert messages.quarantine_bad_pair_lines(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("bad", [None, "3,x"])
def test_strict_pairs_come_whole_or_not_at_all(spark, tmp_path, bad):
    lines = [(0, "1,2"), (1, "+7,-0,x"), (2, "1,2")] + ([(3, bad)] if bad else [])
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{tmp_path}/pair_lines.parquet")
    typed = messages.parse_pairs_strict(spark, str(tmp_path))
    if bad:
        with pytest.raises(Exception, match="invalid pair line: '3,x'"):
            typed.collect()
    else:
        assert sorted(map(tuple, typed.collect())) == [(0, 1, 2), (1, 7, 0), (2, 1, 2)]


def test_extreme_times_have_windows_with_one_bound(spark, tmp_path):
    low, high = -2 ** 63, 2 ** 63 - 1
    base = write_ticks(spark, tmp_path, f"a,{high}", f"a,{low}", "a,4001")
    expected = {high: (high // 4000 * 4000, None), low: (None, (low // 4000 + 1) * 4000), 4001: (4000, 8000)}
    for job in (ticks.event_time_window_job, ticks.event_time_window_stream):
        found = {r["first_ts"]: (r["window_start"], r["window_end"]) for r in job(spark, base).collect()}
        assert found == expected
    assert ticks.drop_late_events(spark, base).collect() == []


def test_an_empty_second_field_stays_empty(spark, tmp_path):
    base = write_ticks(spark, tmp_path, "a,", "a", "a,7,x")
    found = {r["line_id"]: (r["ts_text"], r["ts"]) for r in ticks.cast_columns(spark, base).collect()}
    assert found == {0: ("", None), 1: (None, None), 2: ("7", 7)}


def write_pairs(spark, folder, first_offset, *payloads):
    rows = [(None, text.encode(), "pairs", 0, first_offset + k, NOW, 0) for k, text in enumerate(payloads)]
    (spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                 "timestamp timestamp, timestampType int")
     .coalesce(1).write.mode("append").parquet(f"{folder}/message_log.parquet"))


def test_totals_resume_with_the_files_added_since(spark, tmp_path):
    base, state = str(tmp_path), f"{tmp_path}/state"
    write_pairs(spark, base, 0, "1,10", "2,5", "bad")
    first = messages.resume_from_checkpoint(spark, base, state).collect()
    assert sorted(map(tuple, first)) == [(1, 1, 10), (2, 1, 5)]
    write_pairs(spark, base, 3, "1,7")
    again = messages.resume_from_checkpoint(spark, base, state).collect()
    assert sorted(map(tuple, again)) == [(1, 2, 17), (2, 1, 5)]


def test_invalid_lines_are_set_aside_before_averages_and_windows(spark, tmp_path):
    base = str(tmp_path)
    write_pairs(spark, base, 0, "1,10", "bad", "1,5")
    averages = messages.keyed_pair_average_job(spark, base, f"{base}/pairs_aside").collect()
    assert [tuple(r) for r in averages] == [(1, 0, 7)]
    aside = spark.read.parquet(f"{base}/pairs_aside").collect()
    assert [(r["offset"], r["payload"]) for r in aside] == [(1, "bad")]
    write_ticks(spark, base, "a,1", "b")
    assert ticks.event_time_window_job(spark, base, f"{base}/ticks_aside").count() == 1
    assert [r["line"] for r in spark.read.parquet(f"{base}/ticks_aside").collect()] == ["b"]
