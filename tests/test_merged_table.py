"""Jobs that keep their state in merged tables give one run's rows however the input comes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.plans import actions, messages, orders, text
from eventide.streaming.merged_table import MergedTable, folders_of
from helpers import norm


def test_folders_cover_each_batch_once():
    for n in range(70):
        covered = [k for m in folders_of(n) for k in range(m - (m & -m) + 1, m + 1)]
        assert sorted(covered) == list(range(1, n + 1))
        assert len(folders_of(n)) <= max(n, 1).bit_length()


def sums(path):
    return MergedTable(path, "key long, n long", lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")))


def test_repeated_and_interrupted_batches_count_once(spark, tmp_path):
    table = sums(str(tmp_path / "sums"))
    assert table.batches(spark) == 0 and table.current(spark).collect() == []
    for batch_id in range(7):
        rows = spark.createDataFrame([(1, 1), (batch_id, 10)], "key long, n long")
        if batch_id % 3 == 1:  # a first run that stopped after it had written other rows
            table.add(rows.limit(1), batch_id)
        table.add(rows, batch_id)
    (tmp_path / "sums" / "8").mkdir()  # a batch that was interrupted while it wrote
    assert table.batches(spark) == 7
    assert dict(table.current(spark).collect()) == {1: 17, **{k: 10 for k in (0, 2, 3, 4, 5, 6)}}
    assert dict(table.before(spark, 2).collect()) == {0: 10, 1: 12}


def rows_of(df):
    return sorted((tuple(map(norm, row)) for row in df.collect()), key=repr)


@pytest.mark.parametrize("job,name,in_order", [
    (orders.order_current_state, "order_events", False),
    (actions.open_visit_state, "user_actions", False),
    (messages.resume_from_checkpoint, "message_log", False),
    (messages.kafka_running_total_job, "message_log", True),
    (text.streaming_word_count_job, "text_lines", True),
    (messages.keyed_pair_average_job, "message_log", True),
    (messages.buffered_group_release, "message_log", True),
])
def test_stopping_and_splitting_give_the_same_rows(spark, data_root, tmp_path, job, name, in_order):
    table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(1500)
    if in_order:  # the log is added to at its end
        order = ["timestamp", "partition", "offset"] if name == "message_log" else ["arrival_time", "line_id"]
        rows = table.orderBy(*order).collect()
    else:
        rows = table.collect()
        random.Random(2).shuffle(rows)
    whole = str(tmp_path / "whole")
    spark.createDataFrame(rows, table.schema).write.parquet(f"{whole}/{name}.parquet")
    expected = rows_of(job(spark, whole))
    assert expected
    split, state = str(tmp_path / "split"), str(tmp_path / "state")
    ends = [0, 300, 301, 900, len(rows)]
    for run, parts in enumerate([(0, 1), (2,), (3,)]):
        for part in parts:
            (spark.createDataFrame(rows[ends[part]:ends[part + 1]], table.schema).coalesce(1)
             .write.mode("append").parquet(f"{split}/{name}.parquet"))
        found = rows_of(job(spark, split, state=state, max_files=1))
    assert found == expected
    assert rows_of(job(spark, split, state=state)) == expected  # nothing new
