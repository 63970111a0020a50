"""Round trips through the file, topic and list writers."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import list_store
from list_store import FileListStore
from pyspark import cloudpickle
from pyspark.sql import functions as F

from eventide.plans.actions import list_positions
from eventide.plans.people import csv_table_changelog, kafka_csv_records, kafka_json_records
from eventide.plans.orders import unpaid_order_alert_job
from eventide.plans.text import file_word_counts, read_word_counts, word_counts, write_word_counts
from eventide.sources.files import PEOPLE_SCHEMA, read_csv_table, write_csv_table
from eventide.sources.messages import csv_people
from eventide.sources.sinks import push_to_lists

# Made-up people rows chosen to stress quoting: commas, quotes, line breaks,
# blanks, empty and null names, Unicode and extreme ages.
ODD_PEOPLE = [
    ("Ana", 30), ("Ana", 30), ("O'Brien, Pat", 41), ('say "hi"', 5), ("two\nlines", 7),
    ("  padded  ", -1), ("", 20), (None, 200), ("Zoë 山田", None), (None, None), ("a\rb", 1),
]


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="eventide-sink-")


def test_csv_table_round_trip(spark):
    df = spark.createDataFrame(ODD_PEOPLE, PEOPLE_SCHEMA)
    folder = os.path.join(_tmp(), "people")
    write_csv_table(df, folder)
    back = read_csv_table(spark, folder, PEOPLE_SCHEMA).collect()
    assert Counter(map(tuple, back)) == Counter(ODD_PEOPLE)
    changes = csv_table_changelog(spark, folder, "people_roundtrip").collect()
    assert all(r.is_add for r in changes) and len(changes) == len(ODD_PEOPLE)


def test_csv_messages_parse_back(spark):
    df = spark.createDataFrame(ODD_PEOPLE, PEOPLE_SCHEMA)
    msgs = kafka_csv_records(df, "people_out")
    assert msgs.columns == ["key", "value", "topic"]
    back = msgs.select(csv_people("value").alias("p")).select("p.name", "p.age").collect()
    assert Counter(map(tuple, back)) == Counter(ODD_PEOPLE)
    empty = [bytes(r.value) for r in msgs.where(F.col("value") == F.encode(F.lit('"",20'),
                                                                           "UTF-8")).collect()]
    assert empty == [b'"",20']


def test_json_messages_parse_back(spark):
    df = spark.createDataFrame(ODD_PEOPLE, PEOPLE_SCHEMA)
    values = [json.loads(bytes(r.value).decode("utf-8")) for r in
              kafka_json_records(df, "t").collect()]
    assert Counter((v.get("name"), v.get("age")) for v in values) == Counter(ODD_PEOPLE)
    assert {"age": 200} in values


def test_word_count_file_round_trip(spark):
    lines = spark.createDataFrame([("hello boy",), ("hello girl",), ("hello you are right",)],
                                  "line string")
    target = os.path.join(_tmp(), "counts")
    write_word_counts(word_counts(lines), target)
    raw = sorted(open(os.path.join(target, f)).read() for f in os.listdir(target)
                 if f.startswith("part-"))
    assert "hello\t3\n" in "".join(raw)
    got = {r.word: r["count"] for r in read_word_counts(spark, target).collect()}
    assert got == {"hello": 3, "boy": 1, "girl": 1, "you": 1, "are": 1, "right": 1}


def test_list_push_matches_positions(spark):
    rows = [(1, "a", 1, 10), (1, "b", 2, 11), (1, "c", 3, 12), (2, "x", 1, 13),
            (2, "y", 1, 14), (3, None, 5, 15)]
    df = spark.createDataFrame(rows, "user_id long, action string, ts long, event_seq long")
    cloudpickle.register_pickle_by_value(list_store)
    store = FileListStore(os.path.join(_tmp(), "lists"))
    push_to_lists(df.where(F.col("action").isNotNull()), key=F.col("user_id").cast("string"),
                  value="action", order=["ts", "event_seq"], client_factory=store, batch=2)
    lists = store.lists()
    assert lists == {"1": ["c", "b", "a"], "2": ["y", "x"]}
    expected = {}
    for r in list_positions(df).collect():
        expected.setdefault(r.list_key, {})[r.position] = r.action
    assert {k: [v[i] for i in sorted(v)] for k, v in expected.items()} == lists


def test_pair_average_quarantine(spark, data_root):
    from eventide.plans.messages import keyed_pair_average_job

    base = os.path.join(data_root, "sf0.001")
    target = os.path.join(_tmp(), "quarantine")
    averages = keyed_pair_average_job(spark, base, quarantine=target)
    assert averages.count() > 0
    bad = spark.read.parquet(target)
    assert bad.columns == ["topic", "partition", "offset", "payload", "reason", "batch"]
    assert bad.count() > 0 and bad.where("reason IS NULL").count() == 0


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("hello boy\nhello\n")
    (tmp_path / "b.txt").write_text("boy\n")
    assert dict(file_word_counts(spark, str(tmp_path)).collect()) == {"hello": 2, "boy": 2}


def test_order_alerts_arrive_as_two_outputs(spark, tmp_path):
    rows = [(1, 7, "create", 0, 5.0), (2, 7, "pay", 9, 5.0), (3, 8, "create", 0, None)]
    spark.createDataFrame(rows, "event_seq long, order_id long, state string, ts long, amount double").write.parquet(
        f"{tmp_path}/order_events.parquet")
    alerts = unpaid_order_alert_job(spark, str(tmp_path), f"{tmp_path}/alerts").collect()
    assert sorted((r.order_id, r.status, r.pay_ts, r.timeout_ts) for r in alerts) == [
        (7, "paid", 9, None), (8, "timeout", None, 600_000)]
    for status, order_id in (("paid", 7), ("timeout", 8)):
        assert [r.order_id for r in spark.read.parquet(f"{tmp_path}/alerts/status={status}").collect()] == [order_id]
