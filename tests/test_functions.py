"""Tokenising, record validation and UTC time rendering."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from eventide.functions.parsing import with_pair, with_tick
from eventide.functions.text import split_fields, split_single_space, split_tokens
from eventide.functions.time import format_utc_millis, utc_day
from eventide.sources.messages import json_people


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x"))).first()[0]


@pytest.mark.parametrize("line,tokens", [
    (" a b ", ["", "a", "b"]),
    ("", [""]),
    ("  ", []),
    ("a\tb\nc\x0bd\x0ce\rf", ["a", "b", "c", "d", "e", "f"]),
    ("a b　c", ["a b　c"]),
    ("x  y", ["x", "y"]),
])
def test_whitespace_tokens(spark, line, tokens):
    assert _one(spark, split_tokens, line) == tokens


@pytest.mark.parametrize("line,tokens", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
])
def test_single_space_tokens(spark, line, tokens):
    assert _one(spark, split_single_space, line) == tokens


@pytest.mark.parametrize("text,fields", [
    ("1,2,,", ["1", "2"]), (",,", []), ("", [""]), (",5", ["", "5"]), ("1,,2", ["1", "", "2"]),
])
def test_fields(spark, text, fields):
    assert _one(spark, split_fields, text) == fields


@pytest.mark.parametrize("text,expected", [
    ("1,3,9", (1, 3, None)),
    ("-7,+8", (-7, 8, None)),
    ("7,x", (None, None, "not_integer")),
    ("7", (None, None, "missing_field")),
    ("7,", (None, None, "missing_field")),
    ("1, 3", (None, None, "not_integer")),
    ("1,3\r", (None, None, "not_integer")),
    ("1.5,3", (None, None, "not_integer")),
    ("1;3", (None, None, "missing_field")),
    ("99999999999999999999,1", (None, None, "out_of_range")),
    ("9223372036854775807,-9223372036854775808", (2**63 - 1, -(2**63), None)),
])
def test_pair_validation(spark, text, expected):
    df = with_pair(spark.createDataFrame([(text,)], "x string"), "x", "p")
    assert tuple(df.first().p) == expected


@pytest.mark.parametrize("line,expected", [
    ("0001,1586489566000", ("0001", 1586489566000, None)),
    (",1586489566000", (None, None, "empty_key")),
    ("01,12.5", (None, None, "not_integer")),
    ("01", (None, None, "missing_field")),
    ("01,1,extra", ("01", 1, None)),
])
def test_tick_validation(spark, line, expected):
    df = with_tick(spark.createDataFrame([(line,)], "line string"), "line", "t")
    assert tuple(df.first().t) == expected


def test_utc_rendering_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        row = spark.createDataFrame([(1586489566123,)], "ms long").select(
            format_utc_millis("ms").alias("t"), utc_day("ms").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.t == "2020-04-10 03:32:46.123"
    assert row.d.isoformat() == "2020-04-10"


def test_long_runs_of_blanks_split_quickly(spark):
    line = "a" + " " * 100_000 + "b"
    started = time.monotonic()
    assert _one(spark, split_tokens, line) == ["a", "b"]
    assert time.monotonic() - started < 10


@pytest.mark.parametrize("payload,expected", [
    ('{"name": "ann", "age": 3}', ("ann", 3, True)),
    (' {"age": 3, "name": "ann"} ', ("ann", 3, True)),
    ('{"name": "ann", "age": 3} junk', (None, None, False)),
    ('{"name": "ann", "age": 3} {"name": "bo", "age": 4}', (None, None, False)),
    ('{"name": "ann", "age": 3}, {"name": "bo", "age": 4}', (None, None, False)),
    ('{"name": "ann", "age": 3}]', (None, None, False)),
    ('{"name": "ann", "age": 3}}', (None, None, False)),
    ("", (None, None, False)),
])
def test_a_message_is_exactly_one_object(spark, payload, expected):
    assert tuple(_one(spark, json_people, payload.encode(), "binary")) == expected
