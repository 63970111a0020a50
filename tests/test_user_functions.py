"""User mappings and flat maps give the built-in answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.text import split_tokens
from eventide.operators.user import flat_map, vectorized


def test_flat_map_tokenizer_matches_builtin(spark):
    lines = spark.createDataFrame([(1, "hello boy"), (2, " a  b"), (3, ""), (4, "  ")],
                                  "line_id long, line string")

    def tokens(rec):
        text = rec["line"]
        parts = text.split() if text.strip() else ([""] if text == "" else [])
        if text[:1].isspace() and text.strip():
            parts = [""] + parts
        return [(rec["line_id"], i, w) for i, w in enumerate(parts)]

    got = sorted(map(tuple, flat_map(lines, tokens,
                                     "line_id long, position int, word string").collect()))
    want = sorted(map(tuple, lines.select("line_id", F.posexplode(split_tokens("line"))
                                          .alias("position", "word")).collect()))
    assert got == want


def test_vectorized_key_function_in_group_by(spark):
    df = spark.createDataFrame([("Ana",), ("ana",), ("Bo",)], "name string")
    lower = vectorized(lambda s: s.str.lower(), "string")
    got = sorted(map(tuple, df.groupBy(lower("name").alias("k")).count().collect()))
    assert got == [("ana", 2), ("bo", 1)]
