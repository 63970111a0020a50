"""Typed parsing of delimited text records, as Spark column expressions.

Record rules shared by the pair, tick and people jobs:

* a payload is split on ',' with trailing empty fields dropped;
* an integer field is an optional sign followed by ASCII digits only (no
  blanks, decimal point or carriage return) that fits a signed 64-bit value;
* the checks run in a fixed order so every rejected record gets one reason.

Everything is a built-in expression so parsing stays inside whole-stage code
generation; `try_cast` turns overflow into null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import split_fields

# Optional sign then digits, anchored at the very end of the text (\z, so a
# trailing line break does not slip through as `$` would allow).
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"

# Rejection reasons, in the order the checks run.
NOT_TEXT = "not_text"
MISSING_FIELD = "missing_field"
EMPTY_KEY = "empty_key"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(text: Column) -> Column:
    """True when `text` is sign-and-digits only (null for null input)."""
    return text.rlike(INTEGER_PATTERN)


def parse_long(text: Column) -> Column:
    """Strict 64-bit integer: null unless sign-and-digits and in range."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def decode_utf8(payload: str | Column) -> Column:
    """Binary payload as text (bytes are kept; check with `is_utf8`)."""
    return _col(payload).cast("string")


def is_utf8(text: Column) -> Column:
    """True when the text holds valid UTF-8 bytes."""
    return F.call_function("is_valid_utf8", text)


def with_pair(df: DataFrame, text: str, out: str = "pair") -> DataFrame:
    """Validate a `key,value` text column; add `out` = struct(key, value, reason).

    `reason` is null for a valid record; key and value are null otherwise.
    The split runs once per row: intermediate columns are added in steps so
    the optimizer does not copy the split into every field expression.
    """
    d = df.withColumn("_pf", split_fields(text))
    d = d.withColumn("_p0", F.get("_pf", 0)).withColumn("_p1", F.get("_pf", 1))
    d = d.withColumn("_pk", F.col("_p0").try_cast("bigint")).withColumn(
        "_pv", F.col("_p1").try_cast("bigint"))
    reason = (F.when(F.size("_pf") < 2, F.lit(MISSING_FIELD))
              .when(~is_integer_text(F.col("_p0")) | ~is_integer_text(F.col("_p1")),
                    F.lit(NOT_INTEGER))
              .when(F.col("_pk").isNull() | F.col("_pv").isNull(), F.lit(OUT_OF_RANGE)))
    d = d.withColumn("_pr", reason)
    ok = F.col("_pr").isNull()
    d = d.withColumn(out, F.struct(F.when(ok, F.col("_pk")).alias("key"),
                                   F.when(ok, F.col("_pv")).alias("value"),
                                   F.col("_pr").alias("reason")))
    return d.drop("_pf", "_p0", "_p1", "_pk", "_pv", "_pr")


def with_pair_payload(df: DataFrame, payload: str = "value", out: str = "pair") -> DataFrame:
    """Validate a binary message payload as a pair; add `out` =
    struct(key, value, reason, text), with reason 'not_text' for bytes that
    are not UTF-8."""
    d = df.withColumn("_ptext", decode_utf8(payload))
    d = d.withColumn("_putf8", is_utf8(F.col("_ptext")))
    d = with_pair(d, "_ptext", "_pchk")
    utf8 = F.col("_putf8")
    d = d.withColumn(out, F.struct(
        F.when(utf8, F.col("_pchk.key")).alias("key"),
        F.when(utf8, F.col("_pchk.value")).alias("value"),
        F.when(~utf8, F.lit(NOT_TEXT)).otherwise(F.col("_pchk.reason")).alias("reason"),
        F.when(utf8, F.col("_ptext")).alias("text")))
    return d.drop("_ptext", "_putf8", "_pchk")


def with_tick(df: DataFrame, line: str = "line", out: str = "tick") -> DataFrame:
    """Validate a `key,ts` tick line; add `out` = struct(key, ts, reason)."""
    d = df.withColumn("_tf", split_fields(line))
    d = d.withColumn("_t0", F.get("_tf", 0)).withColumn("_t1", F.get("_tf", 1))
    d = d.withColumn("_tts", F.col("_t1").try_cast("bigint"))
    reason = (F.when(F.size("_tf") < 2, F.lit(MISSING_FIELD))
              .when(F.col("_t0") == "", F.lit(EMPTY_KEY))
              .when(~is_integer_text(F.col("_t1")), F.lit(NOT_INTEGER))
              .when(F.col("_tts").isNull(), F.lit(OUT_OF_RANGE)))
    d = d.withColumn("_tr", reason)
    ok = F.col("_tr").isNull()
    d = d.withColumn(out, F.struct(F.when(ok, F.col("_t0")).alias("key"),
                                   F.when(ok, F.col("_tts")).alias("ts"),
                                   F.col("_tr").alias("reason")))
    return d.drop("_tf", "_t0", "_t1", "_tts", "_tr")


def explode_valid(df: DataFrame, checked: str, keep: list[str], fields: list[str]) -> DataFrame:
    """Rows whose `checked` struct has a null reason, with `fields` of it.

    Written as a zero-or-one-element flat map rather than a filter: a filter
    on the struct would be pushed below the projection that builds it and
    re-evaluate the whole validation inside the predicate, while a generator
    consumes the struct computed once.
    """
    one = F.filter(F.array(F.col(checked)), lambda x: x["reason"].isNull())
    out = df.select(*keep, F.inline(one))
    return out.select(*keep, *fields)
