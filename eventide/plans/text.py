"""Text jobs over `text_lines`: word counts, running counts, per-line
measures, processing-time windows and sessions.

Lines are tokenised with the rules of `eventide.functions.text`: runs of
ASCII whitespace for the batch jobs, single spaces for the streaming count.
Case, punctuation and Unicode are kept as they are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_single_space, split_tokens
from eventide.functions.time import floor_to, format_utc_millis
from eventide.operators.ordered import Ordering, sessions
from eventide.operators.user import count_keys
from eventide.session import scratch_path
from eventide.sources.tables import read_table
from eventide.streaming.jobs import table_stream
from eventide.streaming.merged_table import running_totals

_TOKENS_SQL = """
t AS (
  SELECT line_id, path, line_no, line, arrival_time,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[ \\t\\n\\r\\f\\v]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\r\\f\\v]+$', ''),
                                    '[ \\t\\n\\r\\f\\v]+') END AS tokens
  FROM text_lines)
"""


def _with_tokens_sql(body: str) -> str:
    return "WITH " + _TOKENS_SQL + body


def tokens_of(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: line_id, position (0-based), word."""
    return lines.select("line_id", F.posexplode(split_tokens("line")).alias("position", "word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token (partial aggregation per task)."""
    return (lines.select(F.explode(split_tokens("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def write_word_counts(counts: DataFrame, target: str) -> None:
    """One text line per word: word, tab, count; no header, no quoting."""
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string"))).write.mode(
        "errorifexists").text(target)


def read_word_counts(spark: SparkSession, target: str) -> DataFrame:
    lines = spark.read.text(target)
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("count"))


def file_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every distinct token in text files, one file or a folder of them."""
    return word_counts(spark.read.text(path).withColumnRenamed("value", "line"))


def batch_word_count_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Count every word of the landed lines, write word<TAB>count lines and
    return the written counts."""
    counts = word_counts(read_table(spark, base, "text_lines"))
    target = target or scratch_path(spark, "word_counts")
    write_word_counts(counts, target)
    return read_word_counts(spark, target)


BATCH_WORD_COUNT_SQL = _with_tokens_sql("""
SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM t) GROUP BY word
""")


WORD_ORDER = Ordering(["word"], ["arrival_time", "line_id", "position"], kind="timestamp")


def word_occurrences(lines: DataFrame) -> DataFrame:
    """Each word of each line, split on single spaces, as one more occurrence."""
    return lines.select("line_id", "arrival_time", F.posexplode(split_single_space("line")).alias(
        "position", "word")).withColumn("running_count", F.lit(1).cast("long"))


def streaming_word_count_job(spark: SparkSession, base: str, state: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Each word occurrence with the word's running total, in arrival order.

    The lines are read as a stream.  A call with the same folder `state` goes on
    from the totals of the last one and reads only the files added since; the
    result holds the words of all calls.  Without it a new folder is made.
    """
    out = running_totals(table_stream(spark, base, "text_lines", max_files),
                         state or scratch_path(spark, "running_words"), word_occurrences, WORD_ORDER,
                         ["running_count"])
    return out.select("line_id", "position", "word", "running_count")


STREAMING_WORD_COUNT_SQL = """
WITH t AS (
  SELECT line_id, arrival_time,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS tokens
  FROM text_lines),
u AS (SELECT line_id, arrival_time, unnest(tokens) AS word,
             generate_subscripts(tokens, 1) - 1 AS position FROM t)
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_time, line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM u
"""


def string_columns(spark: SparkSession, base: str, probe: str = "hello") -> DataFrame:
    """Per-line length, token count, first token, tokens joined with '|' and
    whether the first token equals `probe`."""
    lines = read_table(spark, base, "text_lines")
    tokens = split_tokens("line")
    first = F.get(tokens, 0)
    return lines.select("line_id", F.length("line").alias("n_chars"),
                        F.size(tokens).alias("n_tokens"), first.alias("first_token"),
                        F.array_join(tokens, "|").alias("joined"),
                        F.coalesce(first == probe, F.lit(False)).alias("is_hello"))


STRING_COLUMNS_SQL = _with_tokens_sql("""
SELECT line_id, CAST(length(line) AS INTEGER) AS n_chars, CAST(len(tokens) AS INTEGER) AS n_tokens,
       tokens[1] AS first_token, array_to_string(tokens, '|') AS joined,
       coalesce(tokens[1] = 'hello', false) AS is_hello
FROM t
""")


def collection_columns(spark: SparkSession, base: str) -> DataFrame:
    """Token arrays with their size, first and last element and a
    (path, line_no) tuple per line."""
    lines = read_table(spark, base, "text_lines")
    tokens = split_tokens("line")
    size = F.size(tokens)
    return lines.select("line_id", tokens.alias("tokens"), size.alias("size"),
                        F.get(tokens, 0).alias("first"),
                        F.get(tokens, size - 1).alias("last"),
                        F.struct("path", "line_no").alias("ref"))


COLLECTION_COLUMNS_SQL = _with_tokens_sql("""
SELECT line_id, tokens, CAST(len(tokens) AS INTEGER) AS size, tokens[1] AS first,
       tokens[len(tokens)] AS last, {'path': path, 'line_no': line_no} AS ref
FROM t
""")


def map_project(spark: SparkSession, base: str) -> DataFrame:
    """Every token paired with the count 1 and the constant key 'all'."""
    toks = tokens_of(read_table(spark, base, "text_lines"))
    return toks.select("line_id", "position", "word", F.lit(1).alias("one"),
                       F.lit("all").alias("bucket"))


MAP_PROJECT_SQL = _with_tokens_sql("""
SELECT line_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position,
       unnest(tokens) AS word, 1 AS one, 'all' AS bucket
FROM t
""")


def word_count_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per landed file."""
    lines = read_table(spark, base, "text_lines")
    return (lines.select("path", F.explode(split_tokens("line")).alias("word"))
            .groupBy("path", "word").agg(F.count(F.lit(1)).alias("count")))


WORD_COUNT_BY_FILE_SQL = _with_tokens_sql("""
SELECT path, word, count(*) AS count
FROM (SELECT path, unnest(tokens) AS word FROM t) GROUP BY 1, 2
""")


def frequent_words(lines: DataFrame, support: float = 0.005) -> DataFrame:
    """Words whose share of all tokens is at least `support`, with counts.

    Counts are exact (a partial aggregate per task, then one shuffle of
    distinct words), which is within any error bound an approximate answer
    allows; the token total is a scalar aggregate over the lines.
    """
    total = lines.select(F.sum(F.size(split_tokens("line")))).first()[0] or 0
    counts = word_counts(lines)
    return counts.where(F.col("count") >= F.lit(support * total)).select(
        "word", F.col("count").alias("est_count"))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """The most frequent words (at least 0.5% of all tokens)."""
    return frequent_words(read_table(spark, base, "text_lines"))


def stamp_and_bucket(lines: DataFrame) -> DataFrame:
    """Stamp each line with its arrival time as text and a bucket '0'-'4'."""
    return lines.withColumn("stamp", format_utc_millis(F.unix_millis("arrival_time"))).withColumn(
        "bucket", (F.col("line_id") % 5).cast("string"))


def processing_time_windows(lines: DataFrame, width_s: int = 5) -> DataFrame:
    """Lines per bucket in epoch-aligned windows of arrival time, with the
    lines rendered and concatenated in arrival order."""
    rendered = F.concat("line", F.lit("..."), "stamp", F.lit("..."), "bucket")
    w = stamp_and_bucket(lines).select(
        "bucket", floor_to(F.unix_micros("arrival_time"), width_s * 1_000_000).alias("_start"),
        F.struct(F.col("arrival_time").alias("t"), F.col("line_id").alias("i"), rendered.alias("r")).alias("_line"))
    agg = w.groupBy("bucket", "_start").agg(F.count(F.lit(1)).alias("count"),
                                            F.collect_list("_line").alias("_lines"))
    return agg.select(
        "bucket", F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + width_s * 1_000_000).alias("window_end"),
        "count",
        F.array_join(F.transform(F.array_sort("_lines"), lambda x: x["r"]), "").alias("lines"))


def processing_time_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Lines gathered per bucket in 5 s processing-time windows."""
    return processing_time_windows(read_table(spark, base, "text_lines"))


PROCESSING_TIME_WINDOW_SQL = """
WITH w AS (
  SELECT CAST(line_id % 5 AS VARCHAR) AS bucket,
         make_timestamp((epoch_us(arrival_time) // 5000000) * 5000000) AS window_start,
         arrival_time, line_id,
         line || '...' || strftime(arrival_time, '%Y-%m-%d %H:%M:%S.%g') || '...'
           || CAST(line_id % 5 AS VARCHAR) AS r
  FROM text_lines)
SELECT bucket, window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS count,
       string_agg(r, '' ORDER BY arrival_time, line_id) AS lines
FROM w GROUP BY 1, 2
"""


def line_sessions(lines: DataFrame, gap_s: int = 10) -> DataFrame:
    """Sessions of identical lines in arrival time, closed by more than
    `gap_s` seconds of silence."""
    gap_us = gap_s * 1_000_000
    l = lines.select("line", "line_id", F.unix_micros("arrival_time").alias("_t"))
    o = Ordering(["line"], ["_t", "line_id"], width_ms=60_000_000)
    numbered = sessions(l, o, "_t", gap_us, name="_session")
    agg = (numbered.groupBy("line", "_session")
           .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                F.count(F.lit(1)).alias("count")))
    return agg.select("line", F.timestamp_micros("_first").alias("session_start"),
                      F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"), "count",
                      (F.col("count") * F.length("line")).alias("total_length"))


def session_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Processing-time sessions per identical line with their total length."""
    return line_sessions(read_table(spark, base, "text_lines"))


SESSION_WINDOW_SQL = """
WITH f AS (
  SELECT line, line_id, epoch_us(arrival_time) AS t,
         lag(epoch_us(arrival_time)) OVER (PARTITION BY line ORDER BY arrival_time, line_id)
           AS prev_t
  FROM text_lines),
s AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR t - prev_t > 10000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY line ORDER BY t, line_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f)
SELECT line, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 10000000)
         AS session_end, count(*) AS count, count(*) * length(line) AS total_length
FROM s GROUP BY line, session
"""


# ------------------------------------------------------- normalized words


def clean_word(token: str) -> str:
    """A token without punctuation at its ends, in lower case and composed form."""
    start, end = 0, len(token)
    while start < end and unicodedata.category(token[start])[0] == "P":
        start += 1
    while start < end and unicodedata.category(token[end - 1])[0] == "P":
        end -= 1
    return unicodedata.normalize("NFC", token[start:end].lower())


def normalized_word_count(spark: SparkSession, base: str, split: Callable[[str], Iterable[str]] = str.split,
                          key_of: Callable[[str], str] = clean_word) -> DataFrame:
    """Words counted after cleaning, so that case, punctuation and Unicode
    spelling don't split a word's count.  Both functions are the caller's choice."""
    return count_keys(read_table(spark, base, "text_lines"), "line", split, key_of).withColumnRenamed("key", "word")
