"""Topic jobs over `message_log`: pair parsing, keyed running state,
buffered release, quarantine, CSV and JSON people tables, and routing.

Pair records come from topic 'pairs' with `key,value` payloads; validation
rules live in `eventide.functions.parsing`.  Per-key order of records is
(timestamp, partition, offset), i.e. produce time with the log position
breaking ties; per-shard order is the offset within a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import explode_valid, with_pair
from eventide.operators.changelog import append_changes
from eventide.operators.ordered import Ordering, prefix_sums
from eventide.session import scratch_path
from eventide.sources.messages import csv_people, json_people, topic_records, with_pairs
from eventide.sources.tables import read_table
from eventide.streaming.jobs import table_stream
from eventide.streaming.merged_table import MergedTable, process_added, running_totals

KEY_ORDER = Ordering(["key"], ["timestamp", "partition", "offset"], kind="timestamp")
# Shard order: offsets within a partition; blocks of 100,000 offsets.
SHARD_ORDER = Ordering(["partition"], ["offset"], width_ms=100_000)

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def pair_messages(spark: SparkSession, base: str) -> DataFrame:
    """Records of topic 'pairs' with their validated `pair` struct."""
    return with_pairs(topic_records(read_table(spark, base, "message_log"), "pairs"))


def valid_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Valid pair records as (partition, offset, timestamp, key, value)."""
    return explode_valid(pair_messages(spark, base), "pair",
                         ["partition", "offset", "timestamp"], ["key", "value"])


_PAIRS_SQL = """
p AS (
  SELECT "partition", "offset", "timestamp", value AS payload,
         decode(value) AS txt FROM message_log WHERE topic = 'pairs'),
f AS (
  SELECT *, CASE WHEN regexp_replace(txt, ',+$', '') = '' AND txt <> '' THEN []
                 ELSE string_split(regexp_replace(txt, ',+$', ''), ',') END AS fields
  FROM p),
v AS (
  SELECT *, CASE
      WHEN len(fields) < 2 THEN 'missing_field'
      WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+')
        OR NOT regexp_full_match(fields[2], '[+-]?[0-9]+') THEN 'not_integer'
      WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL OR TRY_CAST(fields[2] AS BIGINT) IS NULL
        THEN 'out_of_range'
    END AS reason
  FROM f),
pairs AS (
  SELECT "partition", "offset", "timestamp", payload, txt, reason,
         CASE WHEN reason IS NULL THEN CAST(fields[1] AS BIGINT) END AS key,
         CASE WHEN reason IS NULL THEN CAST(fields[2] AS BIGINT) END AS value
  FROM v)
"""


def _with_pairs_sql(body: str) -> str:
    return "WITH " + _PAIRS_SQL + body


# ----------------------------------------------------------- parse pairs


def parse_pairs_strict(spark: SparkSession, base: str) -> DataFrame:
    """Typed pairs of `pair_lines`; the job fails, quoting a line, if any is invalid.

    The check is a filter, which Spark cannot prune away, so any action on
    the result fails rather than returning partial rows.
    """
    p = with_pair(read_table(spark, base, "pair_lines"), "line")
    ok = F.col("pair.reason").isNull()
    guard = F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit("invalid pair line: '"), F.coalesce("line", F.lit("")),
        F.lit("' ("), F.col("pair.reason"), F.lit(")"))).cast("boolean"))
    return p.where(guard).select("line_id", F.col("pair.key").alias("key"),
                                 F.col("pair.value").alias("value"))


PARSE_PAIRS_STRICT_SQL = """
SELECT line_id, CAST(string_split(line, ',')[1] AS BIGINT) AS key,
       CAST(string_split(line, ',')[2] AS BIGINT) AS value
FROM pair_lines
"""


def parse_pairs_default(spark: SparkSession, base: str) -> DataFrame:
    """Typed pairs; an invalid line becomes (0, 0) whole and is kept."""
    p = pair_messages(spark, base)
    return p.select("partition", "offset",
                    F.coalesce(F.col("pair.key"), F.lit(0).cast("long")).alias("key"),
                    F.coalesce(F.col("pair.value"), F.lit(0).cast("long")).alias("value"),
                    F.col("pair.reason").isNull().alias("valid"))


PARSE_PAIRS_DEFAULT_SQL = _with_pairs_sql("""
SELECT "partition", "offset", coalesce(key, 0) AS key, coalesce(value, 0) AS value,
       reason IS NULL AS valid FROM pairs
""")


# ------------------------------------------------------------------ math


def checked_add(a: Column, b: Column) -> Column:
    """64-bit addition that raises on overflow whatever the ANSI setting."""
    exact = a.cast("decimal(20,0)") + b.cast("decimal(20,0)")
    return F.when((exact < LONG_MIN) | (exact > LONG_MAX),
                  F.raise_error(F.lit("long overflow in key + value")).cast("long")
                  ).otherwise(exact.cast("long"))


def math_columns(spark: SparkSession, base: str) -> DataFrame:
    """Integer arithmetic on valid pair values."""
    v = valid_pairs(spark, base)
    return v.select(
        "partition", "offset", "key", "value",
        F.expr("value div 2").alias("half"),
        (F.col("value") % 2).alias("rem"),
        F.greatest(F.col("value"), F.lit(0).cast("long")).alias("floor_zero"),
        (F.col("value") > 0).alias("positive"),
        checked_add(F.col("key"), F.col("value")).alias("key_plus_value"))


MATH_COLUMNS_SQL = _with_pairs_sql("""
SELECT "partition", "offset", key, value,
       CAST(trunc(value / 2) AS BIGINT) AS half, value % 2 AS rem,
       greatest(value, 0) AS floor_zero, value > 0 AS positive,
       key + value AS key_plus_value
FROM pairs WHERE reason IS NULL
""")


def split_even_odd_job(spark: SparkSession, base: str, branch: str = "even") -> DataFrame:
    """Tag each valid pair value 'even' or 'odd' and keep one branch."""
    v = valid_pairs(spark, base)
    tags = F.array(F.when(F.col("value") % 2 == 0, F.lit("even")).otherwise(F.lit("odd")))
    tagged = v.select("partition", "offset", "key", "value", tags.alias("tags"))
    return tagged.where(F.array_contains("tags", branch))


SPLIT_EVEN_ODD_SQL = _with_pairs_sql("""
SELECT "partition", "offset", key, value, ['even'] AS tags
FROM pairs WHERE reason IS NULL AND value % 2 = 0
""")


# ------------------------------------------------------- keyed running


def rolling_sum_job(spark: SparkSession, base: str) -> DataFrame:
    """Each key's rolling sum of values after every valid record."""
    v = valid_pairs(spark, base)
    out = prefix_sums(v, KEY_ORDER, {"rolling_sum": F.col("value")})
    return out.select("partition", "offset", "key", "value", "rolling_sum")


ROLLING_SUM_SQL = _with_pairs_sql("""
SELECT "partition", "offset", key, value,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_sum
FROM pairs WHERE reason IS NULL
""")


def lenient_pairs(messages: DataFrame) -> DataFrame:
    """Every record of topic 'pairs'; an invalid one has key 0 and value 0."""
    # coalesce with a literal makes the key non-nullable, so the optimizer
    # infers no null filter on it that would repeat the parse in a predicate.
    return with_pairs(topic_records(messages, "pairs")).select(
        "partition", "offset", "timestamp",
        F.coalesce(F.col("pair.key"), F.lit(0).cast("long")).alias("key"),
        F.coalesce(F.col("pair.value"), F.lit(0).cast("long")).alias("value"))


def per_key_totals(pairs: DataFrame) -> DataFrame:
    """Per-key count and 64-bit sum of values (partial aggregation)."""
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("count"),
                                    F.sum("value").alias("total"))


def pair_totals_table(path: str) -> MergedTable:
    """Each key's count and sum so far."""
    return MergedTable(path, "key long, count long, total long", lambda rows: rows.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")))


def kafka_running_total_job(spark: SparkSession, base: str, state: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Lenient pairs (invalid -> key 0, value 0) with each key's running
    count and total after every record.

    The topic is read as a stream.  A call with the same folder `state` goes on
    from the totals of the last one and reads only the files added since; the
    result holds the records of all calls.  Without it a new folder is made.
    """
    out = running_totals(
        table_stream(spark, base, "message_log", max_files), state or scratch_path(spark, "running_totals"),
        lambda rows: lenient_pairs(rows).withColumn("count", F.lit(1).cast("long")).withColumnRenamed(
            "value", "total"), KEY_ORDER, ["count", "total"])
    return out.select("partition", "offset", "key", "count", "total")


KAFKA_RUNNING_TOTAL_SQL = _with_pairs_sql("""
, l AS (SELECT "partition", "offset", "timestamp", coalesce(key, 0) AS key,
               coalesce(value, 0) AS value FROM pairs)
SELECT "partition", "offset", key, count(*) OVER w AS count,
       CAST(sum(value) OVER w AS BIGINT) AS total
FROM l WINDOW w AS (PARTITION BY key ORDER BY "timestamp", "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")


def in_groups(records: DataFrame, order: Ordering, n: int, earlier: DataFrame | None = None) -> DataFrame:
    """Number each key's records in groups of `n` (`group_no`); `released` tells whole groups.

    `earlier` has the key and the `count` of records released before; that
    count is one more row at the start of the key's order.  Positions and the
    key's last one come from one balanced scan.
    """
    rows = records.withColumn("count", F.lit(1).cast("long"))
    if earlier is not None:
        rows = rows.unionByName(earlier, allowMissingColumns=True)
    placed = prefix_sums(rows, order, {"_pos": F.col("count")}, key_totals=True)
    total = F.col("_pos_total")
    return (placed.where(F.col(order.order[-1]).isNotNull())
            .withColumn("group_no", F.expr(f"(_pos - 1) div {n}"))
            .withColumn("released", F.col("_pos") <= total - F.pmod(total, F.lit(n)))
            .drop("_pos", "_pos_total", "count"))


def release_in_groups(records: DataFrame, shard: str, order: Ordering, n: int) -> DataFrame:
    """Records released only in full groups of `n` per shard; the rows of the
    last, unfinished group are held back."""
    return in_groups(records, order, n).where("released").drop("released")


def group_averages(released: DataFrame) -> DataFrame:
    """Average value of each released group of a key, truncated toward zero."""
    total = F.sum(F.col("value").cast("decimal(20,0)"))
    return (released.groupBy("key", "group_no").agg(total.alias("_sum"), F.count(F.lit(1)).alias("_n"))
            .select("key", "group_no", F.expr("cast(_sum div _n as bigint)").alias("average")))


def pair_averages(pairs: DataFrame, size: int = 2) -> DataFrame:
    """Average of every `size` consecutive values of a key; an unfinished last group gives nothing."""
    return group_averages(release_in_groups(
        pairs.select("partition", "offset", "timestamp", "key", "value"), "key", KEY_ORDER, size))


def released_pairs(spark: SparkSession, base: str, state: str, order: Ordering, n: int,
                   quarantine: str | None = None, max_files: int | None = None) -> DataFrame:
    """Valid pairs that a stream of the topic has released in full groups of `n` per key of `order`.

    The folder `state` holds the released records, those that wait for their
    group to fill up, and the counts per key.  A call with the same folder goes
    on from the last one with the files added since.  Files are taken to be
    added in the order of the log.  Invalid records go to `quarantine`.
    """
    key, = order.key
    counts = MergedTable(f"{state}/counts", f"{key} {'int' if key == 'partition' else 'long'}, count long",
                         lambda rows: rows.groupBy(key).agg(F.sum("count").alias("count")))
    columns = ("partition int, offset long, timestamp timestamp, key long, value long, "
               "group_no long, released boolean")

    def written(session: SparkSession, folder: str) -> DataFrame:
        return session.read.schema(columns).parquet(f"{state}/records{folder}")

    def step(messages: DataFrame, batch_id: int) -> None:
        session = messages.sparkSession
        if quarantine:
            (split_pair_messages(messages).where(F.col("outcome") == "rejected")
             .select(F.lit("pairs").alias("topic"), "partition", "offset", "payload", "reason")
             .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        pairs = explode_valid(with_pairs(topic_records(messages, "pairs")), "pair",
                              ["partition", "offset", "timestamp"], ["key", "value"])
        if batch_id:
            waiting = written(session, f"/batch={batch_id - 1}").where("not released")
            pairs = pairs.unionByName(waiting.select(*pairs.columns))
        grouped = in_groups(pairs, order, n, counts.before(session, batch_id))
        (grouped.select("partition", "offset", "timestamp", "key", "value", "group_no", "released")
         .write.mode("overwrite").partitionBy("released").parquet(f"{state}/records/batch={batch_id}"))
        released = written(session, f"/batch={batch_id}").where("released")
        counts.add(released.groupBy(key).agg(F.count(F.lit(1)).alias("count")), batch_id)

    process_added(table_stream(spark, base, "message_log", max_files), f"{state}/checkpoint", step)
    return written(spark, "").where("released").drop("released")


def keyed_pair_average_job(spark: SparkSession, base: str, quarantine: str | None = None,
                           state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Average every two valid values per key, in record order.

    A key's last odd value waits in the folder `state` for the next call with
    it.  Invalid lines are written to `quarantine` with their topic, partition,
    offset, payload and reason.  Each folder defaults to a new one below the
    checkpoint folder.
    """
    released = released_pairs(spark, base, state or scratch_path(spark, "pair_averages"), KEY_ORDER, 2,
                              quarantine or scratch_path(spark, "pairs_quarantine"), max_files)
    return group_averages(released)


KEYED_PAIR_AVERAGE_SQL = _with_pairs_sql("""
, n AS (SELECT key, value, row_number() OVER (PARTITION BY key
          ORDER BY "timestamp", "partition", "offset") AS pos FROM pairs WHERE reason IS NULL)
SELECT key, (pos - 1) // 2 AS group_no,
       CAST(trunc(sum(CAST(value AS HUGEINT)) / 2) AS BIGINT) AS average
FROM n GROUP BY 1, 2 HAVING count(*) = 2
""")


def buffered_group_release(spark: SparkSession, base: str, n: int = 2, state: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Valid pairs released per partition in full groups of `n`.

    The remainder waits in the folder `state`, by default a new one, for the
    next call with it.
    """
    out = released_pairs(spark, base, state or scratch_path(spark, "group_release"), SHARD_ORDER, n,
                         max_files=max_files)
    return out.select("partition", "offset", "group_no", "key", "value")


BUFFERED_GROUP_RELEASE_SQL = _with_pairs_sql("""
, n AS (SELECT "partition", "offset", key, value,
          row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS pos,
          count(*) OVER (PARTITION BY "partition") AS total
        FROM pairs WHERE reason IS NULL)
SELECT "partition", "offset", (pos - 1) // 2 AS group_no, key, value
FROM n WHERE pos <= (total // 2) * 2
""")


def resume_from_checkpoint(spark: SparkSession, base: str, state: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Per-key counts and sums of valid pairs kept by a restartable stream.

    The topic is read as a stream from its landed table.  The folder `state`
    holds offsets and totals: a call with the same folder resumes where the
    last one stopped and reads only files added since.  Without it a new folder
    is made and the whole table is read.
    """
    state = state or scratch_path(spark, "pair_totals")
    totals = pair_totals_table(f"{state}/totals")

    def step(messages: DataFrame, batch_id: int) -> None:
        pairs = explode_valid(with_pairs(topic_records(messages, "pairs")), "pair", [], ["key", "value"])
        totals.add(per_key_totals(pairs), batch_id)

    process_added(table_stream(spark, base, "message_log", max_files), f"{state}/checkpoint", step)
    return totals.current(spark)


RESUME_FROM_CHECKPOINT_SQL = _with_pairs_sql("""
SELECT key, count(*) AS count, CAST(sum(value) AS BIGINT) AS total
FROM pairs WHERE reason IS NULL GROUP BY key
""")


# ------------------------------------------------------------- quarantine


def split_pair_messages(messages: DataFrame) -> DataFrame:
    """Every pairs message with `outcome` ('clean' or 'rejected'), typed key
    and value for clean ones, and payload text and reason for rejected ones."""
    p = with_pairs(topic_records(messages, "pairs"))
    ok = F.col("pair.reason").isNull()
    return p.select(
        F.when(ok, F.lit("clean")).otherwise(F.lit("rejected")).alias("outcome"),
        "partition", "offset",
        F.col("pair.key").alias("key"), F.col("pair.value").alias("value"),
        F.when(~ok, F.col("pair.text")).alias("payload"),
        F.col("pair.reason").alias("reason"))


def write_outcomes(split: DataFrame, target: str) -> None:
    """Write clean and rejected rows in one pass to `target/outcome=clean`
    and `target/outcome=rejected`."""
    split.write.mode("errorifexists").partitionBy("outcome").parquet(target)


def quarantine_bad_pair_lines(spark: SparkSession, base: str,
                              target: str | None = None) -> DataFrame:
    """Write clean pairs and rejected messages as two tables; return the
    quarantine table."""
    target = target or scratch_path(spark, "pairs_quarantine")
    split = split_pair_messages(read_table(spark, base, "message_log"))
    write_outcomes(split, target)
    # With a declared schema the table can be read even when no message was rejected.
    written = spark.read.schema(split.schema).parquet(target)
    return written.where(F.col("outcome") == "rejected").select("partition", "offset", "payload", "reason")


QUARANTINE_BAD_PAIR_LINES_SQL = _with_pairs_sql("""
SELECT "partition", "offset", txt AS payload, reason FROM pairs WHERE reason IS NOT NULL
""")


# ------------------------------------------------------------ people CSV


def people_topic_table(messages: DataFrame, view: str = "people_topic") -> DataFrame:
    """Register the 'people' topic as a named table with a declared schema
    (name string, age int) parsed from headerless CSV payloads."""
    people = topic_records(messages, "people")
    parsed = people.select("partition", "offset", csv_people("value").alias("p"))
    table = parsed.select("partition", "offset", "p.name", "p.age")
    table.createOrReplaceTempView(view)
    return table


def kafka_csv_table_job(spark: SparkSession, base: str) -> DataFrame:
    """`select *` over the people topic as an add-only change stream."""
    messages = read_table(spark, base, "message_log")
    people_topic_table(messages, "people_topic")
    changes = append_changes(spark.sql("SELECT partition, offset, name, age FROM people_topic"))
    return changes.select("partition", "offset", "is_add", "name", "age")


# ----------------------------------------------------------- people JSON


def source_kafka_json(spark: SparkSession, base: str) -> DataFrame:
    """The JSON people topic as a typed table (name string, age int)."""
    msgs = topic_records(read_table(spark, base, "message_log"), "people_json")
    parsed = msgs.select("partition", "offset", json_people("value").alias("p"))
    return parsed.select("partition", "offset", "p.name", "p.age")


def validate_json_people(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Each people_json message with `fits` and its name and age when it fits."""
    msgs = topic_records(messages, "people_json")
    parsed = msgs.select("partition", "offset", "value", json_people("value").alias("p"))
    fits = F.col("p.fits")
    return parsed.select("partition", "offset", fits.alias("fits"),
                         F.when(fits, F.col("p.name")).alias("name"),
                         F.when(fits, F.col("p.age")).alias("age"),
                         *(["value"] if keep_value else []))


def people_json_validate(spark: SparkSession, base: str,
                         quarantine: str | None = None) -> DataFrame:
    """Flag JSON people messages that do not fit the declared schema and
    write those, with their payload, to a quarantine table."""
    checked = validate_json_people(read_table(spark, base, "message_log"), keep_value=True)
    quarantine = quarantine or scratch_path(spark, "people_json_quarantine")
    (checked.where(~F.col("fits")).select("partition", "offset", "value")
     .write.mode("errorifexists").parquet(quarantine))
    return checked.drop("value")


_JSON_PEOPLE_SQL = """
j AS (
  SELECT "partition", "offset", decode(value) AS txt FROM message_log
  WHERE topic = 'people_json'),
t AS (
  SELECT *, json_valid(txt) AND json_type(txt) = 'OBJECT' AS is_obj FROM j),
k AS (
  SELECT "partition", "offset",
    CASE WHEN is_obj AND json_type(txt, '$.name') = 'VARCHAR'
         THEN json_extract_string(txt, '$.name') END AS name,
    CASE WHEN is_obj AND json_type(txt, '$.age') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(txt, '$.age') AS INTEGER) IS NOT NULL
         THEN CAST(json_extract_string(txt, '$.age') AS INTEGER) END AS age
  FROM t)
"""

SOURCE_KAFKA_JSON_SQL = "WITH " + _JSON_PEOPLE_SQL + 'SELECT "partition", "offset", name, age FROM k'

PEOPLE_JSON_VALIDATE_SQL = "WITH " + _JSON_PEOPLE_SQL + """
SELECT "partition", "offset", coalesce(name IS NOT NULL AND age IS NOT NULL, false) AS fits,
       CASE WHEN name IS NOT NULL AND age IS NOT NULL THEN name END AS name,
       CASE WHEN name IS NOT NULL AND age IS NOT NULL THEN age END AS age
FROM k
"""


# --------------------------------------------------------------- routing


def route_by_topic(messages: DataFrame) -> DataFrame:
    """One row per record and branch: 'pairs' for topic pairs, 'people' for
    people and people_json, and 'json' for people_json."""
    t = F.col("topic")
    tags = F.array_compact(F.array(
        F.when(t == "pairs", F.lit("pairs")),
        F.when(t.isin("people", "people_json"), F.lit("people")),
        F.when(t == "people_json", F.lit("json"))))
    return messages.select(F.explode(tags).alias("branch"), "topic", "partition", "offset",
                           "value")


def route_messages_by_topic(spark: SparkSession, base: str,
                            target: str | None = None) -> DataFrame:
    """Deliver every branch to its own folder (`target/branch=<name>`) and
    return what was delivered."""
    routed = route_by_topic(read_table(spark, base, "message_log"))
    target = target or scratch_path(spark, "routed_messages")
    routed.write.mode("errorifexists").partitionBy("branch").parquet(target)
    back = spark.read.parquet(target)
    return back.select("branch", "topic", "partition", "offset", "value")


ROUTE_MESSAGES_BY_TOPIC_SQL = """
SELECT 'pairs' AS branch, topic, "partition", "offset", value FROM message_log
WHERE topic = 'pairs'
UNION ALL
SELECT 'people', topic, "partition", "offset", value FROM message_log
WHERE topic IN ('people', 'people_json')
UNION ALL
SELECT 'json', topic, "partition", "offset", value FROM message_log WHERE topic = 'people_json'
"""


# --------------------------------------------------- table API over JSON


def table_api_kafka_json_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Read the people_json topic as a typed table with an event-time column
    (the produce time, 60 s watermark), select adults by the table API, and
    insert them into a file table at `target`, by default a new folder.

    Returned as written: typed columns for a database, and `json_value`, the
    message value for a topic (see `people.write_to_kafka`)."""
    msgs = topic_records(read_table(spark, base, "message_log"), "people_json")
    typed = msgs.select("partition", "offset", F.col("timestamp").alias("rowtime"),
                        json_people("value").alias("p"))
    table = typed.select("partition", "offset", "rowtime", "p.name", "p.age").withWatermark(
        "rowtime", "60 seconds")
    adults = table.where(F.col("age") > 20).select(
        "partition", "offset", "rowtime", "name", "age", F.to_json(F.struct("name", "age")).alias("json_value"))
    target = target or scratch_path(spark, "adult_people")
    adults.write.mode("errorifexists").parquet(target)
    return spark.read.schema(adults.schema).parquet(target)
