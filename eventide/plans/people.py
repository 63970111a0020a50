"""People jobs over `people` (name, age): table and SQL basics, CSV tables,
topic messages, database sinks and numbered sources.

The table has no key: names repeat and exact copies occur, so every job
keeps duplicates unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.changelog import append_changes
from eventide.session import checkpoint_root
from eventide.sources.files import CSV_TABLE_OPTIONS, PEOPLE_SCHEMA, read_csv_table
from eventide.sources.tables import read_table


def people(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "people")


def name_by_position(df: DataFrame, *names: str) -> DataFrame:
    """Name a record stream's fields by position."""
    return df.toDF(*names)


def table_from_stream(spark: SparkSession, base: str) -> DataFrame:
    """People records as a table with columns named (name, num) by position."""
    return name_by_position(people(spark, base), "name", "num")


TABLE_FROM_STREAM_SQL = "SELECT name, age AS num FROM people"


def group_by_expression(spark: SparkSession, base: str) -> DataFrame:
    """Rows per age parity (remainder keeps the sign; null age is its own group)."""
    return (people(spark, base).groupBy((F.col("age") % 2).alias("parity"))
            .agg(F.count(F.lit(1)).alias("count")))


GROUP_BY_EXPRESSION_SQL = "SELECT age % 2 AS parity, count(*) AS count FROM people GROUP BY 1"


def adult_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """People older than 20."""
    return people(spark, base).where(F.col("age") > 20).select("name", "age")


ADULT_FILTER_SQL = "SELECT name, age FROM people WHERE age > 20"


def people_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (name, age) records with their number of copies."""
    return people(spark, base).groupBy("name", "age").agg(F.count(F.lit(1)).alias("copies"))


PEOPLE_DISTINCT_SQL = "SELECT name, age, count(*) AS copies FROM people GROUP BY 1, 2"


def table_select_filter(spark: SparkSession, base: str) -> DataFrame:
    """Table expressions: project name and age, keep even ages."""
    return people(spark, base).select("name", "age").where(F.col("age") % 2 == 0)


TABLE_SELECT_FILTER_SQL = "SELECT name, age FROM people WHERE age % 2 = 0"


def table_alias(spark: SparkSession, base: str, alias: str = "alias_name") -> DataFrame:
    """The name column under an alias."""
    return people(spark, base).select(F.col("name").alias(alias))


TABLE_ALIAS_SQL = "SELECT name AS alias_name FROM people"


def sql_even_filter_changelog_job(spark: SparkSession, base: str,
                                  view: str = "people_numbers") -> DataFrame:
    """Register (name, num) as a view, keep even numbers with SQL and expose
    the result as an add-only change stream."""
    name_by_position(people(spark, base), "name", "num").createOrReplaceTempView(view)
    return append_changes(spark.sql(f"SELECT name, num FROM {view} WHERE mod(num, 2) = 0"))


SQL_EVEN_FILTER_CHANGELOG_SQL = """
SELECT true AS is_add, name, age AS num FROM people WHERE age % 2 = 0
"""


def csv_table_changelog(spark: SparkSession, path: str, view: str = "people_csv") -> DataFrame:
    """Register a headerless CSV folder as a table with the declared people
    schema (never inferred) and expose `select *` as an add-only change stream."""
    read_csv_table(spark, path, PEOPLE_SCHEMA).createOrReplaceTempView(view)
    return append_changes(spark.sql(f"SELECT * FROM {view}"))


# ----------------------------------------------------------- to topics


def kafka_csv_records(df: DataFrame, topic: str) -> DataFrame:
    """Rows as Kafka records: null key, the row as one CSV line (no header,
    no line end) in UTF-8 as value, and the topic."""
    line = F.to_csv(F.struct(*df.columns), CSV_TABLE_OPTIONS)
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.encode(line, "UTF-8").alias("value"), F.lit(topic).alias("topic"))


def kafka_json_records(df: DataFrame, topic: str) -> DataFrame:
    """Rows as Kafka records whose value is a JSON object (null fields left out)."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.encode(F.to_json(F.struct(*df.columns)), "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))


def write_to_kafka(records: DataFrame, servers: str) -> None:
    """Send key/value/topic records to Kafka (needs the Kafka connector)."""
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def table_to_kafka_job(spark: SparkSession, base: str, topic: str = "people_out") -> DataFrame:
    """People rows as one CSV message per row for `topic`."""
    return kafka_csv_records(people(spark, base).select("name", "age"), topic)


def table_to_kafka_json(spark: SparkSession, base: str,
                        topic: str = "people_json_out") -> DataFrame:
    """People rows as one JSON message per row for `topic`."""
    return kafka_json_records(people(spark, base).select("name", "age"), topic)


# ------------------------------------------------------------ sequence


def source_sequence(spark: SparkSession, base: str, shards: int = 1, label: str = "") -> DataFrame:
    """People numbered from 1 by name, then age, as records ('name' + num, num), copied once per shard.

    A range sort deals the rows out; each partition counts on from the rows
    of those before it.
    """
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The row's id lets the range sort part a long run of equal people.
    placed = (people(spark, base).select("name", "age", F.monotonically_increasing_id().alias("_row"))
              .repartitionByRange(parts, "name", "age", "_row").sortWithinPartitions("name", "age", "_row")
              .select("name", "age", F.monotonically_increasing_id().alias("_place")).checkpoint())
    # The id is the partition's number, then 33 bits for the place in it.
    placed = placed.select("name", "age", F.shiftright("_place", 33).alias("_part"),
                           F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"))
    before = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    num = (F.col("_before") + F.col("_place") + 1).cast("int")
    numbered = placed.join(F.broadcast(before), "_part").select(
        num.alias("num"), F.col("name").alias("person"), "age")
    return numbered.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "num",
        F.concat(F.lit("name"), F.col("num").cast("string")).alias("name"),
        F.concat(F.col("num").cast("string"), F.lit(label)).alias("value"), "person", "age")


SOURCE_SEQUENCE_SQL = """
SELECT 0 AS shard, num, 'name' || num AS name, CAST(num AS VARCHAR) AS value, person, age
FROM (SELECT name AS person, age, CAST(row_number() OVER (
        ORDER BY name NULLS FIRST, age NULLS FIRST) AS INTEGER) AS num FROM people)
"""
