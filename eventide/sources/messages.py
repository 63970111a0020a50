"""Decoding topic records as a Kafka reader delivers them.

Records have the Kafka source schema (key, value, topic, partition, offset,
timestamp, timestampType), whether they come from `readStream.format("kafka")`
or from a landed table of the same shape.  Payload decoding is done with
built-in expressions so that it runs inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import decode_utf8, with_pair_payload

# CSV options that read a payload back exactly as it was written: quotes are
# escaped by doubling, blanks around fields are kept, an unquoted empty
# field is null and a quoted empty field is an empty string.  Unquoted empty
# fields come back as the NUL null marker, which no text field holds.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}

PEOPLE_DDL = "name STRING, age INT"


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Records of one topic."""
    return messages.where(F.col("topic") == topic)


def with_pairs(messages: DataFrame) -> DataFrame:
    """Add `pair`: struct(key, value, reason, text) validating `key,value` payloads."""
    return with_pair_payload(messages, "value", "pair")


def csv_people(value: str | Column, ddl: str = PEOPLE_DDL) -> Column:
    """Parse a headerless CSV payload into struct(name, age) with a declared schema."""
    return F.from_csv(decode_utf8(value), ddl, CSV_OPTIONS)


def json_people(value: str | Column) -> Column:
    """Parse a JSON payload into struct(name, age, fits).

    A field is taken only when it has the declared JSON type: `name` must
    be a string and `age` an integral number (no fraction, no exponent) that
    fits a 32-bit int; a wrong type gives null for that field.  A payload
    that is not one JSON object gives nulls.  Field names match exactly.
    """
    # The parser stops after the first value.  Only a payload of exactly one
    # value can stand both as an array's single item and as an object's field.
    text = decode_utf8(value)
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    v = F.when(item.isNotNull(), F.try_variant_get(field, "$.v", "variant"))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    name_v = F.variant_get(v, "$.name", "variant")
    age_v = F.variant_get(v, "$.age", "variant")
    name_ok = is_object & (F.schema_of_variant(name_v) == "STRING")
    age_long = F.try_variant_get(age_v, "$", "long")
    age_ok = (is_object & (F.schema_of_variant(age_v) == "BIGINT")
              & age_long.between(-2_147_483_648, 2_147_483_647))
    return F.struct(
        F.when(name_ok, F.variant_get(name_v, "$", "string")).alias("name"),
        F.when(age_ok, age_long.cast("int")).alias("age"),
        F.coalesce(name_ok & age_ok, F.lit(False)).alias("fits"),
    )
