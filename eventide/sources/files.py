"""File sources and sinks: delimited output and declared CSV tables.

A CSV table is a folder of headerless comma-separated files read with a
declared schema (never inferred).  The options below make a write followed
by a read return the same rows: fields holding a comma, quote or line break
are quoted with quotes doubled, blanks around fields are kept, a null is an
empty field and an empty string is written as two double quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

PEOPLE_SCHEMA = StructType([StructField("name", StringType()), StructField("age", IntegerType())])

FILE_ROWS = 1_000_000

CSV_TABLE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
}

# Reading: an unquoted empty field comes back as the null marker and a quoted
# empty field as the empty value.  The marker is a NUL character, which no
# text field holds, so only unquoted empty fields turn into nulls.
_CSV_READ_OPTIONS = {**CSV_TABLE_OPTIONS, "nullValue": "\u0000", "emptyValue": "",
                     "mode": "PERMISSIVE", "multiLine": "true"}


def write_delimited(df: DataFrame, path: str, sep: str = "\t", line_sep: str = "\n",
                    single_file: bool = False) -> None:
    """Write a batch result as delimited text without header.

    `single_file` gathers the output into one task and is meant only for
    small results that a person will read.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**{**CSV_TABLE_OPTIONS, "sep": sep,
                                               "lineSep": line_sep}).csv(path)


def check_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match a DataFrame to a declared schema by position.

    The column count must agree and each column must cast to the declared
    type without loss; names come from the schema.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    cols = []
    for src, field in zip(df.columns, schema.fields):
        actual = df.schema[src].dataType
        if actual != field.dataType and not _safe_cast(actual, field.dataType):
            raise TypeError(f"column {src} of type {actual.simpleString()} "
                            f"does not fit {field.name} {field.dataType.simpleString()}")
        cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _safe_cast(src, dst) -> bool:
    widening = {("byte", "int"), ("short", "int"), ("byte", "short"), ("int", "bigint"),
                ("short", "bigint"), ("byte", "bigint")}
    return (src.simpleString(), dst.simpleString()) in widening


def write_csv_table(df: DataFrame, path: str, schema: StructType = PEOPLE_SCHEMA,
                    mode: str = "errorifexists") -> None:
    """Write rows into a declared CSV table folder (checked by position).

    A file is read back by one task, since a quoted field may hold line ends, so
    the files are kept to a bounded number of rows.
    """
    (check_schema(df, schema).write.mode(mode).option("maxRecordsPerFile", FILE_ROWS)
     .options(**CSV_TABLE_OPTIONS).csv(path))


def read_csv_table(spark: SparkSession, path: str,
                   schema: StructType = PEOPLE_SCHEMA) -> DataFrame:
    """Read a headerless CSV table folder with its declared schema."""
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)


def insert_stream_into_csv_table(stream: DataFrame, path: str, checkpoint: str,
                                 schema: StructType = PEOPLE_SCHEMA, trigger: dict | None = None):
    """Continuously append a stream to a declared CSV table folder.

    The file sink records committed files in the folder's metadata log and
    the checkpoint records consumed input, so a restart neither loses nor
    repeats rows.  Returns the started query.
    """
    checked = check_schema(stream, schema)
    writer = (checked.writeStream.format("csv").options(**CSV_TABLE_OPTIONS)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)
