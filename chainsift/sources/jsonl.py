"""Newline-delimited JSON export and import of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per row and line; every column present, NULL written as null,
    timestamps as UTC text with milliseconds."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read newline-delimited JSON with an explicit schema (no inference)."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC").option("mode", "FAILFAST").json(path)


def jsonl_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines to a new ``path`` and read it back with its schema."""
    write_jsonl(df, path)
    return read_jsonl(df.sparkSession, path, df.schema)
