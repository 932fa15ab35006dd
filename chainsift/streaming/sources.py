"""Landed tables read as streams.

A landed table is either one Parquet file or a folder that landing jobs keep
adding files to.  Either way it becomes a file stream with the table's
explicit schema; new files are picked up on later triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsift.schemas import LANDED, schema


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def landed_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over one landed table of ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema(LANDED[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single landed file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
