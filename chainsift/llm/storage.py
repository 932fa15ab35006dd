"""Intermediate results kept as Parquet in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainsift.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder under the shared work folder and read it back.

    Cuts the lineage: what follows reads files that every executor sees, so a lost
    executor costs only its own unfinished tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
