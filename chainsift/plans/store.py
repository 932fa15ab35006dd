"""Append-only Parquet tables under one root folder, read through their current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsift.operators.versions import latest_stored
from chainsift.schemas import BLOCK_BUCKET_WIDTH, BUCKETED, STORED
from chainsift.session import CODEC

LOCATIONS = "locations"


class TableStore:
    """Versioned tables as Parquet folders: ``<root>/<table>``.

    Event tables are partitioned by ``block_bucket`` (block_number div width)
    so block-range reads prune whole folders.  Before writing, rows are
    range-partitioned by block (Spark samples the key, so a busy block range
    is split across tasks) and sorted within each task, so every task writes
    a few files covering a narrow block range with tight min/max statistics.
    Writes only append; the newest version of a key wins on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, StructType] = {}

    def path(self, table: str) -> str:
        """Where the table is now: its own folder, or the last one that readers were switched to."""
        if not self._is_folder(f"{self.root}/{LOCATIONS}"):
            return f"{self.root}/{table}"
        moves = self.spark.read.parquet(f"{self.root}/{LOCATIONS}").where(F.col("table_name") == table)
        return moves.agg(F.max_by("path", "move")).first()[0] or f"{self.root}/{table}"

    def switch(self, table: str, path: str) -> None:
        """From now on, reads and appends of ``table`` go to ``path``, which holds a finished copy.  The old folder stays."""
        folder = f"{self.root}/{LOCATIONS}"
        moves = self.spark.read.parquet(folder).count() if self._is_folder(folder) else 0
        self.spark.createDataFrame([(table, path, moves)], "table_name string, path string, move long").coalesce(1).write.mode("append").parquet(folder)

    def _is_folder(self, path: str) -> bool:
        """Whether ``path`` holds data; a partitioned write of no rows leaves a folder without any."""
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return files.exists(p) and any(f.getPath().getName()[0] not in "_." for f in files.listStatus(p))

    def exists(self, table: str) -> bool:
        return self._is_folder(self.path(table))

    def append(self, table: str, df: DataFrame) -> None:
        w = df
        block = BUCKETED.get(table.removeprefix("dev_"))
        if block:
            if "block_bucket" not in df.columns:
                w = w.withColumn("block_bucket", F.floor(F.col(block) / BLOCK_BUCKET_WIDTH).cast("bigint"))
            self._written[table] = w.schema
            w = w.repartitionByRange("block_bucket", block).sortWithinPartitions("block_bucket", block)
            w.write.mode("append").option("compression", CODEC).partitionBy("block_bucket").parquet(self.path(table))
        else:
            w.write.mode("append").option("compression", CODEC).parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            form = self._written.get(table) or STORED.get(table)
            if form is None:
                raise FileNotFoundError(self.path(table))
            empty = self.spark.createDataFrame([], form)
            return empty if "run_id" in empty.columns or table not in BUCKETED else empty.withColumn("run_id", F.lit(""))
        return self.spark.read.parquet(self.path(table))

    def current(self, table: str) -> DataFrame:
        return latest_stored(self.read(table), table)
