"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

# Half of each hex digit's byte is redundant; unlike Parquet's default codec, this one saves it.
CODEC = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "chainsift") -> SparkSession:
    """A session tuned for these jobs: UTC, adaptive execution with skew handling, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("CHAINSIFT_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables a job writes: the session's checkpoint directory.

    On a cluster it must be set (``spark.checkpoint.dir``) to a shared file system.
    Only a local-mode session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    fresh = tempfile.mkdtemp(prefix="chainsift-")
    sc.setCheckpointDir(fresh)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run's output."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the work folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_ship_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Pandas UDFs refer to functions of this package, so the workers must import
    it.  Where it is installed on every node this only adds a small zip of the
    code to the context; where it is not, that zip is what the workers import.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    with _ship_lock:
        if key in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="chainsift-code-")
        archive = shutil.make_archive(
            os.path.join(staging, "chainsift"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir)
        )
        sc.addPyFile(archive)
        _shipped.add(key)
