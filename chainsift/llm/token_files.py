"""Token counts of the documents in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsift.llm.storage import stored
from chainsift.operators.joins import checked_broadcast
from chainsift.session import ship_package

SCANNED = "file string, block long, tokens long, count long, last long, ends array<long>"


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Paths and sizes of the data files in a folder; names that begin with _ or . don't count."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted((f.getPath().toString(), f.getLen()) for f in found if f.isFile() and f.getPath().getName()[0] not in "_.")


def count_document_tokens(
    spark: SparkSession, folder: str, end_id: int = 0, token_bytes: int = 2, block_tokens: int = 1 << 22
) -> DataFrame:
    """``(file, document, start, tokens)`` for each document in a folder of flat token files.

    A file is a run of little-endian unsigned ids, and ``end_id`` ends each document.  ``document``
    counts from 0 in each file, ``start`` is the token it begins at, and ``tokens`` leaves the end
    out.  Tokens after a file's last end are one more document; an empty file has none.

    Files are scanned in blocks by independent tasks, each of which only finds the ends in its own
    block.  A prefix scan over one short row per block, with the number of its ends and the last
    of them, then tells each block how many documents began before it and where its first one
    did.  So a file of any size is read in parallel, and no task gathers the ends of a whole file.

    A folder without data files gives no rows.  The files must be in storage that pyarrow reads by
    URI: local folders, HDFS, S3 or Google Cloud Storage.
    """
    ship_package(spark)
    files = spark.createDataFrame(list_files(spark, folder), "file string, bytes long").where(f"bytes >= {token_bytes}")
    width = block_tokens * token_bytes
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(bytes - {token_bytes}) div {width}"))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                store, path = pyarrow.fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as f:
                    data = f.read_at(width, block * width)
                ids = np.frombuffer(data, dtype=f"<u{token_bytes}", count=len(data) // token_bytes)
                ends = np.flatnonzero(ids == end_id) + block * block_tokens
                last = pa.array([ends[-1] if len(ends) else None], pa.int64())
                columns = [pa.array([file]), pa.array([block]), pa.array([len(ids)]), pa.array([len(ends)]), last]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "tokens", "count", "last", "ends"])

    spread = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "file", "block")
    scanned = stored(spread.mapInArrow(scan, SCANNED), "document-ends")
    by_file = Window.partitionBy("file").orderBy("block")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.coalesce(F.max("last").over(before), F.lit(-1))
    # The file's last block also closes what no end id does.
    stop = F.lit(block_tokens) * F.col("block") + F.col("tokens")
    final = F.when(F.lead("block").over(by_file).isNull(), stop)
    earlier = F.coalesce(F.sum("count").over(before), F.lit(0))
    stitches = scanned.select("file", "block", earlier.alias("earlier"), last_end.alias("last_end"), final.alias("stop"))
    stitched = scanned.select("file", "block", "ends").join(checked_broadcast(stitches), ["file", "block"])
    open_end = (F.col("stop") - 1) > F.coalesce(F.array_max("ends"), "last_end")
    closed = stitched.withColumn("ends", F.when(open_end, F.array_append("ends", F.col("stop"))).otherwise(F.col("ends")))
    begins = F.concat(F.array(F.col("last_end") + 1), F.transform("ends", lambda e: e + 1))
    return (
        closed.withColumn("begins", begins)
        .select("file", "earlier", "begins", F.posexplode("ends").alias("at", "end"))
        .select(
            "file",
            (F.col("earlier") + F.col("at")).alias("document"),
            F.get("begins", F.col("at")).alias("start"),
            (F.col("end") - F.get("begins", F.col("at"))).alias("tokens"),
        )
    )
