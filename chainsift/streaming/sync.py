"""Repeated delta syncs over landed responses read as one restartable stream.

All landed tables a sync needs are read as file streams and unioned into one
stream of envelopes: a table's name, and its row in a column of that name.  So one
streaming query with one checkpoint location drives the work.  Each micro-batch:

1. stages what arrived: one new folder per table, batch id and attempt, so
   nothing is ever overwritten; a retried batch stages the same rows again,
   which the current-row reads of every table absorb;
2. runs one cycle over everything staged so far, with the head seen so far:
   rows above the safe head are staged but wait for a later cycle.  Ranges begin
   at the cursors the stream started from, so the order in which rows land does
   not matter: a log, receipt or block time that arrives late is still written.

The run time and run id of a cycle come from the batch id, so a retry writes
the same versions again and current rows do not change.  Cursors are written
last in every cycle.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.plans.chain import Chain
from chainsift.plans.store import TableStore
from chainsift.plans.sync import CURSOR_COLUMNS, run_sync, validate_addresses
from chainsift.schemas import LANDED, schema
from chainsift.streaming.sources import landed_stream

STREAMED = ["rpc_logs", "rpc_blocks", "rpc_receipts", "rpc_traces", "abi_documents"]


def _envelopes(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    parts = [
        landed_stream(spark, data_dir, name, max_files_per_trigger).select(
            F.lit(name).alias("table"), F.struct(*schema(LANDED[name]).fieldNames()).alias(name)
        )
        for name in STREAMED
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _stage(batch: DataFrame, staging: str, batch_id: int) -> None:
    attempt = uuid.uuid4().hex[:8]
    for name in STREAMED:
        batch.where(F.col("table") == name).select(f"{name}.*").write.mode("errorifexists").parquet(f"{staging}/{name}.parquet/batch={batch_id:08d}-{attempt}")


def _base_time(cursors: DataFrame) -> dt.datetime:
    latest = cursors.agg(F.max("updated_at")).first()[0]
    base = latest or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if base.tzinfo is None:
        base = base.replace(tzinfo=dt.timezone.utc)
    return base.replace(microsecond=(base.microsecond // 1000) * 1000) + dt.timedelta(seconds=1)


def stream_sync(
    spark: SparkSession, data_dir: str, watchlist: DataFrame, seed_cursors: DataFrame, root: str,
    confirmations: int = 12, batch: int = 5000, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream until every landed file is processed; returns the current cursors.

    ``root`` holds the staging folders, the written tables and the stream's
    checkpoint; calling again with the same ``root`` resumes where the last
    run stopped.
    """
    root = root.rstrip("/")
    staging = f"{root}/staging"
    store = TableStore(spark, f"{root}/tables")
    if not store.exists("addresses"):
        seeds = seed_cursors.select(F.lower("address").alias("address"), *CURSOR_COLUMNS[1:])
        store.append("start_cursors", seeds)
        store.append("addresses", seeds)
    starts = store.read("start_cursors")
    base = _base_time(seed_cursors)

    def cycle(arrived: DataFrame, batch_id: int) -> None:
        _stage(arrived, staging, batch_id)
        run_time = base + dt.timedelta(seconds=batch_id)
        run_sync(Chain(spark, staging), store, watchlist, "delta", confirmations, batch, run_time, f"stream-{batch_id:08d}", starts)

    query = (
        _envelopes(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(cycle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    valid, _ = validate_addresses(watchlist)
    return store.current("addresses").join(valid.select("address"), "address", "left_semi").select(*CURSOR_COLUMNS)
