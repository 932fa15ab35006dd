"""Where a sync of each data type can resume, so that it starts before the first missing response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.operators.joins import checked_broadcast
from chainsift.plans.chain import Chain
from chainsift.plans.store import TableStore
from chainsift.plans.sync import latest_checkpoints, sync_ranges, validate_addresses
from chainsift.sources.landed import listed_transactions

DATA_TYPES = ["transactions", "traces"]
RESUME_COLUMNS = ["address", "data_type", "range_from", "range_to", "missing", "complete_to"]


def missing_responses(chain: Chain, ranges: DataFrame) -> DataFrame:
    """``address, data_type, tx_hash, block_number``: transactions of watched addresses whose responses have not all landed.

    ``ranges`` has ``address, range_from, range_to``.  For ``transactions``, a valid receipt or a valid
    block time is missing; for ``traces``, any call frame.  Transactions are cut to the ranges before
    anything is looked up for them.
    """
    parties = listed_transactions(chain.raw("rpc_blocks")).select(
        "tx_hash", "block_number", F.explode(F.array_distinct(F.array("from_addr", "to_addr"))).alias("address")
    )
    own = parties.join(checked_broadcast(ranges), "address").where(F.col("block_number").between(F.col("range_from"), F.col("range_to")))
    yes = F.lit(True)
    receipts = chain.receipts.select("tx_hash", yes.alias("receipt"))
    traced = chain.traces.select(F.lower("tx_hash").alias("tx_hash")).distinct().withColumn("traced", yes)
    timed = chain.blocks.where("valid").select("block_number", yes.alias("timed"))
    found = own.join(receipts, "tx_hash", "left").join(traced, "tx_hash", "left").join(timed, "block_number", "left")
    lacks = F.array(
        F.when(F.col("receipt").isNull() | F.col("timed").isNull(), "transactions"),
        F.when(F.col("traced").isNull(), "traces"),
    )
    return found.select("address", F.explode(F.array_compact(lacks)).alias("data_type"), "tx_hash", "block_number")


def resume_points(chain: Chain, store: TableStore, watchlist: DataFrame, cursors: DataFrame, confirmations: int, run_time, run_id: str = "resume") -> DataFrame:
    """How far each data type is complete for each watched address with blocks to sync.

    ``complete_to`` is the block before the first transaction with a missing response, or the end of
    the range; one block before the range if its first block lacks something.  Writes the missing
    transactions to ``missing_responses``, to be fetched again, and last of all a cursor per address
    and data type to ``resume_cursors``.  A run that is repeated under its own id and time appends
    the same rows again; readers take the newest cursor and each missing response once.
    """
    valid, _ = validate_addresses(watchlist)
    ranges = sync_ranges(valid, latest_checkpoints(valid, cursors), chain.safe_head(confirmations), "backfill", confirmations)
    ranges = ranges.where("has_range").select("address", F.col("lo").alias("range_from"), F.col("hi").alias("range_to"))
    store.append("missing_responses", missing_responses(chain, ranges).withColumn("run_id", F.lit(run_id)))
    missing = store.read("missing_responses").where(F.col("run_id") == run_id).drop("run_id").distinct()
    first = missing.groupBy("address", "data_type").agg(F.count(F.lit(1)).alias("missing"), F.min("block_number").alias("first"))
    points = ranges.select("*", F.explode(F.array(*map(F.lit, DATA_TYPES))).alias("data_type")).join(first, ["address", "data_type"], "left")
    complete = F.coalesce(F.col("first") - 1, "range_to").alias("complete_to")
    rows = points.select("address", "data_type", "range_from", "range_to", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"), complete)
    when = F.lit(run_time).cast("timestamp")
    store.append("resume_cursors", rows.withColumn("updated_at", when))
    return store.read("resume_cursors").where(F.col("updated_at") == when).select(*RESUME_COLUMNS).distinct()
