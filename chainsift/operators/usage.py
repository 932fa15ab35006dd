"""How contracts are used: by which other contracts, and under which implementation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.functions.addresses import is_canonical_address
from chainsift.operators.contracts import implementation_changes
from chainsift.operators.joins import checked_broadcast


def contract_dependencies(traces: DataFrame, accounts: DataFrame) -> DataFrame:
    """``contract, dependency, transactions, depth, last_block``: every contract that a contract's calls lead to.

    ``traces`` are current call frames.  A frame lies below each frame whose call path its own path
    continues, and every frame lies below the root, also where frames between them are missing.
    ``depth`` is the shortest way, 1 for a direct call.  Plain accounts are no dependencies; an address
    whose code was never read may be one.

    Each frame looks up one frame for each step of its own path, so the work grows with the frames
    and how deep they lie, never with the pairs within a transaction.
    """
    path = F.when(F.col("trace_id") == "root", F.array().cast("array<string>")).otherwise(F.split("trace_id", "-"))
    made = F.col("type").isin("create", "create2")
    frames = traces.select(
        F.lower("tx_hash").alias("tx_hash"), path.alias("path"), F.lower(F.when(made, F.col("created_contract")).otherwise(F.col("to_addr"))).alias("address"),
        "block_number",
    ).where(is_canonical_address(F.col("address")))
    callers = frames.select("tx_hash", F.array_join("path", "-").alias("above"), F.col("address").alias("contract"))
    steps = F.transform(
        F.sequence(F.lit(1), F.size("path")),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice("path", F.lit(1), F.size("path") - n), "-").alias("above")),
    )
    called = frames.where(F.size("path") > 0).select("tx_hash", F.col("address").alias("dependency"), "block_number", F.explode(steps).alias("step"))
    pairs = called.select("tx_hash", "dependency", "block_number", "step.*").join(callers, ["tx_hash", "above"]).where("contract <> dependency")
    shortest, latest = F.min("depth").alias("depth"), F.max("block_number").alias("last_block")
    per_transaction = pairs.groupBy("contract", "dependency", "tx_hash").agg(shortest, F.max("block_number").alias("block_number"))
    found = per_transaction.groupBy("contract", "dependency").agg(F.count(F.lit(1)).alias("transactions"), shortest, latest)
    plain = accounts.where("account_type = 'eoa'").select(F.col("address").alias("dependency"))
    return found.join(plain, "dependency", "left_anti").select("contract", "dependency", "transactions", "depth", "last_block")


def implementation_usage(state_calls: DataFrame, txs: DataFrame) -> DataFrame:
    """Calls, failures and callers of each proxy while each of its implementations was in force.

    An implementation holds from the block in which it was first read to the block before the next
    one, so a call in the block of an upgrade counts for the new one.  Of several read in one block the
    last counts.  ``to_block`` is null for the implementation in force now.  ``txs`` are current
    external and internal transactions.

    A call is compared with the periods of its own receiver only, and calls are counted per caller
    before callers are, so that a busy proxy is spread over many tasks.
    """
    period = ["address", "slot_kind", "from_block"]
    read_last = F.max_by("implementation", F.struct("landed_at", "implementation")).alias("implementation")
    starts = implementation_changes(state_calls).groupBy("address", "slot_kind", F.col("block_number").alias("from_block")).agg(read_last)
    following = F.lead("from_block").over(Window.partitionBy("address", "slot_kind").orderBy("from_block"))
    periods = starts.withColumn("to_block", following - 1)
    calls = txs.select(F.lower("to_addr").alias("address"), F.lower("from_addr").alias("caller"), "block_number", "status")
    in_force = (F.col("block_number") >= F.col("from_block")) & (F.col("to_block").isNull() | (F.col("block_number") <= F.col("to_block")))
    per_caller = (
        calls.join(checked_broadcast(periods.select(*period, "to_block")), "address")
        .where(in_force)
        .groupBy(*period, "caller")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status") == 0).alias("failed"))
    )
    used = per_caller.groupBy(*period).agg(F.sum("calls").alias("calls"), F.sum("failed").alias("failed"), F.count("caller").alias("callers"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("calls", "failed", "callers")]
    return periods.join(used, period, "left").select(*period, "to_block", "implementation", *counts)
