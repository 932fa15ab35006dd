"""Scans of landed node responses: logs, call traces, blocks, block transactions, receipts.

Each reader takes the landed DataFrame (read with an explicit schema) and
returns typed rows.  Quantities stay JVM-side; nothing is collected except the
chain head, a scalar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.addresses import normalize_address
from chainsift.functions.hexnum import quantity, quantity_or_zero, strip_ws


def read_logs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed log rows and the rejects (error envelopes and rows without a hash).

    Output rows plus rejects equal the input rows.
    """
    ok = F.col("error").isNull() & F.col("transactionHash").isNotNull()
    rows = raw.where(ok).select(
        F.col("transactionHash").alias("tx_hash"),
        quantity_or_zero(F.col("logIndex")).alias("log_index"),
        F.coalesce(F.col("address"), F.lit("")).alias("address"),
        F.coalesce(F.col("topics"), F.array().cast("array<string>")).alias("topics"),
        F.coalesce(F.col("data"), F.lit("")).alias("data_hex"),
        quantity_or_zero(F.col("blockNumber")).alias("block_number"),
        F.lit(0).cast("bigint").alias("ts_millis"),
        F.coalesce(F.col("removed"), F.lit(False)).alias("removed"),
        F.col("landed_at"),
        F.col("provider"),
    )
    rejects = raw.where(~ok | ok.isNull()).select(
        F.lit("rpc_logs").alias("source"),
        F.col("transactionHash").alias("tx_hash"),
        F.col("blockNumber").alias("block_ref"),
        F.col("error.code").alias("error_code"),
        F.coalesce(F.col("error.message"), F.lit("missing transaction hash")).alias("error_message"),
        F.col("provider"),
        F.col("landed_at"),
    )
    return rows, rejects


def read_traces(raw: DataFrame) -> DataFrame:
    """Typed call frames; ``trace_id`` is the call path joined by '-', or 'root'."""
    path = F.col("traceAddress")
    return raw.select(
        F.col("transactionHash").alias("tx_hash"),
        F.when(F.size(path) > 0, F.array_join(F.transform(path, lambda x: x.cast("string")), "-"))
        .otherwise(F.lit("root"))
        .alias("trace_id"),
        F.coalesce(F.col("action.from"), F.lit("")).alias("from_addr"),
        F.coalesce(F.col("action.to"), F.lit("")).alias("to_addr"),
        F.coalesce(F.col("action.value"), F.lit("")).alias("value_wei"),
        quantity_or_zero(F.col("blockNumber")).alias("block_number"),
        F.lit(0).cast("bigint").alias("ts_millis"),
        F.lower(strip_ws(F.col("type"))).alias("type"),
        F.coalesce(normalize_address(F.col("result.address")), F.lit("")).alias("created_contract"),
        F.col("landed_at"),
    )


def block_millis() -> Column:
    """A landed block's time in milliseconds, null if unreadable."""
    return F.try_multiply(quantity(F.col("timestamp")), F.lit(1000).cast("bigint"))


def _block_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("error").isNull() & F.col("number").isNotNull()).select(
        "*",
        quantity(F.col("number")).alias("_bn"),
        block_millis().alias("_ms"),
    )


def read_blocks(raw: DataFrame) -> DataFrame:
    """Block time in milliseconds per readable block number.

    The latest landed row with a readable timestamp wins (ties: greater time).
    A block with no readable timestamp keeps a row with ``valid`` false.
    """
    rows = _block_rows(raw).where(F.col("_bn").isNotNull())
    best = rows.groupBy(F.col("_bn").alias("block_number")).agg(
        F.max(
            F.struct(
                F.col("_ms").isNotNull().alias("readable"),
                F.col("landed_at"),
                F.col("_ms").alias("ts_millis"),
                F.col("hash").alias("block_hash"),
            )
        ).alias("b")
    )
    return best.select(
        "block_number",
        F.col("b.ts_millis").alias("ts_millis"),
        F.col("b.block_hash").alias("block_hash"),
        F.col("b.readable").alias("valid"),
    )


def chain_head(raw: DataFrame, confirmations: int = 12) -> DataFrame:
    """One row: the greatest readable block number and the safe head below ``confirmations``."""
    if confirmations < 0:
        raise ValueError("confirmations must not be negative")
    head = raw.where(F.col("error").isNull()).agg(F.max(quantity(F.col("number"))).alias("head"))
    n = F.lit(confirmations).cast("bigint")
    safe = (
        F.when(n <= 0, F.col("head"))
        .when(F.col("head") <= n, F.lit(None).cast("bigint"))
        .otherwise(F.col("head") - n)
    )
    return head.select("head", safe.alias("safe_head"))


def safe_head_value(raw_blocks: DataFrame, confirmations: int = 12) -> int | None:
    """The safe head as a Python scalar (the only value these jobs collect)."""
    row = chain_head(raw_blocks, confirmations).first()
    return None if row is None else row["safe_head"]


def read_block_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction of every readable block, with the block time.

    Blocks with an unreadable number or timestamp are skipped.  Receipt
    fields stay at their defaults until ``join_receipts``.
    """
    blocks = _block_rows(raw).where(F.col("_bn").isNotNull() & F.col("_ms").isNotNull())
    tx = blocks.select(
        F.col("_bn").alias("block_number"),
        F.col("_ms").alias("ts_millis"),
        F.col("landed_at"),
        F.explode("transactions").alias("t"),
    )
    return tx.select(
        F.lower(F.col("t.hash")).alias("tx_hash"),
        F.lower(F.col("t.from")).alias("from_addr"),
        F.lower(F.coalesce(F.col("t.to"), F.lit(""))).alias("to_addr"),
        F.coalesce(F.col("t.value"), F.lit("")).alias("value_wei"),
        F.coalesce(F.col("t.input"), F.lit("")).alias("input_hex"),
        F.lit(0).cast("bigint").alias("gas_used"),
        F.lit(0).alias("status"),
        "block_number",
        "ts_millis",
        F.lit("").alias("trace_id"),
        F.lit("").alias("contract_address"),
        "landed_at",
    )


def block_hashes(raw: DataFrame) -> DataFrame:
    """``block_number, landed_at, tx_hash`` for each transaction in each landing of a readable block; a block without any has one row with null."""
    landings = raw.where(F.col("error").isNull() & F.col("transactions").isNotNull()).withColumn("block_number", quantity(F.col("number")))
    return landings.where("block_number is not null").select(
        "block_number", "landed_at", F.explode_outer("transactions.hash").alias("h")
    ).select("block_number", "landed_at", F.lower("h").alias("tx_hash"))


def listed_transactions(raw: DataFrame) -> DataFrame:
    """``tx_hash, block_number, from_addr, to_addr``: each transaction that a landed block lists, from the latest such landing.

    Blocks without a readable time count too, as their transactions are still to be stored.
    """
    blocks = raw.where(F.col("error").isNull()).select(quantity(F.col("number")).alias("block_number"), "landed_at", F.explode("transactions").alias("t"))
    listed = blocks.where(F.col("block_number").isNotNull() & F.col("t.hash").isNotNull())
    last = listed.groupBy(F.lower("t.hash").alias("tx_hash")).agg(F.max(F.struct("landed_at", "block_number", F.col("t.from").alias("f"), F.col("t.to").alias("t"))).alias("last"))
    return last.select("tx_hash", "last.block_number", F.lower("last.f").alias("from_addr"), F.lower("last.t").alias("to_addr"))


def receipt_is_valid() -> Column:
    """Whether a landed receipt has readable gas, and a status that is readable or absent."""
    return quantity(F.col("gasUsed")).isNotNull() & (F.col("status").isNull() | quantity(F.col("status")).isNotNull())


def read_receipts(raw: DataFrame) -> DataFrame:
    """One valid receipt per lower-cased hash: block-level first, then latest landed, then more gas."""
    gas = quantity(F.col("gasUsed"))
    status = quantity(F.col("status"))
    cand = raw.where(receipt_is_valid()).select(
        F.lower(F.col("transactionHash")).alias("tx_hash"),
        F.struct(
            (F.col("fetch_kind") == "block").alias("is_block"),
            F.col("landed_at"),
            gas.alias("gas_used"),
            F.coalesce(status, F.lit(1).cast("bigint")).alias("status"),
            F.coalesce(normalize_address(F.col("contractAddress")), F.lit("")).alias("contract_address"),
        ).alias("r"),
    )
    best = cand.groupBy("tx_hash").agg(F.max("r").alias("r"))
    return best.select(
        "tx_hash",
        F.col("r.gas_used").alias("gas_used"),
        F.col("r.status").try_cast("int").alias("status"),
        F.col("r.contract_address").alias("contract_address"),
        F.col("r.landed_at").alias("receipt_landed_at"),
    )


# DuckDB statements of what the scan queries return, over the landed tables.
def _scan_sql() -> dict[str, str]:
    from chainsift.checksql import READ_LOGS, quantity, quantity_or_zero

    ws = "'^\\s+|\\s+$'"
    blocks = f"""
select *, {quantity('number')} as bn, {quantity('"timestamp"')}::HUGEINT * 1000 as ms
from rpc_blocks where error is null and number is not null
"""
    read_blocks = f"""
select bn as block_number, arg_max(ms, (ms is not null, landed_at, coalesce(ms, -1), hash))::BIGINT as ts_millis,
       arg_max(hash, (ms is not null, landed_at, coalesce(ms, -1), hash)) as block_hash,
       bool_or(ms is not null) as valid
from ({blocks}) b where bn is not null group by bn
"""
    read_traces = f"""
select transactionHash as tx_hash,
       case when len(traceAddress) > 0 then array_to_string(list_transform(traceAddress, lambda x: x::VARCHAR), '-') else 'root' end as trace_id,
       coalesce(action."from", '') as from_addr, coalesce(action."to", '') as to_addr, coalesce(action."value", '') as value_wei,
       {quantity_or_zero('blockNumber')} as block_number, 0::BIGINT as ts_millis,
       lower(regexp_replace("type", {ws}, '', 'g')) as "type",
       coalesce(lower(regexp_replace(result.address, {ws}, '', 'g')), '') as created_contract
from rpc_traces
"""
    chain_head = f"""
select head, case when head <= 12 then null else head - 12 end as safe_head
from (select max({quantity('number')}) as head from rpc_blocks where error is null)
"""
    block_txs = f"""
select lower(t.hash) as tx_hash, lower(t."from") as from_addr, lower(coalesce(t."to", '')) as to_addr,
       coalesce(t."value", '') as value_wei, coalesce(t.input, '') as input_hex, 0::BIGINT as gas_used, 0 as status,
       bn as block_number, ms::BIGINT as ts_millis, '' as trace_id, '' as contract_address
from (select bn, ms, unnest(transactions) as t from ({blocks}) b where bn is not null and ms is not null)
"""
    receipts = f"""
select tx_hash, gas_used, status, contract_address from (
  select lower(transactionHash) as tx_hash, {quantity('gasUsed')} as gas_used,
         coalesce({quantity('status')}, 1)::INTEGER as status,
         coalesce(lower(regexp_replace(contractAddress, {ws}, '', 'g')), '') as contract_address,
         row_number() over (partition by lower(transactionHash)
                            order by (fetch_kind = 'block') desc, landed_at desc, {quantity('gasUsed')} desc) as rn
  from rpc_receipts
  where {quantity('gasUsed')} is not null and (status is null or {quantity('status')} is not null)
) where rn = 1
"""
    normalize_logs = f"""
with l as ({READ_LOGS}), b as ({read_blocks})
select l.tx_hash || ':' || l.log_index::VARCHAR as event_uid, l.tx_hash, l.log_index, l.address, l.topics, l.data_hex,
       l.block_number, coalesce(case when b.valid then b.ts_millis end, 0) as ts_millis
from l left join b on l.block_number = b.block_number
"""
    normalize_traces = f"""
with t as ({read_traces}), b as ({read_blocks})
select t.tx_hash || ':' || t.trace_id as trace_uid, t.tx_hash, t.trace_id, t.from_addr, t.to_addr, t.value_wei as value_raw,
       t.block_number, coalesce(case when b.valid then b.ts_millis end, 0) as ts_millis
from t left join b on t.block_number = b.block_number
"""
    fill = f"""
with t as ({read_traces}), b as ({read_blocks})
select t.tx_hash, t.trace_id, t.block_number, coalesce(case when b.valid then b.ts_millis end, 0) as ts_millis
from t left join b on t.block_number = b.block_number
"""
    join_receipts = f"""
with x as ({block_txs}), r as ({receipts})
select x.tx_hash, x.from_addr, x.to_addr, x.value_wei, x.input_hex, r.gas_used, r.status, x.block_number, x.ts_millis,
       r.contract_address
from x join r on x.tx_hash = r.tx_hash
"""
    return {
        "read_logs": READ_LOGS,
        "read_blocks": read_blocks,
        "read_traces": read_traces,
        "chain_head": chain_head,
        "read_block_transactions": block_txs,
        "read_receipts": receipts,
        "normalize_logs": normalize_logs,
        "normalize_traces": normalize_traces,
        "fill_block_timestamps": fill,
        "join_receipts": join_receipts,
    }


SCAN_SQL = _scan_sql()

# DuckDB statement of what fetch_gaps returns, over the landed tables.
FETCH_GAPS_SQL = f"""
with x as ({SCAN_SQL['read_block_transactions']}), r as ({SCAN_SQL['read_receipts']}), t as ({SCAN_SQL['read_traces']}),
b as ({SCAN_SQL['read_blocks']}),
tx as (select tx_hash, min(block_number) as bn from x group by tx_hash),
tr as (select distinct lower(tx_hash) as h from t)
select tx.tx_hash, tx.bn as block_number, r.tx_hash is null as missing_receipt, tr.h is null as missing_trace, false as bad_block_time
from tx left join r on tx.tx_hash = r.tx_hash left join tr on tx.tx_hash = tr.h
where r.tx_hash is null or tr.h is null
union all
select NULL::VARCHAR, block_number, false, false, true from b where not valid
"""
