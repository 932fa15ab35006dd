"""Typed rows to table rows: uids, block times, receipts, method names, values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.hexnum import strip_ws, value_to_decimal
from chainsift.operators.decode import event_uid
from chainsift.operators.joins import checked_broadcast

TRANSACTION_COLUMNS = [
    "tx_hash", "block_number", "ts_millis", "from_addr", "to_addr", "value_raw", "gas_used", "status",
    "input_method", "is_internal", "trace_id",
]


def valid_block_times(blocks: DataFrame) -> DataFrame:
    """``block_number, block_ts`` for blocks whose time was readable."""
    return blocks.where(F.col("valid")).select("block_number", F.col("ts_millis").alias("block_ts"))


def fill_block_timestamps(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace a zero ``ts_millis`` with the block's valid time; unknown blocks keep 0."""
    cols = rows.columns
    joined = rows.join(valid_block_times(blocks), "block_number", "left")
    filled = F.when(F.col("ts_millis") == 0, F.coalesce(F.col("block_ts"), F.lit(0).cast("bigint"))).otherwise(F.col("ts_millis"))
    return joined.select(*[filled.alias(c) if c == "ts_millis" else F.col(c) for c in cols])


def normalize_logs(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Log table rows: ``event_uid`` = tx_hash:log_index and the block time; case kept."""
    with_ts = fill_block_timestamps(logs, blocks)
    return with_ts.select(event_uid(F.col("tx_hash"), F.col("log_index")).alias("event_uid"), *with_ts.columns)


def normalize_traces(traces: DataFrame, blocks: DataFrame) -> DataFrame:
    """Trace table rows: ``trace_uid`` = tx_hash:trace_id, hex value kept as ``value_raw``."""
    with_ts = fill_block_timestamps(traces, blocks)
    return with_ts.select(
        F.concat_ws(":", F.col("tx_hash"), F.col("trace_id")).alias("trace_uid"),
        *[F.col("value_wei").alias("value_raw") if c == "value_wei" else F.col(c) for c in with_ts.columns],
    )


def join_receipts(block_txs: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach gas, status and created address by lower-cased hash.

    Returns the joined rows and the dropped rows (no valid receipt); both sides
    are large, so this is a shuffle join on the hash.
    """
    r = receipts.select(
        F.col("tx_hash").alias("_h"), F.col("gas_used").alias("_gas"), F.col("status").alias("_status"),
        F.col("contract_address").alias("_ca"),
    )
    keyed = block_txs.withColumn("_h", F.lower(F.col("tx_hash")))
    joined = keyed.join(r, "_h", "inner")
    out = joined.select(
        *[
            F.col("_gas").alias(c) if c == "gas_used"
            else F.col("_status").alias(c) if c == "status"
            else F.col("_ca").alias(c) if c == "contract_address"
            else F.col(c)
            for c in block_txs.columns
        ]
    )
    dropped = keyed.join(r, "_h", "left_anti").drop("_h")
    return out, dropped


def method_selector(input_hex) -> "F.Column":
    """The calldata selector (first 10 characters of trimmed, lower-cased input), or
    '' for short input, input without ``0x`` or the zero selector."""
    s = F.lower(strip_ws(F.coalesce(input_hex, F.lit(""))))
    sel = F.substring(s, 1, 10)
    return F.when((F.length(s) < 10) | ~s.startswith("0x") | (sel == "0x00000000"), F.lit("")).otherwise(sel)


def label_methods(txs: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``input_method``: the registry name of the selector, the selector itself
    when unknown, or ''.

    The registry is a bounded lookup (one row per known selector), so it is
    broadcast after a size check; a few selectors carry most transactions, which
    would skew a shuffle join.
    """
    names = checked_broadcast(
        registry.where(F.length("selector") == 10).select(F.col("selector").alias("_sel"), F.col("name").alias("_name"))
    )
    keyed = txs.withColumn("_sel", method_selector(F.col("input_hex")))
    joined = keyed.join(names, "_sel", "left")
    method = F.when(F.col("_sel") == "", F.lit("")).otherwise(F.coalesce(F.col("_name"), F.col("_sel")))
    return joined.select(*txs.columns, method.alias("input_method"))


def normalize_transactions(joined_txs: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """External transaction rows from receipt-joined block transactions.

    Without a ``registry``, ``input_method`` is null, for readers that don't ask for it.
    """
    labelled = joined_txs.withColumn("input_method", F.lit(None).cast("string")) if registry is None else label_methods(joined_txs, registry)
    extra = [c for c in ("landed_at",) if c in joined_txs.columns]
    return labelled.select(
        F.lower("tx_hash").alias("tx_hash"), "block_number", "ts_millis",
        F.lower("from_addr").alias("from_addr"), F.lower("to_addr").alias("to_addr"),
        value_to_decimal(F.col("value_wei")).alias("value_raw"),
        "gas_used", "status", "input_method",
        F.lit(0).alias("is_internal"), F.lit("").alias("trace_id"), *extra,
    )


def internal_transactions(traces: DataFrame, target: list[str] | None = None) -> DataFrame:
    """Every non-root call frame as a transaction row: status 1, gas 0, no method.

    With ``target``, only frames from or to one of these addresses, in any case.
    """
    extra = [c for c in ("landed_at",) if c in traces.columns]
    if target is not None:
        asked = [a.lower() for a in target]
        traces = traces.where(F.lower("from_addr").isin(asked) | F.lower("to_addr").isin(asked))
    return traces.where(F.lower("trace_id") != "root").select(
        F.lower("tx_hash").alias("tx_hash"), "block_number", "ts_millis",
        F.lower("from_addr").alias("from_addr"), F.lower("to_addr").alias("to_addr"),
        value_to_decimal(F.col("value_wei")).alias("value_raw"),
        F.lit(0).cast("bigint").alias("gas_used"), F.lit(1).alias("status"),
        F.lit(None).cast("string").alias("input_method"),
        F.lit(1).alias("is_internal"), "trace_id", *extra,
    )


def all_transactions(external: DataFrame, internal: DataFrame) -> DataFrame:
    """External and internal rows in one table, duplicates kept."""
    return external.unionByName(internal)


def canonical_rows(rows: DataFrame, run_time, table: str = "transactions") -> DataFrame:
    """Preview rows to stored rows: ``ts`` as a UTC instant (epoch for times <= 0),
    blank optional fields as NULL in transactions, and the version time ``ingested_at``."""
    ts = F.timestamp_millis(F.greatest(F.col("ts_millis"), F.lit(0).cast("bigint")))
    cols = []
    for c in rows.columns:
        if c == "ts_millis":
            cols.append(ts.alias("ts"))
        elif table == "transactions" and c in ("trace_id", "input_method"):
            cols.append(F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols, F.lit(run_time).cast("timestamp").alias("ingested_at"))


# DuckDB statement of what internal_transactions returns, over the landed rpc_traces and rpc_blocks tables.
def _internal_sql() -> str:
    from chainsift.checksql import hex_text_to_decimal
    from chainsift.sources.landed import SCAN_SQL

    v = r"regexp_replace(coalesce(value_wei, ''), '^\s+|\s+$', '', 'g')"
    value = f"(case when {v} = '' then '0' when lower(left({v}, 2)) = '0x' then {hex_text_to_decimal(v)} else {v} end)"
    return f"""
with t as ({SCAN_SQL['read_traces']}), b as ({SCAN_SQL['read_blocks']})
select lower(t.tx_hash) as tx_hash, t.block_number, coalesce(case when b.valid then b.ts_millis end, 0) as ts_millis,
       lower(t.from_addr) as from_addr, lower(t.to_addr) as to_addr, {value} as value_raw, 0::BIGINT as gas_used,
       1 as status, NULL::VARCHAR as input_method, 1 as is_internal, t.trace_id
from t left join b on t.block_number = b.block_number
where lower(t.trace_id) <> 'root'
"""


INTERNAL_TRANSACTIONS_SQL = _internal_sql()
