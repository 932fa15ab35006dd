"""Schemas of landed node responses and of the stored tables, with logical keys and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ERROR = "error struct<code:bigint,message:string>"

LANDED = {
    "rpc_logs": "transactionHash string, logIndex string, address string, topics array<string>, data string, "
    f"blockNumber string, removed boolean, provider string, landed_at timestamp, {ERROR}",
    "rpc_blocks": "number string, hash string, parentHash string, timestamp string, "
    "transactions array<struct<hash:string,`from`:string,`to`:string,input:string,value:string>>, "
    f"provider string, landed_at timestamp, {ERROR}",
    "rpc_traces": "transactionHash string, blockNumber string, traceAddress array<int>, type string, "
    "action struct<`from`:string,`to`:string,value:string>, result struct<address:string>, provider string, landed_at timestamp",
    "rpc_receipts": "transactionHash string, blockNumber string, status string, gasUsed string, contractAddress string, "
    "fetch_kind string, provider string, landed_at timestamp",
    "watchlist": "address string, from_block bigint, to_block bigint, added_by string, added_at timestamp",
    "sync_cursors": "address string, last_synced_block bigint, last_backfill_at timestamp, last_delta_at timestamp, updated_at timestamp",
    "abi_documents": "abi_label string, abi_json string, loaded_at timestamp",
    "address_labels": "address string, label string, source string, confidence decimal(5,4), updated_at timestamp",
    "rpc_state_calls": "address string, block_number bigint, method string, argument string, success boolean, "
    "result_hex string, provider string, landed_at timestamp",
    "ingest_run_logs": "log_id bigint, ts timestamp, level string, provider string, message string, receipt_calls bigint, run_id string",
    "provider_quotas": "provider string, calls_per_second double, effective_from timestamp",
    "entity_vectors": "entity_kind string, entity_id string, model string, dim int, embedding array<float>, updated_at timestamp",
    "entity_vectors_bulk": "entity_kind string, entity_id string, model string, dim int, embedding array<float>, updated_at timestamp",
}

# Stored (canonical) tables: columns, logical key and version column.
STORED = {
    "logs": "event_uid string, tx_hash string, log_index bigint, address string, topics array<string>, data_hex string, "
    "block_number bigint, ts timestamp, ingested_at timestamp",
    "traces": "trace_uid string, tx_hash string, trace_id string, from_addr string, to_addr string, value_raw string, "
    "block_number bigint, ts timestamp, ingested_at timestamp",
    "transactions": "tx_hash string, block_number bigint, ts timestamp, from_addr string, to_addr string, value_raw string, "
    "gas_used bigint, status int, input_method string, is_internal int, trace_id string, ingested_at timestamp",
    "token_transfers": "event_uid string, tx_hash string, log_index bigint, token string, from_addr string, to_addr string, "
    "amount_raw string, token_id string, batch_ordinal int, standard string, block_number bigint, ts timestamp, ingested_at timestamp",
    "approvals": "event_uid string, tx_hash string, log_index bigint, token string, owner string, spender string, amount_raw string, "
    "token_id string, is_approval_for_all int, standard string, block_number bigint, ts timestamp, ingested_at timestamp",
    "addresses": "address string, last_synced_block bigint, last_backfill_at timestamp, last_delta_at timestamp, updated_at timestamp",
    "contracts": "address string, is_contract int, name string, symbol string, decimals int, created_at_tx string, "
    "first_seen_block bigint, probed_at timestamp, updated_at timestamp",
    "labels": "address string, label string, source string, confidence decimal(5,4), updated_at timestamp",
    "embeddings": "entity_kind string, entity_id string, model string, dim int, embedding array<float>, updated_at timestamp",
    "missing_responses": "address string, data_type string, tx_hash string, block_number bigint, run_id string",
    "watchlist_alerts": "kind string, tx_hash string, log_index bigint, token string, address string, counterparty string, label string, "
    "landed_at timestamp",
    "address_counters": "address string, bucket bigint, tx_count bigint, transfer_count bigint, approval_count bigint, updated_at timestamp",
}

# Logical key (as SQL expressions) and version column of each stored table.
KEYS = {
    "logs": (["lower(tx_hash)", "log_index"], "ingested_at"),
    "traces": (["lower(tx_hash)", "trace_id"], "ingested_at"),
    "transactions": (["lower(tx_hash)", "is_internal", "coalesce(trace_id, '')"], "ingested_at"),
    "token_transfers": (["lower(tx_hash)", "log_index", "token_id", "batch_ordinal"], "ingested_at"),
    "approvals": (["lower(tx_hash)", "log_index"], "ingested_at"),
    "addresses": (["address"], "updated_at"),
    "contracts": (["address"], "updated_at"),
    "labels": (["address", "label"], "updated_at"),
    "embeddings": (["entity_kind", "entity_id"], "updated_at"),
}

# These tables are partitioned by block range on write, by the column that holds the block.
BUCKETED = {t: "block_number" for t in ("logs", "traces", "transactions", "token_transfers", "approvals")} | {"contracts": "first_seen_block"}
BLOCK_BUCKET_WIDTH = 10_000


def schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of a data folder with its explicit schema.

    The table may be one file or a folder of landed files (partition folders
    such as a staging batch number are read but not returned as columns).
    """
    s = schema(LANDED[name])
    return spark.read.schema(s).parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*s.fieldNames())
