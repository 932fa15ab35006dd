"""Ready-to-run jobs: each takes a Spark session and a folder of landed tables
(one Parquet file per table) and returns its result as a DataFrame.

Jobs that write tables put them in a fresh folder under the session's
checkpoint directory (``spark.checkpoint.dir``), never over their input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.functions.hexnum import strip_ws
from chainsift.operators import approvals as AP
from chainsift.operators import arguments as A
from chainsift.operators import balances as B
from chainsift.operators import contracts as C
from chainsift.operators import decode as D
from chainsift.operators import filters as FL
from chainsift.operators import flows as FW
from chainsift.operators import labels as L
from chainsift.operators import monitor as M
from chainsift.operators import normalize as N
from chainsift.operators import usage as U
from chainsift.operators import versions as V
from chainsift.operators import wallet as W
from chainsift.plans import ingest as I
from chainsift.plans import resume as RS
from chainsift.plans import sync as SY
from chainsift.plans.chain import Chain
from chainsift.plans.profiles import wallet_profiles as profiles_of
from chainsift.plans.rejects import keep_rejects, reject_rules
from chainsift.plans.store import TableStore
from chainsift.schemas import load
from chainsift.session import fresh_dir, written
from chainsift.sources import abi, jsonl, landed
from chainsift.streaming import alerts as SA
from chainsift.streaming import monitor as SM
from chainsift.streaming import sync as SS
from chainsift.streaming.sources import landed_stream

CONFIRMATIONS = 12
RISK_LABELS = ("phishing", "sanctioned")
TRANSFER_COLUMNS = D.TRANSFER_COLUMNS
APPROVAL_COLUMNS = D.APPROVAL_COLUMNS


def _chain(spark: SparkSession, data_dir: str) -> Chain:
    return Chain(spark, data_dir)


def run_time_of(spark: SparkSession, data_dir: str) -> dt.datetime:
    """A repeatable run time for a folder: one second after its latest landing or cursor update."""
    blocks = load(spark, data_dir, "rpc_blocks").agg(F.max("landed_at").alias("t"))
    cursors = load(spark, data_dir, "sync_cursors").agg(F.max("updated_at").alias("t"))
    latest = blocks.unionByName(cursors).agg(F.max("t")).first()[0]
    base = latest or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (base.replace(microsecond=(base.microsecond // 1000) * 1000) + dt.timedelta(seconds=1)).astimezone(dt.timezone.utc)


# Scans ---------------------------------------------------------------------
def read_logs(spark, data_dir):
    return _chain(spark, data_dir).logs.select(
        "tx_hash", "log_index", "address", "topics", "data_hex", "block_number", "ts_millis", "removed", "landed_at"
    )


def read_traces(spark, data_dir):
    return _chain(spark, data_dir).traces.drop("landed_at")


def read_blocks(spark, data_dir):
    return _chain(spark, data_dir).blocks


def chain_head(spark, data_dir):
    return landed.chain_head(load(spark, data_dir, "rpc_blocks"), CONFIRMATIONS)


def read_block_transactions(spark, data_dir):
    return _chain(spark, data_dir).block_txs.drop("landed_at")


def read_receipts(spark, data_dir):
    return _chain(spark, data_dir).receipts.drop("receipt_landed_at")


def abi_catalog(spark, data_dir):
    return _chain(spark, data_dir).catalog


def selector_registry(spark, data_dir):
    return _chain(spark, data_dir).registry


def validate_addresses(spark, data_dir):
    return SY.validate_addresses(load(spark, data_dir, "watchlist"))[0]


# Decoding ------------------------------------------------------------------
def classify_logs(spark, data_dir):
    return D.classify_logs(_chain(spark, data_dir).logs).select(
        "event_uid", "tx_hash", "log_index", "address", "block_number", "kind"
    )


def erc20_transfers(spark, data_dir):
    return D.erc20_transfers(_chain(spark, data_dir).logs)


def erc721_transfers(spark, data_dir):
    return D.erc721_transfers(_chain(spark, data_dir).logs)


def erc1155_single_transfers(spark, data_dir):
    return D.erc1155_single_transfers(_chain(spark, data_dir).logs)


def erc1155_batch_transfers(spark, data_dir):
    return D.erc1155_batch_transfers(_chain(spark, data_dir).logs)


def erc20_approvals(spark, data_dir):
    return D.erc20_approvals(_chain(spark, data_dir).logs)


def erc721_approvals(spark, data_dir):
    return D.erc721_approvals(_chain(spark, data_dir).logs)


def operator_approvals(spark, data_dir):
    return D.operator_approvals(_chain(spark, data_dir).logs)


def decode_token_transfers(spark, data_dir):
    return _chain(spark, data_dir).transfers.select(*TRANSFER_COLUMNS)


def decode_approvals(spark, data_dir):
    return _chain(spark, data_dir).approvals.select(*APPROVAL_COLUMNS)


def decode_events(spark, data_dir):
    c = _chain(spark, data_dir)
    return A.decode_events(c.current_logs, c.entries)


def decode_calls(spark, data_dir):
    c = _chain(spark, data_dir)
    return A.decode_calls(c.block_txs, c.entries)


# Normalization and joins ---------------------------------------------------
def normalize_logs(spark, data_dir):
    c = _chain(spark, data_dir)
    return N.normalize_logs(c.logs, c.blocks).select(
        "event_uid", "tx_hash", "log_index", "address", "topics", "data_hex", "block_number", "ts_millis"
    )


def normalize_traces(spark, data_dir):
    c = _chain(spark, data_dir)
    return N.normalize_traces(c.traces, c.blocks).select(
        "trace_uid", "tx_hash", "trace_id", "from_addr", "to_addr", "value_raw", "block_number", "ts_millis"
    )


def join_receipts(spark, data_dir):
    return _chain(spark, data_dir).joined_txs.select(
        "tx_hash", "from_addr", "to_addr", "value_wei", "input_hex", "gas_used", "status", "block_number", "ts_millis", "contract_address"
    )


def fill_block_timestamps(spark, data_dir):
    return _chain(spark, data_dir).traces_timed.select("tx_hash", "trace_id", "block_number", "ts_millis")


def label_methods(spark, data_dir):
    c = _chain(spark, data_dir)
    return N.label_methods(c.block_txs, c.registry).select("tx_hash", "input_hex", "input_method")


def normalize_transactions(spark, data_dir):
    return _chain(spark, data_dir).external.select(*N.TRANSACTION_COLUMNS)


def internal_transactions(spark, data_dir):
    return _chain(spark, data_dir).internal.select(*N.TRANSACTION_COLUMNS)


def all_transactions(spark, data_dir):
    return _chain(spark, data_dir).all_txs.select(*N.TRANSACTION_COLUMNS)


def canonical_rows(spark, data_dir):
    rows = _chain(spark, data_dir).all_txs.select(*N.TRANSACTION_COLUMNS)
    return N.canonical_rows(rows, run_time_of(spark, data_dir), "transactions")


def contract_creations(spark, data_dir):
    return _chain(spark, data_dir).creations.orderBy("first_seen_block", "address")


def filter_logs(spark, data_dir):
    """Standard token events of the busiest emitter over the whole landed span."""
    c = _chain(spark, data_dir)
    busiest = c.logs.groupBy(F.lower("address").alias("a")).count().orderBy(F.desc("count"), "a").first()
    emitters = [busiest["a"]] if busiest else []
    span = c.logs.agg(F.min("block_number"), F.max("block_number")).first()
    return FL.filter_logs(
        c.logs, emitters, span[0], span[1], [[D.TOPIC_TRANSFER, D.TOPIC_APPROVAL]]
    ).select("tx_hash", "log_index", "address", "topics", "data_hex", "block_number")


def filter_by_address(spark, data_dir):
    c = _chain(spark, data_dir)
    valid, _ = SY.validate_addresses(load(spark, data_dir, "watchlist"))
    return FL.filter_by_address(c.block_txs, valid).select("tx_hash", "from_addr", "to_addr", "block_number")


def confirmed_rows(spark, data_dir):
    c = _chain(spark, data_dir)
    return FL.confirmed_rows(c.transfers, c.safe_head(CONFIRMATIONS)).select("event_uid", "block_number", "token", "amount_raw")


def check_constraints(spark, data_dir):
    """Quarantine rows of every output table built from the whole landed chain."""
    c = _chain(spark, data_dir)
    rt = run_time_of(spark, data_dir)
    tables = SY.output_tables(c, c.logs, c.joined_txs, c.traces)
    out = None
    for name, (df, _) in tables.items():
        rows = df if name == "contracts" else N.canonical_rows(df, rt, name)
        q = FL.check_constraints(rows, name)[1]
        out = q if out is None else out.unionByName(q)
    labels = load(spark, data_dir, "address_labels").withColumn("address", F.lower("address"))
    return out.unionByName(FL.check_constraints(labels, "labels")[1])


# Versioned tables and upkeep ------------------------------------------------
def _logs_versioned(c: Chain) -> DataFrame:
    return c.logs.select("tx_hash", "log_index", "address", "topics", "data_hex", "block_number", "landed_at")


def latest_rows(spark, data_dir):
    return V.latest_rows(_logs_versioned(_chain(spark, data_dir)), ["lower(tx_hash)", "log_index"], "landed_at")


def duplicate_key_audit(spark, data_dir):
    c = _chain(spark, data_dir)
    return V.duplicate_key_audit(N.normalize_logs(c.logs, c.blocks), ["lower(tx_hash)", "log_index"], ["tx_hash", "log_index"])


def jsonl_roundtrip(spark, data_dir):
    return jsonl.jsonl_roundtrip(load(spark, data_dir, "address_labels"), fresh_dir(spark, "jsonl-address_labels"))


def reorg_changes(spark, data_dir):
    return V.reorg_changes(_chain(spark, data_dir).logs)


def reorg_retractions(spark, data_dir):
    c = _chain(spark, data_dir)
    return V.reorg_retractions(landed.block_hashes(c.raw("rpc_blocks")), c.logs, c.traces)


def fetch_gaps(spark, data_dir):
    return SY.fetch_gaps(_chain(spark, data_dir))


# Sync ------------------------------------------------------------------------
def latest_checkpoints(spark, data_dir):
    valid, _ = SY.validate_addresses(load(spark, data_dir, "watchlist"))
    return SY.latest_checkpoints(valid, load(spark, data_dir, "sync_cursors"))


def _ranges(spark, data_dir, mode):
    c = _chain(spark, data_dir)
    valid, _ = SY.validate_addresses(load(spark, data_dir, "watchlist"))
    cps = SY.latest_checkpoints(valid, load(spark, data_dir, "sync_cursors"))
    return c, SY.sync_ranges(valid, cps, c.safe_head(CONFIRMATIONS), mode, CONFIRMATIONS)


def pending_ranges(spark, data_dir):
    _, r = _ranges(spark, data_dir, "backfill")
    return SY.pending_ranges(r, "backfill", 5000)


def advance_checkpoints(spark, data_dir):
    _, r = _ranges(spark, data_dir, "delta")
    return SY.advance_checkpoints(r, "delta", run_time_of(spark, data_dir))


def ingest_range_stats(spark, data_dir):
    c, r = _ranges(spark, data_dir, "backfill")
    return SY.ingest_range_stats(r, c.block_txs, c.receipts)


def resume_points(spark, data_dir):
    """Complete blocks per watched address and data type; the cursors and what is missing are kept under the work folder."""
    store = TableStore(spark, fresh_dir(spark, "resume"))
    return RS.resume_points(_chain(spark, data_dir), store, load(spark, data_dir, "watchlist"), load(spark, data_dir, "sync_cursors"), CONFIRMATIONS,
                            run_time_of(spark, data_dir))


def _seeded_store(spark, data_dir, name) -> TableStore:
    store = TableStore(spark, fresh_dir(spark, name))
    store.append("addresses", load(spark, data_dir, "sync_cursors"))
    return store


def backfill(spark, data_dir):
    store = _seeded_store(spark, data_dir, "backfill")
    return SY.run_sync(_chain(spark, data_dir), store, load(spark, data_dir, "watchlist"), "backfill", CONFIRMATIONS, 5000,
                       run_time_of(spark, data_dir))


def delta_sync(spark, data_dir):
    store = _seeded_store(spark, data_dir, "delta")
    return SY.run_sync(_chain(spark, data_dir), store, load(spark, data_dir, "watchlist"), "delta", CONFIRMATIONS, 5000,
                       run_time_of(spark, data_dir))


def stream_sync(spark, data_dir):
    """Delta cycles over the landed tables read as a stream, in a fresh folder under the work folder."""
    return SS.stream_sync(
        spark, data_dir, load(spark, data_dir, "watchlist"), load(spark, data_dir, "sync_cursors"),
        fresh_dir(spark, "stream-sync"), CONFIRMATIONS, 5000,
    )


def whole_chain_ingest(spark, data_dir):
    store = TableStore(spark, fresh_dir(spark, "chain"))
    return I.whole_chain_ingest(_chain(spark, data_dir), store, CONFIRMATIONS, run_time_of(spark, data_dir))


def preview_ingest(spark, data_dir):
    store = TableStore(spark, fresh_dir(spark, "preview"))
    return I.preview_ingest(_chain(spark, data_dir), store, CONFIRMATIONS)


def preview_sync(spark, data_dir):
    store = _seeded_store(spark, data_dir, "preview-sync")
    return I.preview_sync(_chain(spark, data_dir), store, load(spark, data_dir, "watchlist"), "backfill", CONFIRMATIONS, 5000,
                          run_time_of(spark, data_dir))


# Enrichment -----------------------------------------------------------------
def classify_accounts(spark, data_dir):
    return _chain(spark, data_dir).accounts


def classify_contracts(spark, data_dir):
    return _chain(spark, data_dir).roles


def contract_metadata(spark, data_dir):
    return _chain(spark, data_dir).metadata


def contracts_enriched(spark, data_dir):
    c = _chain(spark, data_dir)
    return C.contracts_enriched(c.creations, c.metadata)


def detect_proxies(spark, data_dir):
    return C.detect_proxies(load(spark, data_dir, "rpc_state_calls"))


def enrichment_backlog(spark, data_dir):
    c = _chain(spark, data_dir)
    return C.enrichment_backlog(c.current_txs, c.current_transfers, c.current_approvals, c.accounts, c.raw("rpc_state_calls"))


def contract_dependencies(spark, data_dir):
    c = _chain(spark, data_dir)
    return U.contract_dependencies(V.latest_rows(c.traces, ["lower(tx_hash)", "trace_id"], "landed_at"), c.accounts)


def implementation_usage(spark, data_dir):
    c = _chain(spark, data_dir)
    return U.implementation_usage(c.raw("rpc_state_calls"), c.current_txs)


def merge_labels(spark, data_dir):
    """Merged labels, appended to a versioned labels table and read back through its current rows."""
    store = TableStore(spark, fresh_dir(spark, "labels"))
    c = _chain(spark, data_dir)
    store.append("labels", L.label_rows(c.merged_labels))
    store.append("label_rejects", c.label_rejects)
    return store.current("labels").select("address", "label", "confidence", "sources", "updated_at")


def checksum_audit(spark, data_dir):
    texts = load(spark, data_dir, "watchlist").select(F.col("address").alias("address_text")).unionByName(
        load(spark, data_dir, "address_labels").select(F.col("address").alias("address_text"))
    )
    return L.checksum_audit(texts)


# Wallet views -----------------------------------------------------------------
def wallet_summary(spark, data_dir):
    c = _chain(spark, data_dir)
    return W.wallet_summary(c.current_txs, c.current_transfers, c.current_approvals)


def address_counters(spark, data_dir):
    c = _chain(spark, data_dir)
    return W.address_counters(c.current_txs, c.current_transfers, c.current_approvals)


def token_activity(spark, data_dir):
    return W.token_activity(_chain(spark, data_dir).current_transfers)


def nft_activity(spark, data_dir):
    return W.nft_activity(_chain(spark, data_dir).current_transfers)


def token_top_holders(spark, data_dir):
    return W.token_top_holders(W.token_activity(_chain(spark, data_dir).current_transfers), 10)


def open_approvals(spark, data_dir):
    return W.open_approvals(_chain(spark, data_dir).current_approvals)


def approval_exposure(spark, data_dir):
    """Transfers are decoded once and written, as the sums of tokens and of NFTs both read them twice."""
    c = _chain(spark, data_dir)
    moved = written(c.current_transfers.select("from_addr", "to_addr", "token", "token_id", "amount_raw", "standard", "block_number"), "transfers")
    return AP.approval_exposure(W.open_approvals(c.current_approvals), W.token_activity(moved), W.nft_activity(moved))


def dapp_usage(spark, data_dir):
    c = _chain(spark, data_dir)
    return W.dapp_usage(c.current_external, c.best_labels)


def activity_timeline(spark, data_dir):
    c = _chain(spark, data_dir)
    return W.activity_timeline(W.activity_items(c.current_txs, c.current_transfers, c.current_approvals), 20)


def list_page(spark, data_dir):
    """The first page of the most active transfer party's list."""
    c = _chain(spark, data_dir)
    legs = c.current_transfers.select(F.explode(F.array(F.lower("from_addr"), F.lower("to_addr"))).alias("a"))
    top = legs.where(F.col("a") != "").groupBy("a").count().orderBy(F.desc("count"), "a").first()
    return W.list_page(c.current_transfers, top["a"] if top else "", size=50, offset=0)


def labeled_counterparties(spark, data_dir):
    c = _chain(spark, data_dir)
    items = W.activity_items(c.current_txs, c.current_transfers, c.current_approvals)
    return W.labeled_counterparties(items, c.accounts, c.roles, c.best_labels)


def token_balance_history(spark, data_dir):
    c = _chain(spark, data_dir)
    return B.token_balance_history(c.current_transfers, c.blocks)


def fund_exposure(spark, data_dir):
    """Where funds from phishing and sanctioned addresses can have gone."""
    c = _chain(spark, data_dir)
    sources = c.merged_labels.where(F.col("label").isin(*RISK_LABELS)).select("label", "address")
    return FW.fund_exposure(FW.payments(c.current_txs, c.current_transfers), sources)


def wallet_origins(spark, data_dir):
    return FW.wallet_origins(FW.native_payments(_chain(spark, data_dir).current_txs))


def transaction_effects(spark, data_dir):
    c = _chain(spark, data_dir)
    return FW.transaction_effects(c.current_txs, c.current_transfers)


def wallet_profiles(spark, data_dir):
    return profiles_of(_chain(spark, data_dir), SY.validate_addresses(load(spark, data_dir, "watchlist"))[0].select("address"))


def method_gas_stats(spark, data_dir):
    return W.method_gas_stats(_chain(spark, data_dir).current_external)


def daily_chain_activity(spark, data_dir):
    c = _chain(spark, data_dir)
    return W.daily_chain_activity(c.current_external, c.current_transfers, c.creations, c.blocks)


def rejected_inputs(spark, data_dir):
    """Landed rows that no job can use, kept with their reason and counted by it."""
    return keep_rejects(spark, {name: load(spark, data_dir, name) for name in reject_rules()}, fresh_dir(spark, "rejected"))


# Monitoring -----------------------------------------------------------------
def provider_call_rates(spark, data_dir):
    return M.provider_call_rates(M.receipt_lookups(load(spark, data_dir, "ingest_run_logs")))


def receipt_rate_alerts(spark, data_dir):
    """Alerts from the run logs read as a stream; the alert table is kept under the work folder."""
    stream = landed_stream(spark, data_dir, "ingest_run_logs")
    return SM.stream_rate_alerts(spark, stream, load(spark, data_dir, "provider_quotas"), fresh_dir(spark, "rate-alerts"))


def receipt_rate_alerts_batch(spark, data_dir):
    """The same alerts computed in one batch over all run logs."""
    rates = M.provider_call_rates(M.receipt_lookups(load(spark, data_dir, "ingest_run_logs")))
    return M.receipt_rate_alerts(rates, load(spark, data_dir, "provider_quotas"))


def watchlist_alerts(spark, data_dir):
    """Alerts from the landed logs read as a stream; the alerts table is kept under the work folder."""
    watched = SY.validate_addresses(load(spark, data_dir, "watchlist"))[0]
    risky = _chain(spark, data_dir).merged_labels.where(F.col("label").isin(*RISK_LABELS))
    return SA.stream_watchlist_alerts(spark, landed_stream(spark, data_dir, "rpc_logs"), watched, risky, fresh_dir(spark, "watchlist-alerts"))


def run_error_summary(spark, data_dir):
    return M.run_error_summary(load(spark, data_dir, "ingest_run_logs"))
