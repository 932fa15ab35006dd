"""Whole-chain ingestion (every address) into stored or preview tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.addresses import topic_party
from chainsift.operators.decode import decode_approvals, decode_token_transfers
from chainsift.operators.filters import confirmed_rows
from chainsift.operators.joins import checked_broadcast
from chainsift.operators.normalize import join_receipts
from chainsift.plans.chain import Chain
from chainsift.plans.store import TableStore
from chainsift.plans.sync import (
    advance_checkpoints, check_options, in_ranges, latest_checkpoints, output_tables, sync_ranges, validate_addresses, write_canonical,
    write_rejects,
)
from chainsift.session import written

PREVIEW_TABLES = ["logs", "traces", "transactions", "token_transfers", "approvals"]


def _confirmed_inputs(chain: Chain, confirmations: int):
    safe = chain.safe_head(confirmations)
    return (
        confirmed_rows(chain.logs, safe),
        confirmed_rows(chain.joined_txs, safe),
        confirmed_rows(chain.traces, safe),
    )


def whole_chain_ingest(chain: Chain, store: TableStore, confirmations: int = 12, run_time=None, run_id: str | None = None, fail_on_violation: bool = False) -> DataFrame:
    """Write the six stored tables for every landed row up to the safe head.

    Returns rows written per table (valid rows; failures go to quarantine),
    counted from the written files of this run.  With ``fail_on_violation``, a row that
    fails its checks stops the run before anything is written.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    run_id = run_id or f"chain-{run_time:%Y%m%dT%H%M%S%f}"
    logs, txs, traces = _confirmed_inputs(chain, confirmations)
    # Transactions and contracts, and the failed rows of both, read these again.
    txs = written(txs, "joined-transactions")
    write_canonical(store, output_tables(chain, logs, txs, traces), run_time, run_id, fail_on_violation)
    write_rejects(chain, store, confirmed_rows(chain.dropped_txs, chain.safe_head(confirmations)), run_id)
    return _written_counts(store, ["logs", "traces", "transactions", "token_transfers", "approvals", "contracts"], run_id)


def _written_counts(store: TableStore, tables: list[str], run_id: str | None) -> DataFrame:
    parts = []
    for t in tables:
        df = store.read(t)
        if run_id is not None and "run_id" in df.columns:
            df = df.where(F.col("run_id") == run_id)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(t).alias("table_name"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_ingest(chain: Chain, store: TableStore, confirmations: int = 12, run_id: str | None = None) -> DataFrame:
    """Write the five preview tables (``dev_*``): epoch-millisecond times, '' for
    NULL, every repeat kept, no version, no checks, no contracts table."""
    run_id = run_id or f"preview-{uuid.uuid4().hex[:12]}"
    logs, txs, traces = _confirmed_inputs(chain, confirmations)
    _write_preview(store, output_tables(chain, logs, txs, traces), run_id)
    return _written_counts(store, [f"dev_{n}" for n in PREVIEW_TABLES], run_id)


def _write_preview(store: TableStore, tables: dict[str, tuple[DataFrame, str | None]], run_id: str) -> None:
    for name in PREVIEW_TABLES:
        df, extra = tables[name]
        if extra:
            df = df.drop(extra)
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c) for c in df.columns])
        store.append(f"dev_{name}", df.withColumn("run_id", F.lit(run_id)))


def preview_sync(
    chain: Chain, store: TableStore, watchlist: DataFrame, mode: str = "backfill", confirmations: int = 12, batch: int = 5000,
    run_time=None, run_id: str | None = None,
) -> DataFrame:
    """Write what a watchlist run would store into the preview tables, and count each address's rows per table.

    Ranges and rows are those of ``run_sync``; cursors are appended last, to the ``addresses`` of this
    store.  A row counts once for each watched address that it names within that address's range.
    Returns ``address, table_name, range_from, range_to, row_count``.
    """
    check_options(mode, confirmations, batch)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    run_id = run_id or f"preview-{uuid.uuid4().hex[:12]}"
    valid, rejects = validate_addresses(watchlist)
    store.append("watchlist_rejects", rejects.withColumn("run_id", F.lit(run_id)))
    ranges = written(sync_ranges(valid, latest_checkpoints(valid, store.read("addresses")), chain.safe_head(confirmations), mode, confirmations), "preview-ranges")
    both = [F.lower("from_addr"), F.lower("to_addr")]
    parties = {"logs": [F.lower("address"), *[topic_party(F.col("topics"), i) for i in (1, 2, 3)]], "txs": both, "traces": both}
    inputs = {"logs": chain.logs, "txs": chain.block_txs, "traces": chain.traces}
    chosen = {name: in_ranges(rows, ranges, parties[name]) for name, rows in inputs.items()}
    chosen["txs"] = join_receipts(chosen["txs"], chain.receipts)[0]
    chosen = {name: written(rows, f"preview-{name}") for name, rows in chosen.items()}
    _write_preview(store, output_tables(chain, *chosen.values()), run_id)

    wanted = checked_broadcast(ranges.where("has_range").select(F.col("address").alias("watched"), "lo", "hi"))
    own = {
        name: rows.withColumn("watched", F.explode(F.array_distinct(F.array(*parties[name])))).join(wanted, "watched").where(F.col("block_number").between(F.col("lo"), F.col("hi")))
        for name, rows in chosen.items()
    }
    counted = {
        "dev_logs": own["logs"],
        "dev_traces": own["traces"],
        "dev_transactions": own["txs"].select("watched").unionByName(own["traces"].where(F.lower("trace_id") != "root").select("watched")),
        "dev_token_transfers": decode_token_transfers(own["logs"], ["watched"]),
        "dev_approvals": decode_approvals(own["logs"], ["watched"]),
    }
    names = F.explode(F.array(*map(F.lit, counted))).alias("table_name")
    rows = ranges.where("has_range").select("address", names, F.col("lo").alias("range_from"), F.col("hi").alias("range_to"))
    counts = None
    for name, df in counted.items():
        part = df.groupBy(F.col("watched").alias("address")).agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    report = written(rows.join(counts, ["address", "table_name"], "left").fillna(0, ["row_count"]), "preview-counts")
    store.append("addresses", advance_checkpoints(ranges, mode, run_time))
    return report
