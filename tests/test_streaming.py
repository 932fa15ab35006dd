"""Streams equal their batch counterparts, and a restart changes nothing."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from chainsift.operators import monitor as M
from chainsift.plans.chain import Chain
from chainsift.plans.store import TableStore
from chainsift.plans.sync import CURSOR_COLUMNS, run_sync
from chainsift.schemas import load
from chainsift.streaming.monitor import stream_rate_alerts
from chainsift.streaming.sources import landed_stream
from chainsift.streaming.sync import _envelopes, stream_sync

TABLES = ["logs", "traces", "transactions", "token_transfers", "approvals", "contracts"]
DROP = ["ingested_at", "updated_at", "run_id", "block_bucket"]


def _current(store, table):
    df = store.current(table)
    return sorted(tuple(r) for r in df.drop(*[c for c in DROP if c in df.columns]).collect())


def test_landed_rows_are_streamed_without_a_text_form(spark, small_dir, capsys):
    _envelopes(spark, small_dir, None).explain(True)
    plans = capsys.readouterr().out
    assert "transactionHash" in plans and "to_json" not in plans


def test_stream_sync_equals_one_backfill(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-sync-")
    watch, seed = load(spark, small_dir, "watchlist"), load(spark, small_dir, "sync_cursors")
    streamed = stream_sync(spark, small_dir, watch, seed, root)

    batch_store = TableStore(spark, tempfile.mkdtemp(prefix="batch-sync-"))
    batch_store.append("addresses", seed.withColumn("address", F.lower("address")))
    run_sync(Chain(spark, small_dir), batch_store, watch, "backfill", 12, 5000, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    batch = batch_store.current("addresses")

    s = {r["address"]: r["last_synced_block"] for r in streamed.collect()}
    b = {r["address"]: r["last_synced_block"] for r in batch.collect()}
    assert s == {a: b[a] for a in s}
    stream_store = TableStore(spark, f"{root}/tables")
    for t in TABLES:
        assert _current(stream_store, t) == _current(batch_store, t), t

    # A restart on the same folder finds nothing new and changes no current row.
    again = stream_sync(spark, small_dir, watch, seed, root)
    assert sorted(map(tuple, again.select(*CURSOR_COLUMNS).collect())) == sorted(map(tuple, streamed.select(*CURSOR_COLUMNS).collect()))
    for t in TABLES:
        assert _current(stream_store, t) == _current(batch_store, t), t


def test_stream_alerts_equal_batch_alerts(spark):
    # Made-up run log records: one provider busy for half an hour, one quiet.
    start = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(40):
        rows.append((i, start + dt.timedelta(seconds=45 * i), "info", " Busy-Node ", "receipt_lookup", 900, "r1"))
    for i in range(10):
        rows.append((100 + i, start + dt.timedelta(minutes=7 * i), "info", "quiet", "receipt_lookup", 5, "r2"))
    rows.append((200, start, "info", "quiet", "receipt_lookup", None, "r2"))
    folder = tempfile.mkdtemp(prefix="runlogs-")
    logs = spark.createDataFrame(rows, "log_id bigint, ts timestamp, level string, provider string, message string, receipt_calls bigint, run_id string")
    logs.write.parquet(f"{folder}/ingest_run_logs.parquet")
    quotas = spark.createDataFrame(
        [("busy-node", 4.0, start - dt.timedelta(days=1)), ("quiet", 1.0, start - dt.timedelta(days=1))],
        "provider string, calls_per_second double, effective_from timestamp",
    )
    streamed = stream_rate_alerts(spark, landed_stream(spark, folder, "ingest_run_logs"), quotas, tempfile.mkdtemp(prefix="alerts-"))
    batch = M.receipt_rate_alerts(M.provider_call_rates(M.receipt_lookups(load(spark, folder, "ingest_run_logs"))), quotas)
    s, b = sorted(map(tuple, streamed.collect())), sorted(map(tuple, batch.collect()))
    assert s == b
    assert {r[4] for r in b} == {"WARN", "CRIT"}
