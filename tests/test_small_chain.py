"""Jobs and views over a made-up chain of a few rows, with expected output written out by hand."""

import datetime as dt
import tempfile

import pytest

from chainsift import queries as Q
from chainsift.operators.normalize import internal_transactions
from chainsift.operators.versions import reorg_retractions, without_undone
from chainsift.operators.wallet import address_counters, current_address_counters
from chainsift.plans.chain import Chain
from chainsift.plans.ingest import preview_sync, whole_chain_ingest
from chainsift.plans.store import TableStore
from chainsift.plans.sync import output_tables, reject_counts, run_sync
from chainsift.schemas import LANDED, load, schema

DAY = dt.datetime(2024, 3, 1)
RUN = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
A, B, C, T, E = ("0x" + x * 20 for x in ("aa", "bb", "cc", "dd", "ee"))
UPPER = "0x" + "AA" * 20
TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
CHECKSUMMED = "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed"


def _word(value):
    return f"{int(value, 16) if isinstance(value, str) else value:064x}"


def _log(tx, index, emitter, sender, receiver, amount):
    return (tx, index, emitter, [TRANSFER, "0x" + _word(sender), "0x" + _word(receiver)], "0x" + _word(amount), "0xa", None, "p", DAY, None)


ROWS = {
    "rpc_blocks": [
        ("0xa", "0x1", None, "0x64", [("0xF1", UPPER, B, "0xa9059cbb" + _word(1), "0x5"), ("0xf2", B, B, "0x", "0x3"), ("0xf5", A, None, "0x6000", "0x0")], "p", DAY, None),
        ("0x14", "0x2", None, "0xc8", [("0xf3", C, A, "0x", "0x1")], "p", DAY, None),
        ("0x1e", "0x3", None, "0x12c", [("0xf4", A, B, "0x", "0x9")], "p", DAY, None),
        ("0x28", "0x4", None, "0x190", [], "p", DAY, None),
        (None, None, None, None, None, "p", DAY, (-32005, "limit exceeded")),
    ],
    "rpc_receipts": [
        ("0xf1", "0xa", "0x1", "0x10", None, "block", "p", DAY),
        ("0xF2", "0xa", "0x1", "0x8", "", "block", "p", DAY),
        ("0xf4", "0x1e", "0x0", "0x20", None, "block", "p", DAY),
        ("0xf5", "0xa", "0x1", "0x40", " " + E.upper().replace("0X", "0x"), "block", "p", DAY),
    ],
    "rpc_traces": [
        ("0xf1", "0xa", [], "call", (A, B, "0x5"), None, "p", DAY),
        ("0xf1", "0xa", [0], "call", (B, C, "0x2"), None, "p", DAY),
        ("0xf1", "0xa", [0], "call", (B, C, "0x2"), None, "p", DAY),
    ],
    "rpc_logs": [
        _log("0xF1", "0x0", T, A, B, 7), _log("0xF1", "0x0", T, A, B, 7), _log("0xf1", "0x1", "junk", A, C, 5),
        (None,) * 7 + ("p", DAY, (-32000, "busy")),
    ],
    "watchlist": [(UPPER, 0, None, "me", DAY), (" " + B, 0, 0, "me", DAY)],
    "address_labels": [(B, " Router\t", "s", 0.5, DAY), (B, "bridge", "s", 0.25, DAY), ("0xbad", "x", "s", 0.5, DAY), (CHECKSUMMED, "y", "s", 1, DAY), (CHECKSUMMED.replace("a", "A"), "y", "t", 1, DAY)],
    "rpc_state_calls": [
        (E, 10, "eth_getCode", "", True, "0x6000", "p", DAY),
        (B, 10, "eth_getCode", "", True, "0x60", "p", DAY),
        (B, 11, "eth_getCode", "", False, None, "p", DAY),
        (E.upper().replace("0X", "0x"), 10, "eth_call", "0x06fdde03", True, "0x" + _word(32) + _word(5) + "Münz".encode().hex().ljust(64, "0"), "p", DAY),
        (E, 9, "eth_call", "0x313ce567", True, "0x" + _word(18), "p", DAY),
        (E, 10, "eth_call", "0x313ce567", True, "0x" + _word(300), "p", DAY),
    ],
    "abi_documents": [("a", '[{"type":"function","name":"Move","inputs":[]},{"type":"event","name":"Transfer","inputs":[]}]', DAY)],
}


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="small-chain-")
    for name, ddl in LANDED.items():
        rows = [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in ROWS.get(name, [])]
        if name == "address_labels":
            table = spark.createDataFrame(rows, ddl.replace("decimal(5,4)", "string"), verifySchema=False).selectExpr("address", "label", "source", "cast(confidence as decimal(5,4)) confidence", "updated_at")
        else:
            table = spark.createDataFrame(rows, schema(ddl))
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(df, *columns):
    return sorted((tuple(r) for r in (df.selectExpr(*columns) if columns else df).collect()), key=str)


FRAME = ("0xf1", 10, 100_000, B, C, "2", 0, 1, None, 1, "0")


def test_transactions_and_their_stored_form(spark, folder):
    expected = [
        ("0xf1", 10, 100_000, A, B, "5", 16, 1, "transfer", 0, ""), ("0xf2", 10, 100_000, B, B, "3", 8, 1, "", 0, ""),
        ("0xf4", 30, 300_000, A, B, "9", 32, 0, "", 0, ""), ("0xf5", 10, 100_000, A, "", "0", 64, 1, "", 0, ""), FRAME, FRAME,
    ]
    assert _rows(Q.all_transactions(spark, folder)) == sorted(expected, key=str)
    stored = _rows(Q.canonical_rows(spark, folder), "tx_hash", "unix_millis(ts)", "input_method", "trace_id")
    assert stored == sorted(((r[0], r[2], r[8] or None, r[10] or None) for r in expected), key=str)
    frames = Chain(spark, folder).traces_timed
    assert internal_transactions(frames, [C.upper()]).count() == 2 and internal_transactions(frames, [A]).count() == 0


def test_wallet_views(spark, folder):
    summary = {r["address"]: tuple(r)[1:] for r in Q.wallet_summary(spark, folder).collect()}
    assert summary == {
        A: (3, 0, 0, 1, "0", "5", 0, 112, 2, 0, 1, 10, 30),
        B: (1, 3, 1, 0, "8", "5", 0, 8, 1, 0, 2, 10, 30),
        C: (0, 0, 1, 0, "2", "0", 0, 0, 1, 0, 1, 10, 10),
    }
    assert _rows(Q.dapp_usage(spark, folder)) == [(A, B, "router", 1, 1, 0, 10)]
    assert _rows(Q.method_gas_stats(spark, folder)) == [("", 3, 1, 104, 64, 2), ("transfer", 1, 0, 16, 16, 1)]
    of_c = [r for r in _rows(Q.activity_timeline(spark, folder)) if r[0] == C]
    assert of_c == [(C, 1, 10, "tx", "0xf1:1:0", B), (C, 2, 10, "transfer", "0xf1:1", A)]
    near_a = _rows(Q.labeled_counterparties(spark, folder).where(f"address = '{A}'"), "counterparty", "interactions", "account_type", "label")
    assert near_a == [(B, 3, "contract", "router"), (C, 1, None, None)]


def test_logs_selectors_and_contracts(spark, folder):
    assert _rows(Q.filter_logs(spark, folder), "tx_hash", "log_index", "address") == [("0xF1", 0, T)] * 2
    registry = {r["selector"]: (r["name"], r["source"]) for r in Q.selector_registry(spark, folder).collect()}
    assert registry["0xa9059cbb"] == ("transfer", "fallback") and registry["0x2e1a7d4d"] == ("withdraw", "override")
    assert sorted(v for v in registry.values() if v[1] == "abi") == [("Move", "abi"), ("Transfer", "abi")]
    assert _rows(Q.contract_metadata(spark, folder)) == [(E, "Münz", None, None)]
    assert _rows(Q.contracts_enriched(spark, folder)) == [(E, 1, "Münz", "", 0, "0xf5", 10)]
    audit = {r["address_text"]: (r["status"], r["occurrences"]) for r in Q.checksum_audit(spark, folder).collect()}
    assert audit == {
        B: ("no_checksum", 2), UPPER: ("no_checksum", 1), " " + B: ("invalid", 1), "0xbad": ("invalid", 1),
        CHECKSUMMED: ("valid", 1), CHECKSUMMED.replace("a", "A"): ("bad_checksum", 1),
    }


def test_a_sync_writes_rows_rejects_and_counters_once(spark, folder):
    store, chain, watch = TableStore(spark, tempfile.mkdtemp(prefix="sync-")), Chain(spark, folder), load(spark, folder, "watchlist")
    for number in range(2):
        when = RUN + dt.timedelta(days=number)
        cursors = run_sync(chain, store, watch, "delta", 12, 5000, when, f"run{number}", counters=True)
        assert [tuple(r)[:2] for r in cursors.collect()] == [(A, 28)]
        assert _rows(store.current("transactions"), "tx_hash", "is_internal", "value_raw") == [("0xf1", 0, "5"), ("0xf5", 0, "0")]
        assert _rows(store.current("token_transfers"), "tx_hash", "from_addr", "to_addr", "amount_raw") == [("0xF1", A, B, "7")]
        assert _rows(store.current("contracts"), "address", "created_at_tx") == [(E, "0xf5")]
        # The second run replays only the blocks from 17 on.
        expected = [("rpc_blocks", "missing receipt", 1)] + ([("rpc_blocks", "error", 1), ("rpc_logs", "error", 1)] if not number else [])
        assert _rows(reject_counts(store, f"run{number}")) == sorted(expected)
    assert _rows(store.read("rejects").where("reason = 'error'"), "table_name", "error_code", "error_message") == [
        ("rpc_blocks", -32005, "limit exceeded"), ("rpc_logs", -32000, "busy"),
    ]
    assert _rows(store.read("quarantine"), "table_name", "row_key") == [("logs", "0xf1|1"), ("token_transfers", "0xf1|1||0")]
    counted = address_counters(*(store.current(t) for t in ("transactions", "token_transfers", "approvals")))
    assert _rows(current_address_counters(store.read("address_counters"))) == _rows(counted) == [(A, 0, 2, 1, 0), (B, 0, 1, 1, 0)]


def test_a_whole_chain_run_counts_its_rows_or_stops_before_writing(spark, folder):
    store = TableStore(spark, tempfile.mkdtemp(prefix="whole-"))
    with pytest.raises(ValueError, match="logs, token_transfers"):
        whole_chain_ingest(Chain(spark, folder), store, 12, RUN, fail_on_violation=True)
    assert not store.exists("logs") and not store.exists("quarantine")
    written = whole_chain_ingest(Chain(spark, folder), store, 12, RUN)
    assert _rows(written) == [("approvals", 0), ("contracts", 1), ("logs", 2), ("token_transfers", 2), ("traces", 3), ("transactions", 5)]
    assert "block_bucket" in store.read("contracts").columns
    assert _rows(store.read("rejects"), "table_name", "reason", "tx_hash", "error_code") == [
        ("rpc_blocks", "error", None, -32005), ("rpc_blocks", "missing receipt", "0xf3", None), ("rpc_logs", "error", None, -32000),
    ]


def test_a_preview_counts_what_names_the_address(spark, folder):
    store = TableStore(spark, tempfile.mkdtemp(prefix="preview-"))
    report = preview_sync(Chain(spark, folder), store, load(spark, folder, "watchlist"), run_time=RUN)
    names = {"dev_approvals": 0, "dev_logs": 3, "dev_token_transfers": 3, "dev_traces": 1, "dev_transactions": 2}
    assert _rows(report) == [(A, name, 0, 28, n) for name, n in names.items()]
    assert _rows(store.read("dev_transactions"), "tx_hash", "ts_millis") == [("0xf1", 100_000), ("0xf5", 100_000)]
    assert not any(store.exists(t) for t in ("contracts", "logs", "dev_contracts"))
    assert [r["last_synced_block"] for r in store.current("addresses").collect()] == [28]


def test_undone_rows_can_be_hidden(spark):
    later = DAY + dt.timedelta(days=1)
    landings = [(1, DAY, "0x1"), (1, DAY, "0x2"), (1, DAY, "0x3"), (1, later, "0x1"), (2, DAY, "0x3"), (3, DAY, "0x4"), (3, later, None), (4, DAY, None)]
    logs = [("0x1", 0, DAY, True), ("0x1", 0, later, False), ("0x1", 1, DAY, True), ("0X2", 0, DAY, True), ("0x3", 5, DAY, False)]
    traces = [("0x2", "root"), ("0X2", "root"), ("0x4", "0-1"), ("0x1", "root")]
    undone = reorg_retractions(
        spark.createDataFrame(landings, "block_number long, landed_at timestamp, tx_hash string"),
        spark.createDataFrame(logs, "tx_hash string, log_index long, landed_at timestamp, removed boolean"),
        spark.createDataFrame(traces, "tx_hash string, trace_id string"),
    )
    assert _rows(undone) == [
        ("logs", "0x1", "1", "removed"), ("logs", "0x2", "0", "orphaned"), ("traces", "0x2", "root", "orphaned"), ("traces", "0x4", "0-1", "orphaned"),
        ("transactions", "0x2", "", "orphaned"), ("transactions", "0x4", "", "orphaned"),
    ]
    txs = spark.createDataFrame([("0X2", 0, None), ("0x2", 1, "root"), ("0x3", 0, None), ("0x4", 1, "7")], "tx_hash string, is_internal int, trace_id string")
    assert _rows(without_undone(txs, "transactions", undone), "tx_hash", "is_internal") == [("0x3", 0), ("0x4", 1)]
    moved = spark.createDataFrame([("0x1", 0), ("0x1", 1)], "tx_hash string, log_index long")
    assert _rows(without_undone(moved, "token_transfers", undone)) == [("0x1", 0)]
    made = spark.createDataFrame([("0x2",), ("0x1",)], "created_at_tx string")
    assert _rows(without_undone(made, "contracts", undone)) == [("0x1",)]


def test_logs_and_traces_get_their_time_without_a_shuffle(spark, small_dir):
    chain = Chain(spark, small_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = output_tables(chain, chain.logs, chain.joined_txs, chain.traces)
        for name in ("logs", "traces", "token_transfers", "approvals"):
            plan = tables[name][0]._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
