"""Approvals, contract calls, resume points and alerts against plain Python on made-up chain rows."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest

from chainsift.functions.addresses import ZERO_ADDRESS
from chainsift.operators.approvals import approval_exposure
from chainsift.operators.contracts import SLOT_EIP1822, SLOT_EIP1967, enrichment_backlog
from chainsift.operators.usage import contract_dependencies, implementation_usage
from chainsift.plans.chain import Chain
from chainsift.plans.resume import resume_points
from chainsift.plans.store import TableStore
from chainsift.schemas import LANDED, load, schema
from chainsift.streaming.alerts import stream_watchlist_alerts
from chainsift.streaming.sources import landed_stream

DAY = dt.datetime(2024, 3, 1)
A, B, C, T, E = ("0x" + x * 20 for x in ("aa", "bb", "cc", "dd", "ee"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _land(spark, root, name, rows):
    spark.createDataFrame(rows, schema(LANDED[name])).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_a_spender_can_take_what_owners_still_hold(spark):
    big = str(2**256 - 1)
    approvals = [
        ("a", "t", "fungible", "s", "", big, True), ("b", "t", "fungible", "s", "", "7", False), ("c", "t", "fungible", "s", "", "7", False),
        ("d", "t", "fungible", "s", "", "junk", False), ("a", "t", "fungible", "r", "", "5", False),
        ("a", "n", "operator", "s", "", "0", False), ("a", "n", "nft", "s", "1", "1", False), ("b", "n", "nft", "s", "1", "1", False),
        ("b", "n", "nft", "s", "9", "1", False), ("a", "n", "nft", "r", "2", "1", False), ("c", "n", "nft", "q", "1", "1", False),
    ]
    tokens = [("a", "t", str(10**40)), ("b", "t", "30"), ("c", "t", "-4"), ("d", "t", "8")]
    nfts = [("a", "n", "1", "erc721", "1"), ("a", "n", "1", "erc1155", "3"), ("a", "n", "2", "erc1155", "10"), ("b", "n", "1", "erc1155", "2"), ("b", "n", "2", "erc1155", "5"), ("c", "n", "1", "erc721", "-1")]
    given = spark.createDataFrame(approvals, "owner string, token string, kind string, spender string, token_id string, amount_raw string, is_unlimited boolean")
    held = spark.createDataFrame(tokens, "address string, token string, net string"), spark.createDataFrame(nfts, "address string, token string, token_id string, standard string, net string")
    assert _rows(approval_exposure(given, *held)) == [
        ("q", "n", 1, 0, 0, "0", "0"), ("r", "n", 1, 0, 1, "0", "10"), ("r", "t", 1, 0, 1, "5", "0"),
        ("s", "n", 4, 0, 2, "0", "16"), ("s", "t", 4, 1, 2, str(10**40 + 7), "0"),
    ]
    assert approval_exposure(given.limit(0), *held).count() == 0


def test_dependencies_equal_comparing_all_frames_of_a_transaction(spark):
    rng = random.Random(21)
    known = ["0x" + f"{i:040x}" for i in range(1, 13)]
    frames = {}
    for tx in range(25):
        paths = [()]
        for _ in range(rng.randint(0, 12)):
            paths.append(rng.choice(paths) + (rng.randint(0, 11),))
        # Some frames never landed, among them roots.
        for path in {p for p in paths if rng.random() > 0.15}:
            kind = rng.choice(["call", "staticcall", "create", "create2"])
            frames[f"0xT{tx}", path] = (kind, rng.choice(known + ["", "0xbad"]), rng.choice(known).upper().replace("0X", "0x"), rng.randint(1, 99))
    chain = ["0x" + f"{i:040x}" for i in range(100, 140)]
    frames |= {("0xdeep", (0,) * i): ("call", "", a, 5) for i, a in enumerate(chain)}
    plain = {known[0], known[1]}
    expected = defaultdict(list)
    address = {k: (v[1] if v[0].startswith("create") else v[2]).lower() for k, v in frames.items()}
    for (tx, path), (_, _, _, block) in frames.items():
        for (other, above), _ in frames.items():
            pair = address[other, above], address[tx, path]
            if other == tx and len(above) < len(path) and path[: len(above)] == above and pair[0] != pair[1] and pair[1] not in plain and all(len(a) == 42 for a in pair):
                expected[pair].append((tx, len(path) - len(above), block))
    rows = [(tx, "-".join(map(str, path)) or "root", to, kind, made, block) for (tx, path), (kind, made, to, block) in frames.items()]
    traces = spark.createDataFrame(rows, "tx_hash string, trace_id string, to_addr string, type string, created_contract string, block_number long")
    accounts = spark.createDataFrame([(a, "eoa") for a in plain] + [(known[2], "contract")], "address string, account_type string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in contract_dependencies(traces, accounts).collect()}
    assert found == {k: (len({t for t, _, _ in v}), min(d for _, d, _ in v), max(b for _, _, b in v)) for k, v in expected.items()}
    assert found[chain[0], chain[39]] == (1, 39, 5)


def _state(address, block, method, argument, result, success=True, hour=0):
    return (address, block, method, argument, success, result, "p", DAY + dt.timedelta(hours=hour))


def test_calls_count_for_the_implementation_in_force(spark):
    one, two, three = ("0x" + x * 64 for x in "123")
    readings = [
        _state(A, 10, "eth_getStorageAt", SLOT_EIP1967, one), _state(A.upper().replace("0X", "0x"), 10, "eth_getStorageAt", SLOT_EIP1967, one),
        _state(A, 20, "eth_getStorageAt", SLOT_EIP1967, two, hour=1), _state(A, 20, "eth_getStorageAt", SLOT_EIP1967, three, hour=2),
        _state(A, 30, "eth_getStorageAt", SLOT_EIP1967, one, success=False), _state(A, 15, "eth_getStorageAt", SLOT_EIP1822, two),
        _state(B, 50, "eth_getStorageAt", SLOT_EIP1967, "0x" + "0" * 64), _state(C, 50, "eth_getStorageAt", SLOT_EIP1967, one),
    ]
    calls = [("x", A, 9, 1), ("x", A, 10, 1), ("x", A, 19, 0), ("y", A, 19, 1), ("x", A.upper().replace("0X", "0x"), 20, 0), ("x", B, 60, 1), ("x", C, 49, 1)]
    txs = spark.createDataFrame(calls, "from_addr string, to_addr string, block_number long, status int")
    short = ["0x" + x * 40 for x in "123"]
    assert _rows(implementation_usage(spark.createDataFrame(readings, schema(LANDED["rpc_state_calls"])), txs)) == sorted([
        (A, "eip1967", 10, 19, short[0], 3, 1, 2), (A, "eip1967", 20, None, short[2], 1, 1, 1), (A, "uups", 15, None, short[1], 3, 2, 2),
        (C, "eip1967", 50, None, short[0], 0, 0, 0),
    ], key=str)


def test_only_calls_that_never_succeeded_are_still_to_be_made(spark):
    parties = "from_addr string, to_addr string"
    txs = spark.createDataFrame([(A, B), (A, A.upper().replace("0X", "0x")), (A, ""), (C, ZERO_ADDRESS)], parties)
    transfers = spark.createDataFrame([(T, A, B), (T, T, A)], "token string, " + parties)
    approvals = spark.createDataFrame([("0xbad", B, None)], "token string, owner string, spender string")
    accounts = spark.createDataFrame([(A, "eoa"), (T, "contract"), (B, "contract")], "address string, account_type string")
    interfaces = ["0x01ffc9a7" + i + "0" * 56 for i in ("d9b67a26", "80ac58cd")]
    every = [("eth_call", a) for a in ["0x06fdde03", "0x95d89b41", "0x313ce567", "0x18160ddd", *interfaces]] + [("eth_getStorageAt", s) for s in (SLOT_EIP1967, SLOT_EIP1822)]
    made = [_state(T.upper().replace("0X", "0x"), 1, m, a.upper().replace("0X", "0x"), "0x") for m, a in every[1:]] + [_state(T, 1, *every[0], "0x", success=False), _state(T, 1, "eth_call", "0xother", "0x1")]
    found = enrichment_backlog(txs, transfers, approvals, accounts, spark.createDataFrame(made * 2, schema(LANDED["rpc_state_calls"])))
    assert _rows(found) == sorted([(C, "eth_getCode", "", 1), (T, *every[0], 2)] + [(B, m, a, 3) for m, a in every], key=str)


def test_a_sync_resumes_before_the_first_missing_response(spark):
    root = tempfile.mkdtemp(prefix="resume-")
    later = DAY + dt.timedelta(days=1)

    def block(number, txs, time="0x64", landed=DAY, error=None):
        return (hex(number), "0x1", None, time, [(h, a, b, "0x", "0x1") for h, a, b in txs], "p", landed, error)

    _land(spark, root, "rpc_blocks", [
        block(1, [("0xA1", A, B)]), block(5, [("0xa2", A.upper().replace("0X", "0x"), A), ("0xa3", C, B)]), block(7, [("0xa4", A, None)], time="soon"),
        block(8, [("0xa5", B, C)]), block(9, [("0xA5", B, C)], landed=later), block(2, [("0xa6", A, B)], error=(1, "busy")), block(30, [("0xa7", A, B)]),
    ])
    _land(spark, root, "rpc_receipts", [(h, "0x1", "0x1", gas, None, "block", "p", DAY) for h, gas in [("0xa1", "0x5"), ("0xa2", "bad"), ("0xa3", "0x5"), ("0xA4", "0x5")]])
    _land(spark, root, "rpc_traces", [(h, "0x1", [], "call", (A, B, "0x0"), None, "p", DAY) for h in ("0xA1", "0xa2", "0xa4")])
    watch = spark.createDataFrame([(A, 0, None, "me", DAY), (B, 6, 12, "me", DAY), (C, 0, 3, "me", DAY), (T, 90, 0, "me", DAY)], schema(LANDED["watchlist"]))
    cursors = spark.createDataFrame([(A, 1, DAY, DAY, DAY)], schema(LANDED["sync_cursors"]))
    store = TableStore(spark, tempfile.mkdtemp(prefix="resume-store-"))
    expected = [
        (A, "traces", 2, 18, 0, 18), (A, "transactions", 2, 18, 2, 4), (B, "traces", 6, 12, 1, 8), (B, "transactions", 6, 12, 1, 8),
        (C, "traces", 0, 3, 0, 3), (C, "transactions", 0, 3, 0, 3),
    ]
    for _ in range(2):  # A run that is repeated changes nothing.
        points = resume_points(Chain(spark, root), store, watch, cursors, 12, dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc), "run")
        assert _rows(points) == expected
    lost = store.read("missing_responses").select("data_type", "tx_hash", "block_number").distinct()
    assert _rows(lost) == [("traces", "0xa5", 9), ("transactions", "0xa2", 5), ("transactions", "0xa4", 7), ("transactions", "0xa5", 9)]


def _log(tx, topics, data="0x", removed=None, emitter=T, hour=0):
    full = [topics[0]] + ["0x" + t[2:].rjust(64, "0") for t in topics[1:]]
    return (tx, "0x1", emitter, full, data, "0xa", removed, "p", DAY + dt.timedelta(hours=hour), None)


@pytest.mark.parametrize("files_at_once", [1, None])
def test_each_alert_is_kept_once_however_the_stream_is_cut(spark, files_at_once):
    transfer, approval, for_all = (
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef", "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925",
        "0x17307eab39ab6107e8899845ad3d59bd9653f200f220920489ca2b5937696c31",
    )
    five, none = "0x" + f"{5:064x}", "0x" + "0" * 64
    logs = [
        _log("0x1", [transfer, A, B], five), _log("0x2", [transfer, B, A], five), _log("0x3", [approval, A, B], five), _log("0x4", [approval, A, B], none),
        _log("0x5", [for_all, A, B], none), _log("0x6", [for_all, A, B], "0x" + f"{1:064x}"), _log("0x7", [transfer, A, B], five, removed=True),
        _log("0x8", [transfer, A, C], five), _log("0x9", [transfer, C, B], five), _log("0xa", [approval, B, A], five), _log("0xb", [approval, A, B, five], "0x"),
        _log("0xc", [transfer, A, B], five), (None,) * 7 + ("p", DAY, (1, "busy")),
    ]
    folder, root = tempfile.mkdtemp(prefix="alert-logs-"), tempfile.mkdtemp(prefix="alerts-")
    again = [_log("0X1", [transfer, A, B], five, emitter=T.upper().replace("0X", "0x"), hour=5)]
    watched = spark.createDataFrame([(A,), (A,)], "address string")
    risky = spark.createDataFrame([(B, "phishing"), (B, "sanctioned")], "address string, label string")

    def run():
        return _rows(stream_watchlist_alerts(spark, landed_stream(spark, folder, "rpc_logs", files_at_once), watched, risky, root).drop("landed_at"))

    for part in (logs[:5], logs[5:-2], again):
        _land(spark, folder, "rpc_logs", part)
    kinds = {"0x1": "sent", "0x2": "received", "0x3": "approved", "0x6": "approved", "0xb": "approved"}
    expected = [(kind, tx, 1, T, A, B, label) for tx, kind in kinds.items() for label in ("phishing", "sanctioned")]
    assert run() == sorted(expected, key=str)
    # A restart reads only what has landed since.
    _land(spark, folder, "rpc_logs", again + logs[-2:])
    assert run() == sorted(expected + [("sent", "0xc", 1, T, A, B, label) for label in ("phishing", "sanctioned")], key=str)
    assert load(spark, folder, "rpc_logs").count() == len(logs) + 2
