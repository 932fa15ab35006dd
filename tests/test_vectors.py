"""Behaviour vectors: decoding shapes, value and calldata rules, traces, creations,
cursor ranges, exact sums and Keccak, each on small rows built here."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainsift.functions.bigsum import exact_sums
from chainsift.functions.hexnum import value_to_decimal
from chainsift.functions.keccak import eip55, keccak_hex
from chainsift.operators import contracts as C
from chainsift.operators import decode as D
from chainsift.operators import normalize as N
from chainsift.plans import sync as SY

LOG_DDL = "tx_hash string, log_index bigint, address string, topics array<string>, data_hex string, block_number bigint, ts_millis bigint"
TOKEN = "0x00000000000000000000000000000000000000aa"
A = "0x" + "0" * 24 + "1111111111111111111111111111111111111111"
B = "0x" + "0" * 24 + "2222222222222222222222222222222222222222"
OP = "0x" + "0" * 24 + "3333333333333333333333333333333333333333"


def word(n: int) -> str:
    return format(n, "064x")


def data(*ns: int) -> str:
    return "0x" + "".join(word(n) for n in ns)


def logs(spark, rows):
    return spark.createDataFrame([(f"0xtx{i}", i, TOKEN, t, d, 10, 0) for i, (t, d) in enumerate(rows)], LOG_DDL)


def transfers(spark, rows):
    df = D.decode_token_transfers(logs(spark, rows))
    return [r.asDict() for r in df.orderBy("log_index", "batch_ordinal").collect()]


def approvals(spark, rows):
    df = D.decode_approvals(logs(spark, rows))
    return [r.asDict() for r in df.orderBy("log_index").collect()]


def test_erc20_and_erc721_transfers(spark):
    out = transfers(spark, [
        ([D.TOPIC_TRANSFER, A, B], data(1234)),
        ([D.TOPIC_TRANSFER, A, B, "0x" + word(99)], "0x"),
    ])
    assert [(r["standard"], r["amount_raw"], r["token_id"]) for r in out] == [("erc20", "1234", ""), ("erc721", "1", "99")]
    assert out[0]["from_addr"] == "0x1111111111111111111111111111111111111111"
    assert out[0]["event_uid"] == "0xtx0:0"


def test_approvals_and_operator_flag(spark):
    out = approvals(spark, [
        ([D.TOPIC_APPROVAL, A, B], data(555)),
        ([D.TOPIC_APPROVAL, A, B, "0x" + word(42)], "0x"),
        ([D.TOPIC_APPROVAL_FOR_ALL, A, OP], data(1)),
        ([D.TOPIC_APPROVAL_FOR_ALL, A, OP], "0x"),
    ])
    assert [(r["standard"], r["amount_raw"], r["token_id"], r["is_approval_for_all"]) for r in out] == [
        ("erc20", "555", "", 0), ("erc721", "1", "42", 0), ("erc721", "0", "", 1), ("erc721", "0", "", 0),
    ]


def test_transfer_single_and_batches(spark):
    out = transfers(spark, [
        ([D.TOPIC_TRANSFER_SINGLE, OP, A, B], data(7, 99)),
        ([D.TOPIC_TRANSFER_BATCH, OP, A, B], data(64, 160, 2, 5, 7, 2, 100, 200)),
        ([D.TOPIC_TRANSFER_BATCH, OP, A, B], data(64, 160, 2, 11, 22, 1, 99)),
        ([D.TOPIC_TRANSFER_BATCH, OP, A, B], data(64, 160, 2, 7)),
        ([D.TOPIC_TRANSFER_BATCH, OP, A, B], data(1, 64, 0)),
        ([D.TOPIC_TRANSFER_BATCH, OP, A, B], data(64)),
    ])
    got = [(r["log_index"], r["token_id"], r["amount_raw"], r["batch_ordinal"], r["event_uid"]) for r in out]
    assert got == [
        (0, "7", "99", 0, "0xtx0:0"),
        (1, "5", "100", 0, "0xtx1:1:0"),
        (1, "7", "200", 1, "0xtx1:1:1"),
        (2, "11", "99", 0, "0xtx2:2:0"),
    ]


def test_huge_declared_length_is_capped_at_the_words_present(spark):
    out = transfers(spark, [([D.TOPIC_TRANSFER_BATCH, OP, A, B], data(64, 160, 2**62, 5, 7, 2, 100, 200))])
    assert [(r["token_id"], r["amount_raw"]) for r in out] == [("5", "100"), ("7", "200")]


def test_no_topics_unknown_topic_and_odd_shapes(spark):
    out = transfers(spark, [
        ([], data(1)),
        (["0x" + "ab" * 32, A, B], data(1)),
        ([D.TOPIC_TRANSFER, A], data(5)),
        ([D.TOPIC_TRANSFER[:10].upper().replace("0X", "0x") + "ffff", A, B], data(2**256 - 1)),
    ])
    assert [(r["log_index"], r["standard"], r["amount_raw"]) for r in out] == [
        (2, "", ""), (3, "erc20", str(2**256 - 1)),
    ]


def test_wide_data_is_read_whole(spark):
    wide = "0x" + word(1) + word(2)
    out = transfers(spark, [([D.TOPIC_TRANSFER, A, B], wide)])
    assert out[0]["amount_raw"] == str(int(wide[2:], 16))


def test_value_rule(spark):
    df = spark.createDataFrame([(v,) for v in ["0xde", " 0x2a ", "98765", "", "not-a-number", "0X2a", None]], "v string")
    got = [r[0] for r in df.select(value_to_decimal(F.col("v"))).collect()]
    assert got == ["222", "42", "98765", "0", "not-a-number", "0", "0"]


def test_method_labels(spark):
    reg = spark.createDataFrame([("0xa9059cbb", "transfer", "fallback")], "selector string, name string, source string")
    txs = spark.createDataFrame(
        [(i, v) for i, v in enumerate(["0xa9059cbb0000", "0xabcdef012345", "0x00000000abcd", "0x123", " 0XA9059CBB00 "])],
        "tx_hash int, input_hex string",
    )
    got = [r["input_method"] for r in N.label_methods(txs, reg).orderBy("tx_hash").collect()]
    assert got == ["transfer", "0xabcdef01", "", "", "transfer"]


def test_internal_calls_skip_only_root(spark):
    traces = spark.createDataFrame(
        [("0xT", "root", "0xa", "0xb", "0x0", 5, 0), ("0xT", "0-1", "0xA", "0xB", "0x10", 5, 0), ("0xT", "ROOT", "0xa", "0xb", "0x0", 5, 0)],
        "tx_hash string, trace_id string, from_addr string, to_addr string, value_wei string, block_number bigint, ts_millis bigint",
    )
    rows = N.internal_transactions(traces).collect()
    assert [(r["trace_id"], r["from_addr"], r["value_raw"], r["status"], r["input_method"]) for r in rows] == [("0-1", "0xa", "16", 1, None)]


def test_first_creation_wins_with_hash_tiebreak(spark):
    addr = "0x" + "c" * 40
    txs = spark.createDataFrame(
        [("0xbb", "0xs", "", 10, addr), ("0xcc", "0xs", "", 9, addr)],
        "tx_hash string, from_addr string, to_addr string, block_number bigint, contract_address string",
    )
    traces = spark.createDataFrame(
        [("0xaa", "0xs", "", 9, "create", " " + addr.upper().replace("0X", "0x") + " "),
         ("0x01", "0xs", "", 1, "create", "not-hex"), ("0x02", "0xs", "", 1, "call", "0x" + "d" * 40)],
        "tx_hash string, from_addr string, to_addr string, block_number bigint, type string, created_contract string",
    )
    rows = C.contract_creations(txs, traces).collect()
    assert [(r["address"], r["created_at_tx"], r["first_seen_block"]) for r in rows] == [(addr, "0xaa", 9)]


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize(
    "mode,head,n,cursor,lo_hi,new_cursor",
    [
        ("backfill", 20, 12, None, (0, 8), 8),
        ("backfill", 210, 12, 175, None, 175),
        ("backfill", 210, 0, 150, (151, 210), 210),
        ("backfill", 10, 12, None, None, None),
        ("delta", 140, 12, 100, (89, 128), 128),
        ("delta", 52, 12, 50, (29, 40), 40),
        ("delta", 90, 0, 40, (41, 90), 90),
    ],
)
def test_cursor_ranges(spark, mode, head, n, cursor, lo_hi, new_cursor):
    addr = "0x" + "1" * 40
    from_block = 200 if (mode, head, cursor) == ("backfill", 210, 175) else 0
    valid = spark.createDataFrame([(addr, from_block, 0)], "address string, from_block bigint, to_block bigint")
    seen = [] if cursor is None else [(addr, cursor, EPOCH, EPOCH, EPOCH)]
    cursors = spark.createDataFrame(seen, "address string, last_synced_block bigint, last_backfill_at timestamp, last_delta_at timestamp, updated_at timestamp")
    safe = head if n <= 0 else (None if head <= n else head - n)
    ranges = SY.sync_ranges(valid, SY.latest_checkpoints(valid, cursors), safe, mode, n)
    r = ranges.first()
    assert ((r["lo"], r["hi"]) if r["has_range"] else None) == lo_hi
    adv = SY.advance_checkpoints(ranges, mode, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).collect()
    assert (adv[0]["last_synced_block"] if adv else None) == new_cursor
    if lo_hi:
        batches = SY.pending_ranges(ranges, mode, 7).orderBy("batch_from").collect()
        covered = [b for row in batches for b in range(row["batch_from"], row["batch_to"] + 1)]
        assert covered == list(range(lo_hi[0], lo_hi[1] + 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 2**300), st.booleans()), min_size=1, max_size=12))
def test_exact_sums_match_python_integers(spark, rows):
    df = spark.createDataFrame([(k, str(v), "in" if inbound else "out") for k, v, inbound in rows], "k string, v string, dir string")
    got = exact_sums(
        df, ["k"],
        {"i": F.when(F.col("dir") == "in", F.col("v")), "o": F.when(F.col("dir") == "out", F.col("v"))},
        differences={"net": ("i", "o")},
    ).collect()
    for r in got:
        ins = sum(v for k, v, inbound in rows if k == r["k"] and inbound)
        outs = sum(v for k, v, inbound in rows if k == r["k"] and not inbound)
        assert (r["i"], r["o"], r["net"]) == (str(ins), str(outs), str(ins - outs))


def test_keccak_and_checksums():
    assert keccak_hex("") == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert keccak_hex("Transfer(address,address,uint256)") == D.TOPIC_TRANSFER[2:]
    assert eip55("5aaeb6053f3e94c9b9a09f33669435e7ef1beaed") == "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed"
