"""Hybrid search and daily figures on small hand-made rows, with expected values written out."""

import datetime as dt
from chainsift.operators.wallet import daily_chain_activity

DAY_MS = 86_400_000
TIME = dt.datetime(2024, 3, 1)
VECTORS = "entity_kind string, entity_id string, model string, dim int, embedding array<float>, updated_at timestamp"
TXS = "tx_hash string, block_number long, from_addr string, to_addr string, value_raw string, input_method string"


def test_daily_figures(spark):
    txs = spark.createDataFrame(
        [(1, "0xA", "0xb", 1, 10), (1, "0xa", "0xa", 0, 5), (2, "0xb", "", 1, 7), (3, "0xc", "0xa", 1, None), (9, "0xd", "0xd", 0, 1)],
        "block_number long, from_addr string, to_addr string, status int, gas_used long",
    )
    transfers = spark.createDataFrame([(2,), (2,), (4,)], "block_number long")
    creations = spark.createDataFrame([("0xe", 2)], "address string, first_seen_block long")
    blocks = spark.createDataFrame(
        [(1, 0 + DAY_MS, True), (2, 2 * DAY_MS - 1, True), (3, 2 * DAY_MS, True), (4, 3 * DAY_MS, True), (9, None, False)],
        "block_number long, ts_millis long, valid boolean",
    )
    found = sorted(tuple(r) for r in daily_chain_activity(txs, transfers, creations, blocks).collect())
    assert found == [
        (dt.date(1970, 1, 1), 1, 1, 1, 1, 1, 0, 0),
        (dt.date(1970, 1, 2), 3, 1, 22, 2, 2, 2, 1),
        (dt.date(1970, 1, 3), 1, 0, 0, 2, 1, 0, 0),
        (dt.date(1970, 1, 4), 0, 0, 0, 0, 0, 1, 0),
    ]
