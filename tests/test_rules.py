"""Single rules on small hand-made rows, with expected values written out."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from chainsift.operators.contracts import SLOT_EIP1967, detect_proxies
from chainsift.operators.versions import reorg_changes
from chainsift.plans.chain import Chain
from chainsift.plans.ingest import preview_ingest
from chainsift.plans.store import TableStore
from chainsift.plans.sync import count_in_ranges, pending_ranges, run_sync
from chainsift.schemas import LANDED, load
from chainsift.sources.abi import abi_catalog
from chainsift.streaming.sync import STREAMED, stream_sync

DAY = dt.datetime(2024, 3, 1)
CALLS = "address string, method string, argument string, block_number long, landed_at timestamp, success boolean, result_hex string"


def test_proxy_implementation_is_the_end_of_the_word(spark):
    first = "0x000000000000000000000000" + "78a0d85422603b6375998f7b8bb5f1b0b8a1c2d3"
    second = first[:-1] + "4"
    rows = [("0xAA", "eth_getStorageAt", SLOT_EIP1967, n, DAY, True, word) for n, word in ((1, first), (2, first), (3, second), (4, "0x1f"))]
    found = detect_proxies(spark.createDataFrame(rows, CALLS)).orderBy("block_number").collect()
    assert [(r["block_number"], r["implementation"], r["is_upgrade"]) for r in found] == [
        (1, "0x78a0d85422603b6375998f7b8bb5f1b0b8a1c2d3", False),
        (3, "0x78a0d85422603b6375998f7b8bb5f1b0b8a1c2d4", True),
        (4, "0x" + "0" * 38 + "1f", True),
    ]


def test_of_landings_at_one_time_the_greater_block_is_later(spark):
    ddl = "tx_hash string, log_index long, block_number long, data_hex string, topics array<string>, removed boolean, landed_at timestamp"
    logs = spark.createDataFrame([("0x1", 0, 7, "0x", [], False, DAY), ("0x1", 0, 5, "0x", [], True, DAY)], ddl)
    r = reorg_changes(logs).first()
    assert (r["first_block"], r["last_block"], r["removed_last"]) == (5, 7, False)


def test_only_json_lists_are_abi_documents(spark):
    entry = '{"type":"function","name":"foo","inputs":[]}'
    docs = spark.createDataFrame([("one", entry, DAY), ("many", f" [{entry}]", DAY)], "abi_label string, abi_json string, loaded_at timestamp")
    found, bad = abi_catalog(docs)
    assert [(r["abi_label"], r["signature"]) for r in found.collect()] == [("many", "foo()")]
    assert [r["abi_label"] for r in bad.collect()] == ["one"]


def test_ranges_reject_unknown_modes_and_take_batch_zero_as_a_thousand(spark):
    ranges = spark.createDataFrame([("0x1", 0, 1999, True)], "address string, lo long, hi long, has_range boolean")
    assert [r["batch_to"] for r in pending_ranges(ranges, "delta", 0).orderBy("batch_from").collect()] == [999, 1999]
    with pytest.raises(ValueError):
        pending_ranges(ranges, "sideways", 10)


def test_preview_runs_on_one_store_count_their_own_rows(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="preview-"))
    first, second = (sorted(map(tuple, preview_ingest(Chain(spark, small_dir), store).collect())) for _ in range(2))
    assert first == second


def test_rows_that_land_late_reach_the_streamed_tables(spark, small_dir):
    """Landed rows arrive spread at random over three triggers, with a restart before the last."""
    landed, root = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="stream-")
    watch, seed = load(spark, small_dir, "watchlist"), load(spark, small_dir, "sync_cursors")
    parts = {name: load(spark, small_dir, name).withColumn("part", F.pmod(F.xxhash64("landed_at" if "landed_at" in LANDED[name] else "loaded_at", F.lit(3)), F.lit(3))) for name in STREAMED}
    for part in range(3):
        for name, rows in parts.items():
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{landed}/{name}.parquet")
        if part:
            stream_sync(spark, landed, watch, seed, root, max_files_per_trigger=1)

    batch = TableStore(spark, tempfile.mkdtemp(prefix="batch-"))
    batch.append("addresses", seed.withColumn("address", F.lower("address")))
    run_sync(Chain(spark, small_dir), batch, watch, "backfill", 12, 5000, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    streamed = TableStore(spark, f"{root}/tables")
    for table in ("logs", "traces", "transactions", "token_transfers", "approvals", "contracts"):
        rows = []
        for store in (streamed, batch):
            df = store.current(table)
            rows.append(sorted(str(tuple(r)) for r in df.drop("ingested_at", "updated_at", "run_id", "block_bucket").collect()))
        assert rows[0] == rows[1], table


def test_rows_are_counted_in_ranges_of_any_length(spark):
    rng = random.Random(9)
    blocks = [rng.choice([5, 99, 100, 101, rng.randint(0, 2000)]) for _ in range(400)]
    ranges = [(f"a{i}", lo, lo + rng.choice([0, 1, 50, 1500, 10**9])) for i, lo in enumerate(rng.choices([0, 1, 100, 101, 700, 1999, 5000], k=40))]
    found = count_in_ranges(
        spark.createDataFrame([(b,) for b in blocks], "block_number long"), spark.createDataFrame(ranges, "address string, lo long, hi long"), 100
    )
    assert {r["address"]: r["examined"] for r in found.collect()} == {a: sum(lo <= b <= hi for b in blocks) for a, lo, hi in ranges}
