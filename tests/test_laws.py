"""Laws of the queries without a SQL statement: round trips, idempotence, paging,
constraint splits and approximate-search recall against a brute-force answer."""

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from chainsift.operators import filters as FL
from chainsift.operators import wallet as W
from chainsift.operators.versions import latest_rows
from chainsift.plans.chain import Chain
from chainsift.schemas import load
from chainsift.sources.jsonl import jsonl_roundtrip


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_jsonl_roundtrip_keeps_rows(spark, odd_dir):
    labels = load(spark, odd_dir, "address_labels")
    # Made-up extra row: non-ASCII text, a long value and a time with microseconds.
    extra = spark.createDataFrame(
        [("0x" + "ab" * 20, "zürich ✓ " + "x" * 5000, "made-up", None, dt.datetime(2024, 5, 1, 1, 2, 3, 456789))],
        labels.schema,
    )
    df = labels.unionByName(extra)
    back = jsonl_roundtrip(df, tempfile.mkdtemp(prefix="jsonl-") + "/out")
    cut = df.withColumn("updated_at", F.date_trunc("millisecond", "updated_at"))
    assert back.columns == df.columns
    assert rows(back) == rows(cut)


def test_constraint_split_is_a_partition_of_the_input(spark, odd_dir):
    labels = load(spark, odd_dir, "address_labels").withColumn("address", F.lower("address"))
    valid, quarantine = FL.check_constraints(labels, "labels")
    assert valid.count() + quarantine.count() == labels.count()
    assert quarantine.where(F.size("failed_columns") == 0).count() == 0


def test_pages_cover_the_list_once(spark, small_dir):
    c = Chain(spark, small_dir)
    transfers = c.current_transfers
    top = transfers.select(F.explode(F.array("from_addr", "to_addr")).alias("a")).where("a <> ''").groupBy("a").count()
    address = top.orderBy(F.desc("count"), "a").first()["a"]
    full = W.list_page(transfers, address, size=10_000, offset=0).collect()
    by_offset, by_key, offset, after = [], [], 0, None
    while True:
        page = W.list_page(transfers, address, size=7, offset=offset).orderBy("position").collect()
        if not page:
            break
        by_offset += page
        offset += 7
    while True:
        page = W.list_page(transfers, address, size=7, after=after).orderBy("position").collect()
        if not page:
            break
        by_key += page
        after = (page[-1]["block_number"], page[-1]["event_uid"])
    uids = [r["event_uid"] for r in sorted(full, key=lambda r: r["position"])]
    assert [r["event_uid"] for r in by_offset] == uids
    assert [r["event_uid"] for r in by_key] == uids
    assert [r["position"] for r in by_offset] == list(range(1, len(uids) + 1))


def test_counter_refresh_replaces_only_touched_buckets(spark):
    tx_ddl = "tx_hash string, block_number bigint, from_addr string, to_addr string, is_internal int, trace_id string"
    a, b, c = "0x" + "a" * 40, "0x" + "b" * 40, "0x" + "c" * 40
    v1 = spark.createDataFrame([("0x1", 5, a, b, 0, ""), ("0x2", 25_000, a, c, 0, ""), ("0x3", 7, b, c, 0, "")], tx_ddl)
    # A replay moves 0x1 from bucket 0 to bucket 1; 0x2 in bucket 2 is untouched.
    replay = spark.createDataFrame([("0x1", 15_000, a, b, 0, "")], tx_ddl)
    v2 = v1.where("tx_hash <> '0x1'").unionByName(replay)
    none_t = spark.createDataFrame([], "block_number bigint, from_addr string, to_addr string")
    none_a = spark.createDataFrame([], "block_number bigint, owner string, spender string")
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    stored = W.address_counters(v1, none_t, none_a).withColumn("updated_at", F.lit(t0).cast("timestamp"))
    touched = W.touched_buckets(replay, v1, ["tx_hash"])
    assert sorted(r["bucket"] for r in touched.collect()) == [0, 1]
    delta = W.refresh_address_counters(stored, v2, none_t, none_a, touched, t1)
    assert {r["bucket"] for r in delta.collect()} <= {0, 1}
    after = W.current_address_counters(stored.unionByName(delta))
    assert rows(after) == rows(W.address_counters(v2, none_t, none_a))
