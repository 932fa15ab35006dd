"""Rejected landed rows: the first reason counts, and what is kept equals what landed."""

import datetime as dt
import tempfile

from chainsift.plans.rejects import keep_rejects, reject_rules
from chainsift.schemas import LANDED, load, schema

DAY = dt.datetime(2024, 3, 1)


def test_each_row_counts_under_its_first_reason(spark):
    # Made-up rows, most of them broken on purpose.
    failed = (-32000, "busy")
    address = "0x" + "Ab" * 20
    rows = {
        "rpc_logs": [(None,) * 7 + ("p", DAY, failed)] * 2 + [(None,) * 7 + ("p", DAY, None), ("0x1",) + (None,) * 6 + ("p", DAY, None)],
        "rpc_blocks": [
            (None, None, None, None, None, "p", DAY, failed),
            ("zz", None, None, "zz", None, "p", DAY, None),
            ("0x1", None, None, None, None, "q", DAY, None),
            ("0x1", None, None, "0x2", None, "p", DAY, None),
        ],
        "rpc_receipts": [("0x1", "0x1", s, g, None, "block", "p", DAY) for s, g in (("0x1", "0x5"), (None, "0x5"), ("?", "0x5"), ("0x1", "?"))],
        "watchlist": [(a, 0, 0, "me", DAY) for a in (address, address + "\n", None)],
        "address_labels": [(address, "x", "s", None, DAY), (address + " ", "x", "s", None, DAY)],
        "abi_documents": [("a", "[]", DAY), ("b", "{}", DAY), ("c", None, DAY)],
    }
    tables = {name: spark.createDataFrame(r, schema(LANDED[name])) for name, r in rows.items()}
    found = {tuple(r) for r in keep_rejects(spark, tables, tempfile.mkdtemp() + "/kept").collect()}
    assert found == {
        ("rpc_logs", "error", "p", -32000, "busy", 2),
        ("rpc_logs", "no_hash", "p", None, None, 1),
        ("rpc_blocks", "error", "p", -32000, "busy", 1),
        ("rpc_blocks", "bad_number", "p", None, None, 1),
        ("rpc_blocks", "bad_time", "q", None, None, 1),
        ("rpc_receipts", "bad_receipt", "p", None, None, 2),
        ("watchlist", "bad_address", None, None, None, 2),
        ("address_labels", "bad_address", None, None, None, 1),
        ("address_labels", "bad_confidence", None, None, None, 1),
        ("abi_documents", "not_a_list", None, None, None, 2),
    }


def test_rejected_rows_are_kept_whole(spark, odd_dir):
    tables = {name: load(spark, odd_dir, name) for name in reject_rules()}
    root = tempfile.mkdtemp() + "/kept"
    report = keep_rejects(spark, tables, root)
    for name, landed in tables.items():
        kept = spark.read.parquet(f"{root}/{name}")
        assert kept.drop("reason").exceptAll(landed).isEmpty()
        assert kept.count() == sum(r["row_count"] for r in report.where(f"table_name = '{name}'").collect())
