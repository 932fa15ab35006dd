"""Landed rows that no job can use: kept unchanged with the reason, and counted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.functions.addresses import is_address, is_canonical_address
from chainsift.functions.hexnum import quantity
from chainsift.sources.abi import is_entry_list
from chainsift.sources.landed import block_millis, receipt_is_valid


def reject_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per landed table the reasons to reject a row; the first that holds counts."""
    failed = ("error", F.col("error").isNotNull())
    return {
        "rpc_logs": [failed, ("no_hash", F.col("transactionHash").isNull())],
        "rpc_blocks": [failed, ("bad_number", quantity(F.col("number")).isNull()), ("bad_time", block_millis().isNull())],
        "rpc_receipts": [("bad_receipt", ~receipt_is_valid())],
        "watchlist": [("bad_address", ~is_address(F.col("address")))],
        "address_labels": [
            ("bad_address", ~is_canonical_address(F.lower("address"))),
            ("bad_confidence", ~F.coalesce(F.col("confidence").between(0, 1), F.lit(False))),
        ],
        "abi_documents": [("not_a_list", ~is_entry_list(F.col("abi_json")))],
    }


REJECTS = (
    "table_name string, reason string, tx_hash string, block_number long, provider string, landed_at timestamp, "
    "error_code long, error_message string"
)


def failed_responses(tables: dict[str, DataFrame]) -> DataFrame:
    """The landed error envelopes of log and block requests, with their code and message, in the form of ``REJECTS``."""
    nothing = F.lit(None)
    parts = [
        tables[name].where("error is not null").select(
            F.lit(name).alias("table_name"), F.lit("error").alias("reason"), nothing.cast("string").alias("tx_hash"),
            nothing.cast("long").alias("block_number"), "provider", "landed_at", F.col("error.code").alias("error_code"),
            F.col("error.message").alias("error_message"),
        )
        for name in ("rpc_logs", "rpc_blocks")
    ]
    return parts[0].unionByName(parts[1])


def keep_rejects(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the rejected rows of each table under ``root``, with all their columns and a ``reason``.

    Returns how many there are per table, reason, provider and error.  A row counts once, and
    repeated rows repeat.
    """
    reports = []
    for name, rules in reject_rules().items():
        reason = F.coalesce(*[F.when(holds, F.lit(label)) for label, holds in rules])
        path = f"{root}/{name}"
        tables[name].withColumn("reason", reason).where("reason is not null").write.parquet(path)
        kept = spark.read.schema(tables[name].withColumn("reason", F.lit("")).schema).parquet(path)
        nothing = F.lit(None)
        reports.append(
            kept.select(
                F.lit(name).alias("table_name"),
                "reason",
                (F.col("provider") if "provider" in kept.columns else nothing.cast("string")).alias("provider"),
                (F.col("error.code") if "error" in kept.columns else nothing.cast("bigint")).alias("error_code"),
                (F.col("error.message") if "error" in kept.columns else nothing.cast("string")).alias("error_message"),
            )
        )
    every = reduce(DataFrame.unionByName, reports)
    return every.groupBy(*every.columns).agg(F.count("*").alias("row_count"))
