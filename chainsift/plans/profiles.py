"""Everything known about each watched address, in one row."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.addresses import topic_party
from chainsift.operators import wallet as W
from chainsift.operators.joins import checked_broadcast
from chainsift.plans.chain import Chain
from chainsift.session import written


def versions_naming(rows: DataFrame, keys: dict[str, Column], parties: list[Column], watched: DataFrame) -> DataFrame:
    """All versions of the rows of which any version names a watched address.

    A later version may no longer name it, and is needed to see that the earlier one is out of date.
    The keys found are few, so ``rows`` is read twice but shuffled only if they exceed a broadcast.
    """
    named = rows.select(*[k.alias(n) for n, k in keys.items()], F.explode(F.array_distinct(F.array(*parties))).alias("address"))
    found = checked_broadcast(named.join(watched, "address", "left_semi").select(*keys).distinct())
    return rows.join(found, [k == found[n] for n, k in keys.items()], "left_semi")


class WatchedChain(Chain):
    """The tables of a chain, cut to what concerns some addresses and written once for all views."""

    def __init__(self, whole: Chain, watched: DataFrame):
        super().__init__(whole.spark, whole.data_dir, whole.strict)
        self.whole = whole
        self.watched = checked_broadcast(watched.select("address"))

    def _cut(self, rows: DataFrame, keys: dict[str, Column], parties: list[Column], name: str) -> DataFrame:
        return written(versions_naming(rows, keys, parties, self.watched), name)

    @cached_property
    def _logs_split(self):
        parties = [topic_party(F.col("topics"), i) for i in (1, 2, 3)]
        keys = {"_hash": F.lower("tx_hash"), "_index": F.col("log_index")}
        return self._cut(self.whole.logs, keys, parties, "watched-logs"), self.whole.log_rejects

    @cached_property
    def block_txs(self) -> DataFrame:
        return self._cut(self.whole.block_txs, {"_hash": F.col("tx_hash")}, [F.col("from_addr"), F.col("to_addr")], "watched-transactions")

    @cached_property
    def traces(self) -> DataFrame:
        parties = [F.lower("from_addr"), F.lower("to_addr")]
        return self._cut(self.whole.traces, {"_hash": F.lower("tx_hash"), "_path": F.col("trace_id")}, parties, "watched-traces")


#: The lists of a profile, with the fields that each entry has; entries stand in the order of their fields.
LISTS = {
    "labels": ["label", "confidence"],
    "tokens": ["token", "count_in", "count_out", "net"],
    "nfts": ["token", "token_id", "standard", "net"],
    "approvals": ["token", "kind", "spender", "token_id", "is_unlimited"],
    "dapps": ["contract", "label", "calls"],
    "recent": ["rank", "block_number", "kind", "uid"],
}


def wallet_profiles(chain: Chain, watched: DataFrame, latest: int = 20) -> DataFrame:
    """One row per address of ``watched`` (``address``, lower-case and distinct): overview figures and complete lists.

    The lists hold its labels, fungible tokens, NFTs it still has, open approvals it gave, labelled
    contracts it called, and its ``latest`` items of activity.  An address without activity has
    zeros and empty lists.
    """
    c = WatchedChain(chain, watched)
    views = {
        "labels": chain.merged_labels,
        "tokens": W.token_activity(c.current_transfers),
        "nfts": W.nft_activity(c.current_transfers).where(~F.col("net").startswith("-") & (F.col("net") != "0")),
        "approvals": W.open_approvals(c.current_approvals).withColumnRenamed("owner", "address"),
        "dapps": W.dapp_usage(c.current_external, chain.best_labels),
        "recent": W.activity_timeline(W.activity_items(c.current_txs, c.current_transfers, c.current_approvals), latest),
    }
    summary = W.wallet_summary(c.current_txs, c.current_transfers, c.current_approvals).select(
        "address", F.struct("sent", "received", "failed", "wei_in", "wei_out").alias("figures")
    )
    entries = c.watched.unionByName(summary, allowMissingColumns=True)
    for name, fields in LISTS.items():
        entries = entries.unionByName(views[name].select("address", F.struct(*fields).alias(name)), allowMissingColumns=True)
    grouped = (
        entries.join(c.watched, "address", "left_semi")
        .groupBy("address")
        .agg(F.max("figures").alias("f"), *[F.sort_array(F.collect_list(name)).alias(name) for name in LISTS])
    )
    counts = [F.coalesce(f"f.{n}", F.lit(0).cast("long")).alias(n) for n in ("sent", "received", "failed")]
    sums = [F.coalesce(f"f.{n}", F.lit("0")).alias(n) for n in ("wei_in", "wei_out")]
    return grouped.select("address", *counts, *sums, *LISTS)
