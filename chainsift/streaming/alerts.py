"""Alerts, as logs arrive, about watched addresses that deal with risky ones.

Logs are read as a file stream with a checkpoint, so a restart goes on where the last run stopped.
Each micro-batch appends only alerts that the alerts table doesn't hold yet.  So a log that lands
again, or a batch that is tried again after a crash, adds nothing twice, and the table doesn't
depend on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.functions.addresses import ZERO_ADDRESS
from chainsift.operators.decode import decode_approvals, decode_token_transfers
from chainsift.operators.joins import checked_broadcast
from chainsift.plans.store import TableStore
from chainsift.sources.landed import read_logs

ALERT_KEY = ["kind", "tx_hash", "log_index", "token", "address", "counterparty", "label"]
ALERTS = "watchlist_alerts"


def alerts_of(logs: DataFrame, watched: DataFrame, risky: DataFrame) -> DataFrame:
    """Alerts that typed logs give, each once.

    ``watched`` has ``address``, ``risky`` has ``address, label``.  ``sent`` and ``received`` are token
    transfers between a watched and a risky address, ``approved`` lets a risky address spend.  Logs
    that a reorganisation removed and approvals that revoke give none.
    """
    standing = logs.where("not removed")
    event = [F.lower("tx_hash").alias("tx_hash"), "log_index", F.lower("token").alias("token"), "landed_at"]

    def side(kind: str, address: str, other: str):
        return F.struct(F.lit(kind).alias("kind"), F.lower(address).alias("address"), F.lower(other).alias("counterparty"))

    moved = decode_token_transfers(standing, ["landed_at"]).select(
        *event, F.explode(F.array(side("sent", "from_addr", "to_addr"), side("received", "to_addr", "from_addr"))).alias("side")
    )
    operator = (F.col("standard") == "erc721") & (F.col("token_id") == "")
    revoked = (
        F.when(F.col("standard") == "erc20", F.col("amount_raw") == "0")
        .when(operator, F.col("is_approval_for_all") == 0)
        .otherwise(F.col("spender") == ZERO_ADDRESS)
    )
    given = decode_approvals(standing, ["landed_at"]).where((F.col("standard") != "") & ~revoked).select(*event, side("approved", "owner", "spender").alias("side"))
    sides = moved.unionByName(given).select("*", "side.*").drop("side")
    marked = risky.select(F.col("address").alias("counterparty"), "label").distinct()
    hits = sides.join(checked_broadcast(watched.select("address").distinct()), "address").join(checked_broadcast(marked), "counterparty")
    return hits.groupBy(*ALERT_KEY).agg(F.min("landed_at").alias("landed_at"))


def stream_watchlist_alerts(spark: SparkSession, landed_logs: DataFrame, watched: DataFrame, risky: DataFrame, root: str) -> DataFrame:
    """Read the stream of landed logs to its end, and return all alerts so far.

    ``root`` holds the alerts table and the stream's checkpoint; call again with it to go on.
    """
    store = TableStore(spark, root)

    def sink(arrived: DataFrame, batch_id: int) -> None:
        found = alerts_of(read_logs(arrived)[0], watched, risky)
        store.append(ALERTS, found.join(store.read(ALERTS).select(*ALERT_KEY), ALERT_KEY, "left_anti"))

    stream = landed_logs.writeStream.foreachBatch(sink).option("checkpointLocation", f"{store.root}/_checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    return store.read(ALERTS).select(*ALERT_KEY, "landed_at")
