"""Token balances over time."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.functions.bigsum import exact_sums, is_decimal_text
from chainsift.operators.wallet import directed_legs
from chainsift.session import ship_package

BLOCKS_PER_PART = 10_000
FIRST_DAY = "1970-01-01"
HISTORY = "address string, token string, day date, change string, balance string"


def block_days(wanted: DataFrame, blocks: DataFrame) -> DataFrame:
    """``block_number, day`` for each distinct block of ``wanted``: its UTC date, or that of the last block before it with a valid time.

    Blocks without any such block before them fall on 1970-01-01.  The last valid day is carried
    forward within parts of 10,000 blocks, and then from part to part, so no task scans the chain.
    """
    midnight = F.floor(F.col("ts_millis") / 86_400_000).try_cast("int")
    dated = blocks.where("valid").select("block_number", F.date_add(F.lit(FIRST_DAY).cast("date"), midnight).alias("day"))
    asked = wanted.select("block_number", F.lit(None).cast("date").alias("day"), F.lit(True).alias("asked"))
    every = asked.unionByName(dated.withColumn("asked", F.lit(False))).groupBy("block_number").agg(F.max("day").alias("day"), F.bool_or("asked").alias("asked"))
    parts = every.withColumn("part", F.expr(f"block_number div {BLOCKS_PER_PART}"))
    latest = parts.groupBy("part").agg(F.max_by("day", F.when(F.col("day").isNotNull(), F.col("block_number"))).alias("latest"))
    # One row per 10,000 blocks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("part", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("part").orderBy("block_number")
    day = F.coalesce(F.last("day", ignorenulls=True).over(so_far), "carried", F.lit(FIRST_DAY).cast("date"))
    return parts.join(carried, "part").select("block_number", day.alias("day"), "asked").where("asked").drop("asked")


def token_balance_history(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each wallet's exact change and balance of each fungible token, for every day on which it changed hands.

    A balance counts what the given transfers moved, so it is negative where earlier ones are
    missing.  A self-transfer changes nothing but has its day.
    """
    legs = directed_legs(transfers.where(F.col("standard") == "erc20"), "from_addr", "to_addr", ["amount_raw", "block_number", F.lower("token").alias("token")])
    dated = legs.join(block_days(legs.select("block_number"), blocks), "block_number")
    amount = F.when(is_decimal_text(F.col("amount_raw")), F.col("amount_raw"))
    amounts = {"amount_in": F.when(F.col("dir") == "in", amount), "amount_out": F.when(F.col("dir") == "out", amount)}
    changes = exact_sums(dated, ["address", "token", "day"], amounts, differences={"change": ("amount_in", "amount_out")})
    # A wallet has at most one row a day for a token, so its history is short.
    ordered = changes.select("address", "token", "day", "change").repartition("address", "token").sortWithinPartitions("address", "token", "day")
    ship_package(transfers.sparkSession)
    return ordered.mapInArrow(_running_totals, HISTORY)


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the changes of each wallet and token, whose rows follow each other by day."""
    sys.set_int_max_str_digits(0)
    last, total = None, 0
    for batch in batches:
        out = []
        for address, token, change in zip(*(batch.column(c).to_pylist() for c in ("address", "token", "change"))):
            total = int(change) + (total if (address, token) == last else 0)
            last = address, token
            out.append(str(total))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], [*batch.schema.names, "balance"])
