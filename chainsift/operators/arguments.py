"""Named, typed arguments of events and contract calls, by the ABI entries that describe them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.abi_values import INDEXED, layout_of, values_of
from chainsift.functions.hexnum import strip_ws
from chainsift.operators.joins import checked_broadcast
from chainsift.operators.versions import latest_rows

_INPUTS = "struct<inputs:array<struct<name:string,type:string>>>"


def argument_entries(entries: DataFrame, kind: str) -> DataFrame:
    """One entry per selector and number of indexed inputs: the first by load time, label and position.

    ``entries`` are those of ``catalog_entries``.  Returns ``selector, indexed, name, inputs, layout``.
    """
    first = (
        entries.where(F.col("kind") == kind)
        .withColumn("layout", layout_of(F.col("entry")))
        .withColumn("indexed", F.regexp_count("layout", F.lit(INDEXED)))
        .groupBy("selector", "indexed")
        .agg(F.min_by(F.struct("name", "entry", "layout"), F.struct("loaded_at", "abi_label", "position")).alias("e"))
    )
    inputs = F.transform(
        F.from_json("e.entry", _INPUTS)["inputs"],
        lambda i: F.struct(F.coalesce(i["name"], F.lit("")).alias("name"), F.regexp_replace(i["type"], r"\s", "").alias("type")),
    )
    return first.select("selector", "indexed", "e.name", inputs.alias("inputs"), "e.layout")


def _one_row_each(rows: DataFrame, keys: list[str]) -> DataFrame:
    """An output row per argument; ``rows`` have ``keys, inputs, layout, topics, data``."""
    valued = rows.select(*keys, "inputs", values_of(F.col("layout"), F.col("topics"), F.col("data")).alias("values"))
    pairs = F.arrays_zip(F.col("inputs").alias("i"), F.col("values").alias("value"))
    return valued.select(*keys, F.posexplode(pairs).alias("position", "a")).select(
        *keys, "position", F.col("a.i.name").alias("name"), F.col("a.i.type").alias("type"), F.col("a.value").alias("value")
    )


def decode_events(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """A row per argument of every log that an ABI event describes.

    An event fits by its topic and by how many of its inputs are indexed.  Integers are decimal
    text, addresses and bytes lower-case hex, lists stand in square brackets.  An indexed text,
    byte string or list has only its hash.  Tuples, and values that the data doesn't hold wholly,
    are null; the other arguments of such a log are read all the same.
    """
    known = checked_broadcast(argument_entries(entries, "event"))
    rows = logs.select(
        F.lower("tx_hash").alias("tx_hash"), "log_index", F.lower("address").alias("address"), F.col("data_hex").alias("data"),
        F.lower(F.get("topics", F.lit(0))).alias("selector"), (F.size("topics") - 1).alias("indexed"), F.slice("topics", 2, 3).alias("topics"),
    )
    matched = rows.join(known, ["selector", "indexed"]).withColumnRenamed("name", "event")
    return _one_row_each(matched, ["tx_hash", "log_index", "address", "event"])


def decode_calls(block_txs: DataFrame, entries: DataFrame) -> DataFrame:
    """A row per argument of every contract call that an ABI function describes, by the rules of ``decode_events``.

    Of a transaction that landed more than once, the latest counts.  Contract creations are no calls.
    """
    known = checked_broadcast(argument_entries(entries, "function").drop("indexed"))
    latest = latest_rows(block_txs.select("tx_hash", "landed_at", "block_number", "to_addr", "input_hex"), ["tx_hash"], "landed_at")
    calls = latest.where("to_addr <> ''").withColumn("input", F.lower(strip_ws(F.col("input_hex")))).select(
        "tx_hash", "block_number", F.col("to_addr").alias("contract"), F.substring("input", 1, 10).alias("selector"),
        F.substring("input", 11, 2**31 - 1).alias("data"), F.lit(None).cast("array<string>").alias("topics"),
    )
    return _one_row_each(calls.join(known, "selector").withColumnRenamed("name", "method"), ["tx_hash", "block_number", "contract", "method"])
