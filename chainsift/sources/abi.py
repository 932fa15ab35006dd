"""ABI documents as a catalog of function selectors and event topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.hexnum import strip_ws
from chainsift.functions.keccak import keccak_hex_col

ABI_ENTRIES = "array<struct<type:string,name:string,inputs:array<struct<type:string>>>>"

# Names fixed for selectors whatever an ABI says.
OVERRIDES = [
    ("0x40c10f19", "mint"),
    ("0x4e71d92d", "claim"),
    ("0x0181b8ae", "deposit"),
    ("0x2e1a7d4d", "withdraw"),
]

# Names that fill gaps when no ABI entry names the selector.
FALLBACKS = [
    ("0xa9059cbb", "transfer"),
    ("0x095ea7b3", "approve"),
    ("0x23b872dd", "transferFrom"),
    ("0x70a08231", "balanceOf"),
    ("0xdd62ed3e", "allowance"),
    ("0x18160ddd", "totalSupply"),
    ("0x42842e0e", "safeTransferFrom"),
]


def _entries(text: Column) -> Column:
    """The entries of an ABI document, null if it is not a JSON list."""
    # Read as an array, a single JSON object would pass for a list of one.
    return F.when(text.rlike(r"^\s*\["), F.from_json(text, ABI_ENTRIES))


def is_entry_list(text: Column) -> Column:
    """Whether an ABI document is a JSON list."""
    return _entries(text).isNotNull()


def _parsed(docs: DataFrame) -> DataFrame:
    return docs.select("abi_label", "abi_json", "loaded_at", _entries(F.col("abi_json")).alias("entries"))


def abi_catalog(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per function or event entry with signature and selector (4 bytes)
    or topic (32 bytes); plus the documents that are not a JSON list.

    Entries with a blank name or a blank input type, and other entry kinds, are
    skipped.  Types lose all spaces; tuples are not expanded.
    """
    bad = _parsed(docs).where(F.col("entries").isNull()).select("abi_label", "loaded_at", F.lit("not a JSON list").alias("reason"))
    return catalog_entries(docs).drop("entry"), bad


def catalog_entries(docs: DataFrame) -> DataFrame:
    """The catalog with each entry's own JSON text as ``entry``."""
    texts = F.from_json("abi_json", "array<string>")
    entries = _parsed(docs).where(F.col("entries").isNotNull()).select(
        "abi_label", "loaded_at", F.posexplode(F.arrays_zip(F.col("entries").alias("e"), texts.alias("entry"))).alias("position", "_z")
    ).select("abi_label", "loaded_at", "position", "_z.e", "_z.entry")
    types = F.transform(F.coalesce(F.col("e.inputs"), F.array().cast("array<struct<type:string>>")),
                        lambda a: F.regexp_replace(F.coalesce(a["type"], F.lit("")), r"\s", ""))
    name = strip_ws(F.col("e.name"))
    keep = (
        F.col("e").isNotNull()
        & F.col("e.type").isin("function", "event")
        & F.coalesce(name != "", F.lit(False))
        & (F.size(F.filter(types, lambda t: t == "")) == 0)
    )
    cat = entries.where(keep).select(
        "abi_label", "loaded_at", F.col("position").cast("int").alias("position"), F.col("e.type").alias("kind"),
        name.alias("name"), F.concat(name, F.lit("("), F.array_join(types, ","), F.lit(")")).alias("signature"), "entry",
    )
    # Hash each distinct signature once, then join back on the small result.
    sigs = cat.select("signature").distinct().withColumn("digest", keccak_hex_col(F.col("signature")))
    return cat.join(sigs, "signature").select(
        "abi_label", "loaded_at", "position", "kind", "name", "signature",
        F.when(F.col("kind") == "function", F.concat(F.lit("0x"), F.substring("digest", 1, 8)))
        .otherwise(F.concat(F.lit("0x"), F.col("digest")))
        .alias("selector"),
        "entry",
    )


def selector_registry(catalog: DataFrame) -> DataFrame:
    """One name per selector or topic: overrides, then the first ABI entry (by
    loaded_at, abi_label, position), then fallbacks; for event topics the last
    ABI entry wins."""
    spark = catalog.sparkSession
    tiers = F.struct(F.col("tier"), F.col("loaded_at"), F.col("abi_label"), F.col("position"))
    fixed = spark.createDataFrame(
        [(s, n, "override", 0) for s, n in OVERRIDES] + [(s, n, "fallback", 2) for s, n in FALLBACKS],
        "selector string, name string, source string, tier int",
    ).select("selector", "name", "source", "tier", F.lit(None).cast("timestamp").alias("loaded_at"),
             F.lit(None).cast("string").alias("abi_label"), F.lit(None).cast("int").alias("position"))
    funcs = catalog.where(F.col("kind") == "function").select(
        "selector", "name", F.lit("abi").alias("source"), F.lit(1).alias("tier"), "loaded_at", "abi_label", "position"
    )
    chosen = fixed.unionByName(funcs).groupBy("selector").agg(F.min_by(F.struct("name", "source"), tiers).alias("w"))
    events = catalog.where(F.col("kind") == "event").groupBy("selector").agg(
        F.max_by(F.struct(F.col("name"), F.lit("abi").alias("source")), F.struct("loaded_at", "abi_label", "position")).alias("w")
    )
    return chosen.unionByName(events).select("selector", F.col("w.name").alias("name"), F.col("w.source").alias("source"))
