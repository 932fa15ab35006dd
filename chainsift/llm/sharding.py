"""Shards of near equal bytes through fixed virtual slots and a versioned slot map."""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsift.llm.storage import stored

SLOTS = 4096
PARTS = 16
SLOT_MAP = "virtual_slot long, part long, bytes long, records long, shard int, first_slot long"


def slot_columns(key: Column, record: Column, slots: int = SLOTS) -> list[Column]:
    """The virtual slot of a record's key, and the record's own hash, which deals it to a part of that slot."""
    return [F.pmod(F.xxhash64(key), F.lit(slots)).alias("virtual_slot"), F.xxhash64(record).alias("record_hash")]


def _with_parts(records: DataFrame, shards: int) -> DataFrame:
    """Records with their ``part``: a slot has 16, or 16 for each shard that its bytes would fill."""
    slots = [(r["virtual_slot"], r["bytes"]) for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()]
    total = sum(size for _, size in slots)
    heavy = [(slot, -(-PARTS * shards * size // total)) for slot, size in slots if size * shards > total]
    parts = F.broadcast(records.sparkSession.createDataFrame(heavy, "virtual_slot long, parts long"))
    part = F.pmod("record_hash", F.coalesce("parts", F.lit(PARTS)))
    return records.join(parts, "virtual_slot", "left").withColumn("part", part).drop("record_hash", "parts")


def _numbered(rows: list[dict]) -> list[dict]:
    """Adds where each cell's records begin within their shard."""
    filled: dict[int, int] = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["virtual_slot"], r["part"])):
        r["first_slot"] = filled[r["shard"]]
        filled[r["shard"]] += r["records"]
    return rows


def _units(cells: list[dict], shards: int) -> list[list[dict]]:
    """What moves together: a slot, or its parts alone where it outweighs half a shard."""
    slots = defaultdict(list)
    for c in cells:
        slots[c["virtual_slot"]].append(c)
    most = sum(c["bytes"] for c in cells) / (2 * shards)
    units = []
    for own in slots.values():
        units += [own] if sum(c["bytes"] for c in own) <= most else [[c] for c in own]
    return sorted(units, key=lambda u: (-sum(c["bytes"] for c in u), u[0]["virtual_slot"], u[0]["part"]))


def new_slot_map(cells: list[dict], shards: int) -> list[dict]:
    """Version one of a map: slots go, largest first, to the shard with the fewest bytes."""
    queue = [(0, s) for s in range(shards)]
    for unit in _units(cells, shards):
        held, shard = heapq.heappop(queue)
        for c in unit:
            c["shard"] = shard
        heapq.heappush(queue, (held + sum(c["bytes"] for c in unit), shard))
    return _numbered(cells)


def add_shard(slot_map: list[dict]) -> list[dict]:
    """The next version with one more shard: slots move only into it, from whichever shard is fullest."""
    rows = [dict(r) for r in slot_map]
    new = max((r["shard"] for r in rows), default=-1) + 1
    held, owned = defaultdict(int), defaultdict(list)
    for unit in _units(rows, new + 1):
        held[unit[0]["shard"]] += sum(c["bytes"] for c in unit)
        owned[unit[0]["shard"]].append(unit)
    share = sum(held.values()) / (new + 1)
    for shard in sorted(owned, key=lambda s: (-held[s], s)):
        for unit in owned[shard]:
            size = sum(c["bytes"] for c in unit)
            if held[shard] - size >= share and held[new] + size <= share:
                held[shard], held[new] = held[shard] - size, held[new] + size
                for c in unit:
                    c["shard"] = new
    return _numbered(rows)


def store_slot_map(spark: SparkSession, rows: list[dict], root: str, version: int) -> DataFrame:
    """Write one version of a map under ``root`` and read it back; versions are never overwritten."""
    names = [f.split()[0] for f in SLOT_MAP.split(", ")]
    path = f"{root}/version={version}"
    spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SLOT_MAP).coalesce(1).write.parquet(path)
    return spark.read.schema(SLOT_MAP).parquet(path)


def assign_shards(records: DataFrame, shards: int, map_root: str) -> DataFrame:
    """``records(doc_id, size, virtual_slot, record_hash, ...)`` with ``shard``, ``slot`` and ``next_shard``.

    Bytes are summed per virtual slot, and the slot map that spreads them evenly is stored under
    ``map_root`` as version 1; version 2 is that map edited for one more shard, which gives
    ``next_shard``.  Records with one key stay together unless their slot alone outweighs half
    a shard; then its parts are placed one by one.  ``slot`` numbers the records of a shard
    from 0 without gaps.  The map has at most 65,536 rows and 17 more a shard at any size of the input.
    """
    spark = records.sparkSession
    records = _with_parts(records, shards)
    cells = records.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    first = new_slot_map([r.asDict() for r in cells.collect()], shards)
    current = store_slot_map(spark, first, map_root, 1)
    grown = store_slot_map(spark, add_shard(first), map_root, 2)
    slot_map = current.join(grown.select("virtual_slot", "part", F.col("shard").alias("next_shard")), ["virtual_slot", "part"]).select(
        "virtual_slot", "part", "shard", "first_slot", "next_shard"
    )
    within = Window.partitionBy("virtual_slot", "part").orderBy(*[c for c in records.columns if c not in ("virtual_slot", "part")])
    numbered = records.withColumn("in_cell", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(slot_map), ["virtual_slot", "part"]).withColumn("slot", F.col("first_slot") + F.col("in_cell")).drop(
        "first_slot", "in_cell"
    )


def shard_documents(documents: DataFrame, shards: int, map_root: str) -> DataFrame:
    """Every document's shard under the law of near equal bytes.

    A document's size is its text's UTF-8 bytes and one more; null text has none.  Equal texts
    share a virtual slot, so copies meet in one shard.
    """
    text = F.coalesce("text", F.lit(""))
    records = documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *slot_columns(text, F.col("doc_id")),
    )
    return assign_shards(stored(records, "records"), shards, map_root)
