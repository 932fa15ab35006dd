"""Mixing sources to target weights by Sainte-Lague apportionment of equal-word blocks."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.llm.storage import stored
from chainsift.operators.joins import checked_broadcast
from chainsift.session import ship_package

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SHARD_PLAN = "source string, shard long, source_size long, target double, passes long, run_start long, run_end long, run_length long"


def apportion(weights: list[float], seats: int) -> list[int]:
    """Whole seats for ``weights`` by highest quotients w/1, w/3, w/5, ...; earlier entries win ties.

    A divisor found by bisection gives all but the last few seats at once.
    """
    w = np.maximum(np.array(weights, dtype=float), 0)
    if not seats or not w.sum():
        return [0] * len(w)
    low, high = 0.0, 2 * seats / w.sum() + 1 / w[w > 0].min()
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if np.floor(w * mid + 0.5).sum() <= seats else (low, mid)
    given = np.floor(w * low + 0.5).astype(np.int64)
    queue = [(-x / (2 * g + 1), i) for i, (x, g) in enumerate(zip(w, given)) if x > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(given.sum())):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-w[i] / (2 * given[i] + 1), i))
    return given.tolist()


def source_targets(sizes: list[int], weights: list[float], total: int, most_repeats: float) -> list[float]:
    """Each source's share of ``total`` by weight, at most ``most_repeats`` times its size.

    What a source cannot take is shared again by weight among those still below their limit.
    """
    limits = [float(s * most_repeats) for s in sizes]
    targets = [0.0] * len(sizes)
    free = {i for i, x in enumerate(limits) if x > 0 and weights[i] > 0}
    left = float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        over = [i for i in free if unit * weights[i] > limits[i]]
        for i in over or free:
            targets[i] = limits[i] if over else unit * weights[i]
        if not over:
            break
        left -= sum(limits[i] for i in over)
        free -= set(over)
    return targets


def plan_mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most_repeats: int = 3,
    block_words: int = 32,
    seed: int = 7,
    shard_documents: int = 8192,
) -> DataFrame:
    """What a mix of the documents takes of each: ``doc_id, row_hash, source, size, source_size,
    target, taken, passes, spans``.

    Sources in code-point order, null last, get ``weights`` in turn; the mix is as large as the
    corpus.  Documents are dealt to shards by a seeded hash, and within a source and shard they
    stand in a seeded order that is cut into blocks of ``block_words`` words.  Highest quotients
    give each source, then each group of its shards, and then each shard a whole number of blocks.
    A shard takes its blocks in whole passes, and the rest as one run of blocks from a seeded
    start, wrapping around.  So a document is taken ``passes`` times whole, and ``spans`` are the
    word ranges taken once more.  ``taken`` counts all these words.

    A shard holds about ``shard_documents`` documents at any size of the corpus.  There are as many
    groups as a group has shards, and only word totals per source and group reach the driver: a
    thousand rows a source for eight billion documents.

    Null text has no words; a document without words is taken zero times.  Rows with the same id
    and text are alike, so reruns agree.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        documents.select(
            "doc_id", "source", F.xxhash64("source", text).alias("row_hash"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")
        ),
        "document-sizes",
    )
    shards = sized.count() // shard_documents + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "row_hash")
    sized = sized.withColumn("mark", order).withColumn("shard", F.pmod("mark", F.lit(shards)))
    words = sized.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    cells = stored(words.withColumn("group", F.col("shard") % math.isqrt(shards)), "shard-words")
    blocks = F.sum(F.ceil(F.col("words") / block_words)).alias("blocks")
    groups = cells.groupBy("source", "group").agg(F.sum("words").alias("words"), blocks).collect()

    by_source: dict[str | None, list] = {}
    for g in sorted(groups, key=lambda g: (g["source"] is None, g["source"] or "", g["group"])):
        by_source.setdefault(g["source"], []).append(g)
    sizes = [sum(g["words"] for g in own) for own in by_source.values()]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), most_repeats)
    quotas = apportion(targets, round(sum(targets) / block_words))
    rows = []
    for own, size, target, quota in zip(by_source.values(), sizes, targets, quotas):
        given = apportion([g["words"] for g in own], min(quota, most_repeats * sum(g["blocks"] for g in own)))
        rows += [(g["source"], g["group"], size, target, min(q, most_repeats * g["blocks"])) for g, q in zip(own, given)]
    shares = spark.createDataFrame(rows, "_source string, _group long, source_size long, target double, quota long")

    def share_out(own: pd.DataFrame) -> pd.DataFrame:
        """The blocks that each shard of one group takes."""
        own = own.sort_values("shard")
        size, target, quota = int(own["source_size"].iloc[0]), float(own["target"].iloc[0]), int(own["quota"].iloc[0])
        plan = []
        for source, shard, words, q in zip(own["source"], own["shard"], own["words"], apportion(own["words"].tolist(), quota)):
            n = -(-words // block_words)
            passes, extra = divmod(min(q, most_repeats * n), n) if n else (0, 0)
            first = hash_start(seed, shard, size, n)
            plan.append((source, shard, size, target, passes, first * block_words, (first + extra) * block_words, n * block_words))
        return pd.DataFrame(plan)

    ship_package(spark)
    known = cells.join(checked_broadcast(shares), F.col("source").eqNullSafe(F.col("_source")) & (F.col("group") == F.col("_group")))
    plan = stored(known.groupBy("source", "group").applyInPandas(share_out, SHARD_PLAN), "shard-plan")

    joined = sized.alias("d").join(
        checked_broadcast(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.shard") == F.col("p.shard"))
    )
    earlier = Window.partitionBy("d.source", "d.shard").orderBy("mark", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    placed = joined.select("doc_id", "row_hash", "d.source", "size", "source_size", "target", "passes", "run_start", "run_end", "run_length", begin.alias("begin"))

    def overlap(start, end):
        first = F.greatest(start, F.col("begin")) - F.col("begin")
        return F.struct(first.alias("first"), (F.least(end, F.col("begin") + F.col("size")) - F.col("begin")).alias("end"))

    wrapped = F.array(
        overlap(F.lit(0), F.col("run_end") - F.col("run_length")), overlap(F.col("run_start"), F.least("run_end", "run_length"))
    )
    spans = F.filter(wrapped, lambda s: s["end"] > s["first"])
    taken = F.aggregate("spans", F.col("passes") * F.col("size"), lambda sum_, s: sum_ + s["end"] - s["first"])
    return placed.withColumn("spans", spans).select(
        "doc_id", "row_hash", "source", "size", "source_size", "target", taken.alias("taken"), "passes", "spans"
    )


def hash_start(seed: int, shard: int, size: int, blocks: int) -> int:
    """A seeded first block of a shard's last, partial pass."""
    return int(np.random.default_rng([seed, shard, size]).integers(blocks)) if blocks else 0


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``: a row for each whole pass over a
    document, and a row with the text of each further span that the mix takes.

    Takes the options of ``plan_mix``.  Of a document without words nothing is taken.
    """
    key = ["id", "no_id", "row_hash", "copy"]

    def keyed(df: DataFrame, *columns: str) -> DataFrame:
        """Adds a key that also tells repeated rows apart."""
        df = df.select(*columns, F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id"), "row_hash")
        return df.withColumn("copy", F.row_number().over(Window.partitionBy(key[:3]).orderBy(key[:3])))

    whole = F.transform(
        F.when((F.col("passes") > 0) & (F.col("size") > 0), F.sequence(F.lit(1), F.col("passes"))).otherwise(F.array().cast("array<long>")),
        lambda _: F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("end")),
    )
    takes = keyed(plan_mix(documents, **options), "size", "passes", "spans").select(*key, "size", F.explode(F.concat(whole, "spans")).alias("span"))
    row_hash = F.xxhash64("source", F.coalesce("text", F.lit("")))
    rows = keyed(documents.select(F.struct("*").alias("row"), "doc_id", row_hash.alias("row_hash")), "row")
    # Splitting before each word keeps the white space with the word before it.
    words = F.split(F.ltrim("row.text", F.lit(" \t\n\x0b\x0c\r")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.array_join(F.slice(words, F.col("span.first") + 1, F.col("span.end") - F.col("span.first")), "")
    text = F.when((F.col("span.first") == 0) & (F.col("span.end") == F.col("size")), F.col("row.text")).otherwise(part)
    taken = rows.join(takes, key).withColumn("row", F.col("row").withField("text", text))
    return taken.select("row.*")
