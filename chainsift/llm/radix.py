"""A distributed radix sort: numbers all rows of a table in key order without sorting any of them by comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift.llm.storage import stored
from chainsift.session import ship_package

_SIGN = -(2**63)


def radix_ordered(rows: DataFrame, keys: list[Column], digit_bits: int = 12, block_rows: int = 1 << 18) -> DataFrame:
    """``rows`` with ``place``, their number from 0 when ordered by ``keys``, rising and the first key leading.

    Keys are long columns without nulls.  Rows with equal keys follow each other in the order in
    which they are first stored.  An empty table stays empty.

    One stable counting pass per digit, from the last key's lowest to the first key's highest.  A
    pass counts digits per block of neighbouring rows; sums over smaller digits, and over the same
    digit in earlier blocks, say where each block's rows go.  A block holds at most ``block_rows``
    rows whatever the keys are, so a value that very many rows share is no burden.  Only bits in
    which the keys differ take passes.  Every pass is written, so a lost executor costs no earlier one.
    """
    ship_package(rows.sparkSession)
    named = {f"_key{i}": k for i, k in enumerate(keys)}
    # With the sign bit turned, the order of signed numbers is that of their bits.
    current = rows.select("*", *[k.bitwiseXOR(F.lit(_SIGN)).alias(n) for n, k in named.items()]).withColumn("place", F.monotonically_increasing_id())
    current = stored(current, "radix-pass")
    differ = current.agg(*[F.bit_or(F.col(n)).bitwiseXOR(F.bit_and(F.col(n))).alias(n) for n in named]).first()
    for name in reversed(named):
        for shift in range(0, ((differ[name] or 0) % 2**64).bit_length(), digit_bits):
            digit = F.shiftrightunsigned(name, shift).bitwiseAND(F.lit((1 << digit_bits) - 1))
            current = stored(_counting_pass(current.withColumn("_digit", digit), block_rows), "radix-pass")
    if not any(differ):
        current = _numbered(current, block_rows)
    return current.drop(*named)


def _numbered(rows: DataFrame, block_rows: int) -> DataFrame:
    """Gapless places for rows that are all alike."""
    return _counting_pass(rows.withColumn("_digit", F.lit(0).cast("long")), block_rows)


def _counting_pass(rows: DataFrame, block_rows: int) -> DataFrame:
    """Moves rows to the order of their ``_digit``, keeping their order within each digit."""
    blocks = rows.withColumn("_block", F.expr(f"place div {block_rows}"))
    counts = stored(blocks.groupBy("_digit", "_block").agg(F.count("*").alias("n")), "radix-counts")
    start, before = 0, []
    # One number per digit value.
    for row in sorted(counts.groupBy("_digit").agg(F.sum("n")).collect()):
        before.append((row[0], start))
        start += row[1]
    smaller = rows.sparkSession.createDataFrame(before, "_digit long, smaller long")
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.join(F.broadcast(smaller), "_digit").select(
        "_digit", "_block", (F.col("smaller") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("offset")
    )
    kept = rows.drop("_digit").schema
    columns = kept.fieldNames()

    def place(block: pa.Table, offset: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digits = block["_digit"].to_numpy()
        order = np.argsort(digits, kind="stable")
        offset = offset.sort_by("_digit")
        values, first, n = np.unique(digits[order], return_index=True, return_counts=True)
        to = offset["offset"].to_numpy()[np.searchsorted(offset["_digit"].to_numpy(), values)]
        places = np.empty(len(digits), dtype=np.int64)
        places[order] = np.repeat(to - first, n) + np.arange(len(digits))
        return block.set_column(block.schema.get_field_index("place"), "place", pa.array(places)).select(columns)

    return blocks.groupBy("_block").cogroup(offsets.groupBy("_block")).applyInArrow(place, kept)
