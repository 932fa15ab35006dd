"""Exact sums of unbounded decimal integers held as text.

A decimal string is cut into 18-digit limbs (least significant first).  Limb
sums are ordinary ``decimal(38,0)`` aggregates, so Spark keeps partial
(map-side) aggregation and a hot key never gathers its raw rows in one place.
Each group then holds a few limb sums per amount.  Totals below about 37 digits
become text as Spark decimals; for longer ones (carries, sign, differences) it is
one Arrow-batched call per group, not per row.  Amounts of any width work: a
wider value only has more limbs.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainsift.session import ship_package

LIMB = 18
LIMB_TYPE = "decimal(38,0)"
_BASE = 10**LIMB


def is_decimal_text(c: Column) -> Column:
    """True for non-negative decimal integer text (digits only)."""
    return c.rlike(r"^[0-9]+\z")


def limbs(c: Column) -> Column:
    """Array of 18-digit limbs of a non-negative decimal string, least significant first.

    The padded text is cut once by a regular expression; the per-limb step
    only casts, so a very long value costs time linear in its length.
    """
    n = F.greatest(F.ceil(F.length(c) / LIMB).cast("int"), F.lit(1))
    chunks = F.regexp_extract_all(F.lpad(c, n * LIMB, "0"), F.lit(f"([0-9]{{{LIMB}}})"), 1)
    return F.transform(F.reverse(chunks), lambda x: x.cast(LIMB_TYPE))


NARROW_LIMBS = 5  # limbs held as columns: values up to 90 digits, which covers every 256-bit word


def _listed(narrow: Column, parts: Column) -> Column:
    """All limb sums of a total as text, which passes to Python much faster than arrays do: ``index:sum`` with spaces between."""
    low = F.transform(narrow, lambda s, i: F.concat_ws(":", i.cast("string"), F.coalesce(s, F.lit(0).cast(LIMB_TYPE)).cast("string")))
    high = F.transform(parts, lambda p: F.concat_ws(":", p["limb_idx"].cast("string"), p["limb_sum"].cast("string")))
    return F.array_join(F.concat(low, high), " ")


def _total(listed: str | None) -> int:
    """Sum of limb_sum * 10^(18 limb_idx), by Horner's rule from the top limb down,
    so a value of many limbs costs linear steps on one growing integer."""
    by_idx: dict[int, int] = {}
    for item in (listed or "").split():
        i, limb_sum = map(int, item.split(":"))
        by_idx[i] = by_idx.get(i, 0) + limb_sum
    total = 0
    for i in range(max(by_idx, default=-1), -1, -1):
        total = total * _BASE + by_idx.get(i, 0)
    return total


@F.pandas_udf(StringType())
def _limb_total_text(sums: pd.Series) -> pd.Series:
    sys.set_int_max_str_digits(0)
    return pd.Series([str(_total(s)) for s in sums], dtype=object)


@F.pandas_udf(StringType())
def _limb_difference_text(a: pd.Series, b: pd.Series) -> pd.Series:
    sys.set_int_max_str_digits(0)
    return pd.Series([str(_total(x) - _total(y)) for x, y in zip(a, b)], dtype=object)


def limb_total(narrow: Column, parts: Column) -> Column:
    """Decimal text of a total held as an array of narrow limb sums (limb i weighs
    10^(18 i)) plus an array of struct(limb_idx, limb_sum) for wider values."""
    ship_package()
    return _limb_total_text(_listed(narrow, parts))


def limb_difference(na: Column, pa: Column, nb: Column, pb: Column) -> Column:
    """``limb_total(na, pa) - limb_total(nb, pb)`` as signed decimal text."""
    ship_package()
    return _limb_difference_text(_listed(na, pa), _listed(nb, pb))


def exact_sums(
    df: DataFrame,
    keys: list[str],
    amounts: dict[str, Column],
    maxima: dict[str, Column] | None = None,
    differences: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Exact sums of several non-negative decimal amounts per group, in one aggregation.

    ``amounts`` maps an output name to a column of decimal text; NULL
    contributes nothing.  Returns ``keys``, one decimal-text column per amount
    ('0' for a group with no values), a ``<name>_count`` column with the number
    of non-NULL values, one column per entry of ``maxima`` (the greatest value
    of that expression) and one signed decimal-text column per entry of
    ``differences`` (``name: (minuend, subtrahend)``).

    Plan: values of up to 90 digits (every 256-bit word) become five limb columns, summed in one
    hash aggregation with the counts.  Wider values, which only malformed or oversized payloads
    produce, are exploded into limb rows and added up per group, and join the other totals.  The
    group is one struct column in both, so that null keys match and the join needs no further
    shuffle of the many narrow totals.  No row is dropped or capped.
    """
    names = list(amounts)
    maxima = maxima or {}
    differences = differences or {}
    width = NARROW_LIMBS * LIMB
    group = F.struct(*keys).alias("_group")
    cols = df.select(
        group,
        *[v.alias(f"_m_{nm}") for nm, v in maxima.items()],
        *[amounts[nm].alias(f"_a{i}") for i, nm in enumerate(names)],
    )

    def narrow_limb(i: int, j: int) -> Column:
        a = F.col(f"_a{i}")
        padded = F.lpad(a, width, "0")
        return F.when(F.length(a).between(j * LIMB + 1, width), F.substring(padded, width - (j + 1) * LIMB + 1, LIMB).cast(LIMB_TYPE))

    narrow = cols.groupBy("_group").agg(
        *[F.sum(narrow_limb(i, j)).cast(LIMB_TYPE).alias(f"_s{i}_{j}") for i in range(len(names)) for j in range(NARROW_LIMBS)],
        *[F.count(f"_a{i}").alias(f"_n{i}") for i in range(len(names))],
        *[F.max(f"_m_{nm}").alias(nm) for nm in maxima],
    )
    wide_legs = cols.select(
        "_group",
        F.explode(F.array(*[F.struct(F.lit(i).alias("which"), F.col(f"_a{i}").alias("mag")) for i in range(len(names))])).alias("leg"),
    ).where(F.length("leg.mag") > width)
    wide_limbs = wide_legs.select(
        "_group", F.col("leg.which").alias("which"), F.posexplode(limbs(F.col("leg.mag"))).alias("limb_idx", "limb")
    ).groupBy("_group", "which", "limb_idx").agg(F.sum("limb").cast(LIMB_TYPE).alias("limb_sum"))
    part = F.struct("limb_idx", "limb_sum")
    wide = wide_limbs.groupBy("_group").agg(*[F.collect_list(F.when(F.col("which") == i, part)).alias(f"_w{i}") for i in range(len(names))])
    none = F.array().cast(f"array<struct<limb_idx:int,limb_sum:{LIMB_TYPE}>>")

    def short_total(i: int) -> Column:
        """The total if it surely fits a decimal, as does its difference from another such total; else null."""
        low, high, *rest = [F.coalesce(f"_s{i}_{j}", F.lit(0).cast(LIMB_TYPE)) for j in range(NARROW_LIMBS)]
        fits = F.col(f"_w{i}").isNull() & (low < F.lit(Decimal(_BASE**2))) & (high < F.lit(_BASE))
        for limb in rest:
            fits = fits & (limb == 0)
        return F.when(fits, (high * F.lit(_BASE) + low).cast(LIMB_TYPE))

    per_group = narrow.join(wide, "_group", "left").select(
        "_group.*", *[c for c in narrow.columns if c != "_group"], *[F.coalesce(f"_w{i}", none).alias(f"_p{i}") for i in range(len(names))],
        *[short_total(i).alias(f"_t{i}") for i in range(len(names))],
    )

    def limb_sums(i: int, needed: Column) -> tuple[Column, Column]:
        return F.when(needed, F.array(*[F.col(f"_s{i}_{j}") for j in range(NARROW_LIMBS)])), F.when(needed, F.col(f"_p{i}"))

    def total(i: int) -> Column:
        short = F.col(f"_t{i}")
        return F.coalesce(short.cast("string"), limb_total(*limb_sums(i, short.isNull())))

    def difference(a: int, b: int) -> Column:
        short = F.col(f"_t{a}") - F.col(f"_t{b}")
        return F.coalesce(short.cast("string"), limb_difference(*limb_sums(a, short.isNull()), *limb_sums(b, short.isNull())))

    idx = {nm: i for i, nm in enumerate(names)}
    return per_group.select(
        *keys,
        *[total(i).alias(nm) for i, nm in enumerate(names)],
        *[F.col(f"_n{i}").alias(f"{nm}_count") for i, nm in enumerate(names)],
        *list(maxima),
        *[difference(idx[a], idx[b]).alias(nm) for nm, (a, b) in differences.items()],
    )


def signed_sort_key(c: Column) -> Column:
    """A struct whose natural ascending order is the numeric order of signed decimal text."""
    neg = c.startswith("-")
    mag = F.regexp_replace(F.regexp_replace(c, "^-", ""), "^0+(?=.)", "")
    nines = F.translate(mag, "0123456789", "9876543210")
    return F.struct(
        F.when(neg, F.lit(0)).otherwise(F.lit(1)).alias("s"),
        F.when(neg, -F.length(mag)).otherwise(F.length(mag)).alias("n"),
        F.when(neg, nines).otherwise(mag).alias("d"),
    )


def at_least(c: Column, threshold: int) -> Column:
    """Non-negative decimal text compared with a Python integer, exactly."""
    t = str(threshold)
    mag = F.regexp_replace(c, "^0+(?=.)", "")
    return (F.length(mag) > len(t)) | ((F.length(mag) == len(t)) & (mag >= F.lit(t)))
