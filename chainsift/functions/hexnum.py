"""Hex quantities and wide integers as column expressions.

Node responses carry numbers as ``0x`` hex text.  Block numbers, gas and
indexes fit a signed 64-bit integer and stay JVM-side (``conv``).  Token
amounts and ids are 256-bit words or wider; those go through one Arrow-batched
pandas UDF that only sees the rows whose value does not fit 60 bits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainsift.session import ship_package

HEX_RUN = r"^[0-9a-fA-F]*"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs and newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# A node quantity that fits a signed 64-bit integer: lower-case '0x', at least one hex
# digit, and a run of hex digits whose significant part has at most 15 digits, or 16
# starting with 0-7.  The lookahead makes sure the run ends there.
_FITS = r"^0x(?=[0-9a-fA-F])0*(?:[0-9a-fA-F]{1,15}|[0-7][0-9a-fA-F]{15})?(?![0-9a-fA-F])"
# Its significant digits (or one zero).
_SIGNIFICANT = r"^0x0*([0-9a-fA-F]{1,16})"


def quantity(c: Column) -> Column:
    """Read a node quantity: lower-case ``0x``, then the longest run of hex digits.

    Returns the value as bigint, or NULL when there are no digits or the value
    is 2^63 or more.  Two regular expressions and one ``conv``, so the
    expression stays small wherever it is nested.
    """
    return F.when(c.rlike(_FITS), F.conv(F.regexp_extract(c, _SIGNIFICANT, 1), 16, 10).cast("bigint"))


def quantity_or_zero(c: Column) -> Column:
    """``quantity`` with unreadable text read as 0."""
    return F.coalesce(quantity(c), F.lit(0).cast("bigint"))


@F.pandas_udf(StringType())
def _wide_hex_to_decimal(s: pd.Series) -> pd.Series:
    import sys

    sys.set_int_max_str_digits(0)
    return pd.Series([None if h is None else str(int(h, 16)) for h in s], dtype=object)


def hex_digits_to_decimal(digits: Column) -> Column:
    """Decimal text of a string of hex digits of any width ('' gives '0').

    Up to 15 significant digits convert natively; wider ones go to Python's
    exact integers in Arrow batches.
    """
    sig = F.regexp_replace(digits, "^0+", "")
    short = F.length(sig) <= 15
    native = F.when(F.length(sig) == 0, F.lit("0")).otherwise(F.conv(sig, 16, 10))
    ship_package()
    wide = _wide_hex_to_decimal(F.when(~short, sig))
    return F.when(digits.isNull(), F.lit(None).cast("string")).when(short, native).otherwise(wide)


def hex_to_decimal(c: Column) -> Column:
    """Hex text to decimal text: drop a lower-case ``0x``; empty gives '0';
    otherwise the value of the longest leading run of hex digits ('0' if none)."""
    body = F.when(c.startswith("0x"), F.substring(c, 3, 1 << 30)).otherwise(c)
    return hex_digits_to_decimal(F.regexp_extract(body, HEX_RUN, 0))


def value_to_decimal(c: Column) -> Column:
    """Transaction value rule: trimmed; empty gives '0'; a ``0x``/``0X`` prefix is
    read as hex by ``hex_to_decimal``; any other text passes through unchanged."""
    t = strip_ws(F.coalesce(c, F.lit("")))
    return (
        F.when(t == "", F.lit("0"))
        .when(F.lower(F.substring(t, 1, 2)) == "0x", hex_to_decimal(t))
        .otherwise(t)
    )


def word_to_long(word: Column) -> Column:
    """A 64-digit ABI word as bigint; empty or 2^63 and above gives 0."""
    return quantity_or_zero(F.concat(F.lit("0x"), word))
