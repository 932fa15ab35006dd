"""Address rules: parties from event topics, shape checks, EIP-55 status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"
ADDRESS_SHAPE = r"^0[xX][0-9a-fA-F]{40}\z"
CANONICAL_ADDRESS = r"^0x[0-9a-f]{40}\z"


def topic_party(topics: Column, i: int) -> Column:
    """The address carried by topic ``i``: '' if absent; a 66-character topic gives
    '0x' and its last 40 characters; one starting '0x' of 42 or more characters
    gives its first 42; anything else is kept.  Always lower-cased."""
    t = F.get(topics, i)
    party = (
        F.when(t.isNull(), F.lit(""))
        .when(F.length(t) == 66, F.concat(F.lit("0x"), F.substring(t, 27, 40)))
        .when(t.startswith("0x") & (F.length(t) >= 42), F.substring(t, 1, 42))
        .otherwise(t)
    )
    return F.lower(party)


def is_address(c: Column) -> Column:
    """'0x' or '0X' and exactly 40 hex digits, nothing else (no white space, no newline)."""
    return F.coalesce(c.rlike(ADDRESS_SHAPE), F.lit(False))


def is_canonical_address(c: Column) -> Column:
    """'0x' and exactly 40 lower-case hex digits."""
    return F.coalesce(c.rlike(CANONICAL_ADDRESS), F.lit(False))


def normalize_address(c: Column) -> Column:
    """Trim white space and lower-case (created-contract and receipt addresses)."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
