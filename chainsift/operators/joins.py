"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, ByteType, DataType, DateType, FloatType, IntegerType, MapType, ShortType, StringType,
    StructType,
)

# Bounds on a lookup side that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 << 20
# Estimated bytes of one string value in a lookup row (addresses and selectors are short),
# and the element count assumed for an array (vectors have tens of dimensions).
_STRING_BYTES = 48
_ARRAY_ELEMENTS = 64
_ROW_OVERHEAD = 16


def _type_bytes(t: DataType) -> int:
    if isinstance(t, (StringType, BinaryType)):
        return _STRING_BYTES
    if isinstance(t, ArrayType):
        return 16 + _ARRAY_ELEMENTS * _type_bytes(t.elementType)
    if isinstance(t, MapType):
        return 16 + _ARRAY_ELEMENTS * (_type_bytes(t.keyType) + _type_bytes(t.valueType))
    if isinstance(t, StructType):
        return sum(_type_bytes(f.dataType) for f in t.fields)
    if isinstance(t, (BooleanType, ByteType)):
        return 1
    if isinstance(t, ShortType):
        return 2
    if isinstance(t, (IntegerType, FloatType, DateType)):
        return 4
    return 8 if t.typeName() in ("long", "double", "timestamp", "timestamp_ntz") else 16


def estimated_row_bytes(df: DataFrame) -> int:
    """A rough in-memory width of one row of ``df``."""
    return _ROW_OVERHEAD + _type_bytes(df.schema)


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` is within both bounds (rows, and rows times the
    estimated row width), else leave the join to a shuffle, where adaptive
    execution splits skewed partitions.

    Counts at most one row past the bound; call it on lookup tables
    (registries, watchlists, range tables), not on event tables.
    """
    limit = max(1, min(max_rows, max_bytes // estimated_row_bytes(df)))
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
