"""Legacy Keccak-256 (the pre-standard padding Ethereum uses), from the public
Keccak specification, and a pandas UDF over it.

``hashlib.sha3_256`` pads differently and gives other digests, so it cannot be
used.  The UDF runs on distinct signatures or addresses only, never per event.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainsift.session import ship_package

_MASK = (1 << 64) - 1

# Round constants of Keccak-f[1600], rounds 0 to 23.
_ROUND_CONSTANTS = [
    0x0000000000000001, 0x0000000000008082, 0x800000000000808A, 0x8000000080008000,
    0x000000000000808B, 0x0000000080000001, 0x8000000080008081, 0x8000000000008009,
    0x000000000000008A, 0x0000000000000088, 0x0000000080008009, 0x000000008000000A,
    0x000000008000808B, 0x800000000000008B, 0x8000000000008089, 0x8000000000008003,
    0x8000000000008002, 0x8000000000000080, 0x000000000000800A, 0x800000008000000A,
    0x8000000080008081, 0x8000000000008080, 0x0000000080000001, 0x8000000080008008,
]

# Rotation offsets r[x][y] of the rho step.
_ROTATIONS = [
    [0, 36, 3, 41, 18],
    [1, 44, 10, 45, 2],
    [62, 6, 43, 15, 61],
    [28, 55, 25, 21, 56],
    [27, 20, 39, 8, 14],
]

_RATE = 136  # bytes absorbed per block for a 256-bit digest


def _rotl(v: int, n: int) -> int:
    return ((v << n) | (v >> (64 - n))) & _MASK if n else v


def _permute(a: list[list[int]]) -> None:
    for rc in _ROUND_CONSTANTS:
        c = [a[x][0] ^ a[x][1] ^ a[x][2] ^ a[x][3] ^ a[x][4] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1) for x in range(5)]
        for x in range(5):
            for y in range(5):
                a[x][y] ^= d[x]
        b = [[0] * 5 for _ in range(5)]
        for x in range(5):
            for y in range(5):
                b[y][(2 * x + 3 * y) % 5] = _rotl(a[x][y], _ROTATIONS[x][y])
        for x in range(5):
            for y in range(5):
                a[x][y] = b[x][y] ^ ((~b[(x + 1) % 5][y]) & b[(x + 2) % 5][y])
        a[0][0] ^= rc


def keccak256(data: bytes) -> bytes:
    """Keccak-256 digest with the original 0x01 padding."""
    msg = bytearray(data)
    msg.append(0x01)
    while len(msg) % _RATE:
        msg.append(0)
    msg[-1] |= 0x80
    state = [[0] * 5 for _ in range(5)]
    for off in range(0, len(msg), _RATE):
        block = msg[off : off + _RATE]
        for i in range(_RATE // 8):
            x, y = i % 5, i // 5
            state[x][y] ^= int.from_bytes(block[8 * i : 8 * i + 8], "little")
        _permute(state)
    out = b"".join(state[i % 5][i // 5].to_bytes(8, "little") for i in range(4))
    return out


def keccak_hex(text: str) -> str:
    """Lower-case hex (no prefix) of the Keccak-256 of the UTF-8 text."""
    return keccak256(text.encode("utf-8")).hex()


@F.pandas_udf(StringType())
def _keccak_hex_batch(s: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else keccak_hex(v) for v in s], dtype=object)


def keccak_hex_col(c: Column) -> Column:
    """Column form of ``keccak_hex``; NULL stays NULL.  Apply it to distinct values."""
    ship_package()
    return _keccak_hex_batch(c)


def eip55(address_lower40: str) -> str:
    """EIP-55 mixed-case form of 40 lower-case hex digits (with ``0x``)."""
    h = keccak_hex(address_lower40)
    return "0x" + "".join(ch.upper() if ch.isalpha() and int(h[i], 16) >= 8 else ch for i, ch in enumerate(address_lower40))


@F.pandas_udf(StringType())
def _eip55_batch(s: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else eip55(v) for v in s], dtype=object)


def eip55_col(c: Column) -> Column:
    """EIP-55 form of 40 lower-case hex digits per row; NULL stays NULL."""
    ship_package()
    return _eip55_batch(c)
