"""Arguments of events and calls, against values that a small encoder of the tests laid out."""

import datetime as dt
import json
import random

import pytest
from chainsift.functions.keccak import keccak_hex
from chainsift.operators.arguments import decode_calls, decode_events
from chainsift.sources.abi import catalog_entries

DAY = dt.datetime(2024, 3, 1)


def _word(n):
    return f"{n % 2**256:064x}"


def _encoded(kind, value):
    """(head or None for a dynamic value, body) as hex digits."""
    if isinstance(kind, list):  # [item type] or [item type, fixed length]
        body = _block([kind[0]] * len(value), value)
        dynamic = len(kind) == 1 or _dynamic(kind[0])
        return body if len(kind) == 2 else _word(len(value)) + body, dynamic
    if isinstance(kind, tuple):
        return _block(kind, value), any(map(_dynamic, kind))
    if kind in ("bytes", "string"):
        data = value if kind == "bytes" else value.encode()
        return _word(len(data)) + data.hex().ljust(-(-len(data) // 32) * 64, "0"), True
    if kind.startswith("bytes"):
        return value.hex().ljust(64, "0"), False
    return _word(int(value, 16) if kind == "address" else int(value)), False


def _dynamic(kind):
    if isinstance(kind, list):
        return len(kind) == 1 or _dynamic(kind[0])
    return any(map(_dynamic, kind)) if isinstance(kind, tuple) else kind in ("bytes", "string")


def _block(kinds, values):
    parts = [_encoded(k, v) for k, v in zip(kinds, values)]
    at, heads, tails = sum(32 if d else len(b) // 2 for b, d in parts), "", ""
    for body, dynamic in parts:
        heads += _word(at + len(tails) // 2) if dynamic else body
        tails += body if dynamic else ""
    return heads + tails


def _name(kind):
    if isinstance(kind, list):
        return f"{_name(kind[0])}[{kind[1] if len(kind) == 2 else ''}]"
    return f"({','.join(map(_name, kind))})" if isinstance(kind, tuple) else kind


def _text(kind, value):
    if isinstance(kind, list):
        items = [_text(kind[0], v) for v in value]
        return None if _holds_tuple(kind) else f"[{','.join(items)}]"
    if isinstance(kind, tuple):
        return None
    if kind.startswith("bytes"):
        return "0x" + value.hex()
    return {"bool": str(value).lower()}.get(kind, str(value))


def _holds_tuple(kind):
    return isinstance(kind, tuple) or isinstance(kind, list) and _holds_tuple(kind[0])


def _random_kind(rng, depth=0):
    if depth < 3 and rng.random() < 0.45:
        inner = _random_kind(rng, depth + 1)
        return rng.choice([[inner], [inner, rng.randint(1, 3)], (inner, "uint8"), [inner]])
    return rng.choice(["uint256", "uint8", "int16", "address", "bool", "bytes", "string", "bytes4", "bytes32"])


def _random_value(rng, kind):
    if isinstance(kind, list):
        return [_random_value(rng, kind[0]) for _ in range(kind[1] if len(kind) == 2 else rng.randint(0, 3))]
    if isinstance(kind, tuple):
        return [_random_value(rng, k) for k in kind]
    if kind.startswith("uint"):
        return rng.randrange(2 ** int(kind[4:]))
    if kind == "int16":
        return rng.randint(-(2**15), 2**15 - 1)
    if kind == "bool":
        return rng.random() < 0.5
    if kind == "address":
        return f"0x{rng.randrange(2**160):040x}"
    if kind == "string":
        return "".join(rng.choices("ab,ü中🙂", k=rng.randint(0, 40)))
    return rng.randbytes(int(kind[5:]) if kind != "bytes" else rng.randint(0, 70))


@pytest.fixture(scope="module")
def entries(spark):
    """Made-up ABI documents: the same event with one and with two indexed inputs, and a later function of the same form."""
    a, b, s = ({"name": n, "type": t} for n, t in (("who", "address"), ("n", "uint8 "), (None, "string[]")))
    docs = [
        ("first", [{"type": "event", "name": "Paid", "inputs": [a | {"indexed": True}, b, s]}, {"type": "function", "name": "pay", "inputs": [b, s]}]),
        ("later", [{"type": "event", "name": "Paid", "inputs": [a | {"indexed": True}, b | {"indexed": True}, s]}]),
        ("latest", [{"type": "function", "name": "pay", "inputs": [b | {"name": "other"}, s]}, {"type": "event", "name": "Nothing"}]),
    ]
    rows = [(label, json.dumps(d), DAY + dt.timedelta(days=i)) for i, (label, d) in enumerate(docs)]
    return catalog_entries(spark.createDataFrame(rows, "abi_label string, abi_json string, loaded_at timestamp"))


def test_events_take_the_entry_with_as_many_indexed_inputs(spark, entries):
    topic = "0x" + keccak_hex("Paid(address,uint8,string[])").upper()
    who, n = "0x" + _word(0xC0), "0x" + _word(300)
    logs = [
        ("0xA", 1, "0xEE", [topic, who], "0x" + _block(["uint8", ["string"]], [4, ["x", ""]])),
        ("0xA", 2, "0xEE", [topic, who, n], "0x" + _block([["string"]], [[]])),
        ("0xA", 3, "0xEE", [topic], "0x"),
        ("0xA", 4, "0xEE", ["0x" + keccak_hex("Nothing()")], "0x"),
        ("0xA", 5, "0xEE", [], "0x"),
    ]
    found = decode_events(spark.createDataFrame(logs, "tx_hash string, log_index long, address string, topics array<string>, data_hex string"), entries)
    address = "0x" + "0" * 38 + "c0"
    assert sorted(map(tuple, found.collect())) == [
        ("0xa", 1, "0xee", "Paid", 0, "who", "address", address),
        ("0xa", 1, "0xee", "Paid", 1, "n", "uint8", "4"),
        ("0xa", 1, "0xee", "Paid", 2, "", "string[]", "[x,]"),
        ("0xa", 2, "0xee", "Paid", 0, "who", "address", address),
        ("0xa", 2, "0xee", "Paid", 1, "n", "uint8", "44"),
        ("0xa", 2, "0xee", "Paid", 2, "", "string[]", "[]"),
    ]


def test_calls_take_the_latest_landing_and_the_first_entry(spark, entries):
    selector = "0x" + keccak_hex("pay(uint8,string[])")[:8]
    data = selector + _block(["uint8", ["string"]], [4, ["é"]])
    rows = [
        ("0x1", DAY, 7, "0xc", selector + _word(1)),
        ("0x1", DAY + dt.timedelta(days=1), 8, "0xc", "\n " + data.upper() + "\t"),
        ("0x2", DAY, 7, "", data),
        ("0x3", DAY, 7, "0xc", selector[:9]),
        ("0x4", DAY, 7, "0xc", selector),
    ]
    found = decode_calls(spark.createDataFrame(rows, "tx_hash string, landed_at timestamp, block_number long, to_addr string, input_hex string"), entries)
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[4])) == [
        ("0x1", 8, "0xc", "pay", 0, "n", "uint8", "4"),
        ("0x1", 8, "0xc", "pay", 1, "", "string[]", "[é]"),
        ("0x4", 7, "0xc", "pay", 0, "n", "uint8", None),
        ("0x4", 7, "0xc", "pay", 1, "", "string[]", None),
    ]
