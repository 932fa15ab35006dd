"""DuckDB SQL fragments shared by the statements that state what some queries return.

Those statements (``*_SQL`` constants next to the queries' code) read the
landed tables by name and compute the same answer independently of Spark, so
a query can be checked against them.  Wide integers use DuckDB's ``BIGNUM``,
whose addition is exact, so a hex digit string becomes decimal text by a fold
of ``16 a + d``.
"""

from __future__ import annotations


def hex_run(text: str) -> str:
    """Longest leading run of hex digits of ``text`` ('' if none)."""
    return f"regexp_extract({text}, '^[0-9a-fA-F]*', 0)"


def hex_digits_to_decimal(digits: str) -> str:
    """Decimal text of a string of hex digits of any width ('' gives '0')."""
    sixteen = "+".join(["a"] * 16)
    return (
        f"(case when {digits} is null then null when {digits} = '' then '0' else "
        f"list_reduce(list_transform(string_split({digits}, ''), lambda c: ('0x' || c)::INTEGER::BIGNUM), "
        f"lambda a, d: {sixteen} + d, 0::BIGNUM)::VARCHAR end)"
    )


def hex_text_to_decimal(text: str) -> str:
    """Drop a lower-case '0x', then the decimal value of the longest leading hex run ('0' if none)."""
    body = f"(case when starts_with({text}, '0x') then substr({text}, 3) else {text} end)"
    return hex_digits_to_decimal(hex_run(body))


def quantity(text: str) -> str:
    """Node quantity: lower-case '0x', then the longest hex run; its value below 2^63, else NULL."""
    digits = f"regexp_extract({text}, '^0x([0-9a-fA-F]+)', 1)"
    sig = f"ltrim({digits}, '0')"
    fits = f"(length({sig}) < 16 or (length({sig}) = 16 and left({sig}, 1) < '8'))"
    return f"(case when {digits} <> '' and {fits} then ('0x' || coalesce(nullif({sig}, ''), '0'))::BIGINT end)"


def quantity_or_zero(text: str) -> str:
    return f"coalesce({quantity(text)}, 0::BIGINT)"


def topic_party(topics: str, i: int) -> str:
    """Party address of topic ``i`` (0-based), by the topic party rule, lower-cased."""
    t = f"{topics}[{i + 1}]"
    return (
        f"lower(case when {t} is null then '' when length({t}) = 66 then '0x' || right({t}, 40) "
        f"when starts_with({t}, '0x') and length({t}) >= 42 then left({t}, 42) else {t} end)"
    )


# Typed logs: the rows of rpc_logs without an error and with a hash.
READ_LOGS = f"""
select transactionHash as tx_hash,
       {quantity_or_zero('logIndex')} as log_index,
       coalesce(address, '') as address,
       coalesce(topics, []::VARCHAR[]) as topics,
       coalesce(data, '') as data_hex,
       {quantity_or_zero('blockNumber')} as block_number,
       0::BIGINT as ts_millis,
       coalesce(removed, false) as removed,
       landed_at
from rpc_logs
where error is null and transactionHash is not null
"""

# Standard token event topics, in full: Transfer, Approval, ApprovalForAll, TransferSingle, TransferBatch.
_TOPICS = [
    ("transfer", "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"),
    ("approval", "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"),
    ("approval_for_all", "0x17307eab39ab6107e8899845ad3d59bd9653f200f220920489ca2b5937696c31"),
    ("transfer_single", "0xc3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62"),
    ("transfer_batch", "0x4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb"),
]


def event_kind(topics: str) -> str:
    t0 = f"lower({topics}[1])"
    arms = " ".join(
        f"when {t0} = '{full}' or (length({t0}) >= 10 and starts_with({t0}, '{full[:10]}')) then '{kind}'"
        for kind, full in _TOPICS
    )
    return f"(case when {t0} is null then '' {arms} else '' end)"


def classified(logs_sql: str) -> str:
    """Typed logs with their event kind, uid, shape flags and data body."""
    return f"""
select *,
       tx_hash || ':' || log_index::VARCHAR as event_uid,
       {event_kind('topics')} as kind,
       (len(topics) >= 4 and data_hex in ('0x', '')) as nft_shape,
       (len(topics) >= 3 and length(data_hex) >= 2 and not (len(topics) >= 4 and data_hex in ('0x', ''))) as fungible_shape,
       (case when starts_with(data_hex, '0x') then substr(data_hex, 3) else data_hex end) as body
from ({logs_sql})
"""


CLASSIFIED_LOGS = classified(READ_LOGS)

# Current logs: per lower-cased hash and log index, the latest landed row.
CURRENT_LOGS = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by lower(tx_hash), log_index
                           order by landed_at desc, tx_hash desc, log_index desc, address desc, topics desc,
                                    data_hex desc, block_number desc, ts_millis desc, removed desc) as rn from ({READ_LOGS})
) where rn = 1
"""

# Valid watched addresses: one row per lower-cased address of the watchlist.
WATCHLIST_ADDRESSES_SQL = """
select lower(address) as address, min(from_block) as from_block,
       (case when bool_or(coalesce(to_block, 0) = 0) then 0 else max(to_block) end)::BIGINT as to_block
from watchlist where regexp_full_match(address, '0[xX][0-9a-fA-F]{40}') group by lower(address)
"""
