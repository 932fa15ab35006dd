"""Token event decoding over the logs table.

One pass per output: each log becomes an array of decoded candidates (zero,
one, or one per batch position), a single ``explode`` flattens them, and one
hex-to-decimal conversion runs on the flattened rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.addresses import topic_party
from chainsift.functions.hexnum import HEX_RUN, hex_digits_to_decimal, word_to_long

# Keccak-256 topics of the five standard token events, in full.
TOPIC_TRANSFER = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
TOPIC_APPROVAL = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
TOPIC_APPROVAL_FOR_ALL = "0x17307eab39ab6107e8899845ad3d59bd9653f200f220920489ca2b5937696c31"
TOPIC_TRANSFER_SINGLE = "0xc3d58168c5ae7397731d063d5bbf3d657854427343f4c083240f7aacaa2d0f62"
TOPIC_TRANSFER_BATCH = "0x4a39dc06d4c0dbc64b70af90fd698a233a518aa5d07e595d983b8c0526c8f7fb"

EVENT_KINDS = [
    ("transfer", TOPIC_TRANSFER),
    ("approval", TOPIC_APPROVAL),
    ("approval_for_all", TOPIC_APPROVAL_FOR_ALL),
    ("transfer_single", TOPIC_TRANSFER_SINGLE),
    ("transfer_batch", TOPIC_TRANSFER_BATCH),
]

TRANSFER_COLUMNS = [
    "event_uid", "tx_hash", "log_index", "token", "from_addr", "to_addr", "amount_raw",
    "token_id", "batch_ordinal", "standard", "block_number",
]
APPROVAL_COLUMNS = [
    "event_uid", "tx_hash", "log_index", "token", "owner", "spender", "amount_raw",
    "token_id", "is_approval_for_all", "standard", "block_number",
]


def _topic_matches(t0: Column, full: str, strict: bool) -> Column:
    if strict:
        return t0 == full
    return (t0 == full) | ((F.length(t0) >= 10) & t0.startswith(full[:10]))


def event_kind(topics: Column, strict: bool = False) -> Column:
    """The token event a log carries, from its first topic ('' when none matches).

    By default only the first four bytes must match, as node tooling commonly
    does; ``strict`` requires the whole topic.
    """
    t0 = F.lower(F.get(topics, 0))
    expr = F.lit("")
    for kind, full in reversed(EVENT_KINDS):
        expr = F.when(_topic_matches(t0, full, strict), F.lit(kind)).otherwise(expr)
    return F.when(t0.isNull(), F.lit("")).otherwise(expr)


def event_uid(tx_hash: Column, log_index: Column) -> Column:
    return F.concat_ws(":", tx_hash, log_index.cast("string"))


def classify_logs(logs: DataFrame, strict: bool = False) -> DataFrame:
    """Adds ``kind`` and ``event_uid`` to typed logs."""
    return logs.withColumn("kind", event_kind(F.col("topics"), strict)).withColumn(
        "event_uid", event_uid(F.col("tx_hash"), F.col("log_index"))
    )


def _body(data: Column) -> Column:
    """Data without a leading lower-case ``0x``."""
    return F.when(data.startswith("0x"), F.substring(data, 3, 1 << 30)).otherwise(data)


def _shapes(topics: Column, data: Column) -> tuple[Column, Column]:
    nft = (F.size(topics) >= 4) & ((data == "0x") | (data == ""))
    fungible = (F.size(topics) >= 3) & (F.length(data) >= 2) & ~nft
    return fungible, nft


def _digits(c: Column) -> Column:
    """Longest leading run of hex digits after an optional lower-case ``0x``."""
    return F.regexp_extract(_body(c), HEX_RUN, 0)


def _words(data: Column) -> Column:
    """The whole 64-digit words of the data after a lower-case ``0x``; a partial tail is dropped."""
    return F.regexp_extract_all(_body(data), F.lit("(?s)(.{64})"), 1)


def _with_words(logs: DataFrame) -> DataFrame:
    """Adds the data words of multi-token logs and, for batches, the id and amount
    word arrays, in separate projections so the (possibly very long) payload is
    split once per log and later steps only read the results."""
    multi = F.col("kind").isin("transfer_single", "transfer_batch")
    step1 = logs.select(
        "*",
        F.when(multi, _words(F.col("data_hex"))).alias("_words"),
        F.length(_body(F.col("data_hex"))).cast("bigint").alias("_n_chars"),
    )
    words, n_chars = F.col("_words"), F.col("_n_chars")
    n_words = F.size(words).cast("bigint")

    def array_at(head: int) -> tuple[Column, Column]:
        # Offsets beyond the data are invalid anyway; clamping keeps the arithmetic in range.
        off = F.least(word_to_long(F.get(words, head)), n_chars + 1)
        at = (off / 32).cast("bigint")
        # The array exists only at a word-aligned offset with its length word inside the data.
        ok = (off % 32 == 0) & (at < n_words)
        declared = word_to_long(F.get(words, at.cast("int")))
        return at, F.when(ok, F.least(declared, n_words - at - 1)).otherwise(F.lit(0).cast("bigint"))

    batch = F.col("kind") == "transfer_batch"
    at_ids, len_ids = array_at(0)
    at_vals, len_vals = array_at(1)
    step2 = step1.select(
        "*",
        F.when(batch, at_ids).alias("_at_ids"), F.when(batch, at_vals).alias("_at_vals"),
        F.when(batch & (n_chars >= 128), F.least(len_ids, len_vals)).otherwise(F.lit(0).cast("bigint")).cast("int").alias("_n_pairs"),
    )
    n = F.col("_n_pairs")
    return step2.select(
        "*",
        F.when(n > 0, F.slice(words, (F.col("_at_ids") + 2).cast("int"), n)).alias("_ids"),
        F.when(n > 0, F.slice(words, (F.col("_at_vals") + 2).cast("int"), n)).alias("_vals"),
    )


def _with_parties(logs: DataFrame) -> DataFrame:
    """Adds the topic parties 1 to 3 and the two shape flags as columns, computed once per log."""
    fungible, nft = _shapes(F.col("topics"), F.col("data_hex"))
    return logs.select(
        "*", *[topic_party(F.col("topics"), i).alias(f"_t{i}") for i in (1, 2, 3)],
        fungible.alias("_fungible"), nft.alias("_nft"),
    )


def decode_token_transfers(logs: DataFrame, carry: list[str] | None = None, strict: bool = False) -> DataFrame:
    """All token transfer rows of typed logs: ERC-20, ERC-721, ERC-1155 single and
    batch, and one row with no standard for each Transfer log of neither shape.

    ``carry`` names extra log columns to keep (for example ``ts_millis``).
    Adds ``kind`` for the per-standard views.  One pass: every log becomes one
    row, except a batch, which becomes one row per paired id and amount (an
    ``explode`` of its word slices); one hex-to-decimal step runs on the result.
    """
    carry = carry or []
    logs = logs.withColumn("kind", event_kind(F.col("topics"), strict))
    prepared = _with_words(_with_parties(logs.where(F.col("kind").isin("transfer", "transfer_single", "transfer_batch"))))
    kind = F.col("kind")
    batch = kind == "transfer_batch"
    pair_type = "array<struct<i:string,v:string>>"
    pairs = (
        F.when(batch & (F.col("_n_pairs") > 0), F.arrays_zip(F.col("_ids").alias("i"), F.col("_vals").alias("v")))
        .when(batch, F.array().cast(pair_type))
        .otherwise(F.array(F.struct(F.lit(None).cast("string").alias("i"), F.lit(None).cast("string").alias("v"))))
    )
    rows = prepared.select(
        "tx_hash", "log_index", "address", "block_number", "kind", "topics", "data_hex", *carry,
        "_t1", "_t2", "_t3", "_fungible", "_nft", "_words", F.posexplode(pairs).alias("_k", "_z"),
    )
    transfer, single = kind == "transfer", kind == "transfer_single"
    fungible, nft = transfer & F.col("_fungible"), transfer & F.col("_nft")
    words = F.col("_words")
    has_two = F.size(words) >= 2
    amount_digits = (
        F.when(batch, F.regexp_extract(F.col("_z.v"), HEX_RUN, 0))
        .when(single & has_two, F.regexp_extract(F.get(words, 1), HEX_RUN, 0))
        .when(fungible, _digits(F.col("data_hex")))
    )
    amount_text = F.when(nft, F.lit("1")).when(transfer & ~fungible, F.lit("")).when(single & ~has_two, F.lit(""))
    id_digits = (
        F.when(batch, F.regexp_extract(F.col("_z.i"), HEX_RUN, 0))
        .when(single & has_two, F.regexp_extract(F.get(words, 0), HEX_RUN, 0))
        .when(nft, _digits(F.get(F.col("topics"), 3)))
    )
    id_text = F.when(transfer & ~nft, F.lit("")).when(single & ~has_two, F.lit(""))
    standard = F.when(fungible, "erc20").when(nft, "erc721").when(transfer, "").otherwise("erc1155")
    uid = event_uid(F.col("tx_hash"), F.col("log_index"))
    # Resolve every field first, so the wide-integer step reads two short digit columns
    # and nothing else (payloads and word lists stop here).
    fields = rows.select(
        F.when(batch, F.concat(uid, F.lit(":"), F.col("_k").cast("string"))).otherwise(uid).alias("event_uid"),
        "tx_hash",
        "log_index",
        F.col("address").alias("token"),
        F.when(transfer, F.col("_t1")).otherwise(F.col("_t2")).alias("from_addr"),
        F.when(transfer, F.col("_t2")).otherwise(F.col("_t3")).alias("to_addr"),
        amount_text.alias("_at"), amount_digits.alias("_ad"), id_text.alias("_it"), id_digits.alias("_id"),
        F.when(batch, F.col("_k")).otherwise(F.lit(0)).cast("int").alias("batch_ordinal"),
        standard.alias("standard"),
        "block_number",
        *carry,
        "kind",
    )
    return fields.select(
        "event_uid", "tx_hash", "log_index", "token", "from_addr", "to_addr",
        F.coalesce(F.col("_at"), hex_digits_to_decimal(F.col("_ad"))).alias("amount_raw"),
        F.coalesce(F.col("_it"), hex_digits_to_decimal(F.col("_id"))).alias("token_id"),
        "batch_ordinal", "standard", "block_number", *carry, "kind",
    )


def decode_approvals(logs: DataFrame, carry: list[str] | None = None, strict: bool = False) -> DataFrame:
    """All approval rows of typed logs: ERC-20 allowances, single-NFT approvals,
    operator grants and revocations, and rows with no standard for Approval logs
    of neither shape.  One row per log."""
    carry = carry or []
    logs = logs.withColumn("kind", event_kind(F.col("topics"), strict))
    rows = _with_parties(logs.where(F.col("kind").isin("approval", "approval_for_all")))
    for_all = F.col("kind") == "approval_for_all"
    fungible, nft = ~for_all & F.col("_fungible"), ~for_all & F.col("_nft")
    amount_text = F.when(for_all, F.lit("0")).when(nft, F.lit("1")).when(~fungible, F.lit(""))
    granted = F.coalesce(F.col("data_hex").endswith("0" * 63 + "1"), F.lit(False)).cast("int")
    fields = rows.select(
        event_uid(F.col("tx_hash"), F.col("log_index")).alias("event_uid"),
        "tx_hash",
        "log_index",
        F.col("address").alias("token"),
        F.col("_t1").alias("owner"),
        F.col("_t2").alias("spender"),
        amount_text.alias("_at"), F.when(fungible, _digits(F.col("data_hex"))).alias("_ad"),
        F.when(nft, _digits(F.get(F.col("topics"), 3))).alias("_id"),
        F.when(for_all, granted).otherwise(F.lit(0)).alias("is_approval_for_all"),
        F.when(fungible, "erc20").when(nft | for_all, "erc721").otherwise("").alias("standard"),
        "block_number",
        *carry,
        "kind",
    )
    return fields.select(
        "event_uid", "tx_hash", "log_index", "token", "owner", "spender",
        F.coalesce(F.col("_at"), hex_digits_to_decimal(F.col("_ad"))).alias("amount_raw"),
        F.coalesce(hex_digits_to_decimal(F.col("_id")), F.lit("")).alias("token_id"),
        "is_approval_for_all", "standard", "block_number", *carry, "kind",
    )


def erc20_transfers(logs: DataFrame) -> DataFrame:
    return decode_token_transfers(logs).where(F.col("standard") == "erc20").select(*TRANSFER_COLUMNS)


def erc721_transfers(logs: DataFrame) -> DataFrame:
    return decode_token_transfers(logs).where(F.col("standard") == "erc721").select(*TRANSFER_COLUMNS)


def erc1155_single_transfers(logs: DataFrame) -> DataFrame:
    return decode_token_transfers(logs).where(F.col("kind") == "transfer_single").select(*TRANSFER_COLUMNS)


def erc1155_batch_transfers(logs: DataFrame) -> DataFrame:
    return decode_token_transfers(logs).where(F.col("kind") == "transfer_batch").select(*TRANSFER_COLUMNS)


def erc20_approvals(logs: DataFrame) -> DataFrame:
    return decode_approvals(logs).where(F.col("standard") == "erc20").select(*APPROVAL_COLUMNS)


def erc721_approvals(logs: DataFrame) -> DataFrame:
    return decode_approvals(logs).where((F.col("kind") == "approval") & (F.col("standard") == "erc721")).select(*APPROVAL_COLUMNS)


def operator_approvals(logs: DataFrame) -> DataFrame:
    return decode_approvals(logs).where(F.col("kind") == "approval_for_all").select(*APPROVAL_COLUMNS)


# DuckDB statements of what the decoding queries return, over the landed rpc_logs table.
def decoded_sql(classified_logs: str) -> dict[str, str]:
    """Statements of the decoding queries over a statement of classified logs."""
    cte, bodies = decoded_bodies(classified_logs)
    return {name: cte + body for name, body in bodies.items()}


def decoded_bodies(classified_logs: str) -> tuple[str, dict[str, str]]:
    """A ``with logs as (...)`` clause and the body of each decoding statement."""
    from chainsift.checksql import hex_digits_to_decimal, hex_run, hex_text_to_decimal, quantity_or_zero, topic_party

    t = [topic_party("topics", i) for i in range(4)]
    head = "event_uid, tx_hash, log_index, address as token"
    erc20 = (
        f"select {head}, {t[1]} as from_addr, {t[2]} as to_addr, {hex_text_to_decimal('data_hex')} as amount_raw, "
        "'' as token_id, 0 as batch_ordinal, 'erc20' as standard, block_number from logs where kind = 'transfer' and fungible_shape"
    )
    erc721 = (
        f"select {head}, {t[1]} as from_addr, {t[2]} as to_addr, '1' as amount_raw, {hex_text_to_decimal('topics[4]')} as token_id, "
        "0 as batch_ordinal, 'erc721' as standard, block_number from logs where kind = 'transfer' and nft_shape"
    )
    odd_transfer = (
        f"select {head}, {t[1]} as from_addr, {t[2]} as to_addr, '' as amount_raw, '' as token_id, 0 as batch_ordinal, "
        "'' as standard, block_number from logs where kind = 'transfer' and not fungible_shape and not nft_shape"
    )
    two = "length(body) >= 128"
    single = (
        f"select {head}, {t[2]} as from_addr, {t[3]} as to_addr, "
        f"case when {two} then {hex_digits_to_decimal(hex_run('substr(body, 65, 64)'))} else '' end as amount_raw, "
        f"case when {two} then {hex_digits_to_decimal(hex_run('substr(body, 1, 64)'))} else '' end as token_id, "
        "0 as batch_ordinal, 'erc1155' as standard, block_number from logs where kind = 'transfer_single'"
    )

    def array_len(o: str) -> str:
        at = f"(2 * {o}::HUGEINT)"
        declared = quantity_or_zero(f"'0x' || substr(body, ({at} + 1)::BIGINT, 64)")
        return (
            f"(case when {at} % 64 = 0 and {at} + 64 <= length(body) "
            f"then least({declared}::HUGEINT, (length(body) - {at} - 64) // 64) else 0 end)"
        )

    def element(o: str) -> str:
        return hex_digits_to_decimal(hex_run(f"substr(body, (2 * {o}::HUGEINT + 64 + 64 * k + 1)::BIGINT, 64)"))

    offsets = (
        f"select *, {quantity_or_zero(chr(39) + '0x' + chr(39) + ' || substr(body, 1, 64)')} as o_ids, "
        f"{quantity_or_zero(chr(39) + '0x' + chr(39) + ' || substr(body, 65, 64)')} as o_vals "
        "from logs where kind = 'transfer_batch' and length(body) >= 128"
    )
    sized = f"select *, least({array_len('o_ids')}, {array_len('o_vals')}) as m from ({offsets})"
    batch = (
        f"select event_uid || ':' || k::VARCHAR as event_uid, tx_hash, log_index, address as token, {t[2]} as from_addr, "
        f"{t[3]} as to_addr, {element('o_vals')} as amount_raw, {element('o_ids')} as token_id, k::INTEGER as batch_ordinal, "
        f"'erc1155' as standard, block_number from ({sized}) s, range(s.m::BIGINT) r(k)"
    )
    a_head = f"{head}, {t[1]} as owner, {t[2]} as spender"
    a_erc20 = (
        f"select {a_head}, {hex_text_to_decimal('data_hex')} as amount_raw, '' as token_id, 0 as is_approval_for_all, "
        "'erc20' as standard, block_number from logs where kind = 'approval' and fungible_shape"
    )
    a_erc721 = (
        f"select {a_head}, '1' as amount_raw, {hex_text_to_decimal('topics[4]')} as token_id, 0 as is_approval_for_all, "
        "'erc721' as standard, block_number from logs where kind = 'approval' and nft_shape"
    )
    a_operator = (
        f"select {a_head}, '0' as amount_raw, '' as token_id, "
        f"(case when ends_with(data_hex, '{'0' * 63}1') then 1 else 0 end) as is_approval_for_all, "
        "'erc721' as standard, block_number from logs where kind = 'approval_for_all'"
    )
    a_odd = (
        f"select {a_head}, '' as amount_raw, '' as token_id, 0 as is_approval_for_all, '' as standard, block_number "
        "from logs where kind = 'approval' and not fungible_shape and not nft_shape"
    )
    w = f"with logs as ({classified_logs})\n"
    return w, {
        "classify_logs": "select event_uid, tx_hash, log_index, address, block_number, kind from logs",
        "erc20_transfers": erc20,
        "erc721_transfers": erc721,
        "erc1155_single_transfers": single,
        "erc1155_batch_transfers": batch,
        "decode_token_transfers": "\nunion all\n".join([erc20, erc721, odd_transfer, single, batch]),
        "erc20_approvals": a_erc20,
        "erc721_approvals": a_erc721,
        "operator_approvals": a_operator,
        "decode_approvals": "\nunion all\n".join([a_erc20, a_erc721, a_operator, a_odd]),
    }


def _all_logs_sql() -> dict[str, str]:
    from chainsift.checksql import CLASSIFIED_LOGS

    return decoded_sql(CLASSIFIED_LOGS)


DECODED_SQL = _all_logs_sql()
