"""Contracts: creations, account kinds, roles, metadata and proxies from landed state calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.addresses import ZERO_ADDRESS, is_canonical_address
from chainsift.functions.hexnum import quantity, strip_ws, word_to_long

# 4-byte selectors of the probes read from landed eth_call results.
SELECTOR_NAME = "0x06fdde03"
SELECTOR_SYMBOL = "0x95d89b41"
SELECTOR_DECIMALS = "0x313ce567"
SELECTOR_TOTAL_SUPPLY = "0x18160ddd"
SELECTOR_SUPPORTS_INTERFACE = "0x01ffc9a7"
# ERC-165 interface ids of the multi-token and NFT standards.
INTERFACE_ERC1155 = "d9b67a26"
INTERFACE_ERC721 = "80ac58cd"
# Implementation storage slots of EIP-1967 proxies and EIP-1822 (UUPS) proxies.
SLOT_EIP1967 = "0x360894a13ba1a3210667c828492db98dca3e2076cc3735a920a3ca505d382bbc"
SLOT_EIP1822 = "0xc5f16f0fcc639fa48a6947836d9850f504798523bf8c9a3a87d5876cf622bcf7"

CONTRACT_COLUMNS = ["address", "is_contract", "name", "symbol", "decimals", "created_at_tx", "first_seen_block"]


def _norm(c: Column) -> Column:
    return F.lower(strip_ws(c))


def contract_creations(joined_txs: DataFrame, traces: DataFrame, target: list[str] | None = None) -> DataFrame:
    """First creation of each contract from creating transactions (empty ``to`` and a
    receipt contract address) and create/create2 frames; least (block, hash) wins.

    With ``target``, transactions count only when sent by a target address and
    frames when a target is on either side.
    """
    tx = joined_txs.where((F.col("to_addr") == "") & (F.col("contract_address") != ""))
    tr = traces.where(F.col("type").isin("create", "create2"))
    if target:
        t = [a.lower() for a in target]
        tx = tx.where(F.lower("from_addr").isin(t))
        tr = tr.where(F.lower("from_addr").isin(t) | F.lower("to_addr").isin(t))
    cand = tx.select(_norm(F.col("contract_address")).alias("address"), _norm(F.col("tx_hash")).alias("h"), "block_number").unionByName(
        tr.select(_norm(F.col("created_contract")).alias("address"), _norm(F.col("tx_hash")).alias("h"), "block_number")
    )
    first = cand.where(is_canonical_address(F.col("address"))).groupBy("address").agg(
        F.min(F.struct("block_number", "h")).alias("f")
    )
    return first.select(
        "address", F.lit(1).alias("is_contract"), F.lit("").alias("name"), F.lit("").alias("symbol"),
        F.lit(0).alias("decimals"), F.col("f.h").alias("created_at_tx"), F.col("f.block_number").alias("first_seen_block"),
    )


def _latest_success(calls: DataFrame, method: str) -> DataFrame:
    return calls.where((F.col("method") == method) & F.col("success")).withColumn("address", F.lower("address"))


def classify_accounts(calls: DataFrame) -> DataFrame:
    """EOA or contract per probed address from its newest successful ``eth_getCode``."""
    code = _latest_success(calls, "eth_getCode")
    best = code.groupBy("address").agg(
        F.max_by(F.struct("result_hex", "block_number"), F.struct("block_number", "landed_at")).alias("r")
    )
    hex_body = F.when(F.col("r.result_hex").startswith("0x"), F.substring("r.result_hex", 3, 1 << 30)).otherwise(F.col("r.result_hex"))
    return best.select(
        "address",
        F.when(F.col("r.result_hex").isin("0x", ""), F.lit("eoa")).otherwise(F.lit("contract")).alias("account_type"),
        F.floor(F.length(hex_body) / 2).cast("bigint").alias("code_bytes"),
        F.col("r.block_number").alias("block_number"),
    )


def abi_string(result_hex: Column) -> Column:
    """Decode an ABI-encoded string result: offset word, length word, then UTF-8 bytes.

    NULL when the result is too short; invalid UTF-8 becomes U+FFFD.
    """
    body = F.when(result_hex.startswith("0x"), F.substring(result_hex, 3, 1 << 30)).otherwise(result_hex)
    n = F.length(body).cast("bigint")
    off = F.least(word_to_long(F.substring(body, 1, 64)), n + 1)
    length = F.least(word_to_long(F.substring(body, (off * 2 + 1).cast("int"), F.lit(64))), n + 1)
    fits = (n >= 64) & (off * 2 + 64 <= n) & (off * 2 + 64 + length * 2 <= n)
    raw = F.substring(body, (off * 2 + 65).cast("int"), (length * 2).cast("int"))
    return F.when(fits, F.make_valid_utf8(F.unhex(raw).cast("string")))


def abi_small_uint(result_hex: Column, limit: int = 256) -> Column:
    """Value of the first word when below ``limit``, else NULL."""
    body = F.when(result_hex.startswith("0x"), F.substring(result_hex, 3, 1 << 30)).otherwise(result_hex)
    word = F.substring(body, 1, 64)
    sig = F.regexp_replace(word, "^0+", "")
    ok = (F.length(body) >= 64) & word.rlike("^[0-9a-fA-F]{64}\\z") & (F.length(sig) <= 3)
    value = F.when(sig == "", F.lit(0)).otherwise(F.conv(sig, 16, 10).cast("int"))
    return F.when(ok & (value < limit), value)


def contract_metadata(calls: DataFrame) -> DataFrame:
    """Name, symbol and decimals per address from its newest successful probes."""
    probes = _latest_success(calls, "eth_call").withColumn("argument", F.lower("argument"))
    probes = probes.where(F.col("argument").isin(SELECTOR_NAME, SELECTOR_SYMBOL, SELECTOR_DECIMALS))
    order = F.struct("block_number", "landed_at")

    def newest(sel: str) -> Column:
        return F.max_by("result_hex", F.when(F.col("argument") == sel, order))

    best = probes.groupBy("address").agg(
        newest(SELECTOR_NAME).alias("n"), newest(SELECTOR_SYMBOL).alias("s"), newest(SELECTOR_DECIMALS).alias("d")
    )
    return best.select(
        "address", abi_string(F.col("n")).alias("name"), abi_string(F.col("s")).alias("symbol"),
        abi_small_uint(F.col("d")).alias("decimals"),
    )


def contracts_enriched(creations: DataFrame, metadata: DataFrame) -> DataFrame:
    """The contracts rows with landed metadata joined on read; blanks where none."""
    m = metadata.select(
        F.col("address").alias("_a"), F.col("name").alias("_n"), F.col("symbol").alias("_s"), F.col("decimals").alias("_d")
    )
    j = creations.join(m, F.lower(creations["address"]) == m["_a"], "left")
    return j.select(
        "address", "is_contract", F.coalesce("_n", "name").alias("name"), F.coalesce("_s", "symbol").alias("symbol"),
        F.coalesce("_d", "decimals").alias("decimals"), "created_at_tx", "first_seen_block",
    )


def detect_proxies(calls: DataFrame) -> DataFrame:
    """Proxy contracts with each implementation they have had: the first one read, and every upgrade."""
    return implementation_changes(calls).select("address", "slot_kind", "block_number", "implementation", "is_upgrade")


def implementation_changes(calls: DataFrame) -> DataFrame:
    """Implementation readings of proxy slots: the first non-zero reading and each change, with its ``landed_at``.

    Readings are per address and slot, ordered by block then landing; zero
    values are not proxy readings.  A window per (address, slot) holds only that
    contract's readings of one slot.
    """
    from pyspark.sql import Window

    s = calls.where((F.col("method") == "eth_getStorageAt") & F.col("success")).select(
        F.lower("address").alias("address"), F.lower("argument").alias("slot"), "block_number", "landed_at",
        F.lower("result_hex").alias("value"),
    )
    s = s.where(F.col("slot").isin(SLOT_EIP1967, SLOT_EIP1822)).withColumn(
        "slot_kind", F.when(F.col("slot") == SLOT_EIP1967, F.lit("eip1967")).otherwise(F.lit("uups"))
    )
    body = F.regexp_replace(F.col("value"), "^0x", "")
    nonzero = s.where(~body.rlike("^0*\\z")).dropDuplicates(["address", "slot_kind", "block_number", "landed_at", "value"])
    nonzero = nonzero.withColumn("implementation", F.concat(F.lit("0x"), F.right(F.concat(F.lit("0" * 40), body), F.lit(40))))
    w = Window.partitionBy("address", "slot_kind").orderBy("block_number", "landed_at", "implementation")
    prev = nonzero.withColumn("_prev", F.lag("implementation").over(w))
    return prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("implementation"))).select(
        "address", "slot_kind", "block_number", "landed_at", "implementation", F.col("_prev").isNotNull().alias("is_upgrade")
    )


def classify_contracts(accounts: DataFrame, transfers: DataFrame, calls: DataFrame, external_txs: DataFrame) -> DataFrame:
    """Role per contract or token address: NFT1155, NFT721, TOKEN20, DAPPSVC or UNKNOWN.

    Evidence from each source is pre-aggregated per address before one union
    and a final ``bool_or`` per address.
    """
    flags = ["member", "if1155", "if721", "supply", "t1155", "t721", "t20", "called"]

    def ev(df: DataFrame, addr: Column, **set_flags: Column) -> DataFrame:
        return df.select(addr.alias("address"), *[(set_flags.get(f, F.lit(False))).alias(f) for f in flags])

    acct = ev(accounts.where(F.col("account_type") == "contract"), F.col("address"), member=F.lit(True))
    std = transfers.groupBy(F.lower("token").alias("token")).agg(
        F.bool_or(F.col("standard") == "erc1155").alias("a"), F.bool_or(F.col("standard") == "erc721").alias("b"),
        F.bool_or(F.col("standard") == "erc20").alias("c"),
    )
    tok = ev(std, F.col("token"), member=F.lit(True), t1155=F.col("a"), t721=F.col("b"), t20=F.col("c"))
    ok_calls = calls.where((F.col("method") == "eth_call") & F.col("success")).withColumn("arg", F.lower("argument"))
    is_one = quantity(F.col("result_hex")) == 1
    probe = ev(
        ok_calls, F.lower("address"),
        if1155=F.coalesce(F.col("arg").startswith(SELECTOR_SUPPORTS_INTERFACE + INTERFACE_ERC1155) & is_one, F.lit(False)),
        if721=F.coalesce(F.col("arg").startswith(SELECTOR_SUPPORTS_INTERFACE + INTERFACE_ERC721) & is_one, F.lit(False)),
        supply=(F.col("arg") == SELECTOR_TOTAL_SUPPLY) & (F.length("result_hex") > 2),
    )
    called_to = external_txs.where(F.col("input_method") != "").select(F.lower("to_addr").alias("a")).distinct()
    called = ev(called_to, F.col("a"), called=F.lit(True))
    allv = acct.unionByName(tok).unionByName(probe).unionByName(called)
    agg = allv.groupBy("address").agg(*[F.bool_or(f).alias(f) for f in flags]).where("member")
    role = (
        F.when(F.col("if1155") | F.col("t1155"), "NFT1155")
        .when(F.col("if721") | F.col("t721"), "NFT721")
        .when(F.col("supply") | F.col("t20"), "TOKEN20")
        .when(F.col("called"), "DAPPSVC")
        .otherwise("UNKNOWN")
    )
    return agg.select("address", role.alias("role"))


def enrichment_backlog(txs: DataFrame, transfers: DataFrame, approvals: DataFrame, accounts: DataFrame, calls: DataFrame) -> DataFrame:
    """``address, method, argument, interactions``: state calls still to be made, with how busy each address is.

    An address whose code was never read needs that first.  A contract needs each call that names it,
    tells its role or shows an implementation slot, unless that call has succeeded before, whatever it
    returned.  A plain account needs nothing.  ``interactions`` counts the rows that name the address as
    party or token, each row once.
    """
    none = "0" * 56
    probes = [SELECTOR_NAME, SELECTOR_SYMBOL, SELECTOR_DECIMALS, SELECTOR_TOTAL_SUPPLY]
    probes += [SELECTOR_SUPPORTS_INTERFACE + i + none for i in (INTERFACE_ERC1155, INTERFACE_ERC721)]
    wanted = [("eth_call", p) for p in probes] + [("eth_getStorageAt", slot) for slot in (SLOT_EIP1967, SLOT_EIP1822)]

    def call(method: Column, argument: Column) -> Column:
        return F.struct(method.alias("method"), argument.alias("argument"))

    of_contracts = F.array(*[call(F.lit(m), F.lit(a)) for m, a in wanted])
    named = [(txs, ["from_addr", "to_addr"]), (transfers, ["token", "from_addr", "to_addr"]), (approvals, ["token", "owner", "spender"])]
    mentions = None
    for rows, columns in named:
        found = rows.select(F.explode(F.array_distinct(F.array(*[F.lower(c) for c in columns]))).alias("address"))
        mentions = found if mentions is None else mentions.unionByName(found)
    known = is_canonical_address(F.col("address")) & (F.col("address") != ZERO_ADDRESS)
    busy = mentions.where(known).groupBy("address").agg(F.count(F.lit(1)).alias("interactions"))
    # At most one entry for each wanted call, however often it was made.
    made = calls.where("success").select(F.lower("address").alias("address"), call(F.col("method"), F.lower("argument")).alias("call"))
    done = made.where(F.array_contains(of_contracts, F.col("call"))).groupBy("address").agg(F.collect_set("call").alias("done"))
    needed = F.when(F.col("account_type").isNull(), F.array(call(F.lit("eth_getCode"), F.lit("")))).when(
        F.col("account_type") == "contract", F.when(F.col("done").isNull(), of_contracts).otherwise(F.array_except(of_contracts, "done"))
    )
    j = busy.join(accounts.select("address", "account_type"), "address", "left").join(done, "address", "left")
    return j.select("address", "interactions", F.explode(needed).alias("call")).select("address", "call.method", "call.argument", "interactions")


# DuckDB statements of what some contract queries return, over the landed tables.
def _contract_sql() -> dict[str, str]:
    from chainsift.sources.landed import SCAN_SQL

    ws = r"'^\s+|\s+$'"
    accounts = """
select address, case when r in ('0x', '') then 'eoa' else 'contract' end as account_type,
       (length(case when starts_with(r, '0x') then substr(r, 3) else r end) // 2)::BIGINT as code_bytes, b as block_number
from (select lower(address) as address, arg_max(result_hex, (block_number, landed_at)) as r, max(block_number) as b
      from rpc_state_calls where method = 'eth_getCode' and success group by lower(address))
"""
    creations = f"""
with x as ({SCAN_SQL['join_receipts']}), t as ({SCAN_SQL['read_traces']}),
cand as (
  select lower(regexp_replace(contract_address, {ws}, '', 'g')) as address, lower(regexp_replace(tx_hash, {ws}, '', 'g')) as h, block_number
  from x where to_addr = '' and contract_address <> ''
  union all
  select lower(regexp_replace(created_contract, {ws}, '', 'g')), lower(regexp_replace(tx_hash, {ws}, '', 'g')), block_number
  from t where "type" in ('create', 'create2')
)
select address, 1 as is_contract, '' as name, '' as symbol, 0 as decimals, arg_min(h, (block_number, h)) as created_at_tx,
       min(block_number) as first_seen_block
from cand where regexp_full_match(address, '0x[0-9a-f]{{40}}') group by address
"""
    from chainsift.checksql import quantity
    from chainsift.operators.decode import DECODED_SQL

    s_in = f"lower(regexp_replace(input_hex, {ws}, '', 'g'))"
    roles = f"""
with acc as ({accounts}), t as ({DECODED_SQL['decode_token_transfers']}), x as ({SCAN_SQL['join_receipts']}),
members as (select address from acc where account_type = 'contract' union select lower(token) from t),
ev as (select lower(token) as a, bool_or(standard = 'erc1155') as t1155, bool_or(standard = 'erc721') as t721,
              bool_or(standard = 'erc20') as t20 from t group by lower(token)),
pr as (select lower(address) as a,
              bool_or(starts_with(lower(argument), '{SELECTOR_SUPPORTS_INTERFACE}{INTERFACE_ERC1155}') and {quantity('result_hex')} = 1) as if1155,
              bool_or(starts_with(lower(argument), '{SELECTOR_SUPPORTS_INTERFACE}{INTERFACE_ERC721}') and {quantity('result_hex')} = 1) as if721,
              bool_or(lower(argument) = '{SELECTOR_TOTAL_SUPPLY}' and length(result_hex) > 2) as supply
       from rpc_state_calls where method = 'eth_call' and success group by lower(address)),
called as (select distinct lower(to_addr) as a from x
           where length({s_in}) >= 10 and starts_with({s_in}, '0x') and left({s_in}, 10) <> '0x00000000')
select m.address,
       case when coalesce(pr.if1155, false) or coalesce(ev.t1155, false) then 'NFT1155'
            when coalesce(pr.if721, false) or coalesce(ev.t721, false) then 'NFT721'
            when coalesce(pr.supply, false) or coalesce(ev.t20, false) then 'TOKEN20'
            when called.a is not null then 'DAPPSVC' else 'UNKNOWN' end as role
from (select distinct address from members) m
left join ev on ev.a = m.address left join pr on pr.a = m.address left join called on called.a = m.address
"""
    proxies = f"""
with s as (
  select distinct lower(address) as address,
         case when lower(argument) = '{SLOT_EIP1967}' then 'eip1967' else 'uups' end as slot_kind,
         block_number, landed_at, regexp_replace(lower(result_hex), '^0x', '') as body
  from rpc_state_calls
  where method = 'eth_getStorageAt' and success and lower(argument) in ('{SLOT_EIP1967}', '{SLOT_EIP1822}')
), nz as (
  select address, slot_kind, block_number, landed_at, '0x' || right(repeat('0', 40) || body, 40) as implementation
  from s where not regexp_full_match(body, '0*')
), p as (
  select *, lag(implementation) over (partition by address, slot_kind order by block_number, landed_at, implementation) as prev from nz
)
select address, slot_kind, block_number, implementation, prev is not null as is_upgrade
from p where prev is null or prev <> implementation
"""
    return {"classify_accounts": accounts, "contract_creations": creations, "classify_contracts": roles, "detect_proxies": proxies}


CONTRACT_SQL = _contract_sql()
