"""Wallet views over the current rows of transactions, transfers and approvals.

Every view turns rows into per-address legs and aggregates them; amounts are
summed exactly as decimal limbs (``functions.bigsum``).  Aggregations keep
partial (map-side) evaluation, so one very active address or token does not
gather its raw rows in one task.  Top-n per group uses a ranking window with a
limit, which Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift.functions.addresses import ZERO_ADDRESS
from chainsift.functions.bigsum import at_least, exact_sums, is_decimal_text, signed_sort_key
from chainsift.operators.joins import checked_broadcast

UNLIMITED_FLOOR = 2**255


def _party_legs(df: DataFrame, a: str, b: str, keep: list[Column | str]) -> DataFrame:
    """One row per distinct non-empty lower-cased party of each row, with the other party."""
    pa, pb = F.lower(F.col(a)), F.lower(F.col(b))
    legs = F.array_distinct(F.array(F.struct(pa.alias("address"), pb.alias("other")), F.struct(pb.alias("address"), pa.alias("other"))))
    return df.select(*keep, F.explode(legs).alias("_leg")).select(
        "*", F.col("_leg.address").alias("address"), F.col("_leg.other").alias("counterparty")
    ).drop("_leg").where(F.col("address") != "")


def directed_legs(df: DataFrame, src: str, dst: str, keep: list[Column | str]) -> DataFrame:
    """An out leg for the sender and an in leg for the receiver (a self-transfer gives both)."""
    legs = F.array(
        F.struct(F.lower(F.col(src)).alias("address"), F.lit("out").alias("dir"), F.lower(F.col(dst)).alias("other")),
        F.struct(F.lower(F.col(dst)).alias("address"), F.lit("in").alias("dir"), F.lower(F.col(src)).alias("other")),
    )
    return df.select(*keep, F.explode(legs).alias("_leg")).select(
        "*", F.col("_leg.address").alias("address"), F.col("_leg.dir").alias("dir"), F.col("_leg.other").alias("other")
    ).drop("_leg")


def wallet_summary(txs: DataFrame, transfers: DataFrame, approvals: DataFrame) -> DataFrame:
    """Overview counters per address of its transactions (current rows)."""
    legs = directed_legs(
        txs, "from_addr", "to_addr",
        ["block_number", "value_raw", "gas_used", "status", "is_internal", F.lower("from_addr").alias("_f"), F.lower("to_addr").alias("_t")],
    ).where(F.col("address") != "")
    ext = F.col("is_internal") == 0
    out, inn = F.col("dir") == "out", F.col("dir") == "in"
    ok = F.col("status") == 1
    good = is_decimal_text(F.col("value_raw"))
    base = legs.groupBy("address").agg(
        F.count_if(ext & out).alias("sent"),
        F.count_if(ext & inn).alias("received"),
        F.count_if(~ext & (out | (F.col("_f") != F.col("_t")))).alias("internal"),
        F.count_if(ext & out & (F.col("status") == 0)).alias("failed"),
        F.count_if(ok & ~good).alias("bad_values"),
        F.coalesce(F.sum(F.when(ext & out, F.col("gas_used"))), F.lit(0)).cast("bigint").alias("gas_sent"),
        F.count_distinct(F.when((F.col("other") != F.col("address")) & (F.col("other") != ""), F.col("other"))).alias("counterparties"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    sums = exact_sums(
        legs.where(ok & good), ["address"],
        {"wei_in": F.when(inn, F.col("value_raw")), "wei_out": F.when(out, F.col("value_raw"))},
    ).select("address", "wei_in", "wei_out")
    tcount = _party_legs(transfers, "from_addr", "to_addr", []).groupBy("address").agg(F.count(F.lit(1)).alias("transfers"))
    acount = _party_legs(approvals, "owner", "spender", []).groupBy("address").agg(F.count(F.lit(1)).alias("approvals"))
    j = base.join(sums, "address", "left").join(tcount, "address", "left").join(acount, "address", "left")
    return j.select(
        "address", "sent", "received", "internal", "failed",
        F.coalesce("wei_in", F.lit("0")).alias("wei_in"), F.coalesce("wei_out", F.lit("0")).alias("wei_out"),
        "bad_values", "gas_sent",
        F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
        F.coalesce("approvals", F.lit(0)).cast("bigint").alias("approvals"),
        "counterparties", "first_block", "last_block",
    )


def _activity(transfers: DataFrame, keys: list[str], with_last_block: bool) -> DataFrame:
    legs = directed_legs(transfers, "from_addr", "to_addr", ["amount_raw", "block_number", F.lower("token").alias("token"), "token_id", "standard"])
    amount = F.when(is_decimal_text(F.col("amount_raw")), F.col("amount_raw")).otherwise(F.lit("0"))
    sums = exact_sums(
        legs, keys,
        {"amount_in": F.when(F.col("dir") == "in", amount), "amount_out": F.when(F.col("dir") == "out", amount)},
        {"last_block": F.col("block_number")} if with_last_block else None,
        {"net": ("amount_in", "amount_out")},
    )
    return sums.select(
        *keys,
        F.col("amount_in_count").alias("count_in"), F.col("amount_out_count").alias("count_out"),
        "amount_in", "amount_out", "net",
        *(["last_block"] if with_last_block else []),
    )


def token_activity(transfers: DataFrame) -> DataFrame:
    """Per wallet and fungible token: counts and exact amounts in, out and net."""
    a = _activity(transfers.where(F.col("standard") == "erc20"), ["address", "token"], False)
    return a.select("address", "token", "count_in", "count_out", "amount_in", "amount_out", "net")


def nft_activity(transfers: DataFrame) -> DataFrame:
    """Per wallet, NFT contract, token id and standard: counts, exact amounts, net and last block."""
    a = _activity(transfers.where(F.col("standard").isin("erc721", "erc1155")), ["address", "token", "token_id", "standard"], True)
    return a.select("address", "token", "token_id", "standard", "count_in", "count_out", "amount_in", "amount_out", "net", "last_block")


def token_top_holders(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` wallets with the largest exact net inflow per token (zero address excluded)."""
    w = Window.partitionBy("token").orderBy(signed_sort_key(F.col("net")).desc(), F.col("address").asc())
    ranked = activity.where(F.col("address") != ZERO_ADDRESS).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("token", F.col("rank").cast("int").alias("rank"), "address", "net")


def open_approvals(approvals: DataFrame) -> DataFrame:
    """Approvals still granted: the last event per owner, token, kind and spender (token id
    for single NFTs), minus revocations; flags operator grants and amounts >= 2^255."""
    a = approvals.where(F.col("standard") != "").drop("kind")
    kind = (
        F.when((F.col("standard") == "erc721") & (F.col("token_id") == ""), "operator")
        .when(F.col("standard") == "erc721", "nft")
        .otherwise("fungible")
    )
    a = a.select("*", kind.alias("kind"), F.lower("token").alias("_token"))
    group = F.when(F.col("kind") == "nft", F.col("token_id")).otherwise(F.col("spender"))
    last = a.groupBy("owner", "_token", "kind", group.alias("_g")).agg(
        F.max_by(
            F.struct("spender", "token_id", "amount_raw", "is_approval_for_all", "block_number", "log_index"),
            F.struct("block_number", "log_index"),
        ).alias("e")
    )
    revoked = (
        ((F.col("kind") == "fungible") & (F.col("e.amount_raw") == "0"))
        | ((F.col("kind") == "operator") & (F.col("e.is_approval_for_all") == 0))
        | ((F.col("kind") == "nft") & (F.col("e.spender") == ZERO_ADDRESS))
    )
    return last.where(~revoked).select(
        "owner", F.col("_token").alias("token"), "kind", F.col("e.spender").alias("spender"), F.col("e.token_id").alias("token_id"),
        F.col("e.amount_raw").alias("amount_raw"), (F.col("kind") == "operator").alias("is_operator"),
        ((F.col("kind") == "fungible") & at_least(F.col("e.amount_raw"), UNLIMITED_FLOOR)).alias("is_unlimited"),
        F.col("e.block_number").alias("block_number"), F.col("e.log_index").alias("log_index"),
    )


def dapp_usage(external_txs: DataFrame, best: DataFrame) -> DataFrame:
    """Per wallet and labelled contract: calls, distinct methods, failures and last block.

    Calls are aggregated per (wallet, contract) first, then joined to the
    labels, so a popular contract joins aggregated rows, not raw calls.
    """
    agg = external_txs.where(F.col("input_method") != "").groupBy(
        F.lower("from_addr").alias("address"), F.lower("to_addr").alias("contract")
    ).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("input_method").alias("methods"),
        F.count_if(F.col("status") == 0).alias("failed"), F.max("block_number").alias("last_block"),
    )
    lab = best.select(F.col("address").alias("contract"), "label")
    return agg.join(lab, "contract").select("address", "contract", "label", "calls", "methods", "failed", "last_block")


def activity_items(txs: DataFrame, transfers: DataFrame, approvals: DataFrame) -> DataFrame:
    """Every activity item once per distinct party: ``address, counterparty, block_number, kind, uid``."""
    t = _party_legs(
        txs, "from_addr", "to_addr",
        ["block_number", F.lit("tx").alias("kind"),
         F.concat_ws(":", F.col("tx_hash"), F.col("is_internal").cast("string"), F.coalesce(F.col("trace_id"), F.lit(""))).alias("uid")],
    )
    x = _party_legs(transfers, "from_addr", "to_addr", ["block_number", F.lit("transfer").alias("kind"), F.col("event_uid").alias("uid")])
    a = _party_legs(approvals, "owner", "spender", ["block_number", F.lit("approval").alias("kind"), F.col("event_uid").alias("uid")])
    return t.unionByName(x).unionByName(a)


def activity_timeline(items: DataFrame, n: int = 20) -> DataFrame:
    """The latest ``n`` items per address by (block, kind, uid), all descending."""
    w = Window.partitionBy("address").orderBy(F.desc("block_number"), F.desc("kind"), F.desc("uid"))
    ranked = items.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("address", F.col("rank").cast("int").alias("rank"), "block_number", "kind", "uid", "counterparty")


def list_page(
    transfers: DataFrame, address: str, token: str | None = None, standard: str | None = None, size: int = 50,
    offset: int | None = None, after: tuple[int, str] | None = None,
) -> DataFrame:
    """One page of an address's transfers, newest block first, then event uid.

    Offset paging returns rows offset+1..offset+size; keyset paging returns the
    first ``size`` rows strictly after ``after`` = (block_number, event_uid).
    Each page is a top-k, so no task holds the whole list.
    """
    a = address.lower()
    rows = transfers.where((F.lower("from_addr") == a) | (F.lower("to_addr") == a))
    if token:
        rows = rows.where(F.lower("token") == token.lower())
    if standard:
        rows = rows.where(F.col("standard") == standard)
    order = [F.desc("block_number"), F.asc("event_uid")]
    if after is not None:
        b, u = after
        before = (F.col("block_number") > b) | ((F.col("block_number") == b) & (F.col("event_uid") <= u))
        start = rows.where(before).count()
        rows = rows.where(~before)
    else:
        start = offset or 0
    page = rows.orderBy(*order).offset(start if after is None else 0).limit(size)
    w = Window.orderBy(*order)
    return page.select(
        (F.lit(start).cast("bigint") + F.row_number().over(w)).alias("position"), "event_uid", "block_number", "token",
        "from_addr", "to_addr", "amount_raw", "token_id", "standard",
    )


def labeled_counterparties(items: DataFrame, accounts: DataFrame, roles: DataFrame, best: DataFrame) -> DataFrame:
    """Per address and distinct other party: interactions, account type, role and best label."""
    pairs = items.where((F.col("counterparty") != F.col("address")) & (F.col("counterparty") != "")).groupBy(
        "address", "counterparty"
    ).agg(F.count(F.lit(1)).alias("interactions"))
    # Each address has at most one type, one role and one best label, so they become one row to look up.
    known = (
        accounts.select("address", "account_type")
        .unionByName(roles.select("address", "role"), allowMissingColumns=True)
        .unionByName(best.select("address", "label", "confidence"), allowMissingColumns=True)
    )
    facts = known.groupBy(F.col("address").alias("counterparty")).agg(*[F.max(c).alias(c) for c in ("account_type", "role", "label", "confidence")])
    j = pairs.join(facts, "counterparty", "left")
    return j.select("address", "counterparty", "interactions", "account_type", "role", "label", "confidence")


def method_gas_stats(external_txs: DataFrame) -> DataFrame:
    """Per called method: transactions, failures, total and greatest gas, distinct senders."""
    return external_txs.groupBy("input_method").agg(
        F.count(F.lit(1)).alias("txs"), F.count_if(F.col("status") == 0).alias("failed"),
        F.coalesce(F.sum("gas_used"), F.lit(0)).cast("bigint").alias("gas_total"), F.max("gas_used").alias("gas_max"),
        F.count_distinct("from_addr").alias("senders"),
    )


def daily_chain_activity(external_txs: DataFrame, transfers: DataFrame, creations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per UTC day: transactions, failures, gas, active and new addresses, token transfers, new contracts.

    Rows of blocks without a valid time fall on 1970-01-01.  An address is new on the day of its
    least block.  Everything is reduced to blocks or to addresses before it meets the block times.
    """
    one = F.count(F.lit(1))
    parties = _party_legs(external_txs, "from_addr", "to_addr", ["block_number"]).select("block_number", "address")
    per_block = [
        external_txs.groupBy("block_number").agg(
            one.alias("transactions"), F.count_if(F.col("status") == 0).alias("failed"), F.sum("gas_used").cast("bigint").alias("gas_used")
        ),
        transfers.groupBy("block_number").agg(one.alias("token_transfers")),
        creations.groupBy(F.col("first_seen_block").alias("block_number")).agg(one.alias("new_contracts")),
        parties.groupBy("address").agg(F.min("block_number").alias("block_number")).groupBy("block_number").agg(one.alias("new_addresses")),
    ]
    midnight = F.floor(F.col("ts_millis") / 86_400_000).try_cast("int")
    days = blocks.where("valid").select("block_number", F.date_add(F.lit("1970-01-01").cast("date"), midnight).alias("day"))

    def dated(df: DataFrame) -> DataFrame:
        return df.join(days, "block_number", "left").withColumn("day", F.coalesce("day", F.lit("1970-01-01").cast("date"))).drop("block_number")

    counts = per_block[0]
    for more in per_block[1:]:
        counts = counts.unionByName(more, allowMissingColumns=True)
    active = dated(parties.distinct()).distinct().groupBy("day").agg(one.alias("active_addresses"))
    figures = ["transactions", "failed", "gas_used", "active_addresses", "new_addresses", "token_transfers", "new_contracts"]
    return dated(counts).unionByName(active, allowMissingColumns=True).groupBy("day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures]
    )


def address_counters(txs: DataFrame, transfers: DataFrame, approvals: DataFrame, width: int = 10_000) -> DataFrame:
    """Additive counts per address and block bucket (block_number div width)."""
    t = _party_legs(txs, "from_addr", "to_addr", ["block_number", F.lit(1).alias("tx"), F.lit(0).alias("tr"), F.lit(0).alias("ap")])
    x = _party_legs(transfers, "from_addr", "to_addr", ["block_number", F.lit(0).alias("tx"), F.lit(1).alias("tr"), F.lit(0).alias("ap")])
    a = _party_legs(approvals, "owner", "spender", ["block_number", F.lit(0).alias("tx"), F.lit(0).alias("tr"), F.lit(1).alias("ap")])
    u = t.unionByName(x).unionByName(a)
    return u.groupBy("address", F.floor(F.col("block_number") / width).cast("bigint").alias("bucket")).agg(
        F.sum("tx").cast("bigint").alias("tx_count"), F.sum("tr").cast("bigint").alias("transfer_count"),
        F.sum("ap").cast("bigint").alias("approval_count"),
    )


COUNTER_COLUMNS = ["address", "bucket", "tx_count", "transfer_count", "approval_count"]


def touched_buckets(replayed: DataFrame, previous: DataFrame, keys: list[str], width: int = 10_000) -> DataFrame:
    """Buckets a replay touches: those of the replayed rows, and those the previous
    versions of the same keys lay in (a key moved by a reorg leaves its old bucket)."""
    new = replayed.select(F.floor(F.col("block_number") / width).cast("bigint").alias("bucket"))
    old = previous.join(replayed.select(*keys).distinct(), keys, "left_semi").select(
        F.floor(F.col("block_number") / width).cast("bigint").alias("bucket")
    )
    return new.unionByName(old).distinct()


def refresh_address_counters(
    stored: DataFrame, txs: DataFrame, transfers: DataFrame, approvals: DataFrame, touched: DataFrame, run_time, width: int = 10_000,
) -> DataFrame:
    """Counter rows to append after a replay, recomputing only the touched buckets.

    ``stored`` is the counters table (with ``updated_at`` versions); the inputs
    are current rows.  Returns the recomputed rows of every touched bucket and
    zero rows for pairs the table held in a touched bucket that no longer have
    activity, all versioned ``run_time``.  Appending them and reading through
    ``current_address_counters`` replaces exactly the touched buckets; the
    touched set is a small lookup, broadcast after a size check.
    """
    tb = checked_broadcast(touched.select("bucket").distinct())
    fresh = address_counters(txs.join(tb, F.floor(F.col("block_number") / width).cast("bigint") == tb["bucket"], "left_semi"),
                             transfers.join(tb, F.floor(F.col("block_number") / width).cast("bigint") == tb["bucket"], "left_semi"),
                             approvals.join(tb, F.floor(F.col("block_number") / width).cast("bigint") == tb["bucket"], "left_semi"),
                             width)
    held = current_address_counters(stored).join(tb, "bucket", "left_semi").select("address", "bucket")
    gone = held.join(fresh.select("address", "bucket"), ["address", "bucket"], "left_anti").select(
        "address", "bucket", *[F.lit(0).cast("bigint").alias(c) for c in COUNTER_COLUMNS[2:]]
    )
    return fresh.unionByName(gone).withColumn("updated_at", F.lit(run_time).cast("timestamp"))


def current_address_counters(stored: DataFrame) -> DataFrame:
    """The newest counter row per (address, bucket), without pairs whose counts are all zero."""
    cur = stored.groupBy("address", "bucket").agg(F.max_by(F.struct(*COUNTER_COLUMNS[2:]), "updated_at").alias("c"))
    out = cur.select("address", "bucket", *[F.col(f"c.{c}").alias(c) for c in COUNTER_COLUMNS[2:]])
    return out.where((F.col("tx_count") + F.col("transfer_count") + F.col("approval_count")) > 0)


# DuckDB statements of what some wallet views return, over the landed rpc_logs table.
def _wallet_sql() -> dict[str, str]:
    from chainsift.checksql import CURRENT_LOGS, classified
    from chainsift.operators.decode import decoded_bodies

    cte, bodies = decoded_bodies(classified(CURRENT_LOGS))
    t_cte = f"{cte}, t as ({bodies['decode_token_transfers']})"
    a_cte = f"{cte}, a as ({bodies['decode_approvals']})"
    num = "(case when regexp_full_match(amount_raw, '[0-9]+') then amount_raw::BIGNUM else 0::BIGNUM end)"
    legs = f"""
select from_addr as address, lower(token) as token, token_id, standard, 'out' as dir, {num} as v, block_number from t
union all
select to_addr as address, lower(token) as token, token_id, standard, 'in' as dir, {num} as v, block_number from t
"""
    sums = """count(*) filter (where dir = 'in') as count_in, count(*) filter (where dir = 'out') as count_out,
       coalesce(sum(v) filter (where dir = 'in'), 0::BIGNUM)::VARCHAR as amount_in,
       coalesce(sum(v) filter (where dir = 'out'), 0::BIGNUM)::VARCHAR as amount_out,
       (coalesce(sum(v) filter (where dir = 'in'), 0::BIGNUM) - coalesce(sum(v) filter (where dir = 'out'), 0::BIGNUM))::VARCHAR as net"""
    token_activity = f"""{t_cte}, legs as ({legs})
select address, token, {sums} from legs where standard = 'erc20' group by address, token
"""
    nft_activity = f"""{t_cte}, legs as ({legs})
select address, token, token_id, standard, {sums}, max(block_number) as last_block
from legs where standard in ('erc721', 'erc1155') group by address, token, token_id, standard
"""
    top_holders = f"""{t_cte}, legs as ({legs}),
act as (select address, token, {sums} from legs where standard = 'erc20' group by address, token),
ranked as (select token, address, net, row_number() over (partition by token order by net::BIGNUM desc, address asc) as r
           from act where address <> '0x0000000000000000000000000000000000000000')
select token, r::INTEGER as rank, address, net from ranked where r <= 10
"""
    kind = "(case when standard = 'erc721' and token_id = '' then 'operator' when standard = 'erc721' then 'nft' else 'fungible' end)"
    open_approvals = f"""{a_cte},
k as (select *, {kind} as akind, lower(token) as ltoken from a where standard <> ''),
last as (select *, row_number() over (partition by owner, ltoken, akind, case when akind = 'nft' then token_id else spender end
                                      order by block_number desc, log_index desc) as r from k)
select owner, ltoken as token, akind as kind, spender, token_id, amount_raw, akind = 'operator' as is_operator,
       (akind = 'fungible' and amount_raw::BIGNUM >= '{2**255}'::BIGNUM) as is_unlimited, block_number, log_index
from last
where r = 1 and not ((akind = 'fungible' and amount_raw = '0') or (akind = 'operator' and is_approval_for_all = 0)
                     or (akind = 'nft' and spender = '0x0000000000000000000000000000000000000000'))
"""
    return {
        "token_activity": token_activity,
        "nft_activity": nft_activity,
        "token_top_holders": top_holders,
        "open_approvals": open_approvals,
    }


WALLET_SQL = _wallet_sql()
