"""Where money went: payments between addresses, and how far they can have carried funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.addresses import ZERO_ADDRESS
from chainsift.functions.bigsum import exact_sums
from chainsift.operators.joins import checked_broadcast
from chainsift.operators.wallet import directed_legs
from chainsift.session import written


def _is_positive(c: Column) -> Column:
    """Whether text is a decimal integer above zero."""
    return c.rlike(r"^0*[1-9][0-9]*\z")


def native_payments(txs: DataFrame) -> DataFrame:
    """``from_addr, to_addr, block_number`` of each successful transaction that moved native coin between two parties."""
    paid = txs.where((F.col("status") == 1) & _is_positive(F.col("value_raw")))
    return _between_parties(paid)


def payments(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Native and fungible-token payments.  Minting, burning and contract creation are none."""
    tokens = transfers.where((F.col("standard") == "erc20") & _is_positive(F.col("amount_raw")))
    return native_payments(txs).unionByName(_between_parties(tokens))


def _between_parties(rows: DataFrame) -> DataFrame:
    parties = rows.select(F.lower("from_addr").alias("from_addr"), F.lower("to_addr").alias("to_addr"), "block_number")
    return parties.where(~F.col("from_addr").isin("", ZERO_ADDRESS) & ~F.col("to_addr").isin("", ZERO_ADDRESS))


def fund_exposure(paid: DataFrame, sources: DataFrame) -> DataFrame:
    """Every address that funds of each label can have reached through payments in block order.

    ``sources`` has ``label, address``.  A chain starts with a payment of a source, and each further
    payment leaves the address last reached, in the same block or later.  Returns ``label, address,
    hops, first_block``: payments in the shortest chain, and the least block in which any chain
    arrives.  These can be two different chains.  A label's own sources are left out.

    Round by round, addresses that were reached, or reached earlier than before, pass funds on.  The
    round in which an address is first reached is its number of hops, as each round knows the least
    block for every chain of so many payments.  A round joins only addresses that changed, and an
    address has one row however many payments it gets; it ends when nothing changes, so cycles
    end too.  Each round's state is written, so that a lost executor costs no earlier round.
    """
    edges = written(paid.distinct(), "payments")
    # Funds are at a source from the start, before any block.
    state = written(sources.distinct().select("label", "address", F.lit(0).alias("hops"), F.lit(-1).cast("long").alias("first_block"), F.lit(True).alias("changed")), "exposure")
    hops = 0
    while not state.where("changed").isEmpty():
        hops += 1
        senders = checked_broadcast(state.where("changed").select("label", F.col("address").alias("from_addr"), "first_block"))
        arrivals = (
            edges.join(senders, "from_addr")
            .where(F.col("block_number") >= F.col("first_block"))
            .groupBy("label", F.col("to_addr").alias("address"))
            .agg(F.min("block_number").alias("first_block"))
        )
        known = state.select("label", "address", "hops", "first_block", F.col("first_block").alias("before"))
        merged = (
            known.unionByName(arrivals.withColumn("hops", F.lit(hops)), allowMissingColumns=True)
            .groupBy("label", "address")
            .agg(F.min("hops").alias("hops"), F.min("first_block").alias("first_block"), F.min("before").alias("before"))
        )
        changed = F.col("before").isNull() | (F.col("first_block") < F.col("before"))
        state = written(merged.select("label", "address", "hops", "first_block", changed.alias("changed")), "exposure")
    return state.where("hops > 0").select("label", "address", "hops", "first_block")


def wallet_origins(paid: DataFrame) -> DataFrame:
    """``address, funder, first_block, origin, hops``: who first paid each address, and who stands at the start of that chain.

    ``paid`` has ``from_addr, to_addr, block_number``.  An address has a funder unless it paid
    someone itself in the block of its first receipt or before; of several first payers the first
    in text order counts.  So a funder was paid in an earlier block than those it funded, and chains
    end.  Each round doubles the steps that every address has gone back, so a chain of a thousand
    takes ten rounds.
    """
    others = paid.where("from_addr <> to_addr")
    first = others.groupBy(F.col("to_addr").alias("address")).agg(F.min(F.struct("block_number", "from_addr")).alias("first"))
    spent = others.groupBy(F.col("from_addr").alias("address")).agg(F.min("block_number").alias("spent"))
    funded = first.join(spent, "address", "left").where("spent is null or spent > first.block_number")
    links = funded.select("address", F.col("first.from_addr").alias("funder"), F.col("first.block_number").alias("first_block"))
    state = written(links.select("*", F.col("funder").alias("origin"), F.lit(1).alias("hops"), F.lit(True).alias("moved")), "origins")
    while not state.where("moved").isEmpty():
        back = state.select(F.col("address").alias("origin"), F.col("origin").alias("_origin"), F.col("hops").alias("_hops"))
        state = written(
            state.join(back, "origin", "left").select(
                "address", "funder", "first_block", F.coalesce("_origin", "origin").alias("origin"),
                (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"), F.col("_origin").isNotNull().alias("moved"),
            ),
            "origins",
        )
    return state.select("address", "funder", "first_block", "origin", "hops")


def transaction_effects(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    """``tx_hash, address, is_sender, is_exchange, changes``: what each transaction changed for every address it touched.

    ``changes`` lists the exact change of each asset that isn't zero: native coin, tokens, and NFTs by
    id.  An exchange gives some assets and takes others.  Failed transactions change nothing, nor do
    amounts that aren't decimal numbers.  Gas isn't counted.  Most calls move no coin, and amounts of
    zero go before anything is shuffled.

    Transactions and transfers are written first, as several steps read them and their values take long to work out.
    """
    txs = written(txs.select("tx_hash", "from_addr", "to_addr", "value_raw", "status", "is_internal"), "effects-transactions")
    transfers = written(transfers.where("standard <> ''").select("tx_hash", "from_addr", "to_addr", "amount_raw", "token", "token_id"), "effects-transfers")
    external = txs.where("is_internal = 0").select(F.lower("tx_hash").alias("tx_hash"), F.lower("from_addr").alias("address"), "status")
    failed = external.where("status = 0").select("tx_hash").distinct()
    parties = [F.lower("tx_hash").alias("tx_hash"), "from_addr", "to_addr"]
    native = txs.where("status = 1").select(*parties, F.col("value_raw").alias("amount"), F.lit("native").alias("asset"), F.lit("").alias("token_id"))
    tokens = transfers.select(*parties, F.col("amount_raw").alias("amount"), F.lower("token").alias("asset"), "token_id")
    moved = native.unionByName(tokens).where(_is_positive(F.col("amount"))).join(failed, "tx_hash", "left_anti")
    legs = directed_legs(moved, "from_addr", "to_addr", ["tx_hash", "asset", "token_id", "amount"]).where(~F.col("address").isin("", ZERO_ADDRESS))
    amounts = {way: F.when(F.col("dir") == way, F.col("amount")) for way in ("in", "out")}
    sums = exact_sums(legs, ["tx_hash", "address", "asset", "token_id"], amounts, differences={"change": ("in", "out")})
    # Changes of zero are left out of the lists, not filtered before them, which would work out every change twice.
    change = F.when(F.col("change") != "0", F.struct("asset", "token_id", "change"))
    lists = sums.groupBy("tx_hash", "address").agg(F.sort_array(F.collect_list(change)).alias("changes")).where(F.size("changes") > 0)
    senders = external.select("tx_hash", "address").distinct().withColumn("sender", F.lit(True))
    gives, takes = F.exists("changes", lambda c: c["change"].startswith("-")), F.exists("changes", lambda c: ~c["change"].startswith("-"))
    return lists.join(senders, ["tx_hash", "address"], "left").select(
        "tx_hash", "address", F.coalesce("sender", F.lit(False)).alias("is_sender"), (gives & takes).alias("is_exchange"), "changes"
    )
