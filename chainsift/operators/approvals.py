"""What open approvals let others take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.bigsum import exact_sums, is_decimal_text, signed_sort_key
from chainsift.session import written

# An approval and what it can reach are found under the same key; only single-NFT approvals name an id.
REACH = ["owner", "token", "kind", "token_id"]


def approval_exposure(approvals: DataFrame, tokens: DataFrame, nfts: DataFrame) -> DataFrame:
    """``spender, token, approvals, unlimited, owners, amount, nfts``: what each spender could take right now.

    ``approvals`` are open approvals, ``tokens`` and ``nfts`` the activity per wallet with its exact
    ``net``; a missing or negative net is a holding of nothing.  A fungible approval reaches the lesser
    of its amount and the holding, an operator approval all NFTs of the token, and a single approval
    one id.  An id that an operator approval to the same spender covers already isn't counted again.
    A spender whose approvals reach nothing has a row with zeros.

    Holdings are added up per owner before they meet the approvals, so an owner with many NFTs and
    many operators joins one row for each operator.  Both steps are written, as exact sums read their
    input twice.
    """
    held = nfts.where(~F.col("net").startswith("-") & (F.col("net") != "0"))
    ways = F.array(
        F.struct(F.lit("operator").alias("kind"), F.lit("").alias("token_id")), F.struct(F.lit("nft").alias("kind"), F.col("token_id").alias("token_id"))
    )
    by_way = held.select(F.col("address").alias("owner"), "token", "net", F.explode(ways).alias("way")).select("owner", "token", "way.*", "net")
    collections = exact_sums(written(by_way, "held-nfts"), REACH, {"holding": F.col("net")}).select(*REACH, "holding")
    coins = tokens.where(~F.col("net").startswith("-")).select(
        F.col("address").alias("owner"), "token", F.lit("fungible").alias("kind"), F.lit("").alias("token_id"), F.col("net").alias("holding")
    )
    given = approvals.select(
        "owner", "token", "kind", "spender", F.when(F.col("kind") == "nft", F.col("token_id")).otherwise("").alias("token_id"), "amount_raw", "is_unlimited"
    )
    operators = given.where("kind = 'operator'").select("owner", "token", "spender", F.lit("nft").alias("kind"), F.lit(True).alias("covered"))
    reach = given.join(coins.unionByName(collections), REACH, "left").join(operators, ["owner", "token", "spender", "kind"], "left")
    holding = F.when(F.col("covered"), "0").otherwise(F.coalesce("holding", F.lit("0")))
    allowed = F.when(is_decimal_text(F.col("amount_raw")), F.col("amount_raw")).otherwise("0")
    lesser = F.when(signed_sort_key(allowed) < signed_sort_key(holding), allowed).otherwise(holding)
    amount = F.when(F.col("kind") == "fungible", lesser).otherwise(holding)
    taken = written(reach.select("spender", "token", "owner", "kind", "is_unlimited", amount.alias("taken")), "reach")
    sums = exact_sums(
        taken, ["spender", "token"],
        {"amount": F.when(F.col("kind") == "fungible", F.col("taken")), "nfts": F.when(F.col("kind") != "fungible", F.col("taken"))},
    )
    counts = taken.groupBy("spender", "token").agg(
        F.count(F.lit(1)).alias("approvals"), F.count_if("is_unlimited").alias("unlimited"),
        F.count_distinct(F.when(~F.col("taken").rlike("^0*$"), F.col("owner"))).alias("owners"),
    )
    return counts.join(sums, ["spender", "token"]).select("spender", "token", "approvals", "unlimited", "owners", "amount", "nfts")
