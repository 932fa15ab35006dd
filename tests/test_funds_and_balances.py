"""Exposure, balances and profiles against plain Python on made-up payments, and against the queries they sum up."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from chainsift import queries as Q
from chainsift.functions.addresses import ZERO_ADDRESS
from chainsift.operators.balances import block_days, token_balance_history
from chainsift.operators.flows import fund_exposure, payments, transaction_effects, wallet_origins
from chainsift.operators.wallet import token_activity
from chainsift.plans.profiles import LISTS


def _reached(edges, sources):
    """Hops and earliest block per address, by following every (address, block) that funds can be at."""
    out, level, hops = {}, {(s, -1) for s in sources}, 0
    by_sender = defaultdict(list)
    for a, b, block in edges:
        by_sender[a].append((b, block))
    seen = set(level)
    while level:
        hops += 1
        level = {(b, block) for a, since in level for b, block in by_sender[a] if block >= since} - seen
        seen |= level
        for address, block in level:
            if address not in sources:
                first = out.get(address, (hops, block))
                out[address] = (first[0], min(first[1], block))
    return out


def test_exposure_equals_following_every_chain(spark):
    rng = random.Random(12)
    edges = [(f"a{rng.randint(0, 60)}", f"a{rng.randint(0, 60)}", rng.randint(1, 40)) for _ in range(150)]
    edges += [("hot", f"a{rng.randint(0, 60)}", rng.randint(1, 40)) for _ in range(400)] + [("a1", "hot", 20), ("a2", "hot", 35), ("a9", "a9", 3)]
    edges += [(f"c{i}", f"c{i + 1}", 5 + i // 9) for i in range(12)] + [("c12", "c3", 9), ("c0", "c12", 30)]  # the shortest way is the later one
    sources = {"x": {"a1", "a2", "gone"}, "y": {"c0"}, "z": {"gone"}}
    paid = spark.createDataFrame(edges * 2, "from_addr string, to_addr string, block_number long").repartition(5)
    marked = spark.createDataFrame([(label, a) for label, own in sources.items() for a in own], "label string, address string")
    found = {(r["label"], r["address"]): (r["hops"], r["first_block"]) for r in fund_exposure(paid, marked).collect()}
    assert found == {(label, a): v for label, own in sources.items() for a, v in _reached(edges, own).items()}
    assert found["y", "c12"] == (1, 6)
    assert fund_exposure(paid, marked.limit(0)).count() == 0


def test_only_successful_amounts_between_parties_are_payments(spark):
    txs = [("0xA", "0xB", "10", 1, 1), ("0xa", "0xc", "10", 0, 1), ("0xa", "0xc", "000", 1, 1), ("0xa", "0xc", "1e3", 1, 1), ("0xa", "", "5", 1, 1), (ZERO_ADDRESS, "0xc", "5", 1, 1)]
    moved = [("0xD", "0xe", "7", "erc20", 2), ("0xd", "0xe", "7", "erc721", 2), ("0xd", ZERO_ADDRESS, "7", "erc20", 2), ("0xd", "0xf", "", "erc20", 2)]
    found = payments(
        spark.createDataFrame(txs, "from_addr string, to_addr string, value_raw string, status int, block_number long"),
        spark.createDataFrame(moved, "from_addr string, to_addr string, amount_raw string, standard string, block_number long"),
    )
    assert sorted(map(tuple, found.collect())) == [("0xa", "0xb", 1), ("0xd", "0xe", 2)]


def test_origins_equal_walking_back_from_funder_to_funder(spark):
    rng = random.Random(14)
    edges = [(f"a{rng.randint(0, 80)}", f"a{rng.randint(0, 80)}", rng.randint(1, 60)) for _ in range(90)]
    edges += [(f"c{i}", f"c{i + 1}", 10 + i) for i in range(37)] + [("hot", f"h{i}", 5) for i in range(50)] + [("b", "x", 1), ("a", "x", 1), ("0", "x", 2)]
    others = [e for e in edges if e[0] != e[1]]
    links = {}
    for address in {b for _, b, _ in others}:
        block, funder = min((n, a) for a, b, n in others if b == address)
        if not any(a == address and n <= block for a, _, n in others):
            links[address] = (funder, block)
    expected = []
    for address, (funder, block) in links.items():
        origin, hops = funder, 1
        while origin in links:
            origin, hops = links[origin][0], hops + 1
        expected.append((address, funder, block, origin, hops))
    found = wallet_origins(spark.createDataFrame(edges * 2, "from_addr string, to_addr string, block_number long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert ("c37", "c36", 46, "c0", 37) in expected and ("x", "a", 1, "a", 1) in expected


def test_effects_sum_up_each_asset_of_a_transaction(spark):
    big = str(2**256)
    txs = [("0x1", "0xA", "0xb", "5", 1, 0), ("0x1", "0xb", "0xa", "2", 1, 1), ("0x2", "0xa", "0xb", "5", 0, 0), ("0x2", "0xb", "0xc", "5", 1, 1), ("0x3", "0xa", "", "1", 1, 0)]
    moved = [
        ("0X1", "0xb", "0xa", "T", big, "", "erc20"), ("0x1", "0xb", "0xa", "t", "1", "", "erc20"), ("0x1", "0xc", "0xc", "t", "9", "", "erc20"),
        ("0x1", ZERO_ADDRESS, "0xc", "n", "1", "7", "erc721"), ("0x1", "0xa", "0xc", "n", "", "", ""), ("0x2", "0xa", "0xb", "t", "1", "", "erc20"),
    ]
    found = transaction_effects(
        spark.createDataFrame(txs, "tx_hash string, from_addr string, to_addr string, value_raw string, status int, is_internal int"),
        spark.createDataFrame(moved, "tx_hash string, from_addr string, to_addr string, token string, amount_raw string, token_id string, standard string"),
    )
    rows = sorted((r["tx_hash"], r["address"], r["is_sender"], r["is_exchange"], [tuple(c) for c in r["changes"]]) for r in found.collect())
    assert rows == [
        ("0x1", "0xa", True, True, [("native", "", "-3"), ("t", "", str(2**256 + 1))]),
        ("0x1", "0xb", False, True, [("native", "", "3"), ("t", "", f"-{2**256 + 1}")]),
        ("0x1", "0xc", False, False, [("n", "7", "1")]),
        ("0x3", "0xa", True, False, [("native", "", "-1")]),
    ]


def test_effects_work_out_each_change_once(spark, capsys):
    txs = spark.createDataFrame([("0x1", "0xa", "0xb", "5", 1, 0)], "tx_hash string, from_addr string, to_addr string, value_raw string, status int, is_internal int")
    transfers = spark.createDataFrame([], "tx_hash string, from_addr string, to_addr string, token string, amount_raw string, token_id string, standard string")
    transaction_effects(txs, transfers).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_balances_add_up_by_day_and_end_at_the_net(spark):
    rng = random.Random(13)
    day = 86_400_000
    # Made-up block times: every third one is unreadable, and none is known before block 40,000.
    blocks = [(b, b // 7000 * day, b % 3 != 0) for b in range(40_000, 90_000, 500)]
    numbers = [b for b, _, _ in blocks] + [1, 39_999, 89_501, 120_000]
    amounts = ["0", "5", str(10**30), str(10**120 + 1), "", "junk"]
    rows = [(rng.choice("abC"), rng.choice("abc"), rng.choice(["T", "t", "u"]), rng.choice(amounts), "erc20", rng.choice(numbers), "") for _ in range(500)]
    rows.append(("a", "b", "t", "1", "erc721", 1, "7"))
    transfers = spark.createDataFrame(rows, "from_addr string, to_addr string, token string, amount_raw string, standard string, block_number long, token_id string")
    times = spark.createDataFrame(blocks, "block_number long, ts_millis long, valid boolean")

    def date(block):
        known = [b // 7000 for b, _, valid in blocks if valid and b <= block]
        return dt.date(1970, 1, 1) + dt.timedelta(days=known[-1] if known else 0)

    changes = defaultdict(int)
    for sender, receiver, token, amount, standard, block, _ in rows:
        if standard == "erc20":
            n = int(amount) if amount.isdecimal() else 0
            changes[sender.lower(), token.lower(), date(block)] -= n
            changes[receiver.lower(), token.lower(), date(block)] += n
    expected, total = [], defaultdict(int)
    for (address, token, when), change in sorted(changes.items()):
        total[address, token] += change
        expected.append((address, token, when, str(change), str(total[address, token])))
    assert sorted(map(tuple, token_balance_history(transfers, times).collect())) == expected
    assert {(r["address"], r["token"]): r["net"] for r in token_activity(transfers).collect()} == {k: str(v) for k, v in total.items()}
    assert block_days(transfers.limit(0), times).count() == 0


def test_profiles_hold_what_the_single_queries_say(spark, odd_dir):
    found = {r["address"]: r.asDict() for r in Q.wallet_profiles(spark, odd_dir).collect()}
    assert set(found) == {r["address"] for r in Q.validate_addresses(spark, odd_dir).collect()}
    activity = {r["address"]: r for r in Q.wallet_summary(spark, odd_dir).collect()}
    for address, profile in found.items():
        for name in ("sent", "received", "failed", "wei_in", "wei_out"):
            assert profile[name] == (activity[address][name] if address in activity else "0" if "wei" in name else 0)
    views = {
        "labels": Q.merge_labels(spark, odd_dir),
        "tokens": Q.token_activity(spark, odd_dir),
        "nfts": Q.nft_activity(spark, odd_dir).where("cast(net as double) > 0"),
        "approvals": Q.open_approvals(spark, odd_dir).withColumnRenamed("owner", "address"),
        "dapps": Q.dapp_usage(spark, odd_dir),
        "recent": Q.activity_timeline(spark, odd_dir),
    }
    for name, view in views.items():
        expected = defaultdict(list)
        for r in view.where(F.col("address").isin(list(found))).select("address", *LISTS[name]).collect():
            expected[r["address"]].append(tuple(r)[1:])
        assert any(expected.values()), name
        for address, profile in found.items():
            assert [tuple(e) for e in profile[name]] == sorted(expected[address]), (name, address)
