"""Incremental sync of a watchlist: cursors, ranges, backfill and delta runs.

Progress is measured in block height.  Each watched address has a cursor (the
last synced block); a run computes a block range per address behind the
confirmation depth, selects that address's rows in its range with equi-joins
against the (size-checked, broadcast) range table, appends every output table,
and appends new cursors only after all tables are written.  A rerun after a
crash appends the same rows again with a newer version, so current rows do not
change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from chainsift.checksql import WATCHLIST_ADDRESSES_SQL
from chainsift.functions.addresses import is_address, topic_party
from chainsift.operators import contracts as C
from chainsift.operators import decode as D
from chainsift.operators import normalize as N
from chainsift.operators.filters import check_constraints
from chainsift.operators.joins import checked_broadcast
from chainsift.operators.versions import latest_rows
from chainsift.operators.wallet import refresh_address_counters, touched_buckets
from chainsift.plans.chain import Chain
from chainsift.plans.rejects import failed_responses
from chainsift.plans.store import TableStore
from chainsift.session import written

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MAX_BATCH = 20_000
CURSOR_COLUMNS = ["address", "last_synced_block", "last_backfill_at", "last_delta_at", "updated_at"]


def validate_addresses(watchlist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid watched addresses (lower-cased, one row each) and rejected rows.

    ``from_block`` is the least among an address's rows; ``to_block`` the
    greatest, where NULL or 0 (no bound) wins as 0.  Rejects hold invalid
    address texts and addresses whose options are invalid (from > to with
    to set); those are reported and get no range.
    """
    ok = is_address(F.col("address"))
    bad = watchlist.where(~ok).select("address", "from_block", "to_block", F.lit("invalid address").alias("reason"))
    good = watchlist.where(ok).groupBy(F.lower("address").alias("address")).agg(
        F.min("from_block").alias("from_block"),
        F.when(F.bool_or(F.coalesce(F.col("to_block"), F.lit(0)) == 0), F.lit(0).cast("bigint"))
        .otherwise(F.max("to_block"))
        .alias("to_block"),
    )
    bad_opts = good.where((F.col("to_block") > 0) & (F.col("from_block") > F.col("to_block"))).select(
        "address", "from_block", "to_block", F.lit("from_block above to_block").alias("reason")
    )
    return good, bad.unionByName(bad_opts)


def latest_checkpoints(valid: DataFrame, cursors: DataFrame) -> DataFrame:
    """The current cursor of each valid address; unseen ones get block 0, epoch times, ``existed`` false."""
    cur = latest_rows(cursors.withColumn("address", F.lower("address")), ["address"], "updated_at")
    j = valid.select("address").join(cur, "address", "left")
    epoch = F.lit(EPOCH).cast("timestamp")
    return j.select(
        "address",
        F.coalesce("last_synced_block", F.lit(0).cast("bigint")).alias("last_synced_block"),
        F.coalesce("last_backfill_at", epoch).alias("last_backfill_at"),
        F.coalesce("last_delta_at", epoch).alias("last_delta_at"),
        F.coalesce("updated_at", epoch).alias("updated_at"),
        F.col("last_synced_block").isNotNull().alias("existed"),
    )


def check_options(mode: str, confirmations: int, batch: int) -> int:
    """Validate run options; returns the effective batch size (0 means 1000)."""
    if mode not in ("backfill", "delta"):
        raise ValueError(f"unknown mode {mode!r}")
    if confirmations < 0:
        raise ValueError("confirmations must not be negative")
    if batch < 0 or batch > MAX_BATCH:
        raise ValueError(f"batch must lie in 0..{MAX_BATCH}")
    return batch or 1000


def sync_ranges(valid: DataFrame, checkpoints: DataFrame, safe: int | None, mode: str, confirmations: int) -> DataFrame:
    """Per valid address: cursor fields, ``lo``, ``hi`` and ``has_range``."""
    check_options(mode, confirmations, 0)
    j = valid.join(checkpoints, "address")
    c = F.col("last_synced_block")
    if safe is None:
        s = F.lit(None).cast("bigint")
    else:
        s = F.lit(safe).cast("bigint")
    to = F.coalesce(F.col("to_block"), F.lit(0))
    hi = F.when(to == 0, s).otherwise(F.least(to, s))
    if mode == "backfill":
        cur = c
        lo = F.when(F.col("existed"), F.greatest(F.col("from_block"), c + 1)).otherwise(F.col("from_block"))
    else:
        cur = c if safe is None else F.least(c, s)
        lo = F.greatest(F.col("from_block"), cur + 1 - confirmations, F.lit(0).cast("bigint"))
    has = F.coalesce(s.isNotNull() & (lo <= hi), F.lit(False))
    return j.select(
        "address", "from_block", "to_block", "existed", "last_backfill_at", "last_delta_at",
        cur.alias("cursor"), lo.alias("lo"), hi.alias("hi"), has.alias("has_range"),
    )


def pending_ranges(ranges: DataFrame, mode: str, batch: int) -> DataFrame:
    """Consecutive inclusive batches covering [lo, hi] per address."""
    b = F.lit(check_options(mode, 0, batch)).cast("bigint")
    r = ranges.where("has_range").select("address", "lo", "hi", F.explode(F.sequence("lo", "hi", b)).alias("batch_from"))
    return r.select("address", F.lit(mode).alias("mode"), "batch_from", F.least(F.col("batch_from") + b - 1, F.col("hi")).alias("batch_to"))


def advance_checkpoints(ranges: DataFrame, mode: str, run_time) -> DataFrame:
    """Cursor rows to append: max(cursor, hi) with a range, else the cursor; this mode's
    time and ``updated_at`` set to ``run_time``, the other mode's time kept."""
    rt = F.lit(run_time).cast("timestamp")
    epoch = F.lit(EPOCH).cast("timestamp")
    rows = ranges.where(F.col("has_range") | F.col("existed"))
    block = F.when(F.col("has_range"), F.greatest("cursor", "hi")).otherwise(F.col("cursor"))
    keep_b = F.when(F.col("existed"), F.col("last_backfill_at")).otherwise(epoch)
    keep_d = F.when(F.col("existed"), F.col("last_delta_at")).otherwise(epoch)
    return rows.select(
        "address", block.alias("last_synced_block"),
        (rt if mode == "backfill" else keep_b).alias("last_backfill_at"),
        (rt if mode == "delta" else keep_d).alias("last_delta_at"),
        rt.alias("updated_at"),
    )


def in_ranges(df: DataFrame, ranges: DataFrame, parties: list[Column]) -> DataFrame:
    """Rows with any party (lower-cased) watched and the row's block inside that address's range.

    One left lookup per party against the broadcast range table; each row
    is kept once, however many parties match.
    """
    r = checked_broadcast(ranges.where("has_range").select("address", "lo", "hi"))
    cols = df.columns
    keep = F.lit(False)
    for i, p in enumerate(parties):
        ri = r.select(F.col("address").alias(f"_a{i}"), F.col("lo").alias(f"_lo{i}"), F.col("hi").alias(f"_hi{i}"))
        df = df.join(ri, p == F.col(f"_a{i}"), "left")
        keep = keep | F.coalesce(F.col("block_number").between(F.col(f"_lo{i}"), F.col(f"_hi{i}")), F.lit(False))
    return df.where(keep).select(*cols)


def output_tables(chain: Chain, logs: DataFrame, joined_txs: DataFrame, traces: DataFrame) -> dict[str, tuple[DataFrame, str | None]]:
    """The six stored tables (before versioning) from selected typed rows.

    Returns table -> (rows, column that marks creation frames or None).

    Block times are worked out once.  A row per block is small enough to go to every task, so that
    logs and traces are not shuffled for their time.
    """
    blocks = checked_broadcast(written(chain.blocks.select("block_number", "ts_millis", "valid"), "block-times"))
    norm_logs = N.normalize_logs(logs, blocks)
    timed_traces = N.fill_block_timestamps(traces, blocks)
    ext = N.normalize_transactions(joined_txs, chain.registry)
    internal = N.internal_transactions(timed_traces)
    txs = N.all_transactions(ext.drop("landed_at"), internal.drop("landed_at"))
    norm_traces = N.normalize_traces(timed_traces, blocks)
    transfers = D.decode_token_transfers(norm_logs, ["ts_millis"], chain.strict).drop("kind")
    approvals = D.decode_approvals(norm_logs, ["ts_millis"], chain.strict).drop("kind")
    contracts = C.contract_creations(joined_txs, traces)
    return {
        "logs": (norm_logs.select("event_uid", "tx_hash", "log_index", "address", "topics", "data_hex", "block_number", "ts_millis"), None),
        "traces": (norm_traces.select("trace_uid", "tx_hash", "trace_id", "from_addr", "to_addr", "value_raw", "block_number", "ts_millis", "type"), "type"),
        "transactions": (txs, None),
        "token_transfers": (transfers, None),
        "approvals": (approvals, None),
        "contracts": (contracts, None),
    }


def write_canonical(store: TableStore, tables: dict[str, tuple[DataFrame, str | None]], run_time, run_id: str, fail_on_violation: bool = False) -> None:
    """Append each table as stored rows: UTC times, version time and run id, after the
    constraint check; failing rows go to ``quarantine``.  With ``fail_on_violation``, a
    failing row of any table stops the run before anything is written."""
    rt = F.lit(run_time).cast("timestamp")
    checked = {}
    for name, (df, extra) in tables.items():
        if name == "contracts":
            rows = df.select("*", F.lit(None).cast("timestamp").alias("probed_at"), rt.alias("updated_at"))
        else:
            rows = N.canonical_rows(df, run_time, name)
        valid, quarantine = check_constraints(rows, name)
        checked[name] = valid.drop(extra) if extra else valid, quarantine
    if fail_on_violation:
        bad = [name for name, (_, quarantine) in checked.items() if not quarantine.isEmpty()]
        if bad:
            raise ValueError(f"constraint violations in {', '.join(bad)}")
    for name, (valid, quarantine) in checked.items():
        store.append(name, valid.withColumn("run_id", F.lit(run_id)))
        store.append("quarantine", quarantine.withColumn("run_id", F.lit(run_id)))


def write_rejects(chain: Chain, store: TableStore, missing: DataFrame, run_id: str) -> None:
    """Append transactions without a valid receipt, and the failed responses that no earlier run has written."""
    lost = missing.select("tx_hash", "block_number", F.lit("rpc_blocks").alias("table_name"), F.lit("missing receipt").alias("reason"))
    failed = failed_responses({name: chain.raw(name) for name in ("rpc_logs", "rpc_blocks")})
    if store.exists("rejects"):
        same = ["table_name", "provider", "landed_at", "error_code", "error_message"]
        known = store.read("rejects").where("reason = 'error'").select(*[F.col(c).alias(f"_{c}") for c in same]).distinct()
        failed = failed.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same], "left_anti")
    store.append("rejects", failed.unionByName(lost, allowMissingColumns=True).withColumn("run_id", F.lit(run_id)))


def reject_counts(store: TableStore, run_id: str) -> DataFrame:
    """How many rows a run rejected, by table and reason; among them the transactions dropped for want of a receipt."""
    return store.read("rejects").where(F.col("run_id") == run_id).groupBy("table_name", "reason").agg(F.count("*").alias("row_count"))


def fetch_gaps(chain: Chain) -> DataFrame:
    """Transactions whose landed data is incomplete (no valid receipt, no trace) and
    blocks whose time is unreadable, so a sync can report them instead of passing over them."""
    tx = chain.block_txs.groupBy("tx_hash").agg(F.min("block_number").alias("block_number"))
    rec = chain.receipts.select(F.col("tx_hash").alias("_r"))
    tr = chain.traces.select(F.lower("tx_hash").alias("_t")).distinct()
    j = tx.join(rec, tx["tx_hash"] == rec["_r"], "left").join(tr, tx["tx_hash"] == tr["_t"], "left")
    gaps = j.select(
        "tx_hash", "block_number", F.col("_r").isNull().alias("missing_receipt"), F.col("_t").isNull().alias("missing_trace"),
        F.lit(False).alias("bad_block_time"),
    ).where(F.col("missing_receipt") | F.col("missing_trace"))
    bad = chain.blocks.where(~F.col("valid")).select(
        F.lit(None).cast("string").alias("tx_hash"), "block_number", F.lit(False).alias("missing_receipt"),
        F.lit(False).alias("missing_trace"), F.lit(True).alias("bad_block_time"),
    )
    return gaps.unionByName(bad)


def run_sync(
    chain: Chain, store: TableStore, watchlist: DataFrame, mode: str = "backfill", confirmations: int = 12,
    batch: int = 5000, run_time=None, run_id: str | None = None, starts: DataFrame | None = None,
    fail_on_violation: bool = False, counters: bool = False,
) -> DataFrame:
    """One backfill or delta run for a watchlist; returns the cursor rows it appended.

    ``fail_on_violation`` stops the run before it writes any table if a row fails its checks.  With
    ``counters``, the run also renews the stored address counters of the block buckets it touched.

    With ``starts``, every range begins where a backfill from those cursors would, however far
    the stored ones have come, so rows that landed late for an older block are written as well.

    Reads the cursors from ``store`` (table ``addresses``).  Batches only
    describe the work (``pending_ranges``); Spark processes all ranges of all
    addresses in one pass.
    """
    check_options(mode, confirmations, batch)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    run_id = run_id or f"{mode}-{run_time:%Y%m%dT%H%M%S%f}"
    valid, rejects = validate_addresses(watchlist)
    store.append("watchlist_rejects", rejects.withColumn("run_id", F.lit(run_id)))
    safe = chain.safe_head(confirmations)
    cps = latest_checkpoints(valid, store.read("addresses") if starts is None else starts)
    ranges = sync_ranges(valid, cps, safe, mode if starts is None else "backfill", confirmations).persist(StorageLevel.MEMORY_AND_DISK)
    if ranges.where("has_range").limit(1).count() > 0:
        logs = in_ranges(chain.logs, ranges, [F.lower("address"), topic_party(F.col("topics"), 1), topic_party(F.col("topics"), 2), topic_party(F.col("topics"), 3)])
        # Cut to the ranges first, so that receipts are looked up for these transactions only.
        own = in_ranges(chain.block_txs, ranges, [F.lower("from_addr"), F.lower("to_addr")])
        txs, missing = N.join_receipts(own, chain.receipts)
        traces = in_ranges(chain.traces, ranges, [F.lower("from_addr"), F.lower("to_addr")])
        logs, txs, traces = (d.persist(StorageLevel.MEMORY_AND_DISK) for d in (logs, txs, traces))
        write_canonical(store, output_tables(chain, logs, txs, traces), run_time, run_id, fail_on_violation)
        write_rejects(chain, store, missing, run_id)
        # Gaps inside the run's block span, so the cursor does not pass over them silently.
        span = ranges.where("has_range").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
        gaps = fetch_gaps(chain).where(F.col("block_number").between(span["lo"], span["hi"]))
        store.append("gaps", gaps.withColumn("run_id", F.lit(run_id)))
        if counters:
            refresh_counters(store, run_time, run_id)
        for d in (logs, txs, traces):
            d.unpersist()
    cursors = advance_checkpoints(ranges, mode, run_time)
    store.append("addresses", cursors)
    ranges.unpersist()
    return store.read("addresses").where(F.col("updated_at") == F.lit(run_time).cast("timestamp")).select(*CURSOR_COLUMNS)


def refresh_counters(store: TableStore, run_time, run_id: str) -> None:
    """Append new counts for the block buckets that a run wrote to, or whose rows it moved elsewhere."""
    current = {t: store.current(t) for t in ("transactions", "token_transfers", "approvals")}
    touched = None
    for table, keys in (("transactions", ["tx_hash", "is_internal"]), ("token_transfers", ["tx_hash", "log_index"]), ("approvals", ["tx_hash", "log_index"])):
        rows = store.read(table)
        own = touched_buckets(rows.where(F.col("run_id") == run_id), rows, keys)
        touched = own if touched is None else touched.unionByName(own)
    store.append("address_counters", refresh_address_counters(store.read("address_counters"), *current.values(), touched, run_time))


def ingest_range_stats(ranges: DataFrame, block_txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per address with a range: span, and transactions examined, matched, returned and skipped.

    Examined counts come from ``count_in_ranges``, so no transaction is
    copied once per address.
    """
    r = checked_broadcast(ranges.where("has_range").select("address", "lo", "hi"))
    examined = count_in_ranges(block_txs, r)
    rec = receipts.select(F.col("tx_hash").alias("_h")).withColumn("has_receipt", F.lit(True))
    matched = in_ranges(block_txs, ranges, [F.lower("from_addr"), F.lower("to_addr")])
    legs = matched.join(rec, F.lower(matched["tx_hash"]) == rec["_h"], "left").select(
        F.explode(F.array_distinct(F.array(F.lower("from_addr"), F.lower("to_addr")))).alias("address"), "block_number",
        F.coalesce("has_receipt", F.lit(False)).alias("has_receipt"),
    )
    legs = legs.join(r, "address").where(F.col("block_number").between(F.col("lo"), F.col("hi")))
    m = legs.groupBy("address").agg(F.count(F.lit(1)).alias("matched"), F.count_if("has_receipt").alias("returned"))
    base = ranges.where("has_range").select("address", F.col("lo").alias("range_from"), F.col("hi").alias("range_to"))
    j = base.join(examined, "address", "left").join(m, "address", "left")
    return j.select(
        "address", "range_from", "range_to", (F.col("range_to") - F.col("range_from") + 1).alias("block_span"),
        F.coalesce("examined", F.lit(0)).cast("bigint").alias("examined"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
        (F.coalesce("matched", F.lit(0)) - F.coalesce("returned", F.lit(0))).cast("bigint").alias("skipped"),
    )


RANGE_BUCKET = 1_000


def count_in_ranges(rows: DataFrame, ranges: DataFrame, width: int = RANGE_BUCKET) -> DataFrame:
    """Rows with ``lo <= block_number <= hi`` per range (``address, lo, hi``), as ``examined``.

    A range's count is the running total up to its end less that before its start.  Each distinct
    end is looked up once: the total of all earlier buckets of ``width`` blocks, and the blocks of
    its own bucket up to it.  So work doesn't depend on how long the ranges are or how many share an end.
    """
    bucket = F.floor(F.col("block_number") / width).cast("bigint").alias("bucket")
    per_block = rows.groupBy("block_number").agg(F.count(F.lit(1)).alias("n")).select("block_number", "n", bucket)
    ends = ranges.select(F.explode(F.array(F.col("lo") - 1, F.col("hi"))).alias("block_number")).distinct().select(F.col("block_number").alias("end"), bucket)
    sums = per_block.select("bucket", "n").unionByName(ends.select("bucket", F.lit(0).cast("long").alias("n"))).groupBy("bucket").agg(F.sum("n").alias("n"))
    # One row per bucket of the chain.
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.when(F.col("block_number") <= F.col("end"), F.col("n"))
    totals = (
        ends.join(per_block, "bucket", "left").groupBy("bucket", "end").agg(F.coalesce(F.sum(own), F.lit(0)).alias("own"))
        .join(before, "bucket").select("end", (F.col("before") + F.col("own")).alias("total"))
    )
    upto = totals.select(F.col("end").alias("hi"), F.col("total").alias("upto"))
    until = totals.select((F.col("end") + 1).alias("lo"), F.col("total").alias("until"))
    return ranges.join(upto, "hi").join(until, "lo").select("address", (F.col("upto") - F.col("until")).alias("examined"))


# DuckDB statement of what validate_addresses returns (shared with other statements).
VALIDATE_ADDRESSES_SQL = WATCHLIST_ADDRESSES_SQL


# DuckDB statement of what latest_checkpoints returns, over the landed watchlist and sync_cursors tables.
LATEST_CHECKPOINTS_SQL = f"""
with w as ({VALIDATE_ADDRESSES_SQL}),
c as (select * from (select lower(address) as a, *, row_number() over (partition by lower(address) order by updated_at desc) as rn
                     from sync_cursors) where rn = 1)
select w.address, coalesce(c.last_synced_block, 0) as last_synced_block,
       coalesce(c.last_backfill_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') as last_backfill_at,
       coalesce(c.last_delta_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') as last_delta_at,
       coalesce(c.updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') as updated_at,
       c.a is not null as existed
from w left join c on w.address = c.a
"""


def _backfill_ranges_cte() -> str:
    """A ``with`` clause ending in ``r(address, lo, hi)``: backfill bounds per valid watched address."""
    from chainsift.sources.landed import SCAN_SQL

    return f"""
with w as ({VALIDATE_ADDRESSES_SQL}), cp as ({LATEST_CHECKPOINTS_SQL}), h as ({SCAN_SQL['chain_head']}),
r as (
  select w.address, case when cp.existed then greatest(w.from_block, cp.last_synced_block + 1) else w.from_block end as lo,
         case when w.to_block = 0 then (select safe_head from h) else least(w.to_block, (select safe_head from h)) end as hi
  from w join cp on w.address = cp.address
)"""


def _pending_ranges_sql() -> str:
    return _backfill_ranges_cte() + """
select address, 'backfill' as mode, s as batch_from, least(s + 4999, hi) as batch_to
from r, range(r.lo, r.hi + 1, 5000) t(s)
where r.hi is not null and r.lo <= r.hi
"""


# DuckDB statement of what pending_ranges returns (backfill, 12 confirmations, batches of 5,000 blocks).
PENDING_RANGES_SQL = _pending_ranges_sql()


def _range_stats_sql() -> str:
    from chainsift.sources.landed import SCAN_SQL

    return f"""{_backfill_ranges_cte()}, x as ({SCAN_SQL['read_block_transactions']}), rec as ({SCAN_SQL['read_receipts']}),
m as (
  select r.address, count(*) as matched, count(rec.tx_hash) as returned
  from r join x on x.block_number between r.lo and r.hi and (x.from_addr = r.address or x.to_addr = r.address)
  left join rec on rec.tx_hash = x.tx_hash
  group by r.address
)
select r.address, r.lo as range_from, r.hi as range_to, r.hi - r.lo + 1 as block_span,
       (select count(*) from x where x.block_number between r.lo and r.hi) as examined,
       coalesce(m.matched, 0) as matched, coalesce(m.returned, 0) as returned,
       coalesce(m.matched, 0) - coalesce(m.returned, 0) as skipped
from r left join m on m.address = r.address
where r.hi is not null and r.lo <= r.hi
"""


# DuckDB statement of what ingest_range_stats returns (backfill ranges, 12 confirmations).
INGEST_RANGE_STATS_SQL = _range_stats_sql()
