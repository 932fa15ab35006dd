"""Versioned tables: the current row per logical key, duplicate audits, change reports.

Tables are append-only; the newest version of a key wins on read.  The latest
row is the first of a window that keeps one row, which Spark also applies before
the shuffle, so a key repeated many times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from chainsift.operators.joins import checked_broadcast
from chainsift.schemas import KEYS


def _exprs(keys: list[str | Column]) -> list[Column]:
    return [F.expr(k) if isinstance(k, str) else k for k in keys]


def latest_rows(
    df: DataFrame, keys: list[str | Column], version: str | list[str], tiebreak: list[str] | None = None, all_columns: bool = True
) -> DataFrame:
    """The row with the newest ``version`` per logical key (SQL expressions allowed).

    Rows tied on version are separated by ``tiebreak`` columns, when given, and
    then by the other columns in table order (greatest wins), so the choice is
    deterministic.  Applying it twice changes nothing.

    Without ``all_columns`` only ``tiebreak`` separates them, so columns that nobody reads
    afterwards need not be read or sorted here either.
    """
    order = ([version] if isinstance(version, str) else list(version)) + (tiebreak or [])
    rest = [c for c in df.columns if all_columns and c not in order and not isinstance(df.schema[c].dataType, MapType)]
    newest = Window.partitionBy(*_exprs(keys)).orderBy(*[F.desc(c) for c in order + rest])
    return df.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")


def latest_stored(df: DataFrame, table: str) -> DataFrame:
    """``latest_rows`` with the logical key and version of a stored table."""
    keys, version = KEYS[table]
    tiebreak = ["run_id"] if "run_id" in df.columns else None
    return latest_rows(df, keys, version, tiebreak)


def duplicate_key_audit(df: DataFrame, keys: list[str | Column], names: list[str], top: int = 50) -> DataFrame:
    """The ``top`` most repeated logical keys: ``names`` plus ``rows``, most rows
    first, then by key."""
    counted = df.groupBy(*[c.alias(n) for c, n in zip(_exprs(keys), names)]).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") > 1).orderBy(F.desc("rows"), *names).limit(top)


def repeated_key_count(df: DataFrame, keys: list[str | Column]) -> tuple[int, int]:
    """How many distinct keys there are, and how many of them more than one row holds.

    Rows are counted by a hash of their key, which is far smaller to shuffle.  Only rows that
    share a hash are then counted by the key itself.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*_exprs(keys)))
    counted = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    single, shared = counted.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") > 1)).first()
    if not shared:
        return single, 0
    again = hashed.join(checked_broadcast(counted.where("n > 1").select("_hash")), "_hash", "left_semi")
    held = again.groupBy(*_exprs(keys)).agg(F.count(F.lit(1)).alias("n"))
    others, repeated = held.agg(F.count(F.lit(1)), F.count_if(F.col("n") > 1)).first()
    return single + others, repeated


def reorg_changes(logs: DataFrame) -> DataFrame:
    """Log keys landed with more than one distinct content (block, data, topics, removed).

    ``first_block``/``last_block`` come from the earliest and latest landings
    (of landings at one time the greater block is the later), ``removed_last`` from the latest.
    """
    k = logs.select(
        F.lower("tx_hash").alias("tx_hash"), "log_index", "block_number", "data_hex", "topics", "removed", "landed_at",
        F.xxhash64("block_number", "data_hex", "topics", "removed").alias("_content"),
    )
    agg = k.groupBy("tx_hash", "log_index").agg(
        F.count_distinct("_content").alias("versions"),
        F.min_by("block_number", F.struct("landed_at", "block_number")).alias("first_block"),
        F.max_by(F.struct("block_number", "removed"), F.struct("landed_at", "block_number")).alias("_last"),
    )
    return agg.where(F.col("versions") > 1).select(
        "tx_hash", "log_index", "versions", "first_block",
        F.col("_last.block_number").alias("last_block"), F.col("_last.removed").alias("removed_last"),
    )


def reorg_retractions(block_hashes: DataFrame, logs: DataFrame, traces: DataFrame) -> DataFrame:
    """Keys of rows that a reorganisation has undone: ``table_name, tx_hash, position, reason``.

    ``block_hashes`` (``block_number, landed_at, tx_hash``) has a row per transaction of each landing
    of a block.  The latest landings of each block stand.  A transaction that none of them holds, in
    any block, is orphaned with its logs and traces.  A log is also undone if its latest landed row
    says that it was removed.
    """
    latest = block_hashes.groupBy("block_number").agg(F.max("landed_at").alias("latest"))
    stands = F.bool_or(F.col("landed_at") == F.col("latest"))
    orphaned = block_hashes.where("tx_hash is not null").join(latest, "block_number").groupBy("tx_hash").agg(stands.alias("stands")).where("not stands").select("tx_hash")
    removed = F.max_by("removed", F.struct("landed_at", "removed"))
    keyed = logs.groupBy(F.lower("tx_hash").alias("tx_hash"), "log_index").agg(removed.alias("removed"))
    lost = orphaned.withColumn("lost", F.lit(True))
    undone_logs = keyed.join(lost, "tx_hash", "left").where("lost or removed").select(
        F.lit("logs").alias("table_name"), "tx_hash", F.col("log_index").cast("string").alias("position"),
        F.when(F.col("lost"), "orphaned").otherwise("removed").alias("reason"),
    )
    frames = traces.select(F.lower("tx_hash").alias("tx_hash"), F.col("trace_id").alias("position")).distinct().join(orphaned, "tx_hash", "left_semi")
    whole = orphaned.withColumn("position", F.lit(""))
    return (
        whole.withColumn("table_name", F.lit("transactions"))
        .unionByName(frames.withColumn("table_name", F.lit("traces")))
        .withColumn("reason", F.lit("orphaned"))
        .unionByName(undone_logs)
        .select("table_name", "tx_hash", "position", "reason")
    )


def without_undone(rows: DataFrame, table: str, undone: DataFrame) -> DataFrame:
    """The rows of a stored table that no reorganisation has undone.  Nothing is deleted.

    Decoded rows go with their log, internal transactions with their call frame, and contracts with
    the transaction that created them.
    """
    tx_hash = F.lower("created_at_tx" if table == "contracts" else "tx_hash")
    if table == "transactions":
        internal = F.col("is_internal") == 1
        kind, position = F.when(internal, "traces").otherwise("transactions"), F.when(internal, F.col("trace_id")).otherwise("")
    else:
        kind, position = {
            "traces": (F.lit("traces"), F.col("trace_id")),
            "contracts": (F.lit("transactions"), F.lit("")),
        }.get(table) or (F.lit("logs"), F.col("log_index").cast("string"))
    key = F.struct(kind.alias("table_name"), tx_hash.alias("tx_hash"), position.alias("position"))
    gone = undone.select(F.struct("table_name", "tx_hash", "position").alias("_gone")).distinct()
    return rows.join(gone, key == F.col("_gone"), "left_anti")


# DuckDB statements of what the version queries return, shown for logs of the landed rpc_logs table.
def _version_sql() -> dict[str, str]:
    from chainsift.checksql import CURRENT_LOGS, READ_LOGS, quantity
    from chainsift.sources.landed import SCAN_SQL

    read_traces = SCAN_SQL["read_traces"]

    latest = f"select tx_hash, log_index, address, topics, data_hex, block_number, landed_at from ({CURRENT_LOGS})"
    reorg = f"""
with l as (select lower(tx_hash) as h, * from ({READ_LOGS}))
select h as tx_hash, log_index, count(distinct (block_number, data_hex, topics, removed)) as versions,
       arg_min(block_number, (landed_at, block_number)) as first_block,
       arg_max(block_number, (landed_at, block_number)) as last_block,
       arg_max(removed, (landed_at, block_number)) as removed_last
from l group by h, log_index having count(distinct (block_number, data_hex, topics, removed)) > 1
"""
    audit = f"""
select lower(tx_hash) as tx_hash, log_index, count(*) as rows from ({READ_LOGS})
group by lower(tx_hash), log_index having count(*) > 1 order by rows desc, tx_hash, log_index limit 50
"""
    retractions = f"""
with landings as (
  select {quantity('number')} as bn, landed_at, transactions from rpc_blocks
  where error is null and transactions is not null and {quantity('number')} is not null
), standing as (
  select *, landed_at = max(landed_at) over (partition by bn) as stands from landings
), held as (select lower(t.hash) as h, stands from (select stands, unnest(transactions) as t from standing) where t.hash is not null),
lost as (select h from held group by h having not bool_or(stands)),
l as (select lower(tx_hash) as h, log_index, landed_at, removed from ({READ_LOGS})),
newest as (select h, log_index, bool_or(removed) as removed
           from (select *, landed_at = max(landed_at) over (partition by h, log_index) as latest from l) where latest group by h, log_index)
select 'transactions' as table_name, h as tx_hash, '' as position, 'orphaned' as reason from lost
union all
select distinct 'traces', lower(tx_hash), trace_id, 'orphaned' from ({read_traces}) where lower(tx_hash) in (select h from lost)
union all
select 'logs', h, log_index::VARCHAR, case when h in (select h from lost) then 'orphaned' else 'removed' end
from newest where removed or h in (select h from lost)
"""
    return {"latest_rows": latest, "reorg_changes": reorg, "duplicate_key_audit": audit, "reorg_retractions": retractions}


VERSION_SQL = _version_sql()
