"""Row selection: log filters, watched-address filters, confirmations and table constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.addresses import is_canonical_address
from chainsift.operators.joins import checked_broadcast


def filter_logs(logs: DataFrame, emitters: list[str] | None = None, from_block: int | None = None,
                to_block: int | None = None, topics: list[list[str]] | None = None) -> DataFrame:
    """Logs by emitter set, inclusive block range and positional topic sets.

    AND across positions, OR within one, an empty set is a wildcard; case is
    ignored.  Plain predicates, so block bounds reach the scan of stored tables.
    """
    cond = F.lit(True)
    if emitters:
        cond = cond & F.lower("address").isin([e.lower() for e in emitters])
    if from_block is not None:
        cond = cond & (F.col("block_number") >= from_block)
    if to_block is not None:
        cond = cond & (F.col("block_number") <= to_block)
    for i, values in enumerate(topics or []):
        if values:
            cond = cond & F.coalesce(F.lower(F.get(F.col("topics"), i)).isin([v.lower() for v in values]), F.lit(False))
    return logs.where(cond)


def filter_by_address(rows: DataFrame, watched: DataFrame, a: str = "from_addr", b: str = "to_addr") -> DataFrame:
    """Rows whose ``a`` or ``b`` party is a watched address (case ignored), each row once.

    Two left lookups against the distinct watched set mark each side; an OR of
    the marks keeps a row once even when both sides are watched.  The watched
    set is broadcast after a size check.  An empty watchlist keeps every row.
    """
    w = watched.select(F.lower("address").alias("_w")).distinct()
    if w.limit(1).count() == 0:
        return rows
    w = checked_broadcast(w)
    wa = w.select(F.col("_w").alias("_wa"))
    wb = w.select(F.col("_w").alias("_wb"))
    j = rows.join(wa, F.lower(F.col(a)) == F.col("_wa"), "left").join(wb, F.lower(F.col(b)) == F.col("_wb"), "left")
    return j.where(F.col("_wa").isNotNull() | F.col("_wb").isNotNull()).drop("_wa", "_wb")


def confirmed_rows(df: DataFrame, safe_head: int | None) -> DataFrame:
    """Rows at or below the safe head; none when there is no safe head."""
    if safe_head is None:
        return df.where(F.lit(False))
    return df.where(F.col("block_number") <= F.lit(safe_head))


# Address columns checked per stored table, in column order, and the key shown in quarantine.
ADDRESS_COLUMNS = {
    "logs": (["address"], ["tx_hash", "log_index"]),
    "traces": (["from_addr", "to_addr"], ["tx_hash", "trace_id"]),
    "transactions": (["from_addr", "to_addr"], ["tx_hash", "is_internal", "trace_id"]),
    "token_transfers": (["token", "from_addr", "to_addr"], ["tx_hash", "log_index", "token_id", "batch_ordinal"]),
    "approvals": (["token", "owner", "spender"], ["tx_hash", "log_index"]),
    "contracts": (["address"], ["address"]),
    "labels": (["address"], ["address", "label"]),
}


def _may_be_blank(table: str, column: str, df: DataFrame) -> Column:
    if table == "transactions" and column == "to_addr":
        return F.lit(True)
    if table == "traces" and column == "to_addr" and "type" in df.columns:
        return F.col("type").isin("create", "create2")
    return F.lit(False)


def check_constraints(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows (unchanged) and one quarantine row per failing row naming each failed check.

    Every address column must be '0x' and 40 lower-case hex digits; only a
    transaction's ``to_addr`` and a creation frame's ``to_addr`` may be ''.
    Label confidence must lie in [0, 1].
    """
    cols, key = ADDRESS_COLUMNS[table]
    checks = []
    for c in cols:
        ok = is_canonical_address(F.col(c)) | ((F.coalesce(F.col(c), F.lit("x")) == "") & _may_be_blank(table, c, df))
        checks.append(F.when(~ok, F.lit(c)))
    if table == "labels":
        checks.append(F.when(~F.coalesce(F.col("confidence").between(0, 1), F.lit(False)), F.lit("confidence")))
    failed = F.array_compact(F.array(*checks))
    marked = df.withColumn("_failed", failed)
    valid = marked.where(F.size("_failed") == 0).drop("_failed")
    quarantine = marked.where(F.size("_failed") > 0).select(
        F.lit(table).alias("table_name"),
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]).alias("row_key"),
        F.col("_failed").alias("failed_columns"),
    )
    return valid, quarantine


# DuckDB statements of what the row filters return, over the landed tables.
def _filter_sql() -> dict[str, str]:
    from chainsift.operators.decode import DECODED_SQL
    from chainsift.checksql import WATCHLIST_ADDRESSES_SQL as VALIDATE_ADDRESSES_SQL
    from chainsift.sources.landed import SCAN_SQL

    by_address = f"""
with x as ({SCAN_SQL['read_block_transactions']}), w as ({VALIDATE_ADDRESSES_SQL})
select tx_hash, from_addr, to_addr, block_number from x
where lower(from_addr) in (select address from w) or lower(to_addr) in (select address from w)
"""
    transfers = DECODED_SQL["decode_token_transfers"]
    confirmed = f"""
with t as (select * from ({transfers})), h as ({SCAN_SQL['chain_head']})
select event_uid, block_number, token, amount_raw from t where block_number <= (select safe_head from h)
"""
    return {"filter_by_address": by_address, "confirmed_rows": confirmed}


FILTER_SQL = _filter_sql()
