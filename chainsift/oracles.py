"""DuckDB statements of what some queries return, by query name.

Each statement reads the landed tables by their names and computes the
answer independently of Spark; tests run both and compare the rows.  The
statements live next to the code of the queries they describe.
"""

from __future__ import annotations


def all_oracles() -> dict[str, str]:
    from chainsift.operators.contracts import CONTRACT_SQL
    from chainsift.operators.decode import DECODED_SQL
    from chainsift.operators.filters import FILTER_SQL
    from chainsift.operators.normalize import INTERNAL_TRANSACTIONS_SQL
    from chainsift.operators.labels import MERGE_LABELS_SQL
    from chainsift.operators.monitor import PROVIDER_CALL_RATES_SQL, RUN_ERROR_SUMMARY_SQL
    from chainsift.operators.versions import VERSION_SQL
    from chainsift.operators.wallet import WALLET_SQL
    from chainsift.plans.sync import INGEST_RANGE_STATS_SQL, LATEST_CHECKPOINTS_SQL, PENDING_RANGES_SQL, VALIDATE_ADDRESSES_SQL
    from chainsift.sources.landed import FETCH_GAPS_SQL, SCAN_SQL

    out: dict[str, str] = {
        "merge_labels": MERGE_LABELS_SQL,
        "run_error_summary": RUN_ERROR_SUMMARY_SQL,
        "provider_call_rates": PROVIDER_CALL_RATES_SQL,
        "validate_addresses": VALIDATE_ADDRESSES_SQL,
        "latest_checkpoints": LATEST_CHECKPOINTS_SQL,
        "internal_transactions": INTERNAL_TRANSACTIONS_SQL,
        "pending_ranges": PENDING_RANGES_SQL,
        "fetch_gaps": FETCH_GAPS_SQL,
        "ingest_range_stats": INGEST_RANGE_STATS_SQL,
    }
    for group in (DECODED_SQL, SCAN_SQL, WALLET_SQL, CONTRACT_SQL, VERSION_SQL, FILTER_SQL):
        out.update(group)
    return out
