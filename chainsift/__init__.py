"""chainsift: Ethereum address activity as Spark DataFrame jobs.

Landed node responses (logs, blocks with transactions, receipts, call traces,
state calls) become typed tables of transactions, token transfers, approvals and
contract creations with exact 256-bit amounts.  Versioned tables are appended
and read through a latest-row view, so batch backfills, delta syncs and streams
can replay blocks safely.  Wallet views, enrichment, similarity search and
provider monitoring are DataFrame operators over those tables.
"""

__all__ = ["session"]
