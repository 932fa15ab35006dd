"""All derived tables of one folder of landed responses, built lazily.

``Chain`` wires the readers and operators together once, so jobs and views
share the same plans.  Nothing runs until an action is called on a table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.operators import contracts as C
from chainsift.operators import decode as D
from chainsift.operators import labels as L
from chainsift.operators import normalize as N
from chainsift.operators.versions import latest_rows
from chainsift.schemas import load
from chainsift.sources import abi, landed

# What tells landings of one transaction or call frame apart that came at the same time.
PLACE = ["block_number", "from_addr", "to_addr", "value_wei"]


class Chain:
    """Typed, decoded and current tables over the landed tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, strict_topics: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.strict = strict_topics

    def raw(self, name: str) -> DataFrame:
        return load(self.spark, self.data_dir, name)

    # Scans -----------------------------------------------------------------
    @cached_property
    def _logs_split(self):
        return landed.read_logs(self.raw("rpc_logs"))

    @property
    def logs(self) -> DataFrame:
        return self._logs_split[0]

    @property
    def log_rejects(self) -> DataFrame:
        return self._logs_split[1]

    @cached_property
    def traces(self) -> DataFrame:
        return landed.read_traces(self.raw("rpc_traces"))

    @cached_property
    def blocks(self) -> DataFrame:
        return landed.read_blocks(self.raw("rpc_blocks"))

    @cached_property
    def block_txs(self) -> DataFrame:
        return landed.read_block_transactions(self.raw("rpc_blocks"))

    @cached_property
    def receipts(self) -> DataFrame:
        return landed.read_receipts(self.raw("rpc_receipts"))

    def safe_head(self, confirmations: int = 12) -> int | None:
        return landed.safe_head_value(self.raw("rpc_blocks"), confirmations)

    @cached_property
    def _catalog_split(self):
        return abi.abi_catalog(self.raw("abi_documents"))

    @property
    def catalog(self) -> DataFrame:
        return self._catalog_split[0]

    @cached_property
    def entries(self) -> DataFrame:
        return abi.catalog_entries(self.raw("abi_documents"))

    @cached_property
    def registry(self) -> DataFrame:
        return abi.selector_registry(self.catalog)

    # Transactions ----------------------------------------------------------
    @cached_property
    def _joined_split(self):
        return N.join_receipts(self.block_txs, self.receipts)

    @property
    def joined_txs(self) -> DataFrame:
        return self._joined_split[0]

    @property
    def dropped_txs(self) -> DataFrame:
        return self._joined_split[1]

    @cached_property
    def external(self) -> DataFrame:
        return N.normalize_transactions(self.joined_txs, self.registry)

    @cached_property
    def traces_timed(self) -> DataFrame:
        return N.fill_block_timestamps(self.traces, self.blocks)

    @cached_property
    def internal(self) -> DataFrame:
        return N.internal_transactions(self.traces_timed)

    @cached_property
    def all_txs(self) -> DataFrame:
        return N.all_transactions(self.external, self.internal)

    # Events ----------------------------------------------------------------
    @cached_property
    def transfers(self) -> DataFrame:
        return D.decode_token_transfers(self.logs, ["ts_millis", "landed_at"], self.strict)

    @cached_property
    def approvals(self) -> DataFrame:
        return D.decode_approvals(self.logs, ["ts_millis", "landed_at"], self.strict)

    # Current rows: the latest landing per logical key ----------------------
    @cached_property
    def current_logs(self) -> DataFrame:
        return latest_rows(self.logs, ["lower(tx_hash)", "log_index"], "landed_at")

    @cached_property
    def current_transfers(self) -> DataFrame:
        return D.decode_token_transfers(self.current_logs, ["ts_millis", "landed_at"], self.strict)

    @cached_property
    def current_approvals(self) -> DataFrame:
        return D.decode_approvals(self.current_logs, ["ts_millis", "landed_at"], self.strict)

    # Old versions go first, so that receipts, method names and values are worked out for current rows only.
    @cached_property
    def _current_joined(self) -> DataFrame:
        newest = latest_rows(self.block_txs, ["lower(tx_hash)"], "landed_at", PLACE, all_columns=False)
        return N.join_receipts(newest, self.receipts)[0]

    @cached_property
    def current_external(self) -> DataFrame:
        return N.normalize_transactions(self._current_joined, self.registry)

    @cached_property
    def current_txs(self) -> DataFrame:
        """Current external and internal transactions, without method names."""
        newest = latest_rows(self.traces, ["lower(tx_hash)", "trace_id"], "landed_at", PLACE, all_columns=False)
        internal = N.internal_transactions(N.fill_block_timestamps(newest, self.blocks))
        return N.all_transactions(N.normalize_transactions(self._current_joined), internal)

    # Enrichment ------------------------------------------------------------
    @cached_property
    def accounts(self) -> DataFrame:
        return C.classify_accounts(self.raw("rpc_state_calls"))

    @cached_property
    def metadata(self) -> DataFrame:
        return C.contract_metadata(self.raw("rpc_state_calls"))

    @cached_property
    def creations(self) -> DataFrame:
        return C.contract_creations(self.joined_txs, self.traces)

    @cached_property
    def roles(self) -> DataFrame:
        return C.classify_contracts(self.accounts, self.transfers, self.raw("rpc_state_calls"), self.external)

    @cached_property
    def _labels_split(self):
        return L.merge_labels(self.raw("address_labels"))

    @property
    def merged_labels(self) -> DataFrame:
        return self._labels_split[0]

    @property
    def label_rejects(self) -> DataFrame:
        return self._labels_split[1]

    @cached_property
    def best_labels(self) -> DataFrame:
        return L.best_labels(self.merged_labels)

    def confirmed(self, df: DataFrame, confirmations: int = 12) -> DataFrame:
        """Rows at or below the safe head (none when there is no safe head)."""
        safe = self.safe_head(confirmations)
        return df.where(F.lit(False)) if safe is None else df.where(F.col("block_number") <= F.lit(safe))
