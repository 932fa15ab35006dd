"""Address labels from several sources, and EIP-55 checksum status of address texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.addresses import is_canonical_address
from chainsift.functions.hexnum import strip_ws
from chainsift.functions.keccak import eip55_col


def merge_labels(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged labels and rejects.

    Addresses are lower-cased and labels trimmed and lower-cased.  The newest
    row per address, label and source wins (ties: higher confidence); then per
    address and label the highest confidence, the number of sources and the
    newest time.  Rows with confidence outside [0, 1] or a malformed address
    are rejected.
    """
    norm = labels.select(
        F.lower("address").alias("address"), F.lower(strip_ws(F.col("label"))).alias("label"), "source",
        "confidence", "updated_at", F.col("address").alias("address_text"),
    )
    ok = is_canonical_address(F.col("address")) & F.col("confidence").between(0, 1)
    rejects = norm.where(~ok).select(
        "address_text", "label", "source", "confidence", "updated_at",
        F.when(~is_canonical_address(F.col("address")), F.lit("malformed address")).otherwise(F.lit("confidence out of range")).alias("reason"),
    )
    per_source = norm.where(ok).groupBy("address", "label", "source").agg(
        F.max(F.struct("updated_at", "confidence")).alias("w")
    )
    merged = per_source.groupBy("address", "label").agg(
        F.max("w.confidence").alias("confidence"), F.count(F.lit(1)).alias("sources"), F.max("w.updated_at").alias("updated_at")
    )
    return merged, rejects


def label_rows(merged: DataFrame) -> DataFrame:
    """Merged labels as rows of the versioned labels table (key address and label,
    version updated_at); ``source`` names the merge and ``sources`` keeps the count."""
    return merged.select(
        "address", "label", F.lit("merged").alias("source"), "confidence", "updated_at", "sources",
    )


def best_labels(merged: DataFrame) -> DataFrame:
    """One label per address: highest confidence, ties by label ascending."""
    ranked = merged.groupBy("address").agg(
        F.min(F.struct((-F.col("confidence")).alias("nc"), F.col("label"))).alias("b")
    )
    return ranked.select("address", F.col("b.label").alias("label"), (-F.col("b.nc")).cast("decimal(5,4)").alias("confidence"))


def checksum_audit(texts: DataFrame) -> DataFrame:
    """EIP-55 status and occurrence count of each distinct address text.

    'invalid' unless '0x' and 40 hex digits; 'no_checksum' when single-case;
    'valid' when it equals the EIP-55 form; else 'bad_checksum'.  Keccak runs
    once per distinct mixed-case text.
    """
    counts = texts.groupBy(F.col("address_text")).agg(F.count(F.lit(1)).alias("occurrences"))
    body = F.substring("address_text", 3, 40)
    shaped = F.coalesce(F.col("address_text").rlike("^0x[0-9a-fA-F]{40}\\z"), F.lit(False))
    single_case = (body == F.lower(body)) | (body == F.upper(body))
    # The UDF sees NULL for every text that needs no hash.
    expected = eip55_col(F.when(shaped & ~single_case, F.lower(body)))
    status = (
        F.when(~shaped, "invalid")
        .when(single_case, "no_checksum")
        .when(expected == F.col("address_text"), "valid")
        .otherwise("bad_checksum")
    )
    return counts.select("address_text", status.alias("status"), "occurrences")


# DuckDB statement of what merge_labels returns, over the landed address_labels table.
MERGE_LABELS_SQL = r"""
with n as (
  select lower(address) as address, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) as label, source, confidence, updated_at
  from address_labels
), ok as (
  select * from n where regexp_full_match(address, '0x[0-9a-f]{40}') and confidence between 0 and 1
), per_source as (
  select address, label, source, arg_max(confidence, (updated_at, confidence)) as c, max(updated_at) as u
  from ok group by address, label, source
)
select address, label, max(c) as confidence, count(*) as sources, max(u) as updated_at from per_source group by address, label
"""
