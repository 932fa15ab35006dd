"""Provider monitoring over ingestion run logs: call rates, rate alerts, run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsift.functions.hexnum import strip_ws
from chainsift.operators.joins import checked_broadcast

WINDOW = "5 minutes"
SLIDE = "1 minute"
WINDOW_SECONDS = 300
WARN_SHARE = 0.7
CRIT_SHARE = 0.9
WARN_MINUTES = 10


def receipt_lookups(run_logs: DataFrame) -> DataFrame:
    """``receipt_lookup`` records with a call count, provider trimmed and lower-cased."""
    return run_logs.where((F.col("message") == "receipt_lookup") & F.col("receipt_calls").isNotNull()).select(
        F.lower(strip_ws(F.col("provider"))).alias("provider"), "ts", "receipt_calls"
    )


def provider_call_rates(lookups: DataFrame) -> DataFrame:
    """Per provider and five-minute window sliding by one minute: calls, records, rate and mean.

    Works on a batch or a streaming DataFrame (add a watermark on ``ts`` first).
    """
    agg = lookups.groupBy("provider", F.window("ts", WINDOW, SLIDE).alias("w")).agg(
        F.sum("receipt_calls").cast("bigint").alias("calls"), F.count(F.lit(1)).alias("records")
    )
    return agg.select(
        "provider", F.col("w.start").alias("window_start"), "calls", "records",
        (F.col("calls") / F.lit(WINDOW_SECONDS)).alias("rate"), (F.col("calls") / F.col("records")).alias("mean"),
    )


def quota_at(rates: DataFrame, quotas: DataFrame) -> DataFrame:
    """Adds ``quota``: the provider's calls per second in force at each window start.

    Quotas are a small, bounded table; the as-of lookup is an equi-join on
    provider followed by a ``max_by`` per window.
    """
    q = quotas.select(F.lower(strip_ws(F.col("provider"))).alias("provider"), "calls_per_second", "effective_from")
    j = rates.join(checked_broadcast(q), "provider").where(F.col("effective_from") <= F.col("window_start"))
    best = j.groupBy("provider", "window_start").agg(F.max_by("calls_per_second", "effective_from").alias("quota"))
    return rates.join(best, ["provider", "window_start"])


def receipt_rate_alerts(rates: DataFrame, quotas: DataFrame) -> DataFrame:
    """CRIT when a window's rate exceeds 90% of quota; WARN when it and the nine
    windows starting 1 to 9 minutes earlier all exist and exceed 70%."""
    r = quota_at(rates, quotas).withColumn("_hot", F.col("rate") > WARN_SHARE * F.col("quota"))
    secs = F.col("window_start").cast("long")
    w = Window.partitionBy("provider").orderBy(secs).rangeBetween(-(WARN_MINUTES - 1) * 60, 0)
    r = r.withColumn("_hot_run", F.count_if("_hot").over(w))
    level = (
        F.when(F.col("rate") > CRIT_SHARE * F.col("quota"), F.lit("CRIT"))
        .when(F.col("_hot_run") == WARN_MINUTES, F.lit("WARN"))
    )
    return r.select("provider", "window_start", "rate", "quota", level.alias("level")).where(F.col("level").isNotNull())


def run_error_summary(run_logs: DataFrame) -> DataFrame:
    """Per run: records, errors, warnings, receipt calls, first and last record time."""
    lvl = F.lower(F.col("level"))
    return run_logs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lvl == "error").alias("errors"), F.count_if(lvl == "warn").alias("warnings"),
        F.sum("receipt_calls").cast("bigint").alias("receipt_calls"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


# DuckDB statements of what the run-log summaries return, over the landed ingest_run_logs table.
RUN_ERROR_SUMMARY_SQL = """
select run_id, count(*) as records, count(*) filter (where lower(level) = 'error') as errors,
       count(*) filter (where lower(level) = 'warn') as warnings, sum(receipt_calls)::BIGINT as receipt_calls,
       min(ts) as first_ts, max(ts) as last_ts
from ingest_run_logs group by run_id
"""

PROVIDER_CALL_RATES_SQL = r"""
with l as (
  select lower(regexp_replace(provider, '^\s+|\s+$', '', 'g')) as provider, epoch_us(ts) as us, receipt_calls
  from ingest_run_logs where message = 'receipt_lookup' and receipt_calls is not null
), w as (
  select provider, receipt_calls, make_timestamp((us // 60000000 - k) * 60000000) as window_start from l, range(5) r(k)
)
select provider, window_start, sum(receipt_calls)::BIGINT as calls, count(*) as records,
       sum(receipt_calls) / 300.0 as rate, sum(receipt_calls) / count(*) as mean
from w group by provider, window_start
"""
