"""Receipt-call rate alerts over ingestion run logs read as a stream.

Run log records stream in with a watermark on their time, so windows stay
open for late records up to the watermark and their state is then dropped.
The five-minute sliding rates are aggregated by Spark's streaming state in
update mode; every micro-batch writes the windows it changed to a rates
table and appends the alert status of the windows those changes can affect
(a changed window and the nine that follow it, whose WARN run includes it).
Every batch attempt writes new folders and overwrites nothing; a retried
batch writes the same rows again under the same batch id.  Reading either
table keeps the newest batch per (provider, window_start), which equals the
batch computation once the stream has caught up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsift.operators.monitor import WARN_MINUTES, provider_call_rates, receipt_lookups, receipt_rate_alerts

KEY = ["provider", "window_start"]


def _newest(df: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def stream_rate_alerts(
    spark: SparkSession, run_logs: DataFrame, quotas: DataFrame, root: str, watermark: str = "20 minutes"
) -> DataFrame:
    """Run the stream of ``run_logs`` (a streaming DataFrame) to its end; returns the alerts.

    ``root`` holds the rates and alerts tables and the stream's checkpoint.
    """
    root = root.rstrip("/")
    rates_path, alerts_path = f"{root}/rates", f"{root}/alerts"
    lookups = receipt_lookups(run_logs).withWatermark("ts", watermark)
    rates = provider_call_rates(lookups)

    def sink(changed: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id:08d}-{uuid.uuid4().hex[:8]}"
        changed.withColumn("batch_id", F.lit(batch_id)).write.mode("errorifexists").parquet(f"{rates_path}/{folder}")
        touched = spark.read.parquet(f"{rates_path}/{folder}").select(*KEY)
        # Windows whose status can change: each touched window and the nine after it.
        affected = touched.select(
            "provider",
            F.explode(F.sequence(F.col("window_start"), F.col("window_start") + F.expr(f"INTERVAL {WARN_MINUTES - 1} MINUTES"),
                                 F.expr("INTERVAL 1 MINUTE"))).alias("window_start"),
        ).distinct()
        span = affected.groupBy("provider").agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
        current = _newest(spark.read.parquet(rates_path).drop("batch"))
        lookback = F.expr(f"INTERVAL {WARN_MINUTES - 1} MINUTES")
        near = current.join(span, "provider").where(
            (F.col("window_start") >= F.col("lo") - lookback) & (F.col("window_start") <= F.col("hi"))
        ).drop("lo", "hi")
        status = receipt_rate_alerts(near, quotas).join(affected, KEY, "left_semi")
        status.withColumn("batch_id", F.lit(batch_id)).write.mode("errorifexists").parquet(f"{alerts_path}/{folder}")

    query = (
        rates.writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_alerts(spark, root)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts of a stream's alert table: the newest status per provider and window."""
    path = f"{root.rstrip('/')}/alerts"
    alerts = spark.read.parquet(path).drop("batch")
    return _newest(alerts).select("provider", "window_start", "rate", "quota", "level")
